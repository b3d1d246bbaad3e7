"""Read per-station text files as numbered lines.

Each station has a directory whose name ends in its ID, such as ``7`` or ``station_id=7``. Large
files may arrive in parts: ``wind_2015.dat.1`` continues ``wind_2015.dat``. File names may
percent-encode characters that the file system or Spark's file listing would reject.

Files are read in input splits, so no file has to fit in a single task.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunwake.errors import MissingInputError
from sunwake.operators.reshape import broadcast_if_small
from sunwake.session import default_setting
from sunwake.sources.storage import exists, materialize

FILE_KEYS = ("station_id", "file_name")
# By default, Spark runs one listing task per directory and assumes a 4 MB file open cost.
# With many stations, this creates far more tasks and output files than the data volume needs.
LISTINGS_PER_CORE = 4
FILE_OPEN_COST_BYTES = 2**17

# File metadata parsed from the path. Spark reports URL-encoded paths, hence the inner decode.
_STORED_NAME = "url_decode(replace(substring_index(path, '/', -1), '+', '%2B'))"
_DECODED_NAME = (
    f"coalesce(try_url_decode(replace({_STORED_NAME}, '+', '%2B')), {_STORED_NAME})"
)
_PATH_FIELDS = {
    "station_id": "coalesce(try_cast(regexp_extract(path, '(-?[0-9]+)/[^/]*$', 1) AS bigint), "
    "raise_error(concat('Not in a station folder: ', path)))",
    "file_name": f"regexp_replace({_DECODED_NAME}, '[.][0-9]+$', '')",
    "part": "coalesce(try_cast(regexp_extract(path, '[.]([0-9]+)$', 1) AS int), 0)",
}


def _listing_options(pattern: str) -> dict[str, str]:
    """Return reader options that match whole files and their numbered parts.

    Dots also match ``%2E``, since a leading dot must be encoded for Spark to list the file.
    """
    name_glob = pattern.replace(".", "{.,%2E}")
    return {
        "recursiveFileLookup": "true",
        "pathGlobFilter": f"{{{name_glob},{name_glob}.[0-9]*}}",
    }


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split_start",
        "value AS raw_line",
    )


def read_text(spark: SparkSession, input_dir: str, pattern: str) -> DataFrame:
    """Recursively read matching files as ``raw_line`` rows, ready for ``add_line_numbers``."""
    if not exists(spark, input_dir):
        raise MissingInputError(
            f"The folder of {pattern} files is missing: {input_dir}"
        )
    max_tasks = LISTINGS_PER_CORE * spark.sparkContext.defaultParallelism
    with default_setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", max_tasks
    ):
        return _with_file_metadata(
            spark.read.options(**_listing_options(pattern)).text(input_dir)
        )


def text_stream(spark: SparkSession, input_dir: str, pattern: str) -> DataFrame:
    """Stream the same rows as ``read_text``. Each file is read once, in a single micro-batch."""
    return _with_file_metadata(
        spark.readStream.options(**_listing_options(pattern)).text(input_dir)
    )


def add_line_numbers(text_df: DataFrame, station: int | None = None) -> DataFrame:
    """Replace the file metadata with ``station_id``, ``file_name`` and a one-based ``line_no``.

    ``text_df`` must contain every line in its original read order; other columns are preserved.
    Tasks read each split sequentially, so a monotonically increasing ID gives a line's position
    within its split. A small table of per-split offsets converts that ID to a line number without
    shuffling the lines. If ``station`` is given, it is used for all files regardless of their
    directory names.
    """
    path_fields = (
        _PATH_FIELDS
        if station is None
        else {**_PATH_FIELDS, "station_id": f"{station:d}L"}
    )
    with default_setting(
        text_df.sparkSession, "spark.sql.files.openCostInBytes", FILE_OPEN_COST_BYTES
    ):
        lines = materialize(
            text_df.withColumn("read_order", F.monotonically_increasing_id())
        )
    preceding_splits = (
        Window.partitionBy(*FILE_KEYS)
        .orderBy("part", "path", "split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_offsets = (
        lines.groupBy("path", "split_start")
        .agg(F.min("read_order").alias("first"), F.count("*").alias("lines"))
        .withColumns({name: F.expr(expr) for name, expr in path_fields.items()})
        .withColumn(
            "shift",
            F.zeroifnull(F.sum("lines").over(preceding_splits)) + F.expr("1 - first"),
        )
        .select("path", "split_start", *FILE_KEYS, "shift")
    )
    data_columns = text_df.drop("path", "split_start").columns
    joined_df = lines.join(
        broadcast_if_small(materialize(split_offsets)), ["path", "split_start"]
    )
    return joined_df.selectExpr(
        *FILE_KEYS, "read_order + shift AS line_no", *data_columns
    )
