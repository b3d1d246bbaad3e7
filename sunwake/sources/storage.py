"""Table I/O and directory helpers for storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from sunwake.errors import MissingInputError

CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
NARROW_ROWS_PER_FILE = 500_000

_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def _resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent directories."""
    fs, hadoop_path = _resolve(spark, path)
    fs.createNewFile(hadoop_path)


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory.

    In local mode, fall back to a temporary directory that is deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="sunwake-")
        fs, hadoop_path = _resolve(spark, checkpoint_dir)
        fs.deleteOnExit(hadoop_path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Track scratch directories created in this context and delete them on exit."""
    scratch_dirs: list[str] = []
    token = _scratch_folders.set(scratch_dirs)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for scratch_dir in scratch_dirs:
            fs, hadoop_path = _resolve(spark, scratch_dir)
            fs.delete(hadoop_path, True)


@contextmanager
def staged_copy(rows: DataFrame, prefix: str) -> Iterator[str]:
    """Write rows to a new staging directory and yield its path, which starts with ``prefix``.

    The directory is deleted on success and kept for recovery on failure.
    """
    staging_dir = f"{prefix}.{uuid.uuid4().hex}"
    rows.write.parquet(staging_dir)
    yield staging_dir
    fs, hadoop_path = _resolve(rows.sparkSession, staging_dir)
    fs.delete(hadoop_path, True)


def scratch_folder(spark: SparkSession) -> str:
    """Create a scratch directory and return its path.

    It is deleted when the enclosing ``scratch_space`` exits, or otherwise on application exit.
    """
    scratch_dir = new_folder(spark, "scratch")
    fs, hadoop_path = _resolve(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    scratch_dirs = _scratch_folders.get()
    if scratch_dirs is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scratch_dirs.append(scratch_dir)
    return scratch_dir


def materialize(rows: DataFrame, narrow_rows: int | None = None) -> DataFrame:
    """Write a DataFrame to temporary Parquet files and read it back to avoid recomputation.

    The copy survives executor loss and allows column pruning on later reads. ``narrow_rows``
    estimates the workload in rows of a few numeric columns. If given, the data is coalesced
    accordingly to avoid unnecessary tasks and small files.
    """
    if narrow_rows is not None:
        rows = rows.coalesce(narrow_rows // NARROW_ROWS_PER_FILE + 1)
    spark = rows.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def is_saved(spark: SparkSession, path: str) -> bool:
    """Return whether a table was fully written, based on its ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``<name>.parquet`` table from the input directory."""
    path = f"{data_dir}/{name}.parquet"
    if not exists(spark, path):
        raise MissingInputError(f"The {name} table is missing: {path}")
    return spark.read.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table saved by an upstream job."""
    if not is_saved(spark, path):
        raise MissingInputError(
            f"No complete table is saved at {path}. Run its job first."
        )
    return spark.read.parquet(path)


def save_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Snappy-compressed Parquet table and read it back."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path, compression="snappy")
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def save_csv(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a directory of CSV files, each with a header, and read it back."""
    rows.write.mode("overwrite").options(**CSV_FORMAT).csv(path)
    return rows.sparkSession.read.options(**CSV_FORMAT).csv(
        path, rows.schema, mode="FAILFAST"
    )
