"""Shared DataFrame helpers for joins, reshaping and deduplication."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BROADCAST_ROWS = 200_000
HOT_KEY_ROWS = 50_000
SAMPLES_PER_HOT_KEY = 50


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so reading it starts no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def computed(summary: DataFrame) -> DataFrame:
    """Materialize a bounded-size summary on the driver to avoid rescanning its source."""
    return summary.sparkSession.createDataFrame(summary.toArrow(), summary.schema)


def with_totals(summary: DataFrame, **totals: str) -> DataFrame:
    """Add global aggregates to each row of a bounded-size summary."""
    agg_exprs = (f"{total} AS {name}" for name, total in totals.items())
    totals_df = summary.selectExpr(
        "sort_array(collect_list(struct(*))) AS _rows", *agg_exprs
    )
    return totals_df.select(F.inline("_rows"), *totals)


def broadcast_if_small(rows: DataFrame, known_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow table if its row count allows; otherwise leave it to shuffle."""
    count = rows.count() if known_count is None else known_count
    return F.broadcast(rows) if count <= MAX_BROADCAST_ROWS else rows


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with one row per key, allowing Spark to split skewed join keys.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
    which a lookup just aggregated on the keys does not. An extra hash join key forces that shuffle.
    """
    lookup_keys = {
        f"_found_{name}": F.col(name).cast(rows.schema[name].dataType) for name in keys
    }
    key_conditions = [
        F.col(name) == F.col(lookup_key)
        for name, lookup_key in zip(keys, lookup_keys, strict=True)
    ]
    join_conditions = [F.xxhash64(*keys) == F.xxhash64(*lookup_keys), *key_conditions]
    joined_df = rows.join(
        lookup_df.withColumns(lookup_keys).drop(*keys), join_conditions, how
    )
    return joined_df.select(*keys, *joined_df.drop(*keys, *lookup_keys).columns)


def melt(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns into rows of ``slot`` (the column index) and ``value``, including nulls.

    Grouping by ``slot`` profiles any number of columns with one narrow aggregation.
    """
    values_sql = ", ".join(f"double({name})" for name in columns)
    # Build the array in a separate projection to keep the explode narrow enough for codegen.
    # With a non-outer explode, Spark would build it a second time to check that it is not empty.
    array_df = rows.selectExpr(*keep, f"array({values_sql}) AS _cells")
    return array_df.selectExpr(*keep, "posexplode_outer(_cells) AS (slot, value)")


def slot_to_column_name(columns: Sequence[str], slot: str = "slot") -> Column:
    """Map a slot index from ``melt`` back to its column name."""
    names = ", ".join(f"'{name}'" for name in columns)
    return F.expr(f"array({names})[{slot}]")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return the first full row per key by ``order``, plus any aliased per-key aggregates.

    Uses an aggregation, so hot keys are reduced map-side before the shuffle.
    """
    value_columns = [name for name in rows.columns if name not in (*keys, *order)]
    deduped_df = rows.groupBy(*keys).agg(
        F.min(F.struct(*order, *value_columns)).alias("first"), *agg_exprs
    )
    return deduped_df.select(*keys, "first.*", *deduped_df.columns[len(keys) + 1 :])


def sorted_first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate like ``first_per_key`` and sort by the keys, in one range-partitioned shuffle.

    Rows are pre-aggregated only if sampling detects a hot key.
    """
    sample_df = rows.select(*keys).sample(SAMPLES_PER_HOT_KEY / HOT_KEY_ROWS, seed=0)
    if (
        not sample_df.groupBy(*keys)
        .count()
        .where(F.col("count") > SAMPLES_PER_HOT_KEY)
        .isEmpty()
    ):
        rows = first_per_key(rows, keys, order).select(*rows.columns)
    is_first = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) == 1
    deduped_df = (
        rows.repartitionByRange(*keys).withColumn("_first", is_first).where("_first")
    )
    return deduped_df.drop("_first").sortWithinPartitions(*keys)


def top_n(rows: DataFrame, order: Sequence[Column | str], count: int) -> DataFrame:
    """Return the first ``count`` rows by ``order``, with a leading one-based ``position`` column."""
    top_rows = rows.orderBy(*order).limit(count).collect()
    ranked_rows = ((position, *row) for position, row in enumerate(top_rows, start=1))
    return create_small_df(
        rows.sparkSession, ranked_rows, f"position int, {rows.schema.toDDL()}"
    )
