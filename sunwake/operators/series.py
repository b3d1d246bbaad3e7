"""Ordered window computations on series of any length.

A plain window processes a whole series in one task, which fails when the data is skewed toward
one station or there is no partition key. This module splits long series into blocks of similar
size and runs windows per block. Data crosses block boundaries in two ways:

* for trailing frames, the rows just before a boundary are replicated to the next block;
* for running totals and interpolation, one summary row per block is broadcast.

Boundaries are chosen from a sample of the sort keys, as in a range partitioner. They only affect
load balancing: any choice of boundaries gives the same result. They use the full composite sort
key, so even a single hot timestamp is spread over many blocks.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from sunwake.operators.reshape import computed
from sunwake.operators.rolling import RollingStatistic, append_rolling
from sunwake.schema import double_columns_ddl

BLOCKS_PER_PARTITION = 4
MIN_BLOCK_ROWS = 4096
MAX_BLOCK_ROWS = 4_000_000
# Boundaries and block summaries are sent to every task, so beyond this cap block size grows instead.
MAX_BLOCKS = 200_000
SAMPLES_PER_BLOCK = 16
SAMPLES_PER_TASK = 200_000

# Block 0 holds all unsplit series. An overlap row is a copy replicated to the next block.
_BLOCK = "_block"
_IS_OVERLAP = "_borrowed"


@dataclass(frozen=True)
class BlockedSeries:
    """Series partitioned into blocks. Create with ``of``, chain methods, then read ``rows``."""

    blocked: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_cut: bool
    # The same rows before the shuffle, or None if they are deduplicated after it.
    unshuffled: DataFrame | None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: str | None,
        order: Sequence[str],
        *,
        reach: int = 0,
        drop_copies: bool = False,
        read_twice: bool = False,
        block_rows: int | None = None,
    ) -> BlockedSeries:
        """Build one series per value of ``key``, or a single series if it is None.

        ``order`` must be non-null and unique within a series. With ``drop_copies``, rows that tie
        on it are treated as redeliveries and deduplicated without an extra shuffle.
        ``reach`` is the maximum lookback, in rows, for ``trailing`` and ``rolling``. ``read_twice``
        lets block summaries reuse the shuffle, which then includes every column of ``rows``.
        """
        keys = (key,) if key else ()
        sort_keys_df = rows.select(*keys, *order)
        boundaries, has_duplicate_skew = _choose_block_boundaries(
            sort_keys_df, keys, reach, block_rows
        )
        if drop_copies and has_duplicate_skew:
            rows, drop_copies = rows.distinct(), False
        assigned_df = _place(rows, sort_keys_df.schema, key, boundaries)
        series = cls(
            assigned_df,
            keys,
            tuple(order),
            bool(boundaries),
            None if drop_copies else assigned_df,
        )
        blocked_df = assigned_df.repartition(*series._block_id)
        if series.is_cut and read_twice:
            blocked_df = _force_shuffle_reuse(blocked_df)
        if drop_copies:
            is_first = F.rank().over(series._window) == F.row_number().over(
                series._window
            )
            blocked_df = (
                blocked_df.withColumn("_first", is_first).where("_first").drop("_first")
            )
        return replace(series, blocked=blocked_df)

    @property
    def rows(self) -> DataFrame:
        """The result with all columns added so far, excluding overlap rows."""
        return self._own_rows.drop(_BLOCK, _IS_OVERLAP)

    @property
    def _own_rows(self) -> DataFrame:
        return self.blocked.where(f"NOT {_IS_OVERLAP}")

    @property
    def _block_id(self) -> list[str]:
        """Partition columns. Spark prunes a constant block from window keys and would reshuffle."""
        return [*self.keys, _BLOCK] if self.is_cut or not self.keys else list(self.keys)

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._block_id).orderBy(*self.order)

    @property
    def _sorted(self) -> DataFrame:
        return self.blocked.sortWithinPartitions(*self._block_id, *self.order)

    def with_columns(self, columns: Mapping[str, Column]) -> BlockedSeries:
        """Add row-level columns. Adding them here keeps them out of the shuffle and sort."""
        return replace(self, blocked=self._sorted.withColumns(dict(columns)))

    def trailing(
        self,
        sources: Iterable[str],
        steps: Iterable[int],
        columns: Mapping[str, Column],
    ) -> BlockedSeries:
        """Add columns that use ``lag_value`` on the source columns, at most ``reach`` rows back.

        Spark scans a block once per lag expression, so the sources are lagged as a single struct.
        """
        if not columns:
            return self
        lags = {
            f"_back_{offset}": F.lag("_values", offset).over(self._window)
            for offset in steps
        }
        lagged_df = self.blocked.withColumn("_values", F.struct(*sources)).withColumns(
            lags
        )
        return replace(
            self, blocked=lagged_df.withColumns(dict(columns)).drop("_values", *lags)
        )

    def rolling(self, statistics: Mapping[str, RollingStatistic]) -> BlockedSeries:
        """Add rolling means and standard deviations within ``reach``. Must be last in a chain."""
        if not statistics:
            return self
        rolling_df = self._sorted.mapInArrow(
            partial(append_rolling, statistics, self._block_id),
            f"{self.blocked.schema.toNullable().toDDL()}, {double_columns_ddl(statistics)}",
        )
        return replace(self, blocked=rolling_df)

    def numbered(self, name: str) -> BlockedSeries:
        """Add a consecutive, 1-based row number within each series."""
        return self.running_totals({name: "1L"})

    def running_totals(self, expressions: Mapping[str, str]) -> BlockedSeries:
        """Add a cumulative sum column for each named non-null integer expression.

        Expressions must use the columns passed to ``of``, so blocks can be summed pre-shuffle.
        """
        cumulative_window = self._window.rowsBetween(Window.unboundedPreceding, 0)
        sums = {
            name: F.expr(f"sum(if({_IS_OVERLAP}, 0, {expr}))")
            for name, expr in expressions.items()
        }
        totals_df = self.blocked.withColumns(
            {name: sums[name].over(cumulative_window) for name in sums}
        )
        if not self.is_cut:
            return replace(self, blocked=totals_df)
        named_sums = [expr.alias(name) for name, expr in sums.items()]
        offsets = {name: F.sum(name).over(self._other_blocks()) for name in sums}
        if self.unshuffled is None:
            offsets_df = self._cut_blocks(self.blocked, *named_sums).withColumns(
                offsets
            )
        else:
            offsets_df = computed(
                self._cut_blocks(self.unshuffled, *named_sums).withColumns(offsets)
            )
        joined_df = self._with_block_values(
            totals_df, offsets_df, {"_before": F.struct(*sums)}
        )
        adjusted_totals = {
            name: F.col(name) + F.zeroifnull(f"_before.{name}") for name in sums
        }
        return replace(
            self,
            blocked=joined_df.withColumns(adjusted_totals).select(*totals_df.columns),
        )

    def _cut_blocks(self, rows: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate split series to one row per block, at most about ``MAX_BLOCKS`` rows."""
        return rows.where(f"{_BLOCK} > 0").groupBy(*self._block_id).agg(*aggregates)

    def _other_blocks(self, later: bool = False) -> WindowSpec:
        """Return a window over a series' preceding ``_cut_blocks``, or following if ``later``."""
        window = Window.partitionBy(*self.keys).orderBy(
            F.desc(_BLOCK) if later else _BLOCK
        )
        return window.rowsBetween(Window.unboundedPreceding, -1)

    def _with_block_values(
        self, rows: DataFrame, summary_df: DataFrame, values: Mapping[str, Column]
    ) -> DataFrame:
        lookup_df = summary_df.withColumns(dict(values)).select(
            *self._block_id, *values
        )
        return rows.join(F.broadcast(lookup_df), self._block_id, "left")

    def interpolated(self, columns: Sequence[str]) -> BlockedSeries:
        """Linearly interpolate nulls by row position. Nulls at either end take the nearest value."""
        if not columns:
            return self
        indexed_df = self._own_rows.withColumn("_at", F.row_number().over(self._window))
        indexed_df = indexed_df.withColumns(
            {f"{name}_at": F.expr(f"if({name} IS NULL, NULL, _at)") for name in columns}
        )
        tracked_columns = [*columns, *(f"{name}_at" for name in columns)]
        cumulative_window = self._window.rowsBetween(Window.unboundedPreceding, 0)
        neighbors = {}
        for name in tracked_columns:
            neighbors[f"before_{name}"] = F.last(name, ignorenulls=True).over(
                cumulative_window
            )
            # Use lead: an unbounded following frame would be recomputed for every row.
            neighbors[f"after_{name}"] = F.expr(f"lead({name}) IGNORE NULLS").over(
                self._window
            )
        neighbors_df = indexed_df.withColumns(neighbors)
        if self.is_cut:
            block_neighbors = self._values_around_blocks(indexed_df, columns)
            neighbors_df = self._with_block_values(
                neighbors_df, *block_neighbors
            ).withColumns(
                {name: F.expr(f"coalesce({name}, outer_{name})") for name in neighbors}
            )
        filled_df = neighbors_df.withColumns(
            {name: _interpolate_linear(name) for name in columns}
        )
        return replace(self, blocked=filled_df.select(*self.blocked.columns))

    def _values_around_blocks(
        self, indexed_df: DataFrame, columns: Sequence[str]
    ) -> tuple[DataFrame, dict[str, Column]]:
        """Return block summaries and columns for the nearest non-null values around each block.

        Their positions are relative to the start of the block, like its own row positions.
        """
        aggregates = ["count(*) AS _rows"]
        for name in columns:
            aggregates += [
                f"min({name}_at) AS after_{name}_at",
                f"min_by({name}, {name}_at) AS after_{name}",
                f"max({name}_at) AS before_{name}_at",
                f"max_by({name}, {name}_at) AS before_{name}",
            ]
        summary_df = self._cut_blocks(indexed_df, *map(F.expr, aggregates))
        windows = {
            "before": self._other_blocks(),
            "after": self._other_blocks(later=True),
        }
        summary_df = summary_df.withColumn(
            "_start", F.zeroifnull(F.sum("_rows").over(windows["before"]))
        )
        neighbors = {}
        for side, window in windows.items():
            for endpoint in (f"{side}_{name}" for name in columns):
                position = F.expr(f"last(_start + {endpoint}_at, true)").over(window)
                neighbors[f"outer_{endpoint}_at"] = position - F.col("_start")
                neighbors[f"outer_{endpoint}"] = F.last(
                    endpoint, ignorenulls=True
                ).over(window)
        return summary_df, neighbors


def _force_shuffle_reuse(shuffled_df: DataFrame) -> DataFrame:
    """Add a no-op filter that makes all branches of a plan reuse the same shuffle.

    Spark only reuses an exchange that is identical across branches, but predicate pushdown and
    column pruning make them differ. A partition-dependent filter that references every column
    blocks both optimizations. Its first operand is always true, so the second is never evaluated.
    """
    return shuffled_df.where(
        (F.spark_partition_id() >= 0) | (F.length(F.to_json(F.struct("*"))) > 0)
    )


def lag_value(source: str, steps: int) -> Column:
    """Return ``source`` lagged ``steps`` rows in ``BlockedSeries.trailing``, not skipping nulls."""
    return F.expr(f"_back_{steps}.{source}")


def _interpolate_linear(name: str) -> Column:
    before, after = f"before_{name}", f"after_{name}"
    interpolated = f"{before} + ({after} - {before}) * (_at - {before}_at) / ({after}_at - {before}_at)"
    return F.expr(f"coalesce({name}, {interpolated}, {before}, {after})")


def _choose_block_boundaries(
    sort_keys_df: DataFrame, keys: Sequence[str], reach: int, block_rows: int | None
) -> tuple[list[Row], bool]:
    """Choose two ascending sort keys per split: the overlap start and the split point.

    Each overlap spans ``reach`` sampled keys, hence at least as many rows. Large samples are ranked
    per range partition. Also return whether the duplicates of a single row would fill a block.
    """
    row_count = sort_keys_df.count()
    if block_rows is None:
        num_partitions = int(
            sort_keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        target_rows = math.ceil(row_count / (BLOCKS_PER_PARTITION * num_partitions))
        block_rows = max(
            MIN_BLOCK_ROWS, min(MAX_BLOCK_ROWS, target_rows), row_count // MAX_BLOCKS
        )
    if row_count <= block_rows:
        return [], False
    stride = max(min(SAMPLES_PER_BLOCK * (reach + 1), block_rows), reach + 1)
    fraction = min(1.0, stride / block_rows)
    window = Window.partitionBy("_range", *keys).orderBy(*sort_keys_df.columns)
    candidates = (
        sort_keys_df.sample(fraction, seed=0)
        .dropna()
        .repartitionByRange(
            math.ceil(fraction * row_count / SAMPLES_PER_TASK), *sort_keys_df.columns
        )
        .groupBy(*sort_keys_df.columns)
        .agg(F.expr(f"count(*) > {stride} AS _hot"))
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_rank", F.row_number().over(window))
        .withColumn("_cut", F.struct(*sort_keys_df.columns))
        .withColumn("_overlap", F.lag("_cut", reach).over(window))
        .where(f"_hot OR _rank % {stride} = 0")
        .collect()
    )
    splits = sorted(
        (row["_overlap"], row["_cut"])
        for row in candidates
        if row["_rank"] % stride == 0
    )
    return [boundary for split in splits for boundary in split], any(
        row["_hot"] for row in candidates
    )


def _sort_keys_literal(boundaries: Sequence[Row], key_schema: StructType) -> Column:
    """Build an array literal of sort keys, using JSON to pass thousands in a single JVM call."""
    keys_json = json.dumps(
        [boundary.asDict() for boundary in boundaries],
        default=lambda ts: ts.isoformat(),
    )
    return F.from_json(F.lit(keys_json), ArrayType(key_schema), {"mode": "FAILFAST"})


def _place(
    rows: DataFrame, key_schema: StructType, key: str | None, boundaries: list[Row]
) -> DataFrame:
    """Assign each row to a block and replicate overlap rows to the next block.

    A row's zone is the number of boundaries at or before it; odd zones are overlaps. It is found by
    binary search, with one projection per step holding only the boundaries reachable at that step.
    """
    if not boundaries:
        return rows.withColumns({_BLOCK: F.lit(0), _IS_OVERLAP: F.lit(False)})
    is_split = (
        F.col(key).isin(*{boundary[key] for boundary in boundaries})
        if key
        else F.lit(True)
    )
    sort_key = F.struct(*key_schema.names)
    zoned_df = rows.withColumns(
        {"_cut": is_split, "_place": sort_key, "_zone": F.lit(0)}
    )
    for step in (2**power for power in reversed(range(len(boundaries).bit_length()))):
        midpoints = _sort_keys_literal(boundaries[step - 1 :: 2 * step], key_schema)
        in_upper_half = F.get(
            midpoints, F.shiftright("_zone", step.bit_length())
        ) <= F.col("_place")
        increment = F.when(F.col("_cut") & in_upper_half, step).otherwise(0)
        zoned_df = zoned_df.withColumn("_zone", F.col("_zone") + increment)
    overlap_expr = (
        f"explode(if(_zone % 2 = 1, array(false, true), array(false))) AS {_IS_OVERLAP}"
    )
    block_expr = f"int(_cut) + shiftright(_zone, 1) + int({_IS_OVERLAP}) AS {_BLOCK}"
    return zoned_df.selectExpr("*", overlap_expr).selectExpr(
        *rows.columns, block_expr, _IS_OVERLAP
    )
