"""Exact column percentiles without a global sort or collecting values into a single task.

Spark's ``percentile`` keeps every distinct value of a column in the memory of one task. Here the
first pass builds a coarse histogram, and each further pass subdivides only the buckets containing
a target rank, until they hold one distinct value. Every pass is a plain aggregation with a bounded
result, and a heavily repeated value is just one large count. Millions of rows take two passes, and
a trillion take about five.

Each task sorts a few Arrow batches at a time, which makes each bucket a contiguous run of values.
Spark then aggregates one row per run instead of one row per value.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of sub-buckets per split, reduced if a pass would exceed MAX_SUB_BUCKETS_PER_PASS.
FAN_OUT = 2**15
MAX_SUB_BUCKETS_PER_PASS = 2**19
MAX_BUFFERED_VALUES = 4_000_000
ARROW_BATCH_ROWS = 10_000

_BUCKET = np.dtype([("low", "f8"), ("high", "f8"), ("size", "i8")])

# Maps a column's sorted values to the values to count and their non-decreasing bucket keys.
_BucketFunction = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def _coarse_buckets(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all values and their bucket keys, rounded to 8 significant bits by Veltkamp splitting.

    This gives 128 buckets per power of two, regardless of a column's scale. Casting through
    float32 bounds the exponent range.
    """
    clamped = np.fmin(np.fmax(values, -1e38), 1e38).astype(np.float32).astype(float)
    scaled = clamped * (2**45 + 1)
    return values, scaled - (scaled - clamped)


def _finer_buckets(
    low: float, high: float, size: int, fan_out: int, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values within one bucket and their sub-bucket keys."""
    in_range = values[
        values.searchsorted(low) : values.searchsorted(high, side="right")
    ]
    return in_range, (
        in_range
        if size <= fan_out
        else np.rint((in_range - low) / (high - low) * fan_out)
    )


def _summarize_bucket_runs(
    divisions: Sequence[tuple[int, _BucketFunction]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the bounds and size of each run of equal bucket keys. ``slot`` indexes ``divisions``."""
    column_indices = {column_index for column_index, _ in divisions}
    for chunk in batched(
        batches, math.ceil(MAX_BUFFERED_VALUES / ARROW_BATCH_ROWS / len(column_indices))
    ):
        table, runs = pa.Table.from_batches(chunk), []
        sorted_values = {
            index: np.sort(table[index].drop_null().to_numpy())
            for index in column_indices
        }
        for slot, (column_index, bucket_fn) in enumerate(divisions):
            values, buckets = bucket_fn(sorted_values[column_index])
            starts = np.flatnonzero(np.diff(buckets, prepend=-np.inf))
            sizes = np.diff(starts, append=len(values))
            bounds = values[starts], values[starts + sizes - 1]
            runs.append((np.full_like(sizes, slot), buckets[starts], *bounds, sizes))
        fields = list(map(np.concatenate, zip(*runs, strict=True)))
        yield pa.record_batch(fields, ["slot", "bucket", *_BUCKET.names])


class OrderStatistics:
    """Ranks and percentiles of finite numeric columns, ignoring nulls.

    The input is scanned once per pass, so use a materialized table rather than an expensive plan.
    """

    def __init__(self, rows: DataFrame, columns: Sequence[str], fan_out: int = FAN_OUT):
        self._rows = rows
        self._fan_out = fan_out
        histograms = self._tally([(column, _coarse_buckets) for column in columns])
        self._buckets = dict(zip(columns, histograms, strict=True))

    def count(self, column: str) -> int:
        """Return the number of non-null values in a column."""
        return int(self._buckets[column]["size"].sum())

    def count_outside(
        self, column: str, low: float | None, high: float | None
    ) -> tuple[int, int]:
        """Count values strictly below ``low`` and above ``high``, both returned by ``quantiles``."""
        buckets = self._buckets[column]
        if not len(buckets):
            return 0, 0
        sizes = buckets["size"]
        return int(sizes[buckets["high"] < low].sum()), int(
            sizes[buckets["low"] > high].sum()
        )

    def quantiles(
        self, probabilities: Sequence[float]
    ) -> dict[str, list[float | None]]:
        """Return each column's exact quantiles, interpolated at zero-based rank ``p * (n - 1)``."""
        exact_probabilities = [Fraction(str(p)) for p in probabilities]
        return self.at_ranks(
            {
                column: [p * (self.count(column) - 1) for p in exact_probabilities]
                for column in self._buckets
            }
        )

    def at_ranks(
        self, ranks: Mapping[str, Sequence[Fraction | int]]
    ) -> dict[str, list[float | None]]:
        """Return linearly interpolated values at zero-based ranks, or None for an empty column."""
        self._narrow(ranks, rank_error=0)
        return {
            column: [self._at(column, rank) for rank in ranks[column]]
            for column in ranks
        }

    def enclosing_range(
        self, lower_quantile: float, upper_quantile: float, rank_error: float
    ) -> dict[str, list[float | None]]:
        """Return bounds enclosing two quantiles, each at most ``rank_error * n`` ranks away.

        Refinement stops early, so the number of passes does not grow with the data.
        ``count_outside`` is exact for these bounds too.
        """
        ranks = {}
        for column in self._buckets:
            max_rank = self.count(column) - 1
            ranks[column] = [
                round(lower_quantile * max_rank),
                round(upper_quantile * max_rank),
            ]
        self._narrow(ranks, rank_error)
        return {
            column: [self._edge(column, low, "low"), self._edge(column, high, "high")]
            for column, (low, high) in ranks.items()
        }

    def _locate(self, column: str, rank: int) -> int:
        return int(
            np.searchsorted(self._buckets[column]["size"].cumsum(), rank, side="right")
        )

    def _edge(self, column: str, rank: int, side: str) -> float | None:
        buckets = self._buckets[column]
        return (
            float(buckets[side][self._locate(column, rank)]) if len(buckets) else None
        )

    def _at(self, column: str, rank: Fraction | int) -> float | None:
        lower = self._edge(column, math.floor(rank), "low")
        upper = self._edge(column, math.ceil(rank), "low")
        return lower if lower == upper else lower + (upper - lower) * float(rank % 1)

    def _too_wide(
        self, column: str, ranks: Sequence[Fraction | int], rank_error: float
    ) -> list[int]:
        """Return descending indices of buckets that contain a target rank and need subdividing."""
        buckets = self._buckets[column]
        if not len(buckets):
            return []
        needs_split = (buckets["low"] < buckets["high"]) & (
            buckets["size"] > rank_error * self.count(column)
        )
        integer_ranks = {
            round_fn(rank) for rank in ranks for round_fn in (math.floor, math.ceil)
        }
        bucket_indices = {self._locate(column, rank) for rank in integer_ranks}
        return sorted(
            (index for index in bucket_indices if needs_split[index]), reverse=True
        )

    def _narrow(
        self, ranks: Mapping[str, Sequence[Fraction | int]], rank_error: float
    ) -> None:
        while buckets_to_split := [
            (column, index)
            for column in ranks
            for index in self._too_wide(column, ranks[column], rank_error)
        ]:
            self._subdivide(buckets_to_split)

    def _subdivide(self, buckets_to_split: Sequence[tuple[str, int]]) -> None:
        """Split the given buckets into sub-buckets, in one pass over only the affected columns."""
        fan_out = min(
            self._fan_out, max(2, MAX_SUB_BUCKETS_PER_PASS // len(buckets_to_split))
        )
        ranges = (
            (column, self._buckets[column][index].tolist())
            for column, index in buckets_to_split
        )
        histograms = self._tally(
            [
                (column, partial(_finer_buckets, *bucket, fan_out))
                for column, bucket in ranges
            ]
        )
        for (column, index), sub_buckets in zip(
            buckets_to_split, histograms, strict=True
        ):
            buckets = self._buckets[column]
            self._buckets[column] = np.concatenate(
                [buckets[:index], sub_buckets, buckets[index + 1 :]]
            )

    def _tally(
        self, divisions: Sequence[tuple[str, _BucketFunction]]
    ) -> list[np.ndarray]:
        """Compute a sorted histogram for each (column, bucket function) pair."""
        if not divisions:
            return []
        columns = list(dict.fromkeys(column for column, _ in divisions))
        value_exprs = (
            f"double({column}) AS value_{index}" for index, column in enumerate(columns)
        )
        summarize_runs = partial(
            _summarize_bucket_runs,
            [(columns.index(column), bucket_fn) for column, bucket_fn in divisions],
        )
        table = (
            self._rows.selectExpr(*value_exprs)
            .mapInArrow(
                summarize_runs,
                "slot long, bucket double, low double, high double, size long",
            )
            .groupBy("slot", "bucket")
            .agg(
                *map(
                    F.expr,
                    ("min(low) AS low", "max(high) AS high", "sum(size) AS size"),
                )
            )
            .drop("bucket")
            .toArrow()
            .sort_by("low")
        )
        buckets = np.rec.fromarrays(
            [table[name].to_numpy() for name in _BUCKET.names], _BUCKET
        )
        if not np.isfinite([buckets["low"], buckets["high"]]).all():
            raise ValueError(
                "Percentiles need finite values; turn NaN and infinities into null."
            )
        slots = table["slot"].to_numpy()
        return [buckets[slots == slot] for slot in range(len(divisions))]
