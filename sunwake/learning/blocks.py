"""Feature vectors cached as NumPy blocks for iterative model training.

Each pass is a Spark job that computes fixed-size partial sums per block and merges them with a
tree reduction. The blocks are stored in an RDD because training can take hundreds of passes, and
query planning would cost more than each pass. Lost blocks are recomputed from their lineage.
"""

from __future__ import annotations

import itertools
import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame

from sunwake.errors import MissingInputError
from sunwake.functions.numbers import deterministic_uniform
from sunwake.sources.storage import shared_folder

MIN_PARTITION_ROWS = 20_000
MAX_PARTITION_ROWS = 1_000_000
REDUCE_FAN_IN = 32
UPDATES_PER_CHECKPOINT = 12

# An (n_features, n_samples) matrix and one uniform random value per sample.
Block = tuple[np.ndarray, np.ndarray]


def to_numpy_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays or byte strings to a matrix, one row each."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if pa.types.is_binary(vectors.type) or pa.types.is_large_binary(vectors.type):
        buffer = b"".join(vectors.to_numpy(zero_copy_only=False))
        return np.frombuffer(buffer, np.uint8).reshape(len(vectors), -1)
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_list_array(values: np.ndarray | pa.Array, length: int) -> pa.ListArray:
    """Convert a flat array to an Arrow column of lists of the given length."""
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, length, dtype=np.int32), values
    )


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Select values by flat index using NumPy's fastest mode. Indices must be in bounds."""
    return values.take(indices, mode="wrap")


def _pack_blocks(
    per_block: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in map(pa.concat_batches, itertools.batched(batches, per_block)):
        block = (
            np.ascontiguousarray(to_numpy_matrix(batch["vector"]).T),
            batch["draw"].to_numpy(),
        )
        yield pa.record_batch({"block": [pickle.dumps(block)]})


def _add_summaries(left: Any, right: Any) -> Any:
    return (
        tuple(map(_add_summaries, left, right))
        if isinstance(left, tuple)
        else left + right
    )


def _sum_partition(number: int, summaries: Iterator[Any]) -> Iterator[tuple[int, Any]]:
    for first in summaries:
        yield number, reduce(_add_summaries, summaries, first)


def _sort_partial_sums(sums: Iterator[tuple[int, Any]]) -> Iterator[Any]:
    """Sort shuffled sums by source partition index so floating-point rounding is deterministic."""
    return (partial_sum for _, partial_sum in sorted(sums, key=lambda pair: pair[0]))


def _balanced(rows: DataFrame, row_count: int) -> DataFrame:
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(parallelism, math.ceil(row_count / MIN_PARTITION_ROWS)),
        math.ceil(row_count / MAX_PARTITION_ROWS),
    )
    return rows.repartition(num_partitions, "draw").sortWithinPartitions("draw")


class CachedBlocks:
    """A DataFrame cached as NumPy blocks. Use it as a context manager to unpersist on exit.

    With ``balance``, an initial shuffle evens out partition sizes and makes the blocks independent
    of the input partitioning. The shuffle is worthwhile for training, but not for a few passes.
    """

    def __init__(
        self,
        rows: DataFrame,
        vector: Column,
        key_columns: Sequence[str],
        *,
        balance: bool = True,
        batches_per_block: int = 1,
    ):
        self.row_count = rows.count()
        if not self.row_count:
            raise MissingInputError("There are no samples to fit a model to.")
        shared_folder(rows.sparkSession)
        vectors_df = rows.select(
            vector.alias("vector"),
            deterministic_uniform(key_columns, "block").alias("draw"),
        )
        if balance:
            vectors_df = _balanced(vectors_df, self.row_count)
        blocks_df = vectors_df.mapInArrow(
            partial(_pack_blocks, batches_per_block), "block binary"
        )
        self._updates = 0
        self._cached: list[RDD] = []
        self._cache(blocks_df.rdd.map(lambda row: pickle.loads(row.block)))

    def __enter__(self) -> CachedBlocks:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for blocks in self._cached:
            blocks.unpersist()

    def _cache(self, blocks: RDD) -> None:
        self._cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))

    def total(
        self, summarize: Callable[[Any], Any], combine: Callable = _add_summaries
    ) -> Any:
        """Tree-reduce block summaries. By default, tuples add element-wise and lists concatenate."""
        blocks = self._cached[-1]
        depth = max(1, math.ceil(math.log(blocks.getNumPartitions(), REDUCE_FAN_IN)))
        result = blocks.map(summarize).treeReduce(combine, depth)
        self._release_older()
        return result

    def digest(
        self, summarize: Callable[[Any], Any], finalize: Callable[[Any], Any]
    ) -> Any:
        """Sum large summaries on the executors and collect only the result of ``finalize``."""
        sums = self._cached[-1].map(summarize).mapPartitionsWithIndex(_sum_partition)
        num_partitions = sums.getNumPartitions()
        while num_partitions > 1:
            num_partitions = math.ceil(num_partitions / REDUCE_FAN_IN)
            shuffled = sums.partitionBy(
                num_partitions, lambda number: number // REDUCE_FAN_IN
            )
            sums = shuffled.mapPartitions(_sort_partial_sums).mapPartitionsWithIndex(
                _sum_partition
            )
        (result,) = sums.values().map(finalize).collect()
        self._release_older()
        return result

    def table(
        self, block_to_rows: Callable[[Any], Iterator[tuple]], schema: str
    ) -> DataFrame:
        """Flat-map the blocks to rows and return them as a DataFrame."""
        return self._cached[-1].flatMap(block_to_rows).toDF(schema)

    def _release_older(self) -> None:
        while len(self._cached) > 1:
            self._cached.pop(0).unpersist()

    def update(self, transform: Callable[[Any], Any]) -> None:
        """Apply ``transform`` to every block, checkpointing periodically to truncate the lineage."""
        self._cache(self._cached[-1].map(transform))
        self._updates += 1
        if self._updates % UPDATES_PER_CHECKPOINT == 0:
            self._cached[-1].checkpoint()
