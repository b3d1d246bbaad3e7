"""Pack tokenised documents into fixed-capacity sequences by solving a cutting-stock problem.

Only documents longer than a sequence are split. The planner sees just a fixed-size histogram of
piece lengths. Pieces are then ranked within their length class, and each rank maps to a slot in
one of the planned patterns. Token ids are excluded from those shuffles.
"""

import math
from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunwake.llm.columns import temp_column_name, with_struct_fields, join_lookup
from sunwake.llm.cutting_stock import plan_bins
from sunwake.llm.tokens import TOKEN_ID_DTYPE
from sunwake.operators.reshape import create_small_df
from sunwake.sources.storage import materialize

# Lengths are rounded up into this many classes, one per row of the linear program.
LENGTH_CLASSES = 512


def cut_pieces(tokenized: DataFrame, capacity: int) -> DataFrame:
    """Split ``ids`` into pieces of ``capacity`` tokens plus a remainder, one row per piece.

    Each piece has its own ``ids``, ``start`` and ``length``, along with ``doc_tokens``, the token
    count of its document. Rows with null or empty ids are dropped.
    """
    bytes_per_id = TOKEN_ID_DTYPE.itemsize
    start_col = temp_column_name(tokenized)
    token_count = (F.length("ids") / bytes_per_id).cast("long")
    starts = F.when(
        token_count > 0, F.sequence(F.lit(0), token_count - 1, F.lit(capacity))
    )
    piece = F.struct(
        F.col(start_col).alias("start"),
        F.least(token_count - F.col(start_col), F.lit(capacity)).alias("length"),
        F.substring(
            "ids",
            (bytes_per_id * F.col(start_col) + 1).cast("int"),
            bytes_per_id * capacity,
        ).alias("ids"),
        token_count.alias("doc_tokens"),
    )
    return with_struct_fields(
        tokenized.withColumn(start_col, F.explode(starts)), piece
    ).drop(start_col)


def _rank_pieces(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Assign zero-based ranks within each length class, in an order determined by ``draw``.

    To handle skew, a class of n pieces is salted into about sqrt(n) buckets. This keeps both the
    per-bucket window and the running total over buckets small, even if most pieces have one length.
    """
    bucket_counts = F.lit(
        [math.isqrt(histogram.get(size, 0)) + 1 for size in range(LENGTH_CLASSES + 1)]
    )
    salted = pieces.withColumn("strand", F.pmod("draw", bucket_counts[F.col("size")]))
    running_total = F.sum("count").over(Window.partitionBy("size").orderBy("strand"))
    bucket_sizes = salted.groupBy("size", "strand").count()
    offsets = bucket_sizes.select(
        "size", "strand", (running_total - F.col("count")).alias("before")
    )
    local_rank = F.row_number().over(
        Window.partitionBy("size", "strand").orderBy("draw", "piece")
    )
    return salted.join(offsets, ["size", "strand"]).withColumn(
        "rank", F.col("before") + local_rank - 1
    )


def _places(histogram: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Return the rank range and target sequences for each size in each packing pattern."""
    placements = []
    next_rank = Counter()
    next_sequence = 0
    for pattern, repeats in plan_bins(histogram, capacity):
        for size, count in pattern.items():
            first_rank = next_rank[size]
            next_rank[size] += count * repeats
            placements.append(
                (size, first_rank, next_rank[size], next_sequence, repeats)
            )
        next_sequence += repeats
    return placements


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece from ``cut_pieces`` a ``sequence_id`` and an ``offset`` in that sequence.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. Every row is
    placed exactly once, including duplicates and rows with a null ``doc_id``. The layout is
    deterministic, except that pieces with the same id, start and length may swap positions. Other
    columns pass through unless an output column has the same name. Empty input produces empty output.
    """
    piece_id_col = temp_column_name(pieces)
    materialized = materialize(
        pieces.withColumn(piece_id_col, F.monotonically_increasing_id())
    )
    num_classes = min(LENGTH_CLASSES, capacity)
    piece_metadata = materialized.select(
        F.col(piece_id_col).alias("piece"),
        "length",
        F.ceil(F.col("length") * num_classes / capacity).cast("int").alias("size"),
        F.xxhash64("doc_id", "start", "length").alias("draw"),
    )
    histogram = dict(piece_metadata.groupBy("size").count().collect())
    if not histogram.keys() <= set(range(1, num_classes + 1)):
        raise ValueError(f"Every piece must have 1 to {capacity} tokens.")
    # A plan has at most a few patterns per length class, regardless of the number of pieces.
    placements = create_small_df(
        pieces.sparkSession,
        _places(histogram, num_classes),
        "size int, first_rank long, end_rank long, first_sequence long, repeats long",
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
    layout = (
        _rank_pieces(piece_metadata, histogram)
        .join(F.broadcast(placements), "size")
        .where("first_rank <= rank AND rank < end_rank")
        .withColumn(
            "sequence_id", F.expr("first_sequence + (rank - first_rank) % repeats")
        )
        .withColumn("offset", F.sum("length").over(sequence_window) - F.col("length"))
        .select(F.col("piece").alias(piece_id_col), "sequence_id", "offset")
    )
    return join_lookup(materialized, layout, [piece_id_col]).drop(piece_id_col)


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``capacity`` and the piece offsets."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(pad_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little"))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            F.rpad(
                concatenated_ids, F.lit(TOKEN_ID_DTYPE.itemsize * capacity), padding
            ).alias("ids"),
            "n_tokens",
            F.col("parts.offset").alias("offsets"),
            F.col("parts.doc_id").alias("doc_ids"),
        )
    )
