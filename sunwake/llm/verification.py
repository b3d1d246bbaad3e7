"""Verify LSH candidates by comparing their full n-gram sets, in tasks of bounded size.

Each node is assigned a centre: among the nodes it shares a bucket with, the one with the largest
total bucket size. Nodes with the same centre form a cluster. Members of a large cluster are first
compared with the centre only. Those highly similar to it form a core, and are known to be linked
without pairwise comparison. Near-duplicates of a template therefore take linear time, however
many there are.

A cluster's core is one group, and its remaining nodes are another. When groups share a bucket, the
nodes involved are hash-partitioned into blocks, and each pair of blocks is compared in one tile.
A node pair belongs to a single tile, however many bands it shares. Buckets are not capped, so work
outside the cores is quadratic in bucket size, but it is distributed over many tiles, which return
counts and a spanning forest.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from sunwake.llm.minhash import NGramBitsets, SimilaritySettings, hash_word_ngrams
from sunwake.operators.reshape import join_lookup
from sunwake.sources.storage import materialize

# Each node counts as at least this many n-grams, which also limits the number of nodes per block.
MIN_NODE_GRAMS = 256
MIN_BLOCK_GRAMS = 1 << 14
TILES_PER_PARTITION = 3
# Below this cluster size, comparing all pairs is cheaper than finding a core.
MIN_FOLLOWERS = 64
EDGE_SCHEMA = "node long, other long, links long"
PAIR_SCHEMA = "doc_id long, other_id long, jaccard double"


def _iter_similar_rows(
    tile: pa.Table, settings: SimilaritySettings
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each row index in the tile's low block, its matching rows and their similarities."""
    ngram_sets = NGramBitsets(*hash_word_ngrams(tile["text"], settings.gram))
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    block, low, high = (tile[name].to_numpy() for name in ("block", "low", "high"))
    high_rows = np.flatnonzero(block == high)
    for row in np.flatnonzero(block == low):
        other_rows = high_rows[row + 1 :] if low[0] == high[0] else high_rows
        candidates = other_rows[(bands[other_rows] == bands[row]).any(axis=1)]
        similarities = ngram_sets.jaccard(row, candidates)
        is_match = similarities >= settings.threshold
        yield row, candidates[is_match], similarities[is_match]


def _summarize_tile(tile: pa.Table, settings: SimilaritySettings) -> pa.Table:
    """Return each linked node's count of linked documents and its component's minimum node ID."""
    nodes = tile["node"].to_numpy()
    doc_counts = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    component_ids = nodes.copy()
    for row, matches, _ in _iter_similar_rows(tile, settings):
        link_counts[row] += doc_counts[matches].sum()
        link_counts[matches] += doc_counts[row]
        if (component_ids[matches] != component_ids[row]).any():
            merged_ids = np.append(component_ids[matches], component_ids[row])
            component_ids[np.isin(component_ids, merged_ids)] = merged_ids.min()
    return pa.table(
        {"node": nodes, "other": component_ids, "links": link_counts}
    ).filter(link_counts > 0)


def _list_tile_pairs(tile: pa.Table, settings: SimilaritySettings) -> pa.Table:
    """Return the matching pairs in a tile, identifying each node by its first document."""
    if not (results := list(_iter_similar_rows(tile, settings))):
        return pa.table({})
    rows, matches, similarities = zip(*results, strict=True)
    pair_indices = np.repeat(rows, list(map(len, matches))), np.concatenate(matches)
    columns = [*map(tile["doc_id"].take, pair_indices), np.concatenate(similarities)]
    return pa.table(columns, ["doc_id", "other_id", "jaccard"])


def _filter_near_centre(block: pa.Table, ngram_size: int, closeness: float) -> pa.Table:
    ngram_sets = NGramBitsets(*hash_word_ngrams(block["text"], ngram_size))
    is_centre = block["is_centre"].to_numpy()
    similarities = ngram_sets.jaccard(is_centre.argmax(), np.arange(len(block)))
    return block.select(["node"]).filter(~is_centre & (similarities >= closeness))


class CandidateVerifier:
    """Finds similar pairs in ``candidates``, a materialized DataFrame with one row per ``node``.

    Each row has the node's ``text``, ``doc_id``, ``copies`` and signature, the ``buckets`` it
    shares with other nodes, and the total size of those buckets as ``crowd``.
    """

    def __init__(self, candidates: DataFrame, settings: SimilaritySettings):
        self._similarity = settings
        band_count = candidates.count() * settings.banding.bands
        self._store = partial(materialize, narrow_rows=band_count)
        self._texts = candidates.select("node", "doc_id", "copies", "bands", "text")
        members = candidates.select(
            "node",
            "copies",
            F.greatest("grams", F.lit(MIN_NODE_GRAMS)).alias("weight"),
            F.struct("crowd", "digest", "node").alias("standing"),
            F.explode("buckets").alias("bucket"),
        )
        bucket_centres = members.groupBy("bucket").agg(
            F.max("standing").alias("leading")
        )
        self._nodes = self._store(
            join_lookup(members, bucket_centres, ["bucket"])
            .groupBy("node", "copies", "weight")
            .agg(
                F.max("leading").node.alias("centre"),
                F.collect_list("bucket").alias("buckets"),
            )
        )

    def counted_edges(self) -> DataFrame:
        """Return ``(node, other)`` edges that span the connected components, with link counts.

        Summing ``links`` per node gives its total link count. By the triangle inequality, two nodes
        within half the maximum Jaccard distance of a centre are linked to each other.
        """
        return self._edges(closeness=(1 + self._similarity.threshold) / 2)

    def spanning_edges(self) -> DataFrame:
        """Return edges that span the connected components.

        Only connectivity matters here, so a core can include every node linked to its centre.
        """
        return self._edges(closeness=self._similarity.threshold).drop("links")

    def pairs(self) -> DataFrame:
        """Return every matching pair with its Jaccard similarity."""
        settings = self._similarity
        nodes = self._nodes.withColumn("in_core", F.lit(False))
        return self._tiles(nodes).applyInArrow(
            lambda tile: _list_tile_pairs(tile, settings), PAIR_SCHEMA
        )

    def _edges(self, closeness: float) -> DataFrame:
        settings = self._similarity
        nodes = self._store(self._with_cores(closeness))
        core_nodes = nodes.where("in_core")
        core_sizes = core_nodes.groupBy("centre").agg(F.sum("copies").alias("size"))
        core_edges = join_lookup(core_nodes, core_sizes, ["centre"]).selectExpr(
            "node", "centre", "size - copies"
        )
        tiles = self._tiles(nodes)
        tile_edges = tiles.applyInArrow(
            lambda tile: _summarize_tile(tile, settings), EDGE_SCHEMA
        )
        return materialize(tile_edges.union(core_edges))

    def _with_cores(self, closeness: float) -> DataFrame:
        """Set ``in_core`` for large-cluster nodes with similarity to centre >= ``closeness``."""
        ngram_size = self._similarity.gram
        num_blocks = F.sum("weight") / self._similarity.block_grams
        clusters = self._nodes.groupBy("centre").agg(
            F.ceil(num_blocks).alias("parts"), F.count("*").alias("followers")
        )
        block = F.xxhash64("centre", F.pmod(F.xxhash64("node"), "parts")).alias("block")
        core_nodes = (
            join_lookup(
                self._nodes, clusters.where(f"followers >= {MIN_FOLLOWERS}"), ["centre"]
            )
            .select(
                block,
                F.expr("stack(2, node, false, centre, true) AS (node, is_centre)"),
            )
            .distinct()
            .join(self._texts.select("node", "text"), "node")
            .groupBy("block")
            .applyInArrow(
                lambda table: _filter_near_centre(table, ngram_size, closeness),
                "node long",
            )
        )
        flagged = self._nodes.join(
            core_nodes.withColumn("in_core", F.lit(True)), "node", "left"
        )
        return flagged.fillna({"in_core": False})

    def _tiles(self, nodes: DataFrame) -> GroupedData:
        """Group nodes and their texts by block pair, including blocks paired with themselves."""
        assignments = self._store(_seats(nodes))
        weights = assignments.groupBy("side", "facing").agg(
            F.sum("weight").alias("own")
        )
        other_weights = weights.toDF("facing", "side", "other")
        group_pairs = self._store(weights.join(other_weights, ["side", "facing"]))
        block_size = self._block_grams(group_pairs)
        own_part = F.pmod(F.xxhash64("node"), F.ceil(F.col("own") / block_size))
        other_parts = F.sequence(F.lit(0), F.ceil(F.col("other") / block_size) - 1)
        block_ids = F.xxhash64("side", own_part), F.xxhash64("facing", "other_part")
        tile_columns = {
            "block": block_ids[0],
            "low": F.least(*block_ids),
            "high": F.greatest(*block_ids),
        }
        return (
            assignments.join(group_pairs, ["side", "facing"])
            .join(self._texts, "node")
            .withColumn("other_part", F.explode(other_parts))
            .withColumns(tile_columns)
            .select(*self._texts.columns, *tile_columns)
            .groupBy("low", "high")
        )

    def _block_grams(self, group_pairs: DataFrame) -> int:
        """Return the n-grams per block: the maximum, reduced if it would leave partitions idle."""
        total_cost = group_pairs.agg(
            F.sum(F.col("own").cast("double") * F.col("other") / 2)
        ).first()[0]
        num_partitions = int(
            group_pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        balanced_size = math.isqrt(
            int(total_cost or 0) // (TILES_PER_PARTITION * num_partitions)
        )
        return min(self._similarity.block_grams, max(MIN_BLOCK_GRAMS, balanced_size))


def _seats(nodes: DataFrame) -> DataFrame:
    """Return each node and its group (``side``), once per group to compare with (``facing``).

    A node is only compared with groups that appear in one of its buckets.
    """
    group_id = F.xxhash64("centre", "in_core").alias("side")
    members = nodes.select(
        "node", "weight", "in_core", group_id, F.explode("buckets").alias("bucket")
    )
    bucket_groups = members.groupBy("bucket", F.col("side").alias("facing")).count()
    assignments = members.join(bucket_groups, "bucket").where(
        "side != facing OR (count > 1 AND NOT in_core)"
    )
    return assignments.select("node", "weight", "side", "facing").distinct()
