"""Self-join of documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. Compute a signature for each text, and deduplicate identical word sequences into one node.
2. Shuffle on band hashes to find candidates: nodes that share a bucket with another node.
3. Fetch the texts of candidates only, so ``CandidateVerifier`` can compare their full n-gram sets.
4. Cluster the documents by the connected components of the verified matches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunwake.llm.batches import per_text
from sunwake.llm.columns import quoted, sanitize_text, with_struct_fields
from sunwake.llm.components import connected_components
from sunwake.llm.minhash import SimilaritySettings
from sunwake.llm.verification import CandidateVerifier
from sunwake.operators.reshape import join_lookup
from sunwake.sources.storage import materialize

SIGNATURE_SCHEMA = "digest binary, grams long, bands array<long>"
# Non-null join key back to the source rows. It sorts by id with nulls last.
ROW_KEY_COLUMNS = ["unnamed", "id", "text_hash"]


class JaccardJoin:
    """Find near-duplicate documents. The input is re-read and must not change between reads.

    Words are split on whitespace, and case is ignored. A text of fewer than ``gram`` words is one
    n-gram. Null, empty and blank texts match one another and nothing else. Texts of any length are
    compared in full. Repeated rows are treated like any other duplicates, null ids sort last, and
    the text hash breaks ties between equal ids. Other columns do not affect matching, whatever
    their names, and empty input gives empty results.
    """

    def __init__(
        self, docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
    ):
        self._rows = docs.select(
            F.col("doc_id").isNull().alias("unnamed"),
            F.zeroifnull(F.col("doc_id").cast("long")).alias("id"),
            F.xxhash64("text").alias("text_hash"),
            sanitize_text().alias("text"),
            F.struct(*map(quoted, docs.columns)).alias("whole"),
        )
        signature = per_text(settings.sign, F.col("text"), SIGNATURE_SCHEMA)
        self._signed = materialize(
            with_struct_fields(self._rows.drop("whole"), signature).drop("text")
        )
        self._count = self._signed.count()
        band_count = self._count * settings.banding.bands
        self._nodes = materialize(
            self._signed.groupBy("digest", "grams", "bands")
            .agg(
                F.min(F.struct(*ROW_KEY_COLUMNS)).alias("first"),
                F.count("*").alias("copies"),
            )
            .withColumn("node", F.monotonically_increasing_id()),
            band_count,
        )
        self._verification = CandidateVerifier(
            materialize(self._candidates(), band_count), settings
        )

    def classes(self) -> DataFrame:
        """Return each row's ``doc_id``, ``class_id`` and number of matching rows, ``n_links``.

        ``class_id`` is the smallest ``doc_id`` in the connected component, or null if all are null.
        """
        edges = self._verification.counted_edges()
        link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        nodes = self._with_leaders(edges).join(link_counts, "node", "left")
        return join_lookup(self._signed, nodes, ["digest"]).selectExpr(
            "if(unnamed, NULL, id) AS doc_id",
            "if(leader.unnamed, NULL, leader.id) AS class_id",
            "zeroifnull(links) + copies - 1 AS n_links",
        )

    def pairs(self) -> DataFrame:
        """Return each matching pair of distinct texts once, with its ``jaccard`` similarity.

        Each text is identified by its smallest id, and the two ids are in ascending order.
        """
        sorted_ids = F.sort_array(F.array("doc_id", "other_id"))
        return self._verification.pairs().withColumns(
            {"doc_id": sorted_ids[0], "other_id": sorted_ids[1]}
        )

    def one_per_class(self) -> DataFrame:
        """Deduplicate to the row with the smallest ``doc_id`` per cluster, keeping all columns."""
        nodes = self._with_leaders(self._verification.spanning_edges())
        representatives = nodes.where(F.col("first") == F.col("leader")).select(
            "first.*"
        )
        tie_break = F.to_json(F.col("whole").dropFields("text"))
        deduplicated = self._rows.groupBy(*ROW_KEY_COLUMNS).agg(
            F.min_by("whole", tie_break).alias("whole")
        )
        return deduplicated.join(representatives, ROW_KEY_COLUMNS, "left_semi").select(
            "whole.*"
        )

    def _candidates(self) -> DataFrame:
        """Return the nodes that share an LSH bucket with another node, joined to their texts."""
        members = self._nodes.select("node", F.explode("bands").alias("bucket"))
        shared_buckets = members.groupBy("bucket").count().where("count > 1")
        nodes = (
            join_lookup(members, shared_buckets, ["bucket"])
            .groupBy("node")
            .agg(
                F.collect_list("bucket").alias("buckets"), F.sum("count").alias("crowd")
            )
            .join(self._nodes, "node")
        )
        joined = self._rows.drop("whole").join(
            nodes.select("*", "first.*"), ROW_KEY_COLUMNS
        )
        candidates = joined.withColumn("doc_id", F.expr("if(unnamed, NULL, id)")).drop(
            "first", *ROW_KEY_COLUMNS
        )
        return candidates.dropDuplicates(["node"])

    def _with_leaders(self, edges: DataFrame) -> DataFrame:
        """Return each node with the smallest row key in its cluster as ``leader``."""
        nodes = self._nodes.select("node", "digest", "first", "copies")
        members = connected_components(edges).join(
            nodes.select("node", "first"), "node"
        )
        representatives = members.groupBy("component").agg(
            F.min("first").alias("leader")
        )
        assignments = join_lookup(members, representatives, ["component"]).select(
            "node", "leader"
        )
        all_nodes = nodes.join(materialize(assignments, self._count), "node", "left")
        return all_nodes.withColumn("leader", F.coalesce("leader", "first"))
