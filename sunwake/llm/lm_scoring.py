"""Score texts with an unpruned n-gram language model trained on the same corpus.

The model is never collected or broadcast. Documents are partitioned into blocks of bounded size:

1. Each block sends the hashes of its distinct n-grams, with their training counts, to an
   ``Exchange``, which responds with their corpus-wide counts.
2. Each block builds its part of the backoff automaton from those counts and scores its texts.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunwake.llm.backoff_automaton import (
    BackoffAutomaton,
    NGramIndex,
    Smoothing,
    unigram_probability,
)
from sunwake.llm.columns import sanitize_text
from sunwake.llm.count_exchange import (
    MESSAGE_SCHEMA,
    Exchange,
    decode_response_totals,
    repartition_round_robin,
)

BLOCK_BYTES = 6_000_000
ROW_BYTES = 16
# Keys of higher-order n-grams use this many bits beyond those needed to index the corpus's bytes.
# Up to 100 TB, the collision rate is about one in a million or lower. Unigrams use all 64 bits.
SPARE_KEY_BITS = 20
SCORE_SCHEMA = (
    "doc_id long, is_training boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


@dataclass(frozen=True)
class _BlockScorer:
    """Score a block in two passes. Both order its n-grams the same way: by length, then key."""

    smoothing: Smoothing
    exchange: Exchange
    unused_key_bits: int

    def _grams(self, block: pa.Table) -> NGramIndex:
        return NGramIndex(
            block["text"], block["is_training"].to_numpy(), self.smoothing.order
        )

    def ask(self, block: pa.Table) -> pa.Table:
        """Build the block's count requests, using one channel per n-gram order."""
        ngrams = self._grams(block)
        block_id = block["block"][0].as_py()
        messages = []
        for order, members in enumerate(ngrams.orders, start=1):
            sort_indices = np.argsort(ngrams.key[members])
            unused_bits = self.unused_key_bits if order > 1 else 0
            keys = ngrams.key[members][sort_indices] >> unused_bits << unused_bits
            counts = ngrams.count[members][sort_indices]
            messages.append(self.exchange.messages(block_id, order, keys, counts))
        return pa.concat_tables(messages)

    def score(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Score the block's texts using the responses to all of its count requests."""
        ngrams = self._grams(block)
        corpus_stats = responses["corpus"][0].as_py()
        counts = np.zeros(len(ngrams.key), np.int64)
        token_ids = ngrams.stream[1:]
        for order, members in enumerate(ngrams.orders, start=1):
            counts[members][np.argsort(ngrams.key[members])] = decode_response_totals(
                responses, order
            )
        automaton = BackoffAutomaton(
            ngrams, counts, **corpus_stats, smoothing=self.smoothing
        )
        unigram_counts = counts[ngrams.orders[0]]
        unigram_log_probs = np.log10(
            unigram_probability(unigram_counts, **corpus_stats)
        )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "is_training": block["is_training"],
                "n_tokens": ngrams.lengths,
                "n_known": ngrams.per_text(np.sign(unigram_counts)[token_ids]),
                "train_tokens": np.full(len(block), corpus_stats["tokens"]),
                "base_score": ngrams.per_text(unigram_log_probs[token_ids]),
                "score": ngrams.per_text(
                    automaton.traverse(token_ids, self.smoothing.order)
                ),
            }
        )


def score_by_corpus(
    docs: DataFrame,
    is_training: Column,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each full text with a model trained on all texts where ``is_training`` is true.

    Tokens are ASCII-lowercased words plus one end-of-text token. For each row this returns
    ``doc_id``, ``is_training``, ``n_tokens``, ``n_known`` (tokens seen in training), the corpus's
    ``train_tokens``, and two log10 probabilities: ``base_score`` from the unigram model and
    ``score`` from the backoff automaton. Other columns are dropped. To score one corpus against
    another, pass their union.

    A null or empty text has only the end-of-text token, and a null ``is_training`` is false.
    Duplicate rows are each counted and returned. Without training texts every token is unknown with
    probability 1, so scores are 0; empty input gives no rows. A task needs memory of about 40 times
    ``block_bytes`` or the longest text, whichever is larger; larger blocks shuffle less data.
    """
    rows = docs.select(
        F.col("doc_id").cast("long"),
        sanitize_text().alias("text"),
        F.coalesce(is_training, F.lit(False)).alias("is_training"),
    )
    total_bytes = rows.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 1
    n_blocks = max(
        math.ceil(total_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    unused_key_bits = max(0, 64 - total_bytes.bit_length() - SPARE_KEY_BITS)
    scorer = _BlockScorer(smoothing, Exchange.among(n_blocks), unused_key_bits)
    # This shuffle is written once and read twice.
    block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).cast("int")
    blocks = repartition_round_robin(
        rows.withColumn("block", block_id), "block", n_blocks
    ).groupBy("block")
    messages = blocks.applyInArrow(lambda block: scorer.ask(block), MESSAGE_SCHEMA)
    responses, unigram_stats = scorer.exchange.add_up(messages, measured_channel=1)
    corpus_stats = F.struct(
        F.sum("total").alias("tokens"), F.sum("counted_keys").alias("types")
    )
    responses = responses.withColumn(
        "corpus", unigram_stats.select(corpus_stats).scalar()
    )
    return blocks.cogroup(
        repartition_round_robin(responses, "sender", n_blocks).groupBy("sender")
    ).applyInArrow(
        lambda block, block_responses: scorer.score(block, block_responses),
        SCORE_SCHEMA,
    )
