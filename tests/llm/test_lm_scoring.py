"""Compare the sharded automaton with a reference smoothed n-gram model built from raw counts."""

import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sunwake.llm import count_exchange
from sunwake.llm.backoff_automaton import Smoothing
from sunwake.llm.lm_scoring import score_by_corpus
from sunwake.llm.queries import language_model_scores
from tests.llm.corpus import collect_sorted_by_id, numbered, random_text, split_words

END = None


class ReferenceModel:
    def __init__(self, texts, smoothing=Smoothing()):
        self.smoothing = smoothing
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.grams(text)
            for start in range(len(ngram))
        )
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.tokens = sum(unigram_counts)
        self.types = len(unigram_counts)

    def grams(self, text):
        lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
        tokens = (END, *split_words(lowercased), END)
        ends = range(2, len(tokens) + 1)
        return [tokens[max(0, end - self.smoothing.order) : end] for end in ends]

    def chance(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.5) / (self.tokens + 0.5 * (self.types + 1))
        context_count = self.counts[ngram[:-1]]
        prior_mass = (
            self.smoothing.strength * max(context_count, 1) ** self.smoothing.growth
        )
        return (self.counts[ngram] + prior_mass * self.chance(ngram[1:])) / (
            context_count + prior_mass
        )

    def measures(self, text):
        ngrams = self.grams(text)
        return (
            len(ngrams),
            sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams),
            self.tokens,
            pytest.approx(
                sum(math.log10(self.chance(ngram[-1:])) for ngram in ngrams), rel=1e-9
            ),
            pytest.approx(
                sum(math.log10(self.chance(ngram)) for ngram in ngrams), rel=1e-9
            ),
        )


@pytest.mark.parametrize(
    ("order", "bits_per_level"), [(2, 12), (3, 12), (5, 12), (3, 2), (2, 1)]
)
def test_scores_match_reference_across_blocks_and_exchange_levels(
    spark, monkeypatch, order, bits_per_level
):
    monkeypatch.setattr(count_exchange, "MAX_BITS_PER_LEVEL", bits_per_level)
    texts = [
        f"{random_text(seed % 7, 6)} {random_text(seed, seed * 5)} Á W{seed}"
        for seed in range(80)
    ]
    texts += ["", "ba", "BA ba ba ba ba ba", "á"] * 3
    smoothing = Smoothing(order=order)
    scored_df = score_by_corpus(
        numbered(spark, texts), F.col("doc_id") % 3 > 0, smoothing, 3000
    )
    model = ReferenceModel((text for i, text in enumerate(texts) if i % 3), smoothing)
    assert [row[2:] for row in collect_sorted_by_id(scored_df)] == list(
        map(model.measures, texts)
    )


def test_exchange_levels_bound_messages_per_block():
    exchanges = map(count_exchange.Exchange.among, (1, 16_000, 30_000_000))
    assert [(exchange.levels, exchange.bits) for exchange in exchanges] == [
        (1, 1),
        (1, 12),
        (2, 12),
    ]


def test_reference_probabilities_sum_to_one_for_every_context():
    model = ReferenceModel([random_text(seed, 30) for seed in range(20)])
    vocabulary = [ngram[0] for ngram in model.counts if len(ngram) == 1] + ["unknown"]
    for context in [
        (END,),
        ("unknown", "ba"),
        *(ngram[:-1] for ngram in model.grams(random_text(1, 30))),
    ]:
        assert sum(
            model.chance((*context, word)) for word in vocabulary
        ) == pytest.approx(1)


def test_held_out_scores_match_reference_and_beat_unigram_baseline(
    spark, sample_dir, documents
):
    docs = collect_sorted_by_id(documents)
    held_out_mask = [zlib.crc32(str(doc.doc_id).encode()) % 5 == 1 for doc in docs]
    model = ReferenceModel(
        doc.text for doc, is_held_out in zip(docs, held_out_mask) if not is_held_out
    )
    rows = collect_sorted_by_id(language_model_scores(spark, sample_dir))
    assert [row.held_out for row in rows] == held_out_mask
    held_out = [(row, doc) for row, doc in zip(rows, docs) if row.held_out]
    assert [row[2:] for row, _ in held_out] == [
        model.measures(doc.text) for _, doc in held_out
    ]
    assert sum(row.score > row.base_score for row, _ in held_out) >= 0.9 * len(held_out)


def test_scoring_reuses_shuffle_exchange(documents, plan_of):
    scored_df = score_by_corpus(documents, F.col("doc_id") > 9)
    scored_df.collect()
    assert (
        plan_of(scored_df).partition("== Initial Plan ==")[0].count("ReusedExchange")
        >= 1
    )


def test_scores_all_edge_case_rows(odd_documents):
    scored_df = score_by_corpus(odd_documents, F.col("lang") == "en")
    docs = odd_documents.collect()
    model = ReferenceModel(doc.text for doc in docs if doc.lang == "en")
    expected = [
        (doc.doc_id, doc.lang == "en", *model.measures(doc.text)) for doc in docs
    ]
    actual = list(map(tuple, scored_df.collect()))
    assert len(actual) == len(expected) and all(row in actual for row in expected)


def test_handles_empty_training_set_and_empty_input(spark, no_documents):
    scored_df = score_by_corpus(numbered(spark, ["a b", None]), F.lit(False))
    assert [row[2:] for row in collect_sorted_by_id(scored_df)] == [
        (3, 0, 0, 0, 0),
        (1, 0, 0, 0, 0),
    ]
    assert score_by_corpus(no_documents, F.lit(True)).count() == 0
