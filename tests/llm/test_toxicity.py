"""Test the CRF against brute-force enumeration, and toxicity scoring on held-out documents."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sunwake.llm.crf import forward_backward
from sunwake.llm.queries import toxicity_scores
from sunwake.llm.toxicity import ToxicityModel
from sunwake.llm.training import sample_texts_by_label, minimize, text_summary_columns
from sunwake.operators.reshape import create_small_df
from sunwake.sources.storage import read_input
from tests.llm.corpus import collect_sorted_by_id, numbered, random_text

# The insult is made up for the test.
TOXIC_PHRASE = "snarg blorf"
SPANS_SCHEMA = "text string, spans array<struct<start: long, end: long>>"


@pytest.fixture(scope="module")
def span_model(spark):
    rows = [(random_text(seed, 40), []) for seed in range(40)] + [
        (None, []),
        ("unknown", None),
    ]
    for seed in range(40, 80):
        prefix = random_text(seed, seed % 17) + " "
        rows.append(
            (
                f"{prefix}{TOXIC_PHRASE} {random_text(-seed, 9)}",
                [(len(prefix), len(prefix + TOXIC_PHRASE))],
            )
        )
    return ToxicityModel.from_spans(create_small_df(spark, rows, SPANS_SCHEMA))


@pytest.mark.parametrize("stay", [-3.0, 0.0, 2.5])
def test_forward_backward_matches_brute_force_enumeration(stay):
    emissions = np.random.default_rng(1).normal(scale=2, size=11)
    tag_sequences = np.array(list(itertools.product([0, 1], repeat=len(emissions))))
    self_transitions = (tag_sequences[:, 1:] * tag_sequences[:, :-1]).sum(axis=1)
    weights = np.exp(tag_sequences @ emissions + stay * self_transitions)
    tiled_emissions = np.tile(np.append(emissions, -np.inf), 300)
    marginals, mean_self_transitions, log_partition = forward_backward(
        tiled_emissions, stay
    )
    expected = np.append(weights @ tag_sequences / weights.sum(), 0)
    np.testing.assert_allclose(marginals, np.tile(expected, 300))
    assert mean_self_transitions == pytest.approx(
        300 * weights @ self_transitions / weights.sum()
    )
    assert log_partition == pytest.approx(300 * np.log(weights.sum()))


def test_long_high_confidence_span_does_not_overflow():
    marginals, _, _ = forward_backward(np.full(200_000, 1000.0), 30.0)
    np.testing.assert_allclose(marginals, 1)


def test_optimizer_converges_to_known_minimum():
    scales = np.geomspace(1, 100, 20)
    optimum = np.arange(20.0)
    actual = minimize(
        lambda x: (scales @ (x - optimum) ** 2, 2 * scales * (x - optimum)),
        np.zeros(20),
        200,
    )
    np.testing.assert_allclose(actual, optimum, atol=1e-6)


def test_spans_use_code_point_offsets_at_any_position(spark, span_model):
    texts = [
        f"\U0001f600 İé {TOXIC_PHRASE.upper()}!",
        f"{random_text(1, 150_000)} {TOXIC_PHRASE}",
        random_text(2, 150_000),
    ]
    rows = collect_sorted_by_id(span_model.score(numbered(spark, texts)))
    span_texts = [
        [row.text[span.start : span.end].lower() for span in row.spans] for row in rows
    ]
    assert span_texts == [[TOXIC_PHRASE], [TOXIC_PHRASE], []]
    assert [row.score >= 0.5 for row in rows] == [True, True, False]


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, sample_dir):
    scored_df = toxicity_scores(spark, sample_dir).cache()
    assert scored_df.count() == 1000
    assert scored_df.where(
        "predicted != int(score >= 0.5) OR NOT score BETWEEN 0 AND 1"
    ).isEmpty()
    held_out_df = scored_df.where("held_out").join(
        read_input(spark, sample_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] >= 0.8 and positive_rate_by_label[0] <= 0.03


def test_toxic_near_duplicates_do_not_inflate_benign_word_scores(spark):
    rng = random.Random(3)
    rare_phrase = "quiet harbour lantern"
    clean_texts = [random_text(seed, 60) for seed in range(300)]
    toxic_texts = [
        f"{random_text(seed, 30)} {TOXIC_PHRASE} {random_text(-seed, 30)}"
        for seed in range(300, 330)
    ]
    toxic_texts += [f"{toxic_texts[0]} {rare_phrase} {rng.random()}" for _ in range(40)]
    labels_df = create_small_df(
        spark, enumerate([0] * 300 + [1] * 70), "doc_id long, toxic int"
    )
    model = ToxicityModel.from_documents(
        numbered(spark, clean_texts + toxic_texts), labels_df
    )
    benign_row, toxic_row = collect_sorted_by_id(
        model.score(numbered(spark, [rare_phrase, f"ba {TOXIC_PHRASE} ba"]))
    )
    assert benign_row.score < 0.1 and toxic_row.score >= 0.5


def test_word_seen_in_both_classes_is_scored_by_term_frequency(spark):
    def make_text_with_insults(seed, count):
        parts = (
            random_text(f"{seed} {part}", 60 // (count + 1))
            for part in range(count + 1)
        )
        return f" {TOXIC_PHRASE.split()[0]} ".join(parts)

    texts = [
        make_text_with_insults(seed, 4 if seed < 100 else seed % 7 == 0)
        for seed in range(500)
    ]
    labels_df = create_small_df(
        spark, enumerate([1] * 100 + [0] * 400), "doc_id long, toxic int"
    )
    model = ToxicityModel.from_documents(numbered(spark, texts), labels_df)
    rows = collect_sorted_by_id(
        model.score(numbered(spark, [make_text_with_insults(-1, n) for n in (0, 1, 4)]))
    )
    assert rows[0].score < rows[1].score < 0.5 <= rows[2].score


def test_training_sample_is_bounded_and_depends_only_on_texts_and_labels(spark):
    docs_df = numbered(
        spark,
        [random_text(seed % 700, 50) for seed in range(1000)] + [random_text(0, 9000)],
    )

    def draw_sample(df):
        labeled_df = df.select(
            *text_summary_columns(), (F.length("text") % 2).alias("label")
        )
        return sample_texts_by_label(df, labeled_df, 20_000)

    sample = draw_sample(docs_df)
    sizes = sample.group_by("label").aggregate([("text_bytes", "sum")])[
        "text_bytes_sum"
    ]
    assert len(sizes) == 2 and all(9000 < size <= 10_000 for size in sizes.to_pylist())
    assert len(sample["text"].unique()) == len(sample)
    assert (
        draw_sample(docs_df.withColumn("doc_id", -F.col("doc_id")).repartition(3))
        == sample
    )


def test_scores_all_edge_case_rows(span_model, odd_documents):
    rows = span_model.score(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert all(
        row.score < 0.5 and row.spans == [] and row["a.b"] == "extra" for row in rows
    )
    assert {row.score for row in rows if not row.text} == {0}


def test_scores_are_zero_without_usable_labels(spark, odd_documents, no_documents):
    label_rows = [(1, 1), (7, 1), (7, 1), (7, 0), (10, None), (None, 1), (99, 1)]
    labels_df = create_small_df(spark, label_rows, "doc_id long, toxic int")
    for docs_df in (odd_documents, no_documents):
        scores = (
            ToxicityModel.from_documents(docs_df, labels_df)
            .score(docs_df)
            .select("score")
            .collect()
        )
        assert scores == [(0,)] * docs_df.count()
