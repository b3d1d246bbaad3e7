"""Tests for per-source mixing targets and dependent rounding invariants."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sunwake.llm.mixing import (
    MixSettings,
    assign_cyclic_weights,
    mix,
    pivot,
    plan_mix,
    with_source_targets,
)
from sunwake.llm.queries import source_mix
from sunwake.operators.reshape import create_small_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import random_text, split_words

WEIGHTS_SCHEMA = "source string, weight double"


def assert_near_targets(plan_df, rows_per_unit=1):
    error_expr = F.abs(F.sum("taken") - F.max("target")) / F.greatest(
        F.max("size"), F.lit(1)
    )
    for _, error, max_copies in (
        plan_df.groupBy("source").agg(error_expr, F.max("copies")).collect()
    ):
        assert error <= 0.5 * rows_per_unit + 1e-6 and max_copies <= 3


def test_pivot_preserves_total_and_expected_values():
    rng = np.random.default_rng(1)
    sizes = np.array([90, 40, 40, 7, 1])
    probabilities = np.array([0.2, 0.9, 0.5, 0.35, 0.6])
    results = np.array(
        [pivot(sizes, probabilities, rng.random(5)) for _ in range(20_000)]
    )
    np.testing.assert_allclose(results @ sizes, probabilities @ sizes)
    assert ((results % 1 > 0).sum(axis=1) <= 1).all()
    np.testing.assert_allclose(results.mean(axis=0), probabilities, atol=0.012)


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    names = [None, "b", "\U0001f600", "Z", "Ａ", "b", ""]
    weights_df = assign_cyclic_weights(
        create_small_df(spark, zip(names), "source string"), [5, 2, 1]
    )
    expected = {"": 5, "Z": 2, "b": 1, "Ａ": 5, "\U0001f600": 2, None: 1}
    assert dict(weights_df.collect()) == expected


@pytest.mark.parametrize(
    ("share", "targets"),
    [(1, [30, 360, 610, 0]), (0.008, [5, 2, 1, 0]), (9, [30, 360, 2610, 0])],
)
def test_redistributes_excess_from_capped_sources(spark, share, targets):
    rows = [("a", 10, 5.0), ("b", 120, 2.0), ("c", 870, 1.0), ("d", 0, 12.0)]
    sources_df = create_small_df(
        spark, rows, "source string, source_size long, weight double"
    )
    actual = (
        with_source_targets(sources_df, MixSettings(total_share=share))
        .orderBy("source")
        .collect()
    )
    assert [row.target for row in actual] == pytest.approx(targets)


def test_deep_tree_meets_targets_and_is_deterministic(spark):
    rows = [
        (n, random_text(n, 1 + n % 50), "hot" if n % 3 else f"s{n % 2}")
        for n in range(900)
    ]
    docs_df = create_small_df(spark, rows, "doc_id long, text string, source string")
    weights_df = create_small_df(spark, [("hot", 1.0), ("s0", 0.6)], WEIGHTS_SCHEMA)
    plan_df = plan_mix(docs_df, weights_df, MixSettings(fan_in=9))
    assert_near_targets(plan_df)
    assert plan_df.where("abs(copies - target / source_size) >= 1").isEmpty()
    assert plan_df.where("source = 's1' AND copies > 0").isEmpty()
    mixed_df = mix(docs_df.repartition(5), weights_df, MixSettings(fan_in=9))
    expected_df = plan_df.withColumn(
        "copy", F.explode(F.array_repeat(F.lit(0), "copies"))
    )
    assert_same_rows(mixed_df, expected_df.select(docs_df.columns))


def test_sample_sources_are_within_tolerance_of_targets(spark, sample_dir, documents):
    plan_df = source_mix(spark, sample_dir).cache()
    assert_near_targets(plan_df)
    sizes = {row.doc_id: len(split_words(row.text)) for row in documents.collect()}
    assert sorted(plan_df.select("doc_id", "size").collect()) == sorted(sizes.items())
    targets = [
        row.target for row in sorted(plan_df["source", "target"].distinct().collect())
    ]
    weights = np.resize([5, 2, 1], 20)
    assert targets == pytest.approx(sum(sizes.values()) * weights / weights.sum())


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    weights_df = assign_cyclic_weights(odd_documents, [5, 2, 1])
    plan_df = plan_mix(odd_documents, weights_df)
    assert_near_targets(plan_df, rows_per_unit=2)
    rows = plan_df.collect()
    assert len(rows) == odd_documents.count() and {row.weight for row in rows} == {
        "extra"
    }
    assert all(row.size == len(split_words(row.text)) for row in rows)
    assert {row.copies for row in rows if not row.size} == {0}
    mixed_df = mix(odd_documents, weights_df)
    assert mixed_df.columns == odd_documents.columns
    expected_counts = Counter(row.text for row in rows for _ in range(row.copies))
    assert Counter(row.text for row in mixed_df.collect()) == expected_counts
    assert plan_mix(no_documents, assign_cyclic_weights(no_documents, [1])).count() == 0
