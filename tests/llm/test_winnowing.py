"""Test winnowing against a rolling-hash reference implementation and its detection guarantee."""

import random
import re

import pytest
from pyspark.sql import functions as F

from sunwake.llm.winnowing import (
    WinnowingConfig,
    format_fingerprint,
    add_fingerprints,
    jaccard_similarity,
    shared_hashes,
)
from sunwake.operators.reshape import create_small_df
from tests.llm.corpus import collect_sorted_by_id, numbered, random_text


def rolling_hashes(tokens, ngram_size):
    """Compute n-gram hashes incrementally, adding and removing each token once."""
    current_hash, hashes = 0, []
    for i, token in enumerate(tokens):
        outgoing = tokens[i - ngram_size] << ngram_size if i >= ngram_size else 0
        current_hash = (current_hash << 1 ^ token ^ outgoing) % 2**64
        hashes.append((current_hash + 2**63) % 2**64 - 2**63)
    return hashes[min(ngram_size, len(tokens)) - 1 :]


def winnow(hashes, window_size):
    starts = range(max(1, len(hashes) - window_size + 1)) if hashes else []
    windows = (range(start, min(start + window_size, len(hashes))) for start in starts)
    selected_positions = {
        min(window, key=lambda i: (hashes[i], -i)) for window in windows
    }
    return [(position, hashes[position]) for position in sorted(selected_positions)]


@pytest.mark.parametrize(
    "method", [WinnowingConfig(), WinnowingConfig(1, 1), WinnowingConfig(2, 9)], ids=str
)
def test_fingerprints_match_rolling_hash_reference(spark, method):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("aab", k=length)) for length in (*range(1, 16), 300)]
    token_hashes = F.transform(F.split("text", " "), lambda token: F.xxhash64(token))
    docs_df = numbered(spark, [*texts, random_text(1, 500)]).withColumn(
        "tokens", token_hashes
    )
    for row in add_fingerprints(docs_df, method).collect():
        assert row.marks == winnow(
            rolling_hashes(row.tokens, method.gram), method.window
        )


def test_ties_select_rightmost_hash(spark):
    fingerprints_df = spark.range(1).select(
        WinnowingConfig(window=3).choose(F.lit([5, 1, 1, 7, 1, 9, 9, 9]))
    )
    assert fingerprints_df.first()[0] == [(2, 1), (4, 1), (7, 9)]


def test_always_detects_shared_passage_at_guarantee_threshold(spark):
    config = WinnowingConfig()
    rows = []
    for seed in range(100):
        passage = " ".join(f"w{seed}.{i}" for i in range(config.guarantee))
        rows.append(
            (
                f"{random_text(seed, 10)} {passage} a b",
                f"{random_text(seed + 100, 23)}! {passage} c",
            )
        )
    pairs_df = create_small_df(spark, rows, "one string, other string")
    matches_df = pairs_df.select(
        shared_hashes(config.marks(pairs_df.one), config.marks(pairs_df.other))
    )
    for (matches,) in matches_df.collect():
        assert matches and all(
            match.other_position - match.position == 13 for match in matches
        )


def test_jaccard_similarity_reflects_text_overlap(spark):
    first, second, third = (random_text(seed, 2000) for seed in range(3))
    candidates = [f"{first}\n {second.upper()}", f"{first} {third}", third, None]
    fingerprint = WinnowingConfig().marks
    similarity = jaccard_similarity(
        fingerprint(F.lit(f"{first} {second}")), fingerprint(F.col("text"))
    )
    rows = collect_sorted_by_id(
        numbered(spark, candidates).withColumn("near", similarity)
    )
    assert [row.near for row in rows] == [1, pytest.approx(1 / 3, abs=0.02), 0, 0]


def test_scripts_without_spaces_are_fingerprinted_by_character(spark):
    text = "".join(chr(0x4E00 + offset) for offset in range(200))
    assert len(add_fingerprints(numbered(spark, [text])).first().marks) > 40


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    fingerprint = F.col("marks")
    derived_columns = {
        "written": format_fingerprint(fingerprint),
        "near": jaccard_similarity(fingerprint, fingerprint),
    }
    rows = add_fingerprints(odd_documents).withColumns(derived_columns).collect()
    assert len(rows) == odd_documents.count()
    assert all(bool(row.written) == bool((row.text or "").strip()) for row in rows)
    assert {(row.near, row.start) for row in rows} == {(1, "extra")}
    assert len({(row.text, row.written) for row in rows}) == len(
        {row.text for row in rows}
    )
    assert add_fingerprints(no_documents).count() == 0


def test_plan_has_no_shuffle_or_python_udf(documents, plan_of):
    assert not re.search(
        "Exchange|Python|Pandas|Arrow", plan_of(add_fingerprints(documents))
    )
