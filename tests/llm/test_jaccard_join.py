"""Tests for the similarity join and connected components against a brute-force reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from sunwake.llm import verification
from sunwake.llm.components import connected_components
from sunwake.llm.jaccard_join import JaccardJoin
from sunwake.llm.minhash import LshBanding, SimilaritySettings
from sunwake.llm.queries import near_duplicate_classes
from sunwake.operators.reshape import create_small_df
from tests.llm.corpus import numbered, random_text, split_words


def exact_similar_pairs(texts):
    """Return all pairwise Jaccard similarities of at least 0.8, keyed by the texts' indices."""
    shingle_sets = []
    for words in (split_words(text.lower()) for text in texts):
        shingle_sets.append(
            {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        )
    similarities = {}
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if min(len(left), len(right)) >= 0.79 * max(len(left), len(right)):
            overlap = len(left & right)
            similarities[i, j] = overlap / (len(left) + len(right) - overlap)
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def expected_components(count, edges):
    labels, degrees = list(range(count)), Counter(
        node for edge in edges for node in edge
    )
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = [low if label == high else label for label in labels]
    return [(node, labels[node], degrees[node]) for node in range(count)]


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Generate near and exact duplicates, a chain of successive edits, and texts sharing a passage."""
    rng = random.Random(5)
    edit_chain = [random_text(2, 200)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], rng, 3))
    near_dups = [
        apply_random_edits(random_text(1, 150), rng, rng.randrange(5))
        for _ in range(120)
    ]
    overlapping = [
        f"{random_text(3, 60)} {random_text(seed, seed % 40)}"
        for seed in range(100, 160)
    ]
    all_texts = [
        *edit_chain,
        *near_dups,
        *overlapping,
        *near_dups[:9] * 4,
        "One two",
        "one\nTWO",
        "one two three",
    ]
    return rng.sample(all_texts, len(all_texts))


@pytest.mark.parametrize("block_grams", [3000, SimilaritySettings.block_grams])
def test_no_missing_or_duplicate_pairs_across_block_sizes(spark, texts, block_grams):
    join = JaccardJoin(
        numbered(spark, texts), SimilaritySettings(block_grams=block_grams)
    )
    similar_pairs = exact_similar_pairs(texts)
    components = expected_components(len(texts), similar_pairs)
    assert sorted(join.classes().collect()) == components
    deduplicated_ids = sorted(row.doc_id for row in join.one_per_class().collect())
    assert deduplicated_ids == sorted({label for _, label, _ in components})
    normalized_texts = [split_words(text.lower()) for text in texts]
    canonical_ids = set(map(normalized_texts.index, normalized_texts))
    expected_pairs = [
        (*pair, score)
        for pair, score in similar_pairs.items()
        if canonical_ids.issuperset(pair)
    ]
    assert sorted(join.pairs().collect()) == expected_pairs


def test_counts_templated_duplicates_without_pairwise_comparison(spark, monkeypatch):
    original_fn, row_counts = verification._seats, []

    def spy(nodes_df):
        row_counts.append(original_fn(nodes_df).count())
        return original_fn(nodes_df)

    monkeypatch.setattr(verification, "_seats", spy)
    templated_texts = [f"{random_text(1, 100)} Request {i}" for i in range(3000)]
    join = JaccardJoin(
        numbered(
            spark,
            [*templated_texts, *(random_text(seed, 20) for seed in range(2, 6002))],
        )
    )
    component_sizes = Counter(row[1:] for row in join.classes().collect())
    assert (
        component_sizes.most_common(1) == [((0, 2999), 3000)]
        and len(component_sizes) == 6001
    )
    assert row_counts == [0]


def test_deduplication_shuffles_full_rows_once(spark, texts, plan_of, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = plan_of(JaccardJoin(numbered(spark, texts)).one_per_class())
    full_row_plan = plan.partition("LocalTableScan")[0]
    assert full_row_plan.count("Exchange") == 1


def test_sample_components_match_brute_force(spark, sample_dir, documents):
    texts = [row.text for row in documents.orderBy("doc_id").collect()]
    actual = sorted(near_duplicate_classes(spark, sample_dir).collect())
    assert actual == expected_components(len(texts), exact_similar_pairs(texts))


def test_chooses_most_selective_banding_for_target_recall():
    banding = LshBanding.for_recall(0.8, 0.9999, 300)
    assert banding == LshBanding(bands=40, rows=7)
    assert banding.recall(0.8) >= 0.9999 > LshBanding(39, 7).recall(0.8)
    with pytest.raises(ValueError, match="more than 3 hashes"):
        LshBanding.for_recall(0.8, 0.9999, 3)


def test_band_collision_rate_matches_theory():
    gram_hashes = np.random.default_rng(1).integers(
        2**64, size=(2000, 100), dtype=np.uint64
    )
    offsets = np.arange(2001) * 90
    banding = LshBanding(40, 7)
    left, right = (
        banding.hashes(part.ravel(), offsets)
        for part in (gram_hashes[:, :90], gram_hashes[:, 10:])
    )
    collisions = (left.flatten().to_numpy() == right.flatten().to_numpy()).reshape(
        2000, 40
    )
    assert collisions.mean() == pytest.approx(0.8**7, abs=0.01)
    assert collisions[:, :5].any(axis=1).mean() == pytest.approx(
        LshBanding(5, 7).recall(0.8), abs=0.03
    )


def test_finds_components_of_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 200)),
        (300, 300),
    ]
    components_df = connected_components(
        create_small_df(spark, edges * 2, "node long, other long")
    )
    expected = [(node, 0) for node in range(60)] + [
        (node, 100) for node in range(100, 201)
    ]
    assert sorted(components_df.collect()) == expected


def test_assigns_every_edge_case_row_to_a_component(odd_documents):
    join = JaccardJoin(odd_documents)
    assignments = Counter(map(tuple, join.classes().collect()))
    assert assignments.total() == odd_documents.count()
    expected_duplicates = {
        (1, 1, 3): 1,
        (2, 1, 3): 1,
        (3, 1, 3): 1,
        (None, 1, 3): 1,
        (7, 7, 1): 2,
    }
    assert {
        row: count for row, count in assignments.items() if row[2]
    } == expected_duplicates
    deduplicated_df = join.one_per_class()
    assert (
        deduplicated_df.columns == odd_documents.columns
        and deduplicated_df.count() == assignments.total() - 4
    )


def test_empty_input_has_no_components(no_documents):
    join = JaccardJoin(no_documents)
    assert join.classes().count() == join.one_per_class().count() == 0
