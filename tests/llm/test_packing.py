"""Tests for tokenizer parity, bin packing against known optima, and sequence round trips."""

import itertools
import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sunwake.llm.cutting_stock import plan_bins, price_patterns, solve_relaxation
from sunwake.llm.packing import assemble_sequences, cut_pieces, pack
from sunwake.llm.queries import EOS_TOKEN_ID, TOKENIZER_FILE, packed_pieces
from sunwake.llm.tokens import Encoder, tokenize
from sunwake.operators.reshape import create_small_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import random_text

FRAGMENTS = [
    *" \n\t\x1c\xa0.,!&'İΣßJ1中",
    "̌",
    "'S",
    "Word",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


@pytest.fixture(scope="module")
def true_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]


def as_bytes(token_ids):
    return np.array(token_ids, "<u4").tobytes()


def sequence_lengths(pieces):
    """Assert that offsets and sequence IDs are contiguous and return each sequence's token count."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_cached_encoder_matches_reference_tokenizer(tokenizer_file, name):
    tokenizer_json = Path(tokenizer_file).with_name(name).read_text("utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.is_wordwise == (name == TOKENIZER_FILE)

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=2))
    def assert_encodings_match(texts):
        expected = tokenizer.encode_batch(texts[1:], add_special_tokens=False)
        actual = encoder.encode(pa.array(texts)[1:]).to_pylist()
        assert actual == [as_bytes(encoding.ids) for encoding in expected]

    assert_encodings_match()


def test_cache_eviction_does_not_change_token_ids(
    tokenizer_file, true_ids, monkeypatch
):
    monkeypatch.setattr("sunwake.llm.tokens.MAX_CACHE_BYTES", 300)
    encoder = Encoder(Path(tokenizer_file).read_text("utf-8"))
    for text in (random_text(seed, 30) for seed in range(10)):
        assert encoder.encode(pa.array([text])).to_pylist() == [
            as_bytes(true_ids(text)[:-1])
        ]


def test_pricing_finds_optimal_knapsack_patterns():
    sizes = np.array([3, 5, 7, 11])
    prices = np.array([0.13, -0.1, 0.33, 0.5])
    feasible = [
        np.array(p) for p in itertools.product(range(8), repeat=4) if sizes @ p <= 23
    ]
    optimal_values = [max(p @ prices for p in feasible if p[i]) for i in range(4)]
    patterns = price_patterns(sizes, prices, 23)
    assert (patterns @ sizes <= 23).all() and patterns @ prices == pytest.approx(
        optimal_values
    )


def test_lp_relaxation_reaches_textbook_optimum():
    sizes = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97]) * 1000
    patterns, repeats = solve_relaxation(sizes, demand, 100)
    assert repeats.sum() == pytest.approx(452_250, rel=1e-4)
    np.testing.assert_allclose(repeats @ patterns, demand)


def test_bin_plan_beats_first_fit_decreasing():
    """First-fit decreasing needs 11,000 bins for these items."""
    plan = plan_bins({51: 6000, 27: 6000, 26: 6000, 23: 12_000}, 100)
    assert sum(repeats for _, repeats in plan) == 9000


@pytest.mark.parametrize("scale", [1, 10**9])
def test_bin_plan_packs_all_items_with_low_waste(scale):
    sizes = np.random.default_rng(4).lognormal(4.3, 1, 20_000).astype(int) % 512 + 1
    histogram = {size: scale * count for size, count in Counter(sizes.tolist()).items()}
    packed_counts, num_bins = Counter(), 0
    for pattern, repeats in plan_bins(histogram, 512):
        assert sum(size * count for size, count in pattern.items()) <= 512
        packed_counts.update({size: count * repeats for size, count in pattern.items()})
        num_bins += repeats
    assert packed_counts == histogram and num_bins <= 1.003 * scale * sizes.sum() / 512


def test_each_sample_token_is_in_exactly_one_piece(
    spark, sample_dir, documents, true_ids
):
    pieces = packed_pieces(spark, sample_dir).collect()
    expected = []
    for doc in documents.collect():
        ids = true_ids(doc.text)
        for start in range(0, len(ids), 4096):
            chunk = ids[start : start + 4096]
            expected.append(
                (doc.doc_id, start, len(chunk), zlib.crc32(as_bytes(chunk)), len(ids))
            )
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 4096 and np.mean(lengths) >= 0.98 * 4096


def test_skewed_lengths_pack_fully_and_deterministically(spark):
    rows = [(doc_id, 0, 70 if doc_id % 4 == 0 else 10) for doc_id in range(2000)]
    pieces_df = create_small_df(spark, rows, "doc_id long, start long, length long")
    packed_df = pack(pieces_df, 100)
    assert sequence_lengths(packed_df.collect()) == [100] * 500
    assert_same_rows(pack(pieces_df.repartition(5), 100), packed_df)
    with pytest.raises(ValueError, match="1 to 50 tokens"):
        pack(pieces_df, 50)


def test_edge_case_rows_round_trip_through_sequences(
    odd_documents, tokenizer_file, true_ids
):
    packed_df = pack(
        cut_pieces(tokenize(odd_documents, tokenizer_file, EOS_TOKEN_ID), 3000), 3000
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 3000, 7).collect()
    }
    for row in sequences.values():
        assert row.ids[4 * row.n_tokens :] == as_bytes([7] * (3000 - row.n_tokens))
    ids_by_text = {row.text: true_ids(row.text) for row in odd_documents.collect()}
    pieces = packed_df.collect()
    for piece in pieces:
        actual = sequences[piece.sequence_id].ids[4 * piece.offset :][
            : 4 * piece.length
        ]
        assert (
            actual == as_bytes(ids_by_text[piece.text][piece.start :][:3000])
            and piece.size == "extra"
        )
    total_tokens = sum(len(ids_by_text[row.text]) for row in odd_documents.collect())
    assert sum(sequence_lengths(pieces)) == total_tokens


def test_empty_input_produces_no_sequences(no_documents, tokenizer_file):
    assert (
        pack(
            cut_pieces(tokenize(no_documents, tokenizer_file, EOS_TOKEN_ID), 64), 64
        ).count()
        == 0
    )
