"""MinHash LSH bands and exact Jaccard similarity for the word n-gram sets of a chunk of texts."""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sunwake.llm.batches import (
    extend_hash,
    offsets,
    offsets_to_segment_ids,
    mix64,
    hash_words,
)


def hash_word_ngrams(
    texts: pa.Array | pa.ChunkedArray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every lowercased word n-gram, and each text's ``offsets``.

    A text with fewer than ``ngram_size`` words yields one n-gram, or none if it has no words.
    """
    word_hashes, bounds = hash_words(pc.utf8_lower(texts))
    word_counts = np.diff(bounds)
    padding = np.where(word_counts > 0, np.maximum(ngram_size - word_counts, 0), 0)
    word_hashes = np.insert(word_hashes, bounds[1:].repeat(padding), 0)
    ngram_bounds = offsets(np.maximum(word_counts + padding - ngram_size + 1, 0))
    shifts = offsets(word_counts + padding) - ngram_bounds
    starts = np.arange(ngram_bounds[-1]) + shifts[offsets_to_segment_ids(ngram_bounds)]
    ngrams = word_hashes[starts]
    for step in range(1, ngram_size):
        ngrams = extend_hash(ngrams, word_hashes[starts + step])
    return ngrams, ngram_bounds


@dataclass(frozen=True)
class LshBanding:
    """LSH banding of a MinHash signature. Sets that match on all rows of a band are candidates."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> LshBanding:
        """Return the most selective banding that achieves ``recall`` for pairs at ``threshold``."""
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold and the recall must lie strictly between 0 and 1."
            )
        best = None
        for rows in range(1, max_hashes + 1):
            bands = math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows)))
            if bands * rows > max_hashes:
                break
            best = cls(bands, rows)
        if best is None:
            raise ValueError(
                f"A recall of {recall} needs more than {max_hashes} hashes."
            )
        return best

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity become candidates."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def hashes(self, ngrams: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
        """Return one hash per band for each set, or an empty list for an empty set."""
        is_nonempty = np.diff(bounds) > 0
        starts = bounds[:-1][is_nonempty]
        values = (ngrams >> 32).astype(np.uint32)
        seeds = np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
        # The values are already hashed, so multiplying by an odd number is a random permutation.
        multipliers = mix64(seeds).astype(np.uint32) | 1
        minhashes = np.array(
            [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        band_hashes = seeds[: self.bands, None]
        for row in minhashes.reshape(self.rows, self.bands, len(starts)):
            band_hashes = extend_hash(band_hashes, row)
        list_offsets = offsets(is_nonempty * self.bands).astype(np.int32)
        return pa.ListArray.from_arrays(
            list_offsets, band_hashes.T.ravel().view(np.int64)
        )


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for near-duplicate detection.

    Texts match if their Jaccard similarity is at least ``threshold``. A pair at the threshold is
    found with probability ``recall``.
    """

    gram: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 300
    # Maximum number of n-grams on each side of a verification task. Does not affect the results.
    block_grams: int = 1 << 18

    @property
    def banding(self) -> LshBanding:
        """The LSH banding that achieves the target recall."""
        return LshBanding.for_recall(self.threshold, self.recall, self.max_hashes)

    def sign(self, texts: pa.Array) -> tuple[list[bytes], np.ndarray, pa.ListArray]:
        """Return each text's word-sequence digest, n-gram count and band hashes."""
        ngrams, bounds = hash_word_ngrams(texts, self.gram)
        digests = [
            hashlib.sha256(part).digest()[:16]
            for part in np.split(ngrams, bounds[1:-1])
        ]
        return digests, np.diff(bounds), self.banding.hashes(ngrams, bounds)


class NGramBitsets:
    """Full n-gram sets stored as bitsets. N-grams unique to one set only count towards its size."""

    def __init__(self, ngrams: np.ndarray, bounds: np.ndarray):
        vocabulary, ngram_ids = np.unique(ngrams, return_inverse=True)
        keys, _ = np.unique(
            offsets_to_segment_ids(bounds) * len(vocabulary) + ngram_ids,
            return_counts=True,
        )
        set_ids, ngram_ids = np.divmod(keys, len(vocabulary))
        self.sizes = np.bincount(set_ids, minlength=len(bounds) - 1)
        is_shared = np.bincount(ngram_ids) > 1
        keep_mask = is_shared[ngram_ids]
        word_index, bit_index = np.divmod(
            (np.cumsum(is_shared) - 1)[ngram_ids[keep_mask]], 64
        )
        self._bits = np.zeros((len(self.sizes), is_shared.sum() // 64 + 1), np.uint64)
        np.bitwise_or.at(
            self._bits,
            (set_ids[keep_mask], word_index),
            np.uint64(1) << bit_index.astype(np.uint64),
        )

    def jaccard(self, set_id: int, other_ids: np.ndarray) -> np.ndarray:
        """Return the exact Jaccard similarity between set ``set_id`` and each of ``other_ids``."""
        intersection = np.bitwise_count(self._bits[other_ids] & self._bits[set_id]).sum(
            axis=1, dtype=np.int64
        )
        return intersection / (
            self.sizes[other_ids] + self.sizes[set_id] - intersection
        )
