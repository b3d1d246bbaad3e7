"""A smoothed n-gram model as a weighted automaton with failure arcs (Allauzen et al., 2003).

Each state is a history seen in training. Its arcs are the words observed after that history, and
its failure arc backs off to the history without its oldest word. A model of a large corpus does
not fit on one machine, so ``BackoffAutomaton`` holds only the states and arcs reachable from one
block of texts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sunwake.llm.batches import extend_hash, find_sorted_indices, offsets, hash_words

# A single token marks both the start and end of a text. No word has this hash, so its word ID is 0.
BOUNDARY = 0
ROOT = 0
START = 1 + BOUNDARY
LANE_STEPS = 128
ADDITIVE_PSEUDOCOUNT = 0.5


@dataclass(frozen=True)
class Smoothing:
    """P(w | h) = (c(hw) + m P(w | shorter h)) / (c(h) + m), where m = strength * c(h)^growth.

    This is Witten-Bell interpolation, with the number of distinct words after h estimated by
    Heaps' law. It therefore needs only n-gram counts, which can be summed in any order. Unigrams
    get a pseudocount of 0.5, and another 0.5 is reserved for out-of-vocabulary words.
    """

    order: int = 3
    strength: float = 6.0
    growth: float = 0.85

    def __post_init__(self) -> None:
        if self.order < 2 or self.strength <= 0:
            raise ValueError("The order must be at least 2, and the strength positive.")


class NGramIndex:
    """The distinct n-grams in a block of texts, with IDs assigned by order; 0 is the empty n-gram.

    Each n-gram has a ``history`` (all but its last word), a last ``word``, a ``suffix`` (all but
    its first word), a 64-bit ``key``, and a ``count`` over the texts marked for training.
    """

    def __init__(self, texts: pa.ChunkedArray, is_training: np.ndarray, order: int):
        hashes, bounds = hash_words(pc.ascii_lower(texts))
        vocabulary, stream = np.unique(
            np.insert(hashes, bounds, BOUNDARY), return_inverse=True
        )
        self.n_words = len(vocabulary)
        self.stream = stream.astype(np.int32)
        self.lengths = np.diff(bounds) + 1
        is_train = np.append(False, is_training.repeat(self.lengths))
        self.key = np.append(np.uint64(0), vocabulary)
        self.word = np.arange(-1, self.n_words, dtype=np.int32)
        self.history = self.suffix = np.full(len(self.key), ROOT, np.int32)
        ngram_ids = self.stream + 1
        self.count = np.bincount(ngram_ids[is_train], minlength=len(self.key)).astype(
            np.int32
        )
        self.orders = [slice(1, len(self.key))]
        ends = np.arange(1, len(stream))
        for _ in range(1, order):
            ngram_ids = self._extend(ngram_ids, ends, is_train)
            ends = ends[self.stream[ends] != BOUNDARY] + 1

    def _extend(
        self, lower_ids: np.ndarray, ends: np.ndarray, is_train: np.ndarray
    ) -> np.ndarray:
        """Index the next-order n-grams ending at ``ends`` and return their IDs by position."""
        codes = lower_ids[ends - 1].astype(np.int64) * self.n_words + self.stream[ends]
        codes, inverse = np.unique(codes, return_inverse=True)
        history, word = (
            part.astype(np.int32) for part in np.divmod(codes, self.n_words)
        )
        suffix = np.empty_like(history)
        ngram_ids = np.empty_like(lower_ids)
        suffix[inverse], ngram_ids[ends] = lower_ids[ends], inverse + len(self.key)
        count = np.bincount(inverse[is_train[ends]], minlength=len(codes)).astype(
            np.int32
        )
        self.orders.append(slice(len(self.key), len(self.key) + len(codes)))
        self.key = np.append(
            self.key, extend_hash(self.key[history] + 1, self.key[word + 1])
        )
        self.history, self.word = np.append(self.history, history), np.append(
            self.word, word
        )
        self.suffix, self.count = np.append(self.suffix, suffix), np.append(
            self.count, count
        )
        return ngram_ids

    def per_text(self, token_values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text, including its end-of-text token."""
        return np.add.reduceat(token_values, offsets(self.lengths)[:-1])


def unigram_probability(
    counts: np.ndarray | int, n_tokens: int, n_types: int
) -> np.ndarray:
    """Return smoothed unigram probabilities, given the corpus's total and distinct token counts."""
    return (counts + ADDITIVE_PSEUDOCOUNT) / (
        n_tokens + ADDITIVE_PSEUDOCOUNT * (n_types + 1)
    )


class BackoffAutomaton:
    """The part of the corpus automaton reachable by ``ngrams``, given their corpus ``counts``."""

    def __init__(
        self,
        ngrams: NGramIndex,
        counts: np.ndarray,
        n_tokens: int,
        n_types: int,
        smoothing: Smoothing,
    ):
        prior = smoothing.strength * np.maximum(counts, 1) ** smoothing.growth
        probs = unigram_probability(counts, n_tokens, n_types)
        for order in ngrams.orders[1:]:
            history = ngrams.history[order]
            backoff_probs = probs[ngrams.suffix[order]]
            mass = prior[history]
            probs[order] = (counts[order] + mass * backoff_probs) / (
                counts[history] + mass
            )
        arcs = np.flatnonzero(counts)
        n_states = ngrams.orders[-1].start
        self._n_words = ngrams.n_words
        self._arc_labels = self._label(ngrams.history[arcs], ngrams.word[arcs])
        self._arc_weights = np.log10(probs[arcs])
        self._arc_targets = np.where(arcs < n_states, arcs, ngrams.suffix[arcs]).astype(
            np.int32
        )
        self._arc_targets[ngrams.word[arcs] == BOUNDARY] = START
        self._failure_targets = ngrams.suffix[:n_states]
        self._failure_weights = -np.log10(1 + counts[:n_states] / prior[:n_states])
        # Only the root's failure arc consumes a word; it handles out-of-vocabulary words.
        self._failure_weights[ROOT] = np.log10(
            unigram_probability(0, n_tokens, n_types)
        )

    def _label(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        return states.astype(np.int64) * self._n_words + words

    def step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each state in place by its word, backing off as needed; return log10 weights."""
        weights = np.zeros(len(states))
        lanes = np.arange(len(states))
        while len(lanes):
            arcs = find_sorted_indices(
                self._arc_labels, self._label(states[lanes], words[lanes])
            )
            matched, arcs, lanes = lanes[arcs >= 0], arcs[arcs >= 0], lanes[arcs < 0]
            weights[matched] += self._arc_weights[arcs]
            states[matched] = self._arc_targets[arcs]
            unmatched_states = states[lanes]
            weights[lanes] += self._failure_weights[unmatched_states]
            states[lanes] = self._failure_targets[unmatched_states]
            lanes = lanes[unmatched_states != ROOT]
        return weights

    def traverse(self, words: np.ndarray, order: int) -> np.ndarray:
        """Return the log10 probability of each word, scored left to right from the start state.

        The words are split into vectorised lanes. A state depends only on the last ``order - 1``
        words, so overlapping the lanes by that much gives the same result as a sequential pass.
        """
        overlap = order - 1
        padded = np.pad(
            words, (overlap, -len(words) % LANE_STEPS), constant_values=BOUNDARY
        )
        lanes = np.lib.stride_tricks.sliding_window_view(padded, overlap + LANE_STEPS)[
            ::LANE_STEPS
        ]
        states = np.full(len(lanes), START)
        weights = np.column_stack([self.step(states, column) for column in lanes.T])
        return weights[:, overlap:].ravel()[: len(words)]
