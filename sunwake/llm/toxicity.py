"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on token labels. When only document labels are available, ``tag_by_cues``
first derives token labels from the features that distinguish toxic documents. The model is fitted
on a size-limited sample, then applied to every token of every text without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunwake.llm.batches import (
    CodePoints,
    iter_chunks,
    extend_hash,
    find_sorted_indices,
    offsets,
    offsets_to_segment_ids,
    per_text,
    find_true_runs,
)
from sunwake.llm.columns import sanitize_text, with_struct_fields
from sunwake.llm.crf import forward_backward
from sunwake.llm.training import sample_texts_by_label, minimize, text_summary_columns

# A word's features are the word itself and its prefixes, so inflected forms share features.
PREFIX_LENGTHS = (4, 5, 6, 7, 8)
NO_FEATURE = 0
DEDUP_NGRAM_SIZE = 4
DEFAULT_MIDPOINT = 0.5
RESULT_SCHEMA = (
    "score double, spans array<struct<start: long, end: long, probability: double>>"
)


@dataclass(frozen=True)
class ToxicityTrainingSettings:
    """CRF training settings. ``max_sample_bytes`` limits the sample size, and so the model size."""

    max_sample_bytes: int = 10_000_000
    penalty: float = 0.1
    transition_penalty: float = 10.0
    max_steps: int = 60
    # Lift is how many times more frequent a feature is in toxic documents. The threshold for a cue
    # is half the lift of the most significant cue, clipped to this (min, max) range.
    cue_lifts: tuple[float, float] = (2.0, 20.0)
    min_cue_documents: int = 2


@dataclass(frozen=True)
class Tokens:
    """Lowercase alphanumeric tokens of a batch of texts, with an empty sentinel after each text."""

    starts: np.ndarray
    ends: np.ndarray
    # Token offsets per text, word ID per token, and feature hashes per word.
    bounds: np.ndarray
    words: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> Tokens:
        """Tokenise one or more texts. Starts and ends are code point offsets within each text."""
        first, *rest = parts = [cls._of_chunk(chunk) for chunk in iter_chunks(texts)]
        if not rest:
            return first
        features = np.concatenate([part.features for part in parts])
        _, unique_indices, word_ids = np.unique(
            features[:, 0], return_index=True, return_inverse=True
        )
        word_offsets = offsets([len(part.features) for part in parts])[:-1]
        return cls(
            np.concatenate([part.starts for part in parts]),
            np.concatenate([part.ends for part in parts]),
            offsets(np.concatenate([np.diff(part.bounds) for part in parts])),
            word_ids[
                np.concatenate(
                    [
                        p.words + offset
                        for p, offset in zip(parts, word_offsets, strict=True)
                    ]
                )
            ],
            features[unique_indices],
        )

    @classmethod
    def _of_chunk(cls, texts: pa.Array) -> Tokens:
        chars = CodePoints(pc.utf8_lower(texts))
        edges = find_true_runs(chars.where(np.strings.isalnum))
        sentinel_indices = np.searchsorted(edges[0], chars.bounds[1:])
        starts, ends = (
            np.insert(edge, sentinel_indices, chars.bounds[1:] - 1) for edge in edges
        )
        bounds = np.searchsorted(starts, chars.bounds)
        hash_span = chars.span_hasher()
        hashes, word_ids = np.unique(hash_span(starts, ends), return_inverse=True)
        start, end = np.empty((2, len(hashes)), np.int64)
        start[word_ids], end[word_ids] = starts, ends
        prefixes = (
            np.where(
                start + n <= end,
                hash_span(start, np.minimum(start + n, end)),
                NO_FEATURE,
            )
            for n in PREFIX_LENGTHS
        )
        features = np.column_stack([extend_hash(hashes, 1), *prefixes])
        text_starts = chars.bounds[offsets_to_segment_ids(bounds)]
        return cls(starts - text_starts, ends - text_starts, bounds, word_ids, features)


def _non_duplicate_mask(tokens: Tokens) -> np.ndarray:
    """Return a mask of the texts with at most half of their word n-grams seen in earlier texts."""
    text_ids = offsets_to_segment_ids(tokens.bounds)
    ngrams = np.zeros(len(tokens.words), np.uint64)
    for lag in range(DEDUP_NGRAM_SIZE):
        ngrams = extend_hash(ngrams, np.roll(tokens.words, lag).astype(np.uint64))
    _, first_indices, ngram_ids = np.unique(
        ngrams, return_index=True, return_inverse=True
    )
    return 2 * np.bincount(
        text_ids, text_ids[first_indices][ngram_ids] < text_ids
    ) <= np.diff(tokens.bounds)


def tag_by_cues(
    tokens: Tokens, is_toxic: np.ndarray, settings: ToxicityTrainingSettings
) -> np.ndarray:
    """Derive token labels from text labels by tagging the tokens in toxic texts that match a cue.

    A cue is a word or prefix that is far more frequent in toxic texts, with a likelihood ratio that
    is significant after correcting for multiple comparisons. Each word is counted once per text,
    and near-duplicate texts are excluded from the counts.
    """
    token_text_ids = offsets_to_segment_ids(tokens.bounds)
    n_words = len(tokens.features)
    occurrences = np.unique(
        (token_text_ids * n_words + tokens.words)[
            _non_duplicate_mask(tokens)[token_text_ids]
        ]
    )
    text_ids, word_ids = np.divmod(occurrences, n_words)
    keys, features = np.unique(tokens.features, return_inverse=True)
    in_toxic = is_toxic[text_ids]

    def count_features(selected_word_ids: np.ndarray) -> np.ndarray:
        word_counts = np.bincount(selected_word_ids, minlength=n_words)
        return np.bincount(features.ravel(), word_counts.repeat(features.shape[1]))

    n_toxic = count_features(word_ids[in_toxic])
    n_clean = count_features(word_ids[~in_toxic])
    prior = (in_toxic.sum() + 0.5) / (len(occurrences) + 1)
    rate = np.clip(n_toxic / np.maximum(n_toxic + n_clean, 1), 1e-9, 1 - 1e-9)
    log_likelihood_ratio = n_toxic * np.log(rate / prior) + n_clean * np.log(
        (1 - rate) / (1 - prior)
    )
    lift = rate / prior / ((1 - rate) / (1 - prior))
    best_lift = lift[np.argmax(log_likelihood_ratio * (lift > 1))]
    toxic_features = np.unique(
        text_ids[in_toxic, None] * len(keys) + features[word_ids[in_toxic]]
    ) % len(keys)
    is_cue = (
        (keys != NO_FEATURE)
        & (lift >= np.clip(best_lift / 2, *settings.cue_lifts))
        & (log_likelihood_ratio >= np.log(len(keys)))
        & (
            np.bincount(toxic_features, minlength=len(keys))
            >= settings.min_cue_documents
        )
    )
    return is_cue[features].any(axis=1)[tokens.words] & is_toxic[token_text_ids]


def tag_by_spans(tokens: Tokens, spans: list[list[dict]]) -> np.ndarray:
    """Label the tokens that overlap one of their text's spans."""
    tags = np.zeros(len(tokens.words), bool)
    for first, last, text_spans in zip(
        tokens.bounds[:-1], tokens.bounds[1:] - 1, spans, strict=True
    ):
        for span in text_spans:
            low = np.searchsorted(tokens.ends[first:last], span["start"], side="right")
            high = np.searchsorted(tokens.starts[first:last], span["end"])
            tags[first + low : first + high] = True
    return tags


def _extract_features(tokens: Tokens) -> np.ndarray:
    """Return each word's features, then its context features for the next and previous tokens."""
    context_features = (extend_hash(tokens.features[:, 0], salt) for salt in (2, 3))
    return np.column_stack([tokens.features, *context_features])


def _compute_emissions(
    tokens: Tokens, feature_indices: np.ndarray, weights: np.ndarray, bias: float
) -> np.ndarray:
    word_weights = np.append(weights, 0.0)[feature_indices]
    emissions = (bias + word_weights[:, :-2].sum(axis=1))[tokens.words]
    emissions += np.roll(word_weights[:, -2][tokens.words], 1) + np.roll(
        word_weights[:, -1][tokens.words], -1
    )
    emissions[tokens.bounds[1:] - 1] = -np.inf
    return emissions


def _compute_toxic_masses(tokens: Tokens, marginals: np.ndarray) -> np.ndarray:
    return np.add.reduceat(marginals**2, tokens.bounds[:-1])


def _find_best_midpoint(masses: np.ndarray, is_toxic: np.ndarray) -> float:
    """Return the toxic mass threshold with the fewest errors, taking the median of any ties."""
    thresholds = np.linspace(0.25, 3, 12)
    errors = ((masses >= thresholds[:, None]) != is_toxic).sum(axis=1)
    return float(np.quantile(thresholds[errors == errors.min()], 0.5, method="lower"))


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted CRF: sorted feature hashes with their weights, a bias and a transition weight.

    A text's toxic mass is the sum of its tokens' squared marginals. Squaring lets one
    high-probability token outweigh the many small probabilities that accumulate in a long text.
    A mass equal to ``midpoint`` scores 0.5.
    """

    keys: np.ndarray
    weights: np.ndarray
    bias: float
    stay: float
    midpoint: float = DEFAULT_MIDPOINT

    @classmethod
    def from_documents(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicityTrainingSettings = ToxicityTrainingSettings(),
    ) -> ToxicityModel:
        """Train on document ``labels``, whose ``toxic`` column is 1 or 0 for each ``doc_id``.

        Null labels and labels with no matching document are ignored, duplicates count once, and a
        text with both labels counts in both classes. If no cues are found, the model classifies
        everything as non-toxic.
        """
        doc_labels = labels.select(
            "doc_id", (F.col("toxic").cast("int") == 1).alias("label")
        )
        labelled = (
            docs.select("doc_id", *text_summary_columns())
            .join(doc_labels, "doc_id")
            .drop("doc_id")
        )
        sample = sample_texts_by_label(docs, labelled, settings.max_sample_bytes)
        if not sample.num_rows:
            return cls._harmless()
        tokens = Tokens.of(sample["text"])
        is_toxic = sample["label"].to_numpy()
        model = cls.fit(tokens, tag_by_cues(tokens, is_toxic, settings), settings)
        masses = _compute_toxic_masses(tokens, model.marginals(tokens))
        return replace(model, midpoint=_find_best_midpoint(masses, is_toxic))

    @classmethod
    def from_spans(
        cls,
        docs: DataFrame,
        settings: ToxicityTrainingSettings = ToxicityTrainingSettings(),
    ) -> ToxicityModel:
        """Train on toxic ``spans`` of ``(start, end)`` code points; null means unlabelled."""
        spans = F.filter("spans", lambda span: span["start"] < span["end"])
        is_toxic = F.array_size(spans) > 0
        labelled = docs.select(
            *text_summary_columns(), is_toxic.alias("label"), spans.alias("spans")
        )
        sample = sample_texts_by_label(docs, labelled, settings.max_sample_bytes)
        if not sample.num_rows:
            return cls._harmless()
        tokens = Tokens.of(sample["text"])
        return cls.fit(
            tokens, tag_by_spans(tokens, sample["spans"].to_pylist()), settings
        )

    @classmethod
    def _harmless(cls) -> ToxicityModel:
        return cls(np.empty(0, np.uint64), np.empty(0), -np.inf, 0.0)

    @classmethod
    def fit(
        cls, tokens: Tokens, tags: np.ndarray, settings: ToxicityTrainingSettings
    ) -> ToxicityModel:
        """Maximise the L2-regularised likelihood of the tags, using only toxic tokens' features."""
        if not tags.any():
            return cls._harmless()
        features = _extract_features(tokens)
        shifts = [0] * tokens.features.shape[1] + [1, -1]
        shifted_words = {shift: np.roll(tokens.words, shift) for shift in set(shifts)}
        toxic_features = [
            features[shifted_words[shift][tags], i] for i, shift in enumerate(shifts)
        ]
        keys = np.setdiff1d(toxic_features, np.uint64(NO_FEATURE))
        feature_indices = find_sorted_indices(keys, features)
        toxic_transitions = (tags[1:] & tags[:-1]).sum()
        penalties = np.full(len(keys) + 2, settings.penalty)
        penalties[1] = settings.transition_penalty

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            (bias, transition_weight), weights = params[:2], params[2:]
            emissions = _compute_emissions(tokens, feature_indices, weights, bias)
            marginals, expected_transitions, log_partition = forward_backward(
                emissions, transition_weight
            )
            errors = marginals - tags
            word_grads = {
                shift: np.bincount(words, errors)
                for shift, words in shifted_words.items()
            }
            feature_grads = np.column_stack([word_grads[shift] for shift in shifts])
            weight_grads = np.bincount(
                feature_indices.ravel() + 1, feature_grads.ravel(), len(keys) + 1
            )[1:]
            gradient = np.concatenate(
                [[errors.sum(), expected_transitions - toxic_transitions], weight_grads]
            )
            loss = (
                log_partition
                - emissions[tags].sum()
                - transition_weight * toxic_transitions
            )
            return loss + penalties @ params**2 / 2, gradient + penalties * params

        initial_params = np.concatenate(
            [[np.log(tags.mean())], np.zeros(len(keys) + 1)]
        )
        best_params = minimize(objective, initial_params, settings.max_steps)
        return cls(keys, best_params[2:], best_params[0], best_params[1])

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Return each token's marginal probability of being in a toxic span."""
        feature_indices = find_sorted_indices(self.keys, _extract_features(tokens))
        return forward_backward(
            _compute_emissions(tokens, feature_indices, self.weights, self.bias),
            self.stay,
        )[0]

    def describe(self, texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return the toxicity score and toxic spans of each text."""
        tokens = Tokens.of(texts)
        marginals = self.marginals(tokens)
        scores = 1 - 0.5 ** (_compute_toxic_masses(tokens, marginals) / self.midpoint)
        run_starts, run_ends = find_true_runs(marginals >= 0.5)
        max_marginals = np.maximum.reduceat(marginals, run_starts)
        columns = tokens.starts[run_starts], tokens.ends[run_ends - 1], max_marginals
        spans = pa.StructArray.from_arrays(columns, ["start", "end", "probability"])
        span_offsets = np.searchsorted(run_starts, tokens.bounds).astype(np.int32)
        return scores, pa.ListArray.from_arrays(span_offsets, spans)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a document-level toxicity ``score``, from 0 to 1, and the toxic ``spans``.

        The score increases with the toxic mass and is never diluted by non-toxic text. A span is a
        run of tokens with marginals of at least 0.5. It has ``start`` and ``end`` code point
        offsets, and its maximum marginal as ``probability``.

        Null or empty texts score 0 and have no spans, and long texts are not truncated. Identical
        texts, including duplicate rows, get identical results. Other columns pass through, null or
        not, unless an output column has the same name. Empty input produces empty output.
        """
        return with_struct_fields(
            docs, per_text(self.describe, sanitize_text(), RESULT_SCHEMA)
        )
