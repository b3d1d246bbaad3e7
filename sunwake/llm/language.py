"""Two-stage language identification: predict the family, then the language within it.

Both stages use one-vs-one voting among linear support vector machines (SVMs) over hashed character
n-grams. The SVM for two related languages is trained on only those two, so it learns the features
that distinguish them. Models are fitted on a sample of bounded size and applied to full texts
without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunwake.llm.batches import (
    SPACE,
    CodePoints,
    iter_chunks,
    offsets,
    offsets_to_segment_ids,
    per_text,
)
from sunwake.llm.columns import sanitize_text, with_struct_fields
from sunwake.llm.training import sample_texts_by_label, minimize, text_summary_columns

UNDETERMINED = "und"
# ISO 639-1 codes by family. Unlisted languages are grouped under OTHER_FAMILY.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indo-iranian": ("bn", "fa", "gu", "hi", "mr", "ne", "pa", "ur"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "austronesian": ("id", "ms", "tl"),
}
OTHER_FAMILY = "other"
MAX_NGRAM_SIZE = 4
FEATURE_BITS = 16
# Each SVM has 256 kB of weights, so this caps the size of the model sent to every executor.
MAX_MACHINES = 1024
# Maps a margin of 1, the SVM training target, to a probability of 99%.
LOG_ODDS_PER_MARGIN = 4.6
RESULT_SCHEMA = "family string, lang_pred string, score double"


@dataclass(frozen=True)
class LanguageTrainingSettings:
    """SVM training settings. ``max_sample_bytes`` is split equally across languages."""

    max_sample_bytes: int = 2_400_000
    # Sample texts are split into snippets so that the SVMs also learn to classify short texts.
    snippet_chars: int = 64
    cost: float = 1.0
    max_steps: int = 30
    families: Mapping[str, tuple[str, ...]] = field(default_factory=FAMILIES.copy)


@dataclass(frozen=True)
class NGramProfiles:
    """Sparse matrix of square-rooted n-gram counts, with one L2-normalized row per text."""

    sizes: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> NGramProfiles:
        """Vectorize one or more texts by letter n-grams. Texts without letters get empty rows."""
        parts = zip(*map(cls._of_chunk, iter_chunks(texts)), strict=True)
        return cls(*map(np.concatenate, parts))

    @staticmethod
    def _of_chunk(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        text = CodePoints(pc.utf8_lower(texts))
        is_letter = text.where(np.strings.isalpha)
        keep_mask = is_letter | np.roll(is_letter, 1)
        code_points = np.where(is_letter, text.points, np.uint32(SPACE))[keep_mask]
        row_prefixes = (
            offsets_to_segment_ids(text.bounds).astype(np.uint32)[keep_mask]
            << FEATURE_BITS
        )
        # Spaces are only allowed at either end of an n-gram, so it never spans two texts.
        keys = []
        hashes = np.zeros_like(code_points)
        valid = np.ones(len(code_points), bool)
        for lag in range(MAX_NGRAM_SIZE):
            lagged = np.roll(code_points, lag)
            hashes = ((hashes ^ (hashes >> 15)) + lagged) * np.uint32(0x9E3779B1)
            keys.append((row_prefixes | hashes >> (32 - FEATURE_BITS))[valid])
            if lag:
                valid &= lagged != SPACE
        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        row_ids = unique_keys >> FEATURE_BITS
        values = np.sqrt(counts / np.bincount(row_ids, counts)[row_ids]).astype(
            np.float32
        )
        return (
            np.bincount(row_ids, minlength=len(texts)),
            unique_keys.astype(np.uint16),
            values,
        )

    def where(self, chosen: np.ndarray) -> NGramProfiles:
        """Return the rows selected by a boolean mask."""
        entry_mask = chosen.repeat(self.sizes)
        return NGramProfiles(
            self.sizes[chosen], self.features[entry_mask], self.values[entry_mask]
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's dot product with a weight vector. All rows must be non-empty."""
        products = (
            weights.astype(np.float32, copy=False).take(self.features) * self.values
        )
        return np.add.reduceat(products, offsets(self.sizes)[:-1]).astype(float)


def fit_linear_svm(
    rows: NGramProfiles, is_positive: np.ndarray, settings: LanguageTrainingSettings
) -> np.ndarray:
    """Fit a class-balanced linear SVM with squared hinge loss and return its weights."""
    signs = np.where(is_positive, 1.0, -1.0)
    costs = (
        settings.cost
        / 2
        / np.where(is_positive, is_positive.mean(), 1 - is_positive.mean())
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        slack = np.maximum(0, 1 - signs * rows.times(weights))
        support = rows.where(slack > 0)
        gradient_terms = (2 * costs * signs * slack)[slack > 0].repeat(
            support.sizes
        ) * support.values
        gradient = weights - np.bincount(support.features, gradient_terms, len(weights))
        return weights @ weights / 2 + costs @ slack**2, gradient

    return minimize(objective, np.zeros(2**FEATURE_BITS), settings.max_steps).astype(
        np.float32
    )


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Classifier with one SVM per pair of sorted classes; the first is the positive class."""

    classes: np.ndarray
    machines: dict[tuple[int, int], np.ndarray]

    @classmethod
    def fit(
        cls, rows: NGramProfiles, labels: np.ndarray, settings: LanguageTrainingSettings
    ) -> OneVsOneClassifier:
        """Fit each pairwise SVM on the rows of its two classes."""
        classes, class_ids = np.unique(labels, return_inverse=True)
        svms = {}
        for pair in combinations(range(len(classes)), 2):
            mask = np.isin(class_ids, pair)
            svms[pair] = fit_linear_svm(
                rows.where(mask), class_ids[mask] == pair[0], settings
            )
        return cls(classes, svms)

    def decide(self, rows: NGramProfiles) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's top-voted class and its lowest pairwise probability, the tie-breaker."""
        votes = np.zeros((len(self.classes), len(rows.sizes)))
        min_probs = np.ones_like(votes)
        for (positive, negative), weights in self.machines.items():
            prob = 0.5 + 0.5 * np.tanh(LOG_ODDS_PER_MARGIN / 2 * rows.times(weights))
            for class_id, class_prob in ((positive, prob), (negative, 1 - prob)):
                votes[class_id] += class_prob > 0.5
                min_probs[class_id] = np.minimum(min_probs[class_id], class_prob)
        best = (votes + min_probs).argmax(axis=0)
        return self.classes[best], min_probs[best, np.arange(len(best))]


@dataclass(frozen=True)
class LanguageModel:
    """Hierarchical model with a family classifier and one language classifier per family."""

    among_families: OneVsOneClassifier | None
    within_family: dict[str, OneVsOneClassifier]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        settings: LanguageTrainingSettings = LanguageTrainingSettings(),
    ) -> LanguageModel:
        """Train on the documents that have a ``lang`` label and at least one letter in ``text``.

        Duplicate texts count once per language label.
        """
        labelled = docs.select(*text_summary_columns(), F.col("lang").alias("label"))
        sample = sample_texts_by_label(docs, labelled, settings.max_sample_bytes)
        snippets, languages = [], []
        for row in sample.to_pylist():
            for start in range(0, len(row["text"]), settings.snippet_chars):
                snippet = row["text"][start : start + settings.snippet_chars]
                if any(map(str.isalpha, snippet)):
                    snippets.append(snippet)
                    languages.append(row["label"])
        if not snippets:
            return cls(None, {})
        return cls._of_profiles(
            NGramProfiles.of(pa.array(snippets)), np.array(languages), settings
        )

    @classmethod
    def _of_profiles(
        cls,
        rows: NGramProfiles,
        languages: np.ndarray,
        settings: LanguageTrainingSettings,
    ) -> LanguageModel:
        family_by_code = {
            code: name for name, codes in settings.families.items() for code in codes
        }
        families = np.array(
            [family_by_code.get(code, OTHER_FAMILY) for code in languages]
        )
        family_masks = {str(name): families == name for name in np.unique(families)}
        class_counts = [
            len(family_masks),
            *(len(set(languages[mask])) for mask in family_masks.values()),
        ]
        if sum(n * (n - 1) // 2 for n in class_counts) > MAX_MACHINES:
            raise ValueError(
                f"Over {MAX_MACHINES} machines are needed. Name smaller families."
            )
        language_classifiers = {
            name: OneVsOneClassifier.fit(rows.where(mask), languages[mask], settings)
            for name, mask in family_masks.items()
        }
        return cls(
            OneVsOneClassifier.fit(rows, families, settings), language_classifiers
        )

    def describe(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the predicted family, language and confidence score for each text."""
        families, languages = np.full((2, len(texts)), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.among_families:
            rows = NGramProfiles.of(texts)
            has_features = rows.sizes > 0
            families[has_features], scores[has_features] = self.among_families.decide(
                rows.where(has_features)
            )
            for name, classifier in self.within_family.items():
                mask = has_features & (families == name)
                languages[mask], probs = classifier.decide(rows.where(mask))
                scores[mask] *= probs
        return families, languages, scores

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add each text's predicted ``family``, language ``lang_pred`` and ``score`` from 0 to 1.

        The score is the product of the two stages' confidences. Texts that are null or have no
        letters get ``und`` with score 0, as do all texts if the model had no training data. Long
        texts are not truncated, and exact ties go to the first label in sort order. Identical
        texts, including duplicate rows, get identical results. Other columns pass through, null or
        not, unless an output column has the same name. Empty input gives empty output.
        """
        return with_struct_fields(
            docs, per_text(self.describe, sanitize_text(), RESULT_SCHEMA)
        )
