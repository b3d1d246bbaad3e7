"""Training utilities for small linear classifiers: size-limited stratified sampling and L-BFGS."""

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunwake.llm.columns import sanitize_text
from sunwake.operators.reshape import computed

# Each text counts as at least this many bytes, so the byte budget also limits the row count.
MIN_TEXT_BYTES = 64
SLOTS_PER_OCTAVE = 64
LBFGS_HISTORY_SIZE = 10


def text_summary_columns() -> tuple[Column, Column]:
    """Return the ``text_hash`` and ``text_bytes`` columns, which replace the text in sampling."""
    size = F.greatest(F.octet_length("text"), F.lit(MIN_TEXT_BYTES))
    return F.xxhash64("text").alias("text_hash"), size.alias("text_bytes")


def sample_texts_by_label(
    docs: DataFrame, labelled: DataFrame, max_bytes: int
) -> pa.Table:
    """Sample whole texts totalling at most ``max_bytes``, with an equal byte budget per label.

    ``labelled`` holds the ``text_summary_columns`` and a ``label`` for a subset of ``docs``. Rows
    with a null label and texts larger than the per-label budget are excluded, and duplicates count
    once. The result has the columns of ``labelled`` plus ``text``, and is determined only by the
    texts and labels.
    """
    labelled = labelled.where(F.col("label").isNotNull())
    label_budget = max_bytes // max(1, labelled.select("label").distinct().count())
    # Hash buckets shrink geometrically towards the smallest hash, so the first buckets fit the
    # budget at any data size.
    bucket = F.floor(
        SLOTS_PER_OCTAVE * F.log2(F.shiftrightunsigned("text_hash", 1) + 1.0)
    )
    bucketed = (
        labelled.where(F.col("text_bytes") <= label_budget)
        .distinct()
        .withColumn("slot", bucket)
    )
    cumulative_bytes = F.sum("bytes").over(Window.partitionBy("label").orderBy("slot"))
    cutoffs = (
        bucketed.groupBy("label", "slot")
        .agg(F.sum("text_bytes").alias("bytes"))
        .select(
            "label",
            F.when(cumulative_bytes <= label_budget, F.col("slot")).alias("slot"),
        )
        .groupBy("label")
        .agg(F.max("slot").alias("last_slot"))
    )
    selected = (
        bucketed.join(cutoffs, "label")
        .where("slot <= last_slot")
        .drop("slot", "last_slot")
    )
    texts = docs.select(text_summary_columns()[0], sanitize_text().alias("text"))
    sample = (
        texts.join(F.broadcast(computed(selected)), "text_hash").distinct().toArrow()
    )
    return sample.sort_by(
        [("text_hash", "ascending"), ("label", "ascending")]
    ).combine_chunks()


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    max_steps: int,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Minimise a convex ``objective`` returning (loss, gradient) by L-BFGS with backtracking."""
    params, (loss, gradient) = initial_params, objective(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_lbfgs_direction(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        improvement = loss - trial[0]
        grad_diff = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if step @ grad_diff <= 0 or (history and improvement <= tolerance * abs(loss)):
            break
        history.append((step, grad_diff))
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
