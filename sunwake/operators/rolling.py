"""Rolling means and standard deviations over rows that Spark has already partitioned and sorted.

Spark's sliding windows recompute the whole frame for every row, one value at a time. For
the thirty rolling features that is about eight times slower than computing them on Arrow batches.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa

# (source column, "mean" or "std", window size in rows)
RollingStatistic = tuple[str, str, int]


def _window_row_indices(
    batch: pa.RecordBatch, keys: Sequence[str], span: int
) -> np.ndarray:
    """Return the row indices at lags 0 to ``span - 1`` for each row, or -1 outside its series."""
    row_indices = np.arange(len(batch))
    key_codes = [
        batch[key].dictionary_encode("encode").indices.to_numpy() for key in keys
    ]
    is_series_start = np.diff(key_codes, prepend=-1).any(axis=0)
    lag_indices = row_indices - np.arange(span)[:, None]
    return np.where(
        lag_indices >= np.maximum.accumulate(row_indices * is_series_start),
        lag_indices,
        -1,
    )


def _compute_window_stats(frames: np.ndarray) -> dict[str, np.ndarray]:
    """Return each column's mean and sample standard deviation, or NaN if it has too few values.

    Values are shifted by the frame minimum, so a constant frame has a deviation of exactly 0.
    """
    count = len(frames) - np.isnan(frames).sum(axis=0)
    frame_min = np.fmin.reduce(frames)
    shifted = np.fmax(frames - frame_min, 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        shifted_mean = shifted.sum(axis=0) / count
        sum_of_squares = (
            np.einsum("ij,ij->j", shifted, shifted) - count * shifted_mean**2
        )
        return {
            "mean": frame_min + shifted_mean,
            "std": np.sqrt(sum_of_squares / (count - 1)),
        }


def append_rolling(
    statistics: Mapping[str, RollingStatistic],
    keys: Sequence[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Append rolling statistics to sorted batches, buffering only one frame between batches."""
    max_span = max(span for _, _, span in statistics.values())
    lookback_buffer = []
    for batch in batches:
        rows = pa.concat_batches([*lookback_buffer, batch])
        lookback_buffer = [rows[-max_span:]]
        frame_indices = _window_row_indices(rows, keys, max_span)[
            :, len(rows) - len(batch) :
        ]
        stats_cache = {}
        for name, (source, kind, span) in statistics.items():
            if (source, span) not in stats_cache:
                values = np.append(rows[source].to_numpy(zero_copy_only=False), np.nan)
                stats_cache[source, span] = _compute_window_stats(
                    values.take(frame_indices[:span])
                )
            result = pa.array(stats_cache[source, span][kind], from_pandas=True)
            batch = batch.append_column(name, result)
        yield batch
