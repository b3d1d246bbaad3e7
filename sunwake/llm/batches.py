"""NumPy utilities for processing batches of texts in Python UDFs."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 19
# Per-row overhead added to the text size, so that a chunk's row count is also bounded.
ROW_BYTES = 128
SPACE = 0x20

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


def offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Expand segment ``offsets`` into one segment ID per element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def find_sorted_indices(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query value in the sorted ``keys``, or -1 if it is missing."""
    if not len(keys):
        return np.full(queries.shape, -1)
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, indices, -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective avalanche mixer for 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def extend_hash(prefix_hash: np.ndarray, item: np.ndarray | int) -> np.ndarray:
    """Hash a sequence incrementally from the hash of its prefix and its last item."""
    return mix64(prefix_hash * np.uint64(_HASH_BASE) + item)


class CodePoints:
    """Texts concatenated into one array of code points, with a space after each text."""

    def __init__(self, texts: pa.Array):
        strings = texts.to_pylist()
        self.points = np.frombuffer(
            " ".join([*strings, ""]).encode("utf-32-le"), np.uint32
        )
        self.bounds = offsets([len(string) + 1 for string in strings])

    def where(self, predicate: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Evaluate a ``numpy.strings`` predicate, such as ``isalpha``, for each code point."""
        alphabet = np.arange(self.points.max(initial=0) + 1, dtype=np.uint32)
        return predicate(alphabet.view("U1")).take(self.points)

    def span_hasher(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a function that maps start and end offsets to 64-bit hashes of those spans."""
        size = len(self.points)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(
            np.full(size, _HASH_BASE, np.uint64).cumprod() * (self.points + 1),
            out=sums[1:],
        )
        inverse_powers = np.full(size + 1, _HASH_BASE_INVERSE, np.uint64).cumprod()
        return lambda starts, ends: mix64(
            (sums[ends] - sums[starts]) * inverse_powers[starts]
        )


def iter_chunks(
    texts: pa.Array | pa.ChunkedArray, size: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield chunks of about ``size`` bytes, to bound the memory used by derived arrays."""
    row_sizes = pc.binary_length(texts).to_numpy() + ROW_BYTES
    chunk_starts = np.flatnonzero(np.diff(offsets(row_sizes)[:-1] // size, prepend=-1))
    for start, end in pairwise([*chunk_starts, len(texts)]):
        yield texts[start:end]


def hash_words(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace; return the word hashes and each text's ``offsets`` into them."""
    hashes = [np.empty(0, np.uint64)]
    counts = [np.empty(0, np.int64)]
    for text in map(CodePoints, iter_chunks(texts)):
        starts, ends = find_true_runs(
            (text.points != SPACE) & ((text.points < 9) | (text.points > 13))
        )
        hashes.append(text.span_hasher()(starts, ends))
        counts.append(np.diff(np.searchsorted(starts, text.bounds)))
    return np.concatenate(hashes), offsets(np.concatenate(counts))


def per_text(
    func: Callable[[pa.Array], Sequence],
    text: Column,
    ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Map non-null texts to structs with an Arrow UDF. ``func`` returns a chunk's field arrays."""
    schema = StructType.fromDDL(ddl)
    fields = list(to_arrow_type(schema))

    def to_struct(columns: Sequence) -> pa.StructArray:
        arrays = [
            pa.array(data, field.type)
            for data, field in zip(columns, fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [to_struct(func(chunk)) for chunk in iter_chunks(texts, chunk_bytes)]
        )

    return F.arrow_udf(process_batch, schema)(text)
