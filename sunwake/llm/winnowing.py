"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each n-gram of ``gram`` tokens gets a rolling hash. The minimum of every ``window`` consecutive
hashes is selected, taking the rightmost on a tie, and stored with its position. Two texts that
share a passage of ``gram + window - 1`` tokens are guaranteed to share a selected hash within it.

All steps use built-in per-document expressions, so no shuffle or Python UDF is needed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunwake.llm.columns import (
    WindowCombiner,
    let,
    sliding_reduce,
    sanitize_text,
    window_starts,
    with_struct_fields,
    words,
)

# Thai, kana and Han are written without spaces, so each of their characters is a token.
UNSPACED_SCRIPT_PATTERN = r"[\x{0E00}-\x{0E7F}\x{3040}-\x{9FFF}]"


def _sliding_windows(items: Column, width: int, combine: WindowCombiner) -> Column:
    """Like ``sliding_reduce``, but a non-empty array shorter than ``width`` forms one window."""

    def reduce_windows(values: Column) -> Column:
        rest = F.slice(values, 2, width)
        reduced = F.aggregate(rest, values[0], lambda acc, item: combine(acc, item, 1))
        is_short = F.size(values).between(1, width - 1)
        return F.when(is_short, F.array(reduced)).otherwise(
            sliding_reduce(values, width, combine)
        )

    return let(items, reduce_windows)


@dataclass(frozen=True)
class WinnowingConfig:
    """Fingerprinting settings. Tokens are words; case and whitespace are ignored."""

    gram: int = 5
    window: int = 4

    def __post_init__(self) -> None:
        if not (1 <= self.gram <= 32 and self.window >= 1):
            raise ValueError(
                "A gram has 1 to 32 tokens, and a window at least one gram."
            )

    @property
    def guarantee(self) -> int:
        """The minimum length, in tokens, at which a shared passage is always detected."""
        return self.gram + self.window - 1

    def gram_hashes(self, text: Column) -> Column:
        """Hash each n-gram. Text shorter than ``gram`` tokens yields one hash, and empty text none.

        The rolling hash is a polynomial over GF(2): each step shifts it by one bit and XORs in the
        next token, and the outgoing token cancels the same way. Multiple steps can be combined.
        """

        def roll_hash(acc: Column, next_hash: Column, steps: int) -> Column:
            return F.shiftleft(acc, steps).bitwiseXOR(next_hash)

        tokens = words(
            F.regexp_replace(
                F.lower(F.coalesce(text, F.lit(""))), UNSPACED_SCRIPT_PATTERN, " $0 "
            )
        )
        return _sliding_windows(
            F.transform(tokens, lambda token: F.xxhash64(token)), self.gram, roll_hash
        )

    def choose(self, hashes: Column) -> Column:
        """Select each window's rightmost minimum as distinct ``(position, hash)`` structs.

        Results are ordered by position. An array shorter than ``window`` forms one window.
        """

        def select_minima(values: Column) -> Column:
            def rightmost_argmin(left: Column, right: Column, _: int) -> Column:
                return F.when(values[right] <= values[left], right).otherwise(left)

            def build_entry(position: Column) -> Column:
                return F.struct(
                    position.alias("position"), values[position].alias("hash")
                )

            min_positions = _sliding_windows(
                window_starts(values, 1), self.window, rightmost_argmin
            )
            return F.transform(F.array_distinct(min_positions), build_entry)

        return let(hashes, select_minima)

    def marks(self, text: Column) -> Column:
        """Return a text's fingerprint: the selected hashes with their zero-based token offsets."""
        return self.choose(self.gram_hashes(text))


def add_fingerprints(
    docs: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Add a ``marks`` column with the fingerprint of each text, without truncating long texts.

    Null, empty or blank texts get an empty fingerprint; all others get at least one entry.
    Identical texts, including duplicate rows, get identical fingerprints. An existing ``marks``
    column is replaced and other columns pass through. Empty input produces empty output.
    """
    return with_struct_fields(
        docs, F.struct(config.marks(sanitize_text()).alias("marks"))
    )


def jaccard_similarity(fingerprint: Column, other: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""

    def compute_jaccard(hash_sets: Column) -> Column:
        total_size = F.size(hash_sets[0]) + F.size(hash_sets[1])
        return let(
            F.size(F.array_union(hash_sets[0], hash_sets[1])),
            lambda union_size: F.coalesce(
                F.try_divide(total_size - union_size, union_size), F.lit(1.0)
            ),
        )

    return let(
        F.array(F.array_distinct(fingerprint["hash"]), F.array_distinct(other["hash"])),
        compute_jaccard,
    )


def shared_hashes(fingerprint: Column, other: Column) -> Column:
    """Return each ``hash`` common to both fingerprints, with its first position in each text."""

    def to_sort_keys(entries: Column, is_other: bool) -> Column:
        # Signed ranks sort a hash's first position in one text just before its first in the other.
        sign = 1 if is_other else -1
        return F.transform(
            entries,
            lambda entry: F.struct(
                entry["hash"].alias("hash"),
                (sign * (entry["position"] + 1)).alias("rank"),
            ),
        )

    def find_matches(merged: Column) -> Column:
        def match_adjacent(entry: Column, index: Column) -> Column:
            next_entry = F.get(merged, index + 1)
            is_match = (
                (entry["hash"] == next_entry["hash"])
                & (entry["rank"] < 0)
                & (next_entry["rank"] > 0)
            )
            match = F.struct(
                (-entry["rank"] - 1).alias("position"),
                (next_entry["rank"] - 1).alias("other_position"),
                entry["hash"].alias("hash"),
            )
            return F.when(is_match, match)

        return F.sort_array(F.array_compact(F.transform(merged, match_adjacent)))

    return let(
        F.sort_array(
            F.concat(to_sort_keys(fingerprint, False), to_sort_keys(other, True))
        ),
        find_matches,
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated ``position:hash`` items with hexadecimal hashes."""
    items = F.transform(
        fingerprint,
        lambda entry: F.concat_ws(
            ":", entry["position"].cast("string"), F.hex(entry["hash"])
        ),
    )
    return F.concat_ws(" ", items)
