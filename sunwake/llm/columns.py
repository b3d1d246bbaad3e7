"""Column expressions and join helpers shared by the text operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Combines the values of two adjacent windows, given the width of the second.
WindowCombiner = Callable[[Column, Column, int], Column]


def sanitize_text(name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD in a text column."""
    return F.make_valid_utf8(F.coalesce(F.col(name), F.lit("")))


def words(text: Column) -> Column:
    """Return the matches of ``WORD_PATTERN``. A literal split is much faster than matching."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def row_key() -> tuple[Column, Column]:
    """Return a compact join key for a document, even if its ID is null or duplicated."""
    return F.col("doc_id"), F.xxhash64("text").alias("text_hash")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    The optimiser may inline a plain column's expression into a lambda, where it would be
    re-evaluated for every array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def window_starts(items: Column, width: int) -> Column:
    """Return the zero-based start of each window of ``width`` items; empty if there are too few."""
    last = F.size(items) - width
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(
        F.array().cast("array<int>")
    )


def sliding_reduce(items: Column, width: int, merge: WindowCombiner) -> Column:
    """Reduce each sliding window of ``width`` items, in about log2(width) passes over the array."""

    def combine(left: Column, right: Column, right_width: int) -> Column:
        n_windows = F.greatest(F.size(items) - width + 1, F.lit(0))
        slices = F.slice(left, 1, n_windows), F.slice(
            right, width - right_width + 1, n_windows
        )
        return F.zip_with(*slices, lambda x, y: merge(x, y, right_width))

    if width == 1:
        return items
    if width % 2:
        return combine(sliding_reduce(items, width - 1, merge), items, 1)
    return let(
        sliding_reduce(items, width // 2, merge),
        lambda half: combine(half, half, width // 2),
    )


def quoted(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name longer than any in ``df``, so it cannot collide."""
    return "_" * (1 + max(map(len, df.columns)))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into columns, replacing existing columns with the same names.

    The struct is computed once per row, however many downstream filters and columns use its fields.
    """
    field_names = {
        name.lower() for name in df.select(struct_col).schema[0].dataType.names
    }
    other_cols = [
        quoted(name) for name in df.columns if name.lower() not in field_names
    ]
    return df.select(*other_cols, F.inline_outer(F.array(struct_col)))


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[Column | str],
    project: Callable[[Column], Column] = lambda match: match,
    how: str = "left",
) -> DataFrame:
    """Join ``lookup_df`` and add its non-key columns, or the fields ``project`` derives from them.

    ``keys`` are columns of ``df``, or expressions over them, named to match the lookup's unique
    key. The join is null-safe. Adaptive query execution can split a skewed key across tasks.
    """
    key_col = temp_column_name(df) + "key"
    entry_col = temp_column_name(df) + "entry"
    key_names = df.select(*keys).columns
    value_names = [name for name in lookup_df.columns if name not in key_names]
    entry = F.struct(
        F.struct(*key_names).alias("key"), F.struct(*value_names).alias("found")
    )
    joined = df.withColumn(key_col, F.struct(*keys)).join(
        lookup_df.select(entry.alias(entry_col)),
        F.col(key_col) == F.col(entry_col)["key"],
        how,
    )
    return with_struct_fields(joined, project(F.col(entry_col)["found"])).drop(
        key_col, entry_col
    )
