"""Small test corpora. All texts, names and numbers are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from sunwake.operators.reshape import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [
    f"{prefix}{suffix}"
    for prefix in "bdfgklmnprst"
    for suffix in ("a", "el", "io", "um", "é")
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, num_words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=num_words)) + "."


def numbered(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts, using each text's index as its ``doc_id``."""
    return create_small_df(spark, enumerate(texts), "doc_id long, text string")


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty and very long texts, and duplicate IDs and rows."""
    duplicate_row = (
        7,
        f"{random_text(7, 40)} Write to ada@example.org today.",
        "en",
        "web",
    )
    rows = [
        *(
            (doc_id, random_text(doc_id, 30 + doc_id), "en", "books")
            for doc_id in range(10, 22)
        ),
        (1, None, "en", "web"),
        (2, "", None, "web"),
        (3, " \t\n", "en", None),
        (4, random_text(4, 30_000), "en", "web"),
        (5, "x" * 100_000, None, "web"),
        (6, "İß \U0001f600 \x00 中文\xa0é\r\n", None, ""),
        duplicate_row,
        duplicate_row,
        (7, random_text(8, 25), "en", "web"),
        (None, random_text(9, 25), "en", None),
        (None, None, None, None),
    ]
    return [(*row, None if row[1] is None else len(row[1])) for row in rows]
