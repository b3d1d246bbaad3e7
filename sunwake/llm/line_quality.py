"""Line-first cleaning: judge every line, remove those that fail, then judge what is left.

Everything is a built-in expression over one document, so there is no shuffle and no Python.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunwake.llm.columns import (
    WORD_PATTERN,
    let,
    sliding_reduce,
    sanitize_text,
    with_struct_fields,
    words,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
# A line up to the last mark that ends a sentence, in several scripts, or to a closing colon.
COMPLETE_SENTENCES_PATTERN = (
    r"""(?s)^.*(?:[.!?…。！？؟।]["'”’»)\]]*+(?!\w)|:(?=\s*+$))\s*+"""
)
REPEATED_WORD_PATTERN = r"(?<!\S)(\S++)\s++(?=\1(?!\S))"
REPEATED_PUNCTUATION_PATTERN = r"[!?]{2,}"
MENU_SEPARATOR_PATTERN = r"[|»›•·]| [>/] "
# Whole lines that only lead elsewhere.
MENU_LABELS = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "back to top",
    "skip to content",
    "read more",
    "log in",
    "sign in",
    "sign up",
    "contact us",
    "about us",
    "share",
)
# Phrases of legal notices, consent banners and placeholders.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "©",
    "licensed under",
    "released under the",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)
RULES = ("boilerplate", "navigation", "punctuation")


@dataclass(frozen=True)
class LineRules:
    """The limits of the line rules, and of the verdict on a document."""

    # A line is navigation if it has this many separators and short stretches between them.
    min_menu_separators: int = 2
    max_words_per_menu_item: int = 4
    # Symbols and stacked marks, such as "!!", that a line may have for each word.
    max_marks_per_word: float = 0.3
    # The share of a line that must lie in finished sentences.
    min_finished_share: float = 0.5
    # A line is filler if this share of its words is repeated by the next one.
    max_stutter_share: float = 0.4
    # A longer line is prose, even if it mentions one of the phrases.
    max_boilerplate_words: int = 30
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_lost_share: float = 0.4
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30


def first_violated_rule(line: Column, rules: LineRules = LineRules()) -> Column:
    """The first of the ``RULES`` that a line with a word breaks, or null."""

    def first_broken(n_words: Column) -> Column:
        phrases = F.lit(list(rules.boilerplate_phrases)).cast("array<string>")
        has_phrase = let(
            F.lower(line), lambda low: F.exists(phrases, lambda p: low.contains(p))
        )
        is_menu = line.rlike(rf"(?i)^\W*+(?:{'|'.join(MENU_LABELS)})\W*+$") | let(
            F.regexp_count(line, F.lit(MENU_SEPARATOR_PATTERN)),
            lambda cuts: (cuts >= rules.min_menu_separators)
            & (n_words - cuts <= rules.max_words_per_menu_item * (cuts + 1)),
        )
        marks = F.regexp_count(
            line, F.lit(f"{SYMBOL_PATTERN}|{REPEATED_PUNCTUATION_PATTERN}")
        )
        is_noisy = marks > rules.max_marks_per_word * n_words
        finished = F.octet_length(F.regexp_extract(line, COMPLETE_SENTENCES_PATTERN, 0))
        is_unfinished = finished < rules.min_finished_share * F.octet_length(line)
        is_filler = (
            F.regexp_count(line, F.lit(REPEATED_WORD_PATTERN))
            > rules.max_stutter_share * n_words
        )
        is_notice = (n_words <= rules.max_boilerplate_words) & has_phrase
        return (
            F.when(is_notice | is_filler, "boilerplate")
            .when(is_menu, "navigation")
            .when(is_unfinished | is_noisy, "punctuation")
        )

    return let(F.size(words(line)), first_broken)


def count_repeated_words(items: Column, width: int) -> Column:
    """How many words lie in a run of ``width`` words that occurs twice or more.

    Runs are compared by 64-bit hashes. Sorting brings equal runs together, so the cost is
    n log n, and texts without any repeat skip the sort.
    """

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(run: Column, place: Column) -> Column:
            twins = (F.get(ordered, place + side)["hash"] for side in (-1, 1))
            return run["hash"].isin(*twins)

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        fresh = F.transform(
            starts, lambda at, i: F.least(at - F.get(starts, i - 1), F.lit(width))
        )
        return _array_sum(fresh)

    def count(hashes: Column) -> Column:
        placed = F.transform(
            hashes, lambda run, at: F.struct(run.alias("hash"), at.alias("start"))
        )
        has_repeat = F.size(F.array_distinct(hashes)) < F.size(hashes)
        starts = let(F.sort_array(placed), repeated_starts)
        return F.when(has_repeat, let(starts, covered)).otherwise(0)

    def of_runs(hashes: Column) -> Column:
        return sliding_reduce(
            hashes, width, lambda head, tail, _: F.xxhash64(head, tail)
        )

    return let(let(F.transform(items, lambda word: F.xxhash64(word)), of_runs), count)


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(
        numbers, F.lit(0).cast("long"), lambda total, number: total + number
    )


def _word_metrics(items: Column, rules: LineRules) -> Column:
    return F.struct(
        F.size(items).cast("long").alias("n_words"),
        F.length(F.concat_ws("", items)).cast("long").alias("word_chars"),
        count_repeated_words(items, rules.repeat_window).alias("n_repeat_words"),
    )


def _evaluate_quality(
    text: Column, measures: Column, lines: Column, rules: LineRules
) -> Column:
    def breaking(rule: str | None) -> Column:
        return F.filter(lines, lambda line: line["broken"].eqNullSafe(F.lit(rule)))[
            "text"
        ]

    n_words = measures["n_words"]
    n_repeat_words = measures["n_repeat_words"]
    left, before = (
        F.length(F.concat_ws("", part)) for part in (breaking(None), lines["text"])
    )
    lost_share = F.coalesce(1 - F.try_divide(left, before), F.lit(0.0))
    too_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | too_repetitive
    return F.struct(
        n_words.alias("n_words"),
        measures["word_chars"].alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines["text"])))
        .cast("long")
        .alias("n_dup_lines"),
        n_repeat_words.alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & (lost_share <= rules.max_lost_share)).alias("kept"),
        *(
            F.size(breaking(rule)).cast("long").alias(f"n_{rule}_lines")
            for rule in RULES
        ),
        lost_share.alias("lost_share"),
        F.concat_ws("\n", breaking(None)).alias("clean_text"),
    )


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Remove each document's bad lines, and say whether the rest is worth keeping.

    Adds ``clean_text`` (the lines that have a word and break no rule), the number of lines that
    each rule removed, and ``lost_share``, their share of the characters in lines with a word.
    Measured on the original text are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (lines equal to an earlier one) and ``n_repeat_words``; ``base_failed`` marks a text that is
    too short or too repetitive. A document is ``kept`` unless it failed so or lost too much.

    A null or empty text has zero counts and is not kept. Every row, repeated or not, is judged
    alone and in full, whatever its length, and a share exactly on its limit passes. Other columns
    pass through unless a result has their name, and an empty table stays empty.
    """

    def judged(line: Column) -> Column:
        return F.struct(
            line.alias("text"), first_violated_rule(line, rules).alias("broken")
        )

    def judge(text: Column) -> Column:
        lines = F.transform(
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)), judged
        )
        return let(
            let(words(text), lambda items: _word_metrics(items, rules)),
            lambda measures: let(
                lines, lambda bound: _evaluate_quality(text, measures, bound, rules)
            ),
        )

    return with_struct_fields(docs, let(sanitize_text(), judge))
