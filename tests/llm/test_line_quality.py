"""Tests for line rules, document filtering, and base quality metrics against reference SQL."""

import random
import re

from pyspark.sql import functions as F

from sunwake.llm.line_quality import first_violated_rule, clean_lines
from sunwake.llm.queries import line_quality
from sunwake.llm.queries_sql import BASE_QUALITY_MEASURES
from sunwake.sources.storage import read_input
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import collect_sorted_by_id, numbered, edge_case_rows, random_text

# The garbled lines are synthetic test data.
LINES = {
    "A plain sentence.": None,
    'She asked, "Why?" \r': None,
    "これは文です。": None,
    "Tom & Jerry spent 5% of what they had on the cheese that day.": None,
    "The list runs as follows:": None,
    "One whole sentence comes first. Then a cut": None,
    "A line that just stops": "punctuation",
    "No. 5 is for sale at example.com": "punctuation",
    "buy buy buy buy now. now. now.": "boilerplate",
    "BUY!! THIS!! NOW!!": "punctuation",
    "win### big$$$ today.": "punctuation",
    "Home | News | Sport | Contact.": "navigation",
    "Shop > Garden > Tools": "navigation",
    "Read more...": "navigation",
    "© 2020 Example. All Rights Reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    f"{random_text(1, 40)} So reads their privacy policy.": None,
}


def test_reports_first_violated_rule_for_each_line(spark):
    violations_df = numbered(spark, LINES).select(
        "text", first_violated_rule(F.col("text"))
    )
    assert dict(violations_df.collect()) == LINES


def test_drops_bad_lines_and_rejects_heavily_filtered_documents(spark):
    article = f"{random_text(1, 30)}\n{random_text(2, 30)}"
    menu = " | ".join(random_text(3, 90).split())
    texts = [
        f"Home\n{article}\n\nAll rights reserved.",
        f"{article}\n{menu}",
        "Too short.",
        article * 2,
    ]
    rows = collect_sorted_by_id(clean_lines(numbered(spark, texts)))
    assert [row.clean_text for row in rows[:2]] == [article, article]
    assert (rows[0].n_boilerplate_lines, rows[0].n_navigation_lines) == (1, 1)
    assert [row.base_failed for row in rows] == [False, False, True, True]
    assert [row.kept for row in rows] == [True, False, False, False]


def test_base_metrics_match_reference_sql(spark, sample_dir, tmp_path):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n"], k=size)) for size in range(0, 120, 4)
    ]
    docs_df = numbered(spark, [row[1] for row in edge_case_rows()] + repetitive_texts)
    docs_df.coalesce(1).write.parquet(str(tmp_path / "written"))
    next(tmp_path.glob("written/*.parquet")).rename(tmp_path / "documents.parquet")
    for input_dir in (sample_dir, str(tmp_path)):
        expected = run_sql(BASE_QUALITY_MEASURES, input_dir)
        assert_same_rows(
            line_quality(spark, input_dir).select(expected.column_names), expected
        )


def test_quality_filter_agrees_with_labels(spark, sample_dir):
    labeled_df = line_quality(spark, sample_dir).join(
        read_input(spark, sample_dir, "labels"), "doc_id"
    )
    pass_rate = F.avg(F.col("kept").cast("int"))
    rate_by_label = dict(
        labeled_df.where("NOT base_failed").groupBy("quality").agg(pass_rate).collect()
    )
    assert rate_by_label[1] >= 0.99 and rate_by_label[0] <= 0.02


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    rows = clean_lines(odd_documents).collect()
    assert len(rows) == odd_documents.count() and {row.size for row in rows} == {
        "extra"
    }
    for row in (row for row in rows if not row.text):
        assert (row.n_words, row.lost_share, row.clean_text, row.kept) == (
            0,
            0,
            "",
            False,
        )
    assert [row.kept for row in rows if row.doc_id in (4, 7)] == [True] * 4
    assert clean_lines(no_documents).count() == 0


def test_quality_filter_avoids_recomputation_shuffles_and_python_udfs(
    documents, plan_of
):
    plan = plan_of(clean_lines(documents).where("kept"))
    assert not re.search("Exchange|Python|Pandas|Arrow", plan)
    assert not re.search("Filter.*regexp_extract_all", plan)
