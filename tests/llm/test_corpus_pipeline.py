"""Tests for each corpus pipeline stage, run on the previous stage's output."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from sunwake.errors import MissingInputError
from sunwake.sources.storage import materialize
from tests.llm.corpus import split_words
from tests.llm.test_jaccard_join import expected_components, exact_similar_pairs


def run_stages(spark, df):
    """Run the stages in order and return their output rows, keyed by stage name."""
    results, input_dtypes = {}, df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_dtypes
        df = materialize(stage(spark, df, ""))
        results[name] = df.orderBy("doc_id").collect()
    return results


@pytest.fixture(scope="module")
def stages(spark, documents):
    return run_stages(spark, documents)


def test_clean_documents_pass_language_identification(stages):
    assert len(stages["language_id"]) >= 995


def test_deduplication_keeps_one_document_per_component(stages):
    docs = stages["language_id"]
    components = expected_components(
        len(docs), exact_similar_pairs([doc.text for doc in docs])
    )
    assert stages["near_duplicates"] == [
        docs[index] for index, label, _ in components if index == label
    ]


def test_redacts_emails_and_updates_n_chars(stages):
    before = stages["near_duplicates"]
    after = stages["personal_data"]
    emails_and_docs = [
        (re.findall(r"\S+@\S+", original.text), redacted)
        for original, redacted in zip(before, after)
    ]
    assert len(before) == len(after) and any(emails for emails, _ in emails_and_docs)
    assert not any(
        email in redacted.text
        for emails, redacted in emails_and_docs
        for email in emails
    )
    assert all(doc.n_chars == len(doc.text) for doc in after)


def test_source_mix_matches_target_weights(stages):
    word_counts = Counter()
    for doc in stages["source_mix"]:
        word_counts[doc.source] += len(split_words(doc.text))
    upweighted_count = sum(word_counts[source] for source in sorted(word_counts)[::3])
    assert upweighted_count / word_counts.total() == pytest.approx(35 / 55, abs=0.02)
    assert set(stages["source_mix"]) < set(stages["personal_data"])


def test_packing_includes_every_document_copy(stages):
    first_chunks = [chunk for chunk in stages["packing"] if chunk.start == 0]
    assert [chunk.doc_id for chunk in first_chunks] == [
        doc.doc_id for doc in stages["source_mix"]
    ]
    stored_bytes = sum(len(chunk.ids) for chunk in stages["packing"])
    assert stored_bytes == 4 * sum(chunk.doc_tokens for chunk in first_chunks)


def test_all_stages_handle_edge_case_rows(spark, odd_documents):
    results = run_stages(spark, odd_documents)
    assert len(results["language_id"]) == odd_documents.count() - 4
    assert len(results["near_duplicates"]) == len(results["language_id"]) - 1
    assert {(doc.Score, doc.own, doc["a.b"]) for doc in results["source_mix"]} == {
        ("extra",) * 3
    }
    assert results["packing"]


def test_resumes_from_saved_stage_output(spark, odd_documents, tmp_path):
    argv = ["--tables=gone", f"--output={tmp_path}", "--first-stage=packing"]
    with pytest.raises(MissingInputError, match="source_mix"):
        corpus_pipeline.main(argv)
    odd_documents.write.parquet(str(tmp_path / "source_mix"))
    corpus_pipeline.main(argv)
    chunks_df = spark.read.parquet(str(tmp_path / "packing"))
    assert chunks_df.where("start = 0").count() == odd_documents.count()


@pytest.mark.parametrize(
    ("name", "wordless"),
    [("near_duplicates", 1), ("personal_data", 4), ("source_mix", 0)],
)
def test_downstream_stages_handle_null_and_blank_text(
    spark, odd_documents, name, wordless
):
    result_df = dict(corpus_pipeline.STAGES)[name](spark, odd_documents, "")
    assert result_df.dtypes == odd_documents.dtypes
    assert sum(not split_words(doc.text) for doc in result_df.collect()) == wordless


def test_empty_corpus_produces_empty_output(spark, no_documents, tmp_path):
    no_documents.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
