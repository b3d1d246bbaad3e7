"""Tests for language identification on held-out documents and synthetic related languages."""

import random

import pytest
from pyspark.sql import functions as F

from sunwake.llm import language
from sunwake.llm.language import LanguageModel, LanguageTrainingSettings
from sunwake.llm.queries import document_languages
from sunwake.operators.reshape import create_small_df
from tests.llm.corpus import collect_sorted_by_id, numbered

# The first three languages differ by a single syllable.
SYLLABLES = {
    "da": "sk ør en et hv af",
    "no": "sk ør en et hv av",
    "sv": "sk ør en et hv äv",
    "ru": "ст ов на ый ть по",
    "xx": "ku ma ri to ne za",
}


def generate_text(lang: str, seed: int, num_words: int = 60) -> str:
    rng = random.Random(f"{lang} {seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=2)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def spoken(spark):
    rows = [
        (generate_text(lang, seed), lang) for lang in SYLLABLES for seed in range(30)
    ]
    return create_small_df(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(spoken):
    return LanguageModel.fit(spoken)


def test_trains_one_vs_one_classifiers_across_and_within_families(model):
    assert list(model.among_families.classes) == ["germanic", "other", "slavic"]
    assert len(model.among_families.machines) == 3
    classifier_counts = {
        family: len(ensemble.machines)
        for family, ensemble in model.within_family.items()
    }
    assert classifier_counts == {"germanic": 3, "other": 0, "slavic": 0}


def test_distinguishes_closely_related_languages(spark, model):
    rows = collect_sorted_by_id(
        model.identify(numbered(spark, [generate_text(lang, 99) for lang in SYLLABLES]))
    )
    assert [row.lang_pred for row in rows] == list(SYLLABLES)
    assert [row.family for row in rows] == ["germanic"] * 3 + ["slavic", "other"]
    assert all(0.8 < row.score <= 1 for row in rows)


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text('ru', 1, 20_000)} {generate_text('xx', 1, 150_000)}"
    assert model.identify(numbered(spark, [text])).first().lang_pred == "xx"


def test_text_without_letters_is_undetermined(spark, model):
    rows = model.identify(
        numbered(spark, [None, "", " \n", "12 + 3 = ½ \U0001f600"])
    ).collect()
    assert {(row.lang_pred, row.score) for row in rows} == {("und", 0)}


def test_prediction_is_independent_of_adjacent_rows(spark, model):
    texts = ["av", generate_text("ru", 1), "av", "", "av"]
    predictions_df = model.identify(numbered(spark, texts).coalesce(1)).where(
        "text = 'av'"
    )
    assert predictions_df.select("lang_pred", "score").distinct().count() == 1


def test_accuracy_on_held_out_documents(spark, sample_dir, documents):
    predictions_df = document_languages(spark, sample_dir).join(documents, "doc_id")
    accuracy = F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
    assert (
        dict(predictions_df.groupBy("held_out").agg(accuracy).collect())[True] >= 0.99
    )


def test_fit_rejects_too_many_classifiers(spoken, monkeypatch):
    monkeypatch.setattr(language, "MAX_MACHINES", 9)
    with pytest.raises(ValueError, match="smaller families"):
        LanguageModel.fit(spoken, LanguageTrainingSettings(families={}))


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    rows = LanguageModel.fit(odd_documents).identify(odd_documents).collect()
    assert len(rows) == odd_documents.count() and {row.size for row in rows} == {
        "extra"
    }
    assert all(
        row.lang_pred == ("en" if (row.text or "").strip() else "und") for row in rows
    )
    empty_model = LanguageModel.fit(no_documents)
    assert empty_model.identify(no_documents).count() == 0
    assert {row.lang_pred for row in empty_model.identify(odd_documents).collect()} == {
        "und"
    }
