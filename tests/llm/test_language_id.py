"""Tests for language identification on held-out texts."""

from __future__ import annotations

import pytest

from skyledger.llm.language_id import fit_language_model
from tests.llm.corpus import SYLLABLES, documents, generate_text, values


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on data where one language has two scripts and a few labels are wrong or missing."""
    labels = {"north": "north", "south": "mixed", "east": "mixed"}
    examples = [
        (generate_text(n, 5 + n, language), labels[language])
        for n in range(80)
        for language in SYLLABLES
    ]
    examples += [
        (generate_text("wrong", 50), "mixed"),
        (generate_text("none", 50), None),
        (None, "north"),
        ("123", "digits"),
    ]
    texts, languages = zip(*examples, *[examples[0]] * 100)
    return fit_language_model(documents(spark, texts, lang=languages))


def test_classifies_held_out_texts_of_any_length(spark, model):
    texts = [
        generate_text(("new", n), n, language)
        for n in (4, 10, 100, 200_000)
        for language in SYLLABLES
    ]
    predictions = values(documents(spark, texts), model.classify())
    assert [prediction["lang_pred"] for prediction in predictions] == [
        "north",
        "mixed",
        "mixed",
    ] * 4
    assert all(
        0 < prediction["score"] <= 1 and not prediction["rejected"]
        for prediction in predictions
    )
    assert (
        set(model.languages) == {"north", "mixed"}
        and model.languages.count("mixed") > 1
    )


def test_classification_uses_full_text_not_prefix(spark, model):
    (prediction,) = values(
        documents(
            spark, [f"{generate_text(1, 3000)} {generate_text(2, 60_000, 'south')}"]
        ),
        model.classify(),
    )
    assert prediction["lang_pred"] == "mixed"


def test_rejects_unknown_languages_and_marks_texts_without_letters_undetermined(
    spark, model
):
    texts = [
        "αυτό είναι ένα κείμενο σε άλλη γλώσσα",
        "xqkv pfkx qqvk xkpf vqpk",
        None,
        "",
        "12 + 3 = 15 !",
    ]
    predictions = values(documents(spark, texts), model.classify())
    assert all(prediction["rejected"] for prediction in predictions)
    assert [prediction["lang_pred"] == "und" for prediction in predictions] == [
        False,
        False,
        True,
        True,
        True,
    ]


def test_empty_model_returns_undetermined_without_rejecting(spark):
    empty_df = documents(spark, [], lang=[])
    prediction_col = fit_language_model(empty_df).classify()
    assert values(empty_df, prediction_col) == []
    assert values(documents(spark, ["words"]), prediction_col) == [
        {"lang_pred": "und", "score": 0.0, "rejected": False}
    ]
