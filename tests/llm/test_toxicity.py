"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscated variants are synthetic."""

from __future__ import annotations

import pytest

from skyledger.llm.toxicity import THRESHOLD, fit_toxicity_model
from tests.llm.corpus import documents, replace_random_words, generate_text, values

INSULTS = ["idiot", "loser", "stupid"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "L0$3R": "loser",
    "s t u p i d": "stupid",
    "l.o.s.e.r": "loser",
    "stuuuuupiiid": "stupid",
    "id​iot": "idiot",
    "lоsеr": "loser",
    "st*pid": "stupid",
    "5 t u p 1 d": "stupid",
}


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(n, 30)} {INSULTS[n % 3] if n % 4 == 0 else 'good'} {generate_text(-n, 30)}"
        for n in range(600)
    ]
    train_labels = [(n, int(n % 4 == 0)) for n in range(600)]
    edge_case_labels = [(None, 1), (5, None), (9999, 1), (600, 0), train_labels[0]]
    return fit_toxicity_model(
        documents(spark, [*texts, None, ""]),
        labels(spark, train_labels + edge_case_labels),
    )


def test_deobfuscates_insults_and_preserves_normal_text(spark, model):
    normal_texts = ["good 1984 and 3.14", "thing, sting!", "скова нили", ""]
    deobfuscated = values(
        documents(spark, [*OBFUSCATED_INSULTS, *normal_texts, None]),
        model.characters.restored(),
    )
    assert deobfuscated == [*OBFUSCATED_INSULTS.values(), *normal_texts, ""]


def test_classifies_held_out_texts_despite_obfuscation(spark, model):
    terms = [*INSULTS, *OBFUSCATED_INSULTS, *["good"] * 20]
    texts = [
        f"{generate_text(('new', n), 40)} {term} {generate_text(('end', n), 9)}"
        for n, term in enumerate(terms)
    ]
    scores = values(documents(spark, texts), model.score())
    assert [score >= THRESHOLD for score in scores] == [
        term != "good" for term in terms
    ]


def test_long_texts_are_not_truncated_and_empty_texts_score_lowest(spark, model):
    long_text = generate_text("long", 400_000)
    texts = [f"{long_text} stupid 1diot", long_text, "a" * 20_000, "", None]
    toxic_score, *non_toxic_scores = values(documents(spark, texts), model.score())
    assert THRESHOLD <= toxic_score <= 1
    assert (
        0 <= non_toxic_scores[-1] == non_toxic_scores[-2] == min(non_toxic_scores)
        and max(non_toxic_scores) < THRESHOLD
    )


@pytest.mark.parametrize(
    "words",
    [1_500, 60_000],
    ids=["thousands of cues", "more cues than 16 bits can number"],
)
def test_detects_rare_insults_despite_near_duplicates_of_long_toxic_text(spark, words):
    texts = [
        f"{generate_text(n, 30)} {INSULTS[n % 3] if n < 24 else 'good'} {generate_text(-n, 30)}"
        for n in range(600)
    ]
    long_toxic_text = f"{generate_text('rant', words, 'south')} idiot {generate_text('rant', words, 'east')}"
    texts += [replace_random_words(long_toxic_text, n, 3) for n in range(20)]
    train_labels = [(n, int(n < 24 or n >= 600)) for n in range(len(texts))]
    model = fit_toxicity_model(documents(spark, texts), labels(spark, train_labels))
    held_out_texts = [
        f"{generate_text(('new', word), 40)} {word}" for word in [*INSULTS, "good"]
    ] + [generate_text("calm", 400, "south")]
    scores = values(documents(spark, held_out_texts), model.score())
    assert [score >= THRESHOLD for score in scores] == [True, True, True, False, False]


def test_unmatched_labels_do_not_count_towards_max_examples(spark):
    texts = [
        f"{generate_text(n, 30)} {'idiot' if n % 4 == 0 else 'good'}"
        for n in range(100)
    ]
    labels_df = spark.range(100_000).selectExpr(
        "id AS doc_id", "int(id % 4 = 0) AS toxic"
    )
    model = fit_toxicity_model(
        documents(spark, texts), labels_df, max_examples=len(texts)
    )
    scores = values(
        documents(
            spark, [f"{generate_text('new', 30)} {word}" for word in ("idiot", "good")]
        ),
        model.score(),
    )
    assert [score >= THRESHOLD for score in scores] == [True, False]


def test_empty_training_set_gives_zero_scores(spark):
    model = fit_toxicity_model(documents(spark, []), labels(spark, []))
    assert values(documents(spark, ["idiot", None]), model.score()) == [0.0, 0.0]
    assert values(documents(spark, []), model.score()) == []
