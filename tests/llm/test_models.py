"""Held-out accuracy of the trained models on invented texts."""

import random

import numpy as np
import pytest

from lakeloader.llm.language_id import LanguageModel, identify_languages, language_known, learn_languages
from lakeloader.llm.quality import learn_quality, score_quality

PARTS = {"aa": ["the", "ing", "th", "er"], "bb": ["ung", "sch", "ein", "ü"], "cc": ["eau", "ç", "tion", "é"]}


@pytest.fixture(scope="module")
def labelled(spark):
    chance = random.Random(1)
    word = lambda lang: "".join(chance.choice(PARTS[lang]) for _ in range(chance.randint(1, 4)))
    rows = []
    for k in range(400):
        lang, good = chance.choice(list(PARTS)), k % 3 > 0
        words = [word(lang) + ("" if good else chance.choice(["!!", "***"])) for _ in range(chance.randint(10, 60))]
        rows.append((k, " ".join(words), lang, int(good)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, good int")


def test_languages(labelled, odd_docs, no_docs, rows):
    model = learn_languages(labelled.where("doc_id < 300").selectExpr("doc_id", "text", "lang AS label"))
    held_out = labelled.where("doc_id >= 300")
    found = identify_languages(held_out, model).join(held_out, "doc_id").collect()
    assert sum(r["language"] == r["lang"] for r in found) >= 98
    odd = {r["doc_id"]: r for r in identify_languages(odd_docs, model).collect()}
    assert all((odd[k]["language"], odd[k]["score"], odd[k]["rejected"]) == ("und", 0.0, True) for k in (8, 9, 10))
    assert identify_languages(no_docs, model).count() == 0


def test_no_rightly_identified_text_is_rejected(spark):
    # Made-up texts that mix all languages, so that many right answers are unsure.
    chance = random.Random(2)
    rows = []
    for k in range(400):
        lang = chance.choice(list(PARTS))
        words = [chance.choice(PARTS[chance.choice([lang, *PARTS])]) for _ in range(40)]
        rows.append((k, " ".join(words), lang))
    texts = spark.createDataFrame(rows, "doc_id long, text string, label string")
    found = identify_languages(texts, learn_languages(texts)).join(texts, "doc_id").collect()
    right = [r for r in found if r["language"] == r["label"]]
    assert min(r["score"] for r in right) < 0.5
    assert not any(r["rejected"] for r in right)


def test_languages_without_labels(no_docs, docs):
    model = learn_languages(no_docs.selectExpr("doc_id", "text", "language AS label"))
    assert {r["language"] for r in identify_languages(docs, model).collect()} == {"und"}


def test_quality(labelled, odd_docs, no_docs, rows):
    model = learn_quality(labelled.where("doc_id < 300").selectExpr("doc_id", "text", "good AS label"))
    found = score_quality(labelled.where("doc_id >= 300"), model).join(labelled.select("doc_id", "good"), "doc_id").collect()
    assert sum((r["score"] >= 0.5) == (r["good"] == 1) for r in found) >= 98
    assert all(0 <= r["score"] <= 1 for r in score_quality(odd_docs, model).collect())
    assert score_quality(no_docs, model).count() == 0
    untaught = learn_quality(no_docs.selectExpr("doc_id", "text", "row AS label"))
    assert {r["score"] for r in score_quality(odd_docs, untaught).collect()} == {0.5}


def test_rows_of_a_known_language_keep_any_column_name(spark):
    row = {"doc_id": 1, "text": "some words", "my column": 2, "a.b": None, "score": "x"}
    docs = spark.createDataFrame([tuple(row.values()), (2, "!", 3, "y", "z")], "doc_id long, text string, `my column` int, `a.b` string, score string")
    knows_one = LanguageModel(["xx"], np.zeros((1, (1 << 16) + 1), np.float32), np.zeros(1))
    assert [r.asDict() for r in language_known(docs, knows_one).collect()] == [row]
