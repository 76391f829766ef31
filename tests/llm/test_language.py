from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from basketlens.llm.language import Scorer, identify_languages, keep_known_languages, train

from .helpers import SCHEMA, odd_rows

# Made-up languages: each builds its words from its own syllables.
SYLLABLES = {"aa": "ba ko mi tu re".split(), "bb": "sch ein ung te ver".split(), "cc": "ção que nte ar mi".split()}


def corpus(n=400):
    rng = random.Random(9)
    rows = []
    for i in range(n):
        lang = rng.choice(list(SYLLABLES))
        text = " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(5, 60)))
        rows.append((i, text.capitalize() + ".", None if i % 10 == 0 else lang, lang))
    return rows


def test_held_out_accuracy(spark):
    docs = spark.createDataFrame(corpus(), "doc_id long, text string, lang string, truth string")
    truth = {r[0]: r[3] for r in corpus()}
    found = identify_languages(docs).collect()
    assert len(found) == len(truth)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in found)
    assert all(0 <= r.score <= 1 for r in found)
    held = [r.lang_pred == truth[r.doc_id] for r in found if r.held_out]
    assert len(held) > 50 and np.mean(held) > 0.98


@pytest.fixture(scope="module")
def model(spark):
    return train(spark.createDataFrame([r[1:3] for r in corpus()], "text string, lang string"))


def test_unseen_words_back_off_to_character_grams(model):
    word = "verungeinschteverungeinsch"
    assert word not in model.words
    assert Scorer(model).predict(word)[0] == "bb"
    # Only single characters are known here.
    assert Scorer(model).predict("ç")[0] == "cc"


def test_long_words_are_scored_as_a_whole(model, monkeypatch):
    # Made-up words of text whose blanks were lost.
    word = "komituba" * 10 + "scheinungtever" * 20
    assert Scorer(model).predict("komituba" * 10)[0] == "aa"
    want = Scorer(model).predict(word)
    assert want[0] == "bb"
    monkeypatch.setattr("basketlens.llm.language.GRAM_BLOCK", 7)
    monkeypatch.setattr("basketlens.llm.language.SUMMED", 11)
    assert Scorer(model).predict(word) == pytest.approx(want)


def test_grams_of_long_words_are_learnt(spark):
    rows = [("x" * 100 + "qrst", "aa"), ("x" * 100 + "uvwz", "bb")]
    learnt = train(spark.createDataFrame(rows, "text string, lang string"))
    assert {"qrst", "uvwz"} <= set(learnt.grams)


def test_no_letters_is_undetermined_and_long_texts_are_scored_in_blocks(model, monkeypatch):
    scorer = Scorer(model)
    for text in (None, "", " ", "12 34", "²", "_", "!?"):
        assert scorer.predict(text) == ("und", 0.0)
    text = " ".join(r[1] for r in corpus() if r[3] == "aa")
    want = scorer.predict(text)
    monkeypatch.setattr("basketlens.llm.language.BLOCK", 7)
    monkeypatch.setattr("basketlens.llm.language.REMEMBERED", 8)
    lang, score = Scorer(model).predict(text)
    assert lang == want[0] == "aa" and abs(score - want[1]) < 1e-9


def test_odd_rows_and_filter(spark):
    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    found = {(r.doc_id, r.lang_pred) for r in identify_languages(docs).collect()}
    blank = {r[0] for r in odd_rows() if not any(c.isalpha() for c in r[1] or "")}
    assert {i for i, lang in found if lang == "und"} == blank
    left = keep_known_languages(docs)
    assert left.columns == docs.columns and left.count() == sum(any(c.isalpha() for c in r[1] or "") for r in odd_rows())
    none = spark.createDataFrame([], SCHEMA)
    assert identify_languages(none).count() == 0
    unlabelled = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert identify_languages(unlabelled).first().lang_pred == "und"


def test_texts_in_no_learned_language_are_rejected(spark):
    rows = [(i, text, lang) for i, text, lang, _ in corpus()] + [(9000, "яблоко груша слива вишня", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learned = docs.where("doc_id < 9000")
    assert keep_known_languages(learned).count() == learned.count()
    gone = {r.doc_id for r in docs.join(keep_known_languages(docs), "doc_id", "left_anti").collect()}
    assert gone == {9000}
