from __future__ import annotations

import random
import zlib

from basketlens.llm.quality import fit, score_quality, tree_rules

from .helpers import SCHEMA, odd_rows, words


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(900):
        text, good = words(rng, rng.randint(5, 80)), rng.random() < 0.7
        if not good:  # made-up junk: symbols, capitals or one word again and again
            text = rng.choice([text.replace(" ", "$$ %% "), text.upper() + "!!", text.split()[0] * 3 + " " + (text.split()[0] + " ") * 40])
        rows.append((i, text, None, None, 0, 0, 0))
        labels.append((i, int(good)))
    truth = dict(labels)
    odd = [(r[0] and r[0] + 10_000, *r[1:]) for r in odd_rows()]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    found = score_quality(docs, spark.createDataFrame(labels + [(None, 1), (5000, None)], "doc_id long, quality int")).collect()
    assert len(found) == len(rows) + len(odd)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)
    held = [r for r in found if r.doc_id in truth and zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert all(r.held_out for r in held) and len(held) > 100
    good = [r.score for r in held if truth[r.doc_id]]
    bad = [r.score for r in held if not truth[r.doc_id]]
    wins = sum(g > b for g in good for b in bad) / (len(good) * len(bad))
    assert wins > 0.95


def test_few_labels_give_a_plain_share(spark):
    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in score_quality(docs, none).collect()} == {0.5}
    one = fit(spark.createDataFrame([(0.5, 1)] * 3, "letters double, quality int"))
    assert not one.rules and one.intercept > 0
    assert score_quality(docs.limit(0), none).count() == 0


def test_paths_of_a_tree():
    text = """Forest
  Tree 0 (weight 1.0):
    If (feature 1 <= 0.5)
     If (feature 0 <= -2.0)
      Predict: 0.0
     Else (feature 0 > -2.0)
      Predict: 1.0
    Else (feature 1 > 0.5)
     Predict: 1.0"""
    low, high = ("b", "<=", 0.5), ("b", ">", 0.5)
    assert tree_rules(text, ["a", "b"]) == {(low,), (("a", "<=", -2.0), low), (("a", ">", -2.0), low), (high,)}
