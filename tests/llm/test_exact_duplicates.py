from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from basketlens.llm.exact import drop_exact_duplicates, exact_duplicates

from .helpers import SCHEMA, odd_rows

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def digest(text):
    return hashlib.sha256((text or "").translate(LOWER).encode()).hexdigest()


# With a share of 0.04 the larger groups take the path for frequent texts.
@pytest.mark.parametrize("share", [0.001, 0.04, 0.9])
def test_matches_grouping_by_text(spark, share):
    rows = odd_rows()
    groups = defaultdict(list)
    for row in rows:
        groups[digest(row[1])].append(row[0])
    top = {d: max((i for i in ids if i is not None), default=None) for d, ids in groups.items()}
    want = {(r[0], top[digest(r[1])], len(groups[digest(r[1])]), digest(r[1])) for r in rows}
    found = exact_duplicates(spark.createDataFrame(rows, SCHEMA), share=share).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found} == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)


def test_one_of_fully_repeated_rows_stays(spark):
    docs = spark.createDataFrame([(1, "t"), (1, "T"), (1, "t"), (None, "u"), (None, "u")], "doc_id long, text string")
    found = exact_duplicates(docs).collect()
    assert sum(r.kept for r in found if r.doc_id == 1) == 1
    assert sum(r.kept for r in found if r.doc_id is None) == 1


def test_filter_keeps_columns_and_one_row_per_text(spark):
    docs = spark.createDataFrame(odd_rows()[:-2], SCHEMA)
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    texts = [digest(r.text) for r in left.collect()]
    assert sorted(texts) == sorted({digest(r[1]) for r in odd_rows()[:-2]})


def test_filter_keeps_one_row_where_ids_repeat_or_are_missing(spark):
    rows = [(1, "t"), (1, "T"), (1, "other"), (2, "t"), (2, "t"), (None, "u"), (None, "u"), (None, "t"), (None, "v"), (3, "v")]
    left = drop_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r.text.lower(), r.doc_id) for r in left) == [("other", 1), ("t", 2), ("u", None), ("v", 3)]


def test_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(docs).count() == 0
    assert drop_exact_duplicates(docs).count() == 0
