from __future__ import annotations

import hashlib
import random
import re

import pytest

from basketlens.llm.contamination import ItemAutomaton, contamination, cut_words, drop_contaminated, remove_spans

from .helpers import SCHEMA, odd_rows, words

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ITEMS = "item_id long, text string"


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def plain(text, items, window=13):
    """Hit words and items by comparing every window with every place."""
    doc, hit, found = split(text), set(), set()
    windows = {}
    for item, body in items:
        own = split(body)
        n = min(window, len(own))
        for i in range(len(own) - n + 1 if n else 0):
            windows.setdefault(tuple(own[i : i + n]), set()).add(item)
    sizes = {len(w) for w in windows}
    for n in sizes:
        for i in range(len(doc) - n + 1):
            if (w := tuple(doc[i : i + n])) in windows:
                hit.update(range(i, i + n))
                found |= {str(x) for x in windows[w] if x is not None}
    return len(doc), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), 20 * len(hit) >= len(doc) and bool(hit)


def benchmark_rows():
    rng = random.Random(5)
    long = words(rng, 40)
    shared = next(r[1] for r in odd_rows() if r[1] and r[1].startswith("lead "))[5:]
    return [
        (1, long), (2, long[:120]), (10, shared), (11, "a b"), (12, "ab"), (13, None), (14, "..."), (15, "été"), (None, "smile"),
        (16, words(random.Random(8), 13)), (10, shared), (17, "a a a a a a a a a a a a a a a"), (18, long.upper()),
    ]


def documents():
    rng = random.Random(6)
    items = [b[1] for b in benchmark_rows() if b[1]]
    rows = odd_rows()
    for i in range(60):  # passages of items inside other words, cut at both ends
        body = rng.choice(items).split(" ")
        a = rng.randrange(len(body))
        rows.append((1000 + i, f"{words(rng, rng.randint(0, 90))} {' '.join(body[a : a + rng.randint(1, 30)])} {words(rng, rng.randint(0, 90))}", *[None] * 5))
    rows.append((2000, "a " * 50, *[None] * 5))
    return rows


@pytest.mark.parametrize("block_words", [1_000_000, 60])
def test_matches_comparison_with_every_window(spark, block_words, monkeypatch):
    monkeypatch.setattr("basketlens.llm.contamination.with_hits.__defaults__", (13, "text", "item_id", "text", block_words))
    rows, items = documents(), benchmark_rows()
    found = contamination(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, ITEMS)).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    want = sorted(((r[0], *plain(r[1], items)) for r in rows), key=key)
    assert sorted((tuple(r)[:6] for r in found), key=key) == want


def test_removal(spark):
    rows, items = documents(), benchmark_rows()
    docs, bench = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, ITEMS)
    bad = {r[0] for r in rows if plain(r[1], items)[4]}
    left = drop_contaminated(docs, bench)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in left.collect()) == sorted(r[0] or -1 for r in rows if not plain(r[1], items)[4])
    texts = {r.doc_id: r.text for r in remove_spans(docs, bench).collect() if r.doc_id is not None}
    for row in rows:
        if row[0] is not None and row[0] not in bad:
            assert texts[row[0]] == row[1]
    assert cut_words("One, two; three. Four!", [(1, 2)]) == "One, . Four!"


def test_nothing_to_find(spark):
    none = spark.createDataFrame([], ITEMS)
    assert not any(r.contaminated for r in contamination(spark.createDataFrame(odd_rows(), SCHEMA), none).collect())
    assert contamination(spark.createDataFrame([], SCHEMA), none).count() == 0


def test_many_equal_short_items_cost_one_entry():
    """Answers of one word, as in multiple-choice tests, must not be copied into every item that ends in them."""
    items = [(str(i), [b"yes"]) for i in range(50_000)] + [(f"q{i}", [b"q%d" % i, b"yes"]) for i in range(50_000)]
    automaton = ItemAutomaton(items)
    assert sum(map(len, automaton.names.values())) == len(items)
    spans, found = automaton.hits([b"q7", b"yes", b"no", b"yes"] * 500)
    assert len(found) == 50_001 and spans[:2] == [(0, 1), (3, 5)] and len(spans) == 501
