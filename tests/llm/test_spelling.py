from __future__ import annotations

import random
from collections import Counter

import pytest

from basketlens.llm.spelling import latin_words, near_pairs, spelling_variants

from .helpers import odd_documents

COLUMNS = "word string, n long"


def is_near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``, by trying each."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up_words(seed: int, least: int) -> list[str]:
    rng = random.Random(seed)
    found = {"".join(rng.choice("abé") for _ in range(rng.randint(least, 8))) for _ in range(250)}
    return sorted(found | {"aaaaa", "aaaaaa", "aaaaaaa", "ababab", "bababa", "abababa"})


@pytest.mark.parametrize("least", [1, 5])
def test_near_pairs_are_all_found_once(spark, least):
    words = made_up_words(least, least)
    found = near_pairs(spark.createDataFrame([(w, 1) for w in words], COLUMNS)).collect()
    got = Counter(frozenset((r.word, r.other)) for r in found)
    assert got == Counter(frozenset((a, b)) for a in words for b in words if a < b and is_near(a, b))


def test_forms_and_roots(spark):
    rng = random.Random(9)
    counts = {w: rng.choice([1, 2, 3, 4, 6, 8, 13, 27, 55, 120]) for w in made_up_words(3, 3)}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,)] * 4
    rng.shuffle(rows)
    found = {r.word: r for r in spelling_variants(spark.createDataFrame(rows, "word string")).collect()}
    kept = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    assert found.keys() == kept.keys()
    forms = {}
    for word, n in kept.items():
        near = sorted((-m, other) for other, m in kept.items() if is_near(word, other))
        forms[word] = near[0][1] if near and -near[0][0] >= 2 * n else None
        form = forms[word]
        assert (found[word].n, found[word].n_near, found[word].form, found[word].form_n) == (n, len(near), form, kept.get(form))
    for word in kept:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word].root == root


def test_words_of_odd_texts(spark):
    found = latin_words(odd_documents(spark)).where("doc_id = 24").collect()
    assert [r.word for r in found] == ["Été", "ÉtÉ", "été"]
    assert spelling_variants(latin_words(odd_documents(spark))).count() > 0


def test_no_rows(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
