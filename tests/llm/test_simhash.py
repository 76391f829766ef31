from __future__ import annotations

import random
import re

import pytest
import xxhash

from basketlens.llm.simhash import drop_near_duplicates, fingerprint, links, near_duplicates
from basketlens.operators.graph import component_edges

from .helpers import SCHEMA, odd_rows, words

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_fingerprint(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if not found:
        return 0
    shingles = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, distance):
    """Union of all pairs of different fingerprints within the distance."""
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    todo = sorted(root)
    for i, a in enumerate(todo):
        for b in todo[:i]:
            if (a ^ b).bit_count() <= distance:
                root[find(a)] = find(b)
    return {p: find(p) for p in root}


def test_fingerprints_of_odd_texts():
    for row in odd_rows():
        assert fingerprint(row[1] or "") == plain_fingerprint(row[1])


def test_components_match_all_pairs(spark):
    rows = odd_rows()
    prints = [plain_fingerprint(r[1]) for r in rows]
    group = components(set(prints), 2)
    first = {}
    for row, p in zip(rows, prints):
        if row[0] is not None:
            first[group[p]] = min(first.get(group[p], row[0]), row[0])
    want = sorted((r[0] is None, r[0] or 0, f"{p:016x}", first.get(group[p])) for r, p in zip(rows, prints))
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.fingerprint, r.component_id) for r in found) == want


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_join_chains_of_close_fingerprints(spark, distance):
    rng = random.Random(distance)
    prints = set()
    for _ in range(20):
        p = rng.getrandbits(64)
        for _ in range(6):
            prints.add(p)
            for _ in range(rng.randint(1, 3)):
                p ^= 1 << rng.randrange(64)
    signed = {p - (1 << 64) if p >> 63 else p: p for p in prints}
    stars = component_edges(links(spark.createDataFrame([(p,) for p in signed], "print long"), distance)).collect()
    root = {p: p for p in prints} | {signed[r.large]: signed[r.small] for r in stars}
    want = components(prints, distance)
    assert len({(root[p], want[p]) for p in prints}) == len(set(root.values())) == len(set(want.values()))


def test_filter_keeps_one_document_of_each_group(spark):
    docs = spark.createDataFrame(odd_rows()[:-2], SCHEMA)
    found = near_duplicates(docs).collect()
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted({r.component_id for r in found})


def test_filter_keeps_one_row_where_ids_repeat_or_are_missing(spark):
    rng = random.Random(5)
    a, b, c = (words(rng, 50) for _ in range(3))
    rows = [(1, a), (1, a), (1, b), (2, a), (None, a), (None, c), (None, c.upper()), (None, b)]
    left = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r.text.lower(), r.doc_id) for r in left) == sorted([(a, 1), (b, 1), (c, None)])


def test_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
