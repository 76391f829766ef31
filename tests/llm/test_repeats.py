from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from basketlens.llm import repeats as repeats_module
from basketlens.llm.bwt import repeats, transform
from basketlens.llm.repeats import remove_repeats

from .helpers import SCHEMA, odd_rows, words


def plain(rows, window=100):
    """Marks every byte of each window that was seen before, document by document."""
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - window + 1):
            part = data[i : i + window]
            if part in seen:
                gone[i : i + window] = b"\1" * window
            seen.add(part)
        left = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        out.append((doc_id, len(data), sum(gone), spans, hashlib.sha256(left).hexdigest()))
    return out


def documents():
    """Made-up texts with shared passages, near copies, runs of one letter and short periods."""
    rng = random.Random(12)
    rows = [(r[0], r[1]) for r in odd_rows()[:-1]]
    line, base = words(rng, 30), words(rng, 300)
    for i in range(80):
        at = rng.randrange(len(base))
        rows.append((500 + i, base[:at] + "#" + base[at + 1 :]))
        rows.append((700 + i, f"{words(rng, rng.randint(0, 30))} {line} {words(rng, rng.randint(0, 30))}"))
        rows.append((900 + i, words(rng, 9) + "-=" [i % 2] * rng.randint(80, 300) + "xyz" * rng.randint(1, 90) + words(rng, 9)))
    return rows


# With few pieces to a name, the path for names with many different pieces is taken.
@pytest.mark.parametrize("most_pieces", [10_000, 20, 1])
def test_matches_search_for_every_window(spark, most_pieces):
    rows = documents()
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = remove_repeats(docs, most_pieces=most_pieces).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted((tuple(r)[:5] for r in found), key=key) == plain(rows)


# From one piece on, every name counts as frequent; with a sample of few rows, only some do.
@pytest.mark.parametrize("frequent, sample_rows", [(1, 10_000), (2, 10_000), (3, 40)])
def test_spreading_frequent_names_changes_nothing(spark, monkeypatch, frequent, sample_rows):
    monkeypatch.setattr(repeats_module, "FREQUENT", frequent)
    monkeypatch.setattr(repeats_module, "SAMPLE_ROWS", sample_rows)
    rows = documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = remove_repeats(docs, most_pieces=50).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted((tuple(r)[:5] for r in found), key=key) == plain(rows)


def test_rows_keep_their_numbers_when_the_scan_is_split_anew(spark, scratch_dir):
    rows = documents()
    path = f"{scratch_dir}/documents"
    spark.createDataFrame(rows, "doc_id long, text string").repartition(12).write.parquet(path)
    option = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(option)
    try:
        spark.conf.set(option, "1k")
        found = remove_repeats(spark.read.parquet(path))
        spark.conf.set(option, "1g")
        found = found.collect()
    finally:
        spark.conf.set(option, before)
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted((tuple(r)[:5] for r in found), key=key) == plain(rows)


def test_merged_shards_give_all_repeated_windows():
    rng = random.Random(3)
    for _ in range(50):
        shards, flat = [], []
        for _ in range(rng.randint(1, 4)):
            data = bytes(rng.choices(b"ab", k=rng.randint(12, 60)))
            starts = np.array(sorted(rng.sample(range(len(data) - 5), 6)))
            shards.append((np.frombuffer(data, np.uint8), starts))
            flat += [data[s : s + 6] for s in starts]
        number, group = repeats(shards, 6)
        assert sorted(number) == [i for i, w in enumerate(flat) if flat.count(w) > 1]
        assert len({(g, flat[n]) for n, g in zip(number, group)}) == len(set(group)) == len({flat[n] for n in number})


def test_transform_can_be_walked_back():
    data = np.frombuffer(b"the theme of the thesis is theirs.", np.uint8)
    made = transform(data, 64)
    at, text = made.ranks[0], []
    for _ in data:
        text.append(made.letters[at])
        at = made.back[at]
    assert bytes(text[::-1]) == data.tobytes()
    assert [data[i] for i in made.suffixes] == sorted(data)


def test_no_rows(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
