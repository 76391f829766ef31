from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from basketlens.llm.shards import first_map, rebalance, shard_documents, slot_sizes, with_slot

from .helpers import SCHEMA, odd_rows, words


def test_every_row_has_a_gapless_place(spark):
    rows = odd_rows() + odd_rows()[:10]
    found = shard_documents(spark.createDataFrame(rows, SCHEMA), shards=5).collect()
    size = lambda t: len((t or "").encode()) + 1
    want = Counter((r[0], size(r[1]), zlib.crc32((r[1] or "").encode())) for r in rows)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in found) == want
    places = defaultdict(list)
    for r in found:
        assert 0 <= r.shard < 5 and r.law == "bytes" and r.grown_shard is None
        places[r.shard].append(r.slot)
    assert all(sorted(own) == list(range(len(own))) for own in places.values())


def test_bytes_are_near_equal(spark):
    import random

    rng = random.Random(3)
    docs = spark.createDataFrame([(i, words(rng, rng.randint(1, 60))) for i in range(3000)], "doc_id long, text string")
    load = Counter()
    for r in shard_documents(docs, shards=16).collect():
        load[r.shard] += r["size"]
    assert max(load.values()) <= 1.01 * min(load.values())


def test_rebalancing_moves_few_slots_and_keeps_versions(spark, scratch_dir):
    docs = spark.range(20_000).selectExpr("id", "id % 97 + 1 AS size")
    sizes = slot_sizes(with_slot(docs, ["id"], 512))
    first = first_map(spark, sizes, 8, 512, scratch_dir + "/map")
    grown = rebalance(spark, first, sizes, 9)
    before, after = ({r.vslot: r.shard for r in m.read(spark).collect()} for m in (first, grown))
    assert (first.version, grown.version) == (0, 1)
    moved = [s for s in before if before[s] != after[s]]
    assert len(moved) <= 512 / 9 * 1.5
    load = Counter()
    for s, shard in after.items():
        load[shard] += sizes.get(s, 0)
    assert len(load) == 9 and max(load.values()) <= 1.1 * min(load.values())
    fewer = rebalance(spark, grown, sizes, 4)
    assert {r.shard for r in fewer.read(spark).collect()} == set(range(4))


def test_no_rows(spark):
    assert shard_documents(spark.createDataFrame([], SCHEMA)).count() == 0
