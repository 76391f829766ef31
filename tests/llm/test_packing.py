from __future__ import annotations

import os
import random
import time
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from basketlens.llm.packing import LocalSearch, pack_documents, pack_group

from .helpers import SCHEMA, odd_rows

FOLDER = os.environ["TOKENIZER_DIR"]


def test_pieces_hold_the_tokenizers_ids_and_fit(spark):
    rows = odd_rows()
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    ids = defaultdict(list)
    for row in rows:
        ids[row[0]].append(tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [2])
    found = pack_documents(spark.createDataFrame(rows, SCHEMA), FOLDER, group_pieces=20).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(ids)
    for doc, own in pieces.items():
        if doc is None:
            continue
        at = 0
        for number, r in enumerate(sorted(own, key=lambda r: r.piece)):
            part = ids[doc][0][at : at + r.length]
            assert (r.piece, r.start, len(part)) == (number, at, r.length)
            assert r.ids_crc32 == zlib.crc32(np.array(part, dtype="<u4").tobytes())
            assert r.length == 1024 or number == 0
            at += r.length
        assert at == len(ids[doc][0])
        assert len(own) == -(-at // 1024)
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 1024


def fewest_bins(lengths: list[int], size: int) -> int:
    """The optimum by trying every place for every piece, longest first."""
    best = len(lengths)

    def place(left: list[int], rooms: tuple[int, ...]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if not left:
            best = len(rooms)
            return
        for room in set(rooms):
            if room >= left[0]:
                rest = list(rooms)
                rest.remove(room)
                place(left[1:], tuple(sorted([*rest, room - left[0]])))
        place(left[1:], tuple(sorted([*rooms, size - left[0]])))

    place(sorted(lengths, reverse=True), ())
    return best


def test_search_reaches_the_optimum_of_small_cases():
    rng = random.Random(4)
    above = 0
    for _ in range(300):
        lengths = [rng.randint(5, 70) for _ in range(rng.randint(1, 10))]
        bins = pack_group(lengths, 100)
        assert sorted(p for held in bins for p in held) == list(range(len(lengths)))
        assert all(0 < sum(lengths[p] for p in held) <= 100 for held in bins)
        above += len(bins) - fewest_bins(lengths, 100)
    assert above <= 3


def test_search_saves_bins_from_a_poor_start():
    rng = random.Random(5)
    lengths = [rng.randint(1, 60) for _ in range(400)]
    bins, fill = [[]], 0
    for piece, length in enumerate(lengths):
        if fill + length > 100:
            bins.append([])
            fill = 0
        bins[-1].append(piece)
        fill += length
    searched = LocalSearch(lengths, bins, 100).run()
    assert len(searched) < len(bins)
    assert len(searched) <= -(-sum(lengths) // 100) + 1


def test_pieces_over_half_a_sequence_take_a_bin_each_without_a_long_search():
    rng = random.Random(6)
    lengths = [rng.randint(513, 1023) for _ in range(20_000)]
    start = time.process_time()
    assert len(pack_group(lengths)) == len(lengths)
    assert time.process_time() - start < 60


def test_two_long_pieces_are_exchanged_beside_many_short_ones():
    # Giving 35 and 47 for 84 fills the first bin, and the other two then fit into one.
    lengths = [2] * 8 + [35, 47, 84, 17]
    packed = LocalSearch(lengths, [list(range(10)), [10], [11]], 100).run()
    assert sorted(sum(lengths[p] for p in held) for held in packed) == [99, 100]


def test_no_rows(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), FOLDER).count() == 0
