"""Packing documents into fixed-length training sequences by swap-based local search.

Documents are tokenized and closed with an end token. Only documents longer than
a sequence are cut, into full sequences plus one shorter piece at the start.
Full pieces are sequences of their own. The others are dealt at random into
groups of about ``GROUP_PIECES``, and each group is packed by itself in a task of
bounded size: at most one sequence per group is lost against packing them all
together.

Within a group, pieces first go to the fullest open bin that they fit in. Then a
local search works on the bins that are not full: moving a piece, exchanging one
for one, or two for one, whenever that raises the sum of squared fills. Raising it
drives fuller bins up and emptier ones down until some bin is empty and goes.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from basketlens.llm.columns import stored
from basketlens.llm.subwords import ByteEncoder, loaded, packed

SEQUENCE = 1024
END_ID = 2
GROUP_PIECES = 20_000


def cut(length: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all full but the first."""
    first = length % size or min(length, size)
    return [(0, first), *((start, size) for start in range(first, length, size))]


def pieces(docs: DataFrame, tokenizer_dir: str, size: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """The pieces of every document: doc_id, piece, start, length, ids_crc32. A NULL text is empty."""
    end = packed([end_id])

    @F.arrow_udf("array<struct<start:bigint,length:bigint,ids_crc32:bigint>>")
    def tokenized(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = loaded(ByteEncoder, tokenizer_dir)
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]))
        for batch in batches:
            rows = []
            for text in batch:
                ids = encoder.encode(text.as_py() or "") + end
                rows.append(
                    [
                        {"start": a, "length": n, "ids_crc32": zlib.crc32(ids[4 * a : 4 * (a + n)])}
                        for a, n in cut(len(ids) // 4, size)
                    ]
                )
            yield pa.array(rows, kind)

    found = docs.select("doc_id", F.posexplode(tokenized(F.col("text"))).alias("piece", "p"))
    return found.select("doc_id", "piece", "p.*")


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Bins of piece numbers: the longest piece first, each to the fullest bin that it fits in."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms: list[int] = []  # those that some bin has, in order
    for piece in sorted(range(len(lengths)), key=lambda p: -lengths[p]):
        need = lengths[piece]
        at = bisect_left(rooms, need)
        if at == len(rooms):
            bins.append([])
            found, room = len(bins) - 1, size
        else:
            room = rooms[at]
            found = with_room[room].pop()
            if not with_room[room]:
                rooms.pop(at)
        bins[found].append(piece)
        room -= need
        if not with_room[room]:
            insort(rooms, room)
        with_room[room].append(found)
    return bins


class LocalSearch:
    """Exchanges pieces between underfull bins while that raises the sum of squared fills.

    Pieces of one length are alike, so for each length only the emptiest bin that
    holds one is looked at.
    """

    def __init__(self, lengths: list[int], bins: list[list[int]], size: int):
        self.size = size
        #: The pieces of each bin, by length.
        self.bins: dict[int, dict[int, list[int]]] = {}
        self.fill: dict[int, int] = {}
        #: By length, a heap of (fill, bin) for the underfull bins that hold such a piece; outdated entries are skipped.
        self.homes: dict[int, list[tuple[int, int]]] = {}
        self.sizes: list[int] = []
        for number, held in enumerate(bins):
            own = self.bins[number] = {}
            for piece in held:
                own.setdefault(lengths[piece], []).append(piece)
            self.fill[number] = sum(lengths[piece] for piece in held)
            self._offer(number)

    def _offer(self, bin_: int) -> None:
        """Make the bin's pieces known at its present fill; an empty bin goes."""
        if not self.fill[bin_]:
            del self.bins[bin_], self.fill[bin_]
        elif self.fill[bin_] < self.size:
            for length in self.bins[bin_]:
                if length not in self.homes:
                    self.homes[length] = []
                    insort(self.sizes, length)
                heappush(self.homes[length], (self.fill[bin_], bin_))

    def _shift(self, length: int, source: int, to: int) -> None:
        same = self.bins[source][length]
        self.bins[to].setdefault(length, []).append(same.pop())
        if not same:
            del self.bins[source][length]
        self.fill[source] -= length
        self.fill[to] += length

    def _home(self, length: int, but: int) -> int | None:
        """The emptiest underfull bin with a piece of this length, other than ``but``."""
        heap, own = self.homes[length], None
        while heap:
            fill, bin_ = heap[0]
            if self.fill.get(bin_) == fill and length in self.bins[bin_]:
                if bin_ != but:
                    break
                own = heap[0]
            heappop(heap)
        found = heap[0][1] if heap else None
        if own:
            heappush(heap, own)
        return found

    def _candidate(self, bin_: int, least: int, most: int) -> tuple[int, int] | None:
        """The greatest length in (least, most] of a piece that helps ``bin_``, and the bin to take it from."""
        at = bisect_right(self.sizes, most)
        while at and self.sizes[at - 1] > least:
            at -= 1
            length = self.sizes[at]
            other = self._home(length, bin_)
            # Taking d more tokens from a bin of fill f to one of fill F raises the squares if F + d > f.
            if other is not None and self.fill[other] < self.fill[bin_] + length - least:
                return length, other
        return None

    def _improve(self, bin_: int) -> bool:
        """Fill ``bin_`` further by the best of a move, a one-for-one or a two-for-one exchange."""
        gap = self.size - self.fill[bin_]
        # An exchange changes fills by sizes alone, so what is given is tried once for each size.
        held = [length for length, same in sorted(self.bins[bin_].items()) for _ in same[:2]]
        tried = set()
        best: tuple[int, int, int, tuple] | None = None
        for given in chain([()], ((length,) for length in held), combinations(held, 2)):
            size = sum(given)
            if size in tried:
                continue
            tried.add(size)
            found = self._candidate(bin_, size, size + gap)
            if found is not None and (best is None or found[0] - size > best[0]):
                best = (found[0] - size, *found, given)
                if best[0] == gap:
                    break
        if best is None:
            return False
        _, length, other, given = best
        self._shift(length, other, bin_)
        for back in given:
            self._shift(back, bin_, other)
        self._offer(bin_)
        self._offer(other)
        return True

    def run(self) -> list[list[int]]:
        """Improve bins, fullest first, until no exchange helps or the fewest possible bins are left."""
        fewest = -(-sum(self.fill.values()) // self.size)
        changed = True
        while changed and len(self.bins) > fewest:
            changed = False
            for bin_ in sorted((b for b in self.fill if self.fill[b] < self.size), key=lambda b: -self.fill[b]):
                while bin_ in self.fill and self.fill[bin_] < self.size and self._improve(bin_):
                    changed = True
        return [sorted(chain(*held.values())) for held in self.bins.values()]


def pack_group(lengths: list[int], size: int = SEQUENCE) -> list[list[int]]:
    """Pack pieces, given by their lengths, into few bins of at most ``size``."""
    return LocalSearch(lengths, best_fit(lengths, size), size).run()


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str,
    size: int = SEQUENCE,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = END_ID,
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    ``sequence_id`` names a sequence and ``offset`` the piece's place in it, from 0
    without gaps. Every row of ``docs`` is packed: a NULL or empty text as its end
    token alone, a repeated row as often as it occurs. Other columns are not read.
    """
    own = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    cut_up = stored(
        pieces(own, tokenizer_dir, size, end_id).withColumn("row", F.monotonically_increasing_id()), "token-pieces"
    )
    short = cut_up.where(F.col("length") < size)
    groups = max(1, round(short.count() / group_pieces))

    def pack(group: pa.Table) -> pa.Table:
        group = group.drop(["group"]).sort_by("row")
        lengths, rows = group["length"].to_numpy(), group["row"].to_numpy()
        ids, offsets = np.zeros(len(rows), dtype=np.int64), np.zeros(len(rows), dtype=np.int64)
        for held in pack_group(lengths.tolist(), size):
            ids[held] = -1 - rows[held[0]]
            offsets[held] = np.cumsum(lengths[held]) - lengths[held]
        return group.append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offsets))

    spread = short.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))
    kind = StructType([*short.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    some = spread.groupBy("group").applyInArrow(pack, kind)
    full = cut_up.where(F.col("length") == size)
    full = full.withColumn("sequence_id", F.col("row")).withColumn("offset", F.lit(0).cast("long"))
    return full.unionByName(some).drop("row")
