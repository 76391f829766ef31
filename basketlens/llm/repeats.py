"""Removal of byte strings that occurred before, anywhere in the corpus.

Every byte that lies in a string of ``WINDOW`` bytes which also starts earlier is
removed; strings are judged on the corpus as it came. Earlier means a smaller id, or
the same document and an earlier start.

Sorting all suffixes of a corpus would shuffle it a hundred times over, so only
texts that can hold a repeat are compared:

1. Each window is named after the rarest-looking gram in it, the one with the least
   hash. Equal windows have equal names, and neighbours mostly share one, so a
   document becomes short pieces, one for about every 40 bytes. Pieces travel as
   hashes and places.
2. Pieces whose name occurs once hold no repeat. Of pieces equal as a whole the
   first stays in play and the others are repeats.
3. Different pieces under one name are fetched and dealt out by name into groups of
   bounded size. In each group, shards of text get Burrows-Wheeler transforms, and
   merging these (see ``bwt``) gives every repeated window.
4. A name with very many different pieces is not merged in one group; its windows
   are named by their own hash and matched one by one.

Names that are frequent in a sample of the texts are spread over all tasks by the
pieces' content. The sample decides only where rows go, never what is found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType

from basketlens.llm.bwt import repeats
from basketlens.llm.columns import stored

WINDOW = 100
GRAM = 24
# Bytes of a document that are named at a time.
BLOCK = 1 << 22
# Different pieces of one name that are merged in one group at most.
MOST_PIECES = 10_000
# Pieces in a group, and bytes in a shard, on average.
GROUP_PIECES = 20_000
SHARD_BYTES = 1 << 20
# Documents in the sample that frequent names are found in, about, and the number of different
# pieces there from which a name counts as frequent.
SAMPLE_ROWS = 10_000
FREQUENT = 20

_PLACE = np.uint64((1 << 24) - 1)
_ODD = 0x9E3779B97F4A7C15
_OWN_NAME = 0x2545F4914F6CDD1D


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes from each place on, joined from hashes of 8 and 16."""
    have, factor, size = data.astype(np.uint64) + np.uint64(1), _ODD, 1
    of = {}
    while size < 16:
        have = have[:-size] * np.uint64(factor) + have[size:]
        size, factor = 2 * size, (factor * factor + 2) % (1 << 64)
        of[size] = have
    n = len(data) - GRAM + 1
    out = of[16][:n] * np.uint64(factor) + of[8][16 : 16 + n]
    out = (out ^ (out >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def least_within(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def pieces(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of windows with the same least gram: (start, number of windows, name).

    The leftmost gram counts where several are least, so two windows of one piece are
    never equal, and equal windows have the same name wherever they stand.
    """
    width = WINDOW - GRAM + 1
    for block in range(0, len(data) - WINDOW + 1, BLOCK):
        part = np.frombuffer(data[block : block + BLOCK + WINDOW - 1], dtype=np.uint8)
        grams = gram_hashes(part)
        least = least_within((grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64), width)
        starts = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
        name = grams[(least[starts] & _PLACE).astype(np.int64)]
        yield starts + block, np.diff([*starts, len(least)]), name


def _combined(rows: pa.Array, ids: pa.Array, owner: np.ndarray, start, windows, name, digest) -> pa.RecordBatch:
    """A batch of pieces, in which all but the earliest of equal pieces are marked ``again``.

    These are known to be repeats and need not meet their equals elsewhere, so they get
    a name of their own. A passage that is everywhere then sends one piece per batch.
    """
    place = rows.to_numpy()
    sorted_ = pc.sort_indices(pa.table({"id": ids, "row": rows}), [("id", "ascending"), ("row", "ascending")]).to_numpy()
    rank = np.zeros(len(rows), dtype=np.int64)
    rank[sorted_[1:]] = np.cumsum(np.diff(place[sorted_]) != 0)  # a document may have several entries
    order = np.lexsort((start, rank[owner], digest, name))
    again = np.zeros(len(owner), dtype=bool)
    again[order[1:]] = (name[order[1:]] == name[order[:-1]]) & (digest[order[1:]] == digest[order[:-1]])
    name = np.where(again, (place[owner] * _OWN_NAME + start) * _OWN_NAME, name)
    owner = pa.array(owner)
    return pa.RecordBatch.from_arrays(
        [rows.take(owner), ids.take(owner), *map(pa.array, (start, windows.astype(np.int32), name, digest, again))],
        names=["row", "id", "start", "windows", "name", "digest", "again"],
    )


def _named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, id, text) rows to the places, names and digests of their pieces."""
    for batch in batches:
        rows, ids, texts = batch.columns
        found: list[list[np.ndarray]] = [[], [], [], [], []]
        for doc, text in enumerate(texts):
            data = (text.as_py() or "").encode()
            for starts, windows, names in pieces(data):
                ends = (starts + windows + WINDOW - 1).tolist()
                digests = np.array([xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(starts.tolist(), ends)], np.uint64)
                owner = np.full(len(starts), doc)
                for column, values in zip(found, (owner, starts, windows, names.view(np.int64), digests.view(np.int64))):
                    column.append(values)
        if found[0]:
            yield _combined(rows, ids, *map(np.concatenate, found))


def _merged_group(group: pa.Table) -> pa.Table:
    """Windows of a group's pieces that occur earlier in it, as runs (row, start, windows)."""
    group = group.sort_by([("id", "ascending"), ("row", "ascending"), ("start", "ascending")])
    texts = group["piece"].to_pylist()
    sizes = np.array([len(t) for t in texts])
    # Shards are runs of pieces in order, so windows are numbered from the earliest on.
    shard_of = np.cumsum(sizes) // SHARD_BYTES
    shards = []
    for shard in np.unique(shard_of):
        own = np.flatnonzero(shard_of == shard)
        places = np.cumsum(sizes[own]) - sizes[own]
        windows = sizes[own] - WINDOW + 1
        within = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        shards.append((np.frombuffer(b"".join(texts[own[0] : own[-1] + 1]), np.uint8), np.repeat(places, windows) + within))
    number, same = repeats(shards, WINDOW)
    order = np.lexsort((number, same))
    number, same = number[order], same[order]
    later = np.sort(number[1:][same[1:] == same[:-1]])  # all but the earliest of each group
    windows = sizes - WINDOW + 1
    ends = np.cumsum(windows)
    piece = np.searchsorted(ends, later, side="right")
    new = np.ones(len(later), dtype=bool)
    new[1:] = (np.diff(later) != 1) | (np.diff(piece) != 0)
    runs = np.flatnonzero(new)
    piece = piece[runs]
    start = group["start"].to_numpy()[piece] + later[runs] - (ends - windows)[piece]
    return pa.table(
        {
            "row": group["row"].to_numpy()[piece],
            "start": start.astype(np.int64),
            "windows": np.diff([*runs, len(later)]).astype(np.int32),
        }
    )


def _frequent_names(own: DataFrame, kind: StructType) -> DataFrame:
    """Names with many different pieces in a sample of ``own``; the sample's size bounds their number."""
    share = max(1, own.count() // SAMPLE_ROWS)
    sample = own.where(F.pmod(F.xxhash64("row"), F.lit(share)) == 0).select("row", "id", "text").mapInArrow(_named, kind)
    different = sample.where("NOT again").groupBy("name", "digest").agg(F.lit(1).alias("one"))
    return different.groupBy("name").agg(F.count("one").alias("n")).where(F.col("n") >= FREQUENT).select("name")


def _first_copies(named: DataFrame, frequent: DataFrame | None = None) -> DataFrame:
    """``named`` with each piece's number among its equals, earliest first, and the different pieces of its name.

    Pieces with one of the ``frequent`` names are spread by their digest, so ``texts``
    is NULL for them: no task sees all of these. Each such name has several pieces.
    """
    spread = F.lit(0).cast("long")
    if frequent is not None:
        named = named.join(F.broadcast(frequent.withColumn("frequent", F.lit(True))), "name", "left")
        spread = F.when(F.col("frequent"), F.col("digest")).otherwise(spread)
    named = named.withColumn("spread", spread)
    equal = Window.partitionBy("name", "spread", "digest").orderBy(F.asc_nulls_last("id"), "row", "start")
    texts = F.sum(F.when(F.col("copy") == 1, 1).otherwise(0)).over(Window.partitionBy("name", "spread"))
    if frequent is not None:
        texts = F.when(F.col("frequent").isNull(), texts)
    return (
        named.repartition("name", "spread")
        .withColumn("copy", F.row_number().over(equal))
        .withColumn("texts", texts)
        .drop("spread", "frequent")
    )


def _with_texts(different: DataFrame) -> DataFrame:
    """``different`` with the number of pieces filled in for frequent names, counted before the shuffle."""
    counts = different.where("texts IS NULL").groupBy("name").agg(F.count(F.lit(1)).alias("counted"))
    return different.join(F.broadcast(counts), "name", "left").withColumn("texts", F.coalesce("texts", "counted")).drop("counted")


def _fetched(own: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of the pieces in ``wanted``."""

    @F.arrow_udf("array<binary>")
    def cut(texts: pa.Array, places: pa.Array) -> pa.Array:
        rows = []
        for text, own_places in zip(texts, places.to_pylist()):
            data = text.as_py().encode()
            rows.append([data[p["start"] : p["start"] + p["windows"] + WINDOW - 1] for p in own_places])
        return pa.array(rows, pa.list_(pa.binary()))

    by_row = wanted.groupBy("row").agg(F.collect_list(F.struct("start", "windows", "name")).alias("places"))
    return (
        own.join(by_row, "row")
        .select("row", "id", F.explode(F.arrays_zip("places", cut(F.col("text"), F.col("places")).alias("cut"))).alias("p"))
        .select("row", "id", "p.places.start", "p.places.name", F.col("p.cut").alias("piece"))
    )


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of fetched pieces, named by its own 128-bit hash."""
    for batch in batches:
        rows, ids, starts, _, pieces_ = batch.columns
        for at in range(0, len(rows), 1000):
            data = pieces_[at : at + 1000].to_pylist()
            windows = np.array([len(d) - WINDOW + 1 for d in data])
            owner = np.repeat(np.arange(len(data)), windows)
            within = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
            hashes = [xxhash.xxh3_128_digest(data[o][i : i + WINDOW]) for o, i in zip(owner.tolist(), within.tolist())]
            name, digest = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2).T
            start = starts[at : at + 1000].to_numpy()[owner] + within
            yield _combined(rows[at : at + 1000], ids[at : at + 1000], owner, start, np.ones(len(owner)), name, digest)


def repeated_windows(own: DataFrame, most_pieces: int = MOST_PIECES) -> DataFrame:
    """Runs of windows that start earlier elsewhere, for (row, id, text): row, start, windows."""
    kind = StructType(
        [StructField("row", LongType()), own.schema["id"], StructField("start", LongType()), StructField("windows", IntegerType())]
        + [StructField("name", LongType()), StructField("digest", LongType()), StructField("again", BooleanType())]
    )
    frequent = stored(_frequent_names(own, kind), "frequent-names")
    named = _first_copies(own.select("row", "id", "text").mapInArrow(_named, kind), frequent)
    named = stored(named.where("again OR copy > 1 OR texts > 1 OR texts IS NULL").drop("digest"), "repeated-pieces")
    run = ["row", "start", "windows"]
    copies = named.where("again OR copy > 1").select(run)
    different = _with_texts(named.where("copy = 1 AND NOT again"))
    some = different.where(F.col("texts") <= most_pieces)
    groups = max(1, some.count() // GROUP_PIECES)
    merged = (
        _fetched(own, some)
        .withColumn("group", F.pmod(F.xxhash64("name"), F.lit(groups)))
        .drop("name")
        .groupBy("group")
        .applyInArrow(_merged_group, "row long, start long, windows int")
    )
    found = copies.unionByName(merged)
    many = different.where(F.col("texts") > most_pieces)
    if not many.isEmpty():
        single = _first_copies(_fetched(own, many).mapInArrow(_single_windows, kind))
        found = found.unionByName(single.where("again OR copy > 1").select(run))
    return found


def removed_bytes(starts: np.ndarray, windows: np.ndarray) -> list[tuple[int, int]]:
    """Maximal runs of bytes (from, to) that the windows cover."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    ends = np.maximum.accumulate((starts + windows[order] + WINDOW - 1))
    new = np.flatnonzero(np.concatenate(([True], starts[1:] > ends[:-1])))
    return list(zip(starts[new].tolist(), ends[[*(new[1:] - 1), -1]].tolist()))


def kept(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``data`` without the spans."""
    out, at = [], 0
    for a, b in spans:
        out.append(data[at:a])
        at = b
    return b"".join([*out, data[at:]])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_pieces: int = MOST_PIECES) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans, kept_sha256, spans.

    ``spans`` are the removed runs of UTF-8 bytes (from, to). A NULL text is empty and
    texts under 100 bytes lose nothing. Rows that share an id come in the order that
    they are stored in, and a NULL id comes last.
    """
    own = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # Row numbers depend on how a scan is split, so they are written down before several jobs use them.
    own = stored(own.withColumn("row", F.monotonically_increasing_id()), "numbered-texts", "zstd")
    runs = repeated_windows(own, most_pieces).groupBy("row").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
    kind = pa.struct(
        [("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())]
        + [("spans", pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())])))]
    )

    @F.arrow_udf(
        "struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string,spans:array<struct<from:bigint,to:bigint>>>"
    )
    def judged(texts: pa.Array, runs: pa.Array) -> pa.Array:
        rows = []
        for text, own_runs in zip(texts, runs):
            data, spans = text.as_py().encode(), []
            if own_runs.is_valid:
                flat = own_runs.values
                spans = removed_bytes(flat.field("start").to_numpy(), flat.field("windows").to_numpy())
            rows.append(
                {
                    "n_bytes": len(data),
                    "n_removed": sum(b - a for a, b in spans),
                    "n_spans": len(spans),
                    "kept_sha256": hashlib.sha256(kept(data, spans)).hexdigest(),
                    "spans": [{"from": a, "to": b} for a, b in spans],
                }
            )
        return pa.array(rows, kind)

    found = own.join(runs, "row", "left").withColumn("r", judged(F.col("text"), F.col("runs")))
    return found.select(F.col("id").alias("doc_id"), "r.*")
