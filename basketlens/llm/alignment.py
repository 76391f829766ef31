"""Alignment of two tokenizers' tokens over the same texts, and how often their tokens go together.

Both tokenizers cut a text's bytes into intervals. All intervals are sorted by start;
where one starts at or after the greatest end so far, a new group begins, so a
group is the shortest run of bytes that both cut at its borders. Within a group, every
two tokens whose bytes overlap are linked.

An id pair counts once for each document that links it. A document's own figures
need the counts of all of its pairs, and the pairs of a corpus have no small bound. So the
most frequent ones, ``KNOWN`` at most, are sent to every task and settle nearly all links
in place. The links of the rest are joined with their counts by a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.columns import stored
from basketlens.llm.subwords import ByteEncoder, PieceEncoder, loaded, narrow

# Pairs whose counts every task holds, at 16 bytes each.
KNOWN = 2_000_000
# Tokens that are aligned at a time; a longer document is aligned by itself.
BLOCK = 1 << 20
# Partial pair counts that a task adds up before it passes them on.
FLUSH = 1 << 21

# After a token: the next one of its side, the other side's tokens, or the next group.
SIGNS = ",|;"

RESULT = ("doc_id", "row", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
ALIGNED = ", ".join(f"{name} {'string' if name == 'groups' else 'long'}" for name in RESULT)


def groups_of(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group number of every A token and of every B token, from their lengths in bytes."""
    ends = np.concatenate((np.cumsum(a_sizes), np.cumsum(b_sizes)))
    starts = ends - np.concatenate((a_sizes, b_sizes))
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    group = np.zeros(len(order), dtype=np.int64)
    group[order[1:]] = np.cumsum(starts[order[1:]] >= reach[:-1])
    return group[: len(a_sizes)], group[len(a_sizes) :]


def links_of(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of both tokens of every link: all A and B tokens that share a byte."""
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    first = np.searchsorted(b_ends, a_ends - a_sizes, "right")
    n = np.searchsorted(b_ends - b_sizes, a_ends, "left") - first
    a_at = np.repeat(np.arange(len(n)), n)
    return a_at, np.arange(len(a_at)) + np.repeat(first - np.cumsum(n) + n, n)


@dataclass
class Vocabularies:
    """The two tokenizers of a folder: ids and bytes of A (byte-level BPE) and B (pieces)."""

    folder: str

    def __post_init__(self) -> None:
        self.a, self.b = loaded(ByteEncoder, self.folder, False), loaded(PieceEncoder, self.folder)
        self.a_bytes, self.b_bytes = self.a.token_bytes(), self.b.token_bytes()
        self.a_sizes = np.array([len(token) for token in self.a_bytes])
        self.b_sizes = np.array([len(token) for token in self.b_bytes])
        #: Every id as text with each of the signs that can follow it.
        ids = range(max(len(self.a_bytes), len(self.b_bytes)))
        self.written = np.array([f"{i}{sign}" for i in ids for sign in SIGNS], dtype="S")

    def tokens(self, text: str | None) -> tuple[bytes, bytes]:
        """Ids (16-bit) of the text after a blank; none where B's bytes do not join to it."""
        if text:
            # A is quick enough on whole texts that keeping a large corpus's many rare words would cost more.
            a, b = self.a.encode_whole(" " + text), self.b.encode(text)
            # A has a token for every byte, so its tokens always join to the text.
            if b"".join(map(self.b_bytes.__getitem__, np.frombuffer(b, "<u4").tolist())) == (" " + text).encode():
                return narrow(a), narrow(b)
        return b"", b""


class Block:
    """Several documents' tokens in one row of bytes; groups and links never cross documents."""

    def __init__(self, vocabularies: Vocabularies, a: list[bytes], b: list[bytes]):
        self.a, self.b = (np.frombuffer(b"".join(side), "<u2").astype(np.int64) for side in (a, b))
        self.n_a, self.n_b = (np.array([len(ids) // 2 for ids in side], dtype=np.int64) for side in (a, b))
        self.sizes = vocabularies.a_sizes[self.a], vocabularies.b_sizes[self.b]
        self.written = vocabularies.written
        self.n_pairs = len(vocabularies.a_sizes) * len(vocabularies.b_sizes)
        a_at, b_at = links_of(*self.sizes)
        #: Per link: its document, its A id, and its id pair as one number.
        self.doc = np.repeat(np.arange(len(self.n_a)), self.n_a)[a_at]
        self.left = self.a[a_at]
        self.pair = self.left * len(vocabularies.b_sizes) + self.b[b_at]

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, pair and number of links, for each pair of each document."""
        keys, times = np.unique(self.doc * self.n_pairs + self.pair, return_counts=True)
        return keys // self.n_pairs, keys % self.n_pairs, times

    def add_up(self, values: np.ndarray) -> np.ndarray:
        """The sum of a value per link over each document."""
        total = np.concatenate(([0], np.cumsum(values)))
        ends = np.cumsum(np.bincount(self.doc, minlength=len(self.n_a)))
        return np.diff(total[np.concatenate(([0], ends))])

    def groups(self) -> tuple[list[str], np.ndarray]:
        """Each document's groups as text, such as ``12,7|530;9|44,1``, and their number."""
        a_group, b_group = groups_of(*self.sizes)
        ids = np.concatenate((self.a, self.b))
        side = np.concatenate((a_group * 2, b_group * 2 + 1))
        order = np.argsort(side, kind="stable")
        ids, side = ids[order], side[order]
        follows = np.zeros(len(ids), dtype=np.int64)
        follows[:-1] = np.where(side[1:] == side[:-1], 0, 1 + side[:-1] % 2)
        written = self.written[len(SIGNS) * ids + follows]
        sizes = np.concatenate(([0], np.cumsum(np.strings.str_len(written))))
        ends = sizes[np.cumsum(self.n_a + self.n_b)].tolist()
        # Numpy fills short entries with zero bytes.
        text = written.tobytes().translate(None, b"\0").decode()
        found = [text[a : max(a, b - 1)] for a, b in zip([0, *ends], ends)]
        last = np.concatenate(([-1], a_group))[np.cumsum(self.n_a)]
        return found, np.diff(np.concatenate(([-1], last)))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list]]:
    """The rows' columns in blocks of about ``BLOCK`` tokens, or of one document."""
    held: dict[str, list] = {}
    size = 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            for name, value in zip(batch.schema.names, row):
                held.setdefault(name, []).append(value)
            size += (len(held["a"][-1]) + len(held["b"][-1])) // 2
            if size >= BLOCK:
                yield held
                held, size = {}, 0
    if held:
        yield held


def _batch(names: Iterable[str], columns: Iterable) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=list(names))


def _added_up(pairs: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
    found, at = np.unique(np.concatenate(pairs), return_inverse=True)
    return _batch(("pair", "docs"), (found, np.bincount(at, np.concatenate(counts)).astype(np.int64)))


def _pair_counts(tokens: DataFrame, folder: str) -> DataFrame:
    """pair and docs: in how many documents each id pair is linked, stored."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies, pairs, counts = loaded(Vocabularies, folder), [], []
        for held in _blocks(batches):
            _, pair, _ = Block(vocabularies, held["a"], held["b"]).distinct()
            found, n = np.unique(pair, return_counts=True)
            pairs.append(found)
            counts.append(n)
            if sum(map(len, pairs)) > FLUSH:
                yield _added_up(pairs, counts)
                pairs, counts = [], []
        if pairs:
            yield _added_up(pairs, counts)

    found = tokens.select("a", "b").mapInArrow(partial, "pair long, docs long")
    return stored(found.groupBy("pair").agg(F.sum("docs").alias("docs")), "pair-counts")


def _known_from(counts: DataFrame, most: int) -> int:
    """The lowest level such that at most ``most`` pairs are on it or above."""
    for level, n in sorted(counts.groupBy("level").count().collect(), reverse=True):
        most -= n
        if most < 0:
            return level + 1
    return 0


def align_tokenizers(
    docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text", known: int = KNOWN
) -> DataFrame:
    """One row per row of ``docs``: how tokenizers A and B of ``folder`` cut its text, with a blank before it.

    ``groups`` holds the ids of every group in order, such as ``12,7|530;9|44,1``: A's,
    then B's. ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and linked
    tokens. ``count_sum`` adds up, over the links, in how many documents their id pair is
    linked; ``n_best`` counts the links whose pair is its A id's most frequent, ties included.

    A text that is NULL, empty, or not given back by either side's tokens has no tokens, zeros and
    an empty ``groups``. Repeated rows count as documents of their own. ``row`` tells rows apart.
    """

    @F.arrow_udf("struct<a:binary,b:binary>")
    def tokens_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabularies = loaded(Vocabularies, folder)
        for batch in batches:
            found = [vocabularies.tokens(text.as_py()) for text in batch]
            sides = [pa.array([ids[side] for ids in found], pa.binary()) for side in (0, 1)]
            yield pa.StructArray.from_arrays(sides, names=["a", "b"])

    tokens = docs.select(F.col(id_col).alias("doc_id"), tokens_of(F.col(text_col)).alias("t"))
    tokens = stored(tokens.select("doc_id", F.monotonically_increasing_id().alias("row"), "t.*"), "both-tokens", "zstd")
    counts = _pair_counts(tokens, folder).withColumn("level", F.floor(F.log2("docs") * 16))
    vocabularies = loaded(Vocabularies, folder)
    n_left, n_right = len(vocabularies.a_sizes), len(vocabularies.b_sizes)
    # One row for each A id.
    best = counts.groupBy(F.expr(f"pair div {n_right}").alias("left")).agg(F.max("docs").alias("best"))
    found = best.toArrow()
    best_docs = np.zeros(n_left, dtype=np.int64)
    best_docs[found["left"].to_numpy()] = found["best"].to_numpy()
    level = _known_from(counts, known)
    # At most ``known`` rows.
    frequent = counts.where(F.col("level") >= level).select("pair", "docs").orderBy("pair").toArrow()
    table = frequent["pair"].to_numpy(), frequent["docs"].to_numpy(), best_docs
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def docs_of(pairs: np.ndarray) -> np.ndarray:
        """The pairs' numbers of documents, 0 for those that are not known."""
        own, n, _ = shared.value
        if not len(own):
            return np.zeros(len(pairs), dtype=np.int64)
        at = np.minimum(np.searchsorted(own, pairs), len(own) - 1)
        return np.where(own[at] == pairs, n[at], 0)

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = loaded(Vocabularies, folder)
        for held in _blocks(batches):
            doc, pair, times = Block(vocabularies, held["a"], held["b"]).distinct()
            left = docs_of(pair) == 0
            yield _batch(("row", "pair", "times"), (np.array(held["row"])[doc[left]], pair[left], times[left]))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = loaded(Vocabularies, folder)
        for held in _blocks(batches):
            block = Block(vocabularies, held["a"], held["b"])
            n = docs_of(block.pair)
            groups, n_groups = block.groups()
            n_best = block.add_up((n > 0) & (n == shared.value[2][block.left])) + np.array(held["rare_best"])
            count_sum = block.add_up(n) + np.array(held["rare_sum"])
            columns = (
                pa.array(held["doc_id"], pa.int64()), held["row"], block.n_a, block.n_b, n_groups,
                np.bincount(block.doc, minlength=len(groups)), n_best, count_sum, groups,
            )
            yield _batch(RESULT, columns)

    if level:
        own = tokens.select("row", "a", "b").mapInArrow(rare, "row long, pair long, times long")
        own = own.join(counts.where(F.col("level") < level), "pair").withColumn("left", F.expr(f"pair div {n_right}"))
        is_best = F.col("docs") == F.col("best")
        sums = own.join(F.broadcast(best), "left").groupBy("row").agg(
            F.sum(F.when(is_best, F.col("times")).otherwise(0)).alias("rare_best"),
            F.sum(F.col("times") * F.col("docs")).alias("rare_sum"),
        )
        tokens = tokens.join(sums, "row", "left").fillna(0, ["rare_best", "rare_sum"])
    else:
        tokens = tokens.withColumns({"rare_best": F.lit(0).cast("long"), "rare_sum": F.lit(0).cast("long")})
    return tokens.select("doc_id", "row", "a", "b", "rare_best", "rare_sum").mapInArrow(aligned, ALIGNED)
