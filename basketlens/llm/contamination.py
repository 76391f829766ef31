"""Benchmark decontamination with a suffix automaton of the test items.

The words of all benchmark items form one generalised suffix automaton: it
accepts exactly the word sequences that occur inside an item. A document's words
stream through it once, and the length of the longest match that ends at each
word is tracked. Wherever it reaches ``window`` words, a window of an item
occurs there, and its words are hit. An item with fewer words is a window as a
whole.

Benchmarks are small beside the corpus, but their size is not taken for
granted: items are grouped into automata of at most ``BLOCK_WORDS`` words, and
each automaton makes its own pass over the documents, whose hits are merged.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.columns import UPPER, free_name, stored

WINDOW = 13
# A document is contaminated when this share of its words is hit.
COVERAGE = 0.05
# Words of the items that one automaton holds. It is broadcast and takes about 800 bytes a word, so 160 MB in each worker.
BLOCK_WORDS = 200_000

# Words are runs of digits, letters and non-ASCII characters; A-Z counts as lower case.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
WORD_BYTES = bytes(b + 32 if chr(b) in UPPER else b if b in _KEPT else 32 for b in range(256))

HITS = "struct<n_words:bigint,spans:array<struct<first:int,last:int>>,items:array<string>>"
HITS_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
        ("items", pa.list_(pa.string())),
    ]
)


def split_words(text: str | None) -> list[bytes]:
    """The text's words as lower-case UTF-8; NULL has none."""
    return text.encode().translate(WORD_BYTES).split() if text else []


class ItemAutomaton:
    """Generalised suffix automaton over the words of benchmark items.

    State 0 is the start. ``next`` has a state's transitions, ``link`` its suffix
    link and ``length`` the length of its longest sequence.
    """

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        kept = [(item, words) for item, words in items if words]
        for _, words in kept:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self._name_windows(kept)

    def _add(self, length: int, moves: dict[bytes, int], link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, source: int, word: bytes) -> int:
        """The state of ``source``'s longest sequence plus ``word``, cloned out if it shares one."""
        target = self.next[source][word]
        if self.length[target] == self.length[source] + 1:
            return target
        clone = self._add(self.length[source] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = clone
        while source >= 0 and self.next[source].get(word) == target:
            self.next[source][word] = clone
            source = self.link[source]
        return clone

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _name_windows(self, items: list[tuple[str | None, list[bytes]]]) -> None:
        """Find for each state the state of its last ``window`` words, and the nearest whole short item that it ends in.

        ``names`` has the items of each (state, number of words). Equal short items share one
        entry, and a state only points to the next state that ends one, at most ``window`` of them in a row.
        """
        window, link, length = self.window, self.link, self.length
        self.base = [0] * len(link)
        self.sizes: dict[int, tuple[int, ...]] = {}
        self.names: dict[tuple[int, int], set] = {}
        order = sorted(range(1, len(link)), key=length.__getitem__)
        for state in order:
            if length[state] >= window:
                self.base[state] = state if length[link[state]] < window else self.base[link[state]]
        for item, words in items:
            state = 0
            for at, word in enumerate(words, 1):
                state = self.next[state][word]
                if at >= window:
                    self.names.setdefault((self.base[state], window), set()).add(item)
            if len(words) < window:
                self.names.setdefault((state, len(words)), set()).add(item)
                self.sizes[state] = tuple({*self.sizes.get(state, ()), len(words)})
        self.short = [0] * len(link)
        for state in order:
            self.short[state] = state if state in self.sizes else self.short[link[state]]

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Maximal runs of hit words (first, last), and the items with an occurring window."""
        spans: list[tuple[int, int]] = []
        found: set[tuple[int, int]] = set()
        follow, link, length, window, short = self.next, self.link, self.length, self.window, self.short
        state = matched = 0
        for at, word in enumerate(words):
            after = follow[state].get(word)
            while after is None and state:
                state = link[state]
                matched = length[state]
                after = follow[state].get(word)
            if after is None:
                continue
            state, matched = after, matched + 1
            reach = 0
            if matched >= window:
                reach = window
                found.add((self.base[state], window))
            ends = short[state]
            while ends:
                for size in self.sizes[ends]:
                    if size <= matched:
                        reach = max(reach, size)
                        found.add((ends, size))
                ends = short[link[ends]]
            if reach:
                first = at - reach + 1
                while spans and spans[-1][1] >= first - 1:
                    first = min(first, spans.pop()[0])
                spans.append((first, at))
        return spans, set().union(*map(self.names.__getitem__, found))


def _blocks(items: DataFrame, id_col: str, text_col: str, limit: int) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """The items' words in blocks of about ``limit`` words, read one partition at a time."""
    block: list[tuple[str | None, list[bytes]]] = []
    size = 0
    for row in items.select(F.col(id_col).cast("string"), F.col(text_col)).toLocalIterator():
        words = split_words(row[1])
        if block and size + len(words) > limit:
            yield block
            block, size = [], 0
        block.append((row[0], words))
        size += len(words)
    yield block


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(out[-1][1], last))
        else:
            out.append((first, last))
    return out


def _hits(spark, text: Column, before: Column, automaton: ItemAutomaton) -> Column:
    """Hits of each text in one automaton's items, joined with those found ``before``."""
    shared = spark.sparkContext.broadcast(automaton)

    @F.arrow_udf(HITS)
    def find(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        own = shared.value
        for texts, earlier in batches:
            rows = []
            for text, old in zip(texts, earlier):
                words = split_words(text.as_py())
                spans, items = own.hits(words)
                if old.is_valid:
                    past = old.as_py()
                    spans = _merged(spans + [(s["first"], s["last"]) for s in past["spans"]])
                    items |= set(past["items"])
                items.discard(None)
                rows.append(
                    {"n_words": len(words), "spans": [{"first": a, "last": b} for a, b in spans], "items": sorted(items)}
                )
            yield pa.array(rows, HITS_TYPE)

    return find(text, before)


def with_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    hits_col: str,
    window: int = WINDOW,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """``docs`` with column ``hits_col``: n_words, the hit spans of words, and the items found.

    Spans are the first and last word, from 0, of each maximal run of hit words.
    A NULL text has no words. Items with a NULL id hit words but are not listed;
    items without words never match, and an empty benchmark hits nothing.
    """
    spark = docs.sparkSession
    out = docs.withColumn(hits_col, F.lit(None).cast(HITS))
    for at, block in enumerate(_blocks(benchmark, item_col, item_text_col, block_words)):
        if at:  # so that only one automaton is in memory at a time
            out = stored(out, "benchmark-hits")
        out = out.withColumn(hits_col, _hits(spark, F.col(text_col), F.col(hits_col), ItemAutomaton(block, window)))
    return out


def hit_words(hits: Column) -> Column:
    """Number of words hit, from a column of ``with_hits``."""
    return F.aggregate(hits["spans"], F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)


def is_contaminated(hits: Column, coverage: float = COVERAGE) -> Column:
    """True where at least ``coverage`` of the words are hit."""
    n = hit_words(hits)
    return (n > 0) & (n * F.lit(1.0 / coverage) >= hits["n_words"])


def contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, coverage: float = COVERAGE, id_col: str = "doc_id"
) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated, spans, items.

    ``items_sha256`` is the digest of the found items' ids, sorted as text and
    joined by commas. Repeated rows come back as often as they occur.
    """
    own = docs.select(F.col(id_col).alias("doc_id"), "text")
    found = with_hits(own, benchmark, "hits", window)
    hits = F.col("hits")
    return found.select(
        "doc_id",
        hits["n_words"].alias("n_words"),
        hit_words(hits).alias("n_hit"),
        F.size(hits["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"),
        is_contaminated(hits, coverage).alias("contaminated"),
        hits["spans"].alias("spans"),
        hits["items"].alias("items"),
    )


def cut_words(text: str, spans: Iterable[tuple[int, int]]) -> str:
    """``text`` without the words of ``spans`` and what stands between them."""
    spans = sorted(spans)
    if not spans:
        return text
    places = [m.span() for m in WORD.finditer(text)]
    out, at = [], 0
    for first, last in spans:
        out.append(text[at : places[first][0]])
        at = places[last][1]
    return "".join([*out, text[at:]])


def remove_spans(
    docs: DataFrame, benchmark: DataFrame, max_words: int = 50, coverage: float = COVERAGE, window: int = WINDOW
) -> DataFrame:
    """``docs`` without the benchmark passages in their texts.

    A span of hit words goes if it is longer than ``max_words``, or if its
    document is contaminated by ``coverage``. Texts without such spans, NULL ones
    included, are unchanged.
    """
    name = free_name(docs.columns, "hits")

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array([t and cut_words(t, [(s["first"], s["last"]) for s in ss]) for t, ss in pairs], pa.string())

    hits = F.col(name)
    long = F.filter(hits["spans"], lambda s: s["last"] - s["first"] + 1 > max_words)
    gone = F.when(is_contaminated(hits, coverage), hits["spans"]).otherwise(long)
    return with_hits(docs, benchmark, name, window).withColumn("text", cut(F.col("text"), gone)).drop(name)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, window: int = WINDOW) -> DataFrame:
    """``docs`` without contaminated documents; all columns and all other rows are kept."""
    name = free_name(docs.columns, "hits")
    return with_hits(docs, benchmark, name, window).where(~is_contaminated(F.col(name), coverage)).drop(name)
