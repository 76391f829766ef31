"""Language identification: known words first, then ever shorter character n-grams.

Training counts the words of every labelled document per language, and the
character n-grams inside them. The model holds the most frequent words and
n-grams with their per-language log frequencies; its size is bounded by
``VOCABULARY`` and ``GRAMS``, so it can be broadcast whatever the corpus size.

A text is scored word by word. A known word adds its own log frequencies. An
unseen one backs off: to its n-grams of the greatest length of which the model
knows any, averaged. The language with the greatest sum wins.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.columns import free_name, stored

VOCABULARY = 100_000
GRAMS = 50_000
LENGTHS = (4, 3, 2, 1)
# Distinct words that a task counts before it passes them on.
FLUSH = 200_000
# Unseen words whose scores a task keeps.
REMEMBERED = 200_000
# Words of a text that are scored at a time; fewer than a task remembers.
BLOCK = 50_000
# Known n-grams whose frequencies are added up at a time.
SUMMED = 200_000
UNDETERMINED = "und"
# How far a score must lead an even share between the languages, as a part of what is left to 1. With four
# languages the bound is 0.35; of 1,000 documents in one of them the lowest score was 0.47.
LEAST_LEAD = 0.13
WORD = re.compile(r"[^\W\d_]+")
# N-grams of a word that are taken at a time, so a script without blanks needs no more memory.
GRAM_BLOCK = 10_000


def words_of(text: str | None) -> list[str]:
    return WORD.findall(text.lower()) if text else []


def grams(word: str, length: int) -> Iterator[list[str]]:
    """All of the word's character n-grams in blocks, with its ends marked by blanks."""
    marked = f" {word} "
    n = len(marked) - length + 1
    for at in range(0, n, GRAM_BLOCK):
        yield [marked[i : i + length] for i in range(at, min(at + GRAM_BLOCK, n))]


@dataclass
class LanguageModel:
    """Log frequencies by language: one row of ``table`` for each known word or n-gram."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    table: np.ndarray

    def unseen(self, words: list[str]) -> np.ndarray:
        """Scores of words that are not in the model, a row each."""
        scores = np.zeros((len(words), len(self.languages)))
        times = np.zeros(len(words), dtype=np.int64)
        known, starts, owners = [], [], []

        def add_up() -> None:
            if known:
                scores[owners] += np.add.reduceat(self.table[known], starts, axis=0)
                times[owners] += np.diff([*starts, len(known)])
            for held in (known, starts, owners):
                held.clear()

        left = range(len(words))
        for length in LENGTHS:
            shorter = []
            for at in left:
                found = False
                for block in grams(words[at], length):
                    rows = [r for r in map(self.grams.get, block) if r is not None]
                    if rows:
                        if not owners or owners[-1] != at:
                            starts.append(len(known))
                            owners.append(at)
                        known.extend(rows)
                        found = True
                        if len(known) > SUMMED:
                            add_up()
                if not found:
                    shorter.append(at)
            left = shorter
        add_up()
        return scores / np.maximum(times, 1)[:, None]


class Scorer:
    """Predicts with one model and remembers the scores of unseen words, up to ``REMEMBERED``."""

    def __init__(self, model: LanguageModel):
        self.model = model
        rows = len(model.table) + REMEMBERED
        self.scores = np.zeros((rows, len(model.languages)))
        self.scores[: len(model.table)] = model.table
        self.belief = np.zeros_like(self.scores)
        if model.languages:
            self.belief[: len(model.table)] = shares(model.table)
        self.forget()

    def forget(self) -> None:
        self.at = dict(self.model.words)
        self.used = len(self.model.table)

    def learn(self, words: set[str]) -> None:
        if self.used + len(words) > len(self.scores):
            self.forget()
        new = [w for w in words if w not in self.at]
        rows = slice(self.used, self.used + len(new))
        self.scores[rows] = self.model.unseen(new)
        self.belief[rows] = shares(self.scores[rows])
        self.at.update(zip(new, range(rows.start, rows.stop)))
        self.used = rows.stop

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language, and the mean share of belief that the text's words give it."""
        words = words_of(text)
        if not self.model.languages or not any(c.isalpha() for w in words for c in w):
            return UNDETERMINED, 0.0
        total = np.zeros(len(self.model.languages))
        belief = np.zeros_like(total)
        for start in range(0, len(words), BLOCK):
            block = words[start : start + BLOCK]
            rows = list(map(self.at.get, block))
            if None in rows:
                self.learn({w for w, row in zip(block, rows) if row is None})
                rows = list(map(self.at.get, block))
                if None in rows:  # the memory was emptied meanwhile
                    self.learn(set(block))
                    rows = list(map(self.at.get, block))
            total += self.scores[rows].sum(axis=0)
            belief += self.belief[rows].sum(axis=0)
        best = int(total.argmax())
        return self.model.languages[best], float(min(1.0, belief[best] / len(words)))


def shares(scores: np.ndarray) -> np.ndarray:
    """Posterior probabilities from log frequencies, with equal priors."""
    odds = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


def _counted(counts: dict[tuple, Counter]) -> Iterator[pa.RecordBatch]:
    """Batches of (size, lang, part, times) from counters by size and language, which are emptied."""
    for (size, lang), parts in counts.items():
        n = len(parts)
        columns = [pa.array([size] * n, pa.int32()), pa.array([lang] * n), pa.array(list(parts)), pa.array(list(parts.values()), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["size", "lang", "part", "times"])
    counts.clear()


COUNTS = "size int, lang string, part string, times long"


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the words of (lang, text) rows; words have size 0."""
    counts: dict[tuple, Counter] = {}
    for batch in batches:
        for lang, text in zip(*batch.columns):
            counts.setdefault((0, lang.as_py()), Counter()).update(words_of(text.as_py()))
            if sum(map(len, counts.values())) > FLUSH:
                yield from _counted(counts)
    yield from _counted(counts)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the n-grams of (lang, word, times) rows; their size is their length."""
    counts: dict[tuple, Counter] = {}
    for batch in batches:
        for lang, word, times in zip(*(c.to_pylist() for c in batch.columns)):
            for length in LENGTHS:
                own = counts.setdefault((length, lang), Counter())
                for block in grams(word, length):
                    for gram in block:
                        own[gram] += times
        if sum(map(len, counts.values())) > FLUSH:
            yield from _counted(counts)
    yield from _counted(counts)


def _most_frequent(entries: DataFrame, most: int) -> list:
    """The entries of the greatest ``total``, at most ``most``; about equally frequent ones stay or go together.

    A histogram of frequencies gives the bound, so only entries that are kept
    reach Spark's driver.
    """
    level = F.floor(F.log2("total") * 16)
    kept, bound = 0, None
    for row in sorted(entries.groupBy(level.alias("level")).count().collect(), reverse=True):
        kept += row["count"]
        if kept > most:
            break
        bound = row["level"]
    return [] if bound is None else entries.where(level >= bound).orderBy("part").collect()


def train(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LanguageModel:
    """Fit a model on all rows with a language and a text; without any, it knows no language."""
    rows = labelled.select(F.col(lang_col).cast("string"), F.col(text_col)).dropna()
    total = F.sum("times").alias("times")
    words = stored(rows.mapInArrow(_count_words, COUNTS).groupBy("size", "part", "lang").agg(total), "word-counts")
    gram_counts = words.select("lang", "part", "times").mapInArrow(_count_grams, COUNTS)
    gram_counts = stored(gram_counts.groupBy("size", "part", "lang").agg(total), "gram-counts")
    found = []
    for size in (0, *LENGTHS):
        by_language = F.map_from_entries(F.collect_list(F.struct("lang", "times"))).alias("by")
        entries = (gram_counts.where(F.col("size") == size) if size else words).groupBy("size", "part")
        found += _most_frequent(entries.agg(F.sum("times").alias("total"), by_language), GRAMS if size else VOCABULARY)
    languages = sorted({lang for row in found for lang in row["by"]})
    totals: Counter = Counter()
    for row in found:
        for lang, times in row["by"].items():
            totals[row["size"], lang] += times
    sizes = Counter(row["size"] for row in found)
    table = np.array(
        [
            [math.log((r["by"].get(x, 0) + 0.5) / (totals[r["size"], x] + 0.5 * sizes[r["size"]])) for x in languages]
            for r in found
        ]
    ).reshape(len(found), len(languages))
    at = {size: {r["part"]: i for i, r in enumerate(found) if (r["size"] > 0) == size} for size in (False, True)}
    return LanguageModel(languages, at[False], at[True], table)


def predicted(spark, text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score`` for each text; ``und`` and 0 where it has no letter."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = Scorer(shared.value)
        for batch in batches:
            found = [own.predict(t.as_py()) for t in batch]
            yield pa.StructArray.from_arrays(
                [pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())],
                names=["lang", "score"],
            )

    return of(text)


def fold(id_col: str, folds: int) -> Column:
    """A stable fold of each id, from 0; NULL ids are in fold 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(0))


def identify_languages(docs: DataFrame, held_out: int = 2, folds: int = 4, id_col: str = "doc_id") -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred, score.

    The model learns from labelled documents outside fold ``held_out``; ids and
    labels play no part in a prediction.
    """
    out = fold(id_col, folds) == held_out
    model = train(docs.where(~out))
    guess = docs.select(F.col(id_col).alias("doc_id"), out.alias("held_out"), predicted(docs.sparkSession, F.col("text"), model).alias("p"))
    return guess.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def keep_known_languages(docs: DataFrame, least_lead: float = LEAST_LEAD, held_out: int = 2, folds: int = 4) -> DataFrame:
    """``docs`` without texts in no recognisable language; all columns and other rows are kept.

    A text is rejected if it has no letter, or if no language leads by ``least_lead``.
    """
    model = train(docs.where(fold("doc_id", folds) != held_out))
    even = 1 / max(len(model.languages), 1)
    name = free_name(docs.columns, "language")
    guess = F.col(name)
    return (
        docs.withColumn(name, predicted(docs.sparkSession, F.col("text"), model))
        .where((guess["lang"] != UNDETERMINED) & (guess["score"] >= even + least_lead * (1 - even)))
        .drop(name)
    )
