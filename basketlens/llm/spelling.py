"""Spelling variants: words one edit apart, grouped under their most frequent spelling.

Of two words one edit apart, the shorter is cut in the middle into two disjoint
chunks, and the edit leaves one of them whole. The other word then holds that chunk
as a gram: the first chunk at the same place, the second one shifted by the
difference in length, at most one. So each word sends out its two chunks and those of
its positional grams that a chunk can meet, both are joined on place, length and
letters, and the words that meet are compared.

A pair that meets in both chunks is taken from the first alone, so no pair comes
twice and the pairs need no shuffle to be told apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.columns import ascii_lower, stored

LATIN_WORD = r"[A-Za-zÀ-ÿ]+"


def latin_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (doc_id, word) for each run of Latin letters in the texts, with A-Z in lower case. NULL has none."""
    runs = F.regexp_extract_all(ascii_lower(F.col(text_col)), F.lit(LATIN_WORD), F.lit(0))
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(runs).alias("word"))


def _part(which: int, start: Column, length: Column, of: Column) -> Column:
    """Chunk ``which`` of a word of ``of`` letters, or the gram in its place."""
    text = F.substring(F.col("word"), start + 1, length)
    return F.struct(F.lit(which).alias("chunk"), of.alias("of"), text.alias("letters"))


def near_pairs(words: DataFrame) -> DataFrame:
    """Each pair of distinct words that differ by one inserted, deleted or replaced letter, once.

    ``words`` has a row (word, n) for each word; the pairs are (word, n, other, other_n),
    and ``word`` is never the longer one. Words of one letter have no first chunk
    and meet in the empty one.
    """
    length = F.length("word")

    def parts(of: Column, shift: int) -> list[Column]:
        half = F.floor(of / 2).cast("int")
        return [_part(1, F.lit(0), half, of), _part(2, half + shift, of - half, of)]

    def sent(columns: list[Column], *names: str) -> DataFrame:
        return words.select("word", "n", F.explode(F.array(*columns)).alias("part")).select("part.*", "word", "n").toDF(
            "chunk", "of", "letters", *names
        )

    chunks = sent(parts(length, 0), "word", "n")
    grams = sent([*parts(length, 0), *parts(length - 1, 1)], "other", "other_n")
    met = chunks.join(grams, ["chunk", "of", "letters"])
    once = (F.length("other") > F.col("of")) | (F.col("word") < F.col("other"))
    half = F.floor(F.col("of") / 2).cast("int")
    first = F.substring("word", F.lit(1), half) == F.substring("other", F.lit(1), half)
    near = F.levenshtein("word", "other", 1) == 1
    return met.where(once & ((F.col("chunk") == 1) | ~first) & near).select("word", "n", "other", "other_n")


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that is reached from each (word, form); every round doubles the steps taken."""
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        reached = stored(reached.join(onward, "root", "left"), "spelling-roots")
        if reached.where(F.col("further").isNotNull()).isEmpty():
            return reached.select("word", "root")
        reached = reached.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(words: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """One row per distinct word: word, n, n_near, form, form_n, root.

    ``words`` has a row with column ``word`` for each occurrence. Words that are
    shorter or rarer than the limits are left out, NULL too. ``form`` is the most
    frequent word one edit away (the smallest of equally frequent ones) if it
    occurs at least ``ratio`` times (2 or more) as often as the word itself; ``root`` is the
    end of the chain of forms. No rows give no rows.
    """
    if ratio < 2:
        raise ValueError("forms must be more frequent than their variants, or chains of forms could run in circles")
    counts = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counts = stored(counts.where(F.col("n") >= least_count), "spelling-words")
    both = F.array(
        F.struct("word", F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word")).alias("near")),
        F.struct(F.col("other").alias("word"), F.struct((-F.col("n")).alias("n"), "word").alias("near")),
    )
    near = near_pairs(counts).select(F.explode(both).alias("p")).select("p.*")
    near = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min("near").alias("best"))
    found = counts.join(near, "word", "left")
    known = -F.col("best.n") >= ratio * F.col("n")
    found = stored(
        found.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(known, F.col("best.word")).alias("form"),
            F.when(known, -F.col("best.n")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = _roots(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
