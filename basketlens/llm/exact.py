"""Exact de-duplication of documents, with frequent texts settled on the map side.

Texts are equal when they match after lower-casing A-Z; NULL counts as empty.
Of each group of equal texts the row with the largest id stays.

A text that holds a large share of the corpus would send all its rows to one
task of an ordinary grouping. So the work is split by frequency:

1. Every text is read once and becomes a SHA-256 digest in a stored table.
2. Spark's frequent-items sketch (a Misra-Gries summary of fixed size, merged
   map-side) names the digests that may hold at least ``share`` of all rows.
3. Their exact group sizes and winners are counted; map-side partial
   aggregation leaves one row per digest and task. At most ``2 / share`` such
   groups exist, whatever the input, so they are broadcast, and their members
   are marked where they lie.
4. All other digests are grouped by an ordinary shuffle of ids and digests.

Only DataFrame functions are used; no Python runs on rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.columns import ascii_lower, keep_rows, numbered, stored

# A digest with this share of all rows is settled by broadcast.
FREQUENT_SHARE = 0.001
# Counters of the sketch: its error stays far below FREQUENT_SHARE.
SKETCH_COUNTERS = 16384


def _frequent_digests(digests: DataFrame, share: float) -> DataFrame:
    """Per frequent digest: its exact group size and winning row. At most ``2 / share`` rows."""
    k = int(2 / share)
    summary = digests.agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(short, {k}, {max(k, SKETCH_COUNTERS)})").alias("top")
    )
    suspects = summary.select("n", F.explode("top").alias("t")).where(
        (F.col("t.count") > 1) & (F.col("t.count") >= F.lit(share) * F.col("n"))
    )
    suspects = suspects.select(F.col("t.item").alias("short"), "n")
    return (
        digests.join(F.broadcast(suspects), "short")
        .groupBy("digest")
        .agg(F.count(F.lit(1)).alias("group_size"), F.max(F.struct("id", "row")).alias("winner"), F.first("n").alias("n"))
        .where((F.col("group_size") > 1) & (F.col("group_size") >= F.lit(share / 2) * F.col("n")))
        .drop("n")
    )


def _digests(docs: DataFrame, id_col: str, text_col: str, row: Column) -> DataFrame:
    """The id, text digest and row number of every document, stored."""
    text = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    digests = docs.select(F.col(id_col).alias("id"), F.sha2(text, 256).alias("digest"), row.alias("row"))
    return stored(digests.withColumn("short", F.xxhash64("digest")), "text-digests")


def _grouped(digests: DataFrame, share: float) -> DataFrame:
    """Each row of ``digests`` with the size of its group and the group's winning id and row."""
    frequent = stored(_frequent_digests(digests, share), "frequent-digests")
    common = digests.join(F.broadcast(frequent), "digest")
    rest = digests.join(F.broadcast(frequent.select("digest")), "digest", "left_anti")
    group = Window.partitionBy("digest")
    rest = rest.select(
        "digest",
        "id",
        "row",
        F.count(F.lit(1)).over(group).alias("group_size"),
        F.max(F.struct("id", "row")).over(group).alias("winner"),
    )
    return common.select(*rest.columns).unionByName(rest)


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", share: float = FREQUENT_SHARE
) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    ``kept`` is true for exactly one row of each group, also where ids repeat
    or are NULL (a NULL id ranks below all others). No rows give no rows; other
    columns of ``docs`` are not read.
    """
    return _grouped(_digests(docs, id_col, text_col, F.monotonically_increasing_id()), share).select(
        F.col("id").alias("doc_id"),
        F.col("winner.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("winner.row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with exactly one row of each group of equal texts, all columns kept.

    Rows are told apart by their place, so ids may repeat or be NULL.
    """
    own, row = numbered(docs)
    found = _grouped(_digests(own, id_col, text_col, F.col(row)), FREQUENT_SHARE)
    return keep_rows(own, row, found.where(F.col("row") == F.col("winner.row")))
