"""URL filtering against a list of rules, by a blocked Bloom filter and an exact join.

A rule names a host and a path, such as ``example.com/en/``. It fits that host and
all its subdomains where the url's path starts with the rule's. So a url has a
few candidate keys: each suffix of its host at a dot, with each folder of its path.

1. Every listed key sets bits in one small block of a Bloom filter of fixed size,
   which is broadcast.
2. Urls are tested against it; only keys that may be listed go on.
3. These meet the list in an exact hash join, which removes the filter's false
   positives and compares the rest of the path. The longest fitting rule wins.

Urls that no rule fits get the default verdict.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 64-bit words of a block: one key touches one cache line only.
BLOCK_WORDS = 8
BLOCKS = 1 << 17
BITS_PER_KEY = 6


def host_of(url: Column) -> Column:
    """The host: what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """The path: what follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + F.lit(3), F.length(url))).otherwise("")


def folder_of(path: Column) -> Column:
    """The path up to its last slash, which every path that starts with it shares."""
    return F.regexp_extract(path, r"(?s)^.*/", 0)


def keys_of(host: str, path: str, host_size: int, folder_size: int) -> list[str]:
    """A url's candidate keys: host suffixes at dots, joined with the folders of the path.

    None is longer than the list's longest host and folder, so an endless url has no more
    keys than others.
    """
    hosts, at = [], len(host)
    while at >= 0:
        at = host.rfind(".", 0, at)
        if len(host) - at - 1 > host_size:
            break
        hosts.append(host[at + 1 :])
    folders = [""] + [path[: i + 1] for i, c in enumerate(path[:folder_size]) if c == "/"]
    return [f"{h} {f}" for h in hosts for f in folders]


def places(key: str, blocks: int = BLOCKS) -> tuple[int, list[tuple[int, int]]]:
    """A key's block, and the (word, bit) pairs that it sets in it."""
    digest = xxhash.xxh128_intdigest(key)
    block, rest = digest % blocks, digest >> 64
    spots = []
    for _ in range(BITS_PER_KEY):
        rest, at = divmod(rest, BLOCK_WORDS * 64)
        spots.append((at >> 6, at & 63))
    return block, spots


def bloom_filter(keys: DataFrame, blocks: int = BLOCKS) -> np.ndarray:
    """The filter over the strings in the first column of ``keys``: ``blocks`` rows of words.

    Spark joins the bits of each word with a grouped OR, so the result has at
    most ``blocks * BLOCK_WORDS`` rows whatever the length of the list.
    """

    @F.arrow_udf("array<struct<word:int,bits:bigint>>")
    def bits(batch: pa.Array) -> pa.Array:
        rows = []
        for key in batch.to_pylist():
            block, spots = places(key, blocks)
            rows.append([{"word": block * BLOCK_WORDS + w, "bits": (1 << b) - ((1 << 64) if b == 63 else 0)} for w, b in spots])
        return pa.array(rows, pa.list_(pa.struct([("word", pa.int32()), ("bits", pa.int64())])))

    words = keys.select(F.explode(bits(F.col(keys.columns[0]))).alias("w")).groupBy("w.word").agg(F.bit_or("w.bits").alias("bits"))
    table = np.zeros(blocks * BLOCK_WORDS, dtype=np.int64)
    for row in words.toLocalIterator():
        table[row["word"]] = row["bits"]
    return table.view(np.uint64).reshape(blocks, BLOCK_WORDS)


def _possible(spark, host: Column, path: Column, table: np.ndarray, sizes: tuple[int, int]) -> Column:
    """The candidate keys of each url that the filter may hold."""
    shared = spark.sparkContext.broadcast(table)

    @F.arrow_udf("array<string>")
    def test(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        own = shared.value

        def held(key: str) -> bool:
            block, spots = places(key, len(own))
            words = own[block]
            return all(int(words[w]) >> b & 1 for w, b in spots)

        for hosts, paths in batches:
            yield pa.array(
                [[k for k in keys_of(h, p, *sizes) if held(k)] for h, p in zip(hosts.to_pylist(), paths.to_pylist())], pa.list_(pa.string())
            )

    return test(host, path)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", blocks: int = BLOCKS) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict.

    ``rules`` has columns host, path and verdict. The longest fitting rule wins;
    of two equally long ones the one with the longer host, then ``block``. A url that
    is NULL or has no ``://`` has an empty host and path, and like every url that no
    rule fits it gets ``default``. Repeated pages come back as often as they occur.
    """
    listed = rules.select(
        F.col("host").alias("rule_host"),
        F.col("path").alias("rule_path"),
        F.col("verdict").alias("rule_verdict"),
        F.concat_ws(" ", "host", folder_of(F.col("path"))).alias("key"),
    ).where(F.col("rule_host").isNotNull() & F.col("rule_path").isNotNull())
    table = bloom_filter(listed.select("key").distinct(), blocks)
    longest = listed.agg(F.max(F.length("rule_host")), F.max(F.length(folder_of(F.col("rule_path"))))).first()
    sizes = (longest[0] or 0, longest[1] or 0)
    url = F.col("url")
    split = pages.select(
        "page_id",
        F.coalesce(host_of(url), F.lit("")).alias("host"),
        F.coalesce(path_of(url), F.lit("")).alias("path"),
    ).withColumn("row", F.monotonically_increasing_id())
    possible = split.withColumn("keys", _possible(pages.sparkSession, F.col("host"), F.col("path"), table, sizes))
    fits = F.startswith(F.col("path"), F.col("rule_path"))
    rank = F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("size"),
        F.length("rule_host").alias("host_size"),
        F.col("rule_verdict").alias("verdict"),
        F.concat("rule_host", "rule_path").alias("rule"),
    )
    # Every url keeps one row that meets no rule, so that it survives the join. Its key is its number: listed
    # keys hold a blank, and equal keys would bring all urls to one task.
    keyed = possible.withColumn("key", F.explode(F.concat(F.array(F.col("row").cast("string")), "keys")))
    return (
        keyed.join(listed, "key", "left")
        .withColumn("rank", F.when(fits, rank))
        .groupBy("row")
        .agg(F.first("page_id").alias("page_id"), F.first("host").alias("host"), F.first("path").alias("path"), F.max("rank").alias("best"))
        .select(
            "page_id",
            "host",
            "path",
            F.col("best.rule").alias("rule"),
            F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        )
    )
