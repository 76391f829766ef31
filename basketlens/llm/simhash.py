"""Near-duplicate documents by SimHash, found by meeting in the middle.

A document's 64-bit fingerprint sums up its word shingles. Two fingerprints
within ``distance`` bits of each other have a common neighbour at half that
distance from both. So every distinct fingerprint emits its whole ball of half
the radius, the variants are shuffled, and fingerprints that share a variant
are compared.

Equal fingerprints are collapsed before the balls are emitted, so a large group
of copies costs one ball, and a variant is shared by at most as many
fingerprints as a ball has members (65 for two bits). No group can grow with the
input. Links become connected components by star contraction.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.columns import UPPER, keep_rows, numbered, stored
from basketlens.operators.graph import component_edges

BITS = 64
# A-Z becomes lower case, and every ASCII white space a plain space.
PLAIN = bytes.maketrans(UPPER.encode() + b"\t\n\v\f\r", UPPER.lower().encode() + b"     ")
# Shingles whose bits are counted at a time.
BLOCK = 1 << 16


def fingerprint(text: str, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of the lower-cased text's word shingles, repeats counted; zero without words.

    A bit is set when over half the shingles' XXH64 values have it. A text with
    fewer words than a shingle is one shingle.
    """
    words = [w for w in text.encode().translate(PLAIN).split(b" ") if w]
    if not words:
        return 0
    whole = b" ".join(words)
    size = min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - size + 1].tolist()
    ends = ends[size - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    total = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(starts), BLOCK):
        hashes = [digest(whole[a:b], seed) for a, b in zip(starts[at : at + BLOCK], ends[at : at + BLOCK])]
        bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
        total += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > len(starts)).tobytes(), "big")


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of each text as a signed 64-bit number; NULL counts as empty."""

    @F.arrow_udf("long")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py() or "", shingle) for t in batch], dtype=np.uint64)
            yield pa.array(found.view(np.int64))

    return of(text)


def ball(radius: int) -> list[int]:
    """All 64-bit masks with at most ``radius`` bits set, as signed numbers."""
    masks = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(BITS), n)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Linked pairs (large, small) among distinct fingerprints ``print``, enough to join every component.

    For an even distance, all fingerprints that share a variant are within
    ``distance`` of each other, so linking each to the smallest of them loses no
    connection. For an odd one, the larger half is the radius and a shared variant
    may lie a bit too far apart; then all pairs that share it are compared.
    """
    radius = (distance + 1) // 2
    mask = F.explode(F.array(*[F.lit(m).cast("long") for m in ball(radius)]))
    variants = prints.select("print", mask.alias("mask")).select("print", F.col("print").bitwiseXOR(F.col("mask")).alias("variant"))
    near = lambda a, b: F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= distance
    if distance % 2 == 0:
        smallest = F.min("print").over(Window.partitionBy("variant"))
        pairs = variants.select(F.col("print").alias("large"), smallest.alias("small"))
    else:
        other = variants.select(F.col("print").alias("small"), "variant")
        pairs = variants.withColumnRenamed("print", "large").join(other, "variant")
    return pairs.where((F.col("large") > F.col("small")) & near("large", "small")).select("large", "small").distinct()


def _rooted(prints: DataFrame, distance: int) -> DataFrame:
    """``prints`` with the ``root`` of each one's component: its smallest fingerprint, not its smallest document."""
    stars = component_edges(links(prints, distance)).select(F.col("large").alias("print"), F.col("small").alias("root"))
    return prints.join(stars, "print", "left").withColumn("root", F.coalesce("root", "print"))


def near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest id reachable over links of at most
    ``distance`` differing bits, the document's own included. Documents without
    words have fingerprint zero and are linked like any other. Repeated rows
    come back as often as they occur; a component of NULL ids alone has NULL.
    """
    marked = stored(
        docs.select(F.col(id_col).alias("doc_id"), fingerprints(F.col(text_col), shingle).alias("print")), "fingerprints"
    )
    prints = stored(marked.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    rooted = _rooted(prints, distance)
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(first, "root").select("print", "component_id")
    return marked.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with exactly one row of each group, that of the smallest id, all columns kept.

    Rows are told apart by their place, so ids may repeat or be NULL; a row without
    an id stays only if its group has no other.
    """
    own, row = numbered(docs)
    place = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.col(row).alias("row"))
    marked = own.select(place.alias("place"), fingerprints(F.col(text_col), shingle).alias("print"))
    prints = stored(marked.groupBy("print").agg(F.min("place").alias("first")), "distinct-fingerprints")
    firsts = _rooted(prints, distance).groupBy("root").agg(F.min("first").alias("first"))
    return keep_rows(own, row, firsts.select("first.row"))
