"""Sharding by fixed virtual slots.

Every record is hashed into one of ``slots`` virtual slots; the hash never
changes. Bytes are summed per slot, and a small slot-to-shard map decides where
each slot lives. The map is stored in versions: rebalancing edits the newest
version by moving as few slots as it needs and writes the next one, so data
moves only with the slots that moved.

The map has a fixed number of rows (``slots``), whatever the input; it alone is
handled on Spark's driver. Records are numbered inside their shard from the row
counts of the slots before theirs plus their place in their own slot, so no
task ever sorts a whole shard.

Only DataFrame functions run on records.
"""

from __future__ import annotations

import heapq
import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.columns import stored
from basketlens.plans.storage import job_dir

SLOTS = 4096
MAP_SCHEMA = "vslot int, shard int, bytes bigint"


@dataclass(frozen=True)
class SlotMap:
    """One stored version of a slot-to-shard map."""

    folder: str
    version: int

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MAP_SCHEMA).parquet(posixpath.join(self.folder, f"version={self.version}"))

    def write(self, spark: SparkSession, rows: list[tuple[int, int, int]]) -> SlotMap:
        path = posixpath.join(self.folder, f"version={self.version}")
        spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.parquet(path)
        return self


def with_slot(records: DataFrame, key_cols: list[str], slots: int = SLOTS) -> DataFrame:
    """``records`` with the virtual slot of each row, from a hash of ``key_cols``."""
    return records.withColumn("vslot", F.pmod(F.xxhash64(*key_cols), F.lit(slots)).cast("int"))


def slot_sizes(slotted: DataFrame) -> dict[int, int]:
    """Bytes per used slot: at most as many entries as there are slots."""
    return {r["vslot"]: r["bytes"] for r in slotted.groupBy("vslot").agg(F.sum("size").alias("bytes")).collect()}


def first_map(spark: SparkSession, sizes: dict[int, int], shards: int, slots: int, folder: str) -> SlotMap:
    """Version 0: the largest slots first, each to the shard with the fewest bytes so far."""
    load = [(0, shard) for shard in range(shards)]
    rows = []
    for vslot in sorted(range(slots), key=lambda s: (-sizes.get(s, 0), s)):
        used, shard = load[0]
        heapq.heapreplace(load, (used + sizes.get(vslot, 0), shard))
        rows.append((vslot, shard, int(sizes.get(vslot, 0))))
    return SlotMap(folder, 0).write(spark, rows)


def rebalance(spark: SparkSession, current: SlotMap, sizes: dict[int, int], shards: int) -> SlotMap:
    """The next version for new slot sizes or another number of shards.

    Slots of shards that no longer exist go first. Then slots move from the
    fullest shard to the emptiest, each time the largest one that narrows the
    gap between the two, until none does. All other slots stay where they are.
    """
    home = {r["vslot"]: r["shard"] for r in current.read(spark).toLocalIterator()}
    held: dict[int, set[int]] = {shard: set() for shard in range(shards)}
    load = dict.fromkeys(held, 0)

    def put(vslot: int, shard: int) -> None:
        home[vslot] = shard
        held[shard].add(vslot)
        load[shard] += sizes.get(vslot, 0)

    homeless = [s for s, shard in home.items() if shard >= shards]
    for vslot, shard in home.items():
        if shard < shards:
            put(vslot, shard)
    for vslot in sorted(homeless, key=lambda s: (-sizes.get(s, 0), s)):
        put(vslot, min(load, key=lambda x: (load[x], x)))
    while True:
        full = max(load, key=lambda x: (load[x], -x))
        empty = min(load, key=lambda x: (load[x], x))
        gap = load[full] - load[empty]
        fits = [s for s in held[full] if 0 < sizes.get(s, 0) < gap]
        if not fits:
            break
        # The best move comes closest to half the gap.
        moved = min(fits, key=lambda s: (abs(2 * sizes[s] - gap), s))
        held[full].remove(moved)
        load[full] -= sizes[moved]
        put(moved, empty)
    rows = [(s, shard, int(sizes.get(s, 0))) for s, shard in sorted(home.items())]
    return SlotMap(current.folder, current.version + 1).write(spark, rows)


def place(slotted: DataFrame, slot_map: SlotMap, order_cols: list[str]) -> DataFrame:
    """``slotted`` with each row's shard and its gapless ``slot``, its place in the shard from 0."""
    spark = slotted.sparkSession
    counts = slotted.groupBy("vslot").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("shard").orderBy("vslot").rowsBetween(Window.unboundedPreceding, -1)
    where = (
        slot_map.read(spark)
        .select("vslot", "shard")
        .join(F.broadcast(counts), "vslot")
        .withColumn("first", F.coalesce(F.sum("rows").over(before), F.lit(0)))
        .drop("rows")
    )
    inside = Window.partitionBy("vslot").orderBy(*order_cols)
    return (
        slotted.withColumn("place", F.row_number().over(inside))
        .join(F.broadcast(where), "vslot")
        .withColumn("slot", F.col("first") + F.col("place") - 1)
        .drop("first", "place", "vslot")
    )


def shard_documents(
    docs: DataFrame, shards: int = 16, slots: int = SLOTS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's shard of near-equal bytes: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    A document's size is its UTF-8 bytes plus one; a NULL text has no bytes.
    Repeated rows are placed one by one; NULL ids are a value like any other.
    No rows give no rows, and other columns of ``docs`` are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    slotted = stored(with_slot(sized, ["doc_id", "text_crc32"], slots), "sized-records")
    spark = docs.sparkSession
    slot_map = first_map(spark, slot_sizes(slotted), shards, slots, job_dir(spark, "slot-map"))
    return place(slotted, slot_map, ["doc_id", "text_crc32", "size"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
