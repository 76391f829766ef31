"""Token files: a corpus as compressed token ids, in ascending order of document ids.

A folder of token files holds two Parquet tables:

- ``frequencies``: token and frequency. This one static table, counted over the
  whole corpus, codes and decodes every block.
- ``blocks``: one row per block of about ``BLOCK`` tokens with whole documents: its
  place, the documents' ids and lengths, the coded words, checkpoints to start
  decoding from, and a checksum of the ids.

Parquet is the container, so the files can lie on any storage that Spark reaches,
a repeated task leaves no torn file, and every block can be decoded by itself.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.columns import stored
from basketlens.llm.rans import Coded, FrequencyTable, decode, encode
from basketlens.llm.subwords import WordEncoder, loaded, narrow, packed

END_ID = 2
# Tokens after which a block is closed; a longer document has a block of its own size.
BLOCK = 1 << 20

CHECKPOINT = "struct<token:long,word:long,states:binary>"
BLOCKS = (
    "part int, block int, start long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    f"words binary, checkpoints array<{CHECKPOINT}>, ids_crc32 long"
)
DOCUMENTS = "doc_id long, part int, start long, n_tokens long, ids binary"


def _tokenized(docs: DataFrame, tokenizer_dir: str, end_id: int) -> DataFrame:
    """doc_id, row and ids (16-bit little-endian, end token included) of every document, stored."""
    end = packed([end_id])

    @F.arrow_udf("binary")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = loaded(WordEncoder, tokenizer_dir)
        for batch in batches:
            yield pa.array([narrow(encoder.encode(text.as_py() or "") + end) for text in batch], pa.binary())

    found = docs.select("doc_id", ids_of(F.col("text")).alias("ids"))
    return stored(found.withColumn("row", F.monotonically_increasing_id()), "token-ids", "zstd")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each token occurs in a task's documents."""
    counts = np.zeros(0, dtype=np.int64)
    for batch in batches:
        ids = np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u2")
        new = np.bincount(ids, minlength=len(counts))
        new[: len(counts)] += counts
        counts = new
    tokens = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(tokens, pa.int64()), pa.array(counts[tokens])], names=["token", "n"])


def write_token_files(docs: DataFrame, path: str, tokenizer_dir: str, end_id: int = END_ID, block: int = BLOCK) -> None:
    """Encode ``docs`` (doc_id, text) and write them to the new folder ``path``.

    Every row is written, a NULL or empty text as its end token alone. Rows lie in
    ascending order of doc_id, those without one first, equal ones in any order.
    """
    ids = _tokenized(docs, tokenizer_dir, end_id)
    counts = ids.select("ids").mapInArrow(_count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    # At most one row for each token of the vocabulary.
    found = counts.toArrow()
    table = FrequencyTable.of_counts(found["token"].to_numpy(), found["n"].to_numpy())
    spark = docs.sparkSession
    rows = list(zip(table.tokens.tolist(), table.frequencies.tolist()))
    spark.createDataFrame(rows, "token long, frequency long").coalesce(1).write.parquet(f"{path}/frequencies")
    shared = spark.sparkContext.broadcast(table)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, start = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        held: list[bytes] = []

        def close() -> pa.RecordBatch:
            nonlocal number, start
            ids = np.frombuffer(b"".join(held), "<u2")
            done = encode(ids, shared.value)
            row = {
                "part": part, "block": number, "start": start, "n_tokens": len(ids),
                "doc_ids": doc_ids[:], "lengths": [len(own) // 2 for own in held], "words": done.words,
                "checkpoints": [dict(zip(("token", "word", "states"), c)) for c in done.checkpoints],
                "ids_crc32": zlib.crc32(ids.astype("<u4")),
            }
            number, start = number + 1, start + len(ids)
            doc_ids.clear()
            held.clear()
            return pa.RecordBatch.from_pylist([row], schema=KIND)

        size = 0
        for batch in batches:
            for doc_id, own in zip(*(column.to_pylist() for column in batch.columns)):
                doc_ids.append(doc_id)
                held.append(own)
                size += len(own) // 2
                if size >= block:
                    yield close()
                    size = 0
        if held:
            yield close()

    ordered = ids.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row")
    blocks = ordered.select("doc_id", "ids").mapInArrow(coded, BLOCKS)
    # The words are as short as they get; only the other columns gain from the codec.
    blocks.write.parquet(f"{path}/blocks")


KIND = pa.schema(
    [
        ("part", pa.int32()), ("block", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("words", pa.binary()),
        ("checkpoints", pa.list_(pa.struct([("token", pa.int64()), ("word", pa.int64()), ("states", pa.binary())]))),
        ("ids_crc32", pa.int64()),
    ]
)


def read_frequencies(spark: SparkSession, path: str) -> FrequencyTable:
    found = spark.read.parquet(f"{path}/frequencies").orderBy("token").toArrow()
    return FrequencyTable(found["token"].to_numpy(), found["frequency"].to_numpy())


def coded_block(row: dict) -> Coded:
    """The coded part of a row of ``blocks``."""
    return Coded(row["words"], [(c["token"], c["word"], c["states"]) for c in row["checkpoints"]])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start, n_tokens, ids (binary, 32-bit little-endian).

    ``start`` counts the tokens of all documents before it. Blocks are decoded in
    parallel; one whose checksum differs raises an error.
    """
    shared = spark.sparkContext.broadcast(read_frequencies(spark, path))
    blocks = spark.read.parquet(f"{path}/blocks")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                ids = decode(coded_block(row), shared.value, row["n_tokens"]).astype("<u4").tobytes()
                if zlib.crc32(ids) != row["ids_crc32"]:
                    raise ValueError(f"block {row['block']} of part {row['part']} is damaged")
                lengths = np.array(row["lengths"])
                ends = np.cumsum(lengths)
                own = [ids[4 * (end - n) : 4 * end] for n, end in zip(lengths.tolist(), ends.tolist())]
                columns = [
                    pa.array(row["doc_ids"], pa.int64()), pa.array([row["part"]] * len(own), pa.int32()),
                    pa.array(row["start"] + ends - lengths), pa.array(lengths), pa.array(own, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "part", "start", "n_tokens", "ids"])

    # One row for each task that wrote blocks, so one task can add them up and every executor can hold them.
    sizes = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    found = blocks.mapInArrow(documents, DOCUMENTS).join(F.broadcast(before), "part")
    return found.select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids")
