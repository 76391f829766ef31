from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketlens.llm.rans import CHECK_STEPS, LANES, FrequencyTable, decode, encode
from basketlens.llm.tokenfiles import coded_block, read_frequencies, read_token_files, write_token_files

from .helpers import SCHEMA, odd_rows

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("n, kinds", [(0, 1), (1, 1), (5, 3), (LANES, 10), (LANES + 1, 40_000), (3 * CHECK_STEPS * LANES // 2, 40_000), (3000, 1)])
def test_blocks_round_trip_from_every_checkpoint(n, kinds):
    rng = np.random.default_rng(n)
    ids = (rng.zipf(1.3, n) % kinds) * 7
    table = FrequencyTable.of_counts(*np.unique(ids, return_counts=True))
    coded = encode(ids, table)
    for first in {0, n // 3, n - 1, n} - {-1}:
        assert (decode(coded, table, n, first) == ids[first:]).all()


def test_coded_size_is_near_the_entropy():
    ids = np.random.default_rng(1).zipf(1.3, 1 << 20) % 40_000
    tokens, counts = np.unique(ids, return_counts=True)
    coded = encode(ids, FrequencyTable.of_counts(tokens, counts))
    least = -(counts * np.log2(counts / len(ids))).sum() / 8
    assert len(coded.words) < 1.01 * least


def test_unknown_token_is_refused():
    table = FrequencyTable.of_counts(np.array([1, 5]), np.array([3, 4]))
    with pytest.raises(ValueError):
        encode(np.array([1, 2]), table)


def test_files_give_back_every_document_in_order(spark, scratch_dir):
    rows = odd_rows()
    random.Random(3).shuffle(rows)
    rows += rows[:3]
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json"))
    write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(5), f"{scratch_dir}/files", FOLDER, block=700)
    found = sorted(read_token_files(spark, f"{scratch_dir}/files").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    at, got = 0, []
    for r in found:
        assert r.start == at and len(r.ids) == 4 * r.n_tokens
        at += r.n_tokens
        got.append((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()))
    want = [(str(r[0]), tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [2]) for r in rows]
    assert sorted(got) == sorted(want)


def test_damaged_block_is_noticed(spark, scratch_dir):
    write_token_files(spark.createDataFrame([(1, "some words here")], "doc_id long, text string"), f"{scratch_dir}/a", FOLDER)
    blocks = spark.read.parquet(f"{scratch_dir}/a/blocks")
    blocks.withColumn("ids_crc32", F.col("ids_crc32") + 1).write.parquet(f"{scratch_dir}/b/blocks")
    spark.read.parquet(f"{scratch_dir}/a/frequencies").write.parquet(f"{scratch_dir}/b/frequencies")
    with pytest.raises(Exception, match="damaged"):
        read_token_files(spark, f"{scratch_dir}/b").collect()


def test_one_block_is_decoded_by_itself(spark, scratch_dir):
    write_token_files(spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string").coalesce(1), scratch_dir + "/f", FOLDER)
    row = spark.read.parquet(f"{scratch_dir}/f/blocks").where(F.array_contains("doc_ids", 1)).first().asDict(recursive=True)
    ids = decode(coded_block(row), read_frequencies(spark, f"{scratch_dir}/f"), row["n_tokens"])
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json"))
    assert ids[:3].tolist() == [*tokenizer.encode("a b").ids, 2]


def test_no_rows(spark, scratch_dir):
    write_token_files(spark.createDataFrame([], SCHEMA), f"{scratch_dir}/files", FOLDER)
    assert read_token_files(spark, f"{scratch_dir}/files").count() == 0
