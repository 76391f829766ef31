"""Runnable text jobs over a folder of stored tables.

Each function takes a SparkSession and a folder holding ``documents``,
``benchmark``, ``labels`` and ``pages`` as Parquet, and runs one operator with its
production parameters over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.alignment import align_tokenizers
from basketlens.llm.contamination import contamination
from basketlens.llm.exact import exact_duplicates
from basketlens.llm.language import identify_languages
from basketlens.llm.packing import pack_documents
from basketlens.llm.quality import score_quality
from basketlens.llm.repeats import remove_repeats
from basketlens.llm.shards import shard_documents
from basketlens.llm.simhash import near_duplicates
from basketlens.llm.tokenfiles import read_token_files, write_token_files
from basketlens.llm.urls import judge_urls
from basketlens.plans.storage import job_dir
from basketlens.sources.tables import table_path

# The rules that pages are judged by: host, path and verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def run_repeat_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    return remove_repeats(_table(spark, sf_dir, "documents"))


def run_language_identification(spark: SparkSession, sf_dir: str) -> DataFrame:
    return identify_languages(_table(spark, sf_dir, "documents"))


def run_url_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, sf_dir, "pages"), rules)


def run_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    return contamination(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def run_exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return exact_duplicates(_table(spark, sf_dir, "documents"))


def run_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return near_duplicates(_table(spark, sf_dir, "documents"), shingle=3, distance=2)


def run_sharding(spark: SparkSession, sf_dir: str) -> DataFrame:
    return shard_documents(_table(spark, sf_dir, "documents"), shards=16)


def run_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return score_quality(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def run_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokenizer's folder comes from the environment variable ``TOKENIZER_DIR``."""
    return pack_documents(_table(spark, sf_dir, "documents"), os.environ["TOKENIZER_DIR"])


def run_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and give each one's place and checksum."""
    path = job_dir(spark, "token-files")
    write_token_files(_table(spark, sf_dir, "documents"), path, os.environ["TOKENIZER_DIR"])
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def run_tokenizer_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align two tokenizers over all documents, and give a digest of each one's groups in their place."""
    found = align_tokenizers(_table(spark, sf_dir, "documents"), os.environ["TOKENIZER_DIR"])
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups", "row")
