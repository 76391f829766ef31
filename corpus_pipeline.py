"""Training-corpus pipeline: from raw documents to packed sequences.

Each stage takes what the one before it kept. The stages drop documents in no
recognisable language, exact copies, near copies and benchmark contamination, and
pack what is left into token sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from basketlens.llm.columns import stored
from basketlens.llm.contamination import drop_contaminated
from basketlens.llm.exact import drop_exact_duplicates
from basketlens.llm.language import keep_known_languages
from basketlens.llm.packing import pack_documents
from basketlens.llm.simhash import drop_near_duplicates
from basketlens.sources.tables import table_path


def language_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_known_languages(docs)


def exact_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_exact_duplicates(docs)


def near_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs, shingle=3, distance=2)


def benchmark_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language", language_stage),
    ("exact duplicates", exact_stage),
    ("near duplicates", near_stage),
    ("benchmark decontamination", benchmark_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is stored before the next reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if number < len(STAGES) - 1:
            docs = stored(docs, f"corpus-stage-{number}")
    return docs
