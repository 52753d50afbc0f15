"""Prepare a corpus for training: select, deduplicate, decontaminate, mix and tokenize its documents."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.llm.decontamination import drop_leaks, questions
from streamtables.llm.importance_resampling import resample
from streamtables.llm.simhash import drop_near_duplicates
from streamtables.llm.source_mix import mix_documents
from streamtables.llm.token_shards import tokenize_documents
from streamtables.session import scratch_path
from streamtables.sources.tables import table_path


def select_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that read like those labelled good."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return resample(rows, spark.read.parquet(table_path(base_dir, "labels"))).select("row.*")


def deduplicate(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no test item."""
    return drop_leaks(docs, questions(spark.read.parquet(table_path(base_dir, "benchmark"))))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return mix_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token shards of the documents, and where each lies in them."""
    return tokenize_documents(spark, docs, scratch_path(spark, "token-shards"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", select_quality),
    ("near-duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the stored documents; what each returns is written before the next reads it."""
    path = scratch_path(spark, "corpus")

    def apply(docs: DataFrame, stage: tuple) -> DataFrame:
        name, function = stage
        function(spark, docs, base_dir).write.parquet(f"{path}/{name.replace(' ', '-')}")
        return spark.read.parquet(f"{path}/{name.replace(' ', '-')}")

    return reduce(apply, STAGES, spark.read.parquet(table_path(base_dir, "documents")))
