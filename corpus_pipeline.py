"""Prepare a training corpus from the documents table.

Texts of poor quality go first, then near duplicates and texts with benchmark
passages. What is left is mixed to the target weights of its sources and dealt
into shards. Run it with ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from daybook.llm.decontamination import clean_documents
from daybook.llm.mixing import mixed_documents
from daybook.llm.quality import passing_documents
from daybook.llm.sharding import interleaved_shards
from daybook.llm.simhash import one_of_each_group
from daybook.llm.staging import staged
from daybook.session import build_session


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the standard quality policy."""
    return passing_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each_group(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return clean_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mixture of sources takes them."""
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their shard and their place in it."""
    return interleaved_shards(docs, shards=24)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mixture", mix),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each reads what the one before has written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), "corpus")
    return docs


if __name__ == "__main__":
    run(build_session(app_name="corpus"), sys.argv[1]).write.partitionBy("shard").parquet(sys.argv[2])
