"""Prepares a document table for language-model training, one stage after the other.

Each stage takes (spark, docs, tables_dir) and returns a table that is written as Parquet and
read back as the next stage's documents. The stages drop texts in no known language, texts of
low quality, near duplicates and benchmark leaks, and then mix the sources. The first stage
gives every row a key of its own, by which later ones drop rows: ids may be missing or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import written
from eventide.llm.decontamination import benchmark_leaks
from eventide.llm.jaccard_join import similar_groups
from eventide.llm.language_id import keep_known_languages
from eventide.llm.mixing import mix_sources
from eventide.llm.quality import keep_good


#: The column of row keys between the first stage and the last.
KEY = "_row"


def by_key(docs: DataFrame) -> DataFrame:
    """The texts with their row keys as ids."""
    return docs.select(F.col(KEY).alias("doc_id"), "text")


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose row key is not among the ids of ``dropped``."""
    return docs.join(written(dropped.select(F.col("doc_id").alias(KEY)).distinct()), KEY, "left_anti").select(docs.columns)


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents in one of the languages that the labelled documents have."""
    return keep_known_languages(docs).withColumn(KEY, F.monotonically_increasing_id())


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that the quality classifier accepts."""
    return keep_good(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    A document without id stays only where its whole group has none.
    """
    groups = written(similar_groups(by_key(docs)).select("doc_id", "component_id"))
    ids = docs.select(F.col(KEY).alias("doc_id"), F.struct(F.col("doc_id").isNull(), "doc_id", KEY).alias("rank"))
    kept = groups.join(ids, "doc_id").groupBy("component_id").agg(F.min("rank")[KEY].alias("doc_id"))
    return without(docs, groups.join(kept, "doc_id", "left_anti"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark text."""
    return without(docs, benchmark_leaks(by_key(docs), spark.read.parquet(f"{tables_dir}/benchmark.parquet")))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """How often the training mix takes each document."""
    return mix_sources(docs).filter(F.col("repeats") > 0)


STAGES = [
    ("language", known_languages),
    ("quality", good_quality),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("mixing", mixed_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir))
    return docs
