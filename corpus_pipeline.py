"""Turns raw documents into shards of a training corpus.

Documents of poor quality go, one of each group of near copies stays, documents that hold benchmark questions go, sources
are mixed to their weights, and what is left is dealt into shards with equal mixtures. Each stage reads what the last wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm import benchmark_leaks, mixing, near_copies, quality, shards
from gustline.llm.tables import saved

LEAST_QUALITY = 0.7
SHARDS = 8


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality network, trained on the labelled ones, accepts."""
    network = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.scored(docs, network, score_col="_score").filter(F.col("_score") >= LEAST_QUALITY).drop("_score")


def no_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of exact and near copies."""
    return near_copies.one_of_each(docs)


def no_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without questions of the benchmark."""
    return benchmark_leaks.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mix = mixing.mixed(docs, mixing.word_count("text"))
    return mix.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.col("copies")))).filter("_copy > 0").select(*docs.columns)


def even_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard and slot."""
    return shards.into_shards(docs, SHARDS)


STAGES = [
    ("quality classifier", good_quality),
    ("n-gram Jaccard join", no_near_copies),
    ("benchmark decontamination", no_benchmark_leaks),
    ("mixing sources to target weights", source_mix),
    ("sharding", even_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.split()[0])
    return STAGES[-1][1](spark, docs, sf_dir)
