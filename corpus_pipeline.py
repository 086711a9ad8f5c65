"""From raw documents to shards: screen, de-duplicate, decontaminate, mix, shard.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step
before kept, and the folder with the other tables, and returns a DataFrame. ``run``
writes every step's result and reads it again, so a lost executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runtally.llm import benchmark_overlap, mixing, sharding, simhash, toxicity
from runtally.llm.shared import read_table, stored


def screen_toxicity(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop the documents that a classifier chain, trained on ``labels``, finds toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, source, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return simhash.keep_one_of_each_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop the documents that hold ten words in a row of a benchmark item."""
    return benchmark_overlap.drop_contaminated(docs, read_table(spark, source, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Take each source's documents, none to twice each, up to its target of words."""
    return mixing.repeat_by_mix(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Give every document a shard and a place in it."""
    return sharding.assign_shards(docs)


STAGES = [
    ("toxicity", screen_toxicity),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, source, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source), name)
    return docs
