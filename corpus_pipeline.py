"""From raw documents to a training corpus: toxic texts, near duplicates and
texts with benchmark passages go; the rest is mixed by source and sharded.

Each stage takes (spark, docs, base_dir) and returns the documents it keeps,
with the columns of ``documents``; the last adds ``shard`` and ``slot``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlemart.llm import decontaminate, jobs, mixing, near_duplicates, shards, toxicity
from titlemart.llm.stored import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with a toxicity score below the threshold."""
    scored = toxicity.score_toxicity(docs, jobs.toxicity_lexicon(docs, base_dir))
    return scored.where(F.col("score") < toxicity.THRESHOLD).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    return decontaminate.clean_documents(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents repeated, left out or cut as the sources' target weights ask for."""
    return mixing.mix_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def shard(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents with their output shard and place in it."""
    return shards.shard_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next reads it."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
