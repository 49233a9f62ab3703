"""Prepare a training corpus: from raw documents to weighted, evenly sized shards.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, sf_dir)``, works on
everything the step before it kept, and returns the documents that go on.
``sf_dir`` is the folder of the stored tables, where the benchmark items lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeetl.llm import decontamination, jaccard, mixing, quality, sharding
from lakeetl.session import materialize, table_path

#: Favoured branches of the mix are repeated up to so many times.
MIX_EPOCHS = 4
SHARDS = 40


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    return quality.drop_junk(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard.keep_one_of_each(docs, "doc_id")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents; those of forms, languages and sources that are short of their target weights are repeated."""
    rows = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("document"))
    mixed = mixing.mix_sources(
        rows, mixing.document_levels("document."), mixing.MIX_WEIGHTS, mixing.word_count("document.text"), F.col("document.doc_id"),
        max_epochs=MIX_EPOCHS, least_epochs=1,
    )
    return mixed.select("document.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the shard and slot that each is written to."""
    return sharding.assign_shards(docs, SHARDS, F.xxhash64("text"), sharding.text_size("text"), F.col("doc_id"))


STAGES = [
    ("quality", drop_junk),
    ("near copies", drop_near_copies),
    ("benchmark copies", drop_benchmark_copies),
    ("mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
