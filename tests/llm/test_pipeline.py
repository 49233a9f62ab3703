"""Pipeline stages on texts made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_the_mix_keeps_every_document(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    mixed = corpus_pipeline.mix(spark, docs, sf_dir)
    assert mixed.columns == docs.columns
    assert mixed.select("doc_id").distinct().count() == docs.count()


def test_shards_take_every_row(spark, sf_dir):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, None), (3, ""), (4, "x " * 5000)], "doc_id long, text string")
    docs = docs.withColumns({"lang": F.lit("en"), "source": F.lit("s"), "n_chars": F.length("text")})
    assert corpus_pipeline.shard(spark, docs, sf_dir).count() == 5
    assert corpus_pipeline.mix(spark, docs, sf_dir).select("doc_id").distinct().count() == 4
