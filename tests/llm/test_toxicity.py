"""Toxicity scores depend on the text alone; the texts are made up for the test, with an invented word as the insult."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lakeetl.llm import toxicity

RANDOM = random.Random(2)
WORDS = ["".join(RANDOM.choices("abdeilnorst", k=RANDOM.randrange(3, 8))) for _ in range(300)]


def test_a_labelled_text_scores_like_its_unlabelled_copy(spark):
    texts = [" ".join(RANDOM.choices(WORDS, k=30) + (["you", "zorgblat"] if i % 4 == 0 else [])) for i in range(120)]
    docs = spark.createDataFrame([(i, texts[i % 120]) for i in range(240)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(120)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels, ["doc_id"], F.lit(True)).collect()}
    assert all(scores[i] == scores[i + 120] for i in range(120))
    assert min(scores[i] for i in range(0, 120, 4)) > max(scores[i] for i in range(120) if i % 4)
