"""Find benchmark items in training texts, also edited or partly paraphrased ones.

Comparing every text with every item is out of the question.  But a copy that scores high
enough keeps many of the item's pairs of neighbouring words, at most one other word between
them.  So only the item's commonest pairs, fewer than a copy must keep, can be left out: every
copy still holds one of the others.  Passages around these that hold enough of all pairs are
aligned with the item (Smith-Waterman over words), which tolerates changed, added and missing words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeetl.llm.lookup import may_contain, membership_table
from lakeetl.llm.tokens import PLAIN, PLAIN_GAPS, mix, text_chunks, words
from lakeetl.session import materialize, table_path

MATCH, MISMATCH, GAP = 2, -1, -1


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of each pair, and where in the passage it ends."""
    wide, deep = max(map(len, passages)), max(map(len, items))
    passage, item = np.zeros((len(items), wide), np.int64), np.ones((len(items), deep), np.int64)
    for i, (a, b) in enumerate(zip(items, passages)):
        item[i, : len(a)], passage[i, : len(b)] = a, b
    slope = -GAP * np.arange(wide + 1)
    above = np.zeros((len(items), wide + 1))
    best, end = np.zeros(len(items)), np.zeros(len(items), np.int64)
    for k in range(deep):
        row = np.zeros_like(above)
        row[:, 1:] = np.maximum(above[:, :-1] + np.where(item[:, k, None] == passage, MATCH, MISMATCH), above[:, 1:] + GAP)
        above = np.maximum(np.maximum.accumulate(np.maximum(row, 0) + slope, axis=1) - slope, 0)
        at = above.argmax(1)
        top = above[np.arange(len(items)), at]
        end, best = np.where(top > best, at, end), np.maximum(top, best)
    return best, end


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(0xD6E8FEB86659FD93) + second)


def text_grams(text: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words, pairs of neighbours and pairs with a word between them, and where each starts.

    ``text`` tells which text each of the hashed words belongs to.
    """
    grams, places = [word], [np.arange(len(word))]
    for step in (1, 2):
        at = np.flatnonzero(text[:-step] == text[step:])
        grams.append(_pair(word[at], word[at + step]))
        places.append(at)
    return np.concatenate(grams), np.concatenate(places)


def item_grams(word: np.ndarray, least_score: float) -> tuple[np.ndarray, int]:
    """An item's pairs of neighbours, and how many of them any copy with ``least_score`` keeps.

    Of n words, let a copy match m and break between two matches a times by losing words of the item
    and b times by two or more added ones.  It keeps m - 1 - a - b pairs, and 2m - a - 2b is at
    least 2n * least_score.  As m is at most n - a, that leaves n * (4 * least_score - 1) / 3 - 1 pairs.
    Where this is none, single words are returned, of which a copy keeps n * least_score.
    """
    kept = math.ceil(len(word) * (4 * least_score - 1) / 3 - 1 - 1e-9)
    if kept > 0:
        return _pair(word[:-1], word[1:]), min(kept, len(word) - 1)
    return word, min(max(1, math.ceil(len(word) * least_score - 1e-9)), len(word))


def find_items(texts: DataFrame, items: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Items found in texts: key, item_id, score, first_word, last_word.

    ``texts`` has ``text`` and a ``key`` of it; ``items`` has ``item_id`` and ``text``.  ``score`` is the
    alignment's score as a part of that of an exact whole copy; at least ``least_score`` is
    returned, the best place for each key and item.  Words are compared without case and
    punctuation; positions count words from 0.  Items without words are never found, null
    texts hold nothing, and repeated items are found separately under their ids.
    """
    spark, kind = texts.sparkSession, items.schema["item_id"].dataType.simpleString()

    def word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                found = words(chunk, PLAIN, PLAIN_GAPS)
                listed = [found.hash[i:j] for i, j in zip(found.bounds[:-1], found.bounds[1:])]
                grams, kept = zip(*(item_grams(x, least_score) for x in listed))
                columns = [
                    batch.column("item_id").slice(chunk.first, len(chunk)), pa.array([x.tobytes() for x in listed], pa.binary()),
                    pa.array([g.view(np.int64) for g in grams], pa.list_(pa.int64())), pa.array([len(g) - k + 1 for g, k in zip(grams, kept)], pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["item_id", "words", "grams", "n_seeds"])

    described = materialize(items.select("item_id", "text").where("text is not null").mapInArrow(
        word_rows, f"item_id {kind}, words binary, grams array<long>, n_seeds long",
    ).where("length(words) > 0").dropDuplicates(["item_id", "words"]), "benchmark-items")
    listed = described.select("item_id", "words", "n_seeds", F.posexplode("grams").alias("at", "gram"))
    possible = spark.sparkContext.broadcast(membership_table(listed.select("gram")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                found = words(chunk, PLAIN, PLAIN_GAPS)
                grams, _ = text_grams(found.text, found.hash)
                gram, n = np.unique(grams[may_contain(possible.value, grams)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(n)], ["gram", "n"])

    counts = texts.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    rarest = Window.partitionBy("item_id", "words").orderBy(F.coalesce("n", F.lit(0)), "at")
    seeds = (
        listed.join(counts, "gram", "left").withColumn("order", F.row_number().over(rarest))
        .where("order <= n_seeds and n is not null").select("item_id", "words", "gram").distinct()
    )
    seeds = materialize(seeds, "benchmark-seeds")
    chosen = spark.sparkContext.broadcast(membership_table(seeds.select("gram")))
    longest = (seeds.agg(F.max(F.length("words"))).first()[0] or 0) // 8
    # Added words cost score, which limits how far a copy stretches.
    reach = math.ceil(longest * max(1, 3 - 2 * least_score))

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "start", "passage", "grams"]
        for batch in batches:
            keys = batch.column("key").to_numpy()
            for chunk in text_chunks(batch.column("text")):
                found = words(chunk, PLAIN, PLAIN_GAPS)
                gram, at = text_grams(found.text, found.hash)
                hit = np.flatnonzero(may_contain(chosen.value, gram))
                hit = hit[np.argsort(at[hit], kind="stable")]
                gram, at = gram[hit].view(np.int64), at[hit]
                text = found.text[at]
                cuts = np.flatnonzero((at[1:] - at[:-1] > reach) | (text[1:] != text[:-1])) + 1
                rows: list[list] = [[], [], [], []]
                for low, high in zip([0, *cuts], [*cuts, len(at)]):
                    if high == low:
                        continue
                    first, last = found.bounds[text[low]], found.bounds[text[low] + 1]
                    start, end = max(first, at[low] - reach), min(last, at[high - 1] + reach)
                    passage = found.hash[start:end].tobytes()
                    for column, value in zip(rows, (keys[chunk.first + text[low]], start - first, passage, np.unique(gram[low:high]))):
                        column.append(value)
                kinds = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(rows, kinds)], names)

    def hold_enough(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            enough = []
            for item, passage in zip(*(batch.column(c).to_pylist() for c in ("words", "passage"))):
                grams, kept = item_grams(np.frombuffer(item, np.uint64), least_score)
                word = np.frombuffer(passage, np.uint64)
                enough.append(np.isin(grams, text_grams(np.zeros(len(word)), word)[0]).sum() >= kept)
            yield batch.filter(pa.array(enough, pa.bool_()))

    candidates = (
        texts.select("key", "text").mapInArrow(passages, "key long, start long, passage binary, grams array<long>")
        .withColumn("gram", F.explode("grams")).drop("grams").join(seeds, "gram").drop("gram")
    )
    candidates = candidates.mapInArrow(hold_enough, candidates.schema).distinct()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 128):
                part = batch.slice(low, 128)
                item, passage = ([np.frombuffer(x, np.int64) for x in part.column(c).to_pylist()] for c in ("words", "passage"))
                score, end = align(item, passage)
                _, back = align([x[::-1] for x in item], [x[: e][::-1] for x, e in zip(passage, end)])
                start = part.column("start").to_numpy()
                score = score / (MATCH * np.array([len(x) for x in item]))
                results = (score, start + end - back, start + end - 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), part.column("item_id"), *map(pa.array, results)], ["key", "item_id", "score", "first_word", "last_word"]
                )

    scored = candidates.mapInArrow(compare, f"key long, item_id {kind}, score double, first_word long, last_word long")
    best = F.max(F.struct("score", -F.col("first_word"), "first_word", "last_word")).alias("best")
    found = scored.where(F.col("score") >= least_score).groupBy("key", "item_id").agg(best)
    return found.select("key", "item_id", "best.score", "best.first_word", "best.last_word")


def documents_with_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Every document and benchmark item found in it, with the score and place of the match."""
    documents = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text", F.xxhash64("text").alias("key"))
    found = find_items(documents, spark.read.parquet(table_path(root, "benchmark")))
    return documents.select("doc_id", "key").join(found, "key").drop("key")


def drop_contaminated(df: DataFrame, items: DataFrame, text: str = "text", least_score: float = 0.5) -> DataFrame:
    """The rows of ``df`` whose text holds no item; see ``find_items``."""
    rows = df.select(F.struct(*(df[f"`{c}`"] for c in df.columns)).alias("row"), F.col(text).alias("text"), F.xxhash64(text).alias("key"))
    found = find_items(rows, items, least_score).select("key")
    return rows.join(found, "key", "left_anti").select("row.*")
