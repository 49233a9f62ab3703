"""Tell prose worth training on from junk without any labelled example.

Several simple rules vote on every text: good, bad, or no opinion.  None of them is
right alone.  Expectation-maximisation over the counts of their joint votes
estimates how often each rule is right, and with that the probability that a
text with given votes is good.  Those probabilities then train a linear scorer on
hashed words, word shapes and text statistics, which judges every text, also
where the rules are silent or disagree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeetl.llm.tokens import (
    Texts, Words, byte_share, byte_table, mix, ngrams, per_text, powers, text_chunks, text_hash, words,
)
from lakeetl.session import table_path

#: Frequent short words of English, German, French and Spanish prose.
COMMON_WORDS = (
    "the of and to in a is that for it was on with as by at be are this or "
    "der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch "
    "de la le et les des en un du une que est pour qui dans par au il sur "
    "el los del las se con una por para su al lo como no"
).split()

#: Text statistics with the bounds between which a rule votes: (name, good up to, bad from).
#: Where the first bound is larger, high values are good.
RULES = (
    ("capital share", 0.15, 0.5),
    ("symbol share", 0.02, 0.08),
    ("exclamation share", 0.01, 0.04),
    ("words with symbols", 0.05, 0.25),
    ("repeated n-grams", 0.1, 0.3),
    ("common words", 0.15, 0.03),
    ("lone symbols", 0.03, 0.15),
    ("stuttered words", 0.03, 0.15),
)

BUCKETS = 1 << 18
LEVELS = 16

_LETTERS = byte_table(bytes([*range(65, 91), *range(97, 123)]))
_CAPITALS = byte_table(bytes(range(65, 91)))
_SYMBOLS = byte_table("#$%&*+/<=>@\\^_`{|}~")
_ANY = np.ones(256, bool)
_MARK = byte_table("!")
_SHAPES = np.full(256, 4, np.uint8)
_SHAPES[_LETTERS], _SHAPES[_CAPITALS], _SHAPES[48:58] = 1, 2, 3
_SHAPES[33:48], _SHAPES[58:65], _SHAPES[91:97], _SHAPES[123:127] = (
    np.arange(33, 48), np.arange(58, 65), np.arange(91, 97), np.arange(123, 127),
)


@cache
def common_hashes() -> np.ndarray:
    return np.array([text_hash(w) for w in COMMON_WORDS])


def statistics(texts: Texts, found: Words) -> np.ndarray:
    """One row per text, one column per entry of ``RULES``."""
    common = common_hashes()
    symbols = np.concatenate(([0], np.cumsum(_SYMBOLS[texts.data], dtype=np.int64)))
    marked = symbols[found.end] - symbols[found.start]
    n = np.maximum(np.diff(found.bounds), 1)
    stutter = np.zeros(len(found.hash), bool)
    stutter[1:] = (found.hash[1:] == found.hash[:-1]) & (found.text[1:] == found.text[:-1])
    grams, at = ngrams(found, 3)
    text = found.text[at].astype(np.int64)
    order = np.lexsort((grams, text))
    again = np.zeros(len(order), bool)
    again[1:] = (grams[order][1:] == grams[order][:-1]) & (text[order][1:] == text[order][:-1])
    repeated = np.bincount(text[order], again, len(texts)) / np.maximum(np.bincount(text, minlength=len(texts)), 1)
    return np.column_stack((
        byte_share(texts, _CAPITALS, _LETTERS),
        byte_share(texts, _SYMBOLS, _ANY),
        byte_share(texts, _MARK, _ANY),
        per_text(found, marked > 0) / n,
        repeated,
        # A few words more, of average commonness, keep very short texts from standing out.
        (per_text(found, np.isin(found.hash, common)) + 2) / (n + 10),
        per_text(found, marked == found.end - found.start) / n,
        per_text(found, stutter) / n,
    ))


def votes(values: np.ndarray) -> np.ndarray:
    """Each rule's vote: 1 good, 0 bad, 2 no opinion."""
    good, bad = (np.array([r[i] for r in RULES]) for i in (1, 2))
    sign = np.where(good < bad, 1, -1)
    return np.where(values * sign <= good * sign, 1, np.where(values * sign >= bad * sign, 0, 2))


def shape_hashes(texts: Texts, found: Words) -> np.ndarray:
    """Hash of each word's shape: its kinds of characters, runs of one kind counted once."""
    kinds = _SHAPES[texts.data]
    fresh = np.ones(len(kinds), bool)
    fresh[1:] = kinds[1:] != kinds[:-1]
    fresh[found.start] = True
    place = np.concatenate(([0], np.cumsum(fresh)))
    up, down = powers(len(kinds) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(np.where(fresh, kinds, 0).astype(np.uint64) * up[place[:-1]], dtype=np.uint64)))
    return mix((sums[found.end] - sums[found.start]) * down[place[found.start]])


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features as (text, bucket, value) and the vote pattern of each text."""
    found = words(texts)
    values = statistics(texts, found)
    pattern = votes(values) @ (3 ** np.arange(len(RULES)))
    share = 1.0 / np.maximum(np.diff(found.bounds), 1)
    offset = len(RULES) * LEVELS
    bucket = np.concatenate((found.hash, shape_hashes(texts, found))) % np.uint64(BUCKETS - offset) + np.uint64(offset)
    level = np.minimum(np.sqrt(np.clip(values, 0, 1)) * LEVELS, LEVELS - 1).astype(np.int64) + np.arange(len(RULES)) * LEVELS
    every = np.arange(len(texts))
    return (
        np.concatenate((found.text, found.text, np.repeat(every, len(RULES)))),
        np.concatenate((bucket.astype(np.int64), level.ravel())),
        np.concatenate((share[found.text], share[found.text] * 4, np.full(level.size, 0.5))),
        np.where(np.diff(found.bounds) > 0, pattern, -1),
    )


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each vote given bad and good texts, and of a good text for every pattern.

    Votes count as independent given the class.  At first a text counts as likely bad if
    any rule objects to it, which ties the classes to their meaning.
    """
    cast = patterns[:, None] // 3 ** np.arange(len(RULES)) % 3
    good = np.where((cast == 0).any(1), 0.1, 0.9)
    chances = np.zeros((2, len(RULES), 3))
    for _ in range(rounds):
        logs = []
        for kind, part in enumerate((1 - good, good)):
            weight = counts * part
            for vote in range(3):
                chances[kind, :, vote] = weight @ (cast == vote) + 1.0
            chances[kind] /= chances[kind].sum(1, keepdims=True)
            prior = (weight.sum() + 1) / (counts.sum() + 2)
            logs.append(np.log(prior) + np.log(chances[kind][np.arange(len(RULES)), cast]).sum(1))
        good = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return chances, good


def fit_scorer(text: np.ndarray, bucket: np.ndarray, value: np.ndarray, target: np.ndarray, steps: int = 60) -> np.ndarray:
    """Weights of a logistic model for soft targets; the last weight is the intercept."""
    weights = np.zeros(BUCKETS + 1)
    moment, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        score = np.bincount(text, weights[bucket] * value, len(target)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - target) / max(len(target), 1)
        slope = np.append(np.bincount(bucket, error[text] * value, BUCKETS), error.sum()) + 1e-6 * weights
        moment = 0.9 * moment + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        weights -= 0.2 * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return weights


def _column(batch: pa.RecordBatch) -> Iterator[Texts]:
    return text_chunks(batch.column("text"))


def score_quality(df: DataFrame, text: str = "text", sample: int = 4000) -> DataFrame:
    """Add ``quality`` (0 to 1) and ``keep`` (``quality`` of at least 0.5) to every row.

    The rules' accuracies come from the votes on all texts.  The scorer is
    fitted on at most ``sample`` different texts (chosen by a hash) with the
    probabilities the votes give them.  Texts without a word, null included, get quality 0.
    Repeated rows are scored alike.  Columns already named ``quality`` or ``keep`` are replaced.
    """
    texts = df.select(F.col(text).alias("text"))

    def patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(3 ** len(RULES), np.int64)
        for batch in batches:
            for chunk in _column(batch):
                found = words(chunk)
                cast = votes(statistics(chunk, found)) @ (3 ** np.arange(len(RULES)))
                counts += np.bincount(cast[np.diff(found.bounds) > 0], minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["pattern", "n_texts"])

    counted = texts.mapInArrow(patterns, "pattern long, n_texts long").groupBy("pattern").agg(F.sum("n_texts").alias("n_texts"))
    counted = counted.toPandas().sort_values("pattern", ignore_index=True)
    _, good = estimate_accuracies(counted["pattern"].to_numpy(), counted["n_texts"].to_numpy())
    chance = dict(zip(counted["pattern"], good))

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _column(batch):
                row, bucket, value, pattern = features(chunk)
                both, where = np.unique(row * BUCKETS + bucket, return_inverse=True)
                value = np.bincount(where, value, len(both))
                ends = np.searchsorted(both, np.arange(1, len(chunk)) * BUCKETS)
                parts = [[x.tobytes() for x in np.split(v.astype(t), ends)] for v, t in ((both % BUCKETS, np.int32), (value, np.float32))]
                yield pa.RecordBatch.from_arrays([pa.array(pattern), *(pa.array(p, pa.binary()) for p in parts)], ["pattern", "buckets", "shares"])

    total = int(counted["n_texts"].sum())
    share = F.shiftrightunsigned(F.xxhash64("text"), 33) / F.lit(2.0**31)
    chosen = (
        texts.where(share < min(1.0, sample / max(total, 1))).withColumn("hash", F.xxhash64("text"))
        .dropDuplicates(["hash"]).orderBy("hash").limit(sample).select("text")
        .mapInArrow(examples, "pattern long, buckets binary, shares binary").where("pattern >= 0").toPandas()
    )
    buckets = [np.frombuffer(b, np.int32) for b in chosen["buckets"]]
    weights = np.zeros(BUCKETS + 1)
    if buckets:
        weights = fit_scorer(
            np.repeat(np.arange(len(buckets)), [len(b) for b in buckets]), np.concatenate(buckets),
            np.concatenate([np.frombuffer(b, np.float32) for b in chosen["shares"]]), chosen["pattern"].map(chance).to_numpy(float),
        )
    fitted = df.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            result = np.zeros(batch.num_rows)
            for chunk in _column(batch):
                row, bucket, value, pattern = features(chunk)
                sums = np.bincount(row, fitted.value[bucket] * value, len(chunk)) + fitted.value[-1]
                result[chunk.first : chunk.first + len(chunk)] = np.where(pattern < 0, 0, 1 / (1 + np.exp(-np.clip(sums, -50, 50))))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(result)], ["row", "quality"])

    kept = [c for c in df.columns if c.lower() not in ("quality", "keep")]
    rows = df.select(F.struct(*(df[f"`{c}`"] for c in kept)).alias("row"), F.col(text).alias("text"))
    schema = rows.select("row").schema.add("quality", "double")
    return rows.mapInArrow(score, schema).select("row.*", "quality", (F.col("quality") >= 0.5).alias("keep"))


def drop_junk(df: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``df`` that ``score_quality`` keeps, with their own columns only."""
    rows = df.select(F.struct(*(df[f"`{c}`"] for c in df.columns)).alias("document"))
    return score_quality(rows, f"document.{text}").where("keep").select("document.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality and the decision to keep it for every document."""
    documents = spark.read.parquet(table_path(root, "documents"))
    return score_quality(documents.select("doc_id", "text")).select("doc_id", "quality", "keep")
