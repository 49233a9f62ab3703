"""Score how likely readers would label a text toxic.

Every text becomes a dozen dense features: how densely insults occur, how close
they stand to words that address somebody, how much is written in capitals or
punctuation, and how often words are disguised (``id1ot``, ``st*pid``).  Besides a
short fixed list of insults there is a lexicon learnt from the labelled texts:
words and word beginnings that mostly occur in toxic ones.
Gradient-boosted trees learn from labelled texts; isotonic regression on labelled
texts that the trees haven't seen turns their output into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from lakeetl.llm.tokens import (
    PLAIN, PLAIN_GAPS, Texts, Words, byte_share, byte_table, per_text, text_chunks, text_hash, words, words_at,
)
from lakeetl.session import materialize, table_path

#: Common insults and terms of contempt in English, German, French and Spanish.
INSULTS = (
    "idiot idiots idiotic stupid moron morons moronic loser losers scum trash garbage pathetic disgusting worthless "
    "clown clowns dumb dumbass fool fools jerk creep pig vermin filth filthy bastard asshole bitch crap shit fuck "
    "fucking damn retard retarded imbecile psycho freak ugly coward liar scumbag dirtbag lowlife "
    "dumm dummkopf blöd arschloch scheiße abschaum trottel versager "
    "stupide débile connard salaud ordure imbécile crétin merde "
    "idiota estúpido imbécil basura inútil escoria mierda payaso perdedor"
).split()

#: Words that address the reader, in the same languages.
ADDRESS = (
    "you your yours yourself you're youre u ur du dich dir dein deine ihr euch euer "
    "tu te toi ton ta tes vous votre vos tú ti usted ustedes vosotros vuestro"
).split()

#: Signs used in place of letters.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}

FEATURES = (
    "insult share", "insults", "insults near address", "address share", "disguised insults", "mixed words",
    "capital share", "punctuation share", "exclamation share", "shouted words", "densest passage", "length",
    "lexicon words", "lexicon share", "lexicon purity",
)
NEAR = 6
#: Bytes of a word's beginning that count as a lexicon entry, besides the whole word.
BEGINNINGS = (5, 7)
#: Toxic texts that an entry must occur in, and the part of its texts that must be toxic.
LEAST_TEXTS, LEAST_PURITY = 3, 0.5

_ANY = np.ones(256, bool)
_LETTERS = byte_table(bytes([*range(65, 91), *range(97, 123)]))
_CAPITALS = byte_table(bytes(range(65, 91)))
_PUNCTUATION = byte_table(bytes([*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]))
_UNMASKED = np.arange(256, dtype=np.uint8)
_UNMASKED[_CAPITALS] += 32
for _sign, _letter in DISGUISES.items():
    _UNMASKED[ord(_sign)] = ord(_letter)
_UNMASKED[byte_table('",.;:()[]?')] = 32


@cache
def _hashes(kind: str) -> np.ndarray:
    return np.array([text_hash(w) for w in {"insults": INSULTS, "address": ADDRESS}[kind]])


class Lexicon(NamedTuple):
    """Entries in the order of their hashes, with the labelled texts of either kind they occur in."""

    hash: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray


def entries(texts: Texts, found: Words) -> list[np.ndarray]:
    """For every word the hashes of its lexicon entries."""
    folded = [words_at(texts, PLAIN, found.start, np.minimum(found.end, found.start + k)) for k in BEGINNINGS]
    return [found.hash, *folded]


def lexicon_features(texts: Texts, found: Words, lexicon: Lexicon, label: np.ndarray) -> np.ndarray:
    """Words in the lexicon: how many, their share, and the highest purity.

    ``label`` is 1, 0 or NaN.  A text given with its label doesn't count as evidence for itself.  That
    is for texts that the trees learn from; texts to be scored come without labels.
    """
    purity = np.zeros(len(found.hash))
    if len(lexicon.hash):
        own = label[found.text]
        for hashes in entries(texts, found):
            at = np.minimum(np.searchsorted(lexicon.hash, hashes), len(lexicon.hash) - 1)
            toxic, clean = lexicon.toxic[at] - (own == 1), lexicon.clean[at] - (own == 0)
            pure = np.where((lexicon.hash[at] == hashes) & (toxic >= LEAST_TEXTS), toxic / (toxic + clean + 1.0), 0)
            purity = np.maximum(purity, pure)
    hit = purity >= LEAST_PURITY
    highest = np.zeros(len(texts))
    np.maximum.at(highest, found.text, purity)
    count = per_text(found, hit)
    return np.column_stack((count, count / np.maximum(np.diff(found.bounds), 1), highest))


def toxicity_features(texts: Texts, lexicon: Lexicon, label: np.ndarray) -> np.ndarray:
    """One row per text, one column per entry of ``FEATURES``."""
    plain = words(texts, PLAIN, PLAIN_GAPS)
    n = np.maximum(np.diff(plain.bounds), 1)
    insults, address = np.isin(plain.hash, _hashes("insults")), np.isin(plain.hash, _hashes("address"))
    unmasked = words(texts, _UNMASKED, PLAIN_GAPS)
    disguised = np.isin(unmasked.hash, _hashes("insults"))
    # A word counts as disguised only where its plain reading is no insult at the same place.
    disguised[disguised] = ~np.isin(unmasked.start[disguised], plain.start[insults])
    signs = np.concatenate(([0], np.cumsum(~_LETTERS[texts.data] & (texts.data < 128))))
    letters = np.concatenate(([0], np.cumsum(_LETTERS[texts.data])))
    capitals = np.concatenate(([0], np.cumsum(_CAPITALS[texts.data])))
    found = words(texts)
    inner = (signs[found.end - 1] - signs[np.minimum(found.start + 1, found.end - 1)] > 0) & (letters[found.end] - letters[found.start] > 1)
    shouted = (capitals[found.end] - capitals[found.start] == letters[found.end] - letters[found.start]) & (letters[found.end] - letters[found.start] > 2)
    n_found = np.maximum(np.diff(found.bounds), 1)
    return np.column_stack((
        per_text(plain, insults) / n,
        per_text(plain, insults),
        per_text(plain, insults & (_nearby(plain, address) > 0)),
        per_text(plain, address) / n,
        per_text(unmasked, disguised),
        per_text(found, inner) / n_found,
        byte_share(texts, _CAPITALS, _LETTERS),
        byte_share(texts, _PUNCTUATION, _ANY),
        byte_share(texts, byte_table("!"), _ANY),
        per_text(found, shouted) / n_found,
        _densest(plain, insults),
        np.log1p(np.diff(plain.bounds)),
        lexicon_features(texts, plain, lexicon, label),
    ))


def _nearby(found: Words, marked: np.ndarray) -> np.ndarray:
    """For every word, how many of the marked ones stand within ``NEAR`` words in its text."""
    sums = np.concatenate(([0], np.cumsum(marked)))
    at = np.arange(len(marked))
    low, high = found.bounds[found.text], found.bounds[found.text + 1]
    return sums[np.minimum(at + NEAR + 1, high)] - sums[np.maximum(at - NEAR, low)]


def _densest(found: Words, marked: np.ndarray) -> np.ndarray:
    """By text, the most marked words around any marked one."""
    most = np.zeros(len(found.bounds) - 1)
    np.maximum.at(most, found.text[marked], _nearby(found, marked)[marked])
    return most


def score_toxicity(
    df: DataFrame, labels: DataFrame, key: Sequence[str], may_learn: Column, text: str = "text",
    sample: int = 20_000, threshold: float = 0.7, least_labels: int = 10,
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to every row.

    ``labels`` has the ``key`` columns and ``toxic`` (0 or 1; null means no label).  Rows
    where ``may_learn`` holds, with a label, train the model: at most about ``sample`` of them,
    chosen by a hash of the key.  Keys with contradicting labels aren't learnt from.
    With fewer than ``least_labels`` of either kind every score is the known share of toxic ones, or 0.
    A score depends on the text alone, so a labelled text and its unlabelled copy get the same.
    Null texts count as empty; repeated rows are scored alike.  Columns already named
    ``score`` or ``predicted`` are replaced.
    """
    names = [f"key_{i}" for i in range(len(key))]
    known = (
        labels.select(*(F.col(c).alias(n) for c, n in zip(key, names)), F.col("toxic").cast("double").alias("label"))
        .where("label in (0, 1)").groupBy(*names).agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .where("label = other").select(*names, "label", F.xxhash64(*names).alias("hash"))
    )
    share = F.shiftrightunsigned("hash", 33) / F.lit(2.0**31)
    # About ``sample`` rows at most, so it is safe to broadcast.
    known = F.broadcast(known.where(share < min(1.0, sample / max(known.count(), 1))))
    kept = [c for c in df.columns if c.lower() not in ("score", "predicted")]
    rows = df.select(
        F.struct(*(df[f"`{c}`"] for c in kept)).alias("row"), *(df[f"`{c}`"].alias(n) for c, n in zip(key, names)),
        F.coalesce(may_learn, F.lit(False)).alias("may_learn"), F.col(text).alias("text"),
    ).join(known, names, "left")
    rows = rows.select("row", "hash", F.when(F.col("may_learn"), F.col("label")).alias("label"), "text")
    lexicon = df.sparkSession.sparkContext.broadcast(learn_lexicon(rows.where("label is not null")))

    def described_rows(rows: DataFrame, name: str) -> DataFrame:
        """The rows with a vector of features instead of their text; a column ``label`` marks texts to learn from."""
        fields = rows.drop("text").schema.add("features", ArrayType(DoubleType()))

        def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values, label = np.zeros((batch.num_rows, len(FEATURES))), np.full(batch.num_rows, np.nan)
                if "label" in fields.names:
                    label = batch.column("label").to_numpy(zero_copy_only=False).astype(float)
                for chunk in text_chunks(batch.column("text")):
                    part = slice(chunk.first, chunk.first + len(chunk))
                    values[part] = toxicity_features(chunk, lexicon.value, label[part])
                ends = pa.array(np.arange(batch.num_rows + 1) * len(FEATURES), pa.int32())
                listed = pa.ListArray.from_arrays(ends, pa.array(values.ravel()))
                yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in fields[:-1]), listed], [f.name for f in fields])

        return materialize(rows.mapInArrow(describe, fields), name).withColumn("vector", array_to_vector("features"))

    examples = described_rows(rows.where("label is not null").select("hash", "label", "text"), "labelled-texts")
    described = described_rows(rows.select("row", "text"), "toxicity")
    counts = {r["label"]: r["n"] for r in examples.groupBy("label").agg(F.count("*").alias("n")).collect()}
    total = sum(counts.values())
    if len(counts) < 2 or min(counts.values()) < least_labels:
        share = counts.get(1.0, 0) / max(total, 1)
        scored = described.withColumn("score", F.lit(float(share)))
    else:
        examples = examples.select("vector", "label", F.pmod("hash", F.lit(3)).alias("fold"))
        trees = GBTClassifier(
            featuresCol="vector", labelCol="label", maxIter=30, maxDepth=4, stepSize=0.2, subsamplingRate=0.8, seed=1,
            minInstancesPerNode=5,
        ).fit(examples.where("fold > 0").repartition(8))
        raw = vector_to_array("probability")[1]
        unseen = trees.transform(examples.where("fold = 0")).select(raw.alias("raw"), "label")
        steps = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="calibrated").fit(unseen)
        scored = steps.transform(trees.transform(described).withColumn("raw", raw))
        # Isotonic steps are flat; a little of the trees' own output keeps their order within a step.
        scored = scored.withColumn("score", 0.95 * F.col("calibrated") + 0.05 * F.col("raw"))
    return scored.select("row.*", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """The entries that occur mostly in toxic texts; the number of labelled texts bounds how many there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column("label").to_numpy(zero_copy_only=False).astype(np.int64)
            for chunk in text_chunks(batch.column("text")):
                found = words(chunk, PLAIN, PLAIN_GAPS)
                every = np.concatenate(entries(chunk, found))
                values, entry = np.unique(every, return_inverse=True)
                pairs = np.unique(entry * len(chunk) + np.tile(found.text, 1 + len(BEGINNINGS)))
                toxic = label[chunk.first + pairs % len(chunk)]
                counts = [np.bincount(pairs // len(chunk), part, len(values)).astype(np.int64) for part in (toxic, 1 - toxic)]
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), *map(pa.array, counts)], ["entry", "toxic", "clean"])

    found = (
        labelled.select("label", "text").mapInArrow(count, "entry long, toxic long, clean long")
        .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= LEAST_TEXTS) & (F.col("toxic") >= LEAST_PURITY * (F.col("toxic") + F.col("clean"))))
        .toPandas()
    )
    hashes = found["entry"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return Lexicon(hashes[order], *(found[c].to_numpy(np.int64)[order] for c in ("toxic", "clean")))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out for measuring it."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    documents = spark.read.parquet(table_path(root, "documents")).select("doc_id", held_out.alias("held_out"), "text")
    labels = spark.read.parquet(table_path(root, "labels"))
    scored = score_toxicity(documents, labels, ["doc_id"], ~F.col("held_out"))
    return scored.select("doc_id", "held_out", "score", "predicted")
