"""How probable each text is under a language model of the corpus itself.

The model spells texts: it gives every byte of the words, of the gap after each and of the
text's end a probability given the bytes before it, across words.  For every length of
context, up to five bytes, there is an estimate from plain counts.  Long contexts say
more but are rarer, so the estimates are mixed (deleted interpolation): the weight of
each depends on how often its context was seen, and is learnt by expectation-maximisation on
counts from texts held back from the estimates.  Since words are spelled out, unseen
ones get sensible probabilities too.

All counts are kept, spread over tasks by the last bytes of the context.  Blocks of texts
send each of their different strings there once and get its probability back.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeetl.llm.tokens import LOWER, Texts, Words, mix, text_chunks, words
from lakeetl.session import discard, materialize, table_path

ORDER = 6
#: Strings are spread by so many bytes of context; counts for shorter contexts are few and known to all tasks.
SPREAD = 3
GAP, END = 0x20, 0x0A
#: Bytes of text whose counts one task adds up at a time.
PART_BYTES = 16 << 20
#: Bytes of text that are looked at together, which takes many times their size.
PIECE_BYTES = 1 << 19
#: Tasks for each part.  Parts are spread by hash, so with as many tasks as parts some would get several.
SPARE = 3


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values in order, and the place of each value among them; hashing is faster than sorting where many repeat."""
    where, value = pd.factorize(values)
    order = np.argsort(value)
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order))
    return value[order], place[where]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one at a time, as they can be large."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def spell(texts: Texts, found: Words) -> tuple[np.ndarray, np.ndarray]:
    """For every symbol its text, and the symbol with the ``ORDER - 1`` before it as one number.

    The number's bytes are the symbols before, the nearest first, and then the symbol, so
    that in sorted numbers equal contexts of any length lie together.  Symbols are the lower-cased bytes of words, a gap after each, and an end after the last.
    """
    length = found.end - found.start + 1
    word = np.repeat(np.arange(len(length)), length)
    place = np.arange(len(word)) - (np.cumsum(length) - length)[word]
    data = np.append(LOWER[texts.data], np.uint8(GAP))
    letter = np.where(place == length[word] - 1, np.uint8(GAP), data[np.minimum(found.start[word] + place, len(data) - 1)])
    every = np.arange(len(texts))
    size = np.bincount(found.text[word], minlength=len(texts)) + 1
    text = np.repeat(every, size)
    last = np.cumsum(size) - 1
    symbol = np.full(len(text), END, np.uint64)
    symbol[np.delete(np.arange(len(text)), last)] = letter
    place = np.arange(len(text)) - (last - size + 1)[text]
    code = symbol.copy()
    for k in range(1, min(ORDER, len(symbol))):
        code[k:] |= np.where(place[k:] >= k, symbol[:-k], np.uint64(0)) << np.uint64(8 * (ORDER - k))
    return text, code


class Level(NamedTuple):
    """Counts for one context length: of contexts, and of contexts with the symbol after them."""

    context: np.ndarray
    n_context: np.ndarray
    string: np.ndarray
    n_string: np.ndarray


def split(code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` symbols before, and these with the symbol itself."""
    context = code >> np.uint64(8 * (ORDER - k))
    return context, context << np.uint64(8) | code & np.uint64(255)


def levels(code: np.ndarray, n: np.ndarray) -> list[Level]:
    """Counts for every context length, from the counts of the longest strings."""
    result = []
    for k in range(ORDER):
        string, where = np.unique(split(code, k)[1], return_inverse=True)
        n_string = np.bincount(where, n, len(string))
        context, where = np.unique(string >> np.uint64(8), return_inverse=True)
        result.append(Level(context, np.bincount(where, n_string, len(context)), string, n_string))
    return result


def _count(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0.0)


def estimates(level: Level, k: int, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The count-based probability of each symbol, and the frequency bucket of its context (0: never seen)."""
    context, string = split(code, k)
    context = _count(level.context, level.n_context, context)
    share = _count(level.string, level.n_string, string) / np.maximum(context, 1)
    return share, np.ceil(np.log2(context + 1)).astype(np.int64)


def learn_weight(bucket: np.ndarray, ratio: np.ndarray, n: np.ndarray, rounds: int = 30) -> np.ndarray:
    """For every frequency bucket, the weight of an estimate against all shorter contexts' ones.

    ``ratio`` is the estimate's probability by theirs, seen ``n`` times in held-back texts.
    """
    weight = np.full(64, 0.5)
    for _ in range(rounds):
        part = weight[bucket] * ratio
        part /= part + 1 - weight[bucket]
        weight = (np.bincount(bucket, n * part, 64) + 0.5) / (np.bincount(bucket, n, 64) + 1)
    weight = np.minimum(weight, 0.9999)
    weight[0] = 0
    return weight


def log_chance(counts: list[Level], weights: list[np.ndarray], code: np.ndarray) -> np.ndarray:
    """log10 of the mixed probability of every symbol given those before it."""
    chance = np.full(len(code), 1 / 256)
    for k, (level, weight) in enumerate(zip(counts, weights)):
        share, bucket = estimates(level, k, code)
        chance = weight[bucket] * share + (1 - weight[bucket]) * chance
    return np.log10(chance)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in blocks of some megabytes, each with a number of its own."""
    for batch in batches:
        for chunk in text_chunks(batch.column("text"), 4 << 20):
            # Compressed, as Spark passes many blocks to a task at once.
            file = pa.BufferOutputStream()
            with pa.ipc.new_stream(file, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_batch(batch.slice(chunk.first, len(chunk)))
            yield pa.RecordBatch.from_arrays([pa.array([uuid.uuid4().int >> 65], pa.int64()), pa.array([file.getvalue().to_pybytes()])], ["block", "rows"])


def _block_rows(packed: pa.BinaryScalar) -> pa.RecordBatch:
    with pa.ipc.open_stream(packed.as_buffer()) as reader:
        return reader.read_next_batch()


def _by_part(values: np.ndarray, part: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each value's place once they lie by part, the values in that order, and where each part's begin."""
    part = part.astype(np.int64)
    order = np.argsort(part, kind="stable")
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order))
    return place, values[order], np.searchsorted(part[order], np.arange(parts + 1))


def _spelled(texts: pa.Array, parts: int) -> tuple[Iterator[tuple[np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
    """Of a block: every symbol's text and string in pieces of whole texts, the different strings by part, and where each part's begin."""
    # Small pieces are spelled one by one, as that takes many times their size.
    symbols, values, places = [], [], []
    for chunk in text_chunks(texts, PIECE_BYTES):
        text, code = spell(chunk, words(chunk))
        symbols.append(np.bincount(text, minlength=len(chunk)))
        value, place = distinct(code)
        values.append(value)
        places.append(place)
    value, merged = distinct(np.concatenate(values))
    place, value, cuts = _by_part(value, mix(split(value, SPREAD)[0]) % np.uint64(parts), parts)
    own = np.split(place[merged], np.cumsum([len(v) for v in values])[:-1])
    first = np.cumsum([0, *map(len, symbols)])
    pieces = ((np.repeat(np.arange(i, i + len(n)), n), among[where]) for i, n, among, where in zip(first, symbols, own, places))
    return pieces, value, cuts


def _zip(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), "zstd", asbytes=True)


def _unzip(packed: bytes, n: int, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, n * np.dtype(kind).itemsize, "zstd"), kind)


#: All different strings of a part with their counts in both kinds of training text, and each block's ones by their place among them.
GATHERED = {"n": "long", "codes": "binary", "main": "binary", "back": "binary", "part": "long", "blocks": "array<long>", "sizes": "array<long>", "steps": "array<binary>"}


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the blocks' strings of every part."""
    for part, group in groupby(_rows(batches), itemgetter("part")):
        rows = list(group)
        sizes = [r["n"] for r in rows]
        code, where = distinct(np.concatenate([_unzip(r["codes"], r["n"], np.uint64) for r in rows]))
        main, back = (np.bincount(where, np.concatenate([_unzip(r[c], r["n"], np.int32) for r in rows]), len(code)) for c in ("main", "back"))
        # A block's strings are in order, so their places take little room as steps.
        steps = [_zip(np.diff(w, prepend=0).astype(np.int32)) for w in np.split(where, np.cumsum(sizes)[:-1])]
        row = (len(code), *map(_zip, (code, main, back)), part, [r["block"] for r in rows], sizes, steps)
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], list(GATHERED))


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Every part's row, and its strings and their counts."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            n, *packed = (row.column(c)[0].as_py() for c in ("n", "codes", "main", "back"))
            yield row, *(_unzip(x, n, kind) for x, kind in zip(packed, (np.uint64, float, float)))


def _all_levels(short: list[Level], code: np.ndarray, n: np.ndarray) -> list[Level]:
    return [*short[:SPREAD], *levels(code[n > 0], n[n > 0])[SPREAD:]]


def _with_answers(blocks: DataFrame, answers: DataFrame, value: str, parts: int) -> DataFrame:
    """Each block with its ``answers``, a list of ``n`` values packed in column ``value`` for every part."""
    # Blocks and their answers are large, so that a task should get few of them.
    answers = answers.repartition(SPARE * parts, "block").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "n", value))).alias("answers"))
    return blocks.repartition(SPARE * parts, "block").join(answers, "block").select("rows", "answers")


def score_symbols(blocks: DataFrame, parts: int) -> DataFrame:
    """``score`` of each ``key``: log10 probability of its text under a model of the training texts.

    The rows in ``blocks`` have ``key``, ``text`` and ``side``: 1 for texts that are counted, 2 for those held back
    until the weights are learnt, 0 for those that aren't training text.
    """
    context = blocks.sparkSession.sparkContext

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packed in zip(batch.column("block"), batch.column("rows")):
                rows = _block_rows(packed)
                pieces, code, cuts = _spelled(rows.column("text"), parts)
                side = rows.column("side").to_numpy()
                main, back = np.zeros((2, len(code)), np.int32)
                for text, place in pieces:
                    for k, count in ((1, main), (2, back)):
                        count += np.bincount(place[side[text] == k], minlength=len(code)).astype(np.int32)
                rows = [(p, block.as_py(), j - i, *(_zip(c[i:j]) for c in (code, main, back))) for p, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])) if j > i]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["part", "block", "n", "codes", "main", "back"])

    counted = blocks.mapInArrow(count, "part long, block long, n long, codes binary, main binary, back binary")
    gathered = counted.repartition(SPARE * parts, "part").sortWithinPartitions("part").mapInArrow(_gather, ", ".join(f"{c} {kind}" for c, kind in GATHERED.items()))
    gathered = materialize(gathered, "string-counts")
    counts = gathered.select("n", "codes", "main", "back")

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, code, main, back in _gathered(batches):
            before = np.uint64(8 * (ORDER - SPREAD + 1))
            short, where = np.unique(code >> before << before | code & np.uint64(255), return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(short.view(np.int64)), *(pa.array(np.bincount(where, n, len(short))) for n in (main, back))], ["code", "main", "back"])

    short = counts.mapInArrow(shorten, "code long, main double, back double").groupBy("code").agg(F.sum("main").alias("main"), F.sum("back").alias("back")).toArrow()
    code, main, back = (short.column(c).to_numpy() for c in ("code", "main", "back"))
    code = code.view(np.uint64)
    known = context.broadcast([levels(code[n > 0], n[n > 0]) for n in (main, main + back)])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, code, main, back in _gathered(batches):
            found = [estimates(level, k, code[back > 0]) for k, level in enumerate(_all_levels(known.value[0], code, main))]
            columns = [pa.array(back[back > 0]), *(pa.array(c) for pair in found for c in pair)]
            yield pa.RecordBatch.from_arrays(columns, ["n", *(f"{c}{k}" for k in range(ORDER) for c in ("share", "bucket"))])

    held_back = materialize(counts.mapInArrow(compare, "n double, " + ", ".join(f"share{k} double, bucket{k} long" for k in range(ORDER))), "held-back")
    weights: list[np.ndarray] = []
    chance = F.lit(1 / 256)
    for k in range(ORDER):
        # Ratios within one per cent of each other are counted together.
        ratio = F.when(F.col(f"share{k}") > 0, F.round(F.log2(F.col(f"share{k}") / chance) * 64).cast("long"))
        seen = held_back.groupBy(F.col(f"bucket{k}").alias("bucket"), ratio.alias("ratio")).agg(F.sum("n").alias("n")).orderBy("bucket", "ratio").toArrow()
        ratio = np.nan_to_num(2 ** (seen.column("ratio").to_numpy().astype(float) / 64))
        weights.append(learn_weight(seen.column("bucket").to_numpy(), ratio, seen.column("n").to_numpy()))
        weight = F.element_at(F.array(*map(F.lit, weights[k].tolist())), (F.col(f"bucket{k}") + 1).cast("int"))
        chance = weight * F.col(f"share{k}") + (1 - weight) * chance

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, code, main, back in _gathered(batches):
            value = log_chance(_all_levels(known.value[1], code, main + back), weights, code)
            part, blocks, sizes, steps = (row.column(c)[0].as_py() for c in ("part", "blocks", "sizes", "steps"))
            rows = [(block, part, n, _zip(value[np.cumsum(_unzip(step, n, np.int32))])) for block, n, step in zip(blocks, sizes, steps)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["block", "part", "n", "chances"])

    answers = gathered.mapInArrow(answer, "block long, part long, n long, chances binary")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, answers in zip(batch.column("rows"), batch.column("answers")):
                rows = _block_rows(packed)
                pieces, _, _ = _spelled(rows.column("text"), parts)
                value = np.concatenate([_unzip(a["chances"], a["n"], np.float64) for a in answers.as_py()])
                score = sum(np.bincount(text, value[place], rows.num_rows) for text, place in pieces)
                yield pa.RecordBatch.from_arrays([rows.column("key"), pa.array(score)], ["key", "score"])

    scores = _with_answers(blocks, answers, "chances", parts).mapInArrow(add_up, "key long, score double")
    scores = materialize(scores.groupBy("key").agg(F.first("score").alias("score")), "scores")
    discard(gathered, held_back)
    return scores


#: Stands for the end of a text among the hashes of words.
END_OF_TEXT = np.uint64(0x2545F4914F6CDD1D)


def _worded(texts: pa.Array, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of a block: every token's text and word, the different words by part, and where each part's begin."""
    # The words of small pieces are found one by one, as that takes many times their size.
    pieces = [(piece.first, words(piece)) for piece in text_chunks(texts, PIECE_BYTES)]
    text = np.concatenate((*(first + found.text for first, found in pieces), np.arange(len(texts))))
    # The end of a text counts as a word of its own; its hash can't be that of a word by more than chance.
    word, where = distinct(np.concatenate((*(found.hash for _, found in pieces), np.full(len(texts), END_OF_TEXT))))
    place, word, cuts = _by_part(word, mix(word) % np.uint64(parts), parts)
    return text, place[where], word, cuts


def _merge_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give every block its words' counts in all training text; with block null, a part's different words and all tokens of training."""
    for part, group in groupby(_rows(batches), itemgetter("part")):
        rows = list(group)
        sizes = [r["n"] for r in rows]
        word, where = distinct(np.concatenate([_unzip(r["words"], r["n"], np.uint64) for r in rows]))
        count = np.bincount(where, np.concatenate([_unzip(r["training"], r["n"], np.int32) for r in rows]), len(word)).astype(np.int64)
        answers = [(r["block"], part, r["n"], _zip(count[own]), 0) for r, own in zip(rows, np.split(where, np.cumsum(sizes)[:-1]))]
        answers.append((None, part, int((count > 0).sum()), None, int(count.sum())))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*answers)], ["block", "part", "n", "counts", "tokens"])


def score_words(blocks: DataFrame, parts: int) -> DataFrame:
    """``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` of each ``key`` in ``blocks`` (see ``score_symbols``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packed in zip(batch.column("block"), batch.column("rows")):
                rows = _block_rows(packed)
                text, place, word, cuts = _worded(rows.column("text"), parts)
                learns = rows.column("side").to_numpy() > 0
                training = np.bincount(place[learns[text]], minlength=len(word)).astype(np.int32)
                found = [(p, block.as_py(), j - i, _zip(word[i:j]), _zip(training[i:j])) for p, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])) if j > i]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["part", "block", "n", "words", "training"])

    counted = blocks.mapInArrow(count, "part long, block long, n long, words binary, training binary")
    merged = counted.repartition(SPARE * parts, "part").sortWithinPartitions("part").mapInArrow(_merge_words, "block long, part long, n long, counts binary, tokens long")
    merged = materialize(merged, "word-counts")
    different, total = (int(x or 0) for x in merged.where("block is null").agg(F.sum("n"), F.sum("tokens")).first())
    floor = float(np.log10(total + 0.5 * (different + 1)))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, answers in zip(batch.column("rows"), batch.column("answers")):
                rows = _block_rows(packed)
                text, place, _, _ = _worded(rows.column("text"), parts)
                count = np.concatenate([_unzip(a["counts"], a["n"], np.int64) for a in answers.as_py()])
                n, known = np.bincount(text), np.bincount(text[count[place] > 0], minlength=rows.num_rows)
                base = np.bincount(text, np.log10(count + 0.5)[place]) - floor * n
                yield pa.RecordBatch.from_arrays([rows.column("key"), *map(pa.array, (n, known, base))], ["key", "n_tokens", "n_known", "base_score"])

    answered = _with_answers(blocks, merged.where("block is not null"), "counts", parts)
    found = answered.mapInArrow(add_up, "key long, n_tokens long, n_known long, base_score double")
    # Copies of a text have one key and the same values.
    found = materialize(found.groupBy("key").agg(*(F.first(c).alias(c) for c in found.columns[1:])), "word-scores")
    discard(merged)
    return found.withColumn("train_tokens", F.lit(total).cast("long"))


def score_texts(df: DataFrame, learns: Column, text: str = "text") -> DataFrame:
    """Add ``score``, the model's log10 probability of the text, and what word counts alone give.

    Rows where ``learns`` holds train the model.  Added besides ``score``: ``n_tokens`` (words and one
    end), ``n_known`` (tokens seen in training), ``train_tokens`` and ``base_score`` (log10 probability by
    smoothed word frequency).  Null texts count as empty; repeated rows are scored alike; without
    training text all symbols are equally likely.  Columns already so named are replaced.
    """
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = [c for c in df.columns if c.lower() not in added]
    content = F.coalesce(F.col(text), F.lit(""))
    rows = df.select(
        F.struct(*(df[f"`{c}`"] for c in kept)).alias("row"), content.alias("text"), F.xxhash64(content).alias("key"),
        F.coalesce(learns, F.lit(False)).alias("learns"),
    )
    parts = max(1, -(-(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES))
    side = F.when(~F.col("learns"), 0).when(F.pmod(F.xxhash64("text"), F.lit(10)) == 0, 2).otherwise(1).cast("long")
    texts = rows.select("key", side.alias("side"), "text")
    blocks = materialize(texts.mapInArrow(_blocks, "block long, rows binary"), "text-blocks")
    counted, scores = score_words(blocks, parts), score_symbols(blocks, parts)
    discard(blocks)
    return rows.select("row", "key").join(counted, "key").join(scores, "key").select("row.*", *added)


def document_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Probability of every document; a fifth of them is held out of the training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    documents = spark.read.parquet(table_path(root, "documents")).select("doc_id", held_out.alias("held_out"), "text")
    scored = score_texts(documents, ~F.col("held_out"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
