"""Remove long byte strings that occur more than once anywhere in a collection.

A suffix array puts equal strings next to each other, but sorting every suffix of a large
collection isn't affordable.  Three steps keep it small and lose nothing.  Each string is
named by the smallest hash of its short substrings, so that equal strings have one name and
can meet in one task.  Strings whose name occurs once, most of ordinary text, stay behind.  So
do runs of strings that only occur as exact copies of each other: counting them is enough.
Where too much would meet under one name, as around a passage that very many texts share,
the strings are counted one by one instead, spread by their own hashes.
What meets is sorted by the difference-cover algorithm: the triples at two of three positions are
sorted and named, the names' order is found by recursion, the other suffixes are merged in, and
adjacent prefixes are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeetl.llm.lookup import may_contain, membership_table
from lakeetl.llm.tokens import Texts, text_chunks, words_at
from lakeetl.session import discard, materialize, table_path

#: Shortest strings that can be looked for.
LEAST_LENGTH = 64
#: Bytes that are put in one suffix array.
BATCH_BYTES = 1 << 18
#: Bytes of different runs up to which the strings of one name are compared in one suffix array.
NAME_BYTES = 1 << 21
#: Starts of repeated strings are gathered by stretches of so many bytes.
STRETCH = 4096
_SAME = np.arange(256, dtype=np.uint8)


def packed(*columns: np.ndarray) -> np.ndarray:
    """One number per row that orders the rows like their columns, the first one first."""
    total = columns[0]
    for column in columns[1:]:
        width = int(column.max(initial=0)) + 1
        if int(total.max(initial=0)) >= 2**63 // width - 1:
            total = np.unique(total, return_inverse=True)[1]
        total = total * width + column
    return total


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``symbols`` (whole numbers from 1) in ascending order."""
    n = len(symbols)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), np.int64)
    s = np.concatenate((symbols, np.zeros(3, symbols.dtype))).astype(np.int64)
    # Sampled positions: 1 and 2 modulo 3, and one past the end where that keeps the two runs apart.
    sample = np.concatenate((np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)))
    triples = packed(s[sample], s[sample + 1], s[sample + 2])
    by_rank = np.argsort(triples)
    ordered = triples[by_rank]
    fresh = np.append(True, ordered[1:] != ordered[:-1])
    if not fresh.all():
        names = np.empty(len(sample), np.int64)
        names[by_rank] = np.cumsum(fresh)
        by_rank = suffix_order(names)
    rank = np.zeros(n + 3, np.int64)
    rank[sample[by_rank]] = np.arange(1, len(sample) + 1)

    sampled = sample[by_rank]
    sampled = sampled[sampled < n]
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(packed(s[rest], rank[rest + 1]))]
    # Merge: against positions 1 modulo 3 one symbol and a rank decide, against 2 modulo 3 two symbols and a rank.
    places = np.zeros(len(rest), np.int64)
    for depth in (1, 2):
        own = sampled[sampled % 3 == depth]
        both = np.concatenate((own, rest))
        keys = packed(*(s[both + k] for k in range(depth)), rank[both + depth])
        places += np.searchsorted(keys[: len(own)], keys[len(own) :])
    return np.insert(sampled, places, rest)


def smallest_of(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    full = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    full[: len(values)] = values
    blocks = full.reshape(-1, width)
    onward = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], onward[width - 1 : width - 1 + n])


def named_runs(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring starts of ``length``-byte strings with one name: first start, end, name.

    Last, how often the substring that gives the name occurs in the run; a text that
    repeats itself within a few bytes has it more than once.
    """
    data = texts.data
    # Longer substrings are seldom shared by chance; shorter ones change the name less often.
    width = length // 3
    start = np.arange(max(0, len(data) - width + 1))
    short = words_at(texts, _SAME, start, start + width)
    name = smallest_of(short, length - width + 1)
    text = np.searchsorted(texts.offsets, np.arange(len(name)), side="right") - 1
    inside = np.arange(len(name)) + length <= texts.offsets[text + 1]
    edge = np.ones(len(name), bool)
    edge[1:] = (name[1:] != name[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(edge)
    end = np.append(first[1:], len(name))
    keep = inside[first]
    first, end = first[keep], end[keep]
    known, kind = np.unique(name[first], return_inverse=True)
    # A substring that names a string around it equals the largest name around it.
    window = length - width + 1
    around = np.pad(~name, window - 1, constant_values=np.iinfo(name.dtype).max)
    at = np.flatnonzero(short == ~smallest_of(around, window)) if len(name) else first
    at = at[np.isin(short[at], known)]
    places = np.sort(np.searchsorted(known, short[at]) * (len(data) + 1) + at)
    low, high = (np.searchsorted(places, kind * (len(data) + 1) + x) for x in (first, end + length - width))
    return first, end, name[first], high - low


def repeated_starts(runs: list[bytes], length: int) -> list[np.ndarray]:
    """For every run, which of its starts have their string also at another start of any run.

    ``runs``: the bytes from a run's first start to the end of its last string.
    """
    sizes = np.array([len(r) for r in runs])
    data = np.frombuffer(b"".join(runs), np.uint8)
    ends = np.cumsum(sizes)
    order = suffix_order(data.astype(np.int64) + 1)
    run = np.repeat(np.arange(len(runs)), sizes)
    order = order[order + length <= ends[run[order]]]
    string = words_at(Texts(0, data, np.array([0, len(data)])), _SAME, order, order + length)
    equal = string[1:] == string[:-1]
    again = np.zeros(len(data), bool)
    again[order[1:][equal]] = True
    again[order[:-1][equal]] = True
    return [again[e - n : e - length + 1] for e, n in zip(ends, sizes)]


def _spans(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the stretches covered by strings of ``length`` at the marked starts."""
    at = np.flatnonzero(starts)
    cut = np.flatnonzero(np.diff(at) > 1)
    return at[np.append(0, cut + 1)], at[np.append(cut, len(at) - 1)] + length


def _counted_spans(texts: DataFrame, length: int, large: Broadcast, holders: Broadcast) -> tuple[DataFrame, DataFrame]:
    """Spans (``key``, ``span``) of repeated strings with a name in ``large``, and the stored strings they're read from.

    ``holders`` marks the keys of texts that may have such strings.
    """

    def strings(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        batch = batch.filter(pa.array(may_contain(holders.value, batch.column("key").to_numpy())))
        keys = batch.column("key").to_numpy()
        for chunk in text_chunks(batch.column("text")):
            first, end, name, _ = named_runs(chunk, length)
            some = may_contain(large.value, name)
            first, n = first[some], (end - first)[some]
            at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
            text = np.searchsorted(chunk.offsets, at, side="right") - 1
            yield keys[chunk.first + text], at - chunk.offsets[text], words_at(chunk, _SAME, at, at + length)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *_, string in strings(batch):
                string, n = np.unique(string, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(string.view(np.int64)), pa.array(n)], ["string", "n"])

    counts = texts.select("key", "text").mapInArrow(count, "string long, n long").groupBy("string").agg(F.sum("n").alias("n"))
    repeated = materialize(counts.where("n > 1").select("string"), "repeated-strings")
    known = texts.sparkSession.sparkContext.broadcast(membership_table(repeated))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, at, string in strings(batch):
                some = may_contain(known.value, string)
                yield pa.RecordBatch.from_arrays([pa.array(c[some]) for c in (key, at, string.view(np.int64))], ["key", "at", "string"])

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = batch.column("starts")
            key = np.repeat(batch.column("key").to_numpy(), starts.value_lengths().to_numpy())
            at = starts.flatten().to_numpy()
            edge = np.flatnonzero((key[1:] != key[:-1]) | (at[1:] != at[:-1] + 1)) + 1
            first, last = np.append(0, edge), np.append(edge, len(at)) - 1
            if len(at):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (key[first], at[first], at[last] + length)], ["key", "begin", "end"])

    met = texts.select("key", "text").mapInArrow(places, "key long, at long, string long").join(repeated, "string", "left_semi")
    starts = met.groupBy("key", F.floor(F.col("at") / STRETCH)).agg(F.sort_array(F.collect_set("at")).alias("starts")).select("key", "starts")
    spans = starts.mapInArrow(join_up, "key long, begin long, end long")
    return spans.select("key", F.struct("begin", "end").alias("span")), repeated


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Covered stretches of bytes of each ``key``, a sorted list of possibly overlapping ``spans``.

    ``texts`` has ``key``, a hash of the text, and ``text``.
    """
    context = texts.sparkSession.sparkContext

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                *_, name, n = named_runs(chunk, length)
                name, where = np.unique(name, return_inverse=True)
                n = np.bincount(where, n, len(name)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(name.view(np.int64)), pa.array(n)], ["name", "n"])

    counts = texts.select("text").mapInArrow(names, "name long, n long").groupBy("name").agg(F.sum("n").alias("n"))
    shared = context.broadcast(membership_table(counts.where("n > 1").select("name")))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            for chunk in text_chunks(batch.column("text")):
                first, end, name, n = named_runs(chunk, length)
                some = may_contain(shared.value, name)
                first, end, name, n = first[some], end[some], name[some], n[some]
                text = np.searchsorted(chunk.offsets, first, side="right") - 1
                run = words_at(chunk, _SAME, first, end + length - 1)
                columns = (keys[chunk.first + text], first - chunk.offsets[text], name.view(np.int64), run.view(np.int64), end - first, n > 1)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "begin", "name", "run_hash", "starts", "again"])

    met = texts.select("key", "text").mapInArrow(places, "key long, begin long, name long, run_hash long, starts long, again boolean")
    met = materialize(met, "repeat-places")
    kinds = met.groupBy("name", "run_hash").agg(F.count("*").alias("copies"), F.first("starts").alias("starts"), F.max("again").alias("again"))
    kinds = materialize(kinds, "different-runs")
    whole = kinds.where("copies > 1").select("run_hash", F.lit(0).cast("long").alias("from"), (F.col("starts") + length - 1).alias("to"))
    # Only names with different runs, or with a run that may repeat itself, need a look at the bytes.
    sizes = kinds.groupBy("name").agg(F.count("*").alias("runs"), F.max("again").alias("again"), F.sum(F.col("starts") + length - 1).alias("n_bytes"))
    open_names = materialize(sizes.where("runs > 1 or again").select("name", "n_bytes"), "open-names")
    compared = context.broadcast(membership_table(open_names.select("name")))
    large = context.broadcast(membership_table(open_names.where(F.col("n_bytes") > NAME_BYTES).select("name")))
    holders = context.broadcast(membership_table(met.join(open_names, "name", "left_semi").select("key")))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passed = np.zeros(0, np.uint64)
        for batch in batches:
            batch = batch.filter(pa.array(may_contain(holders.value, batch.column("key").to_numpy())))
            for chunk in text_chunks(batch.column("text")):
                first, end, name, _ = named_runs(chunk, length)
                some = may_contain(compared.value, name) & ~may_contain(large.value, name)
                first, end, name = first[some], end[some], name[some]
                run = words_at(chunk, _SAME, first, end + length - 1)
                different, once = np.unique(run, return_index=True)
                new = ~np.isin(different, passed)
                once, passed = once[new], np.concatenate((passed, different[new]))
                raw = chunk.data.tobytes()
                strings = [raw[i : j + length - 1] for i, j in zip(first[once], end[once])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(name[once].view(np.int64)), pa.array(run[once].view(np.int64)), pa.array(strings, pa.binary())], ["name", "run_hash", "run"]
                )

    sent = texts.select("key", "text").mapInArrow(runs, "name long, run_hash long, run binary")
    # Once the runs lie by name, copies from different tasks are dropped without moving the bytes again.
    distinct = sent.repartition("name").groupBy("name", "run_hash").agg(F.first("run").alias("run"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(rows: list[tuple]) -> pa.RecordBatch:
            _, hashes, strings = zip(*rows)
            found = [(h, *_spans(s, length)) for h, s in zip(hashes, repeated_starts(list(strings), length)) if s.any()]
            columns = [np.repeat([h for h, _, _ in found], [len(b) for _, b, _ in found]).astype(np.int64)]
            columns += [np.concatenate([np.zeros(0, np.int64), *(f[i] for f in found)]) for i in (1, 2)]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["run_hash", "from", "to"])

        held: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("name", "run_hash", "run"))):
                if size > BATCH_BYTES and held[-1][0] != row[0]:
                    yield flush(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
        if held:
            yield flush(held)

    spans = distinct.sortWithinPartitions("name").mapInArrow(compare, "run_hash long, from long, to long")

    def different(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.Table.from_batches([batch]).group_by(batch.schema.names).aggregate([]).to_batches()

    # Copies of a text have the same places; most are dropped before the join, the rest when spans are gathered.
    once = met.select("key", "begin", "run_hash").mapInArrow(different, "key long, begin long, run_hash long")
    found = once.join(whole.unionByName(spans), "run_hash")
    found = found.select("key", F.struct((F.col("begin") + F.col("from")).alias("begin"), (F.col("begin") + F.col("to")).alias("end")).alias("span"))
    stored = [met, kinds, open_names]
    if large.value.any():
        counted = _counted_spans(texts, length, large, holders)
        found = found.unionByName(counted[0])
        stored.append(counted[1])
    found = materialize(found.groupBy("key").agg(F.sort_array(F.collect_set("span")).alias("spans")), "repeats")
    discard(*stored)
    return found


def remove_repeats(df: DataFrame, text: str = "text", length: int = 400) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts elsewhere in the collection.

    Adds ``kept`` (the remaining bytes, which may cut a character), ``removed`` (maximal runs as
    ``begin`` and ``end``) and ``n_bytes``.  Texts are taken as UTF-8, null as empty; strings don't run across texts; overlapping
    ones count; all are judged on the input, so that no copy is spared.  Repeated rows are copies of
    each other.  Columns so named are replaced.
    """
    if length < LEAST_LENGTH:
        raise ValueError(f"length must be at least {LEAST_LENGTH}")
    columns = [c for c in df.columns if c.lower() not in ("kept", "removed", "n_bytes")]
    rows = df.select(F.struct(*(df[f"`{c}`"] for c in columns)).alias("row"), F.xxhash64(text).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    spans = repeated_spans(rows.select("key", "text"), length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, sizes = [], [], []
            for content, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                raw, merged = content.encode(), []
                for span in spans or []:
                    if merged and span["begin"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                    else:
                        merged.append(dict(span))
                edges = [0, *(x for span in merged for x in (span["begin"], span["end"])), len(raw)]
                kept.append(b"".join(raw[i:j] for i, j in zip(edges[::2], edges[1::2])))
                removed.append(merged)
                sizes.append(len(raw))
            kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(kept, pa.binary()), pa.array(removed, kind), pa.array(sizes, pa.int64())], ["row", "kept", "removed", "n_bytes"])

    joined = rows.join(spans, "key", "left").select("row", "text", "spans")
    schema = joined.select("row").schema.add("kept", "binary").add("removed", spans.schema["spans"].dataType).add("n_bytes", "long")
    return joined.mapInArrow(cut, schema).select("row.*", "kept", "removed", "n_bytes")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and a checksum of the rest."""
    documents = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["begin"])
    return remove_repeats(documents).select(
        "doc_id", "n_bytes", size.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
