"""Group texts whose sets of word shingles are nearly equal.

Two texts link when their sets' intersection is at least 80 % of their union.  Sets that
alike must share one of a few shingles: the fifth of each set that comes first in a common
order.  So only texts with such a shingle in common are compared, in three steps:

1. The shingles of every text are hashed into groups.  The counts per group are a point,
   and the sum of two points' smaller coordinates bounds their intersection from above.
2. Among texts with a shingle in common, neighbours in size are tried first, which joins
   most of any large family of copies.  For the rest an R-tree over the points finds
   every pair of different families that the bound doesn't rule out.
3. A finer table of each set, with about one shingle in each group, bounds the surviving pairs
   again.  The full sets of the few that pass are intersected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeetl.llm.lookup import TABLE_BITS, components, may_contain, membership_table
from lakeetl.llm.tokens import Texts, mix, ngrams, text_chunks, words
from lakeetl.session import discard, materialize, table_path

SHINGLE = 5
#: Groups of a point, and of those in the R-tree, which adds neighbouring groups up.
GROUPS, TREE_GROUPS = 256, 64
FAN_OUT = 16
NEIGHBOUR_ROUNDS, NEIGHBOURS = 2, 8
#: Texts that a shingle may lead in before it counts as common.
COMMON = 100
#: Stored for a group with as many shingles or more; read as a count without an upper bound.
FULL = 255


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles in ascending order, and where each text's begin.

    A text with fewer words than a shingle has has its whole sequence as the only one.
    """
    found = words(texts)
    gram, at = ngrams(found, SHINGLE)
    text, size = found.text[at], np.diff(found.bounds)
    for n in range(1, SHINGLE):
        short, at = ngrams(found, n)
        only = size[found.text[at]] == n
        gram, text = np.concatenate((gram, short[only])), np.concatenate((text, found.text[at[only]]))
    order = np.lexsort((gram, text))
    gram, text = gram[order], text[order]
    fresh = np.ones(len(gram), bool)
    fresh[1:] = (gram[1:] != gram[:-1]) | (text[1:] != text[:-1])
    gram, text = gram[fresh], text[fresh]
    return gram, np.searchsorted(text, np.arange(len(texts) + 1))


def _node(gram: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of each set as a whole."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(gram), dtype=np.uint64)))
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _sketches(gram: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Shingles of each set per group, in a power of two of groups, at least as many as the set has shingles.

    One byte holds each count: shingles are told apart by 64-bit hashes, so no group comes near 255.
    """
    size = np.diff(bounds)
    groups = 1 << np.ceil(np.log2(np.maximum(size, 1))).astype(np.int64)
    starts = np.concatenate(([0], np.cumsum(groups)))
    group = (gram >> np.uint64(8)).astype(np.int64) & np.repeat(groups - 1, size)
    counts = np.bincount(np.repeat(starts[:-1], size) + group, minlength=starts[-1]).astype(np.uint8)
    return pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(counts)])


def _close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs that the finer tables of both sets allow to link; the larger table is folded to the smaller one's groups."""
    for batch in batches:
        keep = np.zeros(batch.num_rows, bool)
        for i, pair in enumerate(zip(batch.column("a_sketch"), batch.column("b_sketch"))):
            few, many = sorted((np.frombuffer(x.as_buffer(), np.uint8) for x in pair), key=len)
            many = many.reshape(-1, len(few)).sum(0)
            keep[i] = 9 * int(np.minimum(few, many).sum()) >= 4 * int(few.sum() + many.sum())
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _listed(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(values))


def _leading(gram: np.ndarray, bounds: np.ndarray, late: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of each set that come first, one more than links may miss, and how many they are.

    The order is that of the hashes, except that those marked in the table ``late`` come last.
    """
    size = np.diff(bounds)
    text = np.repeat(np.arange(len(size)), size)
    ordered = gram[np.lexsort((gram, may_contain(late, gram), text))]
    first = np.where(size > 0, size - (4 * size + 4) // 5 + 1, 0)
    return ordered[np.arange(len(gram)) - bounds[text] < first[text]].view(np.int64), first


def common_shingles(texts: DataFrame) -> np.ndarray:
    """A table that marks shingles which lead in more than ``COMMON`` texts.

    Passages shared by many otherwise different texts would make all of them meet.
    """
    nothing = np.zeros(1 << TABLE_BITS - 3, np.uint8)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_leading(*shingle_sets(chunk), nothing)[0] for chunk in text_chunks(batch.column("text"))]
            gram, n = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(n.astype(np.int64))], ["gram", "n"])

    counts = texts.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return membership_table(counts.where(F.col("n") > COMMON).select("gram"))


def _points(column: pa.Array) -> np.ndarray:
    """Stored group counts, one row per set."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, GROUPS)


def _unbounded(counts: np.ndarray) -> np.ndarray:
    return np.where(counts == FULL, 1 << 24, counts.astype(np.int32))


def _shared_at_most(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each pair of points, the most shingles that both sets can have."""
    parts = [_unbounded(np.minimum(a[i : i + 16384], b[i : i + 16384])).sum(1) for i in range(0, len(a), 16384)]
    return np.concatenate([np.zeros(0, np.int64), *parts])


def surviving_pairs(counts: np.ndarray, size: np.ndarray, family: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of different families whose bound allows a link, found in an R-tree over ``counts``.

    Points are packed by size; a box keeps the largest coordinates and smallest size below it.
    """
    order = np.lexsort((counts[:, 0], size))
    counts, size, family = counts[order], size[order], family[order]
    coarse = [_unbounded(counts[i : i + 16384]).reshape(-1, TREE_GROUPS, GROUPS // TREE_GROUPS).sum(2, dtype=np.int32) for i in range(0, len(size), 16384)]
    levels = [(np.concatenate(coarse), size)]
    while len(levels[-1][1]) > FAN_OUT:
        starts = np.arange(0, len(levels[-1][1]), FAN_OUT)
        levels.append((np.maximum.reduceat(levels[-1][0], starts), np.minimum.reduceat(levels[-1][1], starts)))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for low in range(0, len(size), 1024):
        queries = np.arange(low, min(low + 1024, len(size)))
        box = np.repeat(np.arange(len(levels[-1][1]))[None, :], len(queries), 0).ravel()
        query = np.repeat(queries, len(levels[-1][1]))
        for depth in range(len(levels) - 1, -1, -1):
            largest, smallest = levels[depth]
            if depth < len(levels) - 1:
                box = (box[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                query = np.repeat(query, FAN_OUT)
                query, box = query[box < len(smallest)], box[box < len(smallest)]
            keep = np.flatnonzero(5 * size[query] >= 4 * smallest[box])
            if depth == 0:
                keep = keep[(box[keep] < query[keep]) & (family[box[keep]] != family[query[keep]])]
            query, box = query[keep], box[keep]
            possible = np.concatenate([
                9 * np.minimum(levels[0][0][query[i : i + 65536]], largest[box[i : i + 65536]]).sum(1) >= 4 * (size[query[i : i + 65536]] + smallest[box[i : i + 65536]])
                for i in range(0, len(query), 65536)
            ] or [np.zeros(0, bool)])
            query, box = query[possible], box[possible]
        possible = np.concatenate([np.zeros(0, bool), *(
            9 * _shared_at_most(counts[query[i : i + 16384]], counts[box[i : i + 16384]]) >= 4 * (size[query[i : i + 16384]] + size[box[i : i + 16384]])
            for i in range(0, len(query), 16384)
        )])
        query, box = query[possible], box[possible]
        found.append((order[query], order[box]))
    return np.concatenate([q for q, _ in found]), np.concatenate([b for _, b in found])


def _pairs_within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Surviving pairs among the rows of each shingle; rows arrive sorted by it."""

    def flush(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
        gram, node, size, family = (rows.column(c).to_numpy() for c in ("gram", "node", "size", "family"))
        counts = _points(rows.column("counts"))
        cuts = [0, *(np.flatnonzero(gram[1:] != gram[:-1]) + 1), len(gram)]
        pairs = []
        for low, high in zip(cuts, cuts[1:]):
            if (family[low:high] != family[low]).any():
                a, b = surviving_pairs(counts[low:high], size[low:high], family[low:high])
                pairs.append(np.column_stack((node[low + a], node[low + b])))
        if pairs:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.concatenate(pairs).T.copy()], ["a", "b"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        gram = batch.column("gram").to_numpy()
        last = int(np.searchsorted(gram, gram[-1])) if gram[0] != gram[-1] else 0
        if last or (held and held[-1].column("gram")[0].as_py() != gram[0]):
            if held and held[-1].column("gram")[0].as_py() != gram[0]:
                yield from flush(held)
                held = []
            if last:
                yield from flush([*held, batch.slice(0, last)])
                held = []
        held.append(batch.slice(last))
    if held:
        yield from flush(held)


def _within_bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs that the group counts of both sets allow to link."""
    for batch in batches:
        size = batch.column("a_size").to_numpy() + batch.column("b_size").to_numpy()
        shared = _shared_at_most(_points(batch.column("a_counts")), _points(batch.column("b_counts")))
        yield batch.select(["a", "b"]).filter(pa.array(9 * shared >= 4 * size))


def _linked(texts: DataFrame, sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose sets' intersection is large enough; only the texts of close ones are read into sets again."""
    near = materialize(pairs, "near-pairs")
    needed = sets.select("node", "sketch").join(near.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node", "left_semi").dropDuplicates(["node"])
    a, b = (needed.select(F.col("node").alias(n), F.col("sketch").alias(f"{n}_sketch")) for n in ("a", "b"))
    pairs = materialize(near.join(a, "a").join(b, "b").mapInArrow(_close, "a long, b long"), "compared-pairs")
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    # One text of each set is enough, and texts are told apart by their keys before their words are looked at.
    keys = sets.select("node", "key").join(nodes, "node", "left_semi").groupBy("node").agg(F.min("key").alias("key"))
    needed = texts.sparkSession.sparkContext.broadcast(membership_table(keys.select("key")))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_contain(needed.value, batch.column("key").to_numpy())))
            for chunk in text_chunks(batch.column("text")):
                gram, bounds = shingle_sets(chunk)
                yield pa.RecordBatch.from_arrays([pa.array(_node(gram, bounds)), _listed(gram.view(np.int64), np.diff(bounds))], ["node", "grams"])

    sets = texts.select("key", "text").mapInArrow(full_sets, "node long, grams array<long>")
    sets = materialize(sets.join(nodes, "node", "left_semi").dropDuplicates(["node"]), "compared-sets")
    a, b = (sets.select(F.col("node").alias(n), F.col("grams").alias(f"{n}_grams")) for n in ("a", "b"))
    shared = F.size(F.array_intersect("a_grams", "b_grams"))
    linked = pairs.join(a, "a").join(b, "b").where(9 * shared >= 4 * (F.size("a_grams") + F.size("b_grams"))).select("a", "b")
    linked = materialize(linked, "links")
    discard(near, pairs, sets)
    return linked


def _mixed(postings: DataFrame, links: DataFrame | None) -> DataFrame:
    """The postings with each set's ``family`` so far, without shingles that only one family has."""
    if links is None:
        return postings.withColumn("family", F.col("node"))
    by_gram = Window.partitionBy("gram")
    known = postings.join(components(links), "node", "left").withColumn("family", F.coalesce("root", "node")).drop("root")
    return known.withColumn("mixed", F.min("family").over(by_gram) != F.max("family").over(by_gram)).where("mixed").drop("mixed")


def _neighbours(postings: DataFrame, points: DataFrame, turn: int) -> DataFrame:
    """For each set up to ``NEIGHBOURS`` of other families, those with most leading shingles in common."""
    by_gram, other = Window.partitionBy("gram"), F.struct("node", "family")
    # The next smaller set is often alike; a shuffle for each shingle adds members from all over a large family.
    shuffled = by_gram.orderBy(F.xxhash64("node", "gram", F.lit(turn)), "node")
    near = F.array(F.lag(other, 1).over(by_gram.orderBy("size", "node")), F.lag(other, 1).over(shuffled), F.lag(other, 2).over(shuffled))
    pairs = (
        postings.select("node", "family", near.alias("near")).select(F.explode("near").alias("other"), F.col("node").alias("b"), "family")
        .where("other.family <> family").groupBy(F.col("other.node").alias("a"), "b").count()
    )
    most = Window.partitionBy("b").orderBy(F.desc("count"), F.xxhash64("a", "b"))
    pairs = pairs.withColumn("order", F.row_number().over(most)).where(F.col("order") <= NEIGHBOURS).select("a", "b")
    for side in ("a", "b"):
        pairs = pairs.join(points.select(*(F.col(c).alias(n) for c, n in zip(points.columns, (side, f"{side}_size", f"{side}_counts")))), side)
    return pairs.mapInArrow(_within_bound, "a long, b long")


def similar_texts(texts: DataFrame) -> DataFrame:
    """Add to ``id`` and ``key`` of every text ``n_shingles`` and ``component``.

    ``texts`` has ``id``, ``key`` (a hash of the text) and ``text``.  Texts linked directly or through
    others have the same component.  Texts without a word, null included, link with nothing:
    their component is null.  Repeated rows each get a row.  Sets are told apart by 64-bit hashes.
    """
    kind = texts.schema["id"].dataType.simpleString()
    late = texts.sparkSession.sparkContext.broadcast(common_shingles(texts))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                gram, bounds = shingle_sets(chunk)
                size = np.diff(bounds)
                group = np.repeat(np.arange(len(chunk)), size) * GROUPS + (gram % np.uint64(GROUPS)).astype(np.int64)
                counts = np.minimum(np.bincount(group, minlength=len(chunk) * GROUPS), FULL).astype(np.uint8).reshape(-1, GROUPS)
                rows = [batch.column(c).slice(chunk.first, len(chunk)) for c in ("id", "key")]
                packed = pa.array([c.tobytes() for c in counts], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*rows, pa.array(_node(gram, bounds)), pa.array(size), packed, _sketches(gram, bounds), _listed(*_leading(gram, bounds, late.value))],
                    ["id", "key", "node", "size", "counts", "sketch", "leading"],
                )

    described = materialize(texts.select("id", "key", "text").mapInArrow(
        describe, f"id {kind}, key long, node long, size long, counts binary, sketch binary, leading array<long>"
    ), "shingle-sets")
    sets = described.where("size > 0").dropDuplicates(["node"])
    by_gram = Window.partitionBy("gram")
    postings = sets.select(F.explode("leading").alias("gram"), "node", "size").withColumn("n", F.count("*").over(by_gram))
    postings = materialize(postings.where("n > 1").drop("n"), "shared-shingles")
    points = sets.select("node", "size", "counts")

    # Sets meet a few neighbours first, then all of other families that their bound allows.
    links = None
    for turn in range(NEIGHBOUR_ROUNDS):
        pairs = _neighbours(_mixed(postings, links), points, turn)
        fresh = _linked(texts, described.where("size > 0"), pairs)
        links = fresh if links is None else links.unionByName(fresh)
    rest = (
        _mixed(postings, links).join(points.drop("size"), "node")
        .repartition("gram").sortWithinPartitions("gram").select("gram", "node", "size", "family", "counts")
        .mapInArrow(_pairs_within, "a long, b long")
    )
    links = links.unionByName(_linked(texts, described.where("size > 0"), rest.distinct()))
    joined = components(links)
    discard(postings)
    return described.join(joined, "node", "left").select(
        "id", "key", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.coalesce("root", "node")).alias("component")
    )


def document_families(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of shingles and the smallest id it is linked with."""
    documents = spark.read.parquet(table_path(root, "documents")).select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"), "text")
    found = similar_texts(documents)
    smallest = found.groupBy("component").agg(F.min("id").alias("smallest"))
    return found.join(smallest, "component", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.when(F.col("component").isNull(), F.col("id")).otherwise(F.col("smallest")).alias("component_id")
    )


def keep_one_of_each(df: DataFrame, row_id: str, text: str = "text") -> DataFrame:
    """One row of each component of similar texts: that with the smallest id, nulls first.

    Rows whose text has no words all stay.
    """
    rows = df.select(F.struct(*(df[f"`{c}`"] for c in df.columns)).alias("row"), F.col(row_id).alias("id"), F.xxhash64(text).alias("key"), F.col(text).alias("text"))
    found = similar_texts(rows)
    chosen = found.where("component is not null").groupBy("component").agg(F.min(F.struct("id", "key")).alias("chosen")).select("chosen.*")
    alone = found.where("component is null").select("id", "key").distinct()
    same = (F.col("rows.key") == F.col("kept.key")) & F.col("rows.id").eqNullSafe(F.col("kept.id"))
    kept = chosen.withColumn("once", F.lit(True)).unionByName(alone.withColumn("once", F.lit(False)))
    matched = rows.drop("text").alias("rows").join(kept.alias("kept"), same).select("row", "rows.id", "rows.key", "once")
    number = F.row_number().over(Window.partitionBy("key", "id").orderBy("key"))
    return matched.withColumn("number", number).where(~F.col("once") | (F.col("number") == 1)).select("row.*")
