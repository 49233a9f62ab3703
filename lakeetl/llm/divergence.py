"""Compare how the sources of each language use words, exactly and in integers.

1. Equal texts of a language are collapsed into one, which carries how often each source has
   it.  Only that one is split into terms; its counts are weighted with the sources' copies.
2. Each language keeps the terms that enough of its documents hold.  A term's frequency in a
   source is smoothed, so a term that the source lacks has a frequency too, the same for all such terms.
3. The distance of two sources is a sum over all kept terms, but only terms that one of them
   has are looked at.  The sum starts as if both had none, each source's own terms correct it by
   how often they occur (terms with equal counts at once), and terms that both have correct it again.

A term is a run of ASCII letters and characters beyond ASCII; A-Z is lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeetl.llm.tokens import LOWER, Texts, text_chunks, words
from lakeetl.session import materialize, table_path

MIN_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
CHUNK_BYTES = 1 << 20

_GAPS = np.zeros(256, bool)
_GAPS[[*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True

_COUNTS = "lang string, source string, term string, documents long, count long"


def _runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts by ``keys``, and where each run of equal ones begins in it."""
    order = np.lexsort(keys)
    fresh = np.ones(len(order), bool)
    fresh[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    return order, np.flatnonzero(fresh)


def _chunk_counts(texts: Texts, group: np.ndarray, copies: np.ndarray, bounds: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Terms, and rows (group, term, documents, count) of some texts.

    ``bounds[i]:bounds[i + 1]`` are the entries of text ``i`` in ``group`` and ``copies``.
    """
    found = words(texts, LOWER, _GAPS)
    _, first, term = np.unique(found.hash, return_index=True, return_inverse=True)
    folded = LOWER[texts.data].tobytes()
    terms = [folded[a:b].decode() for a, b in zip(found.start[first].tolist(), found.end[first].tolist())]
    order, starts = _runs(term, found.text)
    text, term = found.text[order][starts], term[order][starts]
    count = np.diff(np.append(starts, len(order)))
    # Each term of a text counts for every source of the text.
    sources = np.diff(bounds)[text]
    entry = np.repeat(bounds[text] - np.cumsum(sources) + sources, sources) + np.arange(sources.sum())
    term, count, group, copies = np.repeat(term, sources), np.repeat(count, sources), group[entry], copies[entry]
    order, starts = _runs(term, group)
    if not len(order):
        return terms, np.zeros((0, 4), np.int64)
    sums = [np.add.reduceat(x[order], starts) for x in (copies, copies * count)]
    return terms, np.column_stack((group[order][starts], term[order][starts], *sums))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts by language, source and term within parts of each batch of different texts."""
    for batch in batches:
        owners = batch.column("owners")
        entries = owners.flatten()
        size = owners.value_lengths().to_numpy()
        ends = np.concatenate(([0], np.cumsum(size)))
        lang = batch.column("lang").take(pa.array(np.repeat(np.arange(len(size)), size)))
        pairs = pa.StructArray.from_arrays([lang, entries.field("source")], ["lang", "source"])
        names = {}
        group = np.array([names.setdefault((p["lang"], p["source"]), len(names)) for p in pairs.to_pylist()], np.int64)
        copies = entries.field("copies").to_numpy()
        known = pa.array([n[0] for n in names], pa.string()), pa.array([n[1] for n in names], pa.string())
        for part in text_chunks(batch.column("text"), CHUNK_BYTES):
            terms, rows = _chunk_counts(part, group, copies, ends[part.first : part.first + len(part) + 1])
            at = pa.array(rows[:, 0])
            yield pa.RecordBatch.from_arrays(
                [known[0].take(at), known[1].take(at), pa.array(terms, pa.string()).take(pa.array(rows[:, 1])), pa.array(rows[:, 2].copy()), pa.array(rows[:, 3].copy())],
                ["lang", "source", "term", "documents", "count"],
            )


def different_texts(texts: DataFrame) -> DataFrame:
    """Every different ``text`` of each ``lang`` once, with its ``owners``: sources and their numbers of copies.

    Only texts whose hash occurs again are shuffled and compared.
    """
    keyed = texts.withColumn("key", F.xxhash64("lang", "text"))
    repeated = materialize(keyed.groupBy("key").count().where("count > 1").select("key"), "repeated-keys")
    alone = keyed.join(repeated, "key", "left_anti").select("lang", "text", F.array(F.struct("source", F.lit(1).cast("long").alias("copies"))).alias("owners"))
    # Copies of one source are counted before the shuffle, so a text that fills a third of all rows meets as a few rows.
    copies = keyed.join(repeated, "key", "left_semi").groupBy("lang", "text", "source").agg(F.count("*").alias("copies"))
    return alone.unionByName(copies.groupBy("lang", "text").agg(F.collect_list(F.struct("source", "copies")).alias("owners")))


def term_counts(texts: DataFrame) -> DataFrame:
    """Documents and occurrences of every term by ``lang`` and ``source``, from ``lang``, ``source`` and ``text``."""
    counts = different_texts(texts).mapInArrow(_count_terms, _COUNTS)
    return counts.groupBy("lang", "source", "term").agg(F.sum("documents").alias("documents"), F.sum("count").alias("count"))


def _frequency(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of ``total`` occurrences of ``terms`` terms, in billionths."""
    count, total, terms = (x.cast("decimal(18,0)") for x in (count, total, terms))
    scaled = ((count + 2) * F.lit(SCALE).cast("decimal(10,0)")).cast("decimal(38,0)")
    return F.call_function("div", scaled, (total + terms * 2).cast("decimal(38,0)")) + 1


def _distance(p: str, q: str) -> Column:
    """What one term adds to the distance of two sources where its frequencies are ``p`` and ``q``."""
    return F.expr(f"(({p}) - ({q})) * (({p}) - ({q})) div (({p}) + ({q}))")


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def compare_sources(df: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Distances of all sources of a language (part ``pair``) and each source's most typical terms (part ``term``).

    ``df`` has ``lang``, ``source`` and ``text``, nulls of which count as empty; other columns play no
    part and repeated rows all count.  Returns ``lang``, ``source``, ``part``, ``item`` (the other source or the term), ``value``
    and ``rank``, the largest value first, ties in the order of the items' bytes.  A source
    without any term takes part; in a language without kept terms all distances are 0.
    Terms are typical of a source where they are more frequent than in the language; only the
    ``top_terms`` of them are listed.
    """
    texts = df.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    # A term has one entry for each source at most.
    kept = term_counts(texts).groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.sum("count").alias("lang_count"), F.collect_list(F.struct("source", "count")).alias("sources")
    )
    kept = materialize(kept.where(F.col("documents") >= min_documents).drop("documents"), "kept-terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_count").alias("lang_total"))
    kept = kept.select("lang", "term", "lang_count", F.inline("sources"))
    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("terms", F.lit(0)).alias("terms"), "lang_total")
    none = F.when(F.col("terms") > 0, _frequency(F.lit(0), F.col("total"), F.col("terms")))
    groups = materialize(groups.withColumn("none", none), "sources")

    p, q = _frequency(F.col("count"), F.col("total"), F.col("terms")), _frequency(F.col("lang_count"), F.col("lang_total"), F.col("terms"))
    terms = kept.join(groups, ["lang", "source"]).select("lang", "source", "term", p.alias("p"), q.alias("q"), "none")
    terms = materialize(terms, "frequencies")
    typical = terms.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance("p", "q").alias("value"))

    def side(frame: DataFrame, name: str) -> DataFrame:
        return frame.select("lang", *(F.col(c).alias(f"{name}_{c}") for c in frame.columns if c != "lang"))

    a, b = side(groups.select("lang", "source", "none", "terms"), "a"), side(groups.select("lang", "source", "none"), "b")
    neither = a.join(b, "lang").where("a_source <> b_source").select(
        "lang", "a_source", "b_source", F.coalesce(F.col("a_terms") * _distance("a_none", "b_none"), F.lit(0)).alias("value")
    )
    # Terms of one source against the frequency of terms that the other lacks: equal frequencies at once.
    frequencies = side(terms.groupBy("lang", "source", "none", "p").agg(F.count("*").alias("n")), "a")
    single = frequencies.join(b, "lang").where("a_source <> b_source").withColumn("value", F.col("a_n") * (_distance("a_p", "b_none") - _distance("a_none", "b_none")))
    single = single.groupBy("lang", "a_source", "b_source").agg(F.sum("value").alias("value"))
    # Terms that both have; each pair of sources once, as distances are the same both ways.
    met = side(terms.drop("q"), "a").withColumnRenamed("a_term", "term").join(side(terms.drop("q"), "b").withColumnRenamed("b_term", "term"), ["lang", "term"])
    change = _distance("a_p", "b_p") - _distance("a_p", "b_none") - _distance("a_none", "b_p") + _distance("a_none", "b_none")
    both = met.where("a_source < b_source").groupBy("lang", "a_source", "b_source").agg(F.sum(change).alias("value"))
    turned = {"a_source": F.col("b_source"), "b_source": F.col("a_source")}
    parts = [neither, single, single.withColumns(turned), both, both.withColumns(turned)]
    pairs = parts[0]
    for part in parts[1:]:
        pairs = pairs.unionByName(part)
    pairs = pairs.groupBy("lang", F.col("a_source").alias("source"), F.col("b_source").alias("item")).agg(F.sum("value").alias("value"))
    found = _ranked(pairs.withColumn("part", F.lit("pair"))).unionByName(_ranked(typical).where(F.col("rank") <= top_terms))
    return found.select("lang", "source", "part", "item", "value", "rank")


def document_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Distances and typical terms of the documents' sources in every language."""
    return compare_sources(spark.read.parquet(table_path(root, "documents")))
