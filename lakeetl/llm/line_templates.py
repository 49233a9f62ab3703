"""Drop lines that follow a template found in many documents.

Menus, licence notes and notices repeat from page to page with a name or a
number changed.  Lines are parsed like log messages: a tree of fixed depth sorts them by
their number of words and their first words (any word with a digit counts as the
same), and within a leaf each line joins the template it agrees with most, or
starts a new one.  Words on which the lines of a template differ become variable fields.
Lines of templates that occur in enough different texts are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeetl.llm.tokens import Texts, byte_table, mix, text_chunks, words, words_at
from lakeetl.session import table_path

LEADING = 3
_SAME = np.arange(256, dtype=np.uint8)
_DIGITS = byte_table("0123456789")
_FIELD = np.int32(1)


def line_edges(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, number within it, start and end of every line; an empty text has one empty line."""
    breaks = np.flatnonzero(texts.data == 10)
    owner = np.searchsorted(texts.offsets, breaks, side="right") - 1
    start = np.concatenate((texts.offsets[:-1], breaks + 1))
    end = np.concatenate((breaks, texts.offsets[1:]))
    text = np.concatenate((np.arange(len(texts)), owner))
    # Each text opens a line at its start and after every break; ends pair up in the same order.
    order = np.lexsort((start, text))
    ends = np.sort(end[np.lexsort((end, np.concatenate((owner, np.arange(len(texts))))))])
    text, start = text[order], start[order]
    first = np.searchsorted(text, np.arange(len(texts)))
    return text, np.arange(len(text)) - first[text], start, ends


def merge_lines(tokens: np.ndarray, likeness: float) -> tuple[np.ndarray, np.ndarray]:
    """Sort lines of equal length, one per row, into templates.

    Returns each line's template, and the templates with ``_FIELD`` in variable places.
    """
    templates = np.empty((0, tokens.shape[1]), np.int32)
    joined = np.zeros(len(tokens), np.int64)
    for i, line in enumerate(tokens):
        alike = (templates == line).mean(1) if len(templates) else np.zeros(0)
        best = int(alike.argmax()) if len(alike) else -1
        if best >= 0 and alike[best] >= likeness:
            templates[best, templates[best] != line] = _FIELD
        else:
            best = len(templates)
            templates = np.vstack((templates, line))
        joined[i] = best
    return joined, templates


def recurring_lines(texts: DataFrame, least_texts: int, likeness: float) -> DataFrame:
    """Hashes (``line``) of the lines whose template occurs in at least ``least_texts`` different texts.

    ``texts`` has ``text`` and its hash, ``key``.  Up to ``least_texts`` keys go along with
    each line, which is enough to tell whether there are as many.
    """
    names = ["leaf", "line", "tokens", "keys"]

    def distinct_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_keys = batch.column("key").to_numpy()
            for chunk in text_chunks(batch.column("text")):
                text, _, start, end = line_edges(chunk)
                found = words(chunk)
                digits = np.concatenate(([0], np.cumsum(_DIGITS[chunk.data])))
                token = np.where(digits[found.end] > digits[found.start], np.uint64(7), found.hash)
                low, high = np.searchsorted(found.start, start), np.searchsorted(found.start, end)
                some = np.flatnonzero(high > low)
                line = words_at(chunk, _SAME, start[some], end[some])
                _, first, where = np.unique(line, return_index=True, return_inverse=True)
                keys, copy = np.unique(batch_keys[chunk.first : chunk.first + len(chunk)], return_inverse=True)
                pairs = np.unique(where * len(keys) + copy[text[some]])
                cuts = np.searchsorted(pairs // len(keys), np.arange(len(first) + 1))
                some, line = some[first], line[first]
                leaf = (high - low)[some].astype(np.uint64)
                for k in range(LEADING):
                    at = np.minimum(low[some] + k, len(token) - 1)
                    leaf = mix(leaf * np.uint64(31) + np.where(low[some] + k < high[some], token[at], np.uint64(0)))
                packed = np.maximum(token & np.uint64(0x7FFFFFFF), np.uint64(2)).astype(np.int32)
                seen = [keys[pairs[i : min(j, i + least_texts)] % len(keys)].tobytes() for i, j in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_arrays([
                    pa.array(leaf.view(np.int64)), pa.array(line.view(np.int64)),
                    pa.array([packed[low[i] : high[i]].tobytes() for i in some], pa.binary()), pa.array(seen, pa.binary()),
                ], names)

    def recurring(lines: dict[int, tuple[bytes, set[int]]]) -> list[int]:
        if len(set().union(*(keys for _, keys in lines.values()))) < least_texts:
            return []
        joined, templates = merge_lines(np.stack([np.frombuffer(t, np.int32) for t, _ in lines.values()]), likeness)
        seen: list[set[int]] = [set() for _ in templates]
        for template, (_, keys) in zip(joined, lines.values()):
            if len(seen[template]) < least_texts:
                seen[template] |= keys
        return [line for line, template in zip(lines, joined) if len(seen[template]) >= least_texts]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: dict[int, tuple[bytes, set[int]]] = {}
        current = None
        for batch in batches:
            found: list[int] = []
            for leaf, line, tokens, keys in zip(*(batch.column(c).to_pylist() for c in names)):
                if leaf != current:
                    found += recurring(lines)
                    lines, current = {}, leaf
                _, seen = lines.setdefault(line, (tokens, set()))
                if len(seen) < least_texts:
                    seen.update(np.frombuffer(keys, np.int64).tolist())
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], ["line"])
        yield pa.RecordBatch.from_arrays([pa.array(recurring(lines), pa.int64())], ["line"])

    found = texts.mapInArrow(distinct_lines, "leaf long, line long, tokens binary, keys binary")
    return found.repartition("leaf").sortWithinPartitions("leaf", "line").mapInArrow(parse, "line long")


def _line_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        key = batch.column("key").to_numpy()
        for chunk in text_chunks(batch.column("text")):
            text, number, start, end = line_edges(chunk)
            line = words_at(chunk, _SAME, start, end)
            columns = [key[chunk.first + text], number.astype(np.int32), line.view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "number", "line"])


def drop_recurring_lines(df: DataFrame, text: str = "text", least_texts: int = 5, likeness: float = 0.7) -> DataFrame:
    """Remove from ``text`` the lines whose template occurs in ``least_texts`` different texts.

    ``likeness``: part of its words that a line must share with a template to join it.
    Exact copies of a text count once, so that copies alone don't empty each other.
    Adds ``n_lines`` and ``n_dropped``.  Lines without a word are kept.  A null text stays
    null and has no lines.  Columns already named ``n_lines`` or ``n_dropped`` are replaced.
    """
    kept = [c for c in df.columns if c.lower() not in ("n_lines", "n_dropped")]
    rows = df.select(F.struct(*(df[f"`{c}`"] for c in kept)).alias("row"), F.col(text).alias("text"), F.xxhash64(text).alias("key"))
    texts = rows.where("text is not null").select("text", "key")
    recurring = recurring_lines(texts, least_texts, likeness)
    dropped = (
        texts.mapInArrow(_line_hashes, "key long, number int, line long")
        .join(recurring, "line", "left_semi").groupBy("key").agg(F.collect_set("number").alias("dropped"))
    )
    lines = F.split("text", "\n", -1)
    left = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("dropped", i)), "\n")
    changed = {c: F.col(f"row.`{c}`") for c in kept} | {text: F.when(F.col("dropped").isNull(), F.col("text")).otherwise(left)}
    return rows.join(dropped, "key", "left").select(
        *(value.alias(name) for name, value in changed.items()),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped"),
    )


def documents_without_recurring_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's lines, how many were dropped, and length and checksum of what is left."""
    documents = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return drop_recurring_lines(documents).select(
        "doc_id", "n_lines", "n_dropped",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("kept_bytes"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
    )
