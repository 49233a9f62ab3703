"""Rearrange texts so that a model learns to fill in a missing middle part.

A text is cut at two tokens into prefix, middle and suffix, and written with the middle last,
after markers.  A token is a run of the letters A-Z and a-z or any other single character.

Finding the cuts needs token counts, and much text occurs again and again.  A rolling hash cuts
texts into chunks wherever its last bits are zero, so a passage gets the same chunks in every
text.  Each task remembers the summary of every chunk that it has met, by content: its tokens,
its characters, and whether a letter stands at either end.  The chunks' counts are then added up;
a word that runs on over a chunk's end counts once.  Only the two chunks that hold a cut are looked at again.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeetl.llm.tokens import byte_table, text_chunks
from lakeetl.session import table_path

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 texts, those left as they are, and of 100 others, those with the suffix first.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
#: Bytes that the rolling hash sees, a power of two, and the mean length of a chunk.
WINDOW, CHUNK = 32, 512
SLICE_BYTES = 1 << 20
#: Bytes of chunks that a task remembers before it starts afresh.
MEMORY_BYTES = 32 << 20

_LETTER = byte_table(bytes([*range(65, 91), *range(97, 123)]))
_CONTINUES = (np.arange(256) & 0xC0) == 0x80
_BYTE_VALUES = np.random.default_rng(11).integers(0, 2**63, 256, dtype=np.uint64)
_MULTIPLIER = 0x9E3779B97F4A7C15


class Summary(NamedTuple):
    """What a chunk adds to the text around it."""

    tokens: int
    characters: int
    opens: bool
    closes: bool


def token_starts(chunk: bytes) -> np.ndarray:
    """Where the chunk's tokens begin, as if nothing stood before it."""
    data = np.frombuffer(chunk, np.uint8)
    letter = _LETTER[data]
    starts = ~letter & ~_CONTINUES[data]
    starts[:1] |= letter[:1]
    starts[1:] |= letter[1:] & ~letter[:-1]
    return np.flatnonzero(starts)


def characters(chunk: bytes) -> int:
    """Characters that begin in the chunk."""
    return len(chunk) - int(_CONTINUES[np.frombuffer(chunk, np.uint8)].sum())


class Summaries(dict):
    """Summaries by the chunks' content; a text chunk met before isn't read again."""

    held = 0

    def __missing__(self, chunk: bytes) -> Summary:
        if self.held > MEMORY_BYTES:
            self.clear()
            self.held = 0
        self.held += len(chunk)
        found = Summary(len(token_starts(chunk)), characters(chunk), bool(_LETTER[chunk[0]]), bool(_LETTER[chunk[-1]]))
        self[chunk] = found
        return found


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Positions after which the rolling hash of the last ``WINDOW`` bytes asks for a cut."""
    found = []
    for low in range(0, len(data), SLICE_BYTES):
        before = min(low, WINDOW - 1)
        rolling = _BYTE_VALUES[data[low - before : low + SLICE_BYTES]]
        width = 1
        while width < WINDOW:
            rolling[width:] += rolling[:-width] * np.uint64(pow(_MULTIPLIER, width, 2**64))
            width *= 2
        at = np.flatnonzero((rolling >> np.uint64(40)) % np.uint64(CHUNK) == 0)
        found.append(at[at >= before] + low - before + 1)
    return np.concatenate([np.zeros(0, np.int64), *found])


def _characters_before(token: int, joined: np.ndarray, begun: np.ndarray, passed: np.ndarray, chunks: list[bytes]) -> int:
    """Characters before a text's given token; ``begun`` and ``passed`` are tokens and characters before each chunk."""
    if token == begun[-1]:
        return int(passed[-1])
    at = int(np.searchsorted(begun, token, side="right")) - 1
    start = token_starts(chunks[at])[token - begun[at] + joined[at]]
    return int(passed[at]) + characters(chunks[at][:start])


def find_cuts(texts: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """Tokens of each text and the characters before its two cuts, from texts and two draws for each."""
    known = Summaries()
    for column, first, second in texts:
        draws = np.column_stack((first.to_numpy(zero_copy_only=False), second.to_numpy(zero_copy_only=False)))
        rows = np.zeros((len(column), 3), np.int64)
        for part in text_chunks(column):
            ends, raw = np.union1d(chunk_ends(part.data), part.offsets), part.data.tobytes()
            bounds = np.searchsorted(ends, part.offsets)
            for i in range(len(part)):
                edges = ends[bounds[i] : bounds[i + 1] + 1].tolist()
                chunks = [raw[low:high] for low, high in zip(edges, edges[1:])]
                if not chunks:
                    continue
                tokens, length, opens, closes = map(np.array, zip(*(known[c] for c in chunks)))
                joined = np.concatenate(([False], opens[1:] & closes[:-1])).astype(np.int64)
                begun = np.concatenate(([0], np.cumsum(tokens - joined)))
                passed = np.concatenate(([0], np.cumsum(length)))
                n = int(begun[-1])
                cuts = sorted(int(d) % (n + 1) for d in draws[part.first + i])
                rows[part.first + i] = [n, *(_characters_before(c, joined, begun, passed, chunks) for c in cuts)]
        yield pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], ["n", "first", "second"])


def fill_in_middle(df: DataFrame, row_id: str, text: str = "text", seed: int = 1) -> DataFrame:
    """One row per row of ``df``: ``id``, ``n`` tokens, ``form``, ``prefix_chars``, ``middle_chars`` and the ``output`` to train on.

    Forms are ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) and ``plain``, the text as it is.
    Empty texts and those that hold a marker are always plain, and so is a share of the others;
    plain rows have null in both lengths.  Null counts as empty.  The ``seed`` and the row's id, as text, settle form and cuts,
    so a rerun gives the same rows, and repeated rows come out alike; a null id counts as an empty one.
    Other columns of ``df`` play no part.  A long text is one row, so its task holds it whole.
    """
    cut = F.arrow_udf(find_cuts, "n long, first long, second long")
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(row_id).cast("string"), F.lit(""))), 256)
    rows = df.select(F.col(row_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"), hashed.alias("hashed"))
    draws = [F.conv(F.substring("hashed", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    rows = rows.select("id", "text", cut("text", draws[0], draws[1]).alias("cut"), draws[2].alias("plain"), draws[3].alias("order"))
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    form = (
        F.when((F.col("text") == "") | marked | (F.col("plain") % 100 >= 100 - PLAIN_PERCENT), "plain")
        .when(F.col("order") % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm")
    )
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix = F.substring("text", F.lit(1), first)
    middle = F.substring("text", first + 1, second - first)
    suffix = F.substring("text", second + 1, F.length("text"))
    changed = F.col("form") != "plain"
    return rows.withColumn("form", form).select(
        "id", "cut.n", "form",
        F.when(changed, F.col("cut.first")).alias("prefix_chars"),
        F.when(changed, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.col("text")).alias("output"),
    )


def restore(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` wrote as ``output``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "psm", F.concat(first, middle, second)).when(form == "spm", F.concat(second, middle, first)).otherwise(output)


def document_infilling(spark: SparkSession, root: str) -> DataFrame:
    """How every document is rearranged, with digests of the result and of the text restored from it."""
    found = fill_in_middle(spark.read.parquet(table_path(root, "documents")), "doc_id")
    return found.select(
        F.col("id").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
