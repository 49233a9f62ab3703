"""Vectorised words and word n-grams of Arrow text columns.

Spark hands Python tasks Arrow batches; the functions here turn a batch into
flat numpy arrays (one entry per word of any text in it), so that operators
on words need no loop over texts or words.

A word is a maximal run of bytes other than blank, tab, line feed, vertical
tab, form feed and carriage return.  A-Z is lower-cased, other letters stay as
they are.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_MARKS = bytes(b for b in (*range(33, 39), *range(40, 48), *range(58, 65), *range(91, 97), *range(123, 127)))
#: Folding and gaps for words without punctuation: marks other than the apostrophe separate words.
PLAIN = LOWER.copy()
PLAIN[list(_MARKS)] = 32
PLAIN_GAPS = np.arange(256) <= 32
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


class Texts(NamedTuple):
    """Some consecutive texts of a batch: row ``first + i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """One entry per word; ``bounds[i]:bounds[i + 1]`` are the words of text ``i``."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash multiplier and of its inverse, modulo 2**64."""
    if len(_powers["up"]) < n:
        for name, base in (("up", _MULTIPLIER), ("down", pow(_MULTIPLIER, -1, 2**64))):
            steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Cut a text column into runs of whole texts of about ``chunk_bytes`` bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = int(np.searchsorted(offsets, offsets[low] + chunk_bytes, side="right")) - 1
        high = min(max(high, low + 1), len(column))
        yield Texts(low, raw[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
        low = high


def words(texts: Texts, fold: np.ndarray = LOWER, gaps: np.ndarray = _SPACE) -> Words:
    """Find and hash the words of every text.

    ``fold`` maps each byte to the one it is hashed as; ``gaps`` tells which of
    the folded bytes separate words.
    """
    data, offsets = fold[texts.data], texts.offsets
    solid = np.concatenate(([False], ~gaps[data], [False]))
    inside = solid[1:-1]
    opens, closes = inside & ~solid[:-2], inside & ~solid[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = words_at(texts, fold, start, end)
    bounds = np.searchsorted(start, offsets)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    return Words(text, start, end, hashes, bounds)


def words_at(texts: Texts, fold: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the folded bytes from each ``start`` up to its ``end``."""
    up, down = powers(len(texts.data) + 1)
    sums = np.zeros(len(texts.data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[fold[texts.data]] * up[:-1], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def text_hash(word: str) -> np.uint64:
    """The hash that ``words`` gives a single lower-case word."""
    return words(next(text_chunks(pa.array([word])))).hash[0]


def per_text(found: Words, values: np.ndarray) -> np.ndarray:
    """Sums of per-word ``values`` by text."""
    sums = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
    return sums[found.bounds[1:]] - sums[found.bounds[:-1]]


def byte_share(texts: Texts, chosen: np.ndarray, among: np.ndarray) -> np.ndarray:
    """By text: bytes marked in the table ``chosen`` per byte marked in ``among``."""
    counts = [np.concatenate(([0], np.cumsum(table[texts.data], dtype=np.int64))) for table in (chosen, among)]
    some, every = (c[texts.offsets[1:]] - c[texts.offsets[:-1]] for c in counts)
    return some / np.maximum(every, 1)


def byte_table(characters: str | bytes) -> np.ndarray:
    """A table that marks the given ASCII characters among all bytes."""
    table = np.zeros(256, bool)
    table[list(characters.encode() if isinstance(characters, str) else characters)] = True
    return table


def ngrams(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within one text, and the position of each first word."""
    count = len(found.hash) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(found.text[:count] == found.text[n - 1 :])
    total = np.full(count, n, np.uint64)
    for k in range(n):
        total = total * np.uint64(0xD6E8FEB86659FD93) + found.hash[k : k + count]
    return mix(total[at]), at
