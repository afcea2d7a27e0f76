"""Texts as NumPy byte arrays: slicing Arrow columns, finding and hashing words.

Tasks receive texts in Arrow batches whose UTF-8 bytes lie in one buffer.
The functions here work on that buffer directly, a bounded slice at a time, so
no Python object is made per word or per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SLICE_ROWS = 4096

_GOLDEN = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD1342543DE82EF95)
_UNSTEP = np.uint64(pow(0xD1342543DE82EF95, -1, 1 << 64))


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def constants(count: int, seed: int) -> np.ndarray:
    """``count`` fixed pseudo-random 64-bit values."""
    with np.errstate(over="ignore"):
        return mixed(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(_GOLDEN) + np.uint64(seed))


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 booleans, true for the bytes in the given closed ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Words are runs of anything but ASCII white space.
SPACED_WORDS = ~byte_set((0x09, 0x0D), (0x20, 0x20))
#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
PLAIN_WORDS = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


#: A value per byte, from which words are hashed.
EXACT_CODES = constants(256, 11)


def _byte_codes() -> np.ndarray:
    codes = EXACT_CODES.copy()
    codes[0x41:0x5B] = codes[0x61:0x7B]  # A-Z count as a-z
    return codes


_CODES = _byte_codes()
_POWERS: dict[str, np.ndarray] = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS["up"]) < size:
        for name, factor in (("up", _STEP), ("down", _UNSTEP)):
            table = np.full(max(size, SLICE_BYTES), factor, dtype=np.uint64)
            table[0] = 1
            _POWERS[name] = np.cumprod(table, dtype=np.uint64)
    return _POWERS["up"][:size], _POWERS["down"]


class Slice(NamedTuple):
    """Rows ``first`` up to ``last`` of a batch; row i's text is
    ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS) -> Iterator[Slice]:
    """Consecutive slices of a string column, each within both bounds unless
    one text alone is longer.  Null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), first + max_rows, len(column))
        yield Slice(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


class Words(NamedTuple):
    """All words of a slice in order: where they start (byte offsets), their
    64-bit hashes, and how many each row has."""

    starts: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray


def words_of(texts: Slice, word_bytes: np.ndarray, codes: np.ndarray = _CODES) -> Words:
    """Runs of ``word_bytes``, hashed with A-Z taken as a-z unless ``codes`` tells them
    apart."""
    inside = word_bytes[texts.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = texts.offsets[:-1][texts.offsets[:-1] < len(inside)]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    counts = np.diff(np.searchsorted(starts, texts.offsets))
    if not len(starts):
        return Words(starts, np.zeros(0, dtype=np.uint64), counts)
    up, down = powers(len(inside))
    sums = np.add.reduceat(np.where(inside, codes[texts.data], np.uint64(0)) * up, starts)
    return Words(starts, mixed(sums * down[starts]), counts)


def run_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` consecutive words within a row, and the
    row of each.  A row of fewer words, but not none, has its whole sequence
    as its one run."""
    ends = np.cumsum(words.counts)
    row = np.repeat(np.arange(len(words.counts)), words.counts)
    end, start = ends[row], (ends - words.counts)[row]
    at = np.arange(len(row))
    total = np.zeros(len(row), dtype=np.uint64)
    for k, factor in enumerate((constants(size, 23) | np.uint64(1))[: len(row)]):
        total[: len(row) - k] += np.where(at[k:] < end[: len(row) - k], words.hashes[k:], np.uint64(0)) * factor
    whole = (at + size <= end) | ((at == start) & (end - start < size))
    return mixed(total[whole]), row[whole]


def starts_of(groups: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts in a sorted array."""
    return np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]]) if len(groups) else np.zeros(0, dtype=np.int64)
