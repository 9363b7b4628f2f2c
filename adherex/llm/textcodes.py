"""Hash codes of words and shingles, computed for whole Arrow batches at once.

A word is a maximal run of bytes other than space and the ASCII control
characters tab to carriage return, with A-Z lower-cased.  Its code is a 64-bit
polynomial hash read off running sums over the batch, so no Python string is
made per word.  Codes depend on the word alone, never on its place, batch or
task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
# Everything in ASCII but letters and digits, for words without marks around them.
MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
# Odd multipliers; products wrap modulo 2**64.
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xBF58476D1CE4E5B9)
MIX2 = np.uint64(0x94D049BB133111EB)
# One random 64-bit value for each byte.
BYTE_VALUE = np.random.Generator(np.random.PCG64(7)).integers(1, 2**64, 256, dtype=np.uint64)
# Bytes handled in one step; a longer text is one step of its own.
STEP_BYTES = 1 << 20

_powers: list[np.ndarray] = []


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i below at least ``n``."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, STEP_BYTES + 1)
        factors = np.ones((2, size), np.uint64)
        factors[0, 1:], factors[1, 1:] = BASE, pow(BASE, -1, 2**64)
        _powers[:] = np.cumprod(factors, axis=1, dtype=np.uint64)
    return _powers[0], _powers[1]


def mix(codes: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit codes."""
    codes = (codes ^ (codes >> np.uint64(30))) * MIX
    codes = (codes ^ (codes >> np.uint64(27))) * MIX2
    return codes ^ (codes >> np.uint64(31))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the n+1 offsets of its rows; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.empty(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)
    return data, offsets


def steps(offsets: np.ndarray, step_bytes: int = STEP_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts take ``step_bytes`` together, or one longer row."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + step_bytes, "right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        yield first, last
        first = last


@dataclass
class Words:
    """The words of some consecutive rows: codes, rows (from 0), and byte places in the step."""

    codes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    sums: np.ndarray

    def heads(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes and rows of the first ``size`` bytes of longer words."""
        long = self.ends - self.starts > size
        starts = self.starts[long]
        down = powers(len(self.sums))[1]
        return mix((self.sums[starts + size] - self.sums[starts]) * down[starts] + np.uint64(size)), self.rows[long]


def words(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = SPACE) -> Words:
    """Codes of all words of the rows that ``offsets`` bound; ``gaps`` marks the bytes between words."""
    base = offsets[0]
    text = LOWER[data[base : offsets[-1]]]
    bounds = offsets - base
    n = len(text)
    if not n:
        none = np.empty(0, np.int64)
        return Words(np.empty(0, np.uint64), none, none, none, np.zeros(1, np.uint64))
    gap = gaps[text]
    # A word starts after a gap or at a row's start, and ends before one.
    edge = np.zeros(n + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(~gap & (edge[:-1] | np.concatenate([[True], gap[:-1]])))
    ends = np.flatnonzero(~gap & (edge[1:] | np.concatenate([gap[1:], [True]]))) + 1
    up, down = powers(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(BYTE_VALUE[text] * up[:n], out=sums[1:])
    codes = mix((sums[ends] - sums[starts]) * down[starts])
    rows = np.searchsorted(bounds, starts, "right") - 1
    return Words(codes, rows, starts, ends, sums)


def combine(codes: np.ndarray, size: int) -> np.ndarray:
    """Codes of all runs of ``size`` consecutive codes."""
    n = max(0, len(codes) - size + 1)
    out = np.full(n, size, np.uint64)
    for i in range(size):
        out = (out ^ codes[i : i + n]) * MIX
        out ^= out >> np.uint64(29)
    return out


def shingles(found: Words, n_rows: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes and rows of each row's shingles in text order, repeats included.

    A row with some words but fewer than ``size`` has one shingle, its whole
    word sequence.
    """
    codes, rows = found.codes, found.rows
    whole = combine(codes, size)
    inside = rows[: len(whole)] == rows[size - 1 :][: len(whole)]
    out, owner = [whole[inside]], [rows[: len(whole)][inside]]
    count = np.bincount(rows, minlength=n_rows)
    first = np.concatenate([[0], np.cumsum(count)[:-1]])
    for few in range(1, size):
        short = np.flatnonzero(count == few)
        if len(short):
            out.append(combine(codes, few)[first[short]])
            owner.append(short)
    if len(out) == 1:
        return out[0], owner[0]
    code, row = np.concatenate(out), np.concatenate(owner)
    order = np.argsort(row, kind="stable")
    return code[order], row[order]


def distinct(codes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct codes, by row and code; ``rows`` must ascend."""
    codes = codes.copy()
    cuts = np.flatnonzero(np.diff(rows)) + 1
    for first, last in zip([0, *cuts.tolist()], [*cuts.tolist(), len(codes)]):
        codes[first:last].sort()
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != codes[:-1]) | (rows[1:] != rows[:-1])
    return codes[keep], rows[keep]
