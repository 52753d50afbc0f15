"""Whole Arrow batches of text as byte arrays: tokens and their hashes without per-word Python.

A word's hash is the polynomial ``sum(byte[i] * P**i)`` modulo 2**64 over its own bytes.
``P`` is odd and so has an inverse, which lets one running table of powers serve words
at any position of a batch: sum over the batch's positions, then multiply by the inverse
power of the word's start.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
_P = 0x9E3779B97F4A7C15
_P_INVERSE = pow(_P, -1, 1 << 64)

SPACE, WORD, MARK = 0, 1, 2
#: Byte classes: white space ends a token; everything else is part of one.
WORDS = np.full(256, WORD, np.uint8)
WORDS[list(SPACES)] = SPACE
#: As above, with runs of ASCII punctuation as tokens of their own.
WORDS_AND_MARKS = WORDS.copy()
WORDS_AND_MARKS[[c for c in range(33, 127) if not chr(c).isalnum()]] = MARK

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@cache
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.ones(1 << bits, np.uint64)
    step = base
    for k in range(bits):
        out[1 << k : 2 << k] = out[: 1 << k] * np.uint64(step)
        step = step * step % (1 << 64)
    return out


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n."""
    return _powers(base, max(1, int(n - 1).bit_length()))[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class Slice:
    """Some consecutive texts of a batch: ``first`` is the row of the first one."""

    first: int
    data: np.ndarray  # uint8, the texts' UTF-8 bytes one after another
    offsets: np.ndarray  # int64, where each text begins, and the end of the last

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(column: pa.Array, target: int = 1 << 20) -> Iterator[Slice]:
    """The texts of a column in pieces of about ``target`` bytes, never cutting a text; null is empty."""
    if pa.types.is_null(column.type):
        column = column.cast(pa.string())
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    n = len(column)
    if not n:
        return
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + n + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    begin = 0
    while begin < n:
        end = max(begin + 1, int(np.searchsorted(at, at[begin] + target, "right")) - 1)
        yield Slice(begin, raw[at[begin] : at[end]], at[begin : end + 1] - at[begin])
        begin = end


def tokens(part: Slice, classes: np.ndarray = WORDS, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each token of a slice, and for each text the number of its first token (plus the total)."""
    if not len(part.data):
        return np.zeros(0, np.uint64), np.zeros(len(part) + 1, np.int64)
    kind = classes[part.data]
    new = np.empty(len(kind), bool)
    new[0] = True
    np.not_equal(kind[1:], kind[:-1], out=new[1:])
    new[part.offsets[:-1][part.offsets[:-1] < len(kind)]] = True
    starts = np.flatnonzero(new & (kind != SPACE))
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(part) + 1, np.int64)
    value = (LOWER[part.data] if lower else part.data) * (kind != SPACE)
    sums = np.add.reduceat(value * powers(_P, len(value)), starts)
    return mix(sums * powers(_P_INVERSE, len(value))[starts]), np.searchsorted(starts, part.offsets)


def sum_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between consecutive bounds; 0 where there are none."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[bounds[1:]] - total[bounds[:-1]]
