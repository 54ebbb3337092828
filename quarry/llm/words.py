"""Words of Arrow text columns as NumPy arrays: where they lie and a 64-bit hash of each.

A whole block of texts is handled at once, so the cost is a few array passes per byte. A word's hash is a
polynomial over random per-byte values modulo 2^64, cut out of one running sum, then mixed. Equal words
always hash alike; callers that need certainty compare the bytes as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


class Words(NamedTuple):
    """Words of a block of texts, in order. Text ``t`` has words ``bounds[t]`` to ``bounds[t + 1]``."""

    data: np.ndarray  # bytes of all texts
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    bounds: np.ndarray
    hash: np.ndarray  # uint64

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def blocks(batch: pa.RecordBatch, column: str = "text", size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``size`` bytes of text; one longer text is a part of its own."""
    lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)
    total = np.cumsum(lengths, dtype=np.int64)
    at = 0
    while at < len(total):
        base = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, base + size, side="right")))
        yield batch.slice(at, to - at)
        at = to


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_map(changed: bytes = b"", to: bytes = b"") -> np.ndarray:
    """All 256 bytes, with some of them replaced."""
    return np.frombuffer(bytes(range(256)).translate(bytes.maketrans(changed, to)), dtype=np.uint8)


LOWER = byte_map(bytes(range(ord("A"), ord("Z") + 1)), bytes(range(ord("a"), ord("z") + 1)))
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@cache
def _powers(bits: int, inverse: bool) -> np.ndarray:
    """The first 2^bits powers of the base, or of its inverse modulo 2^64."""
    base = pow(_BASE, -1, 1 << 64) if inverse else _BASE
    out = np.ones(1 << bits, dtype=np.uint64)
    for b in range(bits):  # doubling: the second half is the first times base^(half)
        half = 1 << b
        out[half:2 * half] = out[:half] * np.uint64(pow(base, half, 1 << 64) & _MASK)
    return out


def sequence_hash(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for many ranges, from one running sum."""
    bits = max(1, int(len(values)).bit_length())
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(bits, False)[:len(values)], out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers(bits, True)[start])


def byte_values(data: np.ndarray, fold: np.ndarray | None = None) -> np.ndarray:
    """What each byte adds to a hash, after the byte map ``fold``."""
    return (_BYTE_VALUES if fold is None else _BYTE_VALUES[fold])[data]


def split_words(texts: pa.Array, fold: np.ndarray | None = None, separators: bytes = WHITE_SPACE) -> Words:
    """Words are the longest runs of bytes other than ``separators``. A null text has none.

    Words that ``fold`` maps to the same bytes hash alike.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64, count=len(texts) + 1, offset=8 * texts.offset)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0]:offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    is_word = np.ones(256, dtype=bool)
    is_word[list(separators)] = False
    inside = is_word[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edge = offsets[(offsets > 0) & (offsets < len(data))]  # a word ends where its text does
    opens[edge] = inside[edge]
    closes[edge - 1] = inside[edge - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = sequence_hash(byte_values(data, fold), start, end) if len(start) else np.zeros(0, np.uint64)
    return Words(data, start, end, np.searchsorted(start, offsets), hashes)
