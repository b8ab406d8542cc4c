"""Words and word shingles of whole Arrow text columns, as 64-bit numbers.

Texts are read as UTF-8 bytes straight from the Arrow buffers. A word is a longest run of
bytes that a rule accepts, with A-Z lower-cased, and becomes a 64-bit hash of its letters.
Texts are taken in chunks of bounded size, so memory does not follow the size of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on every other (splitmix64)."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (salt + 1)) & _MASK)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_codes(accepts) -> np.ndarray:
    """One random code per byte; 0 for bytes outside words; A-Z share the codes of a-z."""
    codes = mix(np.arange(256, dtype=np.uint64), salt=7) | np.uint64(1)
    codes[65:91] = codes[97:123]
    codes[[not accepts(b) for b in range(256)]] = 0
    return codes


#: Words are all that is not a space, tab, line feed, vertical tab, form feed or return.
SPACED = byte_codes(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: Words are digits, letters and everything beyond ASCII.
ALPHANUMERIC = byte_codes(lambda b: b >= 0x80 or chr(b).isalnum())


class Words(NamedTuple):
    hashes: np.ndarray
    #: Words of text i are hashes[bounds[i]:bounds[i + 1]].
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Chunk(NamedTuple):
    first_row: int
    data: np.ndarray
    #: Bytes of text i are data[offsets[i]:offsets[i + 1]].
    offsets: np.ndarray


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Consecutive texts of a string column, at most ``size`` bytes unless one is longer.

    A null text counts as an empty one.
    """
    # Workers live on between tasks: give back what earlier batches took.
    pa.default_memory_pool().release_unused()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield Chunk(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, kept for the next texts unless a word is huge."""
    if len(_powers[0]) >= n:
        return _powers[0], _powers[1]
    made = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        made.append(np.multiply.accumulate(steps, out=steps))
    if n <= 2 * CHUNK_BYTES:
        _powers[:] = made
    return made[0], made[1]


def _stretches(value: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut a long text at bytes outside words, so that its numbers never stand in memory at once."""
    start = 0
    while start < len(value):
        end = min(start + CHUNK_BYTES, len(value))
        while end < len(value) and value[end - 1]:
            gap = np.flatnonzero(value[end:end + CHUNK_BYTES] == 0)
            end = end + int(gap[0]) + 1 if len(gap) else min(end + CHUNK_BYTES, len(value))
        yield start, end
        start = end


def words(chunk: Chunk, codes: np.ndarray = SPACED) -> Words:
    accepted = (codes != 0)[chunk.data]
    parts = [_words_between(chunk, codes, a, b) for a, b in _stretches(accepted)]
    hashes, starts, ends = map(np.concatenate, zip(*parts)) if parts else (np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 2)
    return Words(hashes, np.searchsorted(starts, chunk.offsets), starts, ends)


def _words_between(chunk: Chunk, codes: np.ndarray, a: int, b: int) -> tuple[np.ndarray, ...]:
    value = codes[chunk.data[a:b]]
    n, inside = b - a, value != 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = chunk.offsets[(chunk.offsets > a) & (chunk.offsets < b)] - a
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    power, inverse = _powers_to(n + 1)
    value *= power[:n]
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(value, out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts]), starts + a, ends + a


def shingles(found: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and their bounds per text.

    A text with fewer words has its whole sequence as one; a text without words has none.
    """
    counts = np.diff(found.bounds)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(bounds[-1]) + np.repeat(found.bounds[:-1] - bounds[:-1], n)
    left = np.repeat(found.bounds[1:], n) - at
    padded = np.concatenate([found.hashes, np.zeros(size, np.uint64)])
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        part = padded[at + k]
        if k:
            part[left <= k] = 0
        out = (out + part) * np.uint64(_BASE)
    return mix(out), bounds


def distinct_shingles(column: pa.Array, size: int = 5) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of every text."""
    for chunk in chunks(column):
        hashes, bounds = shingles(words(chunk), size)
        for i in range(len(bounds) - 1):
            part = np.sort(hashes[bounds[i]:bounds[i + 1]])
            yield chunk.first_row + i, part[np.concatenate([[True], part[1:] != part[:-1]])] if len(part) else part


def word_counts(column: pa.Array, codes: np.ndarray = SPACED) -> np.ndarray:
    """Number of words of every text."""
    out = np.zeros(len(column), np.int64)
    for chunk in chunks(column):
        inside = codes[chunk.data] != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        edges = chunk.offsets[chunk.offsets < len(inside)]
        first[edges] = inside[edges]
        total = np.concatenate([[0], np.cumsum(first)])
        out[chunk.first_row:chunk.first_row + len(chunk.offsets) - 1] = np.diff(total[chunk.offsets])
    return out
