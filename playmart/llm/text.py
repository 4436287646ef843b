"""Whole-column text work on Arrow string columns with numpy.

A column of texts is one UTF-8 buffer with an offset per row.  The functions
here find and hash the words of many texts at once on that buffer, in slices of
about a megabyte, so memory stays small however long the column is.  Words are
runs of bytes other than space and \\t \\n \\v \\f \\r; only A-Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# An odd base has an inverse modulo 2**64, so a hash can be moved to position 0.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def run(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.cumprod(out)

    return run(_BASE), run(_INVERSE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of MurmurHash3)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


@dataclass
class Slice:
    """Some consecutive texts: their bytes, and where each begins and ends."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many of the bytes with a flag set lie in each text."""
        total = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]


@dataclass
class Words:
    """The words of a slice in order: byte spans, and where each text's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def slices(column: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a column of texts into slices of whole texts; null counts as empty."""
    parts = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    first = 0
    for part in parts:
        part = part.cast(pa.large_string()).fill_null("")
        n = len(part)
        if n:
            offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + n + 1]
            buffer = part.buffers()[2]
            data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
            at = 0
            while at < n:
                to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
                to = min(to, n)
                yield Slice(first + at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
                at = to
        first += n


def words(s: Slice) -> Words:
    """Find the words of every text of a slice."""
    inside = np.zeros(len(s.data) + 2, bool)
    np.logical_not(_SPACE[s.data], out=inside[1:-1])
    edge = np.zeros(len(s.data) + 1, bool)
    edge[s.bounds] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    return Words(starts, ends, np.searchsorted(starts, s.bounds))


def word_hashes(s: Slice, w: Words, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word, equal for equal words wherever they stand."""
    size = 1 << max(20, int(len(s.data)).bit_length())
    power, inverse = _powers(size)
    value = (_LOWER[s.data] if lower else s.data).astype(np.uint64) + np.uint64(1)
    value *= power[: len(value)]
    total = np.zeros(len(value) + 1, np.uint64)
    np.cumsum(value, out=total[1:])
    return mix((total[w.ends] - total[w.starts]) * inverse[w.starts])


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive values, runs across texts included."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out *= np.uint64(_BASE)
        out += hashes[k : k + n]
    return mix(out)


def shingle_sets(s: Slice, width: int) -> list[np.ndarray]:
    """For each text its sorted distinct ``width``-word shingles, lower-cased, as hashes.

    A text with fewer words has its whole sequence as one shingle; one without
    words has none.
    """
    w = words(s)
    hashes = word_hashes(s, w, lower=True)
    runs = window_hashes(hashes, width)
    out = []
    for a, b in zip(w.bounds[:-1].tolist(), w.bounds[1:].tolist(), strict=True):
        if b - a >= width:
            sorted_runs = np.sort(runs[a : b - width + 1])
            keep = np.ones(len(sorted_runs), bool)
            np.not_equal(sorted_runs[1:], sorted_runs[:-1], out=keep[1:])
            out.append(sorted_runs[keep])
        elif b > a:
            out.append(mix(window_hashes(hashes[a:b], b - a) + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def char_grams(s: Slice, size: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets (of 2**bits) of all runs of ``size`` characters, lower-cased, and where
    each text's runs begin.  No run crosses from one text into the next."""
    # The one letter that becomes two when lower-cased stays as it is.
    lower = "\u0130".join(part.lower() for part in s.data.tobytes().decode("utf-8", "replace").split("\u0130"))
    points = np.frombuffer(lower.encode("utf-32-le"), np.uint32)
    begins = s.per_text((s.data & 0xC0) != 0x80)
    bounds = np.concatenate(([0], np.cumsum(begins)))
    n = max(0, len(points) - size + 1)
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out *= np.uint64(_BASE)
        out += points[k : k + n]
    out *= np.uint64(0xC4CEB9FE1A85EC53)
    out >>= np.uint64(64 - bits)
    inside = np.ones(n, bool)
    for k in range(1, size):
        at = bounds[1:-1] - k
        inside[at[(at >= 0) & (at < n)]] = False
    kept = np.concatenate(([0], np.cumsum(inside)))
    return out[inside].astype(np.int32), kept[np.minimum(bounds, n)]


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Column sums of the rows between bounds; 0 where there are none."""
    out = np.zeros((len(bounds) - 1, values.shape[1]))
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        out[full] = np.add.reduceat(values, bounds[:-1][full], axis=0)
    return out


def stem_hashes(s: Slice, w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the first ``size`` bytes of each lower-cased word longer than that, and the words' numbers."""
    longer = np.flatnonzero(w.ends - w.starts > size)
    cut = Words(w.starts[longer], w.starts[longer] + size, w.bounds)
    return word_hashes(s, cut, lower=True), longer
