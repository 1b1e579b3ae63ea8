"""Hashes of words and of word shingles, computed over the bytes of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

_R = 0x9E3779B97F4A7C13
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[WHITE] = 0
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
WITHOUT_MARKS = _BYTE.copy()
WITHOUT_MARKS[[c for c in range(33, 127) if not chr(c).isalnum()]] = 0


BYTES_AT_ONCE = 1 << 18


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of an odd number and of its inverse, modulo 2**64."""
    up, down = np.full(count, _R, np.uint64), np.full(count, pow(_R, -1, 1 << 64), np.uint64)
    up[:1] = down[:1] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


_known_powers = cache(lambda: _powers(BYTES_AT_ONCE + 4096))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def prefix_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sums, scale): the value of positions a to b is ``(sums[b] - sums[a]) * scale[a]``,
    whatever precedes a (a polynomial in an odd number, modulo 2**64)."""
    up, down = _known_powers()
    if len(up) <= len(values):
        up, down = _powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return sums, down


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number; the last seven positions have none."""
    return np.ndarray(max(0, len(data) - 7), "<u8", np.ascontiguousarray(data), strides=(1,))


def over_windows(least_or_most: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The minimum or maximum of every ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        values = least_or_most(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return least_or_most(values[:len(values) - rest], values[rest:]) if rest else values


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Running hashes of every ``size`` neighbouring words."""
    sums, scale = prefix_sums(words)
    n = max(0, len(words) - size + 1)
    return mix((sums[len(sums) - n:] - sums[:n]) * scale[:n])


def text_blocks(texts: pa.Array, most_bytes: int = BYTES_AT_ONCE
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of whole texts, each run about ``most_bytes`` long or one
    text; a null text is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], "i8")[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", "u1")
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most_bytes, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray = _BYTE
                ) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): a hash of each word, A-Z taken as a-z; text i has words bounds[i]:bounds[i+1].

    Words are the runs of bytes other than space and the controls 9 to 13.  ``codes`` has a number per
    byte; bytes with code zero do not count at the end of a word.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    word = ~WHITE[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[firsts] = word[firsts]
    at = np.flatnonzero(begins)
    hashes = np.empty(len(at), np.uint64)
    edges = np.unique(np.append(np.searchsorted(at, np.arange(0, len(data), BYTES_AT_ONCE)), len(at)))
    for low, high in pairwise(edges.tolist()):
        bounds = np.append(at[low:high], at[high] if high < len(at) else len(data))
        sums, scale = prefix_sums(codes[data[bounds[0]:bounds[-1]]])
        bounds -= bounds[0]
        hashes[low:high] = mix((sums[bounds[1:]] - sums[bounds[:-1]]) * scale[bounds[:-1]])
    return hashes, np.searchsorted(at, offsets)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct hashes) of each text's shingles of ``size`` words.

    A text of fewer words has its whole word sequence as one shingle; without words it has none.
    """
    for first, data, offsets in text_blocks(texts):
        words, bounds = word_hashes(data, offsets)
        shingles = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for k in range(size):
            shingles += words[k:k + len(shingles)] * np.uint64(2 * k * k + 4 * k + 3)
        shingles = mix(shingles)
        for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
            if b - a >= size:
                found = np.sort(shingles[a:b - size + 1])
                yield first + row, found[np.append(True, found[1:] != found[:-1])]
            elif b > a:
                sums, _ = prefix_sums(words[a:b])
                yield first + row, mix(sums[-1:] + np.uint64(b - a))
            else:
                yield first + row, words[:0]
