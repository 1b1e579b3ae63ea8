"""A suffix array over many short pieces of text, built by two-stage sorting.

Strings are never copied: they are sorted and compared by eight bytes at a time, read as one number, and by
hashes of longer stretches, so memory stays a fixed multiple of the text.
"""

from __future__ import annotations

import numpy as np

from shelfcast.llm.shingles import eight_bytes, mix, prefix_sums


class Strings:
    """The strings of ``depth`` bytes that start at any position of a text, which zeros follow."""

    def __init__(self, data: np.ndarray, depth: int):
        self.depth = depth
        self.numbers = eight_bytes(np.concatenate([data, np.zeros(depth + 8, np.uint8)]))
        if depth > 8:
            self.sums, self.scale = prefix_sums(mix(self.numbers))

    def leading(self, at: np.ndarray) -> np.ndarray:
        """Eight bytes from each position on, as numbers in the order of the bytes."""
        return self.numbers[at].byteswap()

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Whether ``length`` bytes, eight at least, are the same from both positions on."""
        a_end, b_end = a + length - 7, b + length - 7
        return (self.sums[a_end] - self.sums[a]) * self.scale[a] == (self.sums[b_end] - self.sums[b]) * self.scale[b]

    def common_prefixes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes are the same from both positions on, ``depth`` at most."""
        differ = self.leading(a) ^ self.leading(b)
        common = sum((differ >> np.uint64(bits) == 0).astype(np.int64) for bits in range(0, 64, 8))
        longer = np.flatnonzero(common == 8) if self.depth > 8 else common[:0]
        a, b, known = a[longer], b[longer], common[longer]
        step = 1 << self.depth.bit_length()
        while len(longer) and (step := step // 2):
            further = np.minimum(known + step, self.depth)
            known = np.where(self.equal(a, b, further), further, known)
        common[longer] = known
        return np.minimum(common, self.depth)

    def sorted(self, at: np.ndarray) -> np.ndarray:
        """The positions in the order of their strings.

        Positions with the same eight bytes form a group.  Groups of different strings are divided by the
        eight bytes where they first differ, until none is left.
        """
        key = self.leading(at)
        order = np.argsort(key, kind="stable")
        at, key = at[order], key[order]
        new = np.append(True, key[1:] != key[:-1])[:len(at)]
        left = np.arange(len(at)) if self.depth > 8 else at[:0]
        while len(left):
            first = np.flatnonzero(new[left])
            size = np.diff(np.append(first, len(left)))
            lead = np.repeat(at[left[first]], size)
            differ = ~np.logical_and.reduceat(self.equal(at[left], lead, self.depth), first)
            inside = np.repeat(differ, size)
            left, lead, size = left[inside], lead[inside], size[differ]
            if not len(left):
                break
            first = np.cumsum(size) - size
            common = np.minimum.reduceat(self.common_prefixes(at[left], lead), first)
            key, group = self.leading(at[left] + np.repeat(common, size)), np.repeat(np.arange(len(first)), size)
            order = np.lexsort((key, group))
            at[left], key = at[left][order], key[order]
            new[left[1:]] = (key[1:] != key[:-1]) | (group[1:] != group[:-1])
        return at


def _next_marked(marked: np.ndarray) -> np.ndarray:
    """For each position the nearest marked one from there on, or the array's length."""
    at = np.where(marked, np.arange(len(marked)), len(marked))
    return np.minimum.accumulate(at[::-1])[::-1]


def suffix_order(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, strings: Strings) -> np.ndarray:
    """Positions in the order of their strings.

    Piece i is ``data[offsets[i]:offsets[i + 1]]``, and its first ``starts[i]`` (at least one)
    positions are sorted; each has its whole string in its piece.  Only suffixes smaller than their
    successor are compared directly.  A scan of the buckets by first byte, from the lowest, then puts
    the others in place: whenever a suffix is passed, the larger one before it comes next in its bucket.
    """
    begins, ends = offsets[:-1], offsets[1:]
    following = np.append(data[1:], 0).astype(np.int16)
    following[ends - 1] = -1
    step = following - data
    small = np.append(step, 0)[_next_marked(step != 0)] > 0
    last = begins + starts - 1
    bound = np.minimum(_next_marked(small)[last], ends)
    inside = np.zeros(len(data) + 1, np.int32)
    np.add.at(inside, begins, 1)
    np.add.at(inside, np.minimum(bound + 1, ends), -1)
    inside = np.cumsum(inside[:-1]) > 0
    first = np.zeros(len(data), bool)
    first[begins] = True

    direct = strings.sorted(np.flatnonzero(small & inside))
    heads = data[direct]
    edges = np.searchsorted(heads, np.arange(257))

    larger: list[list[np.ndarray]] = [[] for _ in range(256)]

    def induce(passed: np.ndarray, above: int) -> None:
        """Put the suffixes before ``passed`` that begin with a byte over ``above`` into their buckets."""
        before = passed - 1
        byte = data[before]
        take = byte > above
        before, byte = before[take], byte[take]
        order = np.argsort(byte, kind="stable")
        before, byte = before[order], byte[order]
        cuts = np.flatnonzero(np.diff(byte)) + 1
        for part in np.split(before, cuts) if len(before) else ():
            larger[data[part[0]]].append(part)

    induce(ends[bound == ends], -1)
    out = []
    for byte in range(256):
        found = larger[byte]
        current = np.concatenate(found) if found else direct[:0]
        bucket = []
        while len(current):
            bucket.append(current)
            current = current[~first[current]] - 1
            current = current[data[current] == byte]
        bucket.append(direct[edges[byte]:edges[byte + 1]])
        passed = np.concatenate(bucket)
        larger[byte] = []
        if len(passed):
            out.append(passed)
            induce(passed[~first[passed]], byte)
    order = np.concatenate(out) if out else direct
    wanted = np.zeros(len(data) + 1, np.int32)
    wanted[begins] = 1
    np.add.at(wanted, last + 1, -1)
    return order[(np.cumsum(wanted[:-1]) > 0)[order]]


def repeated_positions(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Whether the ``depth`` bytes from a position on also start at another one of those sorted.

    Such positions are neighbours in the suffix array, with a common prefix of ``depth`` bytes.
    """
    strings = Strings(data, depth)
    order = suffix_order(data, offsets, starts, strings)
    same = strings.common_prefixes(order[:-1], order[1:]) == depth
    repeated = np.zeros(len(data), bool)
    repeated[order[:-1][same]] = repeated[order[1:][same]] = True
    return repeated
