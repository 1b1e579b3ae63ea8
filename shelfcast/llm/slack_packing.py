"""Pack tokenized documents into full sequences by minimum bin slack.

Each window of ``capacity`` tokens takes the multiset of waiting lengths whose sum comes closest to it.
A bitset with one bit per sum tells which sums can be reached, length by length, and walking back through
these bitsets counts how often each length is used.  The longest waiting piece is always among them, and a
multiset found once is used for as many windows as the waiting pieces allow.

Documents longer than a window fill whole windows first; only their rest waits.  Where no multiset fills a
window, one more piece is cut to fill it.  What a task has left in the end, less than one window, goes into
sequences whose lengths are powers of two.  So no sequence needs padding.

Each task packs its own rows in one pass and holds about ``waiting`` tokens, whatever the size of the table.
Null and empty texts are one piece with the end id alone.  Rows that repeat a document id, or have none, are
packed as documents of their own.  An empty table gives no rows.  Columns other than ``doc_id`` and ``text``
are ignored.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.byte_tokens import byte_vocabulary_path, encode_document
from shelfcast.llm.storage import documents

CAPACITY = 2048
WAITING = 1 << 20
PIECES_AT_ONCE = 2048


def fullest_multiset(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How often to use each length so that the sum comes closest to ``capacity`` without passing it.

    ``counts`` says how many pieces of each length there are.  The longest length is used at least once.
    """
    lengths = sorted(counts, reverse=True)
    sums, steps, all_sums = 1 << lengths[0], [], (1 << capacity + 1) - 1
    for length in lengths:
        left = min(counts[length] - (length == lengths[0]), (capacity - lengths[0]) // length)
        take = 1
        while left > 0:
            take = min(take, left)
            steps.append((length, take, sums))
            sums |= sums << length * take & all_sums
            left, take = left - take, 2 * take
        if sums >> capacity:
            break
    total, used = sums.bit_length() - 1, defaultdict(int, {lengths[0]: 1})
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            used[length] += take
            total -= length * take
    return dict(used)


class SlackPacker:
    """Puts pieces (document, start, length) into sequences; ``document`` is whatever the caller wants back."""

    def __init__(self, capacity: int = CAPACITY):
        self.capacity, self.waiting, self.sequences = capacity, 0, 0
        self.pieces: dict[int, list[tuple]] = defaultdict(list)

    def _wait(self, document, start: int, length: int) -> None:
        self.pieces[length].append((document, start))
        self.waiting += length

    def _take(self, length: int) -> tuple:
        pieces = self.pieces[length]
        document, start = pieces.pop()
        if not pieces:
            del self.pieces[length]
        self.waiting -= length
        return document, start, length

    def _cut(self, piece: tuple, length: int) -> tuple:
        """The first ``length`` tokens of a piece; the others wait again."""
        document, start, whole = piece
        if length < whole:
            self._wait(document, start + length, whole - length)
        return document, start, min(length, whole)

    def _sequence(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for document, start, length in pieces:
            yield document, start, length, self.sequences, offset
            offset += length
        self.sequences += 1

    def add(self, document, length: int) -> Iterator[tuple]:
        """Fill whole windows with a document; its rest waits."""
        rest = length % self.capacity
        for start in range(0, length - rest, self.capacity):
            yield from self._sequence([(document, start, self.capacity)])
        if rest:
            self._wait(document, length - rest, rest)

    def fill(self, leave: int) -> Iterator[tuple]:
        """Fill windows until at most ``leave`` tokens wait, or less than a window."""
        while self.waiting > leave and self.waiting >= self.capacity:
            counts = {length: len(pieces) for length, pieces in self.pieces.items()}
            used = fullest_multiset(counts, self.capacity)
            slack = self.capacity - sum(length * n for length, n in used.items())
            times = 1 if slack else min(counts[length] // n for length, n in used.items())
            for _ in range(times):
                window = [self._take(length) for length, n in used.items() for _ in range(n)]
                if slack:
                    window.append(self._cut(self._take(max(self.pieces)), slack))
                yield from self._sequence(window)

    def finish(self) -> Iterator[tuple]:
        """Place everything that waits; the last tokens go into sequences of 2**k tokens."""
        yield from self.fill(0)
        while self.waiting:
            room, sequence = 1 << self.waiting.bit_length() - 1, []
            while room:
                sequence.append(self._cut(self._take(max(self.pieces)), room))
                room -= sequence[-1][2]
            yield from self._sequence(sequence)


def pack_full(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, waiting: int = WAITING) -> DataFrame:
    """One row per piece of a document: its ids, where it starts in its document, and its place in a sequence.

    ``doc_tokens`` counts the document's ids; ``ids_crc32`` is a checksum of the piece's ids as little-endian
    unsigned 32-bit integers.
    """

    def batch_of(placed: list[tuple], base: int) -> pa.RecordBatch:
        ids = [document[1][start:start + length] for document, start, length, _, _ in placed]
        lengths = np.array([p[2] for p in placed], "i8")
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype("i4")
        return pa.RecordBatch.from_arrays(
            [pa.array([p[0][0] for p in placed], pa.int64()), pa.array([p[1] for p in placed], pa.int64()),
             pa.array(lengths), pa.array([zlib.crc32(x) for x in ids], pa.int64()),
             pa.array([len(p[0][1]) for p in placed], pa.int64()),
             pa.array([base + p[3] for p in placed], pa.int64()), pa.array([p[4] for p in placed], pa.int64()),
             pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids).astype("i4")))],
            ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])

    def placed_pieces(batches) -> Iterator[tuple]:
        packer = SlackPacker(capacity)
        for batch in batches:
            for doc_id, text in zip(*batch.columns, strict=True):
                ids = encode_document(vocabulary, text.as_py())
                yield from packer.add((doc_id.as_py(), ids), len(ids))
                if packer.waiting > waiting:
                    yield from packer.fill(waiting // 2)
        yield from packer.finish()

    def pack(batches):
        from pyspark import TaskContext

        base, held = TaskContext.get().partitionId() << 40, []
        for piece in placed_pieces(batches):
            held.append(piece)
            if len(held) == PIECES_AT_ONCE:
                yield batch_of(held, base)
                held = []
        if held:
            yield batch_of(held, base)

    return (docs.select(F.col("doc_id").cast("bigint"), "text")
            .mapInArrow(pack, "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
                              "sequence_id bigint, offset bigint, ids array<int>"))


def fully_packed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of up to 2,048 tokens, none of them padded."""
    return pack_full(documents(spark, data_dir), byte_vocabulary_path()).drop("ids")
