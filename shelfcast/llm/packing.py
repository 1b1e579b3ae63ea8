"""Pack tokenized documents into training sequences of a fixed capacity.

Documents longer than the capacity are cut into pieces.  Pieces are placed by bounded-space online
best fit: a fixed number of sequences stays open, a bitset keyed by free space finds the open
sequence that a piece fills best, and when one sequence too many is open the fullest closes first.
Pieces arrive in short runs, longest first, which leaves the short ones to fill the gaps.

Null and empty texts are one piece with the end id alone.  Rows that repeat a document id are packed
as documents of their own.  An empty table gives no rows.  Other columns are ignored.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.storage import documents
from shelfcast.llm.tokens import encoder, vocabulary_path
from shelfcast.session import fresh_path

CAPACITY = 4096
OPEN_SEQUENCES = 1024
RUN = 4096
PIECES_PER_TASK = 50_000


class BestFit:
    """Place pieces one at a time; memory holds only the open sequences."""

    def __init__(self, capacity: int = CAPACITY, open_sequences: int = OPEN_SEQUENCES):
        self.capacity, self.most_open = capacity, open_sequences
        self.free_bits = 0  # bit f is set while an open sequence has exactly f free places
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.open = self.opened = 0

    def _take(self, free: int) -> int:
        sequences = self.by_free[free]
        sequence = sequences.pop()
        if not sequences:
            self.free_bits ^= 1 << free
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) of a piece of 1 to ``capacity`` tokens."""
        fitting = self.free_bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.opened
            self.opened += 1
        left = free - length
        if left:
            if self.open >= self.most_open:
                fullest = (self.free_bits & -self.free_bits).bit_length() - 1
                if left <= fullest:
                    return sequence, self.capacity - free
                self._take(fullest)
            self.by_free[left].append(sequence)
            self.free_bits |= 1 << left
            self.open += 1
        return sequence, self.capacity - free


def encoded_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Each document's token ids, cut after every ``capacity`` ids: one row per piece.

    ``start`` counts the document's ids before the piece; ``ids_crc32`` is a checksum of its ids as
    little-endian unsigned 32-bit integers.
    """

    def encode(batches):
        words = encoder(vocabulary)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                rows = [(doc, k // capacity, k, piece)
                        for doc, ids in zip(part.column(0).to_pylist(),
                                            words.encode_documents(part.column(1).to_pylist()),
                                            strict=True)
                        for k in range(0, len(ids), capacity)
                        for piece in [ids[k:k + capacity]]]
                doc, number, start, pieces = zip(*rows, strict=True)
                length = np.array([len(x) for x in pieces], "i8")
                offsets = np.concatenate([[0], np.cumsum(length)]).astype("i4")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc, pa.int64()), pa.array(number, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length),
                     pa.array([zlib.crc32(x) for x in pieces], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(offsets),
                                              pa.array(np.concatenate(pieces).astype("i4")))],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return (docs.select(F.col("doc_id").cast("bigint"), "text")
            .mapInArrow(encode, "doc_id bigint, piece int, start bigint, length bigint, "
                                "ids_crc32 bigint, ids array<int>")
            .withColumn("piece_id", F.monotonically_increasing_id()))


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY, open_sequences: int = OPEN_SEQUENCES,
                 pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """(piece_id, sequence_id, offset) for rows of (piece_id, length).

    Only lengths are read, and each task packs about ``pieces_per_task`` of them into sequences of
    its own.  Rows are sorted before they are placed, so a repeated task gives the same sequences.
    """

    def place(batches):
        from pyspark import TaskContext

        base = TaskContext.get().partitionId() << 32
        packer = BestFit(capacity, open_sequences)
        for batch in batches:
            for first in range(0, batch.num_rows, RUN):
                run = batch.slice(first, RUN)
                lengths = run.column(1).to_numpy()
                order = np.argsort(-lengths, kind="stable")
                placed = np.array([packer.place(x) for x in lengths[order].tolist()], "i8")
                yield pa.RecordBatch.from_arrays(
                    [run.column(0).take(pa.array(order)), pa.array(placed[:, 0] + base),
                     pa.array(placed[:, 1])], ["piece_id", "sequence_id", "offset"])

    tasks = max(1, -(-pieces.count() // pieces_per_task))
    return (pieces.select("piece_id", "length").repartition(tasks).sortWithinPartitions("piece_id")
            .mapInArrow(place, "piece_id bigint, sequence_id bigint, offset bigint"))


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Encode, cut and pack whole texts: every piece with its ids, its sequence and its place there.

    The encoded pieces are written once to the shared work folder; a reader that needs no ids reads
    none.
    """
    path = fresh_path(docs.sparkSession, "token-pieces")
    encoded_pieces(docs, vocabulary, capacity).write.option("compression", "zstd").orc(path)
    pieces = docs.sparkSession.read.orc(path)
    return pieces.join(place_pieces(pieces, capacity), "piece_id").drop("piece_id")


def packed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4,096 tokens."""
    return (pack_documents(documents(spark, data_dir), vocabulary_path())
            .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"))
