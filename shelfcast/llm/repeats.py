"""Remove long passages that occur more than once anywhere in a corpus.

A byte goes when a string of ``length`` bytes that covers it also starts elsewhere, in the same text
or another.  Texts are cut into runs of start positions whose strings have the same smallest hash of
a short substring, so equal strings always carry equal keys.  Only runs whose key occurs again are
compared, by suffix arrays over the texts of whole keys.  Keys whose different runs are too long for one
array together, such as those at the edge of a passage that a large part of the corpus holds, are spread
out string by string and counted by digest, so no task gathers more than a bounded number of bytes.

Passages can also be measured in words.  Each word then becomes a few letters made from its hash, and the
same search runs over those; case and the kind of white space between words do not matter there.

A null text is an empty one; texts shorter than ``length`` bytes stay whole.  Repeated rows are
copies of each other.  An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.llm.shingles import (
    BYTES_AT_ONCE,
    WHITE,
    eight_bytes,
    mix,
    over_windows,
    prefix_sums,
    text_blocks,
    word_hashes,
)
from shelfcast.llm.storage import documents, identified
from shelfcast.llm.suffix_array import repeated_positions
from shelfcast.session import write_table

LENGTH = 400
SUBSTRING = 64
LONGEST_RUN = 1024
BYTES_PER_ARRAY = 1 << 20
LETTERS = 6
ROWS_AT_ONCE = 500


def keyed_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> list[np.ndarray]:
    """(text, key, digest, begin, end, places) arrays of the runs of start positions with one key.

    The digest covers the run's whole text, up to ``length - 1`` bytes beyond its last start.
    ``places`` is 2 where the substring behind the key may lie there more than once, else 1.
    """
    substring = min(SUBSTRING, length)
    if len(data) < length:
        return [np.zeros(0, np.int64)] * 6
    sums, scale = prefix_sums(mix(eight_bytes(data)))
    n = len(data) - substring + 1
    short = mix((sums[substring - 7:] - sums[:n]) * scale[:n])
    width = length - substring + 1
    keys = over_windows(np.minimum, short, width)
    around = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(short == over_windows(np.maximum, np.concatenate([around, keys, around]), width))
    again = np.append(0, np.cumsum(short[chosen[1:]] == short[chosen[:-1]]))
    new = np.append(True, keys[1:] != keys[:-1])
    bounds = np.minimum(np.concatenate([offsets, np.maximum(offsets[1:] - length + 1, offsets[:-1])]),
                        len(keys))
    new[bounds[bounds < len(keys)]] = True
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(keys))
    pieces = -(-(end - begin) // LONGEST_RUN)
    if len(pieces) and pieces.max() > 1:
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin, end = np.repeat(begin, pieces) + nth * LONGEST_RUN, np.repeat(end, pieces)
        end = np.minimum(end, begin + LONGEST_RUN)
    text = np.searchsorted(offsets, begin, "right") - 1
    inside = begin + length <= offsets[text + 1]
    text, begin, end = text[inside], begin[inside], end[inside]
    digest = mix((sums[end + length - 8] - sums[begin]) * scale[begin] + (end - begin).astype(np.uint64))
    places = 1 + (again[np.searchsorted(chosen, end + width - 1) - 1] > again[np.searchsorted(chosen, begin)])
    return [text, keys[begin].view("i8"), digest.view("i8"), begin - offsets[text], end - offsets[text], places]


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows, a few at a time, for steps that copy them."""
    return (batch.slice(first, rows) for batch in batches for first in range(0, batch.num_rows, rows))


def text_runs(texts: DataFrame, length: int) -> DataFrame:
    names = ["doc_id", "version", "key", "digest", "begin", "end", "places"]

    def cut(batches):
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(2)):
                # A text longer than a block comes alone and is cut in stretches that share no start.
                for skipped in range(0, max(1, len(data) if len(offsets) == 2 else 1), BYTES_AT_ONCE):
                    part = data[skipped:skipped + BYTES_AT_ONCE + length - 1] if len(offsets) == 2 else data
                    text, key, digest, begin, end, places = keyed_runs(
                        part, np.array([0, len(part)]) if len(offsets) == 2 else offsets, length)
                    at, begin, end = pa.array(text + row), begin + skipped, end + skipped
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(at), batch.column(1).take(at),
                         *map(pa.array, (key, digest, begin, end, places))], names)

    return (texts.where(F.octet_length("text") >= length)
            .mapInArrow(cut, ", ".join(f"{name} bigint" for name in names)))


def _run_texts(texts: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """The bytes of each run in ``runs``, cut from its document."""
    wanted = runs.groupBy("doc_id", "version").agg(F.collect_list(F.struct(
        "key", "digest", "begin", "end", "copies", "spread")).alias("runs"))

    def cut(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                text = batch.column(0)[row].as_buffer()
                runs = batch.column(1)[row].values
                begin, end = runs.field("begin").to_numpy(), runs.field("end").to_numpy()
                bytes_ = memoryview(text)
                yield pa.RecordBatch.from_arrays(
                    [runs.field("key"), runs.field("digest"), pa.array(end - begin), runs.field("copies"),
                     runs.field("spread"),
                     pa.array([bytes_[a:b + length - 1] for a, b in zip(begin.tolist(), end.tolist(), strict=True)],
                              pa.binary())], ["key", "digest", "starts", "copies", "spread", "bytes"])

    return (texts.join(wanted, ["doc_id", "version"]).select(F.col("text").cast("binary"), "runs")
            .mapInArrow(cut, "key bigint, digest bigint, starts bigint, copies bigint, spread boolean, "
                             "bytes binary"))


def _stretches(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marked.view(np.int8), [0]])))
    return edges[::2], edges[1::2]


def _repeats_by_suffix_array(runs: DataFrame, length: int) -> DataFrame:
    """(key, digest, low, high): the starts within each run whose strings start elsewhere too.

    A run that occurs several times enters twice.  Each array takes whole keys, up to about two megabytes
    of text at a time.
    """

    def compare(rows: list[tuple]) -> pa.RecordBatch:
        """``rows`` are (key, digest, starts, text)."""
        data = np.frombuffer(b"".join(r[3] for r in rows), np.uint8)
        offsets = np.concatenate([[0], np.cumsum([len(r[3]) for r in rows])])
        low, high = _stretches(repeated_positions(
            data, offsets, np.array([r[2] for r in rows], np.int64), length))
        run = np.searchsorted(offsets, low, "right") - 1
        ids = np.array([r[:2] for r in rows], np.int64)[run]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[:, 0]), pa.array(ids[:, 1]), pa.array(low - offsets[run]),
             pa.array(high - offsets[run])], ["key", "digest", "low", "high"])

    def sort(batches):
        held, size, before = [], 0, None
        for row in (row for part in small_batches(batches) for row in zip(
                *(c.to_pylist() for c in part.columns), strict=True)):
            if row[:2] == before:
                continue
            if size >= BYTES_PER_ARRAY and row[0] != before[0]:
                yield compare(held)
                held, size = [], 0
            before, twice = row[:2], min(row[3], 2)
            held += [(*row[:3], row[4])] * twice
            size += len(row[4]) * twice
        if held:
            yield compare(held)

    return (runs.select("key", "digest", "starts", "copies", "bytes").repartition("key")
            .sortWithinPartitions("key", "digest")
            .mapInArrow(sort, "key bigint, digest bigint, low bigint, high bigint").distinct())


def _repeats_by_digest(runs: DataFrame, length: int) -> DataFrame:
    """The same for keys with too many different runs: every string is counted by itself."""

    def strings(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                key, digest, n, copies, text = (c[row].as_py() for c in batch.columns)
                found = [hashlib.blake2b(text[i:i + length], digest_size=16).digest() for i in range(n)]
                same = [pa.array(np.full(n, x, np.int64)) for x in (key, digest, copies)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), *same, pa.array(np.arange(n))],
                    ["string", "key", "digest", "copies", "low"])

    found = (runs.select("key", "digest", "starts", "copies", "bytes").dropDuplicates(["key", "digest"])
             .mapInArrow(strings, "string binary, key bigint, digest bigint, copies bigint, low bigint"))
    again = found.groupBy("string").agg(F.sum("copies").alias("n")).where("n > 1").select("string")
    return (found.join(again, "string", "left_semi")
            .select("key", "digest", "low", (F.col("low") + 1).alias("high")))


def _joined_stretches(found: DataFrame) -> DataFrame:
    """(key, digest, inside): one row per run, with its stretches (low, high) in order and adjoining ones joined.

    A run that many texts hold thus meets one row, however many of its strings repeat.
    """
    before = Window.partitionBy("key", "digest").orderBy("low").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("key", "digest").orderBy("low").rowsBetween(Window.unboundedPreceding, 0)
    new = F.coalesce((F.col("low") > F.max("high").over(before)).cast("int"), F.lit(1))
    return (found.withColumn("new", new).withColumn("stretch", F.sum("new").over(so_far))
            .groupBy("key", "digest", "stretch").agg(F.min("low").alias("low"), F.max("high").alias("high"))
            .groupBy("key", "digest").agg(F.sort_array(F.collect_list(F.struct("low", "high"))).alias("inside")))


def words_as_letters(texts: DataFrame) -> DataFrame:
    """The same texts with ``LETTERS`` ASCII characters for each word, 42 bits of its hash."""

    def code(batches):
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(2)):
                words, bounds = word_hashes(data, offsets)
                letters = words.view("u1").reshape(-1, 8)[:, :LETTERS] & 127
                coded = pa.StringArray.from_buffers(
                    len(bounds) - 1, pa.py_buffer((bounds * LETTERS).astype("i4")), pa.py_buffer(letters.tobytes()))
                same = [batch.column(c).slice(row, len(coded)) for c in (0, 1)]
                yield pa.RecordBatch.from_arrays([*same, coded], ["doc_id", "version", "text"])

    return texts.mapInArrow(code, "doc_id bigint, version bigint, text string")


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, version, spans): where strings of ``length`` bytes start that also start elsewhere.

    ``spans`` are (low, high) ranges of byte positions, in no order; texts without any have no row.
    """
    runs = write_table(text_runs(texts, length), "text-runs")
    again = runs.groupBy("key").agg(F.sum("places").alias("n")).where("n > 1").select("key")
    shared = write_table(runs.join(again, "key", "left_semi"), "shared-runs")
    different = (shared.groupBy("key", "digest").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "version", "begin", "end")).alias("at"))
        .select("key", "digest", "copies", "at.*"))
    size = F.sum((F.col("end") - F.col("begin") + length - 1) * F.least("copies", F.lit(2)))
    many = (different.groupBy("key").agg(size.alias("bytes")).where(F.col("bytes") > BYTES_PER_ARRAY)
            .select("key", F.lit(True).alias("spread")))
    chosen = (different.join(many, "key", "left")
              .withColumn("spread", F.coalesce("spread", F.lit(False))))
    cut = write_table(_run_texts(texts, chosen, length), "run-texts")
    found = (_repeats_by_suffix_array(cut.where("not spread"), length)
             .unionByName(_repeats_by_digest(cut.where("spread"), length)))
    inside = write_table(_joined_stretches(found), "repeats")
    moved = F.transform("inside", lambda at: F.struct(
        (F.col("begin") + at["low"]).alias("low"), (F.col("begin") + at["high"]).alias("high")))
    return (shared.join(inside, ["key", "digest"]).select("doc_id", "version", moved.alias("spans"))
            .groupBy("doc_id", "version").agg(F.array_distinct(F.flatten(F.collect_list("spans"))).alias("spans")))


def covered_stretches(low: np.ndarray, high: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The maximal (begin, end) runs of bytes that strings starting in [low, high) cover."""
    order = np.argsort(low)
    low, high = low[order], np.maximum.accumulate(high[order] + length - 1)
    new = np.append(True, low[1:] > high[:-1]) if len(low) else np.zeros(0, bool)
    last = np.append(new[1:], True) if len(low) else new
    return low[new], high[last]


def _word_stretches(text: bytes, low: np.ndarray, high: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The (begin, end) bytes in ``text`` of repeated passages, from the spans of their letters."""
    low, high = -(-low // LETTERS), -(-high // LETTERS)
    whole = low < high
    first, last = covered_stretches(low[whole], high[whole], words)
    begins, ends = _stretches(~WHITE[np.frombuffer(text, np.uint8)])
    return begins[first], ends[last - 1]


def _without(text: bytes, found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[bytes, int]:
    """``text`` without the (begin, end) stretches in ``found``, and the number of cuts."""
    if not found:
        return text, 0
    begin, end = covered_stretches(*map(np.concatenate, zip(*found, strict=True)), 1)
    return b"".join(text[a:b] for a, b in zip(
        [0, *end.tolist()], [*begin.tolist(), len(text)], strict=True)), len(begin)


def remove_repeats(docs: DataFrame, length: int = LENGTH, words: int | None = None) -> DataFrame:
    """(row, kept, rest, n_bytes, n_removed, n_spans): ``row`` has the columns of ``docs`` but the text, and
    ``kept`` is what stays of that, as bytes.

    ``rest`` is what stays if repeated passages of ``words`` words go as well, however short; without
    ``words`` it is null.  The numbers are those of ``kept``.  A null id is taken as 0, for equal texts have
    equal spans.
    """
    texts = identified(docs).fillna(0, "doc_id")
    spans = repeated_spans(texts, length).withColumnRenamed("spans", "_spans")
    if words:
        # Stored first: in one stage with the search, each task would need a second Python process.
        letters = write_table(words_as_letters(texts), "words-as-letters")
        spans = spans.join(repeated_spans(letters, words * LETTERS)
                           .withColumnRenamed("spans", "_letters"), ["doc_id", "version"], "full")
    else:
        spans = spans.withColumn("_letters", F.lit(None).cast(spans.schema["_spans"].dataType))
    spans = spans.withColumnsRenamed({"doc_id": "_id", "version": "_version"})
    text = F.coalesce("text", F.lit(""))

    def remove(batches):
        for batch in small_batches(batches):
            rows = []
            for row in range(batch.num_rows):
                text, found = batch.column(1)[row].as_py(), []
                spans, letters = ((x.values.field("low").to_numpy(), x.values.field("high").to_numpy())
                                  if x.is_valid else None for x in (batch.column(2)[row], batch.column(3)[row]))
                if spans:
                    found.append(covered_stretches(*spans, length))
                kept, cuts = _without(text, found)
                rest = kept if words else None
                if letters:
                    rest, _ = _without(text, [*found, _word_stretches(text, *letters, words)])
                rows.append((kept, rest, len(text), len(text) - len(kept), cuts))
            if rows:
                kept, rest, *numbers = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(kept, pa.binary()), pa.array(rest, pa.binary()),
                     *(pa.array(x, pa.int64()) for x in numbers)],
                    ["row", "kept", "rest", "n_bytes", "n_removed", "n_spans"])

    rows = (docs.join(spans, (F.coalesce(docs["doc_id"].cast("bigint"), F.lit(0)) == spans["_id"])
                      & (F.xxhash64(text) == spans["_version"]), "left")
            .select(F.struct(*(docs[c] for c in docs.columns if c != "text")).alias("row"),
                    text.cast("binary").alias("text"), "_spans", "_letters"))
    return rows.mapInArrow(remove, T.StructType([
        rows.schema["row"], T.StructField("kept", T.BinaryType()), T.StructField("rest", T.BinaryType()),
        *(T.StructField(name, T.LongType()) for name in ("n_bytes", "n_removed", "n_spans"))]))


def without_repeats(docs: DataFrame, words: int | None = None) -> DataFrame:
    """``docs`` with repeated passages of 400 bytes, or of ``words`` words if given, cut from the texts;
    ``n_chars``, if there, is counted anew.

    A character that a cut leaves incomplete becomes a replacement character.
    """
    text = F.make_valid_utf8(F.coalesce("rest", "kept").cast("string"))
    new = {"text": text, "n_chars": F.char_length(text).cast("bigint")}
    return remove_repeats(docs, words=words).select(*(
        new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere in 400 bytes or more, and a digest of the rest.

    ``text`` is what stays once shorter passages of over 50 words that occur more than once are cut too.
    """
    return remove_repeats(documents(spark, data_dir).select("doc_id", "text"), words=51).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("rest").cast("string")).alias("text"))
