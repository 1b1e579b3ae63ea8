"""Find documents that hold benchmark items, whole or in rearranged parts.

Documents and items that share a run of five words become candidates.  Greedy string tiling then
covers the item with the longest common word sequences that do not overlap, wherever they stand in
the document, so a passage whose sentences changed places is caught as well.  A document is
contaminated by an item when the tiles cover at least four fifths of the item's words.

An item is sought through its rarest shingles only, so many as an item that is covered must share
with the document; a phrase that many items have in common pairs nothing.  Null and empty texts match
nothing, and items with fewer than five words match as a whole.  Repeated documents and items count
once in the pairs found.  Empty tables give no rows.  Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.shingles import text_blocks, window_hashes, word_hashes
from shelfcast.llm.storage import documents, identified, keep_versions, read_table
from shelfcast.session import write_table

TILE_WORDS = 5
COVERAGE = (4, 5)
FILTER_BITS = 24


def _common_length(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    different = a[:n] != b[:n]
    return int(different.argmax()) if different.any() else n


def _matches(text: np.ndarray, item: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """(length, at in text, at in item) of the longest common runs from ``size`` words on.

    Words already covered are zero in ``text`` and one in ``item``, and so match nothing.
    """
    if len(text) < size or len(item) < size:
        return []
    there, here = window_hashes(text, size), window_hashes(item, size)
    places: dict[int, list[int]] = {}
    for at, value in enumerate(here.tolist()):
        places.setdefault(value, []).append(at)
    out = []
    for a in np.flatnonzero(np.isin(there, here)).tolist():
        for b in places[int(there[a])]:
            if not (a and b and text[a - 1] == item[b - 1]):
                length = _common_length(text[a:], item[b:])
                if length >= size:
                    out.append((length, a, b))
    return sorted(out, key=lambda m: (-m[0], m[1], m[2]))


def covered_words(text: np.ndarray, item: np.ndarray, least: int = TILE_WORDS) -> int:
    """How many words of ``item`` greedy string tiling covers with runs of ``text``.

    The longest run free on both sides is marked first.  Runs are sought by length, from the whole
    item down to ``least`` words; where a marked run cuts into the next one, the search is repeated.
    """
    text, item = text | np.uint64(2), item | np.uint64(2)
    size, covered = max(least, len(item)), 0
    while True:
        again = False
        for length, a, b in _matches(text, item, size):
            if not (text[a:a + length].all() and (item[b:b + length] != 1).all()):
                again = True
                break
            text[a:a + length], item[b:b + length] = 0, 1
            covered += length
        if not again:
            if size == least:
                return covered
            size = max(least, size // 2)


def _words(text: pa.Array) -> list[np.ndarray]:
    out = []
    for _, data, offsets in text_blocks(text):
        words, bounds = word_hashes(data, offsets)
        out += [words[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
    return out


def item_shingles(items: DataFrame) -> DataFrame:
    """(shingle, item, words) for the shingles through which an item is sought.

    Tiles over ``COVERAGE`` of n words start at n * COVERAGE / TILE_WORDS shingles at least, so an
    item's most common shingles can be left out while their places stay below that number.  An item of
    fewer than ``TILE_WORDS`` words is one shingle.
    """

    def cut(batches):
        for batch in batches:
            for row, words in enumerate(_words(batch.column(1))):
                size = min(TILE_WORDS, max(1, len(words)))
                shingles, times = np.unique(window_hashes(words, size), return_counts=True)
                same = [pa.array(np.full(len(times), x, np.int64)) for x in (batch.column(0)[row].as_py(), len(words))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shingles.view("i8")), *same, pa.array(times)], ["shingle", "item", "words", "times"])

    of, whole = COVERAGE
    found = items.select("item", "text").mapInArrow(
        cut, "shingle bigint, item bigint, words bigint, times bigint")
    held = found.groupBy("shingle").agg(F.count("*").alias("items"))
    common_first = (Window.partitionBy("item").orderBy(F.desc("items"), "shingle")
                    .rowsBetween(Window.unboundedPreceding, 0))
    return (found.join(held, "shingle").withColumn("places", F.sum("times").over(common_first))
            .where(F.col("places") * TILE_WORDS * whole >= F.col("words") * of)
            .select("shingle", "item", "words"))


def _held_buckets(shingles: DataFrame) -> np.ndarray:
    """Flags of the hash buckets that hold a shingle: 2**24 bits, however many items there are."""
    at = F.shiftrightunsigned("shingle", 64 - FILTER_BITS)
    words = (shingles.select(F.shiftright(at, 6).cast("int").alias("word"), (at % 64).cast("int").alias("bit"))
             .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow())
    out = np.zeros((1 << FILTER_BITS) // 64, np.int64)
    out[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return np.unpackbits(out.view("u1"), bitorder="little").view(bool)


def candidate_pairs(texts: DataFrame, shingles: DataFrame) -> DataFrame:
    """(doc_id, version, item) that share one of the shingles through which the item is sought."""
    held = texts.sparkSession.sparkContext.broadcast(np.packbits(_held_buckets(shingles)))
    sizes = [r.size for r in shingles.select(F.least("words", F.lit(TILE_WORDS)).alias("size")).distinct().collect()]

    def seek(batches):
        flags = np.unpackbits(held.value).view(bool)
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(2)):
                words, bounds = word_hashes(data, offsets)
                for size in sizes:
                    found = window_hashes(words, size)
                    at = np.flatnonzero(flags[(found >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
                    text = np.searchsorted(bounds, at, "right") - 1
                    inside = at + size <= bounds[text + 1]
                    row = pa.array(text[inside] + first)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(row), batch.column(1).take(row),
                         pa.array(found[at[inside]].view("i8"))], ["doc_id", "version", "shingle"])

    return (texts.mapInArrow(seek, "doc_id bigint, version bigint, shingle bigint")
            .join(shingles.select("shingle", "item"), "shingle").select("doc_id", "version", "item").distinct())


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, version, item_id, item_words, covered) for each document and item that it contains.

    ``benchmark`` has ``item_id`` and ``text``; ``version`` is the text's ``xxhash64``.
    """
    of, whole = COVERAGE
    texts = identified(docs)
    named = benchmark.select("item_id", F.xxhash64("text").alias("item"), "text").where("text is not null")
    items = named.select("item", "text").dropDuplicates(["item"])
    shingles = write_table(item_shingles(items), "benchmark-shingles")
    pairs = write_table(candidate_pairs(texts, shingles), "contamination-candidates")

    def tile(batches):
        for batch in batches:
            counts = [(len(item), covered_words(text, item, min(TILE_WORDS, max(1, len(item))))) for text, item in zip(
                _words(batch.column(3)), _words(batch.column(4)), strict=True)]
            words, covered = np.array(counts, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(words), pa.array(covered)],
                ["doc_id", "version", "item", "item_words", "covered"])

    sought = pairs.join(items.withColumnRenamed("text", "item_text"), "item").withColumnsRenamed(
        {"doc_id": "_id", "version": "_version"})
    return (texts.join(sought, texts["doc_id"].eqNullSafe(sought["_id"]) & (texts["version"] == sought["_version"]))
            .select("doc_id", "version", "item", "text", "item_text")
            .mapInArrow(tile, "doc_id bigint, version bigint, item bigint, item_words bigint, covered bigint")
            .where((F.col("item_words") > 0) & (whole * F.col("covered") >= of * F.col("item_words")))
            .distinct().join(named.select("item", "item_id").distinct(), "item")
            .select("doc_id", "version", "item_id", "item_words", "covered"))


def without_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item."""
    return keep_versions(docs, contaminated_documents(docs, benchmark), "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document that contains a benchmark item, with the item and how much of it was found."""
    return contaminated_documents(
        documents(spark, data_dir), read_table(spark, data_dir, "benchmark")).drop("version")
