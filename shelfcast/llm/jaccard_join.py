"""Groups of documents whose sets of word shingles have a high Jaccard similarity.

The join is exact.  Documents with equal sets count as one.  The others meet in tiles: documents of
fitting sizes that share one of their leading shingles, in an order that puts common shingles last.
Two sets similar enough must share a leading shingle.  Bitmaps of hashed shingles then bound the
overlap of a pair from above, and the pairs that remain have their sorted shingle arrays intersected.
Tiles are divided by size bands so narrow that similar sets lie in the same or in neighbouring ones.

Large groups of near copies are joined first, through one member per shared shingle, so that tiles only
pair documents that are not yet known to belong together.

A null or empty text, or one without words, has an empty set and is linked with nothing.  Texts with
fewer words than a shingle have one shingle.  A document is an id with a text: rows that repeat both are
one document, different texts under one id or without an id are several.  All rows keep their row.  An
empty table gives no rows.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components
from shelfcast.llm.shingles import shingle_sets
from shelfcast.llm.storage import documents
from shelfcast.session import write_table

SHINGLE_WORDS = 5
SIMILARITY = (4, 5)
COMMON_BITS = 24
COMMON_IN_TASK = 4


def _identity() -> Column:
    """One number for a document's id and text, also where the id is null."""
    return F.xxhash64(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")))


def _bitmap(found: np.ndarray) -> bytes:
    """One bit per hash bucket, set when an odd number of shingles falls into it; the number of
    buckets is the power of two from the set's size on."""
    buckets = max(64, 1 << (len(found) - 1).bit_length())
    odd = np.bincount((found & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets) & 1
    return np.packbits(odd.astype(bool), bitorder="little").tobytes()


def _fold(found: np.ndarray) -> np.ndarray:
    """The same for 256 buckets, as four integers."""
    odd = np.bincount((found & np.uint64(255)).astype(np.int64), minlength=256) & 1
    return np.packbits(odd.astype(bool)).view("i8")


def least_difference(x: bytes, y: bytes) -> int:
    """A lower bound on how many shingles two sets do not share, from their bitmaps alone."""
    a, b = np.frombuffer(x, "<u8"), np.frombuffer(y, "<u8")
    while len(a) != len(b):
        if len(a) < len(b):
            a, b = b, a
        a = a[:len(a) // 2] ^ a[len(a) // 2:]
    return int(np.bitwise_count(a ^ b).sum())


def sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per document the size, digest, bitmap, folded bitmap and four sample shingles of its set, and
    ``named``, its id in the corpus.

    Each task adds a row without document id whose ``common`` lists the hash buckets of shingles that
    several of its documents hold.
    """

    def sketch(batches):
        held = np.zeros(1 << COMMON_BITS, np.uint8)
        names = ["doc_id", "n_shingles", "digest", "bitmap", "samples", "folded", "common", "named"]
        types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()),
                 pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int64()]
        quarters = np.array([0, 1 << 62, 2 << 62, 3 << 62], np.uint64)
        for batch in batches:
            rows = []
            for row, found in shingle_sets(batch.column(1), shingle_words):
                if not len(found):
                    rows.append((row, 0, None, None, [], None))
                    continue
                at = (found >> np.uint64(64 - COMMON_BITS)).astype(np.int64)
                held[at] = np.minimum(held[at], COMMON_IN_TASK - 1) + 1
                first = np.minimum(np.searchsorted(found, quarters), len(found) - 1)
                rows.append((row, len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(),
                             _bitmap(found), np.unique(found[first]).view("i8"), _fold(found)))
            if rows:
                row, *columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)),
                     *(pa.array(c, t) for c, t in zip(columns, types[1:6], strict=True)),
                     pa.nulls(len(rows), types[6]), batch.column(2).take(pa.array(row))], names)
        yield pa.RecordBatch.from_arrays(
            [pa.array([x], t) for x, t in zip(
                [None, None, None, None, None, None, np.flatnonzero(held >= COMMON_IN_TASK), None],
                types, strict=True)], names)

    return docs.select("doc_id", "text", "named").mapInArrow(
        sketch, "doc_id bigint, n_shingles bigint, digest binary, bitmap binary, "
                "samples array<bigint>, folded array<bigint>, common array<int>, named bigint")


def common_buckets(sketched: DataFrame) -> np.ndarray:
    """Whether a hash bucket holds a common shingle: a fixed 2**24 flags, whatever the corpus."""
    words = (sketched.where(F.col("common").isNotNull()).select(F.explode("common").alias("at"))
             .groupBy(F.shiftright("at", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, at & 63)")).alias("bits")).toArrow())
    out = np.zeros((1 << COMMON_BITS) // 64, np.int64)
    out[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return out.view("u1")


def leading_shingles(docs: DataFrame, shingle_words: int, similarity: tuple[int, int],
                     common: np.ndarray) -> DataFrame:
    """(key, doc_id, group_id, n, rare, reach) for the shingles of which similar sets must share one.

    Of n shingles these are the first n - ceil(similarity * n) + 1, common ones last; ``rare`` of the n
    are not common, and ``reach`` is the place of the last leading one in the order of all shingles.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common)
    of, whole = similarity

    def lead(batches):
        for batch in batches:
            for row, found in shingle_sets(batch.column(1), shingle_words):
                n = len(found)
                if not n:
                    continue
                at = (found >> np.uint64(64 - COMMON_BITS)).astype(np.int64)
                often = (shared.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1
                first = np.argsort(often, kind="stable")[:n + (-of * n) // whole + 1]
                keys, reach = found[first], int(often[first[-1]]) << 62 | int(found[first[-1]]) >> 2
                same = [pa.array(np.full(len(keys), batch.column(c)[row].as_py(), "i8")) for c in (0, 2)]
                sizes = [pa.array(np.full(len(keys), x, "i8")) for x in (n, n - int(often.sum()), reach)]
                yield pa.RecordBatch.from_arrays([pa.array(keys.view("i8")), *same, *sizes],
                                                 ["key", "doc_id", "group_id", "n", "rare", "reach"])

    def gathered(batches):
        """Few large batches; a document has only some dozens of keys."""
        held, rows = [], 0
        for batch in lead(batches):
            held.append(batch)
            rows += batch.num_rows
            if rows >= 50_000:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, rows = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return docs.select("doc_id", "text", "group_id").mapInArrow(
        gathered, "key bigint, doc_id bigint, group_id bigint, n bigint, rare bigint, reach bigint")


def links_among(pairs: DataFrame, sketched: DataFrame, docs: DataFrame, shingle_words: int,
                similarity: tuple[int, int]) -> DataFrame:
    """The pairs (a, b) that are similar enough: bitmaps first, then the exact intersection."""
    of, whole = similarity

    def possible(batches):
        for batch in batches:
            a, b, n, m, x, y = (c.to_pylist() for c in batch.columns)
            keep = [(whole + of) * least_difference(x[i], y[i]) <= (whole - of) * (n[i] + m[i])
                    for i in range(len(a))]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    def similar(batches):
        for batch in batches:
            keep = []
            for (_, x), (_, y) in zip(shingle_sets(batch.column(2), shingle_words),
                                      shingle_sets(batch.column(3), shingle_words), strict=True):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(both > 0 and whole * both >= of * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    sized = sketched.select("doc_id", "n_shingles", "bitmap")
    text = docs.select("doc_id", "text")
    likely = (pairs.join(sized.toDF("a", "n", "x"), "a").join(sized.toDF("b", "m", "y"), "b")
              .where(f"{of} * greatest(n, m) <= {whole} * least(n, m)")
              .select("a", "b", "n", "m", "x", "y").mapInArrow(possible, "a bigint, b bigint"))
    return (write_table(likely, "likely-pairs")
            .join(text.toDF("a", "text_a"), "a").join(text.toDF("b", "text_b"), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(similar, "a bigint, b bigint"))


def tiles(keys: DataFrame, similarity: tuple[int, int]) -> DataFrame:
    """The rows of those keys that documents of different groups share.

    ``most`` bounds the shingles that a document has in common with those of other groups whose leading
    ones reach as far in the common order, up to ``reach``, or farther: they would lead with its leading
    shingles too, so the ones that no other group leads with are not shared.
    """
    of, whole = similarity
    several = (keys.groupBy("key").agg(F.min("group_id").alias("low"), F.max("group_id").alias("high"))
               .where("low < high").select("key"))
    return (keys.join(several, "key", "left_semi")
            .withColumn("shared", F.count("*").over(Window.partitionBy("doc_id")))
            .withColumn("most", F.expr(f"n - (n - ceil({of} * n / {whole}) + 1 - shared)")).drop("shared"))


def _can_link(similarity: tuple[int, int]) -> str:
    """Whether documents of ``n`` and ``m`` shingles can be similar enough: the bound of the one whose
    leading shingles reach less far holds for both."""
    of, whole = similarity
    shared = ("least(n, m, case when reach < reach_b then most when reach > reach_b then most_b "
              "else greatest(most, most_b) end)")
    return f"{whole} * {shared} >= {of} * (n + m - {shared})"


def pairs_in_bands(tiled: DataFrame, similarity: tuple[int, int]) -> DataFrame:
    """Each two rows of one key whose documents lie in the same size band or in neighbouring ones.

    The second document's columns follow as ``b``, ``h``, ``m``, ``most_b``, ``reach_b`` and ``other0`` to
    ``other3``.
    """
    of, whole = similarity
    # A hair wider than the ratio, for logarithms are rounded.
    banded = tiled.withColumn("band", F.floor(F.log("n") / float(np.log(whole / of) * (1 + 1e-9))))
    second = banded.select(
        "key", F.col("doc_id").alias("b"), F.col("group_id").alias("h"), F.col("n").alias("m"),
        F.col("most").alias("most_b"), F.col("reach").alias("reach_b"), F.col("band").alias("own_band"),
        *(F.col(f"bits{k}").alias(f"other{k}") for k in range(4)),
        F.explode(F.array("band", F.col("band") + 1)).alias("band"))
    return banded.join(second, ["key", "band"]).where("band > own_band or doc_id < b")


def without_repeated_rows(docs: DataFrame, sketched: DataFrame) -> DataFrame:
    """``docs`` with one row of each document; only the texts of documents with several rows are shuffled."""
    several = write_table(sketched.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id"),
                          "documents-with-repeated-rows")
    return docs.join(several, "doc_id", "left_anti").unionByName(
        docs.join(several, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def pairs_with_one(keys: DataFrame, similarity: tuple[int, int]) -> DataFrame:
    """Each document with one member of each of its keys, if that belongs to another group.

    The member is the one with the fewest rare shingles, which in a large group of near copies is the
    nearest to their common origin.
    """
    chosen = keys.groupBy("key").agg(F.min_by(
        F.struct(F.col("doc_id").alias("b"), F.col("group_id").alias("h"), F.col("n").alias("m"),
                 F.col("most").alias("most_b"), F.col("reach").alias("reach_b")),
        F.struct("rare", F.xxhash64("key", "doc_id"))).alias("one")).select("key", "one.*")
    return (keys.join(chosen, "key").where("group_id <> h").where(_can_link(similarity))
            .select(F.least("doc_id", "b").alias("a"), F.greatest("doc_id", "b").alias("b")).distinct())


def document_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    similarity: tuple[int, int] = SIMILARITY) -> DataFrame:
    """(identity, doc_id, n_shingles, first) for every row: ``first`` has the ``doc_id`` and ``identity`` of
    the document with the smallest id that links lead to; null ids come last.  ``similarity`` is a
    fraction, as (numerator, denominator)."""
    docs = docs.select(_identity().alias("doc_id"), "text", F.col("doc_id").cast("bigint").alias("named"))
    stored = write_table(sketches(docs, shingle_words), "sketches")
    sketched = stored.where("doc_id is not null").drop("common")
    in_order = F.struct(F.col("named").isNull().alias("unnamed"), F.col("named").alias("doc_id"),
                        F.col("doc_id").alias("identity"))
    classes = write_table(sketched.where("digest is not null").groupBy("digest")
                          .agg(F.min("doc_id").alias("doc_id"), F.min(in_order).alias("first")), "distinct-sets")
    single = sketched.join(classes, ["digest", "doc_id"], "left_semi").dropDuplicates(["doc_id"])
    docs = without_repeated_rows(docs, sketched)

    def linked(pairs: DataFrame) -> DataFrame:
        return write_table(links_among(pairs, single, docs, shingle_words, similarity), "links")

    def grouped(links: DataFrame) -> DataFrame:
        groups = connected_components(links).withColumnRenamed("id", "doc_id")
        return (classes.select("doc_id").join(groups, "doc_id", "left")
                .select("doc_id", F.coalesce("component_id", "doc_id").alias("group_id")))

    samples = single.select(F.explode("samples").alias("key"), "doc_id", F.col("doc_id").alias("group_id"),
                            F.col("n_shingles").alias("n"), F.col("n_shingles").alias("most"),
                            F.lit(0).alias("rare"), F.lit(0).alias("reach"))
    links = linked(pairs_with_one(samples, similarity))
    keys = write_table(
        leading_shingles(docs.select("doc_id", "text").join(grouped(links), "doc_id"),
                         shingle_words, similarity, common_buckets(stored)), "leading-shingles")
    tiled = write_table(tiles(keys, similarity), "tiles")
    links = links.unionByName(linked(pairs_with_one(tiled, similarity)))
    tiled = write_table(tiles(tiled.drop("group_id", "most").join(grouped(links), "doc_id"), similarity), "tiles")
    signed = tiled.join(single.select("doc_id", *(F.col("folded")[k].alias(f"bits{k}") for k in range(4))), "doc_id")
    of, whole = similarity
    differ = " + ".join(f"bit_count(bits{k} ^ other{k})" for k in range(4))
    pairs = (pairs_in_bands(signed, similarity).where("group_id <> h").where(_can_link(similarity))
             .where(f"{whole + of} * ({differ}) <= {whole - of} * (n + m)")
             .select(F.least("doc_id", "b").alias("a"), F.greatest("doc_id", "b").alias("b")).distinct())
    members = classes.join(write_table(grouped(links.unionByName(linked(pairs))), "groups"), "doc_id")
    firsts = write_table(members.groupBy("group_id").agg(F.min("first").alias("first")), "first-of-groups")
    return (sketched.join(members.select("digest", "group_id"), "digest", "left").join(firsts, "group_id", "left")
            .select(F.col("doc_id").alias("identity"), F.col("named").alias("doc_id"), "n_shingles",
                    F.coalesce("first", in_order).alias("first")))


def similar_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                   similarity: tuple[int, int] = SIMILARITY) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row: ``component_id`` is the smallest document id
    that links lead to, null if none of the documents has an id."""
    return document_groups(docs, shingle_words, similarity).select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group the one with the smallest id stays."""
    first = document_groups(docs).where("identity = first.identity").select("identity").distinct()
    name = "identity"
    while name in docs.columns:
        name += "_"
    return (docs.withColumn(name, _identity()).join(first.withColumnRenamed("identity", name), name, "left_semi")
            .dropDuplicates([name]).drop(name))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 over shingles of four words."""
    return similar_groups(documents(spark, data_dir), 4, (85, 100))
