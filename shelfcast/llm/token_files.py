"""Token ids of a corpus as ORC files, ordered by document id.

Each file holds one range of document ids, ascending.  ORC stores the ids with integer run-length
encoding, keeps minima and maxima for every stripe and row group, and a Bloom filter on the
document id, so a reader of some documents skips the files, stripes and row groups without them,
and stripes are read in parallel.

Null texts and empty texts have only the end id.  An empty table gives a folder without documents.
Repeated document ids keep all their rows.  Columns other than those named are ignored.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.storage import documents, running_start
from shelfcast.llm.tokens import encoder, vocabulary_path
from shelfcast.session import fresh_path


def encode_texts(docs: DataFrame, vocabulary: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """(doc_id, ids): each document's token ids with the end id, in the order of the input."""

    def encode(batches):
        words = encoder(vocabulary)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = list(words.encode_documents(part.column(1).to_pylist()))
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype("i4")
                values = np.concatenate(ids).astype("i4")
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))],
                    ["doc_id", "ids"])

    return (docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column))
            .mapInArrow(encode, "doc_id bigint, ids array<int>"))


def write_token_files(docs: DataFrame, path: str, vocabulary: str, files: int | None = None) -> None:
    """Encode whole texts and write them under ``path`` in ascending order of document id."""
    spark = docs.sparkSession
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select("doc_id", "text").repartitionByRange(files, "doc_id")
               .sortWithinPartitions("doc_id"))
    (encode_texts(ordered, vocabulary).write
     .option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true")
     .option("compression", "zstd").orc(path))


def read_token_files(spark: SparkSession, path: str, first_id: int | None = None,
                     last_id: int | None = None) -> DataFrame:
    """(doc_id, ids) of the documents in an id range, by default all; the range reaches the scan."""
    stored = spark.read.schema("doc_id bigint, ids array<int>").orc(path)
    if first_id is not None:
        stored = stored.where(F.col("doc_id") >= first_id)
    if last_id is not None:
        stored = stored.where(F.col("doc_id") <= last_id)
    return stored


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """Per document: how many ids the files hold before it, how many it has, and their checksum.

    Each file is summed on its own.  Only one total per file is put in order to find where the
    file starts in the whole sequence.
    """

    def sums(batches):
        for batch in batches:
            lists = batch.column(2)
            offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<u4")
            crc = [zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(offsets).astype("i8")),
                 pa.array(crc, pa.int64())], ["file", "doc_id", "n_tokens", "ids_crc32"])

    rows = (read_token_files(spark, path)
            .select(F.col("_metadata.file_name").alias("file"), "doc_id", "ids")
            .mapInArrow(sums, "file string, doc_id bigint, n_tokens bigint, ids_crc32 bigint"))
    # Range-partitioned writing numbers the files by their range of document ids.
    totals = rows.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    starts = running_start(totals, "file", "file", "n")
    before = (Window.partitionBy("file").orderBy("doc_id", "ids_crc32", "n_tokens")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("inside", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
            .join(starts, "file")
            .select("doc_id", (F.col("part_start") + F.col("inside")).alias("start"),
                    "n_tokens", "ids_crc32"))


def corpus_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and report every document's place, read from the files."""
    path = fresh_path(spark, "token-files")
    write_token_files(documents(spark, data_dir), path, vocabulary_path())
    return token_positions(spark, path)
