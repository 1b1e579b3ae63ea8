"""Prepare a text corpus for training: filter, deduplicate, decontaminate and pack it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.decontaminate import without_contamination
from shelfcast.llm.jaccard_join import one_of_each_group
from shelfcast.llm.packing import pack_documents
from shelfcast.llm.quality import without_rejected
from shelfcast.llm.repeats import without_repeats
from shelfcast.llm.storage import documents, read_table
from shelfcast.llm.tokens import vocabulary_path
from shelfcast.session import write_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the fixed limits and are no outliers of their language and source."""
    return without_rejected(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with a Jaccard similarity of 0.8 over shingles of five words."""
    return one_of_each_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages of over 50 words, or of 400 bytes or more, that occur more than once."""
    return without_repeats(docs, words=51)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark table."""
    return without_contamination(docs, read_table(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids in pieces, each with its place in a sequence of 4,096 tokens."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("quality rules", quality_rules),
    ("n-gram Jaccard join", near_duplicates),
    ("suffix-array dedup", repeated_passages),
    ("benchmark decontamination", benchmark_decontamination),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written as Parquet and read again by the next."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
