"""Predict the language of documents with a recurrent network over their bytes.

The network is trained on pieces of a bounded number of labelled documents per language.  Texts are
cut into segments, every byte of which gets a probability per language, and a document's probabilities
are the means over its bytes.

A null text, or one without letters, is ``und`` with score 0, and so is every text when there is no
labelled document to learn from.  Repeated rows all keep their row.  An empty table gives no rows.
Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.gru import SEGMENT, ByteTagger
from shelfcast.llm.shingles import text_blocks
from shelfcast.llm.storage import documents

UNKNOWN = "und"
#: Bound of the training sample: about this many documents per language, a piece of each.
DOCUMENTS_PER_LANGUAGE = 500
PIECE_CHARS = 512
SEQUENCES = 1024


def _segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(segments, bounds): each text's bytes in rows of ``SEGMENT``, the last filled up with spaces."""
    counts = -(-np.diff(offsets) // SEGMENT)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    out = np.full(bounds[-1] * SEGMENT, ord(" "), np.uint8)
    shift = np.repeat(bounds[:-1] * SEGMENT - offsets[:-1], np.diff(offsets))
    out[np.arange(len(data)) + shift] = data
    return out.reshape(-1, SEGMENT), bounds


def train_tagger(labelled: DataFrame) -> tuple[list[str], ByteTagger | None]:
    """The languages found in ``labelled`` (doc_id, text, lang), and a network that tells them apart.

    Only the bounded sample reaches the Spark driver.
    """
    labelled = labelled.where("lang is not null and length(text) > 0")
    counts = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    by_chance = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / F.lit(1 << 30)
    start = F.pmod(F.xxhash64("doc_id", F.lit("piece")),
                   F.greatest(F.char_length("text") - PIECE_CHARS, F.lit(1)).cast("bigint")).cast("int")
    sample = (labelled.join(F.broadcast(counts), "lang")
              .where(by_chance * F.col("n") < DOCUMENTS_PER_LANGUAGE)
              .select("lang", F.substring("text", start + 1, F.lit(PIECE_CHARS)).alias("text"))
              .orderBy("lang", "text").toArrow())
    texts, languages = sample.column("text").combine_chunks(), sample.column("lang").to_pylist()
    known = sorted(set(languages))
    if not known:
        return [], None
    segments, labels = [], []
    for first, data, offsets in text_blocks(texts):
        found, bounds = _segments(data, offsets)
        segments.append(found)
        labels.append(np.repeat([known.index(x) for x in languages[first:first + len(offsets) - 1]], np.diff(bounds)))
    labels = np.concatenate(labels)
    share = np.bincount(labels)[labels]
    even = np.random.default_rng(0).choice(len(labels), len(labels), p=1 / share / len(known))
    tagger = ByteTagger(len(known))
    tagger.train(np.concatenate(segments)[even], labels[even])
    return known, tagger


def text_probabilities(tagger: ByteTagger, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The mean probabilities over each text's bytes; zero for an empty one."""
    segments, bounds = _segments(data, offsets)
    lengths = np.full(len(segments), SEGMENT)
    ends = bounds[1:][np.diff(bounds) > 0] - 1
    sizes = np.diff(offsets)
    lengths[ends] = (sizes[sizes > 0] - 1) % SEGMENT + 1
    sums = [np.zeros((0, len(tagger.weights["out"])))]
    for first in range(0, len(segments), SEQUENCES):
        found = tagger.probabilities(np.ascontiguousarray(segments[first:first + SEQUENCES].T))
        within = np.arange(SEGMENT)[:, None] < lengths[first:first + SEQUENCES]
        sums.append(np.einsum("tcn,tn->nc", found, within.astype(np.float32)))
    total = np.concatenate([np.zeros((1, sums[0].shape[1])), np.cumsum(np.concatenate(sums), axis=0)])
    return (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(sizes, 1)[:, None]


def predict_languages(docs: DataFrame, known: list[str], tagger: ByteTagger | None) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs``."""
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))

    def predict(batches):
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1), 1 << 20):
                n = len(offsets) - 1
                names, scores = np.full(n, UNKNOWN, object), np.zeros(n)
                if tagger:
                    found = text_probabilities(tagger, data, offsets)
                    some = batch.column(2).slice(row, n).to_numpy(zero_copy_only=False)
                    names[some] = np.array(known, object)[found[some].argmax(axis=1)]
                    scores[some] = np.clip(found[some].max(axis=1), 0, 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n), pa.array(names, pa.string()), pa.array(scores)],
                    ["doc_id", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("bigint"), "text", letters.alias("letters"))
            .mapInArrow(predict, "doc_id bigint, lang_pred string, score double"))


def held_out() -> Column:
    """Whether a document is kept from training: a third of them, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of the labelled ones."""
    docs = documents(spark, data_dir)
    known, tagger = train_tagger(docs.where(~held_out()))
    return predict_languages(docs, known, tagger).withColumn("held_out", held_out())
