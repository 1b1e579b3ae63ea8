"""Quality rules, licence scans and language prediction.  All texts here are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from shelfcast.llm.gru import ByteTagger
from shelfcast.llm.language import held_out, predict_languages, train_tagger
from shelfcast.llm.licenses import NOTICES, NoticeIndex, find_notices
from shelfcast.llm.quality import judge_quality, without_rejected

SCHEMA = "doc_id bigint, text string, lang string, source string, version string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:], strict=False))
    times, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered))


def prose(rng, n):
    """``n`` made-up words in sentences of nine."""
    words = ["".join(rng.choices(["ba", "no", "ti", "ré", "lu", "ka", "sho"], k=rng.randint(1, 4))) for _ in range(n)]
    return " ".join(w.capitalize() + "." if k % 9 == 0 else w for k, w in enumerate(words))


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(1)
    texts = {k: prose(rng, rng.randint(60, 300)) for k in range(150)}
    texts |= {200: None, 201: "", 202: "  x\x0by\n\nx y\nx y", 203: "a b c " * 40, 204: "a a a a a",
              205: " ".join(w + "$$$" for w in prose(rng, 90).split()), 206: prose(rng, 4000)}
    rows = [(k, t, None if k % 50 == 0 else "en", "s", "v") for k, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[3]], SCHEMA)
    found = judge_quality(docs).collect()
    assert len(found) == len(rows) + 1
    for r in found:
        counts = brute_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
    assert {r.doc_id for r in found if not r.kept} == {200, 201, 202, 203, 204, 205}
    assert without_rejected(docs).count() == len(found) - 6
    assert judge_quality(docs.limit(0)).count() == 0


def test_small_sources_and_rare_languages_are_judged_too(spark):
    """Junk among few documents goes by estimates from the whole language, or from all documents."""
    rng = random.Random(2)

    junk = {k: " ".join(w + "$$$" for w in prose(rng, 120).split()) for k in (201, 203, 205)}
    small = {200: ("en", "small"), 201: ("en", "small"), 202: ("en", None), 203: ("en", None), 204: ("fr", "s"), 205: (None, None)}
    rows = [(k, junk.get(k) or prose(rng, rng.randint(60, 300)), *small.get(k, ("en", "large")), "v")
            for k in [*range(150), *small]]
    found = judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id for r in found if not r.kept} == {201, 203, 205}
    assert all(r.distance is not None for r in found)


def test_notices_are_found_also_when_changed(spark):
    filler = " ".join(f"w{k}" for k in range(500))
    header = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
              "and associated documentation papers")
    docs = spark.createDataFrame(
        [(1, f"{filler} Released under the MIT license {filler}"), (2, f"{filler}\n{header}"), (3, None), (4, ""),
         (5, filler), (6, "Licensed under CC BY-NC 4.0."), (7, "Released under the"), (8, "MIT License.")],
        "doc_id bigint, text string").coalesce(1)
    found = {(r.doc_id, r.license): (r.first_word, r.containment) for r in find_notices(docs).collect()}
    assert set(found) == {(1, "MIT"), (2, "MIT"), (6, "CC-BY-NC-4.0")}
    assert found[1, "MIT"] == (500, 1.0) and 0.8 <= found[2, "MIT"][1] < 1


def test_relatives_are_told_apart():
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public "
           "License as published by the Free Software Foundation; either version {} of the License, or later.")
    two = dict(NOTICES[::-1])["BSD-2-Clause"]
    three = max((text for name, text in NOTICES if name == "BSD-3-Clause"), key=len)
    texts = {gnu.format("General", 2): {"GPL-2.0"}, gnu.format("General", 3): {"GPL-3.0"},
             gnu.format("Lesser General", 3): {"LGPL-3.0"}, gnu.format("Affero General", 3): {"AGPL-3.0"},
             two: {"BSD-2-Clause"}, three: {"BSD-3-Clause"}, f"{two} x y z {three}": {"BSD-2-Clause", "BSD-3-Clause"},
             "It is licensed under the GNU Lesser General Public License, version 2.1.": {"LGPL-2.1"}}
    texts |= {text: {name} for name, text in NOTICES}
    data = [text.encode() for text in texts]
    found = NoticeIndex().find(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    names = [{name for text, name, _, _ in found if text == k} for k in range(len(data))]
    assert dict(zip(texts, names, strict=True)) == texts


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    tagger = ByteTagger(3, seed=1)
    tagger.weights = {k: w.astype(np.float64) for k, w in tagger.weights.items()}
    data, labels = rng.integers(0, 256, (7, 5)), rng.integers(0, 3, 5)
    found = tagger.gradients(data, labels)

    def loss():
        return -np.log(tagger.probabilities(data)[:, labels, np.arange(5)]).mean()

    for name, at in (("bytes", (1, data[2, 3])), ("forward", (0, 2)), ("backward", (5, 6)), ("out", (1, 2)), ("bias", (0, 0))):
        weight = tagger.weights[name]
        weight[at] += 0.01
        above = loss()
        weight[at] -= 0.02
        below = loss()
        weight[at] += 0.01
        assert abs(found[name][at] - (above - below) / 0.02) < 1e-4


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("length(text) > 100")
    known, tagger = train_tagger(docs.where(~held_out()))
    found = predict_languages(docs.where(held_out()), known, tagger).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0] > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 3"), (4, "a")], "doc_id bigint, text string")
    rows = {r.doc_id: r for r in predict_languages(odd, known, tagger).collect()}
    assert all(rows[k].lang_pred == "und" and rows[k].score == 0 for k in (1, 2, 3)) and rows[4].lang_pred in known
    assert train_tagger(docs.limit(0)) == ([], None)
    assert {r.lang_pred for r in predict_languages(odd, [], None).collect()} == {"und"}
