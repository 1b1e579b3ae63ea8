"""Jaccard groups, repeated passages and benchmark leaks against brute-force versions.

All texts here are made up for the tests.
"""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from shelfcast.llm import decontaminate, jaccard_join, repeats, shingles
from shelfcast.llm.jaccard_join import one_of_each_group, similar_groups
from shelfcast.llm.suffix_array import Strings, repeated_positions, suffix_order
from shelfcast.session import write_table

SCHEMA = "doc_id bigint, text string, key string, n bigint"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", 7) for i, t in texts], SCHEMA).repartition(3)


def prose(rng, words):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(words))


def near_copies():
    rng = random.Random(4)
    texts = [(0, None), (1, ""), (2, " \n"), (3, "one two"), (4, "One TWO"), (5, prose(rng, 3000))]
    for base in range(6):
        words = prose(rng, 80).split()
        for copy in range(6):
            changed = list(words)
            for _ in range(copy % 4):
                changed[rng.randrange(80)] = f"edit{rng.randrange(99)}"
            texts.append((100 * base + copy + 10, " ".join(changed)))
    return texts + [texts[-1]]


def brute_groups(texts, size, of, whole):
    sets = {}
    for doc, text in texts:
        words = (text or "").lower().split()
        grams = {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} or {tuple(words)} - {()}
        sets[doc] = grams
    group = {doc: doc for doc in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and whole * both >= of * len(sets[a] | sets[b]) and group[a] < group[b]:
                    group[b], changed = group[a], True
    return {doc: (len(sets[doc]), group[doc]) for doc in sets}


def test_groups_equal_brute_force(spark):
    texts = near_copies()
    found = similar_groups(table(spark, texts), 4, (85, 100)).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_groups(texts, 4, 85, 100)


@pytest.mark.parametrize("seed", range(3))
def test_longer_copies_join_their_original(spark, seed):
    """All copies in one task, so that the shingles they share count as common."""
    rng = random.Random(seed)
    original = prose(rng, 93)
    texts = [(0, original)] + [(k, f"{original} {prose(rng, 10)}") for k in range(1, 51)]
    found = similar_groups(table(spark, texts).coalesce(1), 4, (85, 100)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_groups(texts, 4, 85, 100)


def test_one_document_of_each_group_stays(spark):
    texts = near_copies()
    stays = {r.doc_id for r in one_of_each_group(table(spark, texts)).collect()}
    assert stays == {group for _, group in brute_groups(texts, 5, 4, 5).values()}
    assert one_of_each_group(table(spark, [])).count() == 0


def test_repeated_rows_cost_no_more_links_than_one(spark, monkeypatch):
    rng = random.Random(9)
    text = prose(rng, 100)
    docs = table(spark, [(1, text), (2, f"{text} more"), (3, prose(rng, 100))] * 200).withColumnRenamed("key", "identity")
    links = []
    monkeypatch.setattr(jaccard_join, "write_table", lambda df, name: (
        lambda stored: links.append(stored.count()) or stored if name in ("links", "likely-pairs", "tiles") else stored
    )(write_table(df, name)))
    stays = jaccard_join.one_of_each_group(docs)
    assert stays.columns == docs.columns
    assert sorted((r.doc_id, r.identity) for r in stays.collect()) == [(1, "x"), (3, "x")]
    assert max(links) <= 2 * 100


def test_texts_that_share_an_id_or_have_none_are_documents_of_their_own(spark):
    rng = random.Random(3)
    a, b, c, d = (prose(rng, 200) for _ in range(4))
    item = " ".join(d.split()[50:90])
    docs = table(spark, [(1, a), (1, b), (None, c), (None, d), (None, c), (2, f"{c} more"), (None, "")])
    assert Counter((r.doc_id, r.component_id) for r in similar_groups(docs).collect()) == {
        (1, 1): 2, (None, 2): 2, (2, 2): 1, (None, None): 2}
    stays = Counter((r.doc_id, r.text) for r in one_of_each_group(docs).collect())
    assert stays == Counter([(1, a), (1, b), (2, f"{c} more"), (None, d), (None, "")])
    items = spark.createDataFrame([(7, item)], "item_id bigint, text string")
    assert decontaminate.without_contamination(docs, items).count() == 6
    assert {r.text for r in repeats.without_repeats(docs).collect()} == {a, b, "", " more", d}


@pytest.mark.parametrize("depth", [1, 3, 9, 40])
def test_suffix_array_orders_and_finds_repeats(depth):
    rng = random.Random(depth)
    for _ in range(100):
        letters = rng.choice([b"a", b"ab", b"\x00a\xff"])
        pieces = [bytes(rng.choice(letters) for _ in range(depth + rng.randrange(20))) for _ in range(4)]
        data = np.frombuffer(b"".join(pieces), np.uint8)
        offsets = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])
        starts = np.array([len(p) - depth + 1 for p in pieces])
        order = suffix_order(data, offsets, starts, Strings(data, depth))
        strings = [data[i:i + depth].tobytes() for i in order]
        assert len(order) == starts.sum() and strings == sorted(strings)
        times = Counter(strings)
        assert set(np.flatnonzero(repeated_positions(data, offsets, starts, depth))) == {
            i for i, s in zip(order, strings, strict=True) if times[s] > 1}


def test_short_benchmark_items_match_as_a_whole(spark):
    docs = table(spark, [(1, "so Paris is it"), (2, "is Paris so"), (3, "one two three four"), (4, "one two"), (5, None)])
    items = spark.createDataFrame([(7, "Paris is"), (8, "one two three four"), (9, "two"), (10, " ")],
                                  "item_id bigint, text string")
    found = decontaminate.contaminated_documents(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.covered) for r in found) == [(1, 7, 2), (3, 8, 4), (3, 9, 1), (4, 9, 1)]


def brute_removal(texts, length):
    data = [(doc, (text or "").encode()) for doc, text in texts]
    times = Counter(t[k:k + length] for _, t in data for k in range(len(t) - length + 1))
    out = []
    for doc, text in data:
        gone = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - length + 1):
            if times[text[k:k + length]] > 1:
                gone[k:k + length] = True
        kept = bytes(b for b, g in zip(text, gone[:-1], strict=True) if not g)
        spans = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        out.append((doc, len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("bytes_per_array", [repeats.BYTES_PER_ARRAY, 600, 1])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, bytes_per_array):
    """With the smaller arrays, some or all keys are longer than one array."""
    monkeypatch.setattr(repeats, "BYTES_PER_ARRAY", bytes_per_array)
    monkeypatch.setattr(repeats, "BYTES_AT_ONCE", 150)
    rng = random.Random(8)
    shared = prose(rng, 40) + " é"
    texts = [(1, None), (2, ""), (3, "short"), (4, "ab" * 300), (5, prose(rng, 50)), (5, prose(rng, 50))]
    texts += [(k, f"{prose(rng, 20)} {shared[k % 7:]} {prose(rng, 9)}") for k in range(10, 20)]
    texts += [(30, texts[4][1]), (31, texts[7][1]), texts[8]]
    rows = repeats.remove_repeats(table(spark, texts), 100).collect()
    assert sorted((r.row.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest())
                  for r in rows) == brute_removal(texts, 100)


def test_a_run_has_one_row_however_many_of_its_strings_repeat(spark):
    found = [(1, 7, low, low + 1) for low in (3, 0, 1, 2, 9)] + [(1, 8, 4, 6), (2, 7, 0, 5), (2, 7, 1, 3), (2, 7, 4, 8)]
    rows = repeats._joined_stretches(spark.createDataFrame(found, "key long, digest long, low long, high long")).collect()
    assert sorted((r.key, r.digest, [tuple(x) for x in r.inside]) for r in rows) == [
        (1, 7, [(0, 4), (9, 10)]), (1, 8, [(4, 6)]), (2, 7, [(0, 8)])]


def test_texts_that_mirror_each_other_are_no_repeats(spark):
    """A sequence that never repeats itself thrice, and the one with its letters exchanged."""
    letters = ["ab"[bin(i).count("1") % 2] for i in range(1024)]
    texts = [(1, "".join(letters)), (2, "".join("ba"["ab".index(c)] for c in letters))]
    rows = repeats.remove_repeats(table(spark, texts), 700).collect()
    assert sorted((r.row.doc_id, r.n_removed) for r in rows) == [(r[0], r[2]) for r in brute_removal(texts, 700)]


def test_long_texts_leave_little_memory_behind():
    """Sections of a long text give the hashes of the whole, and nothing grows with its length."""
    rng = random.Random(1)
    text = pa.array([" ".join(rng.choice(["some", "Words", "über", "x" * 50]) for _ in range(1_000_000))])
    (_, data, offsets), = shingles.text_blocks(text)
    hashes, bounds = shingles.word_hashes(data, offsets)
    assert bounds.tolist() == [0, 1_000_000] and len(np.unique(hashes)) == 4
    assert sum(x.nbytes for x in shingles._known_powers()) < 5_000_000


def test_short_passages_of_many_words_leave_the_text_but_not_the_numbers(spark, tmp_path):
    rng = random.Random(4)
    short, long = (" ".join(rng.choice(["of", "a", "to", "in", "we", "it"]) for _ in range(n)) for n in (60, 250))
    texts = {1: f"one {short} two", 2: f"three {short}", 3: f"four {long}", 4: f"{long} five", 5: "a b c", 6: None}
    table(spark, texts.items()).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in repeats.texts_without_repeats(spark, str(tmp_path)).collect()}
    assert len(short) < 400 < len(long)
    assert {k: r.text.split() for k, r in rows.items()} == {
        1: ["one", "two"], 2: ["three"], 3: ["four"], 4: ["five"], 5: ["a", "b", "c"], 6: []}
    assert sorted((k, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for k, r in rows.items()) == brute_removal(
        list(texts.items()), 400)


def test_words_are_coded_in_a_stage_of_their_own(spark, monkeypatch):
    searched, search = [], repeats.repeated_spans
    monkeypatch.setattr(repeats, "repeated_spans", lambda texts, length: searched.append(texts) or search(texts, length))
    repeats.remove_repeats(table(spark, [(1, "one two three"), (2, "four")]), words=51)
    plans = [texts._jdf.queryExecution().executedPlan().toString() for texts in searched]
    assert len(plans) == 2 and not any("MapInArrow" in plan for plan in plans)


def test_texts_without_repeats_keep_their_columns(spark):
    docs = table(spark, [(1, "x" * 500), (2, None), (3, "kept")]).withColumnRenamed("key", "a key, with: marks")
    out = repeats.without_repeats(docs)
    assert out.columns == docs.columns
    assert {r.doc_id: r.text for r in out.collect()} == {1: "", 2: "", 3: "kept"}
    assert repeats.without_repeats(table(spark, [])).count() == 0


def test_passages_of_over_fifty_words_go_however_short(spark):
    rng = random.Random(5)
    long, short = (" ".join(rng.choice("abcdefgh") + str(rng.randrange(99)) for _ in range(n)) for n in (51, 50))
    wide = "é" * 200
    docs = table(spark, [(k, f"{k}a {long} {k}b {short} c{k} {wide} {k}d") for k in (1, 2)] + [(3, None)])
    kept = {r.doc_id: r.text for r in corpus_pipeline.repeated_passages(spark, docs, "").collect()}
    assert {k: t.split() for k, t in kept.items()} == {
        3: [], **{k: f"{k}a {k}b {short} c{k}{k}d".split() for k in (1, 2)}}


def brute_tiles(text, item, least):
    text, item, covered = list(text), list(item), 0
    while True:
        best = (0, 0, 0)
        for a in range(len(text)):
            for b in range(len(item)):
                k = 0
                while (a + k < len(text) and b + k < len(item) and text[a + k] is not None
                       and text[a + k] == item[b + k]):
                    k += 1
                best = max(best, (k, -a, -b))
        if best[0] < least:
            return covered
        k, a, b = best[0], -best[1], -best[2]
        text[a:a + k], item[b:b + k], covered = [None] * k, [-1] * k, covered + k


def test_tiling_equals_plain_greedy_search():
    rng = random.Random(2)
    for _ in range(60):
        item = [rng.randrange(rng.choice([2, 30])) for _ in range(rng.randrange(25))]
        text = item[10:] + [rng.randrange(30) for _ in range(4)] + item[:12]
        a, b = (np.array([(x + 1) << 40 for x in words], np.uint64) for words in (text, item))
        assert decontaminate.covered_words(a, b) == brute_tiles(text, item, 5)


def test_reordered_benchmark_items_are_found(spark):
    rng = random.Random(6)
    words = prose(rng, 40).split()
    moved = " ".join([*words[20:], "between", *words[:20]])
    half = " ".join(words[:20])
    docs = table(spark, [(1, f"{prose(rng, 30)} {moved} {prose(rng, 9)}"), (2, half), (3, None), (4, ""),
                         (5, prose(rng, 2000)), (6, " ".join(words)), (6, " ".join(words))])
    items = spark.createDataFrame([(7, " ".join(words)), (7, " ".join(words)), (8, None), (9, ""), (10, "a b")],
                                  "item_id bigint, text string")
    found = decontaminate.contaminated_documents(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.covered) for r in found) == [(1, 7, 40), (6, 7, 40)]
    assert sorted(r.doc_id for r in decontaminate.without_contamination(docs, items).collect()) == [2, 3, 4, 5]
    assert decontaminate.contaminated_documents(docs, items.limit(0)).count() == 0
