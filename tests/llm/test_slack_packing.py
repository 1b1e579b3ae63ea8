"""Packing without padding, against brute-force subset sums and exact round trips.  The texts are made up."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfcast.llm.byte_tokens import byte_vocabulary_path, encode_document
from shelfcast.llm.slack_packing import SlackPacker, fullest_multiset, pack_full

TEXTS = [(3, "Hello, world! It's  odd\tspacing\n\n \n x's"), (1, None), (2, ""), (9, "Ünïcode … 😀 <|endoftext|> ÀÉ \xa0 \x85 1½"),
         (5, "Long words, " * 900), (5, "Long words, " * 900), (None, "no id"), (7, "x" * 5000), (8, " " * 3000 + "\n" * 9)]


def library_ids(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def best_sum(lengths, capacity):
    """The largest sum within the capacity that holds the longest length."""
    first, *others = sorted(lengths, reverse=True)
    sums = {first}
    for length in others:
        sums |= {s + length for s in sums if s + length <= capacity}
    return max(sums)


@pytest.mark.parametrize("seed", range(40))
def test_multisets_come_as_close_as_brute_force(seed):
    rng = random.Random(seed)
    capacity = rng.choice([10, 64, 97])
    lengths = [rng.randrange(1, capacity) for _ in range(rng.randrange(1, 9))] * rng.choice([1, 3])
    counts = Counter(lengths)
    used = fullest_multiset(counts, capacity)
    assert all(0 < n <= counts[length] for length, n in used.items()) and max(lengths) in used
    assert sum(length * n for length, n in used.items()) == best_sum(lengths, capacity)


@pytest.mark.parametrize("seed", range(10))
def test_sequences_are_full_or_powers_of_two(seed):
    rng = random.Random(seed)
    lengths = [rng.choice([1, 7, 33, rng.randrange(1, 400)]) for _ in range(rng.randrange(200))]
    packer, placed = SlackPacker(128), []
    for i, length in enumerate(lengths):
        placed += packer.add(i, length)
        if packer.waiting > 1000:
            placed += packer.fill(500)
    placed += packer.finish()
    sizes = Counter()
    for _, _, length, sequence, offset in placed:
        assert offset == sizes[sequence]
        sizes[sequence] += length
    assert all(size <= 128 and size & size - 1 == 0 for size in sizes.values())
    assert sum(size < 128 for size in sizes.values()) <= 7
    for i, length in enumerate(lengths):
        pieces = sorted(p[1:3] for p in placed if p[0] == i)
        assert [start for start, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) == length


def test_ids_equal_those_of_the_vocabulary_s_own_library():
    for _, text in TEXTS:
        assert encode_document(byte_vocabulary_path(), text).tolist() == library_ids(text)


def test_packed_pieces_give_every_document_back(spark):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in TEXTS], "doc_id int, text string, ids string, length int")
    rows = pack_full(docs.repartition(2), byte_vocabulary_path(), 512, waiting=1000).collect()
    expected = Counter((i, n) for i, t in TEXTS for n in library_ids(t))
    assert Counter((r.doc_id, n) for r in rows for n in r.ids) == expected
    for doc, text in TEXTS:
        if doc != 5:
            pieces = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start)
            assert [n for r in pieces for n in r.ids] == library_ids(text)
            assert {r.doc_tokens for r in pieces} == {len(library_ids(text))}
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id] and r.length == len(r.ids)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        ends[r.sequence_id] += r.length
    assert all(n & n - 1 == 0 for n in ends.values())
    assert pack_full(docs.where("false"), byte_vocabulary_path()).count() == 0
