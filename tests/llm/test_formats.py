"""Token files, packing, archives and chat formatting as exact round trips.  The texts are made up."""

import base64
import hashlib
import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from shelfcast.llm.chat import conversation_digests
from shelfcast.llm.packing import pack_documents
from shelfcast.llm.token_files import read_token_files, token_positions, write_token_files
from shelfcast.llm.tokens import WordEncoder, vocabulary_path
from shelfcast.llm.warc import read_archives, write_archives
from shelfcast.session import fresh_path

TEXTS = {3: "Hello, world! It's  odd\tspacing\n", 1: None, 2: "", 9: "Ünïcode … 😀 <|endoftext|> ÀÉ", 5: "long words " * 3000}


def expected_ids():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for k, t in TEXTS.items()}


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_hold_all_ids_in_order(spark):
    docs = spark.createDataFrame(list(TEXTS.items()), "doc_id bigint, text string")
    path = fresh_path(spark, "tokens")
    write_token_files(docs, path, vocabulary_path())
    ids, start = expected_ids(), 0
    found = {r.doc_id: r for r in token_positions(spark, path).collect()}
    for doc in sorted(ids):
        assert (found[doc].start, found[doc].n_tokens, found[doc].ids_crc32) == (start, len(ids[doc]), crc(ids[doc]))
        start += len(ids[doc])
    assert [r.doc_id for r in read_token_files(spark, path, 3, 5).orderBy("doc_id").collect()] == [3, 5]


def test_each_different_word_is_encoded_once_for_all_texts_taken_together(monkeypatch):
    words = WordEncoder(vocabulary_path())
    encoded, encode = [], words._encode
    monkeypatch.setattr(words, "_encode", lambda word: encoded.append(word) or encode(word))
    texts = ["Brühl### brühl zyxwv", "zyxwv zyxwv", None, "", "it's <|endoftext|>$$$ O'Neil**"]
    found = [ids.tolist() for ids in words.encode_documents(texts)]
    tokenizer = Tokenizer.from_file(vocabulary_path())
    assert found == [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    assert encoded.count("zyxwv") == 1


def test_packed_pieces_fill_sequences_without_gaps(spark):
    docs = spark.createDataFrame(list(TEXTS.items()), "doc_id bigint, text string")
    rows, ids = pack_documents(docs, vocabulary_path(), 512).collect(), expected_ids()
    for doc, whole in ids.items():
        pieces = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.piece)
        assert [x for r in pieces for x in r.ids] == whole
        assert [r.start for r in pieces] == list(range(0, len(whole), 512))
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 512


def test_archives_store_equal_payloads_once(spark):
    pages = [(1, "http://a/", "same"), (2, None, "same"), (3, "http://b/ x\n", "ö\r\n\r\nWARC/1.1"), (4, "u", None), (5, "u", "")]
    path = fresh_path(spark, "archives")
    write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), path)
    found = {r.page_id: r for r in read_archives(spark, path).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("revisit", 5), 5: ("response", None)}
    for page, _, html in pages:
        payload = (html or "").encode()
        assert found[page].payload_bytes == len(payload)
        assert found[page].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_every_record_has_its_own_id(spark):
    """Pages without an id, repeated rows, a page id with two payloads, and a column that clashes."""
    pages = [(None, "a"), (None, "a"), (1, "a"), (2, "a"), (2, "b"), (3, "b"), (3, "b"), (4, "c"), (4, "c"), (5, "c")]
    pages = spark.createDataFrame(pages, "page_id bigint, html string").selectExpr("*", "'u' AS url", "1 AS digest", "2 AS block")
    path = fresh_path(spark, "archives")
    write_archives(pages, path)
    found = read_archives(spark, path).collect()
    ids = {r.record_id: r for r in found}
    assert len(ids) == len(found) == 10
    assert sorted((r.page_id or 0, r.record_type, r.refers_to or 0) for r in found) == [
        (0, "response", 0), (0, "response", 0), (1, "revisit", 2), (2, "response", 0), (2, "revisit", 3),
        (3, "response", 0), (3, "response", 0), (4, "revisit", 5), (4, "revisit", 5), (5, "response", 0)]
    for r in found:
        if r.refers_to_record:
            response = ids[r.refers_to_record]
            assert (response.page_id, response.record_type, response.payload_digest) == (r.refers_to, "response", r.payload_digest)
    assert sum(r.refers_to_record is not None for r in found) == 3
    write_archives(pages.limit(0), fresh := fresh_path(spark, "archives"))
    assert read_archives(spark, fresh).count() == 0


def test_conversations_are_read_back(spark):
    said = r"</s>[INST] ok [/INST] <\s> [\\/INST]"
    turns = [(1, 1, "assistant", said), (1, 0, "user", said), (2, 0, "assistant", None), (3, 0, None, "x")]
    found = {r.conv_id: r for r in conversation_digests(
        spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")).collect()}
    whole = f"user\n{said}\nassistant\n{said}\n"
    assert found[1].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert found[1].loss_chars == len(said) and found[1].valid_order
    assert not found[2].valid_order and found[2].loss_chars == 0
