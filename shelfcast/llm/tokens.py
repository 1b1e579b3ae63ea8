"""Token ids of whole texts, encoded word by word with a memory of words already seen."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

END_ID = 1
VOCABULARY = "word_bpe_49k.json"
CHARS_AT_ONCE = 2_000_000
# Letters, then signs other than the apostrophe, which may begin a contraction.
_WORD_AND_STOP = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@[-`{-~]*)")


def byte_letters() -> dict[str, int]:
    """The byte behind each letter in a vocabulary: printable bytes stand for themselves, others follow 255."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


_LETTER_OF_BYTE = {b: letter for letter, b in byte_letters().items()}


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class WordEncoder(dict):
    """Encode texts with a vocabulary whose tokens never span white space.

    Such a vocabulary gives a text the ids of its space-separated parts, one after the other, so
    each different part is encoded once and looked up afterwards.  The vocabulary ignores case and
    parts letters from punctuation, so a word followed by signs takes the ids of the lower-case
    word and of the signs.  A part is remembered when it comes a second time, for many never do.  The
    memory is emptied when it holds ``max_words`` parts; a part longer than ``max_chars`` is encoded anew
    each time.
    """

    def __init__(self, path: str, max_words: int = 500_000, max_chars: int = 64):
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._max_words, self._max_chars = max_words, max_chars
        self._met = bytearray(1 << 22)  # by hash, whether a part has come before

    def __missing__(self, word: str) -> bytes:
        ids = self._encode(word)
        place = hash(word) % len(self._met)
        if not self._met[place]:
            self._met[place] = 1
        elif len(word) <= self._max_chars:
            if len(self) >= self._max_words:
                self.clear()
                self._met = bytearray(len(self._met))
            self[word] = ids
        return ids

    def _encode(self, word: str) -> bytes:
        parts = _WORD_AND_STOP.fullmatch(word)
        if parts:
            plain, stop = parts[1].lower(), parts[2]
            if stop or plain != word:
                return self[plain] + (self[stop] if stop else b"")
            if not word.isascii():
                word = word.encode().decode("latin-1").translate(_LETTER_OF_BYTE)
            ids = [t.id for t in self._model.tokenize(word)]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode_documents(self, texts: Iterable[str | None]) -> Iterable[np.ndarray]:
        """The ids of each text followed by the end id.

        Texts are taken a few megabytes at a time, and each different part of these is looked up once.
        """
        held, size = [], 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size >= CHARS_AT_ONCE:
                yield from self._encode_together(held)
                held, size = [], 0
        if held:
            yield from self._encode_together(held)

    def _encode_together(self, texts: list[str]) -> Iterable[np.ndarray]:
        parts = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "), " ")
        different = parts.values.dictionary_encode()
        ids = [*map(self.__getitem__, different.dictionary.to_numpy(zero_copy_only=False))]
        begins = np.append(0, np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)) // 4))
        in_order = pa.LargeListArray.from_arrays(
            pa.array(begins), pa.array(np.frombuffer(b"".join(ids), "<u4"))).take(different.indices)
        values, bounds = in_order.values.to_numpy(), in_order.offsets.to_numpy()[parts.offsets.to_numpy()]
        for begin, end in pairwise(bounds.tolist()):
            yield np.append(values[begin:end], np.uint32(END_ID))


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This process's encoder for a vocabulary file; its memory lasts over tasks."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
