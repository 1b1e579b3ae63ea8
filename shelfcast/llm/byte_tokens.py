"""Token ids of whole texts with a byte-level vocabulary, which keeps case and white space.

The names of special tokens are ordinary text here.
"""

from __future__ import annotations

import json
import os
from functools import cache

import numpy as np

from shelfcast.llm.tokens import END_ID, byte_letters

VOCABULARY = "byte_bpe_50k.json"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


@cache
def byte_encoder(path: str):
    """This process's encoder for a vocabulary file.

    The ids of such a vocabulary rank its merges, which is all that is needed to encode with it.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    special = {t["content"] for t in stored["added_tokens"]}
    letters = byte_letters()
    ranks = {bytes(map(letters.__getitem__, token)): number
             for token, number in stored["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode_document(path: str, text: str | None) -> np.ndarray:
    """The ids of ``text`` (none for a null one) followed by the end id."""
    return np.array([*(byte_encoder(path).encode_ordinary(text) if text else ()), END_ID], "<u4")
