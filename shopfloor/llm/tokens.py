"""Byte-level BPE token ids from a public rank file."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken

# The added token of the rank files; its id follows the last rank.
END_OF_TEXT = "<|endoftext|>"
# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space too long for the split pattern's look-ahead, by Unicode's definition.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def default_rank_file() -> str:
    """The English rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def load_encoding(rank_file: str) -> tiktoken.Encoding:
    """The encoding of ``rank_file``, loaded once in each Python worker."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: max(ranks.values()) + 1})


def _text_ids(encoding: tiktoken.Encoding, text: str, special: bool) -> list[int]:
    """Ids of ``text``, with long white space cut out where the split pattern would cut it.

    The pattern leaves the last character of white space to the word that follows.
    """
    plain = (lambda part: encoding.encode(part, allowed_special="all")) if special else encoding.encode_ordinary
    ids: list[int] = []
    done = 0
    for run in _LONG_SPACE.finditer(text):
        ids += plain(text[done : run.start()])
        is_last = run.end() == len(text) or special and text.startswith(END_OF_TEXT, run.end())
        done = run.end() if is_last else run.end() - 1
        ids += encoding._encode_single_piece(text[run.start() : done])
    return ids + plain(text[done:]) if done else plain(text)


def encode(encoding: tiktoken.Encoding, text: str | None, end_id: int, dtype: str = "<u4", special: bool = False) -> np.ndarray:
    """Ids of ``text`` followed by ``end_id``; a null text has no ids of its own.

    The string of the added token is ordinary text, or with ``special`` that token.
    """
    return np.array([*_text_ids(encoding, text or "", special), end_id], dtype=dtype)
