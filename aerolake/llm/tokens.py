"""Token ids of texts by a public byte-pair vocabulary, loaded once in each Python process."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import lru_cache, partial

import tiktoken

#: Splits a text into the pieces that the vocabulary's merges stay within.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

#: Recognised wherever a text has it. Its id follows the vocabulary's own.
END_MARK = "<|endoftext|>"


def default_vocabulary() -> str:
    """The byte-level vocabulary of 50,256 ids in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary in ``path``: a line for each token, base64 bytes and rank."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("text", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_MARK: len(ranks)})


def encoder(path: str) -> Callable[[str], list[int]]:
    """Gives the ids of a text by the vocabulary in ``path``. An ``END_MARK`` that a text quotes is one id."""
    return partial(encoding(path).encode, allowed_special="all")
