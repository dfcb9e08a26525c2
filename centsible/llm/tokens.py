"""Byte-level BPE encoding inside Spark tasks, from a public vocabulary's rank file."""

from __future__ import annotations

import base64
import functools
import os

# Pre-token rule of the 50k byte-level vocabularies: contractions, words, numbers, other
# signs, white space. Possessive repeats give the same split and never backtrack, so a
# megabyte of blanks is no problem.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def read_ranks(tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The vocabulary's rank file (under 1 MB), read once by the caller and shipped to the tasks.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


@functools.lru_cache(maxsize=2)
def encoder(ranks: bytes):
    """Function from a text to its list of ids; built once per Python worker.

    Strings that look like special tokens are ordinary text.
    """
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=table, special_tokens={}).encode_ordinary
