"""The byte-level vocabulary, encoded by its fast reader wherever that reader can."""

from __future__ import annotations

import base64
import os
import re

import numpy as np

# Splits text into the parts that byte-pair merges work within (the vocabulary's own rule).
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
# The fast reader's pattern matching runs out of stack on some hundred thousand blanks in a row.
LONG_BLANKS = 100_000
BLANK_RUN = re.compile(r"(?<!\s)\s{%d}" % LONG_BLANKS)


def load_ranks(folder: str) -> dict[bytes, int]:
    """The bytes of every token of the vocabulary, with its id."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class ByteLevelEncoder:
    """Token ids of texts by the vocabulary of 50,257 ids in ``folder``.

    Texts with a very long run of blanks go through the slower reader, which gives the
    same ids and needs no stack.
    """

    def __init__(self, folder: str, ranks: dict[bytes, int] | None = None):
        import tiktoken

        ranks = ranks or load_ranks(folder)
        self.folder = folder
        self.fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks,
                                      special_tokens={END_OF_TEXT: len(ranks)})
        self.slow = None

    def encode(self, text: str, special: bool = False) -> np.ndarray:
        """Ids of ``text``; with ``special``, its end-of-text strings are that one id."""
        if len(text) >= LONG_BLANKS and BLANK_RUN.search(text):
            return self.encode_slowly(text, special)
        return self.fast.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())

    def encode_slowly(self, text: str, special: bool) -> np.ndarray:
        if self.slow is None:
            from tokenizers import Tokenizer

            self.slow = Tokenizer.from_file(os.path.join(self.folder, "byte_bpe_50k.json"))
        self.slow.encode_special_tokens = not special
        return np.array(self.slow.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
