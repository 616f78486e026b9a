"""Token ids from a byte-level BPE tokenizer file.

The ids are those of the tokenizers library, which the file is made for.  Most
texts are left to tiktoken, which is several times faster; the library itself
encodes those that tiktoken can't or would encode differently.
"""

from __future__ import annotations

import json
import re
from functools import cached_property

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level BPE cuts a text before merging: contractions, letters, digits, other signs, white space.
_CUT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: tiktoken fails at about a million blanks in a row.
LONG_BLANK = 100_000


def _ranks(definition: str) -> dict[bytes, int]:
    """The vocabulary of a byte-level tokenizer file as bytes.  The file writes
    each byte as one visible character: printable Latin-1 as itself, the
    others as the characters from 256 on, in order."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}
    content = json.loads(definition)
    special = {token["content"] for token in content["added_tokens"]}
    return {bytes(map(byte_of.__getitem__, t)): n for t, n in content["model"]["vocab"].items() if t not in special}


class Encoder:
    """Encodes texts to unsigned 32-bit ids.  ``definition`` is
    the content of a byte-level tokenizer's JSON file.  Tokens added to its
    vocabulary, such as control strings, get their own ids inside a text."""

    def __init__(self, definition: str):
        self._definition = definition
        self._added = [token["content"] for token in json.loads(definition)["added_tokens"]]
        self._merge = tiktoken.Encoding("file", pat_str=_CUT, mergeable_ranks=_ranks(definition), special_tokens={})

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of one text; null counts as empty."""
        text = text or ""
        if any(token in text for token in self._added) or self._has_long_blank(text):
            return np.array(self._whole.encode(text, add_special_tokens=False).ids, np.uint32)
        return self._merge.encode_to_numpy(text)

    @cached_property
    def _whole(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @staticmethod
    def _has_long_blank(text: str) -> bool:
        return len(text) >= LONG_BLANK and any(len(m[0]) >= LONG_BLANK for m in re.finditer(r"\s+", text))
