"""Byte-level BPE token ids of whole texts, with a cache of words.

The vocabulary's split pattern never lets a token cross from one word into the
single space before the next, so a text can be cut before every space that has
a non-space character on both sides and each piece encoded on its own.  Most
words recur, so their ids come from a cache; only new words are encoded.  The
tokens added to the vocabulary, such as ``<|endoftext|>``, have ids of their own
wherever they stand in a text.
"""

from __future__ import annotations

import base64
import functools
import json
import os
import re
from array import array

import numpy as np
import tiktoken

VOCABULARY = "byte_bpe_50k.tiktoken"
ADDED_TOKENS = "byte_bpe_50k.json"
END_OF_TEXT = 1
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CACHED_WORDS = 250_000
# White space other than the space and the line feed.
_RARE_SPACE = re.compile("[\t\r\x0b\x0c\x1c-\x1f\x85\xa0  -     　]")
_CUT = re.compile(r"(?<=\S)(?= \S)")


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class _Words(dict):
    """Token ids of a space and a word, encoded when first asked for."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = array("I", self.encode(" " + word)).tobytes()
        return ids


def added_tokens(path: str) -> dict[str, int]:
    """The ids of the tokens that a tokenizer's JSON file adds to its vocabulary."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    # The list stands before the vocabulary, which would take much memory to parse.
    start = re.search(r'"added_tokens"\s*:\s*', text).end()
    added, _ = json.JSONDecoder().raw_decode(text, start)
    for token in added:
        # A text may be cut at any single space, so no token may depend on one.
        if re.search(r"\s", token["content"]) or token["lstrip"] or token["rstrip"] or token["single_word"]:
            raise ValueError(f"added token {token['content']!r} depends on the text around it or has white space")
    return {token["content"]: token["id"] for token in added}


class Encoder:
    """Encodes with a file of base64 tokens and ranks, and the ids of ``added`` tokens."""

    def __init__(self, path: str, added: dict[str, int]):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encode = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._words = _Words(self._encode)
        self._added = added
        self._at_added = re.compile(f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True)))})")

    def encode(self, text: str) -> np.ndarray:
        """The text's ids as unsigned 32-bit numbers."""
        if any(token in text for token in self._added):
            parts = self._at_added.split(text)
            return np.concatenate([np.array([self._added[p]], np.uint32) if i % 2 else self._ordinary(p) for i, p in enumerate(parts)])
        return self._ordinary(text)

    def _ordinary(self, text: str) -> np.ndarray:
        if not text:
            return np.empty(0, np.uint32)
        if "  " in text or " \n" in text or "\n " in text or text[0] == " " or text[-1] == " " or _RARE_SPACE.search(text):
            return np.array([i for piece in _CUT.split(text) for i in self._encode(piece)], np.uint32)
        if len(self._words) > _CACHED_WORDS:
            self._words.clear()
        first, *rest = text.split(" ")
        return np.frombuffer(array("I", self._encode(first)).tobytes() + b"".join(map(self._words.__getitem__, rest)), np.uint32)


@functools.lru_cache(maxsize=1)
def encoder(folder: str | None = None) -> Encoder:
    """The encoder of this Python process, which keeps its cache from task to task."""
    path = vocabulary_path(folder)
    return Encoder(path, added_tokens(os.path.join(os.path.dirname(path), ADDED_TOKENS)))
