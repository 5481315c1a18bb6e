"""Byte-level BPE in tasks: a rank file shipped to the executors and a cache of words.

A space followed by anything but white space always starts a pre-token, so a text can be encoded in
pieces cut there; the pieces repeat, and most are found in the cache.
"""

from __future__ import annotations

import base64
from array import array

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

# How a text is split before merging, as the tokenizer files' description states it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CACHED_WORDS = 800_000
CACHED_LENGTH = 40


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte sequences and their ranks from a file of base64 and number per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


class _Unsplittable(Exception):
    """A piece that begins with white space: the cut before it may not start a pre-token."""


class WordEncoder(dict):
    """Ids of texts as bytes of the array type ``code``, with the words met so far kept."""

    def __init__(self, ranks: dict[bytes, int], code: str = "H"):
        super().__init__()
        # The special token is never used, but a search for none at all stops at every character.
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks,
                                          special_tokens={"<|unused|>": max(ranks.values()) + 1})
        self.code = code

    def direct(self, text: str) -> bytes:
        return array(self.code, self.encoding.encode_ordinary(text)).tobytes()

    def whole(self, text: str) -> np.ndarray:
        """The ids of a text without the cache, which is faster where many words are rare."""
        return self.encoding.encode_to_numpy(text, disallowed_special=())

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise _Unsplittable
        ids = self.direct(" " + word)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        first, *others = text.split(" ")
        try:
            return self.direct(first) + b"".join(map(self.__getitem__, others))
        except _Unsplittable:
            return self.direct(text)


_encoders: dict[tuple[int, str], WordEncoder] = {}


def encoder(ranks: Broadcast, code: str = "H") -> WordEncoder:
    """This worker's encoder for broadcast ranks, made once."""
    key = (id(ranks.value), code)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(ranks.value, code)
    return _encoders[key]


def share_ranks(spark: SparkSession, path: str) -> Broadcast:
    return spark.sparkContext.broadcast(read_ranks(path))
