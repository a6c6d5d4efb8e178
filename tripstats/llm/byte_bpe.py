"""Byte-level BPE ids of whole texts, with a cache of the words met so far."""

from __future__ import annotations

import json
from array import array
import re

#: How byte-level BPE cuts a text into pieces before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """Encodes text with a ``tokenizers`` byte-level BPE file.

    A single space followed by anything but white space always starts a new piece, so such
    texts are cut there and each distinct word is encoded once; other texts are encoded
    whole. The cache is emptied when it holds ``most_words``, which bounds its memory and
    changes no result.
    """

    def __init__(self, path: str, most_words: int = 400_000):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in piece): i for piece, i in content["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        for token in self.special:
            ranks.pop(token.encode(), None)
        self.bpe = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.loose = re.compile(r" \s")
        self.words: dict[str, bytes] = {}
        self.most_words = most_words

    def ids(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if self.cut and self.cut.search(text):
            return b"".join(self.special[part].to_bytes(4, "little") if part in self.special else self._plain(part)
                            for part in self.cut.split(text))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        if self.loose.search(text):
            return self._encoded(text)
        first, *rest = text.split(" ")
        words = self.words
        if len(words) > self.most_words:
            words.clear()
        for word in rest:
            if word not in words:
                words[word] = self._encoded(" " + word)
        return self._encoded(first) + b"".join([words[word] for word in rest])

    def _encoded(self, text: str) -> bytes:
        return array("I", self.bpe.encode_ordinary(text)).tobytes()
