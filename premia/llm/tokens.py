"""Fast, exact encoding with byte-level BPE vocabularies of the ``tokenizers`` library.

Both encoders give the ids that ``Tokenizer.from_file(path).encode(text,
add_special_tokens=False)`` gives; the merges run in ``tiktoken`` on the same vocabulary.
Encoders are kept for as long as a Python worker lives, since reading a file takes longer
than encoding many texts.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

BYTE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORD_PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
CACHED_WORDS = 400_000
_KEPT: dict[tuple[str, str], object] = {}


def kept(kind, path: str):
    """The encoder of this kind for a vocabulary file, made once in each process."""
    if (kind.__name__, path) not in _KEPT:
        _KEPT[kind.__name__, path] = kind(path)
    return _KEPT[kind.__name__, path]


def ranks(path: str, end: bytes = b"") -> tuple[dict[bytes, int], dict[str, int]]:
    """Ids by bytes, and special tokens; ``end`` stands for the mark of a word's end.

    The files write bytes that don't print as characters from U+0100 on.
    """
    with open(path, encoding="utf-8") as file:
        data = json.load(file)
    special = {t["content"]: t["id"] for t in data["added_tokens"]}
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    found = {}
    for token, i in data["model"]["vocab"].items():
        if token not in special:
            ends = bool(end) and token.endswith("</w>")
            found[bytes(byte[c] for c in (token[:-4] if ends else token)) + end * ends] = i
    return found, special


def latin(text: str) -> bool:
    """Whether all characters are below U+0100; much faster than a pattern."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class ByteEncoder:
    """Byte-level BPE that keeps every byte of a text."""

    def __init__(self, path: str):
        merges, special = ranks(path)
        self.coder = tiktoken.Encoding("bytes", pat_str=BYTE_PATTERN, mergeable_ranks=merges, special_tokens=special)

    def encode(self, text: str) -> list[int]:
        return self.coder.encode(text, allowed_special="all")

    def decode(self, ids: list[int]) -> bytes:
        return self.coder.decode_bytes(ids)


class WordEncoder(dict):
    """BPE with word ends, lower case, white space dropped.

    No token spans white space, so a text's ids are those of its words in a row, and each
    word is encoded once while it stays in this dict.
    """

    SEPARATORS = "\x1c\x1d\x1e\x1f"  # white space to str.split() alone
    NEW = re.compile("[^\0-\u052f\u2000-\u206f]")  # characters on which the libraries may differ

    def __init__(self, path: str):
        super().__init__()
        self.library = Tokenizer.from_file(path)
        merges, _ = ranks(path, end=b"\xff")
        self.coder = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=merges, special_tokens={})._core_bpe

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        if self.NEW.search(word):
            ids = self.library.encode(word, add_special_tokens=False).ids
        elif word.isalpha():
            ids = self.piece(word)
        elif word[:-1].isalpha():  # a word and its punctuation
            ids = None
            packed = self[word[:-1]] + self[word[-1]]
        else:
            ids = [i for part in WORD_PATTERN.findall(word) for i in self.piece(part)]
        if ids is not None:
            packed = array("I", ids).tobytes()
        self[word] = packed
        return packed

    def piece(self, part: str) -> list[int]:
        return self.coder.encode_single_piece(part.encode() + b"\xff")

    def packed(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if "<|" in text or any(c in text for c in self.SEPARATORS):  # special tokens, or rare separators
            return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        text = unicodedata.normalize("NFC", text)
        if latin(text) or not self.NEW.search(text):
            return b"".join(map(self.__getitem__, text.replace("\u03a3", "\u03c3").lower().split()))
        # Lower case of new letters is left to the library.
        words = (w if self.NEW.search(w) else w.replace("\u03a3", "\u03c3").lower() for w in text.split())
        return b"".join(map(self.__getitem__, words))
