"""Encodes whole texts with a tokenizer file, many at a time."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np

#: Unicode blanks beyond the ASCII ones; a text that holds any is encoded in one piece.
_WIDE_BLANK = re.compile("[\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200b\u2028\u2029\u202f\u205f\u2060\u3000\ufeff]")
#: A run of letters up to punctuation or a blank, or whatever stands before the next blank.
_PIECE = re.compile(r"[ \t-\r]*(?:[A-Za-z\xC0-\xD6\xD8-\xF6\xF8-\xFF]++(?=[ \t-\r!-/:-@\[-`{-~]|\Z)|[^ \t-\r]+)|[ \t-\r]+")


class _Numbered(dict):
    """Numbers new keys in the order of their first use and lists them in ``new``."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        self.new.append(key)
        self[key] = at = len(self)
        return at


class Encoder:
    """Token ids of texts, equal to encoding each text as a whole without special tokens.

    A byte-level tokenizer never joins a visible character with the blank after it, nor a letter with the
    punctuation after it, so a text can be cut there and each distinct piece encoded once. Other kinds of
    tokenizer get the whole text."""

    def __init__(self, path: str, remembered: int = 1_500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            kind = json.load(f)
        before = kind.get("pre_tokenizer") or {}
        self._cuts = (before.get("type") == "ByteLevel" and not before.get("add_prefix_space", True) and before.get("use_regex", True)
                      and not kind.get("normalizer") and all(not re.search(r"\s", t["content"]) and not t["lstrip"] and not t["rstrip"] and not t["single_word"]
                                                            for t in kind.get("added_tokens", [])))
        self.vocabulary = self._tokenizer.get_vocab_size(with_added_tokens=True)
        self._remembered, self._lengths = remembered, None
        self._forget()

    def _forget(self) -> None:
        self._known = _Numbered()
        self._ids, self._ends, self._used = np.zeros(1 << 20, np.uint32), np.zeros(1 << 18, np.int64), 0

    def _learn(self) -> None:
        """Encode the new pieces and append their ids."""
        first, self._known.new, new = len(self._known) - len(self._known.new), [], self._known.new
        found = [x.ids for x in self._tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        used = self._used + int(sizes.sum())
        while used > len(self._ids):
            self._ids = np.concatenate((self._ids, np.zeros_like(self._ids)))
        while len(self._known) >= len(self._ends):
            self._ends = np.concatenate((self._ends, np.zeros_like(self._ends)))
        self._ids[self._used : used] = np.fromiter(chain.from_iterable(found), np.uint32, used - self._used)
        self._ends[first + 1 : len(self._known) + 1] = self._used + np.cumsum(sizes)
        self._used = used

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.zeros(0, np.uint32)
        if not self._cuts or _WIDE_BLANK.search(text):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        if len(self._known) > self._remembered:
            self._forget()
        pieces = _PIECE.findall(text)
        at = np.fromiter(map(self._known.__getitem__, pieces), np.int64, len(pieces))
        if self._known.new:
            self._learn()
        begins, sizes = self._ends[at], self._ends[at + 1] - self._ends[at]
        shift = begins - np.concatenate(([0], np.cumsum(sizes)[:-1]))
        return self._ids[np.repeat(shift, sizes) + np.arange(int(sizes.sum()))]


    def byte_ends(self, text: str) -> np.ndarray:
        """Where each token ends, in bytes of the text; ``encode`` has the ids in the same order."""
        if self._cuts:  # a byte-level token has one letter for each byte
            if self._lengths is None:
                size = self.vocabulary
                self._lengths = np.array([len(self._tokenizer.id_to_token(i) or "") for i in range(size)], np.int64)
            return np.cumsum(self._lengths[self.encode(text)])
        width = np.concatenate(([0], np.cumsum([len(c.encode()) for c in text])))
        return width[[end for _, end in self._tokenizer.encode(text, add_special_tokens=False).offsets]].astype(np.int64)


@lru_cache(1)
def encoder(path: str) -> Encoder:
    """One encoder per Python worker, so that what it has learnt serves later batches too."""
    return Encoder(path)
