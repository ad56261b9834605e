"""Token ids of texts through a table of distinct chunks.

A chunk is a stretch of text that no token can cross the end of, such as a word with the white
space before it. Words repeat far more often than texts do, so each task segments a distinct
chunk once, keeps its ids in a table, and writes a text's ids by looking its chunks up in order.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import regex

# Characters with the Unicode property White_Space.
WHITE_SPACE = "\t-\r \x85\xa0  -     　"

Segment = Callable[[Sequence[str]], tuple[np.ndarray, np.ndarray]]


class _Numbering(dict):
    """Gives each new key the next number, and remembers the keys that are new."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        number = self[key] = len(self)
        self.new.append(key)
        return number


class ChunkTable:
    """Maps chunks to ids. ``segment`` turns distinct chunks into (all ids, ids per chunk).

    Once the table holds ``max_chunks``, it keeps the more used half of them before the next batch,
    which bounds its memory. Earlier uses then count half.
    """

    def __init__(self, split: Callable[[str], list[str]], segment: Segment, max_chunks: int = 450_000):
        self.split, self.segment, self.max_chunks = split, segment, max_chunks
        self.index = _Numbering()
        self.ids = np.empty(0, np.int32)
        self.start = np.empty(0, np.int64)
        self.length = np.empty(0, np.int64)
        self.uses = np.empty(0, np.int64)

    def _ids_of(self, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the chunks with these numbers one after the other, and where each chunk's end."""
        length = self.length[code]
        end = np.cumsum(length)
        place = np.arange(length.sum()) + np.repeat(self.start[code] - end + length, length)
        return self.ids[place], end

    def _forget_rare(self) -> None:
        keep = np.zeros(len(self.index), bool)
        keep[np.argsort(-self.uses, kind="stable")[: len(keep) // 2]] = True
        kept = list(compress(self.index, keep))
        self.index.clear()
        self.index.update(zip(kept, range(len(kept))))
        self.ids, end = self._ids_of(np.flatnonzero(keep))
        self.length, self.uses = self.length[keep], self.uses[keep] // 2
        self.start = end - self.length

    def _learn(self) -> None:
        ids, length = self.segment(self.index.new)
        self.index.new = []
        self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(length) - length])
        self.length = np.concatenate([self.length, length])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and the number of ids of each text."""
        if len(self.index) >= self.max_chunks:
            self._forget_rare()
        split = [self.split(t) for t in texts]
        chunks = list(chain.from_iterable(split))
        code = np.fromiter(map(self.index.__getitem__, chunks), np.int64, len(chunks))
        if self.index.new:
            self._learn()
        uses = np.bincount(code, minlength=len(self.index))
        uses[: len(self.uses)] += self.uses
        self.uses = uses
        ids, end = self._ids_of(code)
        bound = np.cumsum([0, *map(len, split)])
        return ids, np.diff(np.concatenate([[0], end])[bound])


# How byte-level BPE with its built-in pattern cuts text before it merges.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {**{b: chr(b) for b in shown}, **{b: chr(256 + i) for i, b in enumerate(hidden)}}


BYTE_SYMBOLS = _byte_symbols()


def _known_split(path: str) -> tuple[str, bool] | None:
    """The pattern of a tokenizer file's pieces and whether it lower-cases them, where it has a plain form."""
    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    normalizer, pre = parts["normalizer"], parts["pre_tokenizer"] or {}
    steps = [n["type"] for n in (normalizer or {}).get("normalizers", [])]
    if normalizer is None and pre.get("use_regex") and not pre["add_prefix_space"]:
        return BYTE_LEVEL_SPLIT, False
    if steps == ["NFC", "Replace", "Lowercase"] and pre.get("type") == "Sequence":
        split, *rest = pre["pretokenizers"]
        if split.get("behavior") == "Removed" and split["invert"] and [r.get("use_regex") for r in rest] == [False]:
            return split["pattern"]["Regex"], True
    return None


@lru_cache(maxsize=2)
def tokenizer_chunks(path: str, special_tokens: bool = True) -> ChunkTable:
    """Chunk table of a ``tokenizers`` JSON file; a Python worker keeps it from task to task.

    Gives the ids of ``encode(text, add_special_tokens=False)`` for tokenizers that split text at
    white space: a chunk is a word with all white space before it. Chunks of Latin text are cut into
    the tokenizer's own pieces, and a second table segments each distinct piece once; others go
    through the whole tokenizer. Without ``special_tokens``, their strings in a text are plain text.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = not special_tokens
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()] if special_tokens else []
    known = _known_split(path)
    find, lower = (regex.compile(known[0]).findall, known[1]) if known else (None, False)
    # Anything but Latin letters, digits, signs and white space, none of which combine with others
    odd = re.compile("|".join(["[^\\x00-\u024f]", *map(re.escape, special)])).search if known else bool

    def pieces(chunk: str) -> list[str]:
        return [chunk] if odd(chunk) else find(chunk.lower() if lower else chunk)

    def segment(parts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, ends = array("i"), array("q", [0])
        tokenize, encode = tokenizer.model.tokenize, tokenizer.encode
        for part in parts:
            if odd(part):
                ids.extend(encode(part, add_special_tokens=False).ids)
            else:
                ids.extend([t.id for t in tokenize(part.encode().decode("latin-1").translate(BYTE_SYMBOLS))])
            ends.append(len(ids))
        return np.array(ids, np.int32), np.diff(ends)

    chunk = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
    return ChunkTable(chunk.findall, ChunkTable(pieces, segment).encode)
