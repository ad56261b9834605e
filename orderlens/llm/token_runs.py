"""Words and punctuation of many texts as arrays, found by the class of each byte."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SPACE, WORD, SIGN = 0, 1, 2

# Bytes over 127 belong to letters outside ASCII, or to signs that are rare next to them.
_KIND = np.full(256, SIGN, np.uint8)
_KIND[:33] = SPACE
_KIND[127] = SPACE
_KIND[128:] = WORD
for _span in (b"09", b"AZ", b"az"):
    _KIND[_span[0] : _span[1] + 1] = WORD


@dataclass
class Runs:
    """Maximal runs of word bytes or of sign bytes; ``doc`` is the text that each lies in."""

    start: np.ndarray
    end: np.ndarray
    kind: np.ndarray
    doc: np.ndarray


def token_runs(data: np.ndarray, bounds: np.ndarray) -> Runs:
    """All runs of the texts that lie between the ``bounds`` of ``data``."""
    kind = _KIND[data]
    change = np.zeros(len(data) + 1, bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[bounds] = True
    at = np.flatnonzero(change)
    start, end = at[:-1], at[1:]
    token = kind[start] != SPACE
    start, end = start[token], end[token]
    return Runs(start, end, kind[start], np.searchsorted(bounds, start, "right") - 1)


def counter(flags: np.ndarray) -> np.ndarray:
    """Running count of ``flags`` from 0, so that a difference counts those of a stretch."""
    return np.concatenate([[0], np.cumsum(flags)])
