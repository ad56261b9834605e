"""Canonical length-limited Huffman codes over integer ids, coded and decoded by whole arrays."""

from __future__ import annotations

import numpy as np

CHECKPOINT_EVERY = 256  # ids between two stored bit offsets


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Bits per symbol of the shortest prefix code without a code over ``max_bits``.

    Symbols with count 0 get no code (length 0); a lone symbol gets one bit. Uses package-merge:
    of each level's sorted list of symbols and packages, the cheapest entries are bought, and a
    symbol's length is the number of levels on which it is bought.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} symbols do not fit codes of {max_bits} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weight = counts[order].astype(np.int64)
    levels, entries = [], weight
    is_symbol = np.ones(len(weight), bool)
    for _ in range(max_bits):
        levels.append(is_symbol)
        packages = entries[: len(entries) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([weight, packages])
        rank = np.argsort(both, kind="stable")
        entries, is_symbol = both[rank], rank < len(weight)
    buy = 2 * len(order) - 2
    for is_symbol in reversed(levels):
        symbols = int(is_symbol[:buy].sum())
        lengths[order[:symbols]] += 1
        buy = 2 * (buy - symbols)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes counted up in order of (length, symbol), so the lengths alone define them."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    bits = lengths[order].astype(np.int64)
    top = int(bits.max(initial=0))
    # each code takes 2^(top - bits) leaves of a full tree; a code is its first leaf, cut short
    leaves = np.int64(1) << (top - bits)
    codes = np.zeros(len(lengths), np.uint32)
    codes[order] = (np.cumsum(leaves) - leaves) >> (top - bits)
    return codes


class HuffmanCode:
    """Coder and decoder of one code, given by its code lengths per id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self.codes = canonical_codes(lengths)
        self.width = int(lengths.max(initial=1))
        if self.width > 24:
            raise ValueError("codes over 24 bits do not fit the decoder's window")
        # each id fills the stretch of the table whose indices begin with its code
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        run = np.int64(1) << (self.width - lengths[order].astype(np.int64))
        self.table = np.zeros(1 << self.width, np.int64)
        self.table[: run.sum()] = np.repeat(order << 5 | lengths[order], run)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Packed bits of ``ids`` and the bit offset of every ``CHECKPOINT_EVERY``-th id."""
        bits = self.lengths[ids].astype(np.int64)
        end = np.cumsum(bits)
        start = end - bits
        word, shift = start >> 5, 64 - (start & 31) - bits
        value = self.codes[ids].astype(np.uint64) << shift.astype(np.uint64)
        n = int(end[-1] >> 5) + 2 if len(ids) else 0
        # codes never overlap, so sums of under 2^32 put the bits of a word together exactly
        packed = np.bincount(word, (value >> np.uint64(32)).astype(np.float64), n)
        packed += np.bincount(word + 1, (value & np.uint64(0xFFFFFFFF)).astype(np.float64), n)
        size = int(end[-1] + 7) >> 3 if len(ids) else 0
        return packed.astype(">u4").tobytes()[:size], start[::CHECKPOINT_EVERY].astype(np.uint32)

    def decode(self, data: bytes, checkpoints: np.ndarray, n_ids: int) -> np.ndarray:
        """The ``n_ids`` ids of a block, read from all its checkpoints at once."""
        if not n_ids:
            return np.empty(0, np.int32)
        b = np.frombuffer(data + bytes(8), np.uint8).astype(np.uint32)
        window = b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:]
        at = checkpoints.astype(np.int64)
        out = np.empty((CHECKPOINT_EVERY, len(at)), np.int32)
        last = len(window) - 1
        for step in range(CHECKPOINT_EVERY):
            # the last lane may run past its end; what it reads there is cut off below
            seen = window[np.minimum(at >> 3, last)] << (at & 7).astype(np.uint32)
            entry = self.table[seen >> np.uint32(32 - self.width)]
            out[step] = entry >> 5
            at += entry & 31
        return out.T.reshape(-1)[:n_ids]
