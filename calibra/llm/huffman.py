"""Canonical Huffman codes of limited length, coded and decoded column by column."""

from __future__ import annotations

from functools import cached_property

import numpy as np

LIMIT = 20  # longest code in bits; the decoding table has 2^LIMIT entries
BLOCK = 1024  # ids between two checkpoints


def code_lengths(counts: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """Best lengths up to ``limit`` bits by the package-merge algorithm; 0 for ids that don't occur."""
    out = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids need codes of more than {limit} bits")
    if len(used) < 2:
        out[used] = 1
        return out
    used = used[np.argsort(counts[used], kind="stable")]
    weight = counts[used].astype(np.float64)
    row, leaves = weight, [np.ones(len(used), bool)]
    for _ in range(limit - 1):
        both = np.concatenate((weight, row[:len(row) // 2 * 2].reshape(-1, 2).sum(1)))
        order = np.argsort(both, kind="stable")
        row = both[order]
        leaves.append(order < len(used))
    take = 2 * len(used) - 2
    for leaf in reversed(leaves):
        n = int(leaf[:take].sum())
        out[used[:n]] += 1
        take = 2 * (take - n)
    return out


class Code:
    """Codes given by their lengths alone: shorter ones first, then by id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        used = np.flatnonzero(lengths)
        self.order = used[np.argsort(lengths[used], kind="stable")]
        self.room = 1 << LIMIT - self.lengths[self.order]
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[self.order] = np.cumsum(self.room) - self.room >> LIMIT - self.lengths[self.order]

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits in whole 8-byte words, and the bit at which each block begins."""
        n = self.lengths[ids]
        at = np.cumsum(n) - n
        code, word, bit = self.codes[ids], at >> 6, at & 63
        room = 64 - bit - n
        head = np.where(room >= 0, code << np.maximum(room, 0).astype(np.uint64), code >> np.maximum(-room, 0).astype(np.uint64))
        first = np.flatnonzero(np.diff(word, prepend=-1))
        out = np.zeros(int(word[-1]) + 2, np.uint64)
        out[word[first]] = np.bitwise_or.reduceat(head, first)
        over = room < 0
        out[word[over] + 1] |= code[over] << (64 + room[over]).astype(np.uint64)
        return out.astype(">u8").tobytes(), at[::BLOCK]

    @cached_property
    def table(self) -> np.ndarray:
        """The id that each string of ``LIMIT`` bits begins with."""
        table = np.zeros(1 << LIMIT, np.uint32)
        known = np.repeat(self.order, self.room)
        table[:len(known)] = known
        return table

    def decode(self, data: np.ndarray, starts: np.ndarray, total: int) -> np.ndarray:
        """All ids: every block is decoded from its own checkpoint, all blocks side by side."""
        ids = np.zeros((len(starts), BLOCK), np.uint32)
        data = np.append(data, np.zeros(8, np.uint8)).astype(np.uint32)
        window = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        at, end = starts.astype(np.int64), 8 * (len(window) - 1)
        for k in range(min(BLOCK, total)):
            bits = window[at >> 3] << (at & 7).astype(np.uint32) >> np.uint32(32 - LIMIT)
            ids[:, k] = found = self.table[bits]
            at = np.minimum(at + self.lengths[found], end)
        return ids.ravel()[:total]
