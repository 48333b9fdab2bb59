"""Repeated windows of a collection of short byte strings, by their suffix order.

The sorted order of all suffixes is built for the whole collection at once, in
the rounds of Bauer, Cox and Rosone ("Lightweight algorithms for constructing
and inverting the BWT of string collections", 2013): every round inserts one
more symbol of each string, right to left.  Kept are the suffixes' positions and
common-prefix lengths, not the Burrows-Wheeler transform.  A round builds both
columns in memory and looks ranks up at random, so a collection must fit in
memory; the scratch files that hold the columns between rounds don't change that.

A symbol is a block of ``STEP`` bytes, and each string is read from each of its
first ``STEP`` offsets, so that a window of five symbols may start at any byte
and a string takes a handful of rounds.
"""

from __future__ import annotations

import tempfile

import numpy as np

STEP, DEPTH = 10, 5
SPAN = STEP * DEPTH


def packed(data: np.ndarray, width: int) -> np.ndarray:
    """At every position the next ``width`` bytes (a power of two up to 8) as one number."""
    out, have = data.astype(np.uint64), 1
    while have < width:
        out = out[:-have] << np.uint64(8 * have) | out[have:]
        have *= 2
    return out


def _symbols(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Numbers for the blocks that start at ``at``: equal exactly where the blocks are."""
    head, tail = packed(data, 8)[at], packed(data, 2)[at + 8]
    mixed = (head ^ tail << np.uint64(17)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(31)
    order = np.argsort(mixed)
    new = np.concatenate(([True], mixed[order][1:] != mixed[order][:-1]))[:len(order)]
    first, name = order[new], np.empty(len(order), np.int64)
    name[order] = np.cumsum(new) - 1
    if (head[first[name]] != head).any() or (tail[first[name]] != tail).any():  # two blocks, one hash
        _, name = np.unique(np.stack((head, tail)), axis=1, return_inverse=True)
    return name.astype(np.int64).ravel()


def _scratch(values: np.ndarray) -> np.ndarray:
    """The column in a scratch file, which vanishes when it is no longer used."""
    if not len(values):
        return values
    with tempfile.TemporaryFile() as file:
        column = np.memmap(file, values.dtype, "w+", shape=values.shape)
    column[:] = values
    return column


def _merge(old: np.ndarray, new: np.ndarray, is_new: np.ndarray) -> np.ndarray:
    out = np.empty(len(is_new), old.dtype)
    out[is_new], out[~is_new] = new, old
    return out


def repeated_windows(data: np.ndarray, length: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Byte positions in ``data`` at which a window of SPAN bytes starts that a smaller owner has too.

    ``data`` holds the strings one after the other, with their lengths and owners.
    """
    end = np.cumsum(length)
    left = np.repeat(end, length) - np.arange(len(data))  # bytes from here to the end of the string
    rounds = left // STEP
    at = np.flatnonzero(rounds)
    symbol = np.full(len(data) + STEP, -1, np.int64)
    symbol[at] = _symbols(np.append(data, np.zeros(8, np.uint8)), at)

    place = np.full(len(data) + STEP, -1, np.int64)  # rank of the suffix at a byte; -1: not there, or empty
    suffix, common = np.empty(0, np.int64), np.empty(0, np.uint8)
    for k in range(1, int(rounds.max(initial=0)) + 1):
        new = np.flatnonzero(rounds == k)
        rest = place[new + STEP] if k > 1 else np.full(len(new), -1)
        key = symbol[new] << 32 | rest + 1
        order = np.argsort(key)
        new, key = new[order], key[order]
        rests = place[suffix + STEP]
        rests[rounds[suffix] == 1] = -1
        old_key = symbol[suffix] << 32 | rests + 1
        spot = np.searchsorted(old_key, key, side="right") + np.arange(len(new))
        is_new = np.zeros(len(suffix) + len(new), bool)
        is_new[spot] = True
        keys = _merge(old_key, key, is_new)

        # Common symbols with the suffix before: one, and what the two rests have in common.
        touched = np.unique(np.concatenate((spot, spot + 1)))
        touched = touched[(touched > 0) & (touched < len(keys))]
        a, b = keys[touched - 1], keys[touched]
        ra, rb = (a & 0xFFFFFFFF) - 1, (b & 0xFFFFFFFF) - 1
        shared = (a >> 32 == b >> 32).astype(np.uint8)
        deeper = (shared > 0) & (ra >= 0)
        for depth in range(1, DEPTH):
            breaks = np.cumsum(common < depth)
            shared[deeper] += breaks[ra[deeper]] == breaks[rb[deeper]]
        suffix = _scratch(_merge(suffix, new, is_new))
        merged = _merge(common, np.zeros(len(new), np.uint8), is_new)
        merged[touched] = shared
        common = _scratch(merged)
        place[suffix] = np.arange(len(suffix))

    if not len(suffix):
        return suffix
    group = np.flatnonzero(np.asarray(common) < DEPTH)
    whose = np.repeat(owner, length)[suffix]
    least = np.repeat(np.minimum.reduceat(whose, group), np.diff(np.append(group, len(suffix))))
    return np.sort(suffix[whose > least])
