"""Canonical length-limited Huffman code over token ids, in numpy.

encode() packs ids into bits and notes the bit offset of every STEP-th id;
decode() reads all stretches between these checkpoints side by side, one table
lookup per id.
"""

from __future__ import annotations

import numpy as np

LIMIT = 16  # longest code in bits: one table of 65,536 entries decodes it
STEP = 256  # ids between checkpoints


def code_lengths(counts: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """Optimal code lengths of at most `limit` bits (package-merge). Ids that
    never occur get length 0; a single occurring id gets length 1."""
    counts = np.asarray(counts, np.int64)
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids don't fit codes of {limit} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order]
    # Each level holds the single ids and the pairs packed one level below, by
    # weight. `single` says which are ids; taking the lightest 2n-2 of the last
    # level and following the pairs down tells how often each id was taken.
    levels, packed = [], np.empty(0, np.int64)
    for _ in range(limit):
        both = np.concatenate([weights, packed])
        by = np.argsort(both, kind="stable")
        levels.append(by < len(weights))
        both = both[by]
        packed = both[: len(both) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take, taken = 2 * len(order) - 2, np.zeros(len(order), np.int64)
    for single in reversed(levels):
        ids = int(single[:take].sum())
        taken[:ids] += 1
        take = 2 * (take - ids)
    lengths[order] = taken
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of (length, id): the lengths alone define the code."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    widths = lengths[order].astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(1 << (LIMIT - widths))[:-1]]) if len(order) else widths
    codes = np.zeros(len(lengths), np.uint32)
    codes[order] = starts >> (LIMIT - widths)
    return codes


def decode_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Id and code length for every possible next LIMIT bits."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spans = 1 << (LIMIT - lengths[order].astype(np.int64))
    ids, widths = np.zeros(1 << LIMIT, np.uint32), np.ones(1 << LIMIT, np.uint8)
    ids[: spans.sum()] = np.repeat(order, spans)
    widths[: spans.sum()] = np.repeat(lengths[order], spans)
    return ids, widths


def encode(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, bytes]:
    """The packed bits, and the checkpoints as little-endian 32-bit offsets."""
    if not len(ids):
        return b"", b""
    widths = lengths[ids].astype(np.int64)
    if not widths.all():
        raise ValueError("an id has no code")
    ends = np.cumsum(widths)
    starts = ends - widths
    window = codes[ids].astype(np.uint64) << (64 - (starts & 31) - widths).astype(np.uint64)
    word = starts >> 5
    first = np.flatnonzero(np.diff(word, prepend=-1))
    out = np.zeros(int(ends[-1] + 31) // 32 + 1, np.uint64)
    out[word[first]] += np.add.reduceat(window >> np.uint64(32), first)
    out[word[first] + 1] += np.add.reduceat(window & np.uint64(0xFFFFFFFF), first)
    payload = out.astype(">u4").tobytes()[: int(ends[-1] + 7) // 8]
    return payload, starts[::STEP].astype("<u4").tobytes()


def decode(payload: bytes, checkpoints: bytes, count: int, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The `count` ids of one block as unsigned 32-bit integers."""
    at = np.frombuffer(checkpoints, "<u4").astype(np.int64)
    if not count:
        return np.empty(0, np.uint32)
    ids, widths = table
    bits = np.frombuffer(payload + b"\0\0\0\0", np.uint8).astype(np.uint32)
    triple = (bits[:-2] << 16) | (bits[1:-1] << 8) | bits[2:]
    out = np.empty((STEP, len(at)), np.uint32)
    for k in range(min(STEP, count)):
        if k == (count - 1) % STEP + 1:  # the last stretch has ended
            at = at[:-1]
        here = (triple[at >> 3] >> (8 - (at & 7)).astype(np.uint32)) & 0xFFFF
        out[k, : len(at)] = ids[here]
        at = at + widths[here]
    return out.T.reshape(-1)[:count]
