"""Document fingerprints made of a text's least probable byte windows.

Every window of a text has an entropy. Prose has most windows near one value, so the distance
from it says how rare a window is. The rarest window of each neighbourhood is a feature, which
depends on the text around it alone: an edit changes the features near it and no others. The
features fill a chain of Bloom filters, and two chains are compared by the bits they share
beyond those that chance gives. Short texts have too few wide windows for that, so theirs are
narrow. Texts up to several times as long have a chain of each kind, to be comparable with both.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

FILTER_BITS = 2048
FILTER_FEATURES = 160
BIT_SHIFTS = np.arange(0, 55, 11, dtype=np.uint64)  # a feature sets the five bits that these parts name
WINDOW, SHORT_WINDOW = 32, 8  # bytes
LEAST_TEXT, MOST_SHORT_TEXT = 256, 1024  # bytes from which texts have wide windows, and under which narrow ones
TYPICAL = {WINDOW: 3.5, SHORT_WINDOW: 2.6}  # mean entropy of such windows in prose, in bits
BLOCK = 1 << 20  # bytes of a text whose windows are ranked at once


def window_entropy(data: np.ndarray, window: int) -> np.ndarray:
    """Entropy in bits of the bytes in every window, in time that hardly depends on its size."""
    size = len(data)
    order = np.argsort(data, kind="stable").astype(np.int32)
    place = data[order].astype(np.int32) * (2 * size + window) + order
    counts = np.ones((2, size), np.int8)  # equal bytes from here on, and up to here, within a window
    for step in range(1, min(window, size)):
        near = place[step:] - place[:-step] < window
        if not near.any():
            break
        counts[0, :-step] += near
        counts[1, step:] += near
    ahead, behind = np.empty_like(counts)
    ahead[order], behind[order] = counts
    part = np.arange(window + 1) * np.log2(np.maximum(np.arange(window + 1), 1))
    part = np.rint(part * (1 << 24)).astype(np.int64)  # whole numbers: sums are the same in any surroundings
    gain = np.diff(part, prepend=0)
    total = np.empty(size - window + 1, np.int64)
    total[0] = part[np.bincount(data[:window])].sum()
    total[1:] = gain[behind[window:]] - gain[ahead[:size - window]]
    return np.log2(window) - np.cumsum(total) / (window << 24)


def features(texts: list[bytes], window: int) -> list[np.ndarray]:
    """For each text, the hashes of its rarest windows, in text order.

    Texts are ranked many at a time, long ones in parts; no window spans two texts.
    """
    found: list[list[np.ndarray]] = [[] for _ in texts]
    parts, owners, held = [], [], 0
    for owner, text in enumerate(texts):
        if not text:
            continue
        step = -(-len(text) // -(-len(text) // BLOCK))
        for at in range(0, len(text), step):
            parts.append(text[at:at + step + window - 1].ljust(2 * window - 1, b"\0"))
            owners.append(owner)
            held += len(parts[-1])
            if held > BLOCK:
                _rank(parts, owners, window, found)
                parts, owners, held = [], [], 0
    if parts:
        _rank(parts, owners, window, found)
    return [np.concatenate([np.empty(0, np.uint64), *x]) for x in found]


def _rank(parts: list[bytes], owners: list[int], window: int, found: list[list[np.ndarray]]) -> None:
    data = np.frombuffer(b"".join(parts), np.uint8)
    ends = np.cumsum([len(x) for x in parts])
    common = 1 - np.abs(window_entropy(data, window) - TYPICAL[window]) / 8
    rank = (common * (1 << 12)).astype(np.int64) << 32 | np.arange(len(common))
    reach = 1
    while reach < window:  # the lowest of each run of windows, by doubling
        rank = np.minimum(rank[:-reach], rank[reach:])
        reach *= 2
    runs = np.ones(len(rank), bool)
    for end in ends[:-1].tolist():
        runs[end - 2 * window + 2:end] = False  # these reach into the next text
    winner = rank[runs] & 0xFFFFFFFF
    start = np.flatnonzero(np.diff(winner, prepend=-1))
    part = np.searchsorted(ends, winner[start], side="right")
    chosen = np.diff(start, append=len(winner)) >= window // 4
    chosen |= np.bincount(part[chosen], minlength=len(parts))[part] == 0  # repetitive: all are alike
    place, part = winner[start[chosen]], part[chosen]
    words = np.lib.stride_tricks.sliding_window_view(data, window)[place].view(np.uint64)
    mixed = np.zeros(len(words), np.uint64)
    for column in words.T:
        mixed = (mixed ^ column) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    for owner, hashes in zip(owners, np.split(mixed, np.searchsorted(part, np.arange(1, len(parts))))):
        found[owner].append(hashes)


def _chain(hashes: np.ndarray) -> str:
    _, first = np.unique(hashes, return_index=True)
    hashes = hashes[np.sort(first)]
    filters = np.zeros((-(-len(hashes) // FILTER_FEATURES), FILTER_BITS), bool)
    row = np.arange(len(hashes)) // FILTER_FEATURES
    bits = (hashes[:, None] >> BIT_SHIFTS).astype(np.int64) % FILTER_BITS
    filters[row[:, None], bits] = True
    return np.packbits(filters).tobytes().hex()


def digests(texts: list[str | None]) -> list[str]:
    """Each text's filters in hexadecimal, one after the other; empty for null and empty texts.

    Those of narrow windows, if any, follow a colon.
    """
    data = [(text or "").encode() for text in texts]
    wide = features([x if len(x) >= LEAST_TEXT else b"" for x in data], WINDOW)
    narrow = features([x if len(x) < MOST_SHORT_TEXT else b"" for x in data], SHORT_WINDOW)
    return [_chain(a) + (":" + _chain(b) if len(b) else "") for a, b in zip(wide, narrow)]


def likeness(one: str, other: str) -> float:
    """0 for texts that share no more than chance gives, 1 for equal fingerprints.

    The narrowest windows that both have are compared; texts that have none in common, as one is
    over four times as long, count as unlike. Each filter of the shorter chain is held against
    its best match in the other. Two empty fingerprints are equal; an empty one resembles no other.
    """
    if one == other:
        return 1.0
    chains = list(zip(one.split(":"), other.split(":")))[-1]
    if not all(chains):
        return 0.0
    a, b = sorted((np.frombuffer(bytes.fromhex(x), np.uint64).reshape(-1, FILTER_BITS // 64) for x in chains), key=len)
    set_a, set_b = (np.bitwise_count(x).sum(axis=1, dtype=np.float64) for x in (a, b))
    shared = np.array([np.bitwise_count(row & b).sum(axis=1, dtype=np.float64) for row in a])
    by_chance, most = np.outer(set_a, set_b) / FILTER_BITS, np.minimum.outer(set_a, set_b)
    shared = (shared - by_chance) / np.maximum(most - by_chance, 1)
    best = np.clip(shared, 0, 1).max(axis=1)
    return float(best @ set_a / set_a.sum())


@F.arrow_udf(T.StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Column function: the digest of each text."""
    return pa.array(digests(texts.to_pylist()), pa.string())


@F.arrow_udf(T.DoubleType())
def fingerprint_likeness(ones: pa.Array, others: pa.Array) -> pa.Array:
    """Column function: the likeness of two digests; null where one of them is."""
    pairs = zip(ones.to_pylist(), others.to_pylist())
    return pa.array([None if a is None or b is None else likeness(a, b) for a, b in pairs], pa.float64())
