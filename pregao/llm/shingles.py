"""Hashes of words and word shingles for many texts at once, with numpy."""

from __future__ import annotations

import numpy as np

SHINGLE = 5
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACES = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_FACTORS = np.random.default_rng(5).integers(0, 2**63, SHINGLE, np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64.

    Bytes weighted by the first, summed and scaled back by the second give a
    slice's hash, which does not depend on where the slice lies.
    """
    out = np.ones((2, count), np.uint64)
    out[0, 1:] = _BASE
    out[1, 1:] = pow(int(_BASE), -1, 2**64)
    return tuple(np.multiply.accumulate(out, axis=1))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words (split at ASCII white space) of all texts, and each text's count."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    gap = _SPACES[data]
    edges = np.flatnonzero(np.diff(gap, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    scale, back = powers(len(data))
    total = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * scale)])
    hashes = mix((total[ends] - total[starts]) * back[starts])
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def shingle_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the five-word shingles of all texts in order, and each text's count.

    Words compare without ASCII case. A text of one to four words is one
    shingle, a text without words has none.
    """
    if not len(texts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    words, counts = word_hashes([(t or "").encode("utf-8", "replace").lower() for t in texts])
    sizes = np.where(counts > 0, np.maximum(counts - SHINGLE + 1, 1), 0)
    firsts = np.cumsum(counts) - counts
    ends = np.repeat(firsts + counts, sizes)
    at = np.repeat(firsts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    padded = np.concatenate([words, np.zeros(SHINGLE, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE):
        total += np.where(at + k < ends, padded[at + k], np.uint64(0)) * _FACTORS[k]
    return mix(total), sizes
