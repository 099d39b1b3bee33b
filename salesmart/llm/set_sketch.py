"""SetSketch registers of word-shingle sets, and the joint estimate of two sets' similarity.

A register is the least of one hash function over the set, on a logarithmic scale cut off at both ends. Registers of
a union are the greater of both sides' registers, and equal registers become likelier the more two sets overlap.
"""

from __future__ import annotations

import numpy as np

REGISTERS = 128

#: Ratio between neighbouring register values; so near to 1, unlike sets seldom have equal registers.
BASE = 1.01

#: Value of a register whose least hash is 1, so that all others fit between 0 and 65535.
OFFSET = 1024

_random = np.random.RandomState(20)
FACTORS = (_random.randint(0, 2**31, REGISTERS).astype(np.uint32) << np.uint32(1) | np.uint32(1))[:, None]
SHIFTS = _random.randint(0, 2**32, REGISTERS, dtype=np.uint64).astype(np.uint32)[:, None]


def registers_of(members: np.ndarray) -> np.ndarray:
    """The registers of a set that isn't empty, given as 64-bit hashes."""
    least, members = np.full(REGISTERS, 2**32 - 1, np.uint32), (members >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(members), 1024):
        np.minimum(least, (members[start : start + 1024] * FACTORS + SHIFTS).min(1), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2**32)
    return np.clip(np.floor(OFFSET - np.log(exponential) / np.log(BASE)), 0, 65535).astype(np.uint16)


def estimate_similarity(x: np.ndarray, y: np.ndarray, n: np.ndarray, m: np.ndarray, steps: int = 101) -> np.ndarray:
    """The likeliest Jaccard similarity of each pair of sets, from registers ``x``, ``y`` (a row each) and sizes ``n``, ``m``."""
    above, below = (x > y).sum(1)[:, None], (x < y).sum(1)[:, None]
    u, v = (n / (n + m))[:, None], (m / (n + m))[:, None]
    j = np.linspace(0, 1, steps)[None, :] * np.minimum(u / v, v / u)
    differ = lambda share: -np.log1p(-np.clip(share, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)
    p, q = differ(u - v * j), differ(v - u * j)
    tiny = 1e-12
    likelihood = above * np.log(p + tiny) + below * np.log(q + tiny) + (x.shape[1] - above - below) * np.log(np.maximum(1 - p - q, tiny))
    return np.take_along_axis(j, likelihood.argmax(1)[:, None], 1)[:, 0]
