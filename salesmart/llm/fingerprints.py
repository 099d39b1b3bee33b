"""Quartile bucket digests: short fingerprints of whole texts that stay close when a text is edited.

Every run of three bytes is hashed into one of 256 buckets. The digest holds the text's length on a
logarithmic scale (two hex digits) and, for each bucket, the quartile of its count (two bits).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 256

#: Three fixed byte permutations; a triplet's bucket is the exclusive or of one look-up in each.
TABLES = [np.random.RandomState(seed).permutation(256).astype(np.uint8) for seed in (11, 23, 47)]

#: Weight of a difference of 0 to 3 quartiles: from the lowest to the highest counts twice as much as its steps.
STEPS = np.array([0, 1, 2, 6], np.uint8)

#: Texts whose buckets don't agree more than by chance differ by about this much: the mean step over all
#: pairs of quartiles (26/16) for each bucket. Greater differences count as this one.
MOST_DIFFERENCE = 26 * BUCKETS // 16


def digest(text: str | None) -> str:
    """The fingerprint of ``text``; a missing text is an empty one, whose buckets are all zero."""
    raw = np.frombuffer((text or "").encode(), np.uint8)
    a, b, c = TABLES
    counts = np.bincount(a[raw[:-2]] ^ b[raw[1:-1]] ^ c[raw[2:]], minlength=BUCKETS) if len(raw) > 2 else np.zeros(BUCKETS, int)
    q = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    codes = (counts[:, None] > q).sum(1).astype(np.uint8).reshape(-1, 4)
    packed = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    length = min(255, round(8 * np.log2(len(raw) + 1)))
    return f"{length:02x}{packed.tobytes().hex()}"


def differences(left: pd.Series, right: pd.Series) -> np.ndarray:
    """The bounded difference score of each pair of digests."""
    def split(digests: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        raw = np.frombuffer(bytes.fromhex("".join(digests)), np.uint8).reshape(len(digests), -1)
        return raw[:, 0].astype(int), (raw[:, 1:, None] >> np.array([0, 2, 4, 6], np.uint8) & 3).reshape(len(digests), -1)

    (m, x), (n, y) = split(left), split(right)
    steps = STEPS[np.maximum(x, y) - np.minimum(x, y)].sum(1, dtype=int)
    return np.minimum(steps + np.maximum(0, np.abs(m - n) - 1), MOST_DIFFERENCE)


@F.pandas_udf(T.StringType())
def fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Column: the digest of a text column. Equal texts have equal digests; null counts as an empty text."""
    for batch in texts:
        yield batch.map(digest, na_action=None)


@F.pandas_udf(T.DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """Column: 1 for equal digests down to 0 for those that agree no more than by chance; null if either is null."""
    out, known = pd.Series(np.nan, left.index), left.notna() & right.notna()
    if known.any():
        out[known] = 1 - differences(left[known], right[known]) / MOST_DIFFERENCE
    return out
