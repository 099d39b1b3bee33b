"""Words, hashes and word shingles of a text, as the corpus operators share them.

A word is a run of bytes other than blanks (space and 0x09 to 0x0D); only A-Z is lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that go to a Python worker at once. Texts can be long, and a worker holds a few copies of a batch.
TEXTS_IN_A_BATCH = 500

MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def words_of(text: str | None) -> list[bytes]:
    """The words of ``text``; none for a missing or blank text."""
    return (text or "").encode().lower().split()


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values spread evenly over all 64 bits, one to one."""
    out = values ^ (values >> np.uint64(30))
    out *= MIX[1]
    out ^= out >> np.uint64(27)
    out *= MIX[2]
    return out ^ (out >> np.uint64(31))


def word_hashes(words: list[bytes] | list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` words, in order; a shorter text gives one for all its words, an empty one none."""
    n = len(hashes)
    if n == 0:
        return hashes
    size = min(size, n)
    out = hashes[: n - size + 1].copy()
    for k in range(1, size):
        out = out * MIX[0] + mixed(hashes[k : n - size + 1 + k])
    return mixed(out + np.uint64(size))


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id's decimal text falls into ``fold``; a missing id counts as the text ``null``."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("null"))), F.lit(folds)) == fold


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, after limiting the session's Arrow batches to a number of rows that is safe for texts."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(docs.sparkSession.conf.get(setting)) <= TEXTS_IN_A_BATCH:
        docs.sparkSession.conf.set(setting, TEXTS_IN_A_BATCH)
    return docs


def gathered(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in batches of about ``most`` bytes, for work that pays once for each different word."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= most:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, size = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()
