"""Benchmark passages in documents: SimHash of item-sized windows, a Hamming index, and an exact comparison.

For each benchmark item a document's windows of as many words get a 64-bit SimHash of their word shingles. An index
over four blocks of 16 bits gives every item within a Hamming radius: of two fingerprints that differ in at most
``RADIUS`` bits, some block differs in at most a quarter of them. What it finds is compared exactly, by the shared
weight of the shingles; a shingle weighs as much as it occurs.

Only windows with enough shingles that occur in some item are fingerprinted. No other can be similar enough.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.words import in_small_batches, shingle_hashes, word_hashes

#: Fingerprints of passages with a similarity of 0.8 differ in about 10 of 64 bits, in more than this once in 2000 times.
RADIUS = 19
BLOCKS, BLOCK_BITS = 4, 16

#: Items that one pass over the documents looks for; more take more passes.
ITEMS_IN_A_PASS = 1000

HITS = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), T.StructField("start_word", T.IntegerType()), T.StructField("similarity", T.DoubleType())]))

SHIFTS = np.arange(64, dtype=np.uint64)

#: ASCII characters other than letters and digits separate words.
BLANKED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The words of ``text`` in lower case: passages are found whatever ASCII marks stand between their words."""
    return (text or "").lower().encode().translate(BLANKED).split()


def bits_of(hashes: np.ndarray) -> np.ndarray:
    """A row of 64 numbers for each hash: 1 for a set bit, -1 for another."""
    return (hashes[:, None] >> SHIFTS & np.uint64(1)).astype(np.int32) * 2 - 1


def fingerprints(sums: np.ndarray) -> np.ndarray:
    return ((sums > 0).astype(np.uint64) << SHIFTS).sum(1, dtype=np.uint64)


def blocks_of(prints: np.ndarray) -> np.ndarray:
    return np.stack([(prints >> np.uint64(k * BLOCK_BITS) & np.uint64(2**BLOCK_BITS - 1)).astype(np.int64) for k in range(BLOCKS)])


class Items:
    """Benchmark items ready to be found. Sent to the tasks as ids and texts; each worker builds the rest once."""

    def __init__(self, rows: list[tuple[int | None, str]], shingle_words: int = 5, similarity: float = 0.8):
        self.rows, self.shingle_words, self.similarity = rows, shingle_words, similarity

    def __getstate__(self) -> dict:
        return {k: self.__dict__[k] for k in ("rows", "shingle_words", "similarity")}

    @cached_property
    def words(self) -> list[list[bytes]]:
        return [words_of(text) for _, text in self.rows]

    @cached_property
    def known_words(self) -> dict[bytes, int]:
        """Numbers from 1 for the words of the items; a document's other words are 0."""
        return {w: k for k, w in enumerate(sorted({w for words in self.words for w in words}), 1)}

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each known word by its number."""
        return np.concatenate([np.zeros(1, np.uint64), word_hashes(list(self.known_words))])

    @cached_property
    def shingles(self) -> list[Counter]:
        return [Counter(shingle_hashes(word_hashes(words), self.shingle_words).tolist()) for words in self.words]

    @cached_property
    def by_size(self) -> list[tuple[int, np.ndarray, dict[int, tuple[set[int], np.ndarray]]]]:
        """For each shingle size (less than usual for items of fewer words): all shingles, and for each number of
        words the items that have so many, and which of the shingles are theirs."""
        out = []
        for size in sorted({min(self.shingle_words, len(words)) for words in self.words if words}):
            own: dict[int, set[int]] = {}
            for k, words in enumerate(self.words):
                if words and min(self.shingle_words, len(words)) == size:
                    own.setdefault(len(words), set()).add(k)
            of = {n: np.array([h for k in ks for h in self.shingles[k]], np.uint64) for n, ks in own.items()}
            listed = np.unique(np.concatenate(list(of.values())))
            out.append((size, listed, {n: (ks, np.isin(listed, of[n])) for n, ks in own.items()}))
        return out

    @cached_property
    def index(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each block the items near every value: those of value v are items[starts[v]:starts[v + 1]]."""
        prints = np.concatenate([fingerprints(bits_of(np.array(list(s.elements()), np.uint64)).sum(0)[None, :]) if s else np.zeros(1, np.uint64) for s in self.shingles])
        flips = np.array([sum(1 << b for b in bits) for n in range(RADIUS // BLOCKS + 1) for bits in combinations(range(BLOCK_BITS), n)])
        out = []
        for values in blocks_of(prints):
            near = (values[:, None] ^ flips).ravel()
            order = np.argsort(near, kind="stable")
            out.append((np.searchsorted(near[order], np.arange(2**BLOCK_BITS + 1)).astype(np.int32), (order // len(flips)).astype(np.int32)))
        self.prints = prints
        return out

    def near(self, prints: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of a position in ``prints`` and an item within the radius."""
        out = set()
        for (starts, items), values in zip(self.index, blocks_of(prints)):
            counts = starts[values + 1] - starts[values]
            at = np.repeat(np.arange(len(prints)), counts)
            found = items[np.repeat(starts[values] - np.cumsum(counts) + counts, counts) + np.arange(len(at))]
            close = np.bitwise_count(prints[at] ^ self.prints[found]) <= RADIUS
            out.update(zip(at[close].tolist(), found[close].tolist()))
        return out

    def find(self, text: str | None) -> list[tuple[int | None, int, float]]:
        """The id of every item found in ``text``, with the first word and the similarity of its best window."""
        words = words_of(text)
        numbers = np.fromiter(map(self.known_words.get, words, repeat(0)), np.int32, len(words))
        best: dict[int, tuple[float, int]] = {}
        for size, listed, windows in self.by_size:
            places = len(words) - size + 1
            if places < 1:
                continue
            whole = numbers[:places] > 0
            for k in range(1, size):
                whole &= numbers[k : places + k] > 0
            at = np.flatnonzero(whole)
            if len(at) < self.similarity * (min(*windows, len(words)) - size + 1):
                continue
            found = shingle_hashes(self.hashes[numbers[at[:, None] + np.arange(size)]].T, size)[0]
            which = np.minimum(np.searchsorted(listed, found), len(listed) - 1)
            same = listed[which] == found
            at, which = at[same], which[same]
            for n_words, (ks, theirs) in windows.items():
                n = min(n_words, len(words)) - size + 1  # shingles in a window; a shorter text is one window
                own = at[theirs[which]]
                if len(own) and len(own) >= self.similarity * n:
                    so_far = np.searchsorted(own, np.arange(places + 1))
                    starts = np.flatnonzero(so_far[n:] - so_far[:-n] >= self.similarity * n)
                    for run in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1) if len(starts) else []:
                        self.compare(numbers, size, run, n, ks, best)
        return [(self.rows[k][0], -start, similarity) for k, (similarity, start) in sorted(best.items())]

    def compare(self, numbers: np.ndarray, size: int, starts: np.ndarray, n: int, wanted: set[int], best: dict) -> None:
        """Puts into ``best`` the items of ``wanted`` that are similar to windows of ``n`` shingles at neighbouring ``starts``."""
        for first in range(0, len(starts), 4096):
            few = starts[first : first + 4096]
            shingles = shingle_hashes(self.hashes[numbers[few[0] : few[-1] + n + size - 1]], size)
            sums = np.concatenate([np.zeros((1, 64), np.int32), bits_of(shingles).cumsum(0, dtype=np.int32)])
            for at, k in self.near(fingerprints(sums[n:] - sums[:-n])):
                if k in wanted:
                    window = Counter(shingles[at : at + n].tolist())
                    both = (window & self.shingles[k]).total()
                    similarity = both / (n + self.shingles[k].total() - both)
                    if similarity >= self.similarity:
                        best[k] = max(best.get(k, (0.0, 0)), (similarity, -int(few[at])))

    def column(self):
        """A function of a text column that returns what ``find`` does for each text."""

        def found(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in texts:
                yield pd.Series([[{"item_id": i, "start_word": start, "similarity": x} for i, start, x in self.find(t)] for t in batch], batch.index, object)

        found.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.Series]}
        return F.pandas_udf(found, HITS)


def mark_leaks(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Adds ``leaks``: the items of ``benchmark`` (item_id, text) that the whole ``text`` has a similar passage of.

    A leak has item_id, start_word (counted from 0) and similarity of the passage that is most like the item, the
    earliest of several. Items without words match nothing, equal items each count, and a text without words has
    no leaks. A column named ``leaks`` is replaced.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text")).where(F.trim("text") != "")
    passes = -(-items.count() // ITEMS_IN_A_PASS)
    found = []
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect() if passes > 1 else items.collect()
        found.append(Items([tuple(row) for row in rows], shingle_words, similarity).column()(F.col("text")))
    return in_small_batches(docs).drop("leaks").withColumn("leaks", F.concat(*found) if found else F.expr("array()").cast(HITS))


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row for each benchmark item that a document has a passage of."""
    docs, benchmark = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return mark_leaks(docs.select("doc_id", "text"), benchmark).select("doc_id", F.inline("leaks"))
