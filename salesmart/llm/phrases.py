"""Phrases of two to four words that occur together more often than their parts suggest, in each language.

1. Every task sums up its phrase occurrences in Misra-Gries summaries, one per hash partition of the phrases. The
   summaries of a partition are merged with room for more phrases than its occurrences divided by the threshold, so a
   phrase that reaches the threshold always survives.
2. The survivors mark bits of a filter, and a second pass over the texts counts exactly, by their words, all phrases
   that pass it. False survivors only cost time: their exact counts drop them.
3. Counts of phrases and of their parts are joined to score, compare and rank them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.words import MIX, gathered, in_small_batches, mixed
from salesmart.operators.storage import materialize, new_run_dir

#: Most words in a phrase.
LONGEST = 4

#: Signs that end a piece of text; no phrase runs across one. Its words are separated by blanks and tabs.
SIGNS = b".,;:!?\n\x0b\x0c\r"

#: Stands for all signs; never a byte of UTF-8.
STOP = b"\xff"
TO_STOP = bytes.maketrans(SIGNS, STOP * len(SIGNS))
NEXT_SIGN = re.compile(b"[" + SIGNS + b"]")

#: Bytes of text that are counted together, and of a part of a longer text.
BYTES_AT_ONCE = 12 << 20

#: Text whose phrases one summary sums up, and its room as a multiple of the least that the guarantee needs.
BYTES_IN_A_PARTITION = 128 << 20
ROOM = 2

#: Bits of the filter for each survivor, and most bits altogether (128 MB), whatever the size of the corpus.
BITS_EACH = 16
MOST_BITS = 1 << 30

#: Tasks that share the rows of one word or language.
SALTS = 16


class Vocabulary(dict):
    """Numbers of words in order of their first occurrence; 0 stands for the end of a piece."""

    def __init__(self):
        super().__init__({STOP: 0})
        self.words = [STOP]

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.words)
        self.words.append(word)
        return number


def parts_of(text: bytes) -> Iterator[bytes]:
    """``text`` cut after signs, in parts of about ``BYTES_AT_ONCE``; without signs a part runs on."""
    start = 0
    while len(text) - start > BYTES_AT_ONCE:
        sign = NEXT_SIGN.search(text, start + BYTES_AT_ONCE)
        if not sign:
            break
        yield text[start : sign.end()]
        start = sign.end()
    yield text[start:]


def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, list[bytes]]]:
    """For runs of texts of one language: the language, the numbers of their words in order and the words by number."""
    for batch in gathered(batches, BYTES_AT_ONCE):
        by_lang: dict[str, list[bytes]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            for part in parts_of((text.as_py() or "").encode()):
                by_lang.setdefault(lang, []).append(part)
        for lang, parts in by_lang.items():
            vocabulary, found, size = Vocabulary(), [], 0
            for k, part in enumerate(parts):
                words = part.lower().translate(TO_STOP).replace(STOP, b" " + STOP + b" ").split()
                words.append(STOP)
                found.append(np.fromiter(map(vocabulary.__getitem__, words), np.int64, len(words)))
                size += len(part)
                if size > BYTES_AT_ONCE or k == len(parts) - 1:
                    yield lang, np.concatenate(found), vocabulary.words
                    vocabulary, found, size = Vocabulary(), [], 0


def phrase_hashes(lang: str, numbers: np.ndarray, words: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each phrase length: where such phrases start, and a 64-bit hash of each with its language."""
    seed = xxhash.xxh3_64_intdigest(lang.encode())
    of_word = np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in words), np.uint64, len(words))[numbers]
    inside, hashed = numbers > 0, of_word
    for size in range(2, LONGEST + 1):
        inside, hashed = inside[:-1] & (numbers[size - 1 :] > 0), mixed(hashed[:-1] * MIX[0] + of_word[size - 1 :])
        at = np.flatnonzero(inside)
        yield size, at, hashed[at]


def place_of(hashes: np.ndarray, partitions: int) -> np.ndarray:
    """Hash partition (upper half) and 32-bit key within it (lower half)."""
    return (hashes >> np.uint64(32)) % np.uint64(partitions) << np.uint64(32) | hashes & np.uint64(2**32 - 1)


class Summary:
    """A Misra-Gries summary: counts of at most ``room`` keys, each too low by ``lowered`` at most."""

    def __init__(self, room: int):
        self.room, self.lowered = room, 0
        self.keys, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys, at = np.unique(np.concatenate([self.keys, keys]), return_inverse=True)
        self.counts = np.bincount(at, np.concatenate([self.counts, counts]), len(self.keys)).astype(np.int64)
        if len(self.keys) > self.room:
            # Taking the same from this many counts or more, as often as this, cannot use up more than all occurrences.
            least = np.partition(self.counts, -self.room - 1)[-self.room - 1]
            self.lowered += int(least)
            self.keys, self.counts = self.keys[self.counts > least], self.counts[self.counts > least] - least


def frequent_keys(docs: DataFrame, partitions: int, threshold: int) -> DataFrame:
    """``partition`` and ``keys`` (32-bit numbers) of the phrases that may occur ``threshold`` times or more."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(partitions, np.int64)
        schema = pa.schema([("partition", pa.int32()), ("total", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
        for lang, numbers, words in numbered(batches):
            places, counts = np.unique(np.concatenate([place_of(h, partitions) for _, _, h in phrase_hashes(lang, numbers, words)]), return_counts=True)
            owner = (places >> np.uint64(32)).astype(np.int64)
            total += np.bincount(owner, counts, partitions).astype(np.int64)
            some, starts = np.unique(owner, return_index=True)
            keys, counts, ends = places.astype("<u4"), counts.astype("<u4"), [*starts[1:], len(owner)]
            yield pa.RecordBatch.from_arrays([
                pa.array(some, pa.int32()), pa.nulls(len(some), pa.int64()),
                *(pa.array([values[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()) for values in (keys, counts))], schema=schema)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(total[some]), *[pa.nulls(len(some), pa.binary())] * 2], schema=schema)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, total, summary, held = None, 0, None, []

        def merge_held() -> None:
            if held:
                summary.merge(*(np.concatenate(x) for x in zip(*held)))
                held.clear()

        def ended() -> Iterator[pa.RecordBatch]:
            if summary:
                merge_held()
                keys = summary.keys[summary.counts + summary.lowered >= threshold]
                yield pa.RecordBatch.from_arrays([pa.array([now], pa.int32()), pa.array([keys.tobytes()], pa.binary())], ["partition", "keys"])

        for batch in batches:
            for partition, part_total, keys, counts in zip(*(c.to_pylist() for c in batch.columns)):
                if partition != now:
                    yield from ended()
                    now, total, summary = partition, 0, None
                if keys is None:  # a partition's totals come before its summaries
                    total += part_total
                    continue
                summary = summary or Summary(ROOM * (total // threshold + 1))
                held.append((np.frombuffer(keys, "<u4"), np.frombuffer(counts, "<u4")))
                if sum(len(k) for k, _ in held) > summary.room:
                    merge_held()
        yield from ended()

    found = docs.mapInArrow(summarise, "partition int, total long, keys binary, counts binary")
    dealt = found.repartition(partitions, "partition").sortWithinPartitions("partition", F.col("keys").isNotNull())
    return dealt.mapInArrow(merged, "partition int, keys binary")


def filter_of(survivors: DataFrame, partitions: int) -> np.ndarray:
    """A row of bits for each partition, in which its survivors are marked; at most ``MOST_BITS`` in all."""
    n = survivors.agg(F.sum(F.length("keys")) / 4).first()[0] or 0
    bits = int(min(MOST_BITS, max(1024, BITS_EACH * n))) // partitions // 8 * 8 + 8

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for keys in batch.column("keys").to_pylist():
                row = np.zeros(bits, bool)
                row[bit_of(np.frombuffer(keys, "<u4"), bits)] = True
                rows.append(np.packbits(row).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("partition"), pa.array(rows, pa.binary())], ["partition", "marks"])

    out = np.zeros((partitions, bits // 8), np.uint8)
    for row in survivors.mapInArrow(marks, "partition int, marks binary").toLocalIterator():
        out[row.partition] = np.frombuffer(row.marks, np.uint8)
    return out


def bit_of(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys.astype(np.uint64) * np.uint64(bits) >> np.uint64(32)).astype(np.int64)


def exact_counts(docs: DataFrame, marks: np.ndarray, threshold: int) -> DataFrame:
    """lang, size, phrase and n of all words, and of the phrases that occur ``threshold`` times or more."""
    shared, partitions, bits = docs.sparkSession.sparkContext.broadcast(marks), len(marks), marks.shape[1] * 8

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, numbers, words in numbered(batches):
            phrases, counts, sizes = [], [], []
            # Phrases are told apart by the numbers of their words: a pair's number and one more word, or another pair's.
            pairs = np.unique(numbers[:-1] << 32 | numbers[1:], return_inverse=True)[1]
            last = {2: lambda at: 0 * at, 3: lambda at: numbers[at + 2], 4: lambda at: pairs[at + 2]}
            for size, at, hashes in phrase_hashes(lang, numbers, words):
                place = place_of(hashes, partitions)
                bit = bit_of(place & np.uint64(2**32 - 1), bits)
                at = at[shared.value[(place >> np.uint64(32)).astype(np.int64), bit >> 3] >> (7 - (bit & 7)) & 1 > 0]
                _, first, n = np.unique(pairs[at] << 32 | last[size](at), return_index=True, return_counts=True)
                phrases += [b" ".join([words[w] for w in row]) for row in numbers[at[first][:, None] + np.arange(size)].tolist()]
                counts.append(n)
                sizes.append(np.full(len(n), size))
            n = np.bincount(numbers, minlength=len(words))[1:]
            texts = pa.array(words[1:] + phrases, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(texts), pa.string()), pa.array(np.concatenate([np.ones(len(n)), *sizes]), pa.int32(), safe=False), texts, pa.array(np.concatenate([n, *counts]), pa.int64())],
                ["lang", "size", "phrase", "n"])

    found = docs.mapInArrow(run, "lang string, size int, phrase string, n long")
    return found.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where((F.col("size") == 1) | (F.col("n") >= threshold))


def with_count(rows: DataFrame, counts: DataFrame, part: str, name: str) -> DataFrame:
    """Adds how often the phrase in column ``part`` occurs. A part can be shared by very many rows, so they are salted."""
    salt = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    found = counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name), salt.alias("salt"))
    return rows.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)).cast("int")).join(found, ["lang", part, "salt"]).drop("salt")


def collocations(docs: DataFrame, least: int = 30, best: int = 2000, held_by_longer: int = 80) -> DataFrame:
    """The ``best`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Reads ``lang`` (missing: ``und``) and ``text`` of ``docs`` (missing: empty); other columns are ignored. Only A-Z
    is lower-cased. ``a`` counts a phrase, at least ``least`` times; ``l`` and ``r`` its parts where it is cut with the
    lowest score, floor(2000000 a / (l + r)), the first such cut; ``n`` all words of the language. A phrase is left out if one
    longer phrase that contains it makes up ``held_by_longer`` percent of its occurrences. Ties in score go to the more
    frequent phrase, then by bytes. Repeated rows count as often as they occur; without phrases the result is empty.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "phrases")
    docs = in_small_batches(docs).select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // BYTES_IN_A_PARTITION + 1)
    survivors = materialize(frequent_keys(docs, partitions, least), f"{folder}/survivors")
    counts = materialize(exact_counts(docs, filter_of(survivors, partitions), least), f"{folder}/counts")

    phrases = counts.where("size > 1")
    words = F.split("phrase", " ")
    # Where each shorter phrase within a phrase starts, and its words.
    within = F.expr("flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), i -> array_join(slice(words, i, k), ' '))))")
    longer = phrases.where("size > 2").withColumn("words", words).select("lang", F.explode(within).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = phrases.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("n") * held_by_longer))

    cuts = kept.withColumn("words", words).select("lang", "phrase", F.col("n").alias("a"), "size", "words", F.explode(F.expr("sequence(1, size - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("first"), F.expr("array_join(slice(words, k + 1, size), ' ')").alias("rest"))
    parts = counts.where(F.col("n") >= least)  # a part occurs wherever its phrase does
    counted = with_count(with_count(cuts, parts, "first", "l"), parts, "rest", "r")
    score = F.expr("(CAST(a AS DECIMAL(20, 0)) * 2000000) DIV (CAST(l AS DECIMAL(20, 0)) + r)").cast("long")
    scored = counted.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.score", "cut.l", "cut.r")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    top = lambda rows, *keys: rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", *keys).orderBy(*order)).cast("long")).where(F.col("rank") <= best)
    # The best of each share first, so that no task sorts a whole language.
    few = top(scored.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(SALTS))), "share").drop("share", "rank")
    totals = counts.where("size = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    return top(few).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in the documents."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
