"""Log probabilities of whole texts under a neural language model of the corpus, beside those of a unigram model.

A text is its words (see ``words_of``) and one end mark. Word counts come from all training texts. The most frequent
words are classes of their own; the others form classes by their last letters. The probability of a word is that
of its class after the class before it, which a log-bilinear model gives, times its own share of the class.

Counts of frequent words are sent to every task. A text's other words are looked up in the full table by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.log_bilinear import train
from salesmart.llm.words import in_fold, in_small_batches, words_of
from salesmart.operators.storage import materialize, new_run_dir

#: Classes: the end mark, frequent words, and endings of two bytes (the last class has all other endings).
WORD_CLASSES, ENDING_CLASSES = 700, 323
CLASSES = 1 + WORD_CLASSES + ENDING_CLASSES

#: Words whose counts are sent to the tasks: a few MB.
COMMON_WORDS = 100_000

#: Distinct words that a task counts before it passes them on.
WORDS_IN_MEMORY = 300_000


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (bytes) and ``n`` over all texts of ``docs``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(words_of(text))
                if len(counts) > WORDS_IN_MEMORY:
                    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    return docs.select("text").mapInPandas(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Common words by number from 0 in order of frequency, their counts, and the classes of endings."""

    numbers: dict[bytes, int]
    counts: np.ndarray
    endings: dict[bytes, int]

    def read(self, text: str | None) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Numbers (-1 for words that aren't common) and classes of a text's words, and its uncommon words."""
        words = words_of(text)
        numbers = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int32, len(words))
        classes = numbers + 1
        rare = np.flatnonzero((numbers < 0) | (numbers >= WORD_CLASSES)).tolist()
        classes[rare] = [self.endings.get(words[i][-2:], CLASSES - 1) for i in rare]
        return numbers, classes, [words[i] for i in np.flatnonzero(numbers < 0).tolist()]


def count_neighbours(docs: DataFrame, vocabulary) -> np.ndarray:
    """How often each class follows each other in ``docs``, where texts begin after an end mark. At most 2**20 numbers."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            flat = np.concatenate([np.zeros(1, np.int64), *(x for text in batch["text"] for x in (vocabulary.value.read(text)[1], np.zeros(1, np.int64)))])
            counts += np.bincount(flat[:-1] * CLASSES + flat[1:], minlength=len(counts))
        pairs = np.flatnonzero(counts)
        yield pd.DataFrame({"pair": pairs, "n": counts[pairs]})

    found = docs.select("text").mapInPandas(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(CLASSES * CLASSES)
    out[found["pair"]] = found["n"]
    return out.reshape(CLASSES, CLASSES)


def score_texts(docs: DataFrame, is_training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of every row of ``docs``, learned from those where ``is_training`` holds.

    Returns ``key``, held_out, n_tokens, n_known (tokens that occur in training), train_tokens, base_score (log10 of the
    text's probability by word counts alone, smoothed by half a token) and score (by the language model). A missing
    or empty text is an end mark alone. Repeated rows each count and are scored alike. Without training texts nothing is
    known, and the counts are those of the smoothing.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "language-model")
    docs = in_small_batches(docs).select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(is_training, F.lit(False)).alias("trains"))
    training = docs.where("trains")
    words = materialize(count_words(training), f"{folder}/words")
    ends = training.count()
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_all, distinct = totals[0] + ends, totals[1] + (ends > 0)

    common = words.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).collect()
    numbers, counts = {bytes(row.word): k for k, row in enumerate(common)}, np.array([row.n for row in common], np.int64)
    # At most 65,000 endings; those of frequent words count as well, which does no harm to the choice of classes.
    ending = F.expr("substring(word, greatest(octet_length(word) - 1, 1), 2)")
    by_ending = words.groupBy(ending.alias("ending")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).orderBy(F.desc("n"), "ending").collect()
    endings = {bytes(row.ending): 1 + WORD_CLASSES + k for k, row in enumerate(by_ending[: ENDING_CLASSES - 1])}
    size, members = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in by_ending:
        at = endings.get(bytes(row.ending), CLASSES - 1)
        size[at], members[at] = size[at] + row.n, members[at] + row.words
    for row in common[:WORD_CLASSES]:
        at = endings.get(bytes(row.word)[-2:], CLASSES - 1)
        size[at], members[at] = size[at] - row.n, members[at] - 1

    vocabulary = spark.sparkContext.broadcast(Vocabulary(numbers, counts, endings))
    model = spark.sparkContext.broadcast((
        train(count_neighbours(training, vocabulary)).astype(np.float32),
        # A word's share of its class is its smoothed count by this; a word that is a class has all of it.
        np.log10(size + 0.5 * (members + 1)),
    ))
    end_score = np.log10(ends + 0.5)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        v, (follows, class_size) = vocabulary.value, model.value
        logs = np.log10(v.counts + 0.5)
        for batch in batches:
            out = []
            for key, text, trains in batch[["key", "text", "trains"]].itertuples(index=False):
                numbers, classes, rare = v.read(text)
                path = np.concatenate([[0], classes, [0]])
                shared, known = classes > WORD_CLASSES, numbers[numbers >= 0]
                in_class = logs[numbers[shared & (numbers >= 0)]].sum() - class_size[classes[shared]].sum()
                out.append((key, trains, len(numbers) + 1, len(known) + (ends > 0), logs[known].sum() + end_score, follows[path[:-1], path[1:]].sum(dtype=float) + in_class, rare))
            yield pd.DataFrame(out, columns=["key", "trains", "n_tokens", "n_known", "base", "score", "rare"])

    scored = materialize(
        docs.mapInPandas(run, f"key {docs.schema['key'].dataType.simpleString()}, trains boolean, n_tokens long, n_known long, base double, score double, rare array<binary>")
        .withColumn("row", F.monotonically_increasing_id()), f"{folder}/scored")
    looked_up = (
        scored.select("row", F.explode("rare").alias("word")).join(words, "word", "left").groupBy("row")
        .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("logs"), F.count("n").alias("found"))
    )
    logs = F.coalesce("logs", F.lit(0.0))
    return scored.drop("rare").join(looked_up, "row", "left").select(
        F.col("key").alias(key), (~F.col("trains")).alias("held_out"), "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(int(n_all)).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * F.lit(float(np.log10(n_all + 0.5 * (distinct + 1))))).alias("base_score"),
        (F.col("score") + logs).alias("score"),
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of every document; a fifth of them is held out from learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_texts(docs, ~in_fold(F.col("doc_id"), 5, 1))
