"""Toxicity by weak supervision: many word voters, a label model of them, and a linear classifier.

1. Voters are words (the lexicon) and beginnings of words (the patterns) that occur far more often in texts marked
   toxic than in others. A voter votes for every text that has it and abstains on the rest.
2. A generative label model estimates by expectation maximisation how often each voter fires on toxic and on
   other texts. Voters that fire together by more than chance share one vote, by their measured correlation.
3. A logistic classifier over the voters' strengths is trained on the label model's posterior labels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.words import in_fold, in_small_batches

#: Labelled texts that the voters and the classifier are fitted on, at most: a sample by hash of the id.
MOST_LABELLED = 20_000

#: Voters at most, and the fewest toxic texts that must have one.
MOST_VOTERS = 400
LEAST_TOXIC = 5

#: Lengths of the word beginnings that may vote.
BEGINNINGS = (4, 5, 6, 7)

#: Texts with this score or more count as toxic.
THRESHOLD = 0.3

LETTERS = re.compile(r"[^\W\d_]+")


def signs_of(text: str | None) -> Counter:
    """How often each lower-case word of ``text``, and each beginning of a longer word (``ach*``), occurs."""
    words = Counter(LETTERS.findall((text or "").lower()))
    out = Counter(words)
    for word, n in words.items():
        for size in BEGINNINGS:
            if len(word) > size:
                out[word[:size] + "*"] += n
    return out


@dataclass
class Classifier:
    """Weights of the voters; plain data that is sent to the tasks."""

    weights: dict[str, float]
    bias: float
    beginnings: tuple[int, ...]

    def score(self, text: str | None) -> float:
        """Between 0 and 1; a text without any voter, so also an empty one, gets the lowest score."""
        get, total = self.weights.get, self.bias
        for word, n in Counter(LETTERS.findall((text or "").lower())).items():
            weight = get(word, 0.0)
            for size in self.beginnings:
                if len(word) > size:
                    weight += get(word[:size] + "*", 0.0)
            if weight:
                total += weight * min(n, 3)
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit_label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 10) -> np.ndarray:
    """The posterior probability that each text is toxic, from its ``votes`` (texts x voters, true or false).

    Starts from the given ``labels`` and returns to them with the weight of one strong voter, so that the two classes
    cannot change places. A voter's evidence is divided by its summed correlation with all voters.
    """
    x = votes.astype(np.float32)
    together = (x.T @ x).astype(float) / len(x) - np.outer(x.mean(0), x.mean(0))
    spread = np.sqrt(np.diag(together).clip(1e-9))
    shared = np.clip(together / np.outer(spread, spread), 0, 1).sum(1).clip(1)
    belief = np.where(labels > 0, 0.95, 0.05)
    for _ in range(rounds):
        prior = belief.mean()
        on_toxic = (belief @ x + 0.1) / (belief.sum() + 1)
        on_other = ((1 - belief) @ x + 0.1) / ((1 - belief).sum() + 1)
        evidence = x @ (np.log(on_toxic / on_other) / shared) + (1 - x) @ (np.log((1 - on_toxic) / (1 - on_other)) / shared)
        marked = np.where(labels > 0, 3.0, -3.0)
        belief = 1 / (1 + np.exp(-np.clip(np.log(prior / (1 - prior)) + evidence + marked, -30, 30)))
    return belief


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.02, rounds: int = 25) -> np.ndarray:
    """Weights by Newton's method on soft labels ``y``; the last column of ``x`` is the constant."""
    w = np.zeros(x.shape[1])
    ridge = np.full(len(w), penalty)
    ridge[-1] = 1e-3
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(((x * (p * (1 - p)).astype(x.dtype)[:, None]).T @ x).astype(float) + np.diag(ridge), x.T @ (p - y) + ridge * w)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w


def fit(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> Classifier:
    """A classifier from the labelled rows of ``docs``: at most about ``most`` of them, which hash of the id selects.

    Rows that share a doc_id count once, with the least of their texts if these differ.
    Without any text marked toxic, or any not marked so, nothing can be told apart and every score is the same.
    """
    labels = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    spark = docs.sparkSession
    share = min(1.0, most / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # Copies of a labelled row are one document, and say no more than it.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.max("toxic").alias("toxic"))

    def signs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                few = batch[["doc_id", "text", "toxic"]].iloc[start : start + 200]
                out = [(i, toxic, sign, n) for i, text, toxic in few.itertuples(index=False) for sign, n in [*signs_of(text).items(), ("", 1)]]  # "" counts the texts
                yield pd.DataFrame(out, columns=["doc_id", "toxic", "sign", "n"])

    found = in_small_batches(texts).mapInPandas(signs, "doc_id long, toxic int, sign string, n int").persist()
    is_toxic = (F.col("toxic") > 0).cast("long")
    totals = found.where("sign = ''").agg(F.coalesce(F.sum(is_toxic), F.lit(0)), F.count("*")).first()
    toxic, other = totals[0], totals[1] - totals[0]
    if not toxic or not other:
        found.unpersist()
        return Classifier({}, -2.0 if not toxic else 2.0, BEGINNINGS)
    marks = F.sum(is_toxic)
    ratio = F.log((marks + 0.5) / toxic) - F.log((F.count("*") - marks + 0.5) / other)
    voters = [
        x.sign for x in found.where("sign != ''").groupBy("sign").agg(marks.alias("hits"), ratio.alias("ratio"))
        .where((F.col("hits") >= LEAST_TOXIC) & (F.col("ratio") > 2)).orderBy(F.desc(F.col("ratio") * F.sqrt("hits")), "sign").limit(MOST_VOTERS).collect()
    ]
    number = spark.createDataFrame(list(enumerate(voters)), "k int, sign string")
    hits = found.join(F.broadcast(number), "sign").select("doc_id", "toxic", "k", F.least("n", F.lit(3)).alias("n")).toPandas()
    found.unpersist()

    # Texts without any voter are alike, so they follow as rows of zeros.
    ids, at = np.unique(hits["doc_id"], return_inverse=True)
    marked = np.zeros(totals[1], np.int8)
    marked[at] = hits["toxic"]
    marked[len(ids) : len(ids) + toxic - int((marked[: len(ids)] > 0).sum())] = 1
    x = np.zeros((len(marked), len(voters) + 1), np.float32)
    x[:, -1] = 1
    x[at, hits["k"]] = hits["n"]
    weights = fit_logistic(x, fit_label_model(x[:, :-1] > 0, marked))
    # Calibrated on the labels themselves, so that scores are shares of texts marked toxic.
    slope, shift = fit_logistic(np.stack([x @ weights, np.ones(len(x))], 1), marked > 0, penalty=0.01)
    return Classifier(dict(zip(voters, map(float, slope * weights))), float(slope * weights[-1] + shift), BEGINNINGS)


def score_toxicity(docs: DataFrame, classifier: Classifier, text: str = "text", score: str = "score") -> DataFrame:
    """Adds ``score``, from 0 to 1, of the whole ``text``; a column of that name is replaced."""

    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([classifier.score(t) for t in batch], batch.index, "float64")

    scored.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return in_small_batches(docs).withColumn(score, F.pandas_udf(scored, T.DoubleType())(F.col(text)))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labels is held out from learning."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = in_fold(F.col("doc_id"), 4, 2)
    scored = score_toxicity(docs.select("doc_id", "text"), fit(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
