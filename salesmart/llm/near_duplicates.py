"""Near duplicates of texts by the Jaccard similarity of their word shingles, and the groups they form.

1. Every text gets SetSketch registers. Texts with equal shingle sets become one node.
2. Bands of registers that agree put nodes into a bucket. Each node is compared with a few nodes that many of its
   buckets share. Buckets that still hold several groups do so again with other partners, as long as that joins groups.
3. In buckets that then still hold several groups, all pairs across groups are compared, in blocks of nodes that travel
   together; only links leave a block.

A pair must be likely similar by its registers and is then confirmed on the full shingle sets. A pair within a group
that is already connected cannot change the groups, so it is never compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.set_sketch import REGISTERS, estimate_similarity, registers_of
from salesmart.llm.words import in_small_batches, shingle_hashes, word_hashes, words_of
from salesmart.operators.storage import materialize, new_run_dir

#: Registers in a band (two bytes each). Two texts at a similarity of 0.8 agree in none of the 32 bands once in 20 million times.
BAND = 4

#: Partners of a node in a round, and most rounds. What they leave apart is compared in blocks.
PARTNERS = 3
ROUNDS = 2

#: Nodes that are compared with as many others in one go.
BLOCK = 64

#: Pairs whose estimate is lower by this much than the similarity asked for are not compared: over five standard deviations.
MARGIN = 0.2


def shingle_set(text: str | None, size: int) -> np.ndarray:
    return np.unique(shingle_hashes(word_hashes(words_of(text)), size))


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """Size, 128-bit digest and registers of each document's shingle set; null digest and registers if it is empty."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, size) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "n_shingles": [len(s) for s in sets],
                "digest": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                "registers": [registers_of(s).tobytes() if len(s) else None for s in sets],
            })

    return in_small_batches(docs).select("doc_id", "text").mapInPandas(run, "doc_id long, n_shingles long, digest binary, registers binary")


def shared_buckets(nodes: DataFrame) -> DataFrame:
    """``bucket`` and ``node`` for buckets of two nodes or more."""
    band = F.explode(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)))
    rows = nodes.select("node", band.alias("band"), "registers").select(
        "node", F.xxhash64("band", F.substring("registers", F.col("band") * (2 * BAND) + 1, F.lit(2 * BAND))).alias("bucket"))
    return rows.join(rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket"), "bucket")


def between_groups(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """``bucket``, ``node`` and its ``component`` for buckets that hold several groups."""
    placed = buckets.select("bucket", "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    several = placed.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least != most").select("bucket")
    return placed.join(several, "bucket")


def partners(buckets: DataFrame, turn: int = 0) -> DataFrame:
    """Pairs ``a`` < ``b``: every node with a few leaders of other groups, each the one that it shares most buckets with.

    A bucket's leader is the node with the least hash, so the buckets of like texts mostly have the same one. Each
    partner and each ``turn`` has its own hashes and so other leaders.
    """
    least = lambda k: F.min(F.struct(F.xxhash64("node", F.lit(turn * PARTNERS + k)).alias("hash"), F.col("node").alias("leader"), F.col("component").alias("of")))
    leaders = buckets.groupBy("bucket").agg(*[least(k).alias(f"leader_{k}") for k in range(PARTNERS)])
    each = buckets.join(leaders, "bucket").select("node", "component", F.posexplode(F.array(*[f"leader_{k}" for k in range(PARTNERS)])).alias("k", "x"))
    shared = each.where(F.col("component") != F.col("x.of")).groupBy("node", "k", F.col("x.leader").alias("leader")).agg(F.count("*").alias("n"))
    best = shared.groupBy("node", "k").agg(F.max(F.struct("n", "leader")).alias("best"))
    return best.select(F.least("node", "best.leader").alias("a"), F.greatest("node", "best.leader").alias("b")).distinct()


def likely_alike(one: list[np.ndarray], two: list[np.ndarray], pairs: np.ndarray, percent: int) -> np.ndarray:
    """The rows of ``pairs`` (positions in two lists of shingle sets) whose sizes and registers make a link possible."""
    n, m = (np.array([len(s) for s in side], float) for side in (one, two))
    pairs = pairs[100 * np.minimum(n[pairs[:, 0]], m[pairs[:, 1]]) >= percent * np.maximum(n[pairs[:, 0]], m[pairs[:, 1]])]
    x, y = (np.array([registers_of(s) for s in side]) for side in (one, two))
    return np.concatenate([pairs[:0], *(
        some[estimate_similarity(x[some[:, 0]], y[some[:, 1]], n[some[:, 0]], m[some[:, 1]]) >= percent / 100 - MARGIN] for some in np.array_split(pairs, len(pairs) // 1000 + 1) if len(some))])


def are_linked(one: np.ndarray, two: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(one, two, assume_unique=True))
    return 100 * both >= percent * (len(one) + len(two) - both)


def linked_pairs(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose texts are alike."""
    side = lambda end: texts.select(F.col("node").alias(end), F.col("text").alias(f"text_{end}"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                few = batch.iloc[start : start + 256]
                sets = [[shingle_set(t, size) for t in few[c]] for c in ("text_a", "text_b")]
                likely = likely_alike(*sets, np.arange(len(few)).repeat(2).reshape(-1, 2), percent)[:, 0]
                yield few[["a", "b"]].iloc[[k for k in likely if are_linked(sets[0][k], sets[1][k], percent)]]

    return pairs.join(side("b"), "b").join(side("a"), "a").mapInPandas(run, "a long, b long")


def with_joined_groups(groups: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """``groups`` (node, component) after ``links`` between nodes; only groups that a link touches go through the search for components."""
    of = lambda end: groups.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}"))
    between = links.join(of("a"), "a", "left").join(of("b"), "b", "left").select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b"))
    joined = connected_components(between, folder)
    moved = groups.join(joined.select(F.col("node").alias("component"), F.col("component").alias("now")), "component", "left")
    known = moved.select("node", F.coalesce("now", "component").alias("component"))
    return known.unionByName(joined.join(groups, "node", "left_anti"))


def links_across_groups(placed: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between nodes that share a bucket but not a group; enough of them to join the groups that belong together.

    The nodes of a bucket with several groups meet under the name of its largest group. There those outside that
    group are compared with all.
    """
    largest = placed.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("largest"))
    met = placed.join(largest, "bucket").select(F.col("largest.component").alias("under"), "node", "component").distinct().withColumn("outside", F.col("component") != F.col("under"))
    counts = met.groupBy("under", "outside").agg(F.count("*").alias("n"))
    block = F.pmod(F.xxhash64("node"), F.ceil(F.col("n") / BLOCK)).alias("block")
    blocks = met.join(counts, ["under", "outside"]).select("under", "outside", "node", "component", block).join(texts, "node").groupBy("under", "outside", "block").agg(
        F.collect_list(F.struct("node", "component", "text")).alias("members"))
    # Pairs of blocks are matched by name before their texts join them, so that a large group is spread over many tasks.
    names = met.join(counts, ["under", "outside"]).select("under", "outside", block).distinct()
    side = lambda table, end: table.select("under", *[F.col(c).alias(f"{c}_{end}") for c in table.columns[1:]])
    to_compare = (
        side(names.where("outside"), "one").join(side(names, "two"), "under").where("not outside_two or block_one <= block_two")
        .join(side(blocks, "one"), ["under", "outside_one", "block_one"]).join(side(blocks, "two"), ["under", "outside_two", "block_two"])
        .select("members_one", "members_two")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                one, two = (batch.column(c)[k].as_py() for c in ("members_one", "members_two"))
                sets = [[shingle_set(x["text"], size) for x in side] for side in (one, two)]
                across = np.array([(i, j) for i, x in enumerate(one) for j, y in enumerate(two) if x["component"] != y["component"]], int).reshape(-1, 2)
                group = {x["component"]: x["component"] for x in (*one, *two)}
                found = []
                for i, j in likely_alike(*sets, across, percent):
                    new, old = group[one[i]["component"]], group[two[j]["component"]]
                    if new != old and are_linked(sets[0][i], sets[1][j], percent):  # groups that have just been joined are one
                        found.append((*sorted((one[i]["component"], two[j]["component"])), *sorted((one[i]["node"], two[j]["node"]))))
                        group = {c: new if g == old else g for c, g in group.items()}
                yield pa.RecordBatch.from_arrays([pa.array([link[k] for link in found], pa.int64()) for k in range(4)], ["one", "two", "a", "b"])

    # Many blocks can find the same two groups alike; one link joins them.
    found = to_compare.mapInArrow(run, "one long, two long, a long, b long")
    return found.groupBy("one", "two").agg(F.min(F.struct("a", "b")).alias("link")).select("link.a", "link.b")


def find_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every row of ``docs`` (doc_id, text; other columns are ignored).

    Documents whose sets of ``shingle_words``-word shingles share ``percent`` of their union are linked. ``component_id``
    is the smallest doc_id among all that are linked directly or by way of others, and only that one is ``kept``.
    A text of fewer words is one shingle. Missing and blank texts have none, and nothing links them. Rows with the
    same doc_id are one document and are kept or not together. Rows without doc_id link nothing and are kept;
    their component_id is null.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near-duplicates")
    save = lambda df, name: materialize(df, f"{folder}/{name}")

    sketched = save(sketches(docs, shingle_words), "sketches")
    known = sketched.where(F.col("doc_id").isNotNull() & F.col("digest").isNotNull())
    classes = save(known.groupBy("digest").agg(F.min("doc_id").alias("node")), "classes")
    nodes = known.join(classes.withColumnRenamed("digest", "first"), (F.col("doc_id") == F.col("node")) & (F.col("digest") == F.col("first"))).select("node", "n_shingles", "registers")
    buckets = save(shared_buckets(nodes), "buckets")
    texts = save(docs.select(F.col("doc_id").alias("node"), "text").join(buckets.select("node").distinct().hint("shuffle_hash"), "node"), "texts")

    groups, joined = spark.createDataFrame([], "node long, component long"), True
    apart = save(buckets.withColumn("component", F.col("node")), "apart-0")
    for turn in range(ROUNDS + 1):
        more = turn < ROUNDS and joined
        found = linked_pairs(partners(apart, turn), texts, shingle_words, percent) if more else links_across_groups(apart, texts, shingle_words, percent)
        found = save(found, f"links-{turn}")
        joined = bool(found.limit(1).count())
        if joined:
            groups = save(with_joined_groups(groups, found, f"{folder}/joined-{turn}"), f"groups-{turn}")
        if not more:
            break
        if joined:
            apart = save(between_groups(apart, groups), f"apart-{turn + 1}")

    placed = classes.join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return sketched.join(placed, "digest", "left").select("doc_id", "n_shingles", own.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by their two-word shingles."""
    return find_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle_words=2)
