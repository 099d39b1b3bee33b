"""Operators that learn from or compare whole tables, on small tables that the tests build."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from salesmart.llm import language_model, near_duplicates, set_sketch, toxicity
from salesmart.llm.components import connected_components


def groups_by_force(docs, size):
    sets = {}
    for i, text in docs:
        words = (text or "").split()
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {(i, len(sets[i]), group[i], group[i] == i) for i in sets}


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)  # so that groups take several blocks
    draw, docs = random.Random(7), [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "one"), (5, "two words")]
    for _ in range(12):
        first = [f"w{draw.randint(0, 500)}" for _ in range(draw.randint(20, 120))]
        for _ in range(draw.choice((1, 3, 40))):
            copy = list(first)
            for _ in range(draw.randint(0, len(copy) // 6)):
                copy[draw.randrange(len(copy))] = f"x{draw.randint(0, 9999)}"
            docs.append((len(docs), " ".join(copy)))
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, node string")
    for size in (2, 5):
        assert {tuple(r) for r in near_duplicates.find_groups(table, size).collect()} == groups_by_force(docs, size)
    assert near_duplicates.find_groups(table.limit(0)).count() == 0
    odd = near_duplicates.find_groups(spark.createDataFrame([(None, "a b c"), (8, "a b c"), (8, "a b c"), (9, "a b c")], "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in odd) == [(0, 0, True), (8, 8, True), (8, 8, True), (9, 8, False)]


def test_links_stay_fewer_than_the_copies_of_a_large_group(spark, monkeypatch):
    draw, linked = random.Random(2), []
    first = [f"w{k}" for k in range(60)]
    copies = [" ".join(w if draw.random() > 0.03 else f"x{draw.randint(0, 99999)}" for w in first) for _ in range(700)]
    monkeypatch.setattr(near_duplicates, "connected_components", lambda edges, folder: linked.append(edges.count()) or connected_components(edges, folder))
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    docs = list(enumerate(copies))
    got = near_duplicates.find_groups(spark.createDataFrame(docs, "doc_id long, text string"), 2).collect()
    assert {tuple(r) for r in got} == groups_by_force(docs, 2)
    # A round of partners gives each node one link at most.
    assert len(linked) <= near_duplicates.ROUNDS + 1 and linked[-1] < 2 * len(docs)


def test_registers_merge_and_estimate():
    draw = np.random.RandomState(1)
    one, two = (draw.randint(0, 2**63, 2000).astype(np.uint64) for _ in range(2))
    both = np.concatenate([one, two])
    x, y, z = map(set_sketch.registers_of, (one, two, both))
    assert (np.maximum(x, y) == z).all()
    estimate = set_sketch.estimate_similarity(np.array([x, x, x]), np.array([x, y, z]), np.array([2000, 2000, 2000]), np.array([2000, 2000, 4000]))
    assert np.abs(estimate - [1, 0, 0.5]).max() < 0.12


def test_components_of_a_long_path(spark, tmp_path):
    edges = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges, str(tmp_path)).collect()}
    assert got == {k: 1 for k in range(1, 41)} | {100: 100, 101: 100}


def test_toxicity_on_held_out_texts(spark):
    draw, words = random.Random(3), [f"{a}{b}" for a in "abcdefghij" for b in ("lor", "mip", "sum", "dol", "tan")]
    rows = []
    for i in range(600):
        toxic = i % 4 == 0
        text = [draw.choice(words) for _ in range(draw.randint(5, 60))]
        for _ in range(toxic * draw.randint(1, 4)):
            text.insert(draw.randrange(len(text)), draw.choice(["scoundrel", f"vermin{draw.choice(words)}"]))  # made-up insults
        rows.append((i, " ".join(text), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs.select("doc_id", "toxic").where("doc_id < 400"))
    right = sum((model.score(text) >= toxicity.THRESHOLD) == bool(toxic) for i, text, toxic in rows if i >= 400)
    assert right >= 195
    more = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "SCOUNDREL " * 5000, "c")], "doc_id long, text string, score string")
    scores = [r.score for r in toxicity.score_toxicity(more, model).orderBy("doc_id").collect()]
    assert scores[0] == scores[1] < toxicity.THRESHOLD < scores[2] <= 1
    repeated = toxicity.fit(docs.union(docs.where("toxic = 1 and doc_id < 400").crossJoin(spark.range(9)).drop("id")), docs.select("doc_id", "toxic").where("doc_id < 400"))
    assert all(abs(repeated.score(text) - model.score(text)) < 1e-9 for _, text, _ in rows[:50])
    nothing = toxicity.fit(docs, docs.select("doc_id", "toxic").limit(0))
    assert 0 <= nothing.score("anything") < toxicity.THRESHOLD


def test_language_model(spark, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON_WORDS", 60)  # so that most words are looked up
    draw = random.Random(6)
    speak = lambda n, tongue: " ".join(f"{tongue}{int(draw.paretovariate(0.8)) % 300}" for _ in range(n))
    rows = [(i, speak(draw.randint(1, 80), draw.choice("PQ"))) for i in range(400)] + [(900, None), (901, ""), (902, "new new P1"), (903, "p1 " * 20_000), (0, "P1 q2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    trains = F.col("doc_id") % 5 != 1
    counts = Counter(w for i, t in rows if i % 5 != 1 for w in [*(t or "").lower().split(), None])
    total, distinct = sum(counts.values()), len(counts)
    got = language_model.score_texts(docs, trains).collect()
    want = sorted((i, i % 5 == 1, len(w), sum(counts[x] > 0 for x in w), total, round(sum(math.log10((counts[x] + 0.5) / (total + 0.5 * (distinct + 1))) for x in w), 4)) for i, t in rows for w in [[*(t or "").lower().split(), None]])
    assert sorted((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got) == want
    unseen = [r for r in got if r.held_out and r.doc_id < 400]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert all(r.score < 0 for r in got)
    assert language_model.score_texts(docs.limit(0), trains).count() == 0
