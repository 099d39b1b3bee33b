"""Packing, clustering and phrase mining against plain loops, on small tables that the tests build."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from salesmart.llm import clustering, packing, phrases


def test_packed_pieces_give_back_every_document(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    draw = random.Random(4)
    letters = "aeiou sTRn .,'!\t\n0129éßÄñ²Σ¿ああ́ \x1c"  # made-up text with odd characters
    texts = [None, "", " \n", "<|endoftext|> don't", "a.b...c'll", "x" * 3000, "word " * 9000] + ["".join(draw.choice(letters) for _ in range(draw.randint(1, 900))) for _ in range(80)]
    rows = [(k if k != 9 else None, t, "x") for k, t in enumerate(texts)] + [(3, texts[3], "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = packing.pack(docs, path, longest=256).collect()
    found = defaultdict(list)
    for r in sorted(got, key=lambda r: r.start):
        assert r.length == len(r.ids) <= 256 and r.length & (r.length - 1) == 0
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        found[r.doc_id].append(r)
    for doc_id, text, _ in rows:
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        pieces = found[doc_id][:: 2 if doc_id == 3 else 1]
        assert [i for r in pieces for i in r.ids] == want and {r.doc_tokens for r in pieces} == {len(want)}
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
    in_order = sorted(got, key=lambda r: r.sequence_id)
    assert [r.sequence_id for r in in_order] == list(range(len(got)))
    assert [r.length for r in in_order] == sorted((r.length for r in got), reverse=True)  # a bucket's ids are consecutive
    assert packing.pack(docs.limit(0), path).count() == 0
    with pytest.raises(ValueError):
        packing.pack(docs, path, longest=100)


def test_nearest_centroids_equal_all_distances():
    draw = np.random.RandomState(2)
    for k, dims, spread in ((8, 64, 300), (40, 3, 4), (1, 5, 9), (7, 1, 3)):
        vectors, centroids = (draw.randint(-spread, spread, (n, dims)).astype(np.int64) for n in (700, k))
        centroids[-1] = centroids[0]  # a tie
        distances = ((vectors[:, None] - centroids[None]) ** 2).sum(2)
        found, least = clustering.nearest(vectors, centroids)
        assert (found == distances.argmin(1)).all() and (least == distances.min(1)).all()


def test_clusters_equal_a_plain_loop(spark):
    draw = random.Random(8)
    rows = [(k, [draw.gauss(k % 5, 0.7) for _ in range(4)]) for k in range(300)] + [(7, [5.0] * 4), (7, [5.0] * 4), (None, [0.5, -0.5, 0.0, 2.0])]
    odd = [(900, None), (901, []), (902, [1.0] * 5), (903, [1.0, None, 1.0, 1.0]), (904, [float("nan")] * 4), (905, [float("-inf")] * 4), (906, [1e300] * 4)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, x string")
    vectors = [(i, [int(np.floor(1024 * c)) for c in v]) for i, v in rows]
    first = sorted(vectors, key=lambda r: (hashlib.sha256(f"3:{'null' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in first[:6]]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    place = lambda v: min(range(6), key=lambda c: (distance(v, centroids[c]), c))
    for _ in range(4):
        members = defaultdict(list)
        for _, v in vectors:
            members[place(v)].append(v)
        centroids = [[sum(x) // len(members[c]) for x in zip(*members[c])] if c in members else centroids[c] for c in range(6)]
    got, last = clustering.cluster(table, k=6, dims=4, rounds=4)
    assert last.tolist() == centroids
    assert Counter(map(tuple, got.collect())) == Counter((i, place(v), distance(v, centroids[place(v)])) for i, v in vectors)
    assert clustering.cluster(table.limit(0), k=6, dims=4)[0].count() == 0
    assert clustering.cluster(table.where("vec_id = 7"), k=6, dims=4)[0].count() == 3


def phrases_by_force(docs, least, best):
    counts, out = defaultdict(Counter), []
    for lang, text in docs:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        total, scored = sum(n for p, n in f.items() if len(p) == 1), []
        frequent = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in frequent.items()):
                continue
            score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, total, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:best])]
    return sorted(out)


def test_phrases_equal_brute_force(spark, monkeypatch):
    draw = random.Random(5)
    words = ["the", "The", "of", "new", "york", "São", "ÉA", "über", "x y", "\x1c", *(f"w{k}" for k in range(40))]
    docs = [(draw.choice(["en", "de", None]), "".join(draw.choice(words[: draw.choice((5, 12, 50))]) + draw.choice([" ", " ", " ", "  ", "\t", ". ", "!", "\r\n"]) for _ in range(draw.randint(0, 60)))) for _ in range(900)]
    docs += [("en", None), ("en", ""), ("und", " . ,"), ("fr", "a b"), ("en", "ice cream van man " * 3000), ("en", "ha " * 500)]
    table = spark.createDataFrame([(*d, 1) for d in docs], "lang string, text string, n int")
    want = phrases_by_force(docs, 30, 25)
    assert sorted(map(tuple, phrases.collocations(table, best=25).collect())) == want
    # Summaries and a filter too small for all phrases.
    for name, value in {"ROOM": 1, "BITS_EACH": 1}.items():
        monkeypatch.setattr(phrases, name, value)
    assert sorted(map(tuple, phrases.collocations(table.repartition(3), best=25).collect())) == want
    assert phrases.collocations(table.limit(0)).count() == 0


def test_a_full_summary_keeps_what_is_frequent():
    draw, summary, true = np.random.RandomState(1), None, Counter()
    rows = [np.concatenate([draw.randint(0, 2**31, 400), np.repeat(draw.randint(0, 20, 10), 5)]).astype(np.uint32) for _ in range(60)]
    total, threshold = sum(map(len, rows)), 60
    summary = phrases.Summary(total // threshold + 1)
    for row in rows:
        true.update(row.tolist())
        summary.merge(*np.unique(row, return_counts=True))
    kept = dict(zip(summary.keys.tolist(), summary.counts.tolist()))
    assert len(kept) <= summary.room and summary.lowered < threshold
    assert all(kept.get(k, 0) <= n <= kept.get(k, 0) + summary.lowered for k, n in true.items())
    assert {k for k, n in true.items() if n >= threshold} <= set(kept)


def test_long_texts_are_counted_in_parts(monkeypatch):
    monkeypatch.setattr(phrases, "BYTES_AT_ONCE", 50)
    text = b"one two three. four five six seven! " * 40 + b"no sign " * 30
    parts = list(phrases.parts_of(text))
    assert b"".join(parts) == text and len(parts) > 20 and all(part[-1:] in b".!" for part in parts[:-1])
