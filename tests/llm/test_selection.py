"""Filter audit, exact search and resampling against brute force over small rows made for the test."""

import hashlib
import math
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from ledgerline.llm import filter_audit, resampling, top_matches

DOCS = "doc_id long, text string, lang string, rank string, rows int, hash string"


def audited(rows, labels):
    """The audit's counts, by applying the filters in every order."""
    def words(t):
        return re.findall(r"[^\x20\x09-\x0D]+", t)
    texts = [(i, t or "", lang or "") for i, t, lang in rows]
    fails = []
    for i, t, _ in texts:
        w = words(t)
        fails.append({f for f, bad in zip("ABCDE", (
            len(w) < 100, 100 * len(set(w)) < 80 * len(w), 100 * len(re.findall("[A-Z]", t)) > 10 * len(t), bool(re.search("[#$%&*|]", t)),
            i is not None and any(j is not None and j < i and t == u for j, u, _ in texts))) if bad})
    out = {}
    for order in map("".join, permutations("ABCDE")):
        left = set(range(len(texts)))
        for step, f in enumerate(order, 1):
            gone = {k for k in left if f in fails[k]}
            for part in {p for *_, p in texts}:
                own = {k for k in range(len(texts)) if texts[k][2] == part}
                lost = [labels.get(texts[k][0], (None, None)) for k in gone & own]
                out[part, order, step] = [len((left - gone) & own), len(gone & own), sum(f in fails[k] for k in own - left),
                                          sum(fails[k] == {f} for k in own), sum(q == 1 for q, _ in lost), sum(t == 1 for _, t in lost)]
            left -= gone
    for part, order, step in list(out):
        out[part, order, step].append(sum(out[part, o, o.index(order[step - 1]) + 1][1] for o in map("".join, permutations("ABCDE"))))
    return {k: tuple(v) for k, v in out.items()}


def test_filter_counts_match_brute_force(spark):
    rng = np.random.default_rng(3)
    def text(n, kinds):
        return " ".join(f"w{k}" for k in rng.integers(0, kinds, n))
    pool = [text(150, 10**6), text(150, 10), text(20, 10**6), text(120, 10**6).upper(), text(150, 10**6) + " 5 %", "Ab  C d\n", "", None, "é🎯"]
    rows = [(int(i), pool[int(rng.integers(len(pool)))], [None, "", "en", "de"][int(rng.integers(4))]) for i in rng.permutation(60)]
    rows += [rows[0], rows[0], (None, pool[0], "en"), (None, pool[0], "en"), (None, None, None), (3, pool[1], "en")]
    labels = {i: (int(rng.integers(2)), int(rng.integers(2))) for i in range(0, 60, 2)}
    docs = spark.createDataFrame([(*r, "x", 9, "y") for r in rows], DOCS)
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(None, 1, 1), (1, None, None)], "doc_id long, quality int, toxic int")
    got = {(r[0], r[1], r[2]): tuple(r[3:]) for r in filter_audit.filter_interactions(docs, marks).collect()}
    assert got == audited(rows, labels)
    assert filter_audit.filter_interactions(docs.limit(0), marks).count() == 0


def best(vectors, queries, k):
    out = {}
    for q in queries:
        own = vectors[q]
        scores = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in vectors.items() if i != q and len(v) == len(own))
        out |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("block", [64, 1 << 20])
def test_top_matches_equal_brute_force(spark, monkeypatch, block):
    rng = np.random.default_rng(block)
    monkeypatch.setattr(top_matches, "QUERIES", 7)
    centres = rng.normal(size=(4, 5))
    rows = [(k, [float(x) for x in centres[k % 4] * (1 + k % 3) + rng.normal(size=5) * 0.1]) for k in range(300)]
    rows += [(k, rows[0][1]) for k in range(300, 330)] + [(400, [1.0, 2.0]), (401, [-1.0, 0.5]), (500, [0.0] * 5)]
    odd = [(600, None), (610, [None] * 5), (620, [float("nan")] * 5), (630, [float("inf")] * 5), (None, [9.0] * 5)]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<float>, score string").repartition(3)
    codes = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in rows}
    expected = best(codes, [i for i in codes if i % 10 == 0], 4)
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in top_matches.top_matches(df, df.vec_id % 10 == 0, k=4).collect()}
    assert got == expected
    assert top_matches.top_matches(df.limit(0), df.vec_id % 10 == 0).count() == 0


def test_lists_are_left_early_and_nothing_is_lost():
    rng = np.random.default_rng(5)
    # A few large vectors on top of many small ones: the bound falls quickly.
    rows = np.vstack([rng.integers(-9, 9, (5000, 6)), rng.integers(-900, 900, (40, 6))])
    queries = rng.integers(-50, 50, (20, 6))
    search = top_matches._Best(np.arange(-20, 0), queries, 3)
    read = []
    keep = search._score
    search._score = lambda q, ids, part: (read.append(len(q) * len(ids)), keep(q, ids, part))
    ids = rng.permutation(len(rows))
    for part in np.array_split(np.arange(len(rows))[::-1], 10):
        search.read(ids[part], rows[part])
    exact = queries @ rows.T
    for q in range(20):
        order = np.lexsort((ids, -exact[q]))[:3]
        assert search.found[2][search.found[0] == q].tolist() == ids[order].tolist()
    assert sum(read) < 0.3 * exact.size


def test_large_numbers_stay_exact():
    a = np.array([[2**30 + 1, 3]])
    assert top_matches._products(a, a)[0, 0] == (2**30 + 1) ** 2 + 9


def drawn(docs, target, percent):
    """Features, weights, scores and ranks by their definition."""
    def runs(t):
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(b"[A-Z]", lambda m: m[0].lower(), (t or "").encode()))
        return len(words), words + [a + b" " + b for a, b in zip(words, words[1:])]
    bucket = lambda f: zlib.crc32(f) % 10000
    s, t = (Counter(bucket(f) for x in texts for f in runs(x)[1]) for texts in ([x for _, x in docs], target))
    S, T = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + 10000) / ((s[b] + 1) * (T + 10000))))
    rows = {}
    for i, x in docs:
        n, found = runs(x)
        weight = sum(gain(bucket(f)) for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n]
    open_ = sorted((-r[2], i) for i, r in rows.items() if r[4] >= 20)
    for rank, (_, i) in enumerate(open_[:percent * len(open_) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(r[:4]) for i, r in rows.items()}


@pytest.mark.parametrize("part", [7, 1 << 20])
def test_resampling_matches_its_definition(spark, monkeypatch, part):
    monkeypatch.setattr(resampling, "PART", part)
    rng = np.random.default_rng(2)
    def text(a, b):
        return "".join(f"Wö{k}{' -_?'[k % 4]} " for k in rng.integers(a, b, rng.integers(5, 60)))
    docs = [(k, text(0, 50) if k % 3 else text(40, 90)) for k in range(80)] + [(100, None), (101, ""), (102, "..."), (103, "one"), (104, "x " * 30), (105, "x " * 30)]
    target = [text(40, 90) for _ in range(10)] + [None]
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, rank string")
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    # The module's setting reaches the tasks with the function only, so parts are also checked here.
    for _, t in docs:
        whole = Counter(h for _, hashes in resampling.run_hashes((t or "").encode(), 3) for h in hashes)
        monkeypatch.setattr(resampling, "PART", 1 << 20)
        assert whole == Counter(h for _, hashes in resampling.run_hashes((t or "").encode(), 3) for h in hashes)
        monkeypatch.setattr(resampling, "PART", part)
    rows = resampling.resample(df, goal).collect()
    assert {r["doc_id"]: tuple(r[1:]) for r in rows} == drawn(docs, target, 25) and len(rows) == len(docs)
    assert resampling.resample(df.limit(0), goal).count() == 0


def test_null_and_repeated_ids_are_drawn(spark):
    df = spark.createDataFrame([(None, "a b " * 20), (None, None), (5, "c d " * 20), (5, "c d " * 20)], "doc_id long, text string")
    rows = resampling.resample(df, df, percent=100).collect()
    assert len(rows) == 4 and sorted(r["rank"] or 0 for r in rows) == [0, 1, 2, 3]
