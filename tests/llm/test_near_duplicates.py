"""Similar documents and vectors against brute force over small rows made for the test."""

import re

import numpy as np
import pytest

from ledgerline.llm.near_duplicates import near_duplicates
from ledgerline.llm.staging import connected_components
from ledgerline.llm.vector_duplicates import _neighbours, nearest_point, vector_duplicates


def groups(size, linked):
    least = list(range(size))
    while True:
        now = [min([least[j] for j in range(size) if i == j or linked(i, j)]) for i in range(size)]
        if now == least:
            return least
        least = now


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(5, len(words))
    return {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} if words else set()


def edited_texts():
    rng = np.random.default_rng(3)
    words = [f"w{k}" for k in range(400)]
    base = [[str(w) for w in rng.choice(words, 60)] for _ in range(5)]
    texts = []
    for text in base:
        for edits in (0, 0, 1, 2, 2, 3, 5, 20):
            copy = list(text)
            for at in rng.integers(0, len(copy), edits):
                copy[at] = str(rng.choice(words))
            texts.append(" ".join(copy))
    texts[1] = texts[1].upper()
    return [*texts, None, "", " \n\t ", "One two", "one  TWO", "one two three", "x " * 5000]


def test_near_duplicates_match_brute_force(spark):
    texts = edited_texts()
    rows = [(k, t, k, "a") for k, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_shingles int, component_id string")
    sets = [shingles(t) for t in texts]

    def linked(i, j):
        common = len(sets[i] & sets[j])
        return bool(sets[i] and sets[j]) and 100 * common >= 80 * len(sets[i] | sets[j])

    expected = groups(len(texts), linked)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(df).collect()}
    assert got == {k: (len(s), g) for k, (s, g) in enumerate(zip(sets, expected))}
    assert len(set(expected)) < len(texts) - 10


def test_near_duplicates_with_null_and_repeated_ids(spark):
    df = spark.createDataFrame([(None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f"), (None, None)], "doc_id long, text string")
    got = sorted((r["n_shingles"], r["component_id"]) for r in near_duplicates(df).collect() if r["n_shingles"])
    assert got == [(2, 7)] * 3
    assert near_duplicates(df.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    order = np.random.default_rng(5).permutation(40)
    edges = [(int(a), int(b)) for a, b in zip(order[:-1], order[1:])] + [(100, 101), (101, 100), (200, 200)]
    found = {r["vertex"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert found == {k: 0 for k in range(40)} | {100: 100, 101: 100}


def test_nearest_lattice_point():
    around = _neighbours()
    assert len({tuple(v) for v in around}) == 240 and np.allclose((around ** 2).sum(axis=1), 2)
    y = np.random.default_rng(1).normal(size=(200, 8)) * 3
    point = nearest_point(y)
    off = ((y - point) ** 2).sum(axis=1)
    assert (off[:, None] <= ((y[:, None] - point[:, None] - around) ** 2).sum(axis=2) + 1e-9).all()
    assert (off <= 1 + 1e-9).all()  # the lattice's covering radius


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(30, 64))
    vectors = [(b + rng.normal(size=64) * s).astype(np.float32) for b in base for s in (0, 0, 0.05, 0.1, 0.12, 0.5)]
    labels = [k % 3 if k % 7 else None for k in range(len(vectors))]
    rows = [(k, [float(x) for x in v], label) for k, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(1000, None, 1), (1001, [0.0] * 64, 1), (1002, [float("nan")] * 64, 1), (1003, [None] * 64, 1), (1004, [], 1)]
    got = {r["vec_id"]: r for r in vector_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()}
    assert len(got) == len(rows) + len(odd)
    unit = np.array(vectors, np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    same = np.array([[a is not None and a == b for b in labels] for a in labels])
    links = (unit @ unit.T >= 0.98) & same
    np.fill_diagonal(links, False)
    found = np.array([got[k]["n_links"] for k in range(len(rows))])
    assert (found <= links.sum(axis=1)).all()
    assert found.sum() >= 0.9 * links.sum() > 0
    assert all(got[k]["n_links"] == 0 and got[k]["component_id"] == k and got[k]["kept"] for k, *_ in odd)


@pytest.mark.parametrize("copies", [3, 40])
def test_equal_vectors_are_all_linked(spark, copies):
    df = spark.createDataFrame([(k, [1.0, 2.0, 3.0], 1) for k in range(copies)], "vec_id long, embedding array<float>, label int")
    assert {(r["n_links"], r["component_id"]) for r in vector_duplicates(df).collect()} == {(copies - 1, 0)}
