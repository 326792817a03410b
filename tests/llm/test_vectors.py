"""Linked vectors and hard negatives against brute force over made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stridelake.llm import vector_links
from stridelake.llm.hard_negatives import exact_products, hard_negatives
from stridelake.llm.vector_links import linked_vectors


def clustered(rng, groups, width=12):
    """Vectors in groups of like ones, some exact copies, in mixed order."""
    rows = []
    for size, noise in groups:
        centre = rng.normal(size=width)
        rows += [list(map(float, centre + noise * rng.normal(size=width))) for _ in range(size)]
    return [rows[i] for i in rng.permutation(len(rows))]


def linked(vectors):
    """Direct links and smallest reachable id by comparing all pairs."""
    def usable(v):
        return v and all(x is not None and math.isfinite(x) for x in v) and any(v)

    width = max([len(v) for _, v in vectors if v], default=0)
    unit = {}
    for i, v in vectors:
        if usable(v):
            row = np.array([*v, *[0.0] * (width - len(v))])
            unit[i] = row / np.linalg.norm(row)
    links = {i: [j for j in unit if j != i and unit[i] @ unit[j] >= 0.9] if i in unit else [] for i, _ in vectors}
    result = {}
    for i in links:
        seen, new = {i}, [i]
        while new:
            new = [j for k in new for j in links[k] if j not in seen and not seen.add(j)]
        result[i] = (len(links[i]), min(seen), min(seen) == i)
    return result


def found(spark, rows, schema="vec_id long, embedding array<double>, id long, label string"):
    frame = spark.createDataFrame([(i, v, 1, "z") for i, v in rows], schema).repartition(5)
    return {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in linked_vectors(frame).collect()}


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "INTERVAL", 100)
    monkeypatch.setattr(vector_links, "FAN", 3)
    rng = np.random.default_rng(5)
    vectors = clustered(rng, [(1, 1.0)] * 300 + [(40, 0.15)] * 6 + [(150, 0.3), (60, 0.0), (3, 0.25), (2, 0.3)])
    rows = list(enumerate(vectors, 10))
    assert found(spark, rows) == linked(rows)


def test_recursion_within_a_task(spark):
    rng = np.random.default_rng(6)
    vectors = clustered(rng, [(1, 1.0)] * 2000 + [(700, 0.2), (30, 0.1)])
    rows = list(enumerate(vectors))
    assert found(spark, rows) == linked(rows)


def test_odd_vectors(spark):
    rows = [
        (1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [1.0, float("nan")]), (6, [float("inf"), 1.0]),
        (7, [1.0, 0.0]), (8, [2.0, 0.0]), (9, [1.0]), (10, [1e300, 1e299]), (11, [-1.0, 0.0]), (12, [3.0, 4.0]),
    ]
    assert found(spark, rows) == linked([(i, v) for i, v in rows if i != 10]) | {10: (3, 7, False)} | {
        7: (3, 7, True), 8: (3, 7, False), 9: (3, 7, False)
    }
    assert found(spark, [(None, [1.0]), (3, [1.0])]) == {None: (0, None, True), 3: (0, 3, True)}
    assert found(spark, [(3, [1.0]), (3, [1.0])]) == {3: (1, 3, True)}
    assert found(spark, []) == {}


def test_products_are_exact():
    rng = np.random.default_rng(1)
    for width, size in ((3, 5), (64, 300), (2500, 100_000), (5, 2**27)):
        a, b = (rng.integers(-size, size, (20, width), endpoint=True) for _ in range(2))
        assert np.array_equal(exact_products(a, b), a @ b.T)
    with pytest.raises(OverflowError):
        exact_products(np.array([[2**40]]), np.array([[2**40]]))


def mined(rows):
    """Positives and negatives of every anchor, whose id is divisible by 10, by sorting all rows."""
    result = set()

    def score(a, b):
        return sum(x * y for x, y in zip(a, b, strict=False))

    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        ranked = sorted((-score(vector, v), i, other) for i, other, v in rows)
        for positive, p, _ in [r for r in ranked if r[2] == label and r[1] != anchor][:5]:
            hard = [(i, -s) for s, i, other in ranked if other != label and 30 * -positive <= 100 * -s <= 90 * -positive]
            result |= {(anchor, p, rank, i, -positive, s) for rank, (i, s) in enumerate(hard[:10], 1)}
    return result


def test_negatives_equal_brute_force(spark, monkeypatch):
    from stridelake.llm import hard_negatives as module

    monkeypatch.setattr(module, "ROWS", 90)
    monkeypatch.setattr(module, "ANCHORS", 20)
    rng = np.random.default_rng(2)
    rows = [(i, int(rng.integers(4)), [int(x) for x in rng.integers(-6, 9, 5)]) for i in range(400)]
    rows += [(900, 9, [1, 2, 3, 4, 5]), (901, 8, []), (910, 2, [7])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, components array<long>, rank string")
    odd = [(None, 1, [1]), (20, None, [1]), (1000, 1, None), (1010, 1, [1, None])]
    odd = spark.createDataFrame([(*r, "x") for r in odd if r[0] != 20], frame.schema)
    got = hard_negatives(frame.unionByName(odd).unionByName(frame.limit(30)), F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in got.collect()} == mined(rows)
    assert hard_negatives(frame.where("false"), F.col("vec_id") % 10 == 0).count() == 0
