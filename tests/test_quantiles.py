"""Approximate quartiles stay within the sketch's rank error of the exact ones."""

import random

from stridelake.operators import summaries


def test_approx_quartiles_rank_error(spark):
    rng = random.Random(7)
    rows = [("hot", float(rng.randint(90, 190))) for _ in range(30_000)]
    rows += [("small", v) for v in (120.0, 120.0, 130.0, 150.0, 151.0)]
    rows += [("one", 140.0)]
    df = spark.createDataFrame(rows, "g string, hr double")
    accuracy = 1_000
    got = {r["g"]: r for r in summaries.approx_quartiles(df, ["g"], "hr", accuracy).collect()}
    by_group = {}
    for g, v in rows:
        by_group.setdefault(g, []).append(v)
    for g, values in by_group.items():
        values.sort()
        n = len(values)
        assert got[g]["n"] == n
        slack = n / accuracy + 1
        for p, col in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            v = got[g][col]
            below = sum(1 for x in values if x < v)
            upto = sum(1 for x in values if x <= v)
            assert below - slack <= p * n <= upto + slack, (g, col, v)
