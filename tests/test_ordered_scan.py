"""The chunked prefix scan agrees with a plain window, including on a hot group."""

import random

import pytest
from pyspark.sql import functions as F

from stridelake.operators.ordered import ordered_scan


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(4000):
        group = 1 if i % 3 else rnd.randint(2, 40)  # group 1 holds two thirds of the rows
        value = None if i % 17 == 0 else rnd.uniform(0, 10)
        rows.append((group if i % 101 else None, rnd.randint(0, 5), i, value))
    return spark.createDataFrame(rows, "g long, k int, seq long, v double")


def collect(df):
    return {r.seq: (r.rank, r.running, r.total) for r in df.select("seq", "rank", "running", "total").collect()}


def test_chunked_scan_matches_plain_window(spark, skewed):
    order = [F.col("k").asc(), F.col("seq").desc()]
    plain = collect(ordered_scan(skewed, ["g"], order, rank="rank", value="v", running="running", total="total"))
    chunked = collect(
        ordered_scan(skewed, ["g"], order, rank="rank", value="v", running="running", total="total", max_task_rows=0, partitions=7)
    )
    assert plain.keys() == chunked.keys()
    for seq, (rank, running, total) in plain.items():
        c = chunked[seq]
        assert c[0] == rank
        assert (running is None and c[1] is None) or c[1] == pytest.approx(running, rel=1e-12)
        assert (total is None and c[2] is None) or c[2] == pytest.approx(total, rel=1e-12)


def test_ranks_are_consecutive_per_group(spark, skewed):
    out = ordered_scan(skewed, ["g"], [F.col("seq").asc()], rank="rank", max_task_rows=0, partitions=5)
    per_group = out.groupBy("g").agg(F.count("*").alias("n"), F.max("rank").alias("top"), F.countDistinct("rank").alias("d"))
    assert per_group.where((F.col("n") != F.col("top")) | (F.col("n") != F.col("d"))).count() == 0
