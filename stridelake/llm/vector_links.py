"""Links between embeddings that point almost the same way, by an epsilon grid order join.

Two unit vectors whose cosine reaches the threshold are at most a distance
``epsilon`` apart.

1. Equal vectors are one class with a weight, whatever their number.
2. A grid of cells as wide as epsilon lies over the leading principal directions. All
   classes are sorted by their cells, so that near vectors stand close together,
   and the sequence is cut into intervals. Each interval knows the box around its vectors.
3. Intervals are joined recursively: from wide ones to the narrow ones within them. A pair
   of intervals whose boxes are further apart than epsilon is dropped with all
   that lies in it.
4. A task takes two narrow intervals and halves them further in the same way, then
   compares what is left. It returns the number of links of each vector and just enough
   of the links to hold each group together, so large groups stay small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.operators.neighbours import held_together
from stridelake.operators.ordered import ordered_scan

from .near_duplicates import components
from .storage import materialise

#: Principal directions under the grid.
DIRECTIONS = 8
#: Vectors in an interval that a task takes, and in one that it compares without another look at the boxes.
INTERVAL = 8_192
LEAF = 1_024
#: Intervals of one level that form one of the next.
FAN = 16
#: Cosines in float32 are off by less than this; nearer ones are computed again in double precision.
ROUNDING = 1e-5

PAIR = "id long, links long, other long"


def _unit(lists: pa.Array, width: int) -> np.ndarray:
    """Lists as rows of length one; zeros follow short ones."""
    lengths = lists.value_lengths().to_numpy()
    rows = np.zeros((len(lists), width))
    rows[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _axes(classes: DataFrame, width: int, count: int) -> np.ndarray:
    """The leading principal directions of all vectors, as columns."""
    if count < 2:
        return np.eye(width)[:, :DIRECTIONS]
    scale = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    padded = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
    unit = F.transform(padded, lambda x: x / scale)
    return PCA(k=min(DIRECTIONS, width), inputCol="v", outputCol="p").fit(classes.select(array_to_vector(unit).alias("v"))).pc.toArray()


def _in_grid_order(classes: DataFrame, axes: np.ndarray, epsilon: float) -> DataFrame:
    """``classes`` with ``interval``, its place in the sequence sorted by grid cells."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _unit(batch.column("vector"), len(axes)) @ axes
            cells = np.floor(at / epsilon).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(cells), pa.list_(pa.int32()))], [*batch.schema.names, "cells"])

    placed = classes.mapInArrow(place, "id long, weight long, vector array<double>, cells array<int>")
    ranked = ordered_scan(placed, [], [F.col("cells").asc(), F.col("id").asc()], rank="_place", max_task_rows=0)
    return ranked.select("id", "weight", "vector", F.floor((F.col("_place") - 1) / INTERVAL).alias("interval"))


def _boxes(axes: np.ndarray):
    def pack(table: pa.Table) -> pa.Table:
        """An interval as one row: its vectors and the box around them."""
        rows = _unit(table.column("vector").combine_chunks(), len(axes))
        at = rows @ axes
        return pa.table({
            "interval": table.column("interval").slice(0, 1),
            "ids": pa.array([table.column("id").to_numpy()], pa.list_(pa.int64())),
            "weights": pa.array([table.column("weight").to_numpy()], pa.list_(pa.int64())),
            "rows": pa.array([rows.tobytes()], pa.large_binary()).cast(pa.binary()),
            "low": pa.array([at.min(axis=0)], pa.list_(pa.float64())),
            "high": pa.array([at.max(axis=0)], pa.list_(pa.float64())),
        })

    return pack


def _apart(a: str, b: str) -> Column:
    """Squared distance between two boxes."""
    gaps = [F.arrays_zip(F.col(f"{x}.low").alias("low"), F.col(f"{y}.high").alias("high")) for x, y in ((a, b), (b, a))]
    gap = F.zip_with(gaps[0], gaps[1], lambda p, q: F.greatest(p["low"] - p["high"], q["low"] - q["high"], F.lit(0.0)))
    return F.aggregate(gap, F.lit(0.0), lambda s, x: s + x * x)


def _near_intervals(intervals: DataFrame, count: int, directions: int, epsilon: float) -> DataFrame:
    """Pairs of intervals (``a`` up to ``b``) that may hold a link, found from wide intervals down."""
    boxes = intervals.select("interval", "low", "high")
    levels = max(1, math.ceil(math.log(max(count, 2), FAN)))
    pairs = boxes.sparkSession.createDataFrame([(0, 0)], "a long, b long")
    for level in range(levels - 1, -1, -1):
        wide = F.floor(F.col("interval") / FAN**level)
        edges = [F.array(*[f(F.col(side)[k]) for k in range(directions)]).alias(side) for f, side in ((F.min, "low"), (F.max, "high"))]
        here = boxes.groupBy(wide.alias("n")).agg(*edges).withColumn("within", F.floor(F.col("n") / FAN))
        pairs = (
            pairs.join(here.alias("x"), F.col("a") == F.col("x.within"))
            .join(here.alias("y"), F.col("b") == F.col("y.within"))
            .where((F.col("x.n") <= F.col("y.n")) & (_apart("x", "y") <= epsilon**2 * (1 + ROUNDING)))
            .select(F.col("x.n").alias("a"), F.col("y.n").alias("b"))
        )
    return pairs


class _Join:
    """The links between two intervals, or within one."""

    def __init__(self, rows: list[dict], axes: np.ndarray, cosine: float):
        self.cosine, self.epsilon2 = cosine, (2 - 2 * cosine) * (1 + ROUNDING)
        self.ids = [np.array(r["ids"], np.int64) for r in rows]
        self.weights = [np.array(r["weights"], np.float64) for r in rows]
        self.rows = [np.frombuffer(r["rows"]).reshape(-1, len(axes)) for r in rows]
        self.short = [r.astype(np.float32) for r in self.rows]
        self.at = [r @ axes for r in self.rows]
        self.links = [np.zeros(len(i), np.int64) for i in self.ids]
        self.ends: list[tuple[np.ndarray, np.ndarray]] = []

    def run(self, x: slice, y: slice) -> None:
        """Join part ``x`` of the first interval with part ``y`` of the last one."""
        a, b = self.at[0][x], self.at[-1][y]
        gap = np.maximum(0, np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0)))
        if (gap**2).sum() > self.epsilon2:
            return
        if max(len(a), len(b)) <= LEAF:
            self.compare(x, y)
            return
        for p in _halves(x):
            for q in _halves(y):
                if len(self.ids) == 2 or p.start <= q.start:
                    self.run(p, q)

    def compare(self, x: slice, y: slice) -> None:
        cosines = self.short[0][x] @ self.short[-1][y].T
        i, j = np.nonzero(cosines >= self.cosine - ROUNDING)
        close = np.flatnonzero(cosines[i, j] < self.cosine + ROUNDING)
        exact = np.einsum("ij,ij->i", self.rows[0][x][i[close]], self.rows[-1][y][j[close]])
        linked = np.ones(len(i), bool)
        linked[close] = exact >= self.cosine
        if len(self.ids) == 1 and x.start == y.start:
            linked &= i < j
        i, j = i[linked], j[linked]
        if len(i):
            self.links[0][x] += np.bincount(i, self.weights[-1][y][j], x.stop - x.start).astype(np.int64)
            self.links[-1][y] += np.bincount(j, self.weights[0][x][i], y.stop - y.start).astype(np.int64)
            self.ends.append(held_together(self.ids[0][x][i], self.ids[-1][y][j]))


def _halves(part: slice) -> list[slice]:
    if part.stop - part.start <= LEAF:
        return [part]
    # Both sides are cut at multiples of the same length, so parts of one interval match.
    length = LEAF
    while 2 * length < part.stop - part.start:
        length *= 2
    return [slice(part.start, part.start + length), slice(part.start + length, part.stop)]


def _links(axes: np.ndarray, cosine: float):
    def join(table: pa.Table) -> pa.Table:
        rows = table.sort_by("interval").to_pylist()
        task = _Join(rows, axes, cosine)
        task.run(slice(0, len(task.ids[0])), slice(0, len(task.ids[-1])))
        ids, links = np.concatenate(task.ids), np.concatenate(task.links)
        ids, links = ids[links > 0], links[links > 0]
        if task.ends:
            nodes, least = held_together(*(np.concatenate([e[side] for e in task.ends]) for side in (0, 1)))
            other = least[np.searchsorted(nodes, ids)]
        else:
            other = ids
        return pa.table({"id": pa.array(ids, pa.int64()), "links": pa.array(links, pa.int64()), "other": pa.array(other, pa.int64())})

    return join


def linked_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Two rows link when the cosine of their ``embedding`` is at least ``cosine``, above 0;
    zeros follow where a vector is shorter than another. ``n_links`` counts the
    other rows linked directly, ``component_id`` is the smallest ``vec_id``
    reachable by links, the row's own included, and ``kept`` says that it is the
    row's own. Vectors that are null, empty, zero or hold null or non-finite
    components link with nothing, and neither does a null ``vec_id``; such rows are
    kept. Repeated rows are vectors of their own. Other columns are ignored.
    """
    epsilon = math.sqrt(2 - 2 * cosine)
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))
    keys = [F.when(usable, F.xxhash64(F.lit(salt), vector)).alias(f"key{salt}") for salt in (1, 2)]
    rows = materialise(vectors.select("vec_id", F.when(usable, vector).alias("vector"), *keys), "vectors")
    classes = materialise(
        rows.where("vector IS NOT NULL").groupBy("key1", "key2")
        .agg(F.min("vec_id").cast("long").alias("id"), F.count("*").alias("weight"), F.first("vector").alias("vector")),
        "vector-classes",
    )
    width, count = classes.agg(F.max(F.size("vector")), F.count("*")).first()
    own_id = F.col("vec_id")
    if not count:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), own_id.cast("long").alias("component_id"), F.lit(True).alias("kept"))
    unkeyed = classes.select("id", "weight", "vector")
    axes = _axes(unkeyed, width, count)
    packed = "interval long, ids array<long>, weights array<long>, rows binary, low array<double>, high array<double>"
    intervals = materialise(_in_grid_order(unkeyed, axes, epsilon).groupBy("interval").applyInArrow(_boxes(axes), packed), "intervals")
    pairs = materialise(_near_intervals(intervals, math.ceil(count / INTERVAL), axes.shape[1], epsilon), "interval-pairs")
    ends = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("interval"))
    found = materialise(ends.join(intervals.drop("low", "high"), "interval").groupBy("a", "b").applyInArrow(_links(axes, cosine), PAIR), "vector-links")

    groups = components(found.where("id != other").select("id", "other"))
    totals = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = classes.drop("vector").join(totals, "id", "left").join(groups, "id", "left").select(
        "key1", "key2", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("comp", "id").alias("component_id")
    )
    component = F.coalesce("component_id", own_id.cast("long"))
    return rows.drop("vector").join(groups, ["key1", "key2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(own_id == component, F.lit(True)).alias("kept"),
    )
