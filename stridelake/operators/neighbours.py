"""Comparing the points of each athlete in blocks, without a table of pairs.

An athlete's points are sorted by the cells of a grid, so that near points stand together, and
cut into blocks of bounded size. Each block knows the box around its points. Only blocks
whose boxes are near enough meet in a task, which compares their points and returns what the
caller needs: counts, nearest distances or just enough links to hold groups together. So an athlete
with a third of all points is spread over many tasks, and no task or table holds all pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ordered import ordered_scan

#: A null-safe key for the athlete.
GROUP = "_g"
#: Points in a block.
POINTS = 1_024

KEY = f"{GROUP} struct<athlete: long>"
BLOCK = f"{KEY}, block long, ids array<long>, rows binary, low array<double>, high array<double>"


def _pack(table: pa.Table) -> pa.Table:
    lists = table.column("features").combine_chunks()
    rows = lists.flatten().to_numpy().reshape(len(lists), -1).astype(float)
    return pa.table({
        GROUP: table.column(GROUP).slice(0, 1),
        "block": table.column("block").slice(0, 1),
        "ids": pa.array([table.column("id").to_numpy()], pa.list_(pa.int64())),
        "rows": pa.array([rows.tobytes()], pa.binary()),
        "low": pa.array([rows.min(axis=0)], pa.list_(pa.float64())),
        "high": pa.array([rows.max(axis=0)], pa.list_(pa.float64())),
    })


def in_blocks(points: DataFrame, dims: list[int], width: float) -> DataFrame:
    """The blocks of ``points`` (``id``, ``athlete``, ``features`` of one length within an athlete), one row each.

    The grid lies over the coordinates ``dims``; negative ones count from the end.
    """
    size = F.size("features")
    cells = F.array(*[F.floor(F.element_at("features", size + 1 + d if d < 0 else F.lit(d + 1)) / width) for d in dims])
    placed = points.select("id", "athlete", "features", cells.alias("_cells"))
    ranked = ordered_scan(placed, ["athlete"], [F.col("_cells").asc(), F.col("id").asc()], rank="_place")
    block = F.floor((F.col("_place") - 1) / POINTS).alias("block")
    group = F.struct(F.col("athlete").cast("long").alias("athlete")).alias(GROUP)
    return ranked.select(group, block, "id", "features").groupBy(GROUP, "block").applyInArrow(_pack, BLOCK)


def _gap() -> Column:
    """The distance between the boxes of the blocks ``x`` and ``y``."""
    sides = F.arrays_zip(F.col("x.low").alias("xl"), F.col("x.high").alias("xh"), F.col("y.low").alias("yl"), F.col("y.high").alias("yh"))
    gaps = F.transform(sides, lambda s: F.greatest(s["xl"] - s["yh"], s["yl"] - s["xh"], F.lit(0.0)))
    return F.sqrt(F.aggregate(gaps, F.lit(0.0), lambda total, g: total + g * g))


def meetings(blocks: DataFrame, reach: Column, both_ways: bool = False) -> DataFrame:
    """Pairs ``a``, ``b`` of an athlete's blocks that are within ``reach``, which may be a column of ``a``'s row ``x``.

    Each pair counts once, a block with itself included; with ``both_ways`` every block
    meets the others, but not itself.
    """
    x, y = blocks.drop("ids", "rows").alias("x"), blocks.select(GROUP, "block", "low", "high").alias("y")
    order = F.col("x.block") != F.col("y.block") if both_ways else F.col("x.block") <= F.col("y.block")
    # A little more than the reach, since boxes and points are rounded apart.
    near = x.join(y, F.col(f"x.{GROUP}") == F.col(f"y.{GROUP}")).where(order & (_gap() <= reach * (1 + 1e-9)))
    return near.select(F.col(f"x.{GROUP}").alias(GROUP), F.col("x.block").alias("a"), F.col("y.block").alias("b"))


class Block:
    """A block inside a task, with any further columns of its row."""

    def __init__(self, row: dict):
        self.row, self.ids = row, np.array(row["ids"], np.int64)
        self.points = np.frombuffer(row["rows"]).reshape(len(self.ids), -1)


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared Euclidean distance of every row of ``x`` to every row of ``y``; coordinates that are 0 throughout cost nothing."""
    total = np.zeros((len(x), len(y)))
    for k in np.flatnonzero(x.any(axis=0) | y.any(axis=0)):
        total += (x[:, k, None] - y[None, :, k]) ** 2
    return total


def within(x: np.ndarray, y: np.ndarray, reach: float) -> np.ndarray:
    """Which rows of ``x`` and ``y`` are at most ``reach`` apart.

    A matrix product decides for most pairs. Those that its rounding leaves in doubt are measured coordinate by coordinate.
    """
    xx, yy = (x**2).sum(axis=1), (y**2).sum(axis=1)
    # In place, since new arrays of all pairs cost more than the arithmetic.
    over = x @ (-2 * y.T)
    over += xx[:, None]
    over += yy - reach**2
    near = over <= 0
    i, j = np.nonzero(np.abs(over, out=over) <= 1e-12 * (xx.max() + yy.max() + reach**2))
    total = np.zeros(len(i))
    for k in range(x.shape[1]):
        total += (x[i, k] - y[j, k]) ** 2
    near[i, j] = np.sqrt(total) <= reach
    return near


TYPES = {"long": pa.int64(), "boolean": pa.bool_(), "array<double>": pa.list_(pa.float64())}


def compare(pairs: DataFrame, blocks: DataFrame, task: Callable[[Block, Block], dict[str, np.ndarray]], columns: dict[str, str]) -> DataFrame:
    """``task`` applied to the blocks ``a`` and ``b`` of each of ``pairs``: the athlete's key and the ``columns`` it returns, by type."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        rows = {row["block"]: Block(row) for row in table.to_pylist()}
        found = task(rows[key[1].as_py()], rows[key[2].as_py()])
        arrays = {name: pa.array(found[name], TYPES[kind]) for name, kind in columns.items()}
        group = pa.array([key[0].as_py()] * len(next(iter(arrays.values()))), pa.struct([("athlete", pa.int64())]))
        return pa.table({GROUP: group, **arrays})

    schema = ", ".join([KEY, *[f"{name} {kind}" for name, kind in columns.items()]])
    ends = pairs.select(GROUP, "a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))
    return ends.join(blocks.drop("low", "high"), [GROUP, "block"]).groupBy(GROUP, "a", "b").applyInArrow(run, schema)


def held_together(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each end of the links ``a`` to ``b``, sorted, with the smallest end that it is connected to."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, other = np.split(ends, 2)
    label = np.arange(len(nodes))
    while True:
        new = label.copy()
        least = np.minimum(label[one], label[other])
        for side in (one, other, label[one], label[other]):
            np.minimum.at(new, side, least)
        new = new[new]
        if np.array_equal(new, label):
            return nodes, nodes[label]
        label = new


def held_across(a: np.ndarray, b: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids of ``a`` and ``b``, sorted, each with the smallest id that it is connected to.

    ``links[i, j]`` tells whether ``a[i]`` and ``b[j]`` are linked. Each row and column is looked at once, so
    dense groups cost no list of their links.
    """
    rows, columns = np.arange(len(a)), len(a) + np.arange(len(b))
    new_row, new_column = np.ones(len(a), bool), np.ones(len(b), bool)
    for start in np.flatnonzero(links.any(axis=1)):
        reached = np.array([start]) if new_row[start] else rows[:0]
        while len(reached):
            rows[reached], new_row[reached] = start, False
            across = np.flatnonzero(links[reached].any(axis=0) & new_column)
            columns[across], new_column[across] = start, False
            reached = np.flatnonzero(new_row)
            reached = reached[links[np.ix_(reached, across)].any(axis=1)]
    group, ids = np.concatenate([rows, columns]), np.concatenate([a, b])
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, group, ids)
    nodes, first = np.unique(ids, return_index=True)
    return nodes, least[group[first]]
