"""Distributed clustering of session feature vectors, per athlete.

All algorithms run for every athlete at once. An athlete's points are compared in
blocks (see :mod:`stridelake.operators.neighbours`), so no task or table holds all of a large athlete's pairs.

* :func:`kmeans` is Lloyd's algorithm for several ``k`` at once (the elbow
  needs k = 1..14). The points of most athletes fit one task, which runs to the end there. For
  larger ones each pass over the blocks of points sums up the members of every centre. Most points
  are so much nearer to their own centre than to any other that they will hardly change it;
  the others meet in one task, which goes on with the iteration among them until it settles. Neither step
  ever raises the inertia, and only a pass over all points ends the fit. So a fit
  needs few passes, and an athlete's ``k`` drops out as soon as its centres have settled.
  A centre left without members is moved to the point farthest from its own centre, so every
  label stays in use. The result is a fixed point, in which no centre moves.
* :func:`elbow` chooses the number of clusters from the inertia for each ``k``.
* :func:`k_distance` first takes each point's k nearest within its block. The largest of
  these distances bounds how far the block has to look, which leaves few other blocks.
* :func:`dbscan` counts neighbours within ``eps`` (the point itself
  included), joins core points that are neighbours, numbers the groups from 0 per
  athlete by their smallest core id, gives each border point the smallest
  label of its neighbouring cores and marks the rest as noise (-1).

Iterations cut their lineage with reliable checkpoints.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import checkpoint_dir, default_parallelism
from .neighbours import GROUP, KEY, Block, compare, held_across, in_blocks, meetings, squared_distances, within
from .ordered import ordered_scan

#: Points of one athlete that k-means handles within a task.
TASK_POINTS = 20_000
#: Points up to which a task fits all k of an athlete at once.
SHARED_POINTS = 2_000
#: Inertias closer than this, relative to the first one, are equal.
EQUAL = 1e-9


def _group_key(df: DataFrame) -> DataFrame:
    """A null-safe join key for the athlete: the athlete wrapped in a struct."""
    return df.withColumn(GROUP, F.struct(F.col("athlete").cast("long").alias("athlete")))


# ---------------------------------------------------------------- k-means


def first_centres(points: np.ndarray, k: int, seed: int) -> np.ndarray:
    """``k`` of the ``points``, each drawn with a chance in proportion to its squared distance from those before."""
    rng = np.random.default_rng(seed)
    drawn = [rng.integers(len(points))]
    apart = np.full(len(points), np.inf)
    while len(drawn) < k:
        apart = np.minimum(apart, ((points - points[drawn[-1]]) ** 2).sum(axis=1))
        chance = apart.cumsum()
        drawn.append((chance / chance[-1]).searchsorted(rng.random(), side="right"))
    return points[drawn]


def nearest(points: np.ndarray, centres: np.ndarray, exact: bool) -> np.ndarray:
    """The nearest centre of each point. Unless ``exact``, rounding may decide between centres that are almost as near."""
    half = (centres**2).sum(axis=1) / 2
    apart = half - points @ centres.T
    labels = apart.argmin(axis=1)
    if exact:
        # Only points with another centre within the rounding error are measured coordinate by coordinate.
        doubt = 1e-12 * (half.max() + (points**2).sum(axis=1).max(initial=0))
        close = np.flatnonzero((apart <= apart.min(axis=1, keepdims=True) + doubt).sum(axis=1) > 1)
        if len(close):
            labels[close] = squared_distances(points[close], centres).argmin(axis=1)
    return labels


def tally(points: np.ndarray, labels: np.ndarray, k: int) -> np.ndarray:
    """For each of ``k`` labels the sum of its points, and their number in the last column."""
    member = (labels == np.arange(k)[:, None]).astype(float)
    return np.column_stack([member @ points, member.sum(axis=1)])


def refill(points: np.ndarray, labels: np.ndarray, centres: np.ndarray) -> None:
    """Give each label without points the farthest point of a cluster that keeps another one."""
    own = ((points - centres[labels]) ** 2).sum(axis=1)
    for empty in np.flatnonzero(np.bincount(labels, minlength=len(centres)) == 0):
        far = np.where(np.bincount(labels, minlength=len(centres))[labels] > 1, own, -1).argmax()
        labels[far], own[far] = empty, 0


def approach(points: np.ndarray, first: np.ndarray, ks: list[int], max_iter: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Lloyd's iteration from the first ``k`` of ``first`` for all ``ks`` at once, up to rounding.

    Returns the labels and centres of each ``k`` that settled. All ``ks`` share each matrix product, since
    for the few points of most athletes the calls cost more than the arithmetic.
    """
    found, left, most, before = {}, np.array(ks), max(ks), None
    centres, at = np.repeat(first[None, :most], len(ks), axis=0), np.arange(len(points))
    for _ in range(max_iter):
        half = np.where(np.arange(most) < left[:, None], (centres**2).sum(axis=2) / 2, np.inf)
        apart = half.ravel() - points @ centres.reshape(half.size, -1).T
        labels = apart.reshape(-1, len(left), most).argmin(axis=2).T
        if before is not None:
            same = (labels == before).all(axis=1)
            found |= {int(left[i]): (labels[i], centres[i, : left[i]]) for i in np.flatnonzero(same)}
            left, labels, centres = left[~same], labels[~same], centres[~same]
            if not len(left):
                break
        places = labels + most * np.arange(len(left))[:, None]
        members = np.bincount(places.ravel(), minlength=len(left) * most).reshape(-1, most)
        for i in np.flatnonzero((members > 0).sum(axis=1) < left):
            refill(points, labels[i], centres[i, : left[i]])
            places[i], members[i] = labels[i] + most * i, np.bincount(labels[i], minlength=most)
        member = np.zeros((len(left) * most, len(points)))
        member[places, at] = 1
        centres, before = (member @ points).reshape(len(left), most, -1) / np.maximum(members, 1)[:, :, None], labels
    return found


def lloyd(points: np.ndarray, labels: np.ndarray, centres: np.ndarray, max_iter: int) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Labels, squared distances and centres of the exact fixed point near ``centres``, the means of ``labels``, or None if it isn't reached.

    ``points`` holds at least as many distinct rows as there are centres.
    """
    for _ in range(max_iter):
        before, labels = labels, nearest(points, centres, exact=True)
        if np.array_equal(before, labels):
            centres = np.stack([points[labels == c].mean(axis=0) for c in range(len(centres))])
            return labels, ((points - centres[labels]) ** 2).sum(axis=1), centres
        refill(points, labels, centres)
        sums = tally(points, labels, len(centres))
        centres = sums[:, :-1] / sums[:, -1:]
    return None


FITTED = f"{KEY}, k int, settled boolean, ids array<long>, clusters array<int>, d2 array<double>, centres array<array<double>>"
ATHLETE = pa.struct([("athlete", pa.int64())])
CENTRES = pa.list_(pa.list_(pa.float64()))


def _fit_whole(ks: list[int], seed: int, max_iter: int):
    """K-means of an athlete whose points are all in one task."""

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        lists = table.column("features").combine_chunks()
        points = lists.flatten().to_numpy().reshape(len(lists), -1).astype(float)
        ids, distinct = table.column("id").to_numpy(), len(np.unique(points, axis=0))
        fitted = [k for k in ks if k <= distinct]
        first = first_centres(points, max(fitted, default=1), seed)
        # Many points are enough work for one k at a time.
        together = [fitted] if len(points) <= SHARED_POINTS else [[k] for k in fitted]
        near = {k: x for some in together if some for k, x in approach(points, first, some, max_iter).items()}
        found = [lloyd(points, *near[k], max_iter) if k in near else None for k in fitted]
        labels, apart, centres = zip(*[f or ([], [], first[:0]) for f in found], strict=True) if found else ((), (), ())
        return pa.table({
            GROUP: pa.array([table.column(GROUP)[0].as_py()] * len(fitted), ATHLETE),
            "k": pa.array(fitted, pa.int32()),
            "settled": pa.array([f is not None for f in found], pa.bool_()),
            "ids": pa.array([ids[: len(x)] for x in labels], pa.list_(pa.int64())),
            "clusters": pa.array([np.asarray(x, np.int32) for x in labels], pa.list_(pa.int32())),
            "d2": pa.array([np.asarray(x, float) for x in apart], pa.list_(pa.float64())),
            "centres": pa.array([c.tolist() for c in centres], CENTRES),
        })

    return fit


TALLIED = f"{KEY}, k int, centres array<array<double>>, sums binary, near binary, far array<struct<d2: double, point: array<double>>>"
MOVED = f"{KEY}, k int, settled boolean, centres array<array<double>>, means array<array<double>>"
LABELLED = f"id long, {KEY}, k int, cluster int, d2 double"


def _rows(row: dict) -> np.ndarray:
    return np.frombuffer(row["rows"]).reshape(row["n"], -1)


def _tally_blocks(most: int):
    """What each block tells about its points under the centres of each ``k``, all blocks naming about ``most`` near points.

    ``sums`` holds the tally of all points and that of all but the ``near`` ones, which are the first to change
    their cluster.
    """

    def run(batches):
        for row in (row for batch in batches for row in batch.to_pylist()):
            points, quota = _rows(row), -(-most // row["blocks"])
            for fit in row["fits"]:
                k, centres = fit["k"], np.array(fit["centres"])
                apart = squared_distances(points, centres)
                labels, own = apart.argmin(axis=1), apart.min(axis=1)
                margin = np.full(len(points), np.inf)
                if k > 1:
                    margin = np.sqrt(np.partition(apart, 1, axis=1)[:, 1]) - np.sqrt(own)
                order = np.argsort(margin)
                near, rest = (order[:quota], order[quota:]) if k > 1 else (order[:0], order)
                far = np.argsort(-own)[:k]
                yield pa.RecordBatch.from_pylist([{
                    GROUP: row[GROUP], "k": k, "centres": fit["centres"],
                    "sums": np.stack([tally(points, labels, k), tally(points[rest], labels[rest], k)]).tobytes(),
                    "near": points[near].tobytes(),
                    "far": [{"d2": float(own[i]), "point": points[i].tolist()} for i in far],
                }], pa.schema([
                    (GROUP, ATHLETE), ("k", pa.int32()), ("centres", CENTRES), ("sums", pa.binary()), ("near", pa.binary()),
                    ("far", pa.list_(pa.struct([("d2", pa.float64()), ("point", pa.list_(pa.float64()))]))),
                ]))

    return run


def _move(max_iter: int, tol: float):
    """Move the centres of one athlete and ``k`` by the tallies of all blocks, and on until the near points have settled among themselves."""

    def run(table: pa.Table) -> pa.Table:
        blocks = table.to_pylist()
        start = np.array(blocks[0]["centres"])
        k, width = start.shape
        every, rest = sum(np.frombuffer(b["sums"]).reshape(2, k, width + 1) for b in blocks)
        empty = every[:, -1] == 0
        centres = every[:, :-1] / np.maximum(every[:, -1:], 1)
        settled = False
        if empty.any():
            far = sorted((f for b in blocks for f in b["far"]), key=lambda f: (-f["d2"], f["point"]))
            centres[empty] = [f["point"] for f in far[: empty.sum()]]
        elif not (settled := _shift(centres, start) <= tol):
            near = np.concatenate([np.frombuffer(b["near"]).reshape(-1, width) for b in blocks])
            centres = _move_on(near, rest, centres, max_iter)
        return pa.Table.from_pylist(
            [{GROUP: blocks[0][GROUP], "k": k, "settled": bool(settled), "centres": (start if settled else centres).tolist(), "means": centres.tolist()}],
            pa.schema([(GROUP, ATHLETE), ("k", pa.int32()), ("settled", pa.bool_()), ("centres", CENTRES), ("means", CENTRES)]),
        )

    return run


def _shift(centres: np.ndarray, start: np.ndarray) -> float:
    return float(np.sqrt(((centres - start) ** 2).sum(axis=1)).max())


def _move_on(near: np.ndarray, rest: np.ndarray, centres: np.ndarray, max_iter: int) -> np.ndarray:
    """Lloyd's iteration over the ``near`` points, while those tallied in ``rest`` keep their cluster."""
    labels = None
    for _ in range(max_iter):
        before, labels = labels, nearest(near, centres, exact=False)
        if before is not None and np.array_equal(before, labels):
            break
        sums = rest + tally(near, labels, len(centres))
        if not sums[:, -1].all():
            break
        centres = sums[:, :-1] / sums[:, -1:]
    return centres


def _label_blocks(batches):
    """The cluster of every point for each ``k``, and its squared distance to the mean of that cluster."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        points, ids = _rows(row), pa.array(row["ids"], pa.int64())
        for fit in row["fits"]:
            labels = nearest(points, np.array(fit["centres"]), exact=True)
            yield pa.RecordBatch.from_pydict({
                "id": ids, GROUP: pa.array([row[GROUP]] * len(ids), ATHLETE), "k": pa.array([fit["k"]] * len(ids), pa.int32()),
                "cluster": pa.array(labels, pa.int32()), "d2": ((points - np.array(fit["means"])[labels]) ** 2).sum(axis=1),
            })


def _fit_spread(points: DataFrame, sizes: DataFrame, ks: list[int], seed: int, max_iter: int, tol: float) -> tuple[DataFrame, DataFrame]:
    """K-means of athletes with more points than a task takes, of which ``sizes`` has the ``count``: labels and centres."""
    most = max(1, TASK_POINTS // 4)
    n = F.ceil(F.col("count") / most)
    placed = points.join(F.broadcast(sizes), GROUP).select(GROUP, "id", "features", n.alias("blocks"), F.pmod(F.xxhash64(F.lit(seed), "id"), n).alias("block"))
    blocks = placed.groupBy(GROUP, "block", "blocks").applyInArrow(_pack_block, f"{KEY}, blocks long, n long, ids array<long>, rows binary")
    # A fixed number of partitions, as small ones would be merged and their blocks or fits wait for one another.
    tasks = default_parallelism(points.sparkSession)
    blocks = blocks.repartition(tasks).checkpoint(eager=True)
    # The first centres are those of one block, with enough other points for every k that the athlete has distinct vectors for.
    distinct = points.groupBy(GROUP, "features").agg(F.min("id").alias("id"))
    rank = F.row_number().over(Window.partitionBy(GROUP).orderBy(F.xxhash64(F.lit(seed), "id"), "id"))
    some = distinct.withColumn("_n", rank).where(F.col("_n") <= max(ks)).select(GROUP, "id", "features")
    some = some.unionByName(placed.where("block = 0").select(GROUP, "id", "features"))
    fits = some.groupBy(GROUP).applyInArrow(_fit_whole(ks, seed, max_iter), FITTED)
    fits = fits.select(GROUP, "k", F.lit(False).alias("settled"), "centres", F.col("centres").alias("means")).checkpoint(eager=True)

    def with_fits(blocks: DataFrame, fits: DataFrame) -> DataFrame:
        # A few centres for each of the many points of an athlete.
        return blocks.join(F.broadcast(fits.groupBy(GROUP).agg(F.collect_list(F.struct("k", "centres", "means")).alias("fits"))), GROUP)

    for _ in range(max_iter):
        tallies = with_fits(blocks.drop("ids"), fits.where("NOT settled")).mapInArrow(_tally_blocks(TASK_POINTS), TALLIED)
        moved = tallies.repartition(tasks, GROUP, "k").groupBy(GROUP, "k").applyInArrow(_move(max_iter, tol), MOVED)
        fits = moved.unionByName(fits.where("settled").coalesce(1)).checkpoint(eager=True)
        if fits.where("NOT settled").isEmpty():
            break
    else:
        raise RuntimeError(f"k-means did not settle within {max_iter} iterations")
    labels = with_fits(blocks, fits).mapInArrow(_label_blocks, LABELLED).checkpoint(eager=True)
    return labels, fits.select(GROUP, "k", F.posexplode("means").alias("cluster", "centre"))


def _pack_block(table: pa.Table) -> pa.Table:
    lists = table.column("features").combine_chunks()
    return pa.table({
        GROUP: table.column(GROUP).slice(0, 1),
        "blocks": table.column("blocks").slice(0, 1),
        "n": pa.array([len(lists)], pa.int64()),
        "ids": pa.array([table.column("id").to_numpy()], pa.list_(pa.int64())),
        "rows": pa.array([lists.flatten().to_numpy().astype(float).tobytes()], pa.binary()),
    })


def kmeans(points: DataFrame, ks: list[int], seed: int = 42, max_iter: int = 10_000, tol: float = 1e-9):
    """Lloyd's k-means per athlete for every ``k`` in ``ks``.

    ``points`` holds ``id``, ``athlete`` and ``features`` (equal length within
    an athlete). A ``(athlete, k)`` pair is fitted when the athlete has at least
    ``k`` distinct vectors. Returns ``(labels, centres)``: labels are
    ``(id, athlete, k, cluster, d2)`` and centres ``(athlete, k, cluster, centre)``,
    each centre the mean of its members. Centres that still move after
    ``max_iter`` iterations are an error, never a result.
    """
    checkpoint_dir(points.sparkSession)
    pts = _group_key(points.select("id", "athlete", "features")).drop("athlete").checkpoint(eager=True)
    large = pts.groupBy(GROUP).count().where(F.col("count") > TASK_POINTS).checkpoint(eager=True)
    fitted = pts.join(large, GROUP, "left_anti").groupBy(GROUP).applyInArrow(_fit_whole(ks, seed, max_iter), FITTED).checkpoint(eager=True)
    if not fitted.where("NOT settled").isEmpty():
        raise RuntimeError(f"k-means did not settle within {max_iter} iterations")
    members = F.arrays_zip(F.col("ids").alias("id"), F.col("clusters").alias("cluster"), "d2")
    labels = fitted.select(GROUP, "k", F.inline(members)).select("id", GROUP, "k", "cluster", "d2")
    centres = fitted.select(GROUP, "k", F.posexplode("centres").alias("cluster", "centre"))
    if not large.isEmpty():
        spread = _fit_spread(pts.join(large, GROUP, "left_semi"), large, ks, seed, max_iter, tol)
        labels, centres = labels.unionByName(spread[0]), centres.unionByName(spread[1])
    athlete = F.col(f"{GROUP}.athlete").alias("athlete")
    return labels.select("id", athlete, "k", "cluster", "d2"), centres.select(athlete, "k", "cluster", "centre")


def inertia(labels: DataFrame) -> DataFrame:
    """Sum of squared distances to the assigned centres per ``(athlete, k)``."""
    return labels.groupBy("athlete", "k").agg(F.sum("d2").alias("inertia"), F.count(F.lit(1)).alias("points"))


def elbow(inertias: DataFrame) -> DataFrame:
    """``athlete``, ``k`` and ``inertia`` of ``inertias``, with ``chosen`` for one ``k`` of each athlete.

    The elbow is the ``k`` whose inertia lies farthest below the straight line from the first
    to the last one; of several as far, the smallest.
    """
    curve = inertias.groupBy(F.struct("athlete").alias(GROUP)).agg(F.array_sort(F.collect_list(F.struct("k", "inertia"))).alias("c"))
    first, last = F.col("c")[0], F.element_at("c", -1)
    slope = F.coalesce(F.try_divide(last["inertia"] - first["inertia"], last["k"] - first["k"]), F.lit(0.0))
    below = F.transform("c", lambda p: first["inertia"] + slope * (p["k"] - first["k"]) - p["inertia"])
    curve = curve.select(GROUP, "c", below.alias("below"))
    enough = F.array_max("below") - EQUAL * first["inertia"]
    chosen = F.array_position(F.transform("below", lambda b: b >= enough), F.lit(True))
    rows = curve.select(GROUP, chosen.alias("_chosen"), F.posexplode("c").alias("_at", "p"))
    return rows.select(f"{GROUP}.athlete", "p.k", "p.inertia", (F.col("_at") + 1 == F.col("_chosen")).alias("chosen"))


# ------------------------------------------------------------- k-distance


def k_distance(points: DataFrame, k: int, dims: list[int], width: float = 0.5) -> DataFrame:
    """Distance from each point to its ``k``-th nearest point of the same athlete, itself first at 0.

    Athletes with fewer than ``k`` points get no rows. Returns ``(id, athlete, k_distance)``.
    ``dims`` and ``width`` lay the grid by which points are sorted; they change no result.
    """
    checkpoint_dir(points.sparkSession)
    blocks = in_blocks(points, dims, width).checkpoint(eager=True)

    def nearest(x: Block, y: Block) -> dict:
        apart = squared_distances(x.points, y.points)
        best = np.sort(np.partition(apart, k - 1, axis=1)[:, :k] if apart.shape[1] > k else apart, axis=1)
        if x is y:
            return {"block": [x.row["block"]] * len(x.ids), "id": x.ids, "near": list(best)}
        # Only distances below the point's bound can count.
        bound = np.array(x.row["bounds"])
        better = [row[row < b] for row, b in zip(best, bound, strict=True)]
        some = [i for i, row in enumerate(better) if len(row)]
        return {"block": [x.row["block"]] * len(some), "id": x.ids[some], "near": [better[i] for i in some]}

    schema = {"block": "long", "id": "long", "near": "array<double>"}
    own = compare(blocks.select(GROUP, F.col("block").alias("a"), F.col("block").alias("b")), blocks, nearest, schema).checkpoint(eager=True)
    bound = F.when(F.size("near") >= k, F.element_at("near", -1)).otherwise(float("inf"))
    bounds = own.groupBy(GROUP, "block").agg(F.map_from_entries(F.collect_list(F.struct("id", bound))).alias("_by_id"), F.sqrt(F.max(bound)).alias("reach"))
    bounded = blocks.join(bounds, [GROUP, "block"]).withColumn("bounds", F.transform("ids", lambda i: F.col("_by_id")[i])).drop("_by_id")
    others = compare(meetings(bounded, F.col("x.reach"), both_ways=True), bounded, nearest, schema)
    merged = own.unionByName(others).groupBy("id", GROUP).agg(F.array_sort(F.flatten(F.collect_list("near"))).alias("near"))
    return merged.where(F.size("near") >= k).select("id", f"{GROUP}.athlete", F.sqrt(F.col("near")[k - 1]).alias("k_distance"))


def k_distance_ranks(distances: DataFrame) -> DataFrame:
    """Add ``k_rank``: position within the athlete by k-distance ascending, ties by id."""
    return ordered_scan(distances, ["athlete"], [F.col("k_distance").asc(), F.col("id").asc()], rank="k_rank")


# ----------------------------------------------------------------- DBSCAN


def _components(edges: DataFrame, nodes: DataFrame, max_iter: int = 1000) -> DataFrame:
    """``(id, comp)``: the smallest id of each node's connected component.

    Minimum labels are propagated along edges, each round followed by a
    pointer jump (a node takes the label of its label), until nothing changes.
    """
    labels = nodes.select("id", F.col("id").alias("comp")).checkpoint(eager=True)
    for _ in range(max_iter):
        via_edges = edges.join(labels.withColumnRenamed("id", "other"), "other").groupBy("id").agg(F.min("comp").alias("_m"))
        step = labels.join(via_edges, "id", "left").select("id", F.least("comp", F.coalesce("_m", "comp")).alias("comp"))
        jumped = step.join(step.select(F.col("id").alias("comp"), F.col("comp").alias("_jump")), "comp", "left").select(
            "id", F.least("comp", F.coalesce("_jump", "comp")).alias("comp")
        ).checkpoint(eager=True)
        changed = jumped.join(labels.withColumnRenamed("comp", "_old"), "id").where(F.col("comp") != F.col("_old")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels
    raise RuntimeError("component labelling did not converge")


def dbscan(points: DataFrame, eps: float, min_samples: int, dims: list[int]) -> DataFrame:
    """Density clusters per athlete: ``(id, athlete, cluster)``, noise as -1."""
    checkpoint_dir(points.sparkSession)
    blocks = in_blocks(points, dims, eps).checkpoint(eager=True)
    pairs = meetings(blocks, F.lit(float(eps))).checkpoint(eager=True)

    def near(x: Block, y: Block) -> np.ndarray:
        return within(x.points, y.points, eps)

    def count(x: Block, y: Block) -> dict:
        both = near(x, y)
        sides = [(x, both.sum(axis=1))] + ([] if x is y else [(y, both.sum(axis=0))])
        return {
            "block": np.concatenate([np.full(len(n), b.row["block"]) for b, n in sides]),
            "at": np.concatenate([np.arange(len(n)) for _, n in sides]), "n": np.concatenate([n for _, n in sides]),
        }

    counts = compare(pairs, blocks, count, {"block": "long", "at": "long", "n": "long"}).groupBy(GROUP, "block", "at").agg(F.sum("n").alias("n"))
    cores = counts.where(F.col("n") >= min_samples).groupBy(GROUP, "block").agg(F.collect_list("at").alias("cores"))
    blocks = blocks.join(cores, [GROUP, "block"], "left").checkpoint(eager=True)

    def join(x: Block, y: Block) -> dict:
        """Links that hold the cores of both blocks together, and one to each such group around a border point."""
        both = near(x, y)
        core = []
        for b in (x, y):
            core.append(np.zeros(len(b.ids), bool))
            core[-1][np.array(b.row["cores"] or [], int)] = True
        nodes, least = held_across(x.ids[core[0]], y.ids[core[1]], both[np.ix_(*core)])
        ids, others, border = [nodes], [least], [np.zeros(len(nodes), bool)]
        for b, other, seen, mine, theirs in ((x, y, both, core[0], core[1]), (y, x, both.T, core[1], core[0])):
            i, j = np.nonzero(seen & ~mine[:, None] & theirs)
            if len(i):
                links = np.unique(np.stack([b.ids[i], least[np.searchsorted(nodes, other.ids[j])]]), axis=1)
                ids, others, border = [*ids, links[0]], [*others, links[1]], [*border, np.ones(links.shape[1], bool)]
        return {"id": np.concatenate(ids), "other": np.concatenate(others), "border": np.concatenate(border)}

    links = compare(pairs, blocks, join, {"id": "long", "other": "long", "border": "boolean"}).checkpoint(eager=True)
    held = links.where("NOT border")
    edges = held.where("id != other").select("id", "other")
    comps = _components(edges.union(edges.select("other", "id")).distinct().checkpoint(eager=True), held.select("id").distinct())
    everyone = points.select("id", "athlete")
    roots = comps.where("id = comp").join(everyone, "id")
    numbered = ordered_scan(roots, ["athlete"], [F.col("comp").asc()], rank="_n").select("comp", (F.col("_n") - 1).cast("int").alias("cluster"))
    core_labels = comps.join(numbered, "comp").select("id", "cluster").checkpoint(eager=True)
    border = links.where("border").join(core_labels.withColumnRenamed("id", "other"), "other").groupBy("id").agg(F.min("cluster").alias("_border"))
    return (
        everyone.join(core_labels, "id", "left")
        .join(border, "id", "left")
        .select("id", "athlete", F.coalesce("cluster", "_border", F.lit(-1)).cast("int").alias("cluster"))
    )
