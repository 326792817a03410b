"""Clustering results against brute-force computations on the same vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stridelake.operators import clustering as cl
from stridelake.operators import neighbours
from stridelake.queries import clustering, features

from .oracle import data_dir


@pytest.fixture(scope="module")
def vectors(spark):
    return clustering.vectors(spark, data_dir("sf0.01"))


@pytest.fixture(scope="module")
def groups(vectors):
    pdf = vectors.toPandas()
    return {a: (list(g.id), np.stack(g.features.values)) for a, g in pdf.groupby(pdf.athlete.fillna(-1))}


def distances(x):
    return np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))


def brute_dbscan(ids, x, eps, min_samples):
    near = distances(x) <= eps
    core = near.sum(1) >= min_samples
    comp = list(range(len(ids)))

    def root(a):
        while comp[a] != a:
            comp[a] = comp[comp[a]]
            a = comp[a]
        return a

    for i in np.where(core)[0]:
        for j in np.where(near[i] & core)[0]:
            a, b = root(i), root(j)
            if a != b:
                comp[max(a, b)] = min(a, b)
    smallest = {}
    for i in np.where(core)[0]:
        smallest[root(i)] = min(smallest.get(root(i), ids[i]), ids[i])
    number = {r: n for n, (_, r) in enumerate(sorted((v, r) for r, v in smallest.items()))}
    labels = {}
    for i in range(len(ids)):
        if core[i]:
            labels[ids[i]] = number[root(i)]
        else:
            near_cores = [number[root(j)] for j in np.where(near[i] & core)[0]]
            labels[ids[i]] = min(near_cores) if near_cores else -1
    return labels


def test_feature_vectors_have_one_length_per_athlete(vectors):
    lengths = vectors.groupBy("athlete").agg(F.countDistinct(F.size("features")).alias("n"))
    assert lengths.where(F.col("n") != 1).count() == 0


def test_k_distance_matches_brute_force(spark, vectors, groups):
    got = {r.id: r.k_distance for r in cl.k_distance(vectors, 10, clustering.GRID_DIMS).collect()}
    expected = {}
    for ids, x in groups.values():
        if len(ids) >= 10:
            expected.update(zip(ids, np.sort(distances(x), axis=1)[:, 9]))
    assert got.keys() == expected.keys()
    assert all(abs(got[i] - expected[i]) < 1e-9 for i in got)


def test_dbscan_matches_brute_force(spark, vectors, groups):
    got = {r.id: r.cluster for r in cl.dbscan(vectors, 2.0, 5, clustering.GRID_DIMS).collect()}
    expected = {}
    for ids, x in groups.values():
        expected.update(brute_dbscan(ids, x, 2.0, 5))
    assert got == expected


def test_dbscan_border_and_noise(spark):
    # Two dense groups sharing one border point, plus an outlier; made up for the test.
    pts = [(i, 7, [0.0 + 0.1 * i, 0.0, 0.0]) for i in range(5)]
    pts += [(10 + i, 7, [3.0 + 0.1 * i, 0.0, 0.0]) for i in range(5)]
    pts += [(20, 7, [1.7, 0.0, 0.0]), (30, 7, [50.0, 50.0, 50.0])]
    df = spark.createDataFrame(pts, "id long, athlete long, features array<double>")
    got = {r.id: r.cluster for r in cl.dbscan(df, 1.35, 5, [0, 1, 2]).collect()}
    assert {got[i] for i in range(5)} == {0} and {got[10 + i] for i in range(5)} == {1}
    assert got[20] == 0 and got[30] == -1


def test_kmeans_is_a_fixed_point_with_every_label_used(spark, vectors, groups):
    labels, centres = cl.kmeans(vectors, [9], seed=42)
    got = {r.id: r.cluster for r in labels.collect()}
    fitted = 0
    for ids, x in groups.values():
        if len({tuple(v) for v in x}) < 9:
            assert not any(i in got for i in ids)
            continue
        fitted += 1
        lab = np.array([got[i] for i in ids])
        assert set(lab) == set(range(9))
        c = np.stack([x[lab == k].mean(0) for k in range(9)])
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(-1)
        own = d[np.arange(len(ids)), lab]
        assert np.all(own <= d.min(1) * (1 + 1e-9) + 1e-12)
    assert fitted > 0


def test_elbow_starts_at_total_sum_of_squares(spark, vectors, groups):
    labels, _ = cl.kmeans(vectors, [1, 2], seed=42)
    inertia = {(r.athlete if r.athlete is not None else -1, r.k): r.inertia for r in cl.inertia(labels).collect()}
    for athlete, (ids, x) in groups.items():
        if (athlete, 1) in inertia:
            assert inertia[(athlete, 1)] == pytest.approx(((x - x.mean(0)) ** 2).sum(), rel=1e-9)
            if (athlete, 2) in inertia:
                assert inertia[(athlete, 2)] <= inertia[(athlete, 1)] * (1 + 1e-9)


def test_tfidf_rows_are_unit_vectors(spark):
    w = features.tfidf_session_type(spark, data_dir("odd"))
    norms = w.groupBy("id").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("n"))
    assert norms.where(F.abs(F.col("n") - 1) > 1e-9).count() == 0


def test_kmeans_raises_while_centres_still_move(spark):
    points = spark.createDataFrame([(i, 1, [x]) for i, x in enumerate([0.0, 1.0, 10.0, 11.0])], "id long, athlete long, features array<double>")
    with pytest.raises(RuntimeError, match="did not settle"):
        cl.kmeans(points, [2], max_iter=1)
    assert cl.kmeans(points, [2])[0].groupBy("cluster").count().where("count = 2").count() == 2


@pytest.fixture(scope="module")
def spread(spark):
    """A large made-up athlete among small ones: loose groups, equal points and outliers."""
    rng = np.random.default_rng(9)
    points = np.concatenate([rng.normal(c, 0.5, (90, 3)) for c in (0, 3, 6)] + [np.zeros((40, 3)), rng.normal(0, 20, (30, 3))])
    rows = [(i, 7, p.tolist()) for i, p in enumerate(rng.permutation(points))]
    rows += [(1000 + i, None if i % 2 else 8, [float(i % 5), 1.0, 0.0]) for i in range(24)]
    frame = spark.createDataFrame(rows, "id long, athlete long, features array<double>").checkpoint()
    groups = {}
    for i, athlete, p in rows:
        ids, x = groups.setdefault(athlete, ([], []))
        ids.append(i)
        x.append(p)
    return frame, {a: (ids, np.array(x)) for a, (ids, x) in groups.items()}


def test_many_blocks_give_the_same_neighbours(spread, monkeypatch):
    monkeypatch.setattr(neighbours, "POINTS", 20)
    frame, groups = spread
    got = {r.id: r.k_distance for r in cl.k_distance(frame, 10, [0, -1]).collect()}
    expected = {i: d for ids, x in groups.values() for i, d in zip(ids, np.sort(distances(x), axis=1)[:, 9])}
    assert got.keys() == expected.keys() and all(abs(got[i] - expected[i]) < 1e-9 for i in got)
    labels = {r.id: r.cluster for r in cl.dbscan(frame, 0.6, 5, [0, -1]).collect()}
    assert labels == {i: c for ids, x in groups.values() for i, c in brute_dbscan(ids, x, 0.6, 5).items()}
    blocks = neighbours.in_blocks(frame, [0, -1], 0.6)
    near = neighbours.meetings(blocks, F.lit(0.6)).count()
    assert near < 0.6 * neighbours.meetings(blocks, F.lit(1e9)).count()


def test_reach_includes_pairs_exactly_that_far_apart():
    rng = np.random.default_rng(4)
    # Made-up points on a grid of halves, of which many are exactly 2 apart, far from the origin and near it.
    for shift in (0.0, 1000.5):
        x, y = (rng.integers(-6, 6, (300, 3)) / 2 + shift for _ in range(2))
        apart = neighbours.squared_distances(x, y)
        assert (apart == 4).any() and np.array_equal(neighbours.within(x, y, 2.0), np.sqrt(apart) <= 2.0)


def test_groups_across_blocks_need_no_list_of_links():
    rng = np.random.default_rng(6)
    for share in (0.0, 0.002, 0.02, 0.9):
        # Made-up links between the ids of two blocks, and within one.
        a, b = rng.permutation(600)[:200], 1000 + rng.permutation(600)[:300]
        within = rng.random((200, 200)) < share
        for x, y, links in ((a, b, rng.random((200, 300)) < share), (a, a, within | within.T | np.eye(200, dtype=bool))):
            i, j = np.nonzero(links)
            listed = neighbours.held_together(np.concatenate([x[i], x, y]), np.concatenate([y[j], x, y]))
            assert all(np.array_equal(got, want) for got, want in zip(neighbours.held_across(x, y, links), listed, strict=True))


def check_fit(groups, labels, centres, ks):
    """Every athlete's labels are those of the nearest centre, and every centre is the mean of its members."""
    members, middle = {}, {}
    for r in labels.collect():
        members.setdefault((r.athlete, r.k), {})[r.id] = r.cluster
    for r in centres.collect():
        middle.setdefault((r.athlete, r.k), {})[r.cluster] = r.centre
    assert members.keys() == {(a, k) for a, (_, x) in groups.items() for k in ks if k <= len(np.unique(x, axis=0))} == middle.keys()
    for (athlete, k), by_id in members.items():
        ids, x = groups[athlete]
        c, lab = np.array([middle[athlete, k][i] for i in range(k)]), np.array([by_id[i] for i in ids])
        assert np.allclose(c, [x[lab == i].mean(axis=0) for i in range(k)], atol=1e-9)
        d = ((x[:, None, :] - c) ** 2).sum(-1)
        assert np.all(d[np.arange(len(ids)), lab] <= d.min(1) * (1 + 1e-9) + 1e-12)


def test_kmeans_of_athletes_larger_than_a_task(spread, monkeypatch):
    monkeypatch.setattr(cl, "TASK_POINTS", 100)
    frame, groups = spread
    check_fit(groups, *cl.kmeans(frame, [1, 3, 6]), [1, 3, 6])


def test_large_athletes_settle_within_few_jobs(spark, monkeypatch):
    monkeypatch.setattr(cl, "TASK_POINTS", 1000)
    # A made-up cloud without groups, in which centres move for a long time.
    x = np.random.default_rng(3).uniform(0, 1, (4000, 2))
    frame = spark.createDataFrame([(i, 7, p.tolist()) for i, p in enumerate(x)], "id long, athlete long, features array<double>").checkpoint()
    spark.sparkContext.setJobGroup("large athlete", "k-means")
    fit = cl.kmeans(frame, [9])
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("large athlete"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    check_fit({7: (list(range(len(x))), x)}, *fit, [9])
    assert jobs < 120


def test_scattered_athletes_settle_within_few_jobs(spark, monkeypatch):
    monkeypatch.setattr(cl, "TASK_POINTS", 400)
    # A made-up cloud with most points close to the border of two clusters, of which a task takes a tenth.
    x = np.random.default_rng(3).uniform(0, 1, (4000, 4))
    frame = spark.createDataFrame([(i, 7, p.tolist()) for i, p in enumerate(x)], "id long, athlete long, features array<double>").checkpoint()
    spark.sparkContext.setJobGroup("scattered athlete", "k-means")
    fit = cl.kmeans(frame, [14])
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("scattered athlete"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    check_fit({7: (list(range(len(x))), x)}, *fit, [14])
    assert jobs < 130


def test_elbow_is_the_point_farthest_below_the_line(spark):
    curves = {1: [100.0, 20.0, 10.0, 0.0], 2: [5.0], 3: [9.0, 6.0, 3.0, 0.0], None: [0.0, 0.0]}
    rows = [(a, k, x) for a, c in curves.items() for k, x in enumerate(c, 1)]
    chosen = cl.elbow(spark.createDataFrame(rows, "athlete long, k int, inertia double")).where("chosen").collect()
    assert {(r.athlete, r.k) for r in chosen} == {(1, 2), (2, 1), (3, 1), (None, 1)} and len(chosen) == 4


def test_choice_of_k_and_the_summaries_of_clusters(spark, vectors, groups):
    root = data_dir("sf0.01")
    choice = clustering.cluster_count_choice(spark, root).toPandas()
    assert set(choice.athlete) == {a for a in groups if a != -1} and (choice.groupby("athlete").chosen.sum() == 1).all()
    for r in choice.itertuples():
        ids, x = groups[r.athlete]
        d = ((x[:, None, :] - np.array([list(c) for c in r.centres])) ** 2).sum(-1).min(1).sum()
        assert len(r.centres) == r.k and r.inertia == pytest.approx(d, rel=1e-9, abs=1e-9)
    labels = clustering.dbscan(spark, root).toPandas().fillna({"athlete": -1})
    sizes = labels.groupby(["athlete", "cluster"]).size()
    size = clustering.cluster_size(spark, root).toPandas().fillna({"athlete": -1})
    assert len(size) == len(labels) and all(sizes[r.athlete, r.cluster] == r.cluster_size for r in size.itertuples())
    counts = clustering.cluster_counts(spark, root).toPandas().fillna({"athlete": -1})
    assert {(r.athlete, r.cluster): r.activities for r in counts.itertuples()} == sizes.to_dict()
    assert (counts.with_heartrate <= counts.activities).all() and counts.with_heartrate.sum() > 0
    both = clustering.cluster_comparison(spark, root).toPandas()
    assert both.set_index("id").dbscan_cluster.to_dict().items() <= labels.set_index("id").cluster.to_dict().items()
    job = clustering.session_clustering(spark, root).toPandas()
    assert len(job) > len(both) and job.kmeans_cluster.notna().all()
