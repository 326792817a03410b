"""Session clustering queries: k-means elbow and labels, k-distance, DBSCAN and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import checkpoint_dir
from ..operators import activities as acts
from ..operators import clustering as cl
from ..operators.corrections import apply_deletions, apply_patches
from ..sources.store import read_table
from .features import NUMERIC, clustering_set, feature_vectors, load_clustering_set

ELBOW_KS = list(range(1, 15))
CLUSTERS = 9
SEED = 42
NEIGHBOURS = 10
EPS = 2.0
MIN_SAMPLES = 5
# Coordinates by whose grid the neighbour searches sort the points: the z-scores of
# distance, moving time and maximum speed, the last ten entries being the
# numeric features.
GRID_DIMS = [-10, -9, -8]


def vectors(spark: SparkSession, root: str) -> DataFrame:
    """Feature vectors of the clustering set, computed once and checkpointed."""
    checkpoint_dir(spark)
    return feature_vectors(load_clustering_set(spark, root)).checkpoint(eager=True)


def kmeans_elbow(spark: SparkSession, root: str) -> DataFrame:
    """Inertia of k-means for k = 1..14 per athlete, to choose the number of clusters."""
    labels, _ = cl.kmeans(vectors(spark, root), ELBOW_KS, seed=SEED)
    return cl.inertia(labels).select("athlete", "k", "inertia", "points")


def cluster_count_choice(spark: SparkSession, root: str) -> DataFrame:
    """K-means for k = 1..14 per athlete, or up to its distinct vectors, with the elbow as the chosen k."""
    labels, centres = cl.kmeans(vectors(spark, root).where(F.col("athlete").isNotNull()), ELBOW_KS, seed=SEED)
    packed = centres.groupBy("athlete", "k").agg(F.array_sort(F.collect_list(F.struct("cluster", "centre"))).alias("c"))
    return cl.elbow(cl.inertia(labels)).join(packed, ["athlete", "k"]).select(
        "athlete", "k", "inertia", F.col("c.centre").alias("centres"), "chosen"
    )


def elbow_labels(points: DataFrame) -> DataFrame:
    """K-means labels of every athlete's sessions, with as many clusters as its elbow shows."""
    labels, _ = cl.kmeans(points, ELBOW_KS, seed=SEED)
    chosen = cl.elbow(cl.inertia(labels)).where("chosen").select(F.struct("athlete").alias("_g"), "k")
    return labels.withColumn("_g", F.struct("athlete")).join(chosen, ["_g", "k"], "left_semi").select("id", "athlete", "cluster")


def kmeans_labels(points: DataFrame, k: int = CLUSTERS) -> DataFrame:
    labels, _ = cl.kmeans(points, [k], seed=SEED)
    return labels.select("id", "athlete", "cluster")


def kmeans_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Nine k-means clusters of each athlete's sessions (athletes with at least nine distinct vectors)."""
    return kmeans_labels(vectors(spark, root))


def k_distance(spark: SparkSession, root: str) -> DataFrame:
    """Distance from each session to its tenth nearest (itself first), ranked per athlete."""
    dist = cl.k_distance(vectors(spark, root), NEIGHBOURS, GRID_DIMS)
    return cl.k_distance_ranks(dist).select("id", "athlete", "k_distance", "k_rank")


def dbscan_labels(points: DataFrame) -> DataFrame:
    return cl.dbscan(points, EPS, MIN_SAMPLES, GRID_DIMS)


def dbscan(spark: SparkSession, root: str) -> DataFrame:
    """Density clusters of each athlete's sessions, radius 2 and five points per core."""
    return dbscan_labels(vectors(spark, root))


def cluster_counts(spark: SparkSession, root: str) -> DataFrame:
    """Size and filled-field counts of each density cluster."""
    raw = acts.load_activities(spark, root, ["average_heartrate", "average_watts", "average_cadence"])
    labelled = dbscan(spark, root).join(raw, "id")
    return labelled.groupBy("athlete", "cluster").agg(
        F.count(F.lit(1)).alias("activities"),
        F.count("average_heartrate").alias("with_heartrate"),
        F.count("average_watts").alias("with_watts"),
        F.count("average_cadence").alias("with_cadence"),
    )


def cluster_size(spark: SparkSession, root: str) -> DataFrame:
    """The size of its density cluster on each session."""
    labels = dbscan(spark, root)
    sizes = labels.groupBy(F.col("athlete").alias("_a"), F.col("cluster").alias("_c")).agg(F.count(F.lit(1)).alias("cluster_size"))
    joined = labels.join(sizes, F.col("athlete").eqNullSafe(F.col("_a")) & (F.col("cluster") == F.col("_c")))
    return joined.select("id", "athlete", "cluster", "cluster_size")


def compare_labels(points: DataFrame, sessions: DataFrame, labels: DataFrame) -> DataFrame:
    """k-means ``labels`` and density labels beside the stored session type, for sessions labelled by both."""
    km = labels.select("id", F.col("cluster").alias("kmeans_cluster"))
    db = dbscan_labels(points).select("id", "athlete", F.col("cluster").alias("dbscan_cluster"))
    return (
        db.join(km, "id")
        .join(sessions.select("id", "session_type"), "id")
        .select("id", "athlete", "session_type", "kmeans_cluster", "dbscan_cluster")
    )


def cluster_comparison(spark: SparkSession, root: str) -> DataFrame:
    """k-means and density labels beside the session type."""
    sessions = acts.with_labels(acts.load_activities(spark, root, ["name"]))
    points = vectors(spark, root)
    return compare_labels(points, sessions, kmeans_labels(points))


def session_clustering(spark: SparkSession, root: str) -> DataFrame:
    """The clustering job: repairs from the fixes table, features, k-means with the k of each athlete's elbow and DBSCAN, labels compared."""
    checkpoint_dir(spark)
    fixes = read_table(spark, root, "activity_fixes")
    activities = acts.load_activities(spark, root, ["athlete", "name", *NUMERIC, "type", "workout_type"])
    repaired = apply_patches(apply_deletions(activities, fixes), fixes)
    sessions = clustering_set(repaired).checkpoint(eager=True)
    points = feature_vectors(sessions).checkpoint(eager=True)
    return compare_labels(points, sessions, elbow_labels(points))
