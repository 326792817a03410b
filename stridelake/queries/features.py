"""Clustering features per athlete: imputed and scaled numerics, TF-IDF, assembled vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import checkpoint_dir
from ..functions import titles
from ..operators import activities as acts
from ..operators import features as feat
from ..operators.corrections import drop_unlabelled
from .common import ACTIVITIES_CTE

NUMERIC = feat.NUMERIC_FEATURES


def clustering_set(activities: DataFrame) -> DataFrame:
    """Labelled activities with the numeric features (km, NaN as null) and the session-type document."""
    df = drop_unlabelled(acts.with_labels(activities))
    df = feat.numeric_inputs(df)
    return df.withColumn("document", F.coalesce(titles.read_view(F.col("session_type")), F.lit("")))


def load_clustering_set(spark: SparkSession, root: str) -> DataFrame:
    """The clustering set of the store, materialised once with a reliable checkpoint.

    Imputation, scaling and TF-IDF each join per-athlete statistics back to
    this set; without the checkpoint every one of them would re-read and
    re-deduplicate the activity feed. The set is narrow (id, athlete, ten
    numerics and a short document), so writing it costs far less than that.
    """
    checkpoint_dir(spark)
    return clustering_set(acts.load_activities(spark, root, ["athlete", "name", *NUMERIC])).checkpoint(eager=True)


def feature_vectors(clustering: DataFrame) -> DataFrame:
    """``(id, athlete, features)`` of a clustering set."""
    scaled = feat.standardize(feat.impute_mean(clustering))
    return feat.assemble(scaled, feat.tfidf(clustering))


def impute_mean(spark: SparkSession, root: str) -> DataFrame:
    """Numeric features with missing values filled by the athlete's mean."""
    return feat.impute_mean(load_clustering_set(spark, root)).select("id", "athlete", *NUMERIC)


CLUSTERING_SET_SQL = ACTIVITIES_CTE + """,
clustering AS (
  SELECT id, athlete,
    CASE WHEN NOT isnan(distance / 1000) THEN distance / 1000 END AS distance,
    CASE WHEN NOT isnan(CAST(moving_time AS DOUBLE)) THEN CAST(moving_time AS DOUBLE) END AS moving_time,
    CASE WHEN NOT isnan(max_speed) THEN max_speed END AS max_speed,
    CASE WHEN NOT isnan(average_cadence) THEN average_cadence END AS average_cadence,
    CASE WHEN NOT isnan(average_watts) THEN average_watts END AS average_watts,
    CASE WHEN NOT isnan(max_watts) THEN max_watts END AS max_watts,
    CASE WHEN NOT isnan(weighted_average_watts) THEN weighted_average_watts END AS weighted_average_watts,
    CASE WHEN NOT isnan(average_heartrate) THEN average_heartrate END AS average_heartrate,
    CASE WHEN NOT isnan(max_heartrate) THEN max_heartrate END AS max_heartrate,
    CASE WHEN NOT isnan(suffer_score) THEN suffer_score END AS suffer_score,
    coalesce(CASE WHEN type_label IN ('None', '') THEN NULL ELSE type_label END, '') AS document
  FROM labelled WHERE week_label NOT IN ('None', '') AND session_label NOT IN ('None', '')
),
imputed AS (
  SELECT id, athlete,
""" + ",\n".join(
    f"    coalesce({c}, avg({c}) OVER (PARTITION BY athlete), 0.0) AS {c}" for c in NUMERIC
) + """
  FROM clustering
),
standardized AS (
  SELECT id, athlete,
""" + ",\n".join(
    f"    CASE WHEN stddev_pop({c}) OVER (PARTITION BY athlete) <> 0 THEN ({c} - avg({c}) OVER (PARTITION BY athlete)) / stddev_pop({c}) OVER (PARTITION BY athlete) ELSE 0.0 END AS {c}"
    for c in NUMERIC
) + """
  FROM imputed
),
tf AS (
  SELECT id, athlete, term, count(*) AS tf FROM (
    SELECT id, athlete, unnest(regexp_extract_all(lower(document), '[\\p{L}\\p{N}_]{2,}')) AS term FROM clustering)
  GROUP BY ALL
),
weights AS (
  SELECT id, athlete, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY id)) AS weight FROM (
    SELECT tf.id, tf.athlete, tf.term,
      tf.tf * (ln((1 + n.n) / (1 + count(*) OVER (PARTITION BY tf.athlete, tf.term))) + 1) AS raw
    FROM tf JOIN (SELECT athlete, count(*) AS n FROM clustering GROUP BY athlete) n
      ON tf.athlete IS NOT DISTINCT FROM n.athlete)
)"""

IMPUTE_MEAN_SQL = CLUSTERING_SET_SQL + """
SELECT * FROM imputed"""


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """The ten imputed features as z-scores per athlete."""
    return feat.standardize(feat.impute_mean(load_clustering_set(spark, root))).select("id", "athlete", *NUMERIC)


STANDARDIZE_FEATURES_SQL = CLUSTERING_SET_SQL + """
SELECT * FROM standardized"""


def tfidf_session_type(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF weights of the session-type terms, per athlete."""
    return feat.tfidf(load_clustering_set(spark, root))


TFIDF_SESSION_TYPE_SQL = CLUSTERING_SET_SQL + """
SELECT id, athlete, term, weight FROM weights WHERE weight > 0"""


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """One feature vector per activity: vocabulary weights then z-scores."""
    return feature_vectors(load_clustering_set(spark, root))
