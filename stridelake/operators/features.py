"""Session features for clustering: imputed and z-scored numerics, TF-IDF of the session type.

Everything is computed per athlete. The clustering set is the activities
whose week and session labels both hold real text. Statistics are grouped
aggregates joined back on the athlete, so no task holds an athlete's rows.

TF-IDF follows the usual smoothed definition: terms are maximal runs of two
or more Unicode letters, digits or underscores of the lower-cased text,
``idf = ln((1 + n) / (1 + df)) + 1`` over the athlete's ``n`` documents, and
each document's weights are divided by their Euclidean norm. The vocabulary
of an athlete is all its terms in binary string order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Numeric clustering features, in feature-vector order.
NUMERIC_FEATURES = [
    "distance",
    "moving_time",
    "max_speed",
    "average_cadence",
    "average_watts",
    "max_watts",
    "weighted_average_watts",
    "average_heartrate",
    "max_heartrate",
    "suffer_score",
]

TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"


def _by_athlete(df: DataFrame, stats: DataFrame) -> DataFrame:
    stats = stats.withColumnRenamed("athlete", "_s_athlete")
    return df.join(stats, F.col("athlete").eqNullSafe(F.col("_s_athlete")), "left").drop("_s_athlete")


def numeric_inputs(activities: DataFrame) -> DataFrame:
    """The ten numeric features as doubles, distance in km, NaN read as null."""
    cols = {}
    for c in NUMERIC_FEATURES:
        x = F.col(c).cast("double")
        if c == "distance":
            x = x / 1000
        cols[c] = F.when(~F.isnan(x), x)
    return activities.withColumns(cols)


#: Relative size of the error that averaging equal numbers can leave.
ROUNDING = 1e-12


def impute_mean(df: DataFrame, features: list[str] = NUMERIC_FEATURES) -> DataFrame:
    """Replace nulls by the athlete's mean of the feature; a feature null for all its rows becomes 0.0."""
    means = df.groupBy("athlete").agg(*[F.avg(c).alias(f"_mean_{c}") for c in features])
    joined = _by_athlete(df, means)
    filled = {c: F.coalesce(F.col(c), F.col(f"_mean_{c}"), F.lit(0.0)) for c in features}
    return joined.withColumns(filled).drop(*[f"_mean_{c}" for c in features])


def standardize(df: DataFrame, features: list[str] = NUMERIC_FEATURES) -> DataFrame:
    """Z-scores per athlete with the population deviation; a constant feature becomes 0.0.

    A deviation within the rounding error of the mean counts as none.
    """
    stats = df.groupBy("athlete").agg(
        *[F.avg(c).alias(f"_mu_{c}") for c in features], *[F.stddev_pop(c).alias(f"_sd_{c}") for c in features]
    )
    joined = _by_athlete(df, stats)
    scaled = {
        c: F.when(F.col(f"_sd_{c}") > ROUNDING * F.abs(f"_mu_{c}"), (F.col(c) - F.col(f"_mu_{c}")) / F.col(f"_sd_{c}")).otherwise(F.lit(0.0))
        for c in features
    }
    return joined.withColumns(scaled).drop(*[f"_mu_{c}" for c in features], *[f"_sd_{c}" for c in features])


def document_terms(df: DataFrame, text: str = "document") -> DataFrame:
    """``(id, athlete, term, tf)``: occurrences of each term in each document."""
    terms = F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(TERM_PATTERN), 0)
    return (
        df.select("id", "athlete", F.explode(terms).alias("term"))
        .groupBy("id", "athlete", "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def tfidf(df: DataFrame, text: str = "document") -> DataFrame:
    """``(id, athlete, term, weight)`` for every term of every non-empty document."""
    tf = document_terms(df, text)
    n_docs = df.groupBy("athlete").agg(F.count(F.lit(1)).alias("_n"))
    doc_freq = tf.groupBy("athlete", "term").agg(F.count(F.lit(1)).alias("_df"))
    doc_freq = _by_athlete(doc_freq, n_docs).withColumnRenamed("athlete", "_d_athlete").withColumnRenamed("term", "_d_term")
    weighted = tf.join(
        doc_freq, F.col("athlete").eqNullSafe(F.col("_d_athlete")) & (F.col("term") == F.col("_d_term")), "inner"
    ).withColumn("_raw", F.col("tf") * (F.log((1 + F.col("_n")) / (1 + F.col("_df"))) + 1))
    norms = weighted.groupBy(F.col("id").alias("_n_id")).agg(F.sqrt(F.sum(F.col("_raw") * F.col("_raw"))).alias("_norm"))
    return (
        weighted.join(norms, F.col("id") == F.col("_n_id"))
        .select("id", "athlete", "term", (F.col("_raw") / F.col("_norm")).alias("weight"))
        .where(F.col("weight") > 0)
    )


def assemble(scaled: DataFrame, weights: DataFrame, features: list[str] = NUMERIC_FEATURES) -> DataFrame:
    """``(id, athlete, features)``: the athlete's vocabulary weights then the z-scores.

    The vocabulary of an athlete is every term of its documents in binary
    string order; a term absent from a document weighs 0.0.
    """
    vocab = weights.groupBy(F.col("athlete").alias("_v_athlete")).agg(F.array_sort(F.collect_set("term")).alias("_vocab"))
    doc_weights = weights.groupBy(F.col("id").alias("_w_id")).agg(
        F.map_from_entries(F.collect_list(F.struct("term", "weight"))).alias("_weights")
    )
    joined = scaled.join(vocab, F.col("athlete").eqNullSafe(F.col("_v_athlete")), "left").join(
        doc_weights, F.col("id") == F.col("_w_id"), "left"
    )
    text_part = F.transform(
        F.coalesce(F.col("_vocab"), F.array().cast("array<string>")),
        lambda t: F.coalesce(F.try_element_at(F.col("_weights"), t), F.lit(0.0)),
    )
    numeric_part = F.array(*[F.col(c).cast("double") for c in features])
    return joined.select("id", "athlete", F.concat(text_part, numeric_part).alias("features"))
