"""The next row of a table in the order of a key, without sorting it in one task."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.config import default_parallelism


def with_next(rows: DataFrame, key: str, column: str) -> DataFrame:
    """``rows`` with ``next_<column>``: the value of the next row by ``key``; after the last comes the first.

    Rows are dealt into ranges of the numeric ``key``, each a window of its
    own. The first row of a range is lent to the range before it. Null keys come
    last; rows with equal keys follow one another by a hash of ``column``.
    The driver holds one number for each range.
    """
    spark = rows.sparkSession
    ranges = 4 * default_parallelism(spark)
    cuts = rows.approxQuantile(key, [i / ranges for i in range(1, ranges)], 0.2 / ranges)
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    rows = rows.withColumn("_key", F.col(key).cast("double"))
    if len(splits) > 2:
        rows = Bucketizer(splits=splits, inputCol="_key", outputCol="_range", handleInvalid="keep").transform(rows)
    else:
        rows = rows.withColumn("_range", F.lit(0.0))
    firsts = [tuple(r) for r in rows.groupBy("_range").agg(F.min(key)).orderBy("_range").collect()]
    lent = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    borrowers = F.broadcast(spark.createDataFrame(lent, f"_first {dict(rows.dtypes)[key]}, _to double"))
    placed = rows.join(borrowers, F.col(key).eqNullSafe(F.col("_first")), "left").select(
        *rows.columns,
        F.explode(F.array_compact(F.array(
            F.struct(F.lit(False).alias("borrowed"), F.col("_range").alias("range")),
            F.when(F.col("_to").isNotNull(), F.struct(F.lit(True).alias("borrowed"), F.col("_to").alias("range"))),
        ))).alias("_at"),
    )
    order = Window.partitionBy("_at.range").orderBy("_at.borrowed", key, F.xxhash64(column))
    return (
        placed.withColumn(f"next_{column}", F.lead(column).over(order))
        .where(~F.col("_at.borrowed"))
        .drop("_key", "_range", "_at")
    )
