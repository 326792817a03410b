"""Best times over standard distances inside longer runs.

A stretch begins with any lap and ends with the first following lap by which the distance is
reached. Laps are laid along their run by running sums, so a stretch needs no comparison
of laps with one another: the points where the stretches would end are sorted among the laps'
own ends, and the next end after each point closes its stretch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A stretch may be this much short, in metres, since laps are measured to the decimetre.
SHORT_BY = 0.05
#: Times whose relative difference is below this are equal.
EQUAL = 1e-9


def stretch_times(laps: DataFrame, targets: list[float]) -> DataFrame:
    """``activity``, ``target_m`` and ``seconds`` of every stretch, scaled to exactly the target distance.

    ``laps`` holds ``id``, ``activity``, ``lap_index``, ``distance`` (m) and ``moving_time`` (s). A lap
    without a positive distance and moving time interrupts all stretches.
    """
    counts = F.coalesce((F.col("distance") > 0) & (F.col("distance") < float("inf")) & (F.col("moving_time") > 0), F.lit(False))
    in_order = Window.partitionBy("activity").orderBy(F.col("lap_index").asc_nulls_last(), "id").rowsBetween(Window.unboundedPreceding, 0)
    placed = laps.select(
        "activity", "distance", "moving_time", counts.alias("counts"),
        F.sum(F.when(counts, F.col("distance")).otherwise(0.0)).over(in_order).alias("metres"),
        F.sum(F.when(counts, F.col("moving_time")).otherwise(0)).over(in_order).alias("seconds"),
        F.sum((~counts).cast("int")).over(in_order).alias("part"),
    ).where("counts")

    # Each lap is an end at its last metre and a point at which each stretch from its first metre would end.
    nothing = F.lit(None).cast("double")
    starts = [
        F.struct((F.col("metres") - F.col("distance") + t - SHORT_BY).alias("at"), F.lit(float(t)).alias("target"), nothing.alias("end"))
        for t in targets
    ]
    end = F.struct(F.col("metres").alias("at"), nothing.alias("target"), F.col("metres").alias("end"))
    points = placed.select("*", F.explode(F.array(end, *starts)).alias("p")).select("activity", "part", "metres", "distance", "seconds", "moving_time", "p.*")
    # From the far end back, so that the last end seen is the next one after a point; ends come first where both coincide.
    backwards = Window.partitionBy("activity", "part").orderBy(F.desc("at"), F.desc("end")).rowsBetween(Window.unboundedPreceding, 0)
    reached = F.last(F.when(F.col("end").isNotNull(), F.struct("metres", "seconds")), ignorenulls=True).over(backwards)
    stretches = points.withColumn("reached", reached).where(F.col("target").isNotNull() & F.col("reached").isNotNull())
    covered = F.col("reached.metres") - (F.col("metres") - F.col("distance"))
    taken = F.col("reached.seconds") - (F.col("seconds") - F.col("moving_time"))
    return stretches.select("activity", F.col("target").alias("target_m"), (taken * F.col("target") / covered).alias("seconds"))


def personal_bests(runs: DataFrame, laps: DataFrame, targets: list[float]) -> DataFrame:
    """The best time of each athlete over each distance, with the run it lies in.

    ``runs`` holds ``id``, ``athlete`` and ``date``. Where several runs are equally fast, the smaller id counts.
    """
    fastest = stretch_times(laps, targets).groupBy("activity", "target_m").agg(F.min("seconds").alias("seconds"))
    fastest = fastest.join(runs.select(F.col("id").alias("activity"), "athlete", "date"), "activity")
    best = fastest.groupBy("athlete", "target_m").agg(F.min("seconds").alias("best_time"))
    return (
        fastest.join(best, ["athlete", "target_m"])
        .where(F.col("seconds") <= F.col("best_time") * (1 + EQUAL))
        .groupBy("athlete", "target_m", "best_time")
        .agg(F.min(F.struct("activity", "date")).alias("run"))
        .select("athlete", "target_m", "best_time", "run.activity", "run.date")
    )
