"""Fitness, fatigue and form as running averages of the daily load."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Days over which the running averages look back.
FITNESS_DAYS = 42
FATIGUE_DAYS = 7


def running_average(load: np.ndarray, days: int) -> np.ndarray:
    """Each day's value is the day before's, moved towards the load by one part in ``days``."""
    values, value = np.empty(len(load)), 0.0
    for day, today in enumerate(load.tolist()):
        value += (today - value) / days
        values[day] = value
    return values


def _every_day(trained: pd.DataFrame) -> pd.DataFrame:
    """One row for every day from an athlete's first to the last, from those with an activity."""
    first = int(trained["day"].min())
    load = np.zeros(int(trained["day"].max()) - first + 1)
    load[trained["day"] - first] = trained["load"]
    fitness, fatigue = running_average(load, FITNESS_DAYS), running_average(load, FATIGUE_DAYS)
    form = np.concatenate([[0.0], (fitness - fatigue)[:-1]])
    return pd.DataFrame(
        {"athlete": trained["athlete"].iloc[0], "day": first + np.arange(len(load)), "load": load, "fitness": fitness, "fatigue": fatigue, "form": form}
    )


def training_load(activities: DataFrame) -> DataFrame:
    """Daily ``load``, ``fitness``, ``fatigue`` and ``form`` from ``athlete``, ``date`` and ``suffer_score``.

    Days without an activity have a row too. Scores are summed for each day
    before athletes are brought together, so a task holds an athlete's days and
    never their activities. Rows without an athlete or a date are left out, and a
    missing score adds nothing.
    """
    known = activities.where(F.col("athlete").isNotNull() & F.col("date").isNotNull())
    daily = known.groupBy("athlete", F.unix_date("date").alias("day")).agg(F.coalesce(F.sum("suffer_score"), F.lit(0)).cast("double").alias("load"))
    days = daily.groupBy("athlete").applyInPandas(_every_day, "athlete long, day int, load double, fitness double, fatigue double, form double")
    return days.select("athlete", F.date_from_unix_date("day").alias("date"), "load", "fitness", "fatigue", "form")
