"""Plan ids: one surrogate key per athlete and training plan.

Weekly volume is accumulated per ``(athlete, plan_id, week_no)``, so the
plan id decides which sessions share a week. Two numberings are offered:

* ``distinct`` (the default): each distinct plan name of an athlete gets its
  own id, numbered 1, 2, ... by the plan's earliest start, then by name. The
  ``'None'`` sentinel of unplanned runs is a name like any other.
* ``shared``: the batch-by-batch rule of a sync that only looks up names in
  its stored history. A name seen in an earlier batch reuses its id; every
  other activity of the batch takes one new id, ``1 + max`` of the earlier
  ids, so all new names of one batch share an id. ``'None'`` and ``''`` never
  match. Unrolled, an activity's id is the rank of its *id batch* (the first
  batch of its name, or its own batch for a sentinel name) among the
  athlete's id batches, which is how it is computed here, without a loop
  over batches.

A curated alias table can also map plan names onto hand-made ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import checkpoint_dir
from ..functions import calendar, titles
from .ordered import ordered_scan


def _join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def plan_numbers(activities: DataFrame) -> DataFrame:
    """``(athlete, plan_name, plan_id)``: each athlete's distinct plan names numbered by first use.

    Needs ``athlete``, ``plan_name`` (stored, sentinel kept) and ``start_date_local``.
    """
    first_use = activities.groupBy("athlete", "plan_name").agg(
        F.min(calendar.start_local(F.col("start_date_local"))).alias("_first_start")
    )
    return ordered_scan(
        first_use,
        ["athlete"],
        [F.col("_first_start").asc_nulls_last(), F.col("plan_name").asc_nulls_first()],
        rank="_plan_rank",
    ).select("athlete", "plan_name", F.col("_plan_rank").cast("int").alias("plan_id"))


def assign_plan_ids(activities: DataFrame) -> DataFrame:
    """Add ``plan_id`` numbering each athlete's distinct ``plan_name`` by first use."""
    return _join_on(activities, plan_numbers(activities), ["athlete", "plan_name"])


def assign_plan_ids_shared(activities: DataFrame, batch: str = "fetched_at") -> DataFrame:
    """Add ``plan_id`` by the batch-by-batch lookup rule (see the module notes).

    Needs ``athlete``, ``plan_name`` (stored) and the activity's ``batch`` column.
    """
    real_name = titles.is_labelled(F.col("plan_name"))
    first_batch = (
        activities.where(real_name)
        .groupBy("athlete", "plan_name")
        .agg(F.min(batch).alias("_first_batch"))
    )
    # The tagged rows feed both the ranking of id batches and the final join;
    # a reliable checkpoint derives them (and the activities under them) once.
    checkpoint_dir(activities.sparkSession)
    tagged = (
        _join_on(activities, first_batch, ["athlete", "plan_name"])
        .withColumn("_id_batch", F.when(real_name, F.col("_first_batch")).otherwise(F.col(batch)))
        .checkpoint(eager=True)
    )
    id_batches = ordered_scan(
        tagged.select("athlete", "_id_batch").distinct(), ["athlete"], [F.col("_id_batch").asc_nulls_first()], rank="_batch_rank"
    ).select("athlete", "_id_batch", F.col("_batch_rank").cast("int").alias("plan_id"))
    return _join_on(tagged, id_batches, ["athlete", "_id_batch"]).drop("_first_batch", "_id_batch")


def map_plan_aliases(activities: DataFrame, aliases: DataFrame, max_aliases: int = 100_000) -> DataFrame:
    """Add ``alias_id``: the curated id of the exact plan name (read view), or null.

    The alias table is hand-made and small; it is broadcast only after its
    size is checked against ``max_aliases``, otherwise joined normally.
    """
    lookup = aliases.select(F.col("plan_name").alias("_alias_name"), F.col("plan_id").alias("alias_id"))
    if aliases.limit(max_aliases + 1).count() <= max_aliases:
        lookup = F.broadcast(lookup)
    name = titles.read_view(F.col("plan_name"))
    return activities.join(lookup, name == F.col("_alias_name"), "left").drop("_alias_name")


def continue_plan_ids(activities: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``plan_id`` to new activities, keeping the ids of plans already stored.

    ``known`` holds stored ``(athlete, plan_name, plan_id)``. A stored name keeps
    its id; the athlete's new names are numbered after the athlete's largest
    stored id, by first use then name, as :func:`assign_plan_ids` numbers them.
    """
    known_ids = known.groupBy("athlete", "plan_name").agg(F.max("plan_id").alias("_known_id"))
    tagged = _join_on(activities, known_ids, ["athlete", "plan_name"])
    fresh = tagged.where(F.col("_known_id").isNull()).drop("_known_id")
    numbered = plan_numbers(fresh).withColumnRenamed("plan_id", "_new_rank")
    offsets = known.groupBy("athlete").agg(F.max("plan_id").alias("_offset"))
    tagged = _join_on(_join_on(tagged, numbered, ["athlete", "plan_name"]), offsets, ["athlete"])
    plan_id = F.coalesce(F.col("_known_id"), F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_new_rank"))
    return tagged.withColumn("plan_id", plan_id.cast("int")).drop("_known_id", "_new_rank", "_offset")
