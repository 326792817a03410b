"""Skew-safe ordered scans: row numbers, running sums and totals within groups.

A plain window ``partitionBy(group).orderBy(...)`` sends each group to one
task. Groups here can be very large: one shared club account holds a tenth of
all activities, and all unplanned runs of an athlete share one plan week. So
ranks and running sums are computed as a distributed prefix scan:

1. Range-partition the rows on ``(group, order)``. A hot group is cut into
   contiguous *chunks* that land in different partitions; no partition holds
   more than its share of rows. The chunk number (the range partition) is
   frozen with a reliable checkpoint, so both passes below see the same cut.
2. Rank and accumulate within ``(chunk, group)`` with an ordinary window.
3. Sum the counts and values of each ``(chunk, group)`` and, for the groups
   that span more than one chunk, accumulate them over the chunks. Only the
   last group of one chunk can continue into the next, so this table has at
   most two rows per chunk: its size is bounded by the partition count, not by
   the data, and it is broadcast.
4. Add each chunk's offset to its local results.

The chunked scan costs a checkpoint and a second shuffle. It is only taken
when it is needed: one map-side-combined count finds the largest group first,
and when every group fits comfortably in one task (``MAX_TASK_ROWS``, which
the session setting ``stridelake.orderedScan.maxTaskRows`` overrides) a plain
window with a single shuffle is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import checkpoint_dir, default_parallelism

_CHUNK = "_chunk"

# Largest group a single task may rank and accumulate with a plain window.
MAX_TASK_ROWS = 2_000_000
MAX_TASK_ROWS_SETTING = "stridelake.orderedScan.maxTaskRows"


def largest_group(df: DataFrame, group: list[str]) -> int:
    """Row count of the largest group (0 for an empty input)."""
    biggest = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_rows")).agg(F.max("_rows")).first()[0]
    return int(biggest or 0)


def _plain_scan(df, group, order, rank, value, running, total):
    ordered = Window.partitionBy(*group).orderBy(*order)
    cols = {}
    if rank is not None:
        cols[rank] = F.row_number().over(ordered).cast("bigint")
    if value is not None and running is not None:
        cols[running] = F.sum(value).over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    if value is not None and total is not None:
        cols[total] = F.sum(value).over(Window.partitionBy(*group))
    return df.withColumns(cols)


def ordered_scan(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    *,
    rank: str | None = None,
    value: str | None = None,
    running: str | None = None,
    total: str | None = None,
    partitions: int | None = None,
    max_task_rows: int | None = None,
) -> DataFrame:
    """Add a 1-based ``rank``, a ``running`` sum and a group ``total`` of ``value``.

    ``order`` must be a total order within each group (add a unique
    tie-break). Sums skip nulls: the running sum is null until the first
    non-null value, and a total over only nulls is null.
    """
    spark = df.sparkSession
    if max_task_rows is None:
        max_task_rows = int(spark.conf.get(MAX_TASK_ROWS_SETTING, str(MAX_TASK_ROWS)))
    if largest_group(df, group) <= max_task_rows:
        return _plain_scan(df, group, order, rank, value, running, total)
    return _chunked_scan(df, group, order, rank, value, running, total, partitions)


def _chunked_scan(df, group, order, rank, value, running, total, partitions):
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or default_parallelism(spark)
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    ranged = df.repartitionByRange(n, *keys).withColumn(_CHUNK, F.spark_partition_id()).checkpoint(eager=True)

    local_window = Window.partitionBy(_CHUNK, *group).orderBy(*order)
    local = ranged.withColumn("_rank", F.row_number().over(local_window))
    stats_cols = [F.count(F.lit(1)).alias("_n")]
    if value is not None:
        upto = local_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        local = local.withColumn("_run", F.sum(value).over(upto)).withColumn(
            "_chunk_total", F.sum(value).over(Window.partitionBy(_CHUNK, *group))
        )
        stats_cols.append(F.sum(value).alias("_s"))

    stats = ranged.groupBy(_CHUNK, *group).agg(*stats_cols)
    whole_group = Window.partitionBy(*group)
    before = Window.partitionBy(*group).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    spanning = stats.withColumn("_chunks", F.count(F.lit(1)).over(whole_group)).where(F.col("_chunks") > 1)
    span_cols = [F.col(_CHUNK).alias(f"_o{_CHUNK}"), *[F.col(g).alias(f"_o_{g}") for g in group],
                 F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_prev_n"), F.lit(True).alias("_spans")]
    if value is not None:
        span_cols += [F.sum("_s").over(before).alias("_prev_s"), F.sum("_s").over(whole_group).alias("_group_total")]
    spanning = spanning.select(*span_cols)

    cond = [F.col(_CHUNK).eqNullSafe(F.col(f"_o{_CHUNK}"))] + [F.col(g).eqNullSafe(F.col(f"_o_{g}")) for g in group]
    joined = local.join(F.broadcast(spanning), cond, "left")

    out = joined
    if rank is not None:
        out = out.withColumn(rank, F.col("_rank") + F.coalesce(F.col("_prev_n"), F.lit(0)))
    if value is not None:
        if running is not None:
            out = out.withColumn(
                running,
                F.when(F.col("_run").isNull() & F.col("_prev_s").isNull(), F.lit(None)).otherwise(
                    F.coalesce(F.col("_run"), F.lit(0.0)) + F.coalesce(F.col("_prev_s"), F.lit(0.0))
                ),
            )
        if total is not None:
            out = out.withColumn(total, F.when(F.col("_spans"), F.col("_group_total")).otherwise(F.col("_chunk_total")))
    helpers = [_CHUNK, "_rank", "_run", "_chunk_total", f"_o{_CHUNK}", "_prev_n", "_spans", "_prev_s", "_group_total"]
    helpers += [f"_o_{g}" for g in group]
    return out.drop(*[h for h in helpers if h in out.columns])
