"""Shared scratch tables: intermediate results every executor can read.

Intermediate tables are written as Parquet below ``spark.checkpoint.dir``, so
a lost executor costs a re-run of its tasks and never a finished table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.config import scratch_path


def materialise(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once to shared storage and read back: its lineage ends here."""
    spark = frame.sparkSession
    path = scratch_path(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def read_documents(spark, root: str, name: str = "documents") -> DataFrame:
    """Table ``name`` of the corpus folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def sendable(frame: DataFrame, rows: int) -> DataFrame:
    """``frame``, a stored table, marked for broadcast if it has at most ``rows`` rows."""
    return F.broadcast(frame) if frame.count() <= rows else frame
