"""The ledger of activity ids already synced.

The ledger is the only sync state: an id in it is never synced again. A
ledger location that does not exist is an empty ledger, so the first sync
starts from nothing. Any other read failure (an unreadable file, a wrong
schema) fails the job instead: treating it as empty would resync everything.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from .. import schemas


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet table with ``schema``; a missing path reads as an empty table."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def load_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Ids already synced. Ledger ids are unique, as every ledger write keeps them so."""
    return read_or_empty(spark, path, schemas.LEDGER).select("id")
