"""Exchanging tables as header CSV.

The writer doubles quotes inside values (RFC 4180), keeps leading and
trailing spaces and writes no index column; the reader takes the declared
schema and reads values that span lines. Values round-trip exactly, except
that an empty string reads back as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as header CSV to a new ``path``; an existing path is an error, never overwritten."""
    df.write.mode("errorifexists").options(**_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read header CSV with the declared ``schema``; a malformed record fails the read."""
    df = spark.read.options(**_OPTIONS, multiLine="true", mode="FAILFAST").schema(schema).csv(path)
    strings = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in strings})
