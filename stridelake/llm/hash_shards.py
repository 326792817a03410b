"""Shards of bounded size by extendible hashing.

A shard holds the documents whose key hashes begin with its bits. One shard
takes everything at first; a shard that is too large splits on the next bit, and
only that one. So shards stay near their limit whatever the sizes are, and new
documents move no others but those of a shard that overflows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import materialise

#: Bits looked at beyond those an even spread would need, and in each further pass.
SPARE_BITS = 3
HASH_BITS = 192


def _bits(*hashes: Column) -> Column:
    return F.concat(*[F.lpad(F.bin(h), 64, "0") for h in hashes])


def shard_documents(documents: DataFrame, max_bytes: int) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``shard`` and ``shard_bytes`` for every row of ``documents``.

    ``shard`` is the shard's bits: the leading bits of the hash of ``doc_id``.
    No shard holds more than ``max_bytes`` of text, unless a single row is
    larger. Rows that share a ``doc_id`` (or lack one) are told apart by further
    bits from their text and from their place, so that no key is too large to
    split. A null text counts as empty. Other columns are ignored.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.xxhash64("doc_id").alias("h1"),
        F.xxhash64(text).alias("h2"),
        F.xxhash64(F.monotonically_increasing_id()).alias("h3"),
    )
    rows = materialise(rows, "shard-rows")  # places stay as they are from here on
    left = rows.withColumn("bits", _bits(F.col("h1"), F.col("h2"), F.col("h3"))).drop("h1", "h2", "h3")
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    known, depth = 0, max(1, (total // max_bytes).bit_length() + SPARE_BITS)
    done: list[DataFrame] = []
    while True:
        directory = materialise(_directory(left, known, depth, max_bytes), "shard-directory")
        placed = left.join(directory, F.substring("bits", 1, depth) == F.col("cell"), "left")
        done.append(placed.where(F.col("shard").isNotNull()).select("doc_id", "n_bytes", "shard", "shard_bytes"))
        if directory.where(F.col("shard").isNull()).isEmpty():
            return reduce(DataFrame.unionByName, done)
        left = placed.where(F.col("shard").isNull()).select("doc_id", "n_bytes", "bits")
        known, depth = depth + 1, min(HASH_BITS, depth + SPARE_BITS + 5)


def _directory(rows: DataFrame, shallow: int, deep: int, max_bytes: int) -> DataFrame:
    """For each ``cell`` of ``deep`` bits the shortest prefix, from ``shallow`` bits on, that fits; null if none does."""
    cells = rows.groupBy(F.substring("bits", 1, deep).alias("cell")).agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("rows"))
    levels = cells.select("*", F.explode(F.sequence(F.lit(shallow), F.lit(deep))).alias("depth")).withColumn(
        "prefix", F.substring("cell", F.lit(1), F.col("depth"))
    )
    fitting = (
        levels.groupBy("prefix")
        .agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("rows"))
        .where((F.col("shard_bytes") <= max_bytes) | (F.col("rows") == 1))
        .select("prefix", "shard_bytes")
    )
    return (
        levels.select("cell", "prefix")
        .join(fitting, "prefix", "left")
        .withColumn("fit", F.when(F.col("shard_bytes").isNotNull(), F.struct(F.length("prefix"), "prefix", "shard_bytes")))
        .groupBy("cell")
        .agg(F.min("fit").alias("fit"))
        .select("cell", F.col("fit.prefix").alias("shard"), F.col("fit.shard_bytes").alias("shard_bytes"))
    )
