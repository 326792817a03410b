"""Token counts with a cache keyed by content and tokenizer.

Encoding is the expensive part, and corpora repeat themselves: within one
table, and from one release to the next. The cache table stores a count for
each pair of content digest and tokenizer digest, so each distinct text is
encoded once for each tokenizer version.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokenizer import SharedTokenizer

CACHE = "content binary, tokenizer string, n_tokens long"


def count_tokens(documents: DataFrame, cache_path: str, tokenizer_file: str) -> DataFrame:
    """``documents`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text.

    Counts come from the cache table at ``cache_path``, which is made if it is
    absent; texts it lacks are encoded once each and appended. Content is
    normalised only so far as no count can change: a null text is an empty one.
    No special tokens are added, and nothing is truncated. Every row is kept,
    repeated rows included; columns named like the results are replaced. One
    job at a time may write to a cache.
    """
    spark = documents.sparkSession
    tokenizer = SharedTokenizer(spark, tokenizer_file)
    version = tokenizer.digest
    text = F.coalesce(F.col("text"), F.lit(""))
    content = F.unhex(F.sha2(text, 256))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [len(ids) for ids in tokenizer.encode(t.as_py() for t in batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("content"), pa.array([version] * len(counts), pa.string()), pa.array(counts, pa.int64())],
                ["content", "tokenizer", "n_tokens"],
            )

    spark.createDataFrame([], CACHE).write.mode("ignore").parquet(cache_path)

    def cached() -> DataFrame:
        return spark.read.schema(CACHE).parquet(cache_path).where(F.col("tokenizer") == version)

    # Copies merge before the shuffle, so a text that fills a third of the table moves once per task.
    distinct = documents.select(content.alias("content"), text.alias("text")).groupBy("content").agg(F.first("text").alias("text"))
    misses = distinct.join(cached().select("content"), "content", "left_anti")
    misses.mapInArrow(count, CACHE).write.mode("append").parquet(cache_path)

    kept = [c for c in documents.columns if c not in ("n_bytes", "n_tokens")]
    counts = cached().select(F.col("content").alias("_content"), F.col("n_tokens").alias("_n_tokens"))
    return (
        documents.select(*kept, F.octet_length(text).cast("long").alias("n_bytes"), content.alias("_content"))
        .join(counts, "_content", "left")
        .select(*kept, "n_bytes", F.col("_n_tokens").alias("n_tokens"))
    )
