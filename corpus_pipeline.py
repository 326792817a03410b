"""From raw documents to token files: the stages a training corpus passes through.

Each stage takes ``(spark, docs, root)``, works on all that the one before it
kept and returns a DataFrame; :func:`run` writes each result as Parquet in the
session's shared checkpoint folder and hands it on. All stages but the last keep
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.config import scratch_path
from stridelake.llm.benchmark_templates import benchmark_leaks
from stridelake.llm.language_crf import UNDETERMINED, fit_languages, label_languages
from stridelake.llm.near_duplicates import near_duplicate_groups
from stridelake.llm.queries import END_ID, MIXTURE, labelled_domains, tokenizer_file
from stridelake.llm.soft_mixture import copies, domain_posteriors, fit_rates
from stridelake.llm.storage import materialise, read_documents
from stridelake.llm.token_files import read_token_ids, write_token_ids


def keep_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a known language; texts without any go, and ``lang`` says what was found."""
    labelled = label_languages(docs, fit_languages(docs)).where(F.col("lang_pred") != UNDETERMINED)
    return labelled.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    groups = near_duplicate_groups(docs)
    others = groups.where(F.col("component_id") != F.col("doc_id")).select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark text."""
    leaks = benchmark_leaks(docs, read_documents(spark, root, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the wanted mixture needs them."""
    rows, domains = domain_posteriors(docs, labelled_domains(read_documents(spark, root, "labels")))
    rates = fit_rates(materialise(rows, "mixture"), domains, {d: w for d, w in MIXTURE.items() if d in domains})
    uses = F.array_repeat(F.lit(True), copies(F.col("rate"), "doc_id"))
    return rates.select(*docs.columns, F.explode(uses).alias("_use")).drop("_use")


def to_token_files(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The corpus as token files, listed by document as read back."""
    path = scratch_path(spark, "corpus-token-ids")
    write_token_ids(docs, path, tokenizer_file("word_bpe_49k.json"), END_ID)
    return read_token_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("language", keep_languages),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixture", mix_domains),
    ("token files", to_token_files),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` of the corpus folder ``root``."""
    docs = read_documents(spark, root)
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
