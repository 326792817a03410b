"""Corpus queries of ``(spark, root)`` over a folder of corpus tables.

The folder holds ``documents`` (``doc_id``, ``text``, ``lang``, ``source``,
``n_chars``), ``benchmark`` (``item_id``, ``text``), ``labels`` (``doc_id``,
``quality``, ``toxic``) and ``embeddings`` (``vec_id``, ``embedding``, ``label``). Tokenizer files are looked up in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.config import scratch_path

from .benchmark_templates import benchmark_leaks
from .hash_shards import shard_documents
from .language_crf import fit_languages, label_languages
from .line_templates import drop_recurring_lines
from .near_duplicates import near_duplicate_groups
from .neighbours import with_next
from .personal_data import STRICT_KINDS, find_personal_data, span_list
from .ranked_search import search_documents
from .soft_mixture import copies, domain_posteriors, fit_rates
from .storage import materialise, read_documents
from .token_counts import count_tokens
from .token_files import read_token_ids, write_token_ids
from .vector_links import linked_vectors
from .version_sketch import fingerprint, likeness, part_digests

#: Id that ends each document in the token files.
END_ID = 1
#: Texts with more tokens than this do not fit the model's context.
CONTEXT_TOKENS = 512
#: Text in a shard at most.
SHARD_BYTES = 64 << 20
#: Wanted shares of all tokens; domains that are not named are left out.
MIXTURE = {"good": 0.85, "plain": 0.15}


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token ids and list each document's place, length and checksum as read back."""
    path = scratch_path(spark, "token-ids")
    write_token_ids(read_documents(spark, root), path, tokenizer_file("word_bpe_49k.json"), END_ID)
    return read_token_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the model's context."""
    documents = read_documents(spark, root).select("doc_id", "text")
    counted = count_tokens(documents, scratch_path(spark, "token-counts"), tokenizer_file("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def version_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and an edited version of it, and compare them.

    The edited version ends in the first characters of the next document in
    place of the document's own last quarter.
    """
    documents = read_documents(spark, root).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n_chars = F.char_length("text")
    changed = F.floor(n_chars / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - changed), F.substring("next_text", F.lit(1), changed))
    return (
        with_next(documents, "doc_id", "text")
        .withColumn("edited", edited)
        .select(
            "doc_id",
            n_chars.cast("long").alias("n_chars"),
            F.sha2("edited", 256).alias("edited_sha256"),
            part_digests(F.col("text")).alias("parts"),
            part_digests(F.col("edited")).alias("edited_parts"),
            part_digests(F.col("next_text")).alias("next_parts"),
        )
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            fingerprint("parts").alias("fingerprint"),
            fingerprint("edited_parts").alias("edited_fingerprint"),
            likeness("parts", "edited_parts").alias("near_edited"),
            likeness("parts", "next_parts").alias("near_next"),
        )
    )


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    documents = read_documents(spark, root)
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    model = fit_languages(documents.where(~held_out))
    return label_languages(documents.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts and checksum of the strict spans, and all spans."""

    def strict(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["strict"] & (s["kind"] == kind))).cast("long")

    found = find_personal_data(read_documents(spark, root).select("doc_id", "text"))
    return found.select(
        "doc_id",
        *[strict(kind).alias(f"n_{kind}") for kind in STRICT_KINDS],
        F.sha2(span_list(F.col("found"), lambda s: s["strict"]), 256).alias("base_sha256"),
        span_list(F.col("found"), lambda s: F.lit(True)).alias("spans"),
    )


def byte_bounded_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document, with at most 64 MiB of text in a shard."""
    return shard_documents(read_documents(spark, root), SHARD_BYTES)


def labelled_domains(labels: DataFrame) -> DataFrame:
    """Domains of the hand-labelled documents: toxic ones, good prose and the plain rest."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").otherwise("plain")
    return labels.select("doc_id", domain.alias("domain"))


def domain_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Each document's domain probabilities, and how often to use it for the wanted mixture."""
    documents = read_documents(spark, root).select("doc_id", "text")
    rows, domains = domain_posteriors(documents, labelled_domains(read_documents(spark, root, "labels")))
    rows = materialise(rows.drop("text"), "mixture")
    mixed = fit_rates(rows, domains, {d: w for d, w in MIXTURE.items() if d in domains})
    posteriors = [F.col("posteriors")[k].alias(f"p_{d}") for k, d in enumerate(domains)]
    return mixed.select("doc_id", F.col("tokens").cast("long").alias("tokens"), *posteriors, "rate", copies(F.col("rate"), "doc_id").alias("copies"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicate_groups(read_documents(spark, root))


def recurring_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that earlier documents have too."""
    return drop_recurring_lines(read_documents(spark, root).select("doc_id", "text"))


def leaked_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The documents that hold benchmark texts, and which."""
    return benchmark_leaks(read_documents(spark, root), read_documents(spark, root, "benchmark"))


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The near copies of every embedding: how many, and the group they form."""
    return linked_vectors(read_documents(spark, root, "embeddings"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that share the most telling terms with each benchmark item."""
    return search_documents(read_documents(spark, root), read_documents(spark, root, "benchmark"))
