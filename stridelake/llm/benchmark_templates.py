"""Benchmark questions in a corpus, verbatim or with other names and numbers.

Texts are reduced to templates: numbers, capitalised words and units after a
number give way to placeholders. Windows of a template meet those of the
benchmark by their hash. A hit counts if the values behind the placeholders can
be mapped from the benchmark's to the document's one to one place after
another: a question that was given new numbers keeps each of them throughout,
an accidental likeness does not. Texts without a window that has enough words
between its values are looked for word by word instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import materialise, sendable

WINDOW = 8
#: Words of a window that must be more than placeholders.
LITERAL = 4
#: New values may have more or fewer words; places of the text after them move by up to so many.
SLACK = 8
#: A verbatim run of so many words, or of half the item, is a leak whatever its share.
RUN = 13
#: Items of fewer words say too little to be found within a text; they leak only as a whole text.
EVIDENCE = 4
#: Benchmark windows, and leaking documents, that may be sent to every task; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000

NUMBER, UNIT, NAME = "#", "@", "^"
#: Joins the parts of a number, and names that follow one another, to one word.
TIE = "\u2040"
UNITS = "mm cm m km in ft yd mi mg g kg t oz lb ml cl l s ms min h hr hours minutes seconds days weeks years percent dollars euros cents miles meters metres kilometers grams liters litres degrees"


def _plain(text: Column, names: bool = True) -> Column:
    """The words without marks, one space apart; numbers, and runs of ``names``, are one word each."""
    tied = F.regexp_replace(F.coalesce(text, F.lit("")), r"(?<=\p{N})[.,](?=\p{N})", TIE)
    if names:
        tied = F.regexp_replace(tied, r" (?=\p{Lu})(?<=(?<!\p{L})\p{Lu}\p{L}{0,30} )", TIE)
    return F.trim(F.regexp_replace(tied, rf"[^\p{{L}}\p{{N}}{TIE}]+", " "))


def _template(plain: Column) -> Column:
    """The same words with placeholders, in lower case."""
    numbers = F.regexp_replace(plain, rf"\p{{N}}+(?:{TIE}\p{{N}}+)*", NUMBER)
    units = F.regexp_replace(numbers, f"(?<={NUMBER} )(?:{'|'.join(UNITS.split())})(?= |$)", UNIT)
    return F.lower(F.regexp_replace(units, rf"(?<!\p{{L}})\p{{Lu}}[\p{{L}}{TIE}]*", f"\\{NAME}"))


def _windows(words: Column, size: int = WINDOW) -> Column:
    """Place (from 0) and hash of every window; none if there are fewer words."""
    places = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size))
    return F.transform(places, lambda i: F.struct(i.alias("place"), F.xxhash64(F.slice(words, i + 1, size)).alias("window")))


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, min_share: float = 0.25) -> DataFrame:
    """``doc_id``, ``item_id``, ``share`` and ``verbatim`` for every document that holds a benchmark text.

    A document leaks an item if at least ``min_share`` of the item's windows of
    ``WINDOW`` words follow one another in it with consistent values, or if these
    hold ``RUN`` words or half of the item verbatim; ``share`` is the largest such share,
    and ``verbatim`` says that no value was changed. Items without a window of
    enough literal words leak if they stand in the document word for word, or
    ``RUN`` words of them do; items of fewer than ``EVIDENCE`` words only as a whole text. Null texts match nothing. Repeated documents or items
    give one row. Columns other than ``doc_id``, ``item_id`` and ``text`` are ignored.
    """
    plain = _plain(F.col("text"))
    items = benchmark.select("item_id", "text", F.split(plain, " ").alias("item_raw"), F.split(_template(plain), " ").alias("item_words"))
    items = materialise(items.dropDuplicates(["item_id", "item_raw"]), "benchmark-templates")
    literal = F.size(F.filter(F.slice("item_words", F.col("w.place") + 1, WINDOW), lambda w: ~w.isin(NUMBER, UNIT, NAME)))
    known = items.select("item_id", "item_words", F.explode(_windows(F.col("item_words"))).alias("w")).where(literal >= LITERAL)
    known = materialise(known.select("item_id", F.size("item_words").alias("length"), F.col("w.place").alias("item_place"), "w.window"), "benchmark-windows")
    counts = known.groupBy("item_id").agg(F.countDistinct("item_place").alias("windows"), F.min("length").alias("length"))

    words = F.split(_template(plain), " ")
    found = documents.select("doc_id", words.alias("words")).select("doc_id", F.explode(_windows(F.col("words"))).alias("w")).select("doc_id", "w.*")
    shifts = (
        found.join(sendable(known.drop("length"), BROADCAST_ROWS), "window")
        .groupBy("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
        .agg(F.collect_set("item_place").alias("places"))
    )
    near = Window.partitionBy("doc_id", "item_id").orderBy("shift").rangeBetween(-SLACK, SLACK)
    own = F.array(F.struct("shift", "places"))
    parts = F.explode(F.array_distinct(F.array(own, F.col("around")))).alias("parts")
    hits = shifts.withColumn("around", F.collect_list(F.struct("shift", "places")).over(near)).select("doc_id", "item_id", "around", parts)
    matched = F.size(F.array_distinct(F.flatten("parts.places")))
    # One shift alone is no verbatim copy if its neighbours explain more of the item.
    whole = (F.size("parts") == 1) & (matched == F.size(F.array_distinct(F.flatten("around.places"))))
    needed = F.least(F.lit(RUN), F.floor(F.col("length") / 2)) - WINDOW + 1
    hits = (
        hits.join(counts, "item_id")
        .select("doc_id", "item_id", "parts", whole.alias("whole"), F.greatest(F.lit(1), needed).cast("int").alias("run"), F.least(F.lit(1.0), matched / F.col("windows")).alias("share"))
        .where((F.col("share") >= min_share) | (matched >= F.col("run")))
        .distinct()
    )
    hits = materialise(hits, "benchmark-hits")
    leaks = _consistent(hits, documents, items.drop("text"), min_share).unionByName(_word_for_word(documents, items.join(counts, "item_id", "left_anti")))
    return leaks.groupBy("doc_id", "item_id").agg(F.max("share").alias("share"), F.max("verbatim").alias("verbatim"))


def _word_for_word(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Documents with the exact words of ``items``, or with ``RUN`` words in a row of the longer ones."""
    words = F.split(F.lower(_plain(F.col("text"), names=False)), " ")
    items = items.select("item_id", words.alias("words")).where(F.col("words")[0] != "").withColumn("size", F.least(F.lit(RUN), F.size("words")))
    items = materialise(items, "benchmark-words")
    tiny = sendable(items.where(F.size("words") < EVIDENCE).select("item_id", F.array_join("words", " ").alias("all")), BROADCAST_ROWS)
    items = items.where(F.size("words") >= EVIDENCE)
    whole = documents.select("doc_id", F.array_join(words, " ").alias("all")).join(tiny, "all").select("doc_id", "item_id", F.lit(1.0).alias("share"), F.lit(True).alias("verbatim"))
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect())
    if not sizes:
        return whole

    def runs(some: list[int]) -> Column:
        """Windows of every size; a size is part of its windows' hashes."""
        return F.explode(F.flatten(F.array(*[F.coalesce(_windows(F.col("words"), n), F.array().cast("array<struct<place:int,window:bigint>>")) for n in some])))

    known = items.select("item_id", "size", "words", runs(sizes).alias("w")).where(F.xxhash64(F.slice("words", F.col("w.place") + 1, F.col("size"))) == F.col("w.window"))
    known = materialise(known.select("item_id", F.col("w.place").alias("item_place"), "w.window").distinct(), "benchmark-runs")
    counts = known.groupBy("item_id").agg(F.countDistinct("item_place").alias("windows"))
    found = documents.select("doc_id", words.alias("words")).select("doc_id", runs(sizes).alias("w")).select("doc_id", "w.window")
    hits = found.join(sendable(known, BROADCAST_ROWS), "window").groupBy("doc_id", "item_id").agg(F.countDistinct("item_place").alias("hits"))
    return whole.unionByName(hits.join(counts, "item_id").select("doc_id", "item_id", (F.col("hits") / F.col("windows")).alias("share"), F.lit(True).alias("verbatim")))


def _consistent(hits: DataFrame, documents: DataFrame, items: DataFrame, min_share: float) -> DataFrame:
    """The hits whose placeholders stand for the same values wherever they return, with ``verbatim``.

    A hit below ``min_share`` needs a long verbatim run as well.
    """
    wanted = sendable(hits.withColumnRenamed("doc_id", "_hit"), BROADCAST_ROWS)
    texts = documents.join(wanted, documents["doc_id"].eqNullSafe(F.col("_hit"))).select(
        "doc_id", "item_id", "parts", "whole", "run", "share", _plain(F.col("text")).alias("plain")
    )
    both = texts.select("*", F.split("plain", " ").alias("raw"), F.split(_template(F.col("plain")), " ").alias("words")).join(items, "item_id")

    def slot(i: Column, shift: Column) -> Column:
        place = i + shift
        same = F.get("words", place) == F.get("item_words", i)
        # A name at either end may have been joined with one of the text around the item.
        joined = i.isin(F.lit(0), F.size("item_words") - 1) & (F.get("item_words", i) == NAME) & F.get("raw", place).contains(TIE)
        return F.when(
            same & ~joined & F.get("item_words", i).isin(NUMBER, UNIT, NAME),
            F.struct(F.get("item_raw", i).alias("theirs"), F.get("raw", place).alias("ours")),
        )

    def slots(places: Callable[[Column], Column]) -> Column:
        """Values at the ``places`` of the item that each shift explains."""
        found = F.transform("parts", lambda part: F.transform(places(part), lambda i: slot(i, part["shift"])))
        return F.array_distinct(F.array_compact(F.flatten(found)))

    def inside(part: Column) -> Column:
        return F.array_distinct(F.flatten(F.transform(part["places"], lambda p: F.sequence(p, p + WINDOW - 1))))

    def once(name: str) -> Column:
        return F.size(name) == F.size(F.array_distinct(F.col(f"{name}.theirs")))

    def copied(part: Column) -> Column:
        """Whether a run of windows is the same word for word."""
        exact = F.filter(part["places"], lambda p: F.slice("raw", p + part["shift"] + 1, WINDOW) == F.slice("item_raw", p + 1, WINDOW))
        return F.exists(exact, lambda p: F.size(F.array_intersect(exact, F.sequence(p, p + F.col("run") - 1))) == F.col("run"))

    everywhere = F.sequence(F.lit(0), F.size("item_words") - 1)
    all_slots = F.when(F.size("parts") == 1, slots(lambda _: everywhere)).otherwise(slots(inside))
    mapped = both.select("*", all_slots.alias("slots"), slots(inside).alias("inner"))
    unchanged = F.col("whole") & F.forall("slots", lambda s: s["theirs"] == s["ours"])
    leaks = ((F.col("share") >= min_share) & once("slots")) | (once("inner") & F.exists("parts", copied))
    return mapped.where(leaks).select("doc_id", "item_id", "share", unchanged.alias("verbatim"))
