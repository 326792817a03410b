"""Lines that recur across documents but for their variable fields.

Lines are parsed by a tree of fixed depth, as log messages are: first by their
number of words, then by their leading words, with words that hold a digit as
wildcards. A template keeps all other words, or all but those of one section of
a long line, or only those at places where the lines of the leaf agree: names
and other fields made of words vary from line to line. A template found in
several documents is boilerplate: the first document keeps its line, and the
line goes from all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import materialise, sendable

#: Leading words that a section never covers.
LEADING = 3
#: Shorter lines, such as headings, recur by chance, so more documents must have them.
SURE_WORDS = 4
#: Documents that must share a short line, or a template with places that vary.
CHANCE_DOCUMENTS = 3
#: Sections of which one may vary, in lines with at least ``MIN_SECTIONED`` words.
SECTIONS = 3
MIN_SECTIONED = 9

#: Leading words that choose a leaf; each line is in one leaf for every depth that it exceeds.
DEPTHS = (2, 3, 5)
#: Prose seldom begins with this many equal words; leaves of this depth need no other evidence.
TELLING_DEPTH = 5
#: Prose that begins with fewer equal words goes on at any length. A leaf must hold this share of all lines with its leading words.
SAME_LENGTH = 0.25
#: A place keeps its words if one word has more than this share of the leaf's different lines, or all of them.
AGREED = 0.5
#: Leaves that may be sent to every task; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000

#: Words with a digit stand for anything.
FIELD = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
WILDCARD = "*"


def _parsed(documents: DataFrame) -> DataFrame:
    """A row for every line that is not blank: its words, and hashes of its templates and leading words.

    Lines of nothing but fields keep them, or all rows of numbers would be alike.
    """
    lines = documents.where(F.col("doc_id").isNotNull()).select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    lines = lines.where(F.col("text").rlike(r"\S")).withColumn("masked", F.regexp_replace("text", FIELD, WILDCARD))
    shown = F.when(F.col("masked").rlike(r"[^*\s]"), F.col("masked")).otherwise(F.col("text"))
    lines = lines.select("doc_id", "line", F.trim(shown).alias("text")).withColumn("words", F.split("text", r"\s+"))
    n = F.size("words")

    def without(section: int) -> Column:
        """The words after the leading ones, less a section."""
        rest = n - LEADING
        start, end = F.floor(rest * section / SECTIONS).cast("int"), F.floor(rest * (section + 1) / SECTIONS).cast("int")
        kept = F.slice("words", LEADING + 1, start), F.slice("words", LEADING + 1 + end, rest - end)
        return F.xxhash64(n, F.slice("words", 1, LEADING), F.lit(section), *kept)

    sectioned = F.when(n >= MIN_SECTIONED, F.array(*[without(k) for k in range(SECTIONS)])).otherwise(F.array().cast("array<long>"))
    heads = F.array_compact(F.array(*[F.when(n > depth, F.struct(F.lit(depth).alias("depth"), F.xxhash64(F.lit(depth), F.slice("words", 1, depth)).alias("head"))) for depth in DEPTHS]))
    return lines.select("doc_id", "line", "text", n.alias("n"), F.xxhash64("words").alias("exact"), sectioned.alias("sectioned"), heads.alias("heads"))


def _varied(lines: DataFrame) -> DataFrame:
    """``doc_id``, ``line`` and ``template`` of lines that agree with others of their leaf in most places."""
    placed = lines.select("n", "exact", F.inline("heads"))
    leaves = placed.groupBy("head", "n", "exact", "depth").count().groupBy("head", "n").agg(F.count("*").alias("kinds"), F.sum("count").alias("uses"), F.first("depth").alias("depth"))
    begun = F.sum("uses").over(Window.partitionBy("head"))
    boilerplate = (F.col("depth") >= TELLING_DEPTH) | (F.col("uses") >= SAME_LENGTH * F.col("begun"))
    leaves = leaves.withColumn("begun", begun).where((F.col("kinds") > 1) & (F.col("uses") >= CHANCE_DOCUMENTS) & boilerplate)
    leaves = sendable(materialise(leaves.select("head", "n", "kinds"), "line-leaves"), BROADCAST_ROWS)
    inside = lines.select("doc_id", "line", "text", "n", "exact", F.explode("heads.head").alias("head")).join(leaves, ["head", "n"])
    inside = materialise(inside, "leaf-lines")

    kinds = inside.groupBy("head", "n", "exact").agg(F.first("text").alias("text"), F.first("kinds").alias("kinds"))
    places = kinds.select("head", "n", "kinds", F.posexplode(F.split("text", r"\s+")).alias("place", "word"))
    tops = places.groupBy("head", "n", "kinds", "place", "word").count().groupBy("head", "n", "kinds", "place").agg(F.max("count").alias("top"))
    agreed = tops.groupBy("head", "n").agg(F.sort_array(F.collect_list(F.struct("place", (F.col("top") / F.col("kinds")).alias("share")))).alias("places"))
    agreed = sendable(materialise(agreed.select("head", "n", F.col("places.share").alias("shares")), "leaf-places"), BROADCAST_ROWS)

    def masked(fixed: Column) -> Column:
        return F.zip_with("words", fixed, lambda word, keep: F.when(keep, word).otherwise(WILDCARD))

    most, every = F.transform("shares", lambda s: s > AGREED), F.transform("shares", lambda s: s == 1)
    rows = inside.join(agreed, ["head", "n"]).withColumn("words", F.split("text", r"\s+"))
    rows = rows.select("doc_id", "line", "head", "n", F.explode(F.array(masked(most), masked(every))).alias("kept"))
    literal = F.size(F.filter("kept", lambda word: word != WILDCARD))
    return rows.where((literal >= 2) & (2 * literal >= F.col("n"))).select("doc_id", "line", F.xxhash64("head", "kept").alias("template"))


def drop_recurring_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with recurring lines taken out of ``text``, ``n_recurring`` and ``n_dropped``.

    ``n_recurring`` counts a document's lines whose template other documents
    share, ``n_dropped`` those that went because a smaller ``doc_id`` has it. Lines
    of fewer than ``SURE_WORDS`` words, and lines alike only in most places, count
    once ``CHANCE_DOCUMENTS`` documents share them; blank lines never do. All
    rows are kept, also those left without lines; a null text stays null, and a
    null ``doc_id`` neither drops lines nor makes others drop them. Rows that
    repeat a ``doc_id`` should repeat its text too, and do not count as another
    document. Columns named like the results are replaced.
    """
    kept = [c for c in documents.columns if c not in ("text", "n_recurring", "n_dropped")]
    parsed = materialise(_parsed(documents), "lines")
    whole = parsed.where(F.col("n") >= SURE_WORDS).select("doc_id", "line", F.col("exact").alias("template"), F.lit(False).alias("alike"))
    sectioned = parsed.select("doc_id", "line", F.explode("sectioned").alias("template"), F.lit(True).alias("alike"))
    lines = whole.unionByName(sectioned)
    shared = lines.groupBy("template").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last")).where("keeper < last").drop("last")
    found = materialise(lines.join(materialise(shared, "shared-templates"), "template"), "shared-lines")

    short = parsed.where(F.col("n") < SURE_WORDS).select("doc_id", "line", F.col("exact").alias("template"))
    unsure = found.where("alike").select("doc_id", "line", "template").unionByName(short).unionByName(_varied(parsed))
    unsure = materialise(unsure, "unsure-templates")
    common = unsure.select("template", "doc_id").distinct().groupBy("template").agg(F.min("doc_id").alias("keeper"), F.count("*").alias("documents"))
    common = common.where(F.col("documents") >= CHANCE_DOCUMENTS).select("template", "keeper")
    recurring = found.where(~F.col("alike")).select("doc_id", "line", "keeper").unionByName(unsure.join(common, "template").select("doc_id", "line", "keeper"))
    marked = (
        recurring.groupBy("doc_id", "line")
        .agg(F.max(F.col("doc_id") > F.col("keeper")).alias("dropped"))
        .groupBy(F.col("doc_id").alias("_doc"))
        .agg(F.count("*").alias("_recurring"), F.collect_set(F.when(F.col("dropped"), F.col("line"))).alias("_dropped"))
    )
    # Split below the join: within the lambda, the text would be split again for every line.
    split = documents.select(*kept, F.split("text", "\n").alias("_lines")).join(marked, F.col("doc_id") == F.col("_doc"), "left")
    places = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_dropped")
    rest = F.transform(places, lambda place: F.get("_lines", place))
    none = F.lit(0).cast("long")
    return split.select(
        *kept,
        F.array_join(F.when(F.size("_dropped") > 0, rest).otherwise(F.col("_lines")), "\n").alias("text"),
        F.coalesce("_recurring", none).alias("n_recurring"),
        F.coalesce(F.size("_dropped").cast("long"), none).alias("n_dropped"),
    )
