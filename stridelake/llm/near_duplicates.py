"""Groups of documents whose sets of word shingles overlap by a Jaccard measure.

Two sets link when their intersection is at least four fifths of their union.

1. Documents with equal sets are one class, whatever their number; its smallest
   ``doc_id`` stands for it below.
2. A set's shingle hashes are sorted. Two sets that link have runs of
   neighbours in common, so each run of the lowest hashes names a tile, and only
   sets in one tile can link. Any two sets of up to ``LOWEST`` shingles that link
   are certain to meet. Among larger ones a linked pair fails to meet with a
   chance below 1e-10, which is no more than that of colliding hashes.
3. Every set carries a hashed bitmap: one parity bit for each bucket of
   hashes. The bits in which two bitmaps differ are at most as many as the
   shingles in which the sets differ, which bounds their overlap from above. Only
   pairs within the bound go on to an exact intersection of the sorted hashes.
4. First each set is compared with one smaller id of its tiles, which joins
   groups of near copies without comparing all their pairs. Tiles that still
   hold several groups are then split by size bands and into blocks, and all sets
   of different groups are compared there.

So every link between different texts counts, while copies cost no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from .storage import materialise, sendable
from .words import BASE, SPACED, Words, mixed

SHINGLE = 5
#: Linked sets differ in at most a ninth of their summed sizes: a Jaccard measure of 0.8.
PARTS = 9
LOWEST = 64
#: Sets of one tile that a task compares with one another at once.
BLOCK = 1_000
#: Ids up to this number are sent to all tasks; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000
#: Bytes of text turned into shingles at once within a task.
TOGETHER_BYTES = 1_000_000

PROFILE = "doc_id long, n_shingles long, key1 long, key2 long, runs array<long>, bits binary"


def _shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = Words(texts, SPACED)
    hashes = words.hashes()
    padded = np.concatenate([hashes, np.zeros(SHINGLE - 1, np.uint64)])
    joined = np.zeros(len(hashes), np.uint64)
    for k in range(SHINGLE):
        joined = joined * BASE + padded[k : len(hashes) + k]
    joined = mixed(joined)
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        if b - a >= SHINGLE:
            yield np.unique(joined[a : b - SHINGLE + 1])
        elif b > a:
            short = np.uint64(b - a)
            for h in hashes[a:b]:
                short = mixed(np.array([short]) * BASE + h)[0]
            yield np.array([short])
        else:
            yield np.zeros(0, np.uint64)


def _text_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[str | None]]]:
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
            ids.append(doc.as_py())
            texts.append(text.as_py())
            size += len(texts[-1] or "")
            if size >= TOGETHER_BYTES:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _runs(hashes: np.ndarray) -> np.ndarray:
    """Names of the runs of neighbours among the lowest hashes; pairs in tiny sets, else triples."""
    names = []
    for length, fits in ((2, len(hashes) <= 6), (3, len(hashes) >= 6)):
        n = min(len(hashes), LOWEST + length) - length + 1
        if fits and n > 0:
            name = np.full(n, length, np.uint64)
            for k in range(length):
                name = mixed(name * BASE + hashes[k : k + n])
            names.append(name)
    return np.concatenate(names) if names else np.zeros(0, np.uint64)


def _bitmap(hashes: np.ndarray) -> bytes:
    """Parities of the buckets, two or more buckets for each hash; 64 at least."""
    size = 1 << max(6, (2 * len(hashes) - 1).bit_length())
    counts = np.bincount((hashes & np.uint64(size - 1)).astype(np.int64), minlength=size)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts in _text_groups(batches):
        sets = list(_shingle_sets(texts))
        keys = [[mixed(s + np.uint64(salt)).sum(dtype=np.uint64).astype(np.int64) for s in sets] for salt in (1, 2)]
        columns = [
            pa.array(ids, pa.int64()),
            pa.array([len(s) for s in sets], pa.int64()),
            *[pa.array(k, pa.int64()) for k in keys],
            pa.array([_runs(s).view(np.int64) for s in sets], pa.list_(pa.int64())),
            pa.array([_bitmap(s) for s in sets], pa.binary()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "key1", "key2", "runs", "bits"])


def _sorted_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts in _text_groups(batches):
        sets = [s.view(np.int64) for s in _shingle_sets(texts)]
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sets, pa.list_(pa.int64()))], ["id", "hashes"])


def _differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Buckets of other parity, for bitmaps as rows of bytes; the longer one is folded to the other's size."""
    while a.shape[-1] > b.shape[-1]:
        half = a.shape[-1] // 2
        # Bucket i of the smaller map joins buckets i and i + half of the larger one.
        a = a[..., :half] ^ a[..., half:]
    if b.shape[-1] > a.shape[-1]:
        return _differing(b, a)
    return np.bitwise_count(a ^ b).sum(axis=-1, dtype=np.int64)


@F.arrow_udf(BooleanType())
def _may_link(n: pa.Array, bits: pa.Array, other_n: pa.Array, other_bits: pa.Array) -> pa.Array:
    """Whether the bitmaps leave room for a link."""
    result = []
    for size, a, other, b in zip(n.to_pylist(), bits.to_pylist(), other_n.to_pylist(), other_bits.to_pylist(), strict=True):
        apart = _differing(np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8))
        result.append(bool(PARTS * max(apart, abs(size - other)) <= size + other))
    return pa.array(result, pa.bool_())


@F.arrow_udf(BooleanType())
def _linked(one: pa.Array, other: pa.Array) -> pa.Array:
    """Exact test on sorted distinct hashes."""
    result = []
    for row in range(len(one)):
        a, b = np.asarray(one[row].values), np.asarray(other[row].values)
        apart = len(a) + len(b) - 2 * len(np.intersect1d(a, b, assume_unique=True))
        result.append(PARTS * apart <= len(a) + len(b))
    return pa.array(result, pa.bool_())


def _tile_pairs(table: pa.Table) -> pa.Table:
    """Pairs of different groups within the bound, in one block pair of a tile."""
    ids, comps, sizes, homes = (table.column(c).to_numpy() for c in ("id", "comp", "n", "home"))
    found: list[tuple[int, int]] = []
    raw = table.column("bits").to_pylist()
    widths = np.array([len(b) for b in raw])
    maps = {w: np.frombuffer(b"".join(b for b in raw if len(b) == w), np.uint8).reshape(-1, w) for w in np.unique(widths)}
    rank = np.zeros(len(ids), np.int64)
    for w in maps:
        rank[widths == w] = np.arange((widths == w).sum())
    for i in np.flatnonzero(homes):
        # A visitor from the band below meets only sets at home here; those at home meet once.
        near = (comps != comps[i]) & (~homes | (ids > ids[i])) & (PARTS * np.abs(sizes - sizes[i]) <= sizes + sizes[i])
        for w, rows in maps.items():
            others = np.flatnonzero(near & (widths == w))
            if len(others):
                apart = _differing(rows[rank[others]], maps[widths[i]][rank[i]])
                close = others[PARTS * apart <= sizes[others] + sizes[i]]
                found += [(int(ids[i]), int(ids[j])) for j in close]
    a, b = zip(*found, strict=True) if found else ((), ())
    return pa.table({"id": pa.array(a, pa.int64()), "other": pa.array(b, pa.int64())})


def _verified(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs (``id``, ``other``) that link, by exact intersection."""
    wanted = materialise(pairs.select("id").union(pairs.select("other")).distinct(), "compared-ids")
    wanted = sendable(wanted, BROADCAST_IDS)
    texts = documents.join(wanted, documents["doc_id"] == wanted["id"], "left_semi")
    sets = materialise(texts.dropDuplicates(["doc_id"]).mapInArrow(_sorted_sets, "id long, hashes array<long>"), "compared-sets")
    others = sets.select(F.col("id").alias("other"), F.col("hashes").alias("other_hashes"))
    return materialise(pairs.join(sets, "id").join(others, "other").where(_linked("hashes", "other_hashes")).select("id", "other"), "links")


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``comp``, the smallest id it is linked with by any path, for all ends of ``links``.

    Each round a node takes the smallest label around it, then that label's own,
    so paths shrink by half or better. Only nodes with links take part.
    """
    edges = materialise(links.union(links.select("other", "id")).distinct(), "edges")
    labels = materialise(edges.groupBy("id").agg(F.least(F.col("id"), F.min("other")).alias("comp")), "labels")
    while True:
        near = edges.join(labels.select(F.col("id").alias("other"), "comp"), "other").groupBy("id").agg(F.min("comp").alias("near"))
        step = labels.join(near, "id").select("id", F.col("comp").alias("old"), F.least("comp", "near").alias("comp"))
        jump = labels.select(F.col("id").alias("comp"), F.col("comp").alias("next"))
        moved = materialise(step.join(jump, "comp").select("id", "old", F.least("comp", "next").alias("comp")), "labels")
        labels = moved.select("id", "comp")
        if moved.where(F.col("old") != F.col("comp")).isEmpty():
            return labels


def _band(n: Column) -> Column:
    """Sizes of linked sets are in the same band or in neighbouring ones."""
    return F.floor(F.log(n.cast("double")) / F.log(F.lit(1.25)) + 1e-9).cast("int")


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``documents``.

    Words are runs without ASCII white space, with A-Z in lower case; a set holds
    the distinct shingles of five words, or all words as one if there are fewer.
    ``component_id`` is the smallest ``doc_id`` that links lead to, which may be
    the document's own. A null or empty text has no shingles and no links. A
    null ``doc_id`` has a null component and joins no group. Rows that repeat a
    ``doc_id`` should repeat its text too. Other columns are ignored.
    """
    documents = documents.select("doc_id", "text")
    profiles = materialise(documents.mapInArrow(_profiles, PROFILE), "shingle-profiles")
    usable = profiles.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    classes = materialise(
        usable.groupBy("key1", "key2").agg(F.min(F.struct("doc_id", "n_shingles", "runs", "bits")).alias("s")).select(
            "key1", "key2", F.col("s.doc_id").alias("id"), F.col("s.n_shingles").alias("n"), "s.runs", "s.bits"
        ),
        "shingle-classes",
    )
    tiles = classes.select("id", F.explode("runs").alias("run"))
    shared = tiles.groupBy("run").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last").select("run", "hub")
    members = materialise(tiles.join(shared, "run"), "tiles")
    traits = classes.select("id", "n", "bits")
    hub_traits = traits.select(F.col("id").alias("hub"), F.col("n").alias("hub_n"), F.col("bits").alias("hub_bits"))
    stars = (
        members.where("id != hub").select("id", "hub").distinct()
        .join(traits, "id").join(hub_traits, "hub")
        .where(_may_link("n", "bits", "hub_n", "hub_bits"))
        .groupBy("id").agg(F.min("hub").alias("other"))
    )
    links = _verified(materialise(stars, "stars"), documents)
    groups = components(links)

    grouped = members.join(groups, "id", "left").select("run", "id", F.coalesce("comp", "id").alias("comp"))
    mixed_tiles = grouped.groupBy("run").agg(F.min("comp").alias("a"), F.max("comp").alias("b")).where("a < b").select("run")
    placed = grouped.join(mixed_tiles, "run").join(traits, "id").withColumn("band", _band(F.col("n")))
    places = [F.struct(F.lit(home).alias("home"), (F.col("band") + step).alias("tile")) for home, step in ((True, 0), (False, 1))]
    placed = placed.select("*", F.explode(F.array(*places)).alias("at"))
    placed = materialise(placed.select("run", "id", "comp", "n", "bits", "at.home", "at.tile"), "mixed-tiles")
    blocks = placed.groupBy("run", "tile").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.max("home").alias("lived_in")).where("lived_in")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    meeting = placed.join(blocks, ["run", "tile"]).select(
        "*", F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.struct(F.least(own, b), F.greatest(own, b)))).alias("block")
    )
    pairs = meeting.groupBy("run", "tile", "block").applyInArrow(_tile_pairs, "id long, other long").distinct()
    more = _verified(materialise(pairs, "pairs"), documents)
    groups = components(links.union(more))

    members_of = classes.select("key1", "key2", "id").join(groups, "id", "left").select("key1", "key2", F.coalesce("comp", "id").alias("class"))
    own_id = F.col("doc_id")
    return profiles.select("doc_id", "n_shingles", "key1", "key2").join(members_of, ["key1", "key2"], "left").select(
        "doc_id", "n_shingles", F.when((F.col("n_shingles") > 0) & own_id.isNotNull(), F.col("class")).otherwise(own_id).alias("component_id")
    )
