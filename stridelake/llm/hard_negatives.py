"""Hard negatives for contrastive training: rows like an anchor, but of another label.

Scores are exact inner products of integer vectors. They are computed in a residue
number system: the matrices are multiplied modulo several small primes in
float32, where every sum stays exact, and Chinese remaindering puts the signed
scores together. Anchors meet all rows block by block; each block keeps its best
rows, and windows over what the blocks found pick the best of all.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import materialise

#: Rows and anchors whose scores one task holds at a time.
ROWS = 8_192
ANCHORS = 1_024
#: Odd primes below 256, largest first, and how many products of their residues float32 can add up exactly.
PRIMES = [p for p in range(255, 2, -2) if all(p % q for q in range(3, 16, 2) if q < p)]
EXACT_TERMS = (1 << 24) // 127**2


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Every component times ``scale``, rounded down; null for a vector with a null or non-finite component."""
    doubles = vector.cast("array<double>")
    finite = F.forall(doubles, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def _centred(x: np.ndarray, prime: int) -> np.ndarray:
    """Remainders of the smallest size; the second step mends quotients that float32 rounded up or down."""
    for _ in range(2):
        x = x - np.float32(prime) * np.rint(x / np.float32(prime))
    return x


def _residues(matrix: np.ndarray, prime: int) -> np.ndarray:
    return _centred((matrix % prime).astype(np.float32), prime)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The inner product of every row of ``a`` with every row of ``b``, integer matrices of equal width."""
    size = [max(int(m.max(initial=0)), -int(m.min(initial=0))) for m in (a, b)]
    reach = 2 * a.shape[1] * size[0] * size[1] + 1
    if reach >= 1 << 64:
        raise OverflowError("inner products of these vectors can exceed 64 bits")
    total, place, digits = np.zeros((len(a), len(b)), np.int64), 1, []
    for prime in PRIMES:
        part_a, part_b = _residues(a, prime), _residues(b, prime)
        rest = np.zeros(total.shape, np.float32)
        for k in range(0, a.shape[1], EXACT_TERMS):
            rest = _centred(rest + _centred(part_a[:, k : k + EXACT_TERMS] @ part_b[:, k : k + EXACT_TERMS].T, prime), prime)
        # The next digit of the score, written in the mixed base of the primes so far.
        known = np.zeros(total.shape, np.float32)
        for earlier, digit in reversed(digits):
            known = _centred(known * np.float32(earlier) + digit, prime)
        digit = _centred(_centred(rest - known, prime) * np.float32(pow(place, -1, prime)), prime)
        digits.append((prime, digit))
        total += digit.astype(np.int64) * place
        place *= prime
        if place >= reach:
            return total
    raise OverflowError("more primes are needed")


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists as rows of integers; zeros follow short ones."""
    lists = lists.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _scored(table: pa.Table) -> tuple[pa.Table, pa.Table, np.ndarray]:
    """The anchors, the rows by id, and the scores of one with the other."""
    is_anchor = table.column("as_anchor")
    anchors, rows = table.filter(is_anchor), table.filter(pa.compute.invert(is_anchor)).sort_by("vec_id")
    width = pa.compute.max(pa.compute.list_value_length(table.column("components"))).as_py() or 0
    return anchors, rows, exact_products(_matrix(anchors.column("components"), width), _matrix(rows.column("components"), width))


def _highest(scores: np.ndarray, at: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` places among ``at`` with the highest scores, equal ones in their order."""
    if len(at) > k:
        least = np.partition(scores[at], -k)[-k]
        at = at[scores[at] >= least]
    return at[np.argsort(-scores[at], kind="stable")][:k]


def _positives(k: int):
    def choose(table: pa.Table) -> pa.Table:
        anchors, rows, scores = _scored(table)
        ids, labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
        found = []
        for i, (anchor, label) in enumerate(zip(anchors.column("vec_id").to_pylist(), anchors.column("label").to_pylist(), strict=True)):
            for j in _highest(scores[i], np.flatnonzero((labels == label) & (ids != anchor)), k):
                found.append((anchor, int(ids[j]), int(scores[i, j])))
        columns = zip(*found, strict=True) if found else [[]] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "positive_id", "positive_score"])

    return choose


def _negatives(k: int, low: int, high: int):
    def choose(table: pa.Table) -> pa.Table:
        anchors, rows, scores = _scored(table)
        ids, labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
        found = []
        for i, (anchor, label, positives) in enumerate(zip(*(anchors.column(c).to_pylist() for c in ("vec_id", "label", "positives")), strict=True)):
            other = labels != label
            for positive in positives or []:
                score = positive["positive_score"]
                # low * score <= 100 * negative <= high * score, in whole numbers
                within = other & (scores[i] >= -(-low * score // 100)) & (scores[i] <= high * score // 100)
                for j in _highest(scores[i], np.flatnonzero(within), k):
                    found.append((anchor, positive["positive_id"], score, int(ids[j]), int(scores[i, j])))
        columns = zip(*found, strict=True) if found else [[]] * 5
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names)

    return choose


def _meetings(rows: DataFrame, anchors: DataFrame, row_blocks: int, anchor_blocks: int) -> DataFrame:
    """Every block of rows beside every block of anchors, as rows with the numbers of both blocks."""

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def own(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    asked = anchors.select("*", F.lit(True).alias("as_anchor"), own(anchor_blocks).alias("anchors"), every(row_blocks).alias("rows"))
    against = rows.select("*", F.lit(False).alias("as_anchor"), own(row_blocks).alias("rows"), every(anchor_blocks).alias("anchors"))
    return asked.unionByName(against, allowMissingColumns=True)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """The hardest negatives for each anchor and each of its nearest positives.

    ``vectors`` holds ``vec_id``, ``label`` and integer ``components``; zeros follow
    where a vector is shorter than another. The score of two rows is their inner
    product; higher ones come first, equal ones by smaller id. An anchor's positives are the
    first ``positives`` other rows of its label, its negatives for a positive the
    first ``negatives`` rows of other labels that score from ``low`` to ``high``
    percent of the positive. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label, vector or component take no part. Of rows that
    repeat an id one counts. Other columns are ignored. Scores beyond 64 bits
    are an error.
    """
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("components", lambda x: x.isNotNull())
    rows = vectors.where(usable).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("components").cast("array<long>"), is_anchor.alias("_anchor")
    )
    rows = materialise(rows.dropDuplicates(["vec_id"]), "training-vectors")
    anchors = rows.where("_anchor").drop("_anchor")
    rows = rows.drop("_anchor")
    blocks = max(1, math.ceil(rows.count() / ROWS)), max(1, math.ceil(anchors.count() / ANCHORS))

    near = _meetings(rows, anchors, *blocks).groupBy("rows", "anchors").applyInArrow(
        _positives(positives), "anchor_id long, positive_id long, positive_score long"
    )
    rank = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    near = near.withColumn("_rank", rank).where(F.col("_rank") <= positives)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    anchors = materialise(anchors.join(near, "vec_id"), "anchors")

    hard = _meetings(rows, anchors, *blocks).groupBy("rows", "anchors").applyInArrow(
        _negatives(negatives, low, high),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return hard.withColumn("rank", rank).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
