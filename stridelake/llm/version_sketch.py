"""Document fingerprints that tell how far two versions of a text differ.

A text is cut into short parts where its own content says so, and the digests of
the distinct parts go into an invertible Bloom lookup table: three cells for each
digest, holding a count, a sum of digests and a sum of their checks. Subtracting
one version's cells from another's cancels all they share. What is left is
peeled: a cell with one digest reveals it, which empties that digest's other
cells and exposes the next. If peeling gets stuck, tables twice as large are
taken, until the differing digests are all known.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

#: Cells of the stored fingerprint and of the first attempt at a comparison.
CELLS = 12
HASHES = 3
#: Documents peeled at once; bounds the memory of the cells.
TOGETHER = 1_000

#: A part ends after a mark, a line break or a word that ends in a vowel, so texts
#: without paragraphs have parts too, and an edit moves no other part's ends.
PART_END = r"(?<=[\n.!?,;:|])|(?<=[aeiou]) "

CELL = np.dtype([("count", "<i4"), ("digests", "<u8"), ("checks", "<u4")])


def part_digests(text: Column) -> Column:
    """Distinct digests of the parts of a text; none for a null or empty text."""
    parts = F.filter(F.split(F.coalesce(text, F.lit("")), PART_END), lambda part: part != "")
    return F.array_distinct(F.transform(parts, lambda part: F.xxhash64(part)))


def _mixed(values: np.ndarray, seed: int) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit values."""
    x = values + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class Cells:
    """Lookup tables of ``size`` cells for each of ``owners`` documents, side by side."""

    def __init__(self, owners: int, size: int):
        self.size = size
        self.count = np.zeros(owners * size, np.int64)
        self.digests = np.zeros(owners * size, np.uint64)
        self.checks = np.zeros(owners * size, np.uint64)

    def add(self, owner: np.ndarray, digests: np.ndarray, sign: np.ndarray) -> np.ndarray:
        """Add (sign 1) or take away (sign -1) digests; returns the cells touched."""
        third = self.size // HASHES
        checks, unsigned = _mixed(digests, 0), sign.astype(np.uint64)
        touched = [owner * self.size + h * third + (_mixed(digests, h + 1) % np.uint64(third)).astype(np.int64) for h in range(HASHES)]
        for cells in touched:
            np.add.at(self.count, cells, sign)
            np.add.at(self.digests, cells, digests * unsigned)
            np.add.at(self.checks, cells, checks * unsigned)
        return np.concatenate(touched)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Owner, digest and sign of every digest that can be recovered; they are taken out."""
        found = []
        cells = np.flatnonzero(self.count)
        while True:
            cells = cells[np.abs(self.count[cells]) == 1]
            sign = self.count[cells]
            digests = self.digests[cells] * sign.astype(np.uint64)
            single = self.checks[cells] * sign.astype(np.uint64) == _mixed(digests, 0)
            if not single.any():
                return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3
            owner, digests, sign = cells[single] // self.size, digests[single], sign[single]
            _, first = np.unique(_mixed(digests, 5) + _mixed(owner.astype(np.uint64), 6), return_index=True)
            found.append((owner[first], digests[first], sign[first]))
            cells = np.unique(self.add(owner[first], digests[first], -sign[first]))


def _flat(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of the lists and all their values."""
    lengths = np.diff(np.asarray(lists.offsets)).astype(np.int64)
    return lengths, np.asarray(lists.flatten()).view(np.uint64)


def differences(mine: pa.ListArray, other: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """How many digests each list of ``mine`` has alone, and each of ``other``, by peeling."""
    (n_mine, a), (n_other, b) = _flat(mine), _flat(other)
    owner = np.concatenate([np.repeat(np.arange(len(n_mine)), n_mine), np.repeat(np.arange(len(n_other)), n_other)])
    digests, sign = np.concatenate([a, b]), np.repeat([1, -1], [len(a), len(b)])
    alone = np.zeros((2, len(n_mine)), np.int64)
    size = CELLS
    while len(digests):
        owners, place = np.unique(owner, return_inverse=True)
        cells = Cells(len(owners), size)
        cells.add(place, digests, sign)
        found, _, side = cells.peel()
        stuck = cells.count.reshape(-1, size).any(axis=1) | cells.digests.reshape(-1, size).any(axis=1)
        for k, s in enumerate((1, -1)):
            counts = np.bincount(found[side == s], minlength=len(owners))
            alone[k, owners[~stuck]] = counts[~stuck]
        again = stuck[place]
        owner, digests, sign = owner[again], digests[again], sign[again]
        size *= 2
    return alone[0], alone[1]


@F.arrow_udf(StringType())
def fingerprint(digests: pa.Array) -> pa.Array:
    """The lookup table of a text's part digests, in base 64; equal texts have equal ones."""
    lengths, values = _flat(digests)
    cells = Cells(len(lengths), CELLS)
    cells.add(np.repeat(np.arange(len(lengths)), lengths), values, np.ones(len(values), np.int64))
    table = np.empty((len(lengths), CELLS), CELL)
    for name in CELL.names:
        table[name] = getattr(cells, name).reshape(-1, CELLS).astype(CELL[name])
    return pa.array([base64.b64encode(row.tobytes()).decode() for row in table], pa.string())


@F.arrow_udf(DoubleType())
def likeness(mine: pa.Array, other: pa.Array) -> pa.Array:
    """Shared parts over all parts of two texts, 0 to 1, from the peeled difference; 1 if neither has parts."""
    result = []
    for first in range(0, len(mine), TOGETHER):
        a, b = mine.slice(first, TOGETHER), other.slice(first, TOGETHER)
        only_a, only_b = differences(a, b)
        shared = _flat(a)[0] - only_a
        union = shared + only_a + only_b
        result.append(np.where(union > 0, shared / np.maximum(union, 1), 1.0))
    return pa.array(np.concatenate(result) if result else [], pa.float64())
