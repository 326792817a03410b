"""Words of many texts at once, as places and hashes in one array of bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Separators count as 0; upper-case ASCII letters become lower case.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Words as runs of anything but ASCII white space.
SPACED = _LOWER.copy()
SPACED[[9, 10, 11, 12, 13, 32]] = 0

#: Words as runs of ASCII letters and of bytes of other characters.
LETTERS = np.where((np.arange(256) >= 128) | np.isin(_LOWER, np.arange(97, 123)), _LOWER, 0).astype(np.uint8)

#: Characters of text turned into words at once within a task.
TOGETHER_CHARS = 1_000_000

BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * BASE)


class Words:
    """The words of ``texts``: word ``i`` lies at ``data[starts[i]:ends[i]]``.

    ``first[k]`` is the first word of text ``k``; ``first`` has one entry more
    than there are texts. A null text has no words.
    """

    def __init__(self, texts: list[str | None], table: np.ndarray):
        encoded = [(text or "").encode() for text in texts]
        self.data = table[np.frombuffer(b"\n".join([b"", *encoded, b""]), np.uint8)]
        edges = np.flatnonzero(np.diff(self.data != 0)) + 1
        self.starts, self.ends = edges[0::2], edges[1::2]
        begins = 1 + np.concatenate([[0], np.cumsum([len(e) + 1 for e in encoded])]).astype(np.int64)
        self.first = np.searchsorted(self.starts, begins)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        lengths = self.ends - self.starts
        firsts = np.cumsum(lengths) - lengths
        place = np.arange(lengths.sum()) - np.repeat(firsts, lengths)
        powers = np.cumprod(np.full(int(lengths.max()), BASE, np.uint64))
        codes = _CODES[self.data[self.data != 0]]
        return mixed(np.add.reduceat(codes * powers[place], firsts))


def text_groups(texts: pa.Array) -> Iterator[list[str | None]]:
    """The texts in turn, in groups that bound the memory of their words."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py())
        size += len(group[-1] or "")
        if size >= TOGETHER_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group
