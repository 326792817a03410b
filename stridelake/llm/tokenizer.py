"""Public tokenizer files on the executors.

The driver reads the file once and broadcasts its bytes (a vocabulary file of
a few MB), so executors need no copy of it. Each Python worker then builds its
tokenizer once.

Byte-pair tokenizers cut a text into words before they merge characters, and
words repeat. Where white space is known to separate words, Arrow cuts many
texts at once and numbers their distinct words, without the mark or line break
around them. Only those are looked up in a worker's memory, or encoded if they
are new, and Arrow puts their ids in the places of the words. Every other text
goes to the library whole. Both ways give the same ids.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: Characters encoded in one library call; bounds the encodings held at once.
CALL_CHARS = 200_000
#: Characters cut into words at once.
CUT_CHARS = 4_000_000
#: Words remembered by a worker, about 60 MB; the memory starts anew when full.
MEMORY_WORDS = 300_000
#: Longer words are not remembered.
MEMORY_CHARS = 50

LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
#: A word of Latin letters, with a line break before it and a mark after it, as Arrow's expressions have it.
PLAIN = rf"\A\n?{LETTERS}[.,]?\z"
#: White space that is more than one space or line break between two words, as Arrow's expressions have it.
SPACING = r"[\t\x0b-\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]|[ \n][ \n]|\A[ \n]|[ \n]\z"

_built: dict[str, object] = {}


class SharedTokenizer:
    """A tokenizer file usable inside tasks: ``.json`` (tokenizers) or ``.model`` (sentencepiece)."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as file:
            content = file.read()
        self.digest = hashlib.sha256(content).hexdigest()
        self.kind = os.path.splitext(path)[1]
        if self.kind not in (".json", ".model"):
            raise ValueError(f"no tokenizer library for {path}")
        self._content = spark.sparkContext.broadcast(content)

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each whole text (unsigned 32-bit), without added special tokens."""
        if self.digest not in _built:
            _built[self.digest] = (_Words if self.kind == ".json" else _Pieces)(self._content.value)
        for group in _groups(texts, CUT_CHARS):
            yield from _built[self.digest].encode(group)
        # Workers live on, and other jobs on the executor need the memory.
        pa.default_memory_pool().release_unused()


def _groups(texts: Iterable[str], most: int) -> Iterator[list[str]]:
    """Runs of texts of at most ``most`` characters; a longer text stands alone."""
    group, chars = [], 0
    for text in texts:
        if group and chars + len(text) > most:
            yield group
            group, chars = [], 0
        group.append(text)
        chars += len(text)
    if group:
        yield group


class _Pieces:
    """A sentencepiece model."""

    def __init__(self, content: bytes):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=content)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.uint32) for group in _groups(texts, CALL_CHARS) for ids in self.library.encode(group, num_threads=1)]


class _Memory(dict[str, bytes]):
    """Ids by word; ``learn`` gives those of a word that is asked for the first time."""

    def __init__(self, learn: Callable[[str], bytes]):
        super().__init__()
        self.learn = learn

    def __missing__(self, word: str) -> bytes:
        ids = self.learn(word)
        if len(word) <= MEMORY_CHARS:
            self[word] = ids
        return ids


class _Words:
    """A tokenizers file, with a memory of words if its rules cut texts at white space."""

    def __init__(self, content: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(content.decode("utf-8"))
        self.library.no_truncation()
        self.library.no_padding()
        rules = json.loads(content)
        before, steps = rules["pre_tokenizer"] or {}, (rules["normalizer"] or {}).get("normalizers", [])
        #: Byte-level rules keep the space before a word as a part of it.
        self.keeps_space = before.get("type") == "ByteLevel" and before["use_regex"] and not rules["normalizer"]
        #: Other rules keep letters alone, in lower case.
        self.letters_only = [x["type"] for x in steps] == ["NFC", "Replace", "Lowercase"] and before.get("behavior") is None and "Removed" in json.dumps(before)
        #: Texts that match are not cut.
        self.whole = "|".join([SPACING, *[re.escape(x["content"]) for x in rules["added_tokens"]]])
        self.words = _Memory(self._learn)
        self.lettered = re.compile(f" ?{LETTERS}")
        # Byte-level vocabularies spell each byte as a printable character.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        self.spelling = dict(zip([b for b in range(256) if b not in plain], range(256, 512), strict=False))
        #: Ids of what may stand around the letters of a word.
        self.marks = {".": self._merged("."), ",": self._merged(","), "\n": b"" if self.letters_only else self._merged("\n")}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if not (self.keeps_space or self.letters_only):
            return [np.frombuffer(ids, np.uint32) for ids in self._library_ids(texts)]
        column = pa.array(texts, pa.large_string())
        whole = pc.match_substring_regex(column, self.whole)
        # A word keeps the white space before it; only the first one has none.
        cut = pc.split_pattern(pc.replace_substring(pc.if_else(whole, "", column), "\n", " \n"), " ")
        words, bounds = cut.flatten(), cut.offsets.to_numpy()
        leads = np.zeros(len(words), bool)
        leads[bounds[:-1]] = True
        firsts = words.filter(pa.array(leads)).to_pylist()
        heads = self._library_ids([t if w else first for t, w, first in zip(texts, whole.to_pylist(), firsts, strict=True)])
        if len(self.words) > MEMORY_WORDS:
            self.words.clear()
        rest = words.filter(pa.array(~leads)).dictionary_encode()
        _, places, data = self._word_ids(rest.dictionary).take(rest.indices).buffers()
        # Text k has given k + 1 first words away by its end.
        ends = np.frombuffer(places, np.int64)[bounds - np.arange(len(bounds))].tolist()
        data = memoryview(data or b"")
        return [np.frombuffer(head + data[a:b], np.uint32) for head, a, b in zip(heads, ends[:-1], ends[1:], strict=True)]

    def _library_ids(self, texts: list[str]) -> list[bytes]:
        groups = _groups(texts, CALL_CHARS)
        return [array("I", e.ids).tobytes() for group in groups for e in self.library.encode_batch_fast(group, add_special_tokens=False)]

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """The ids of words that follow a space, or begin with their line break."""
        plain, broken = pc.match_substring_regex(words, PLAIN), pc.starts_with(words, "\n")
        letters = pc.utf8_trim(words, "\n.,")
        spaced = pc.if_else(broken, words, _joined(" ", words))
        if self.letters_only:
            letters = pc.utf8_lower(letters)
        else:
            letters = pc.if_else(broken, letters, _joined(" ", letters))
        parts = pc.if_else(plain, letters, spaced).dictionary_encode()
        known = pa.array([self.words[part] for part in parts.dictionary.to_numpy(zero_copy_only=False).tolist()], pa.large_binary())

        def around(found: pa.Array, text: str) -> pa.Array:
            return pc.if_else(pc.and_(plain, found), pa.scalar(self.marks[text], pa.large_binary()), pa.scalar(b"", pa.large_binary()))

        marks = [around(pc.ends_with(words, mark), mark) for mark in ".,"]
        return _joined(around(broken, "\n"), known.take(parts.indices), *marks)

    def _learn(self, part: str) -> bytes:
        """The ids of a run of letters, which the rules hand to the merges as one, or of any other word."""
        return self._merged(part) if self.lettered.fullmatch(part) else self._library_ids([part])[0]

    def _merged(self, part: str) -> bytes:
        spelt = part if part.isalpha() and part.isascii() else part.encode().decode("latin-1").translate(self.spelling)
        return array("I", [token.id for token in self.library.model.tokenize(spelt)]).tobytes()


def _joined(*parts: pa.Array | str) -> pa.Array:
    """The parts of each row in one; all are texts, or all are bytes."""
    kind = next(p.type for p in parts if isinstance(p, pa.Array))
    nothing = pa.scalar("" if kind == pa.large_string() else b"", kind)
    return pc.binary_join_element_wise(*[pa.scalar(p, kind) if isinstance(p, str) else p for p in parts], nothing)
