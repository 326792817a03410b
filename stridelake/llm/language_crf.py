"""Language of each word, and so of each text, by a linear-chain conditional random field.

A word speaks for a language by its letter trigrams, its first and last letters
and the word itself (a lexicon learned from the labelled texts). Learned
transitions say how readily a text changes language from one word to the next,
and forward-backward gives each word's probabilities in view of the whole text.
So text that switches language gets each part's own label.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import LETTERS, Words, text_groups

#: Labelled texts for training, in all; each gives one run of words.
SAMPLE_TEXTS = 8_000
SPAN_WORDS = 24
CHAIN_WORDS = 48
STEPS = 60
FEATURE_BITS = 18

UNDETERMINED = "und"


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all words, and each word's first one."""
    data = words.data.astype(np.uint64)
    inside = np.flatnonzero(words.data)
    lengths = words.ends - words.starts
    letters = np.cumsum(lengths) - lengths

    def code(at: np.ndarray, kind: int) -> np.ndarray:
        joined = data[at - 1] | data[at] << np.uint64(8) | data[at + 1] << np.uint64(16) | np.uint64(kind << 24)
        return (joined * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FEATURE_BITS)

    after = np.minimum(words.starts + 1, len(data) - 2)
    own = [code(after, 1), code(np.maximum(words.ends - 2, 1), 2), words.hashes() >> np.uint64(64 - FEATURE_BITS)]
    first = letters + len(own) * np.arange(len(lengths))
    out = np.empty(len(inside) + len(own) * len(lengths), np.int64)
    trigrams = np.ones(len(out), bool)
    for k, feature in enumerate(own):
        out[first + k] = feature
        trigrams[first + k] = False
    out[trigrams] = code(inside, 0)
    return out, first


class Model:
    """Weights of features and of transitions for each language."""

    def __init__(self, labels: list[str]):
        self.labels = labels
        self.weights = np.zeros((1 << FEATURE_BITS, len(labels)), np.float32)
        self.moves = np.zeros((len(labels), len(labels)), np.float32)

    def emissions(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        scores = np.add.reduceat(self.weights[features], first, axis=0)
        return np.exp(scores - scores.max(axis=1, keepdims=True))

    def marginals(self, emitted: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probabilities of each word's language by forward-backward; ``first`` bounds the texts.

        All texts advance together, longest first, so that those still running
        are always the first ones.
        """
        lengths = np.diff(first)
        order = np.argsort(-lengths, kind="stable")
        begin, lengths = first[:-1][order], lengths[order]
        running = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths.max(initial=0)), side="right")
        moves = np.exp(self.moves - self.moves.max())
        forward, backward = emitted.copy(), np.ones_like(emitted)
        for step, n in enumerate(running):
            at = begin[:n] + step
            if step:
                forward[at] *= forward[at - 1] @ moves
            forward[at] /= forward[at].sum(axis=1, keepdims=True)
        for step in range(len(running) - 1, 0, -1):
            at = begin[: running[step]] + step
            into = (backward[at] * emitted[at]) @ moves.T
            backward[at - 1] = into / into.sum(axis=1, keepdims=True)
        both = forward * backward
        return both / both.sum(axis=1, keepdims=True)

    def fit(self, texts: list[str], labels: list[str], rng: np.random.Generator) -> Model:
        """Climb the likelihood of chains made of runs of words from texts of any language."""
        order = rng.permutation(len(texts))
        words = Words([texts[i] for i in order], LETTERS)
        if not len(words.starts):
            return self
        truth = np.repeat([self.labels.index(labels[i]) for i in order], np.diff(words.first))
        features, first = _features(words)
        owner = np.repeat(np.arange(len(first)), np.diff([*first, len(features)]))
        chains = np.unique([*range(0, len(first), CHAIN_WORDS), len(first)])
        steps, right = np.full_like(self.weights, 1e-2), np.eye(len(self.labels), dtype=np.float32)[truth]
        inner = np.ones(len(first), bool)
        inner[chains[:-1]] = False
        after = np.flatnonzero(inner)
        for _ in range(STEPS):
            emitted = self.emissions(features, first)
            likely = self.marginals(emitted, chains)
            gap = right - likely
            slope = np.stack([np.bincount(features, gap[owner, k], len(self.weights)) for k in range(len(self.labels))], axis=1)
            slope -= 1e-3 * self.weights
            steps += slope**2
            self.weights += (0.5 * slope / np.sqrt(steps)).astype(np.float32)
            # Transitions: seen pairs of neighbours against those that the model expects.
            pairs = likely[after - 1][:, :, None] * likely[after][:, None, :]
            seen = right[after - 1].T @ right[after]
            self.moves += 2.0 * (seen - pairs.sum(axis=0)) / len(first)
        return self

    def label(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The language of most of each text's words, and the share expected to be in it."""
        words = Words(texts, LETTERS)
        if not len(words.starts):
            return [(UNDETERMINED, 0.0)] * len(texts)
        likely = self.marginals(self.emissions(*_features(words)), words.first)
        sums = np.concatenate([np.zeros((1, len(self.labels))), np.cumsum(likely, axis=0, dtype=np.float64)])
        counts = np.diff(words.first)
        shares = np.diff(sums[words.first], axis=0) / np.maximum(counts, 1)[:, None]
        best = shares.argmax(axis=1)
        return [
            (self.labels[k], min(1.0, float(row[k]))) if n else (UNDETERMINED, 0.0)
            for k, row, n in zip(best, shares, counts, strict=True)
        ]


def fit_languages(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS, seed: int = 7) -> Model:
    """Learn from ``text`` and non-null ``lang`` of ``labelled``.

    The driver gets at most about ``sample_texts`` runs of ``SPAN_WORDS`` words,
    evenly from all languages and each from a place in its text that the
    text's own hash picks. Without labelled rows the model knows no language.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("text", "lang")
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return Model([])
    digest = F.xxhash64("text")
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, sample_texts / len(counts) / n)])
    words = F.split("text", r"[ \n]+")
    start = F.pmod(F.shiftright(digest, 20), F.greatest(F.lit(1), F.size(words) - SPAN_WORDS)).cast("int") + 1
    rows = (
        usable.where(F.pmod(digest, F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
        .select(F.array_join(F.slice(words, start, SPAN_WORDS), " ").alias("span"), "lang")
        .limit(2 * sample_texts)
        .collect()
    )
    rows.sort()
    return Model(sorted(counts)).fit([r["span"] for r in rows], [r["lang"] for r in rows], np.random.default_rng(seed))


def label_languages(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` (0 to 1), from the whole ``text`` alone.

    A null text, or one without a letter, is ``und`` with score 0, as is every
    text if the model knows no language. All rows are kept; columns named
    like the results are replaced.
    """
    spark = documents.sparkSession
    kept = [c for c in documents.columns if c not in ("lang_pred", "score")]
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def label(texts: pa.Array) -> pa.Array:
        found: list[tuple[str, float]] = []
        for group in text_groups(texts):
            found += shared.value.label(group)
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
            ["lang_pred", "score"],
        )

    if not model.labels:
        return documents.select(*kept, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    # Marked so that a filter on the result does not run it a second time.
    labelled = documents.select(*kept, label.asNondeterministic()(lettered).alias("_label"))
    return labelled.select(*kept, "_label.lang_pred", "_label.score")
