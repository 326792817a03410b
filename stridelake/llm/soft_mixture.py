"""Mixing a corpus to target shares when documents belong to domains only in part.

A classifier trained on a labelled table gives each document a probability of
every domain. A document then counts towards a domain with its tokens times that
probability. How often each document should be used (its rate, 0 or more) is a
least-squares problem: the domains' expected token totals should meet their
targets. Projected gradient steps solve it; a step needs only the few domain
totals, which one aggregation over the corpus yields.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructType

from .words import LETTERS, Words, text_groups

#: Room above the least total that uses every wanted document, as posteriors are never quite 0 or 1.
HEADROOM = 1.05
#: Weight of keeping rates near 1 against meeting the targets. With less, clean documents go because they look a little toxic.
EASE = 0.03
#: Largest miss, relative to all wanted tokens, that ends the steps.
PRECISION = 1e-6
#: Labelled documents to learn from, and the distinct words that each of them sends to the driver.
SAMPLE = 20_000
SAMPLE_WORDS = 1_000
VOCABULARY_BITS = 16
STEPS = 50
#: Earlier steps that shape the next one.
MEMORY = 10
#: Pull of all weights towards 0, which keeps posteriors of unseen texts moderate.
DECAY = 1e-3

DIGITS = b"0123456789"
MARKS = b"!\"#$%&'()*+-/:;<=>?@[\\]^_`{|}~"

TRAITS = StructType().add("style", ArrayType(DoubleType())).add("words", ArrayType(IntegerType()))


def _traits(texts: list[str | None]) -> tuple[list[int], np.ndarray, list[np.ndarray]]:
    """Tokens, style and distinct hashed words of each text.

    Style is length, repetition, marks, digits, lines and word length.
    """
    words = Words(texts, LETTERS)
    hashed = (words.hashes() >> np.uint64(64 - VOCABULARY_BITS)).astype(np.int32)
    vocabularies = [np.unique(hashed[a:b]) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
    tokens = [max(1, len((text or "").split())) for text in texts]
    style = np.empty((len(texts), 6))
    for row, (text, n, known) in enumerate(zip(texts, tokens, vocabularies, strict=True)):
        raw = (text or "").encode()
        size = max(1, len(raw))
        marks, digits = (len(raw) - len(raw.translate(None, kind)) for kind in (MARKS, DIGITS))
        style[row] = np.log1p(n), len(known) / n, marks / size, digits / size, (raw.count(b"\n") + 1) / n, np.log(size / n)
    return tokens, style, vocabularies


@F.arrow_udf(TRAITS)
def _sampled_traits(texts: pa.Array) -> pa.Array:
    """Traits for training; of many words, evenly spaced ones stand for all."""
    rows = []
    for group in text_groups(texts):
        for _, style, words in zip(*_traits(group), strict=True):
            rows.append({"style": style, "words": words[:: -(-len(words) // SAMPLE_WORDS) or 1]})
    fields = [("style", pa.list_(pa.float64())), ("words", pa.list_(pa.int32()))]
    return pa.array(rows, pa.struct(fields))


def descend(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray) -> np.ndarray:
    """Near the minimum of a convex ``loss`` (value and slope), by limited-memory BFGS steps."""
    value, slope = loss(x)
    curve: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(STEPS):
        way, taken = slope.copy(), []
        for s, y in reversed(curve):
            taken.append(s @ way / (s @ y))
            way -= taken[-1] * y
        way *= curve[-1][0] @ curve[-1][1] / (curve[-1][1] @ curve[-1][1]) if curve else 1 / max(1.0, np.linalg.norm(way))
        for (s, y), share in zip(curve, reversed(taken), strict=True):
            way += s * (share - y @ way / (s @ y))
        size = 1.0
        while (found := loss(x - size * way))[0] > value - 1e-4 * size * (way @ slope):
            size /= 2
            if size < 1e-6:
                return x
        if size * (way @ (slope - found[1])) > 0:
            curve = [*curve, (-size * way, found[1] - slope)][-MEMORY:]
        x, (value, slope) = x - size * way, found
    return x


class Classifier:
    """Multinomial logistic regression on a text's style and its distinct words."""

    def __init__(self, style: np.ndarray, words: list[np.ndarray], labels: np.ndarray, domains: int):
        self.centre, self.spread = style.mean(axis=0), style.std(axis=0) + 1e-9
        self.vocabulary = np.zeros((1 << VOCABULARY_BITS, domains), np.float32)
        self.style = np.zeros((style.shape[1] + 1, domains))
        inputs, right = self._scaled(style), np.eye(domains)[labels]
        ids, lengths = np.concatenate([*words, np.zeros(0, np.int32)]), np.array([len(w) for w in words])
        owner = np.repeat(np.arange(len(words)), lengths)
        cut = self.vocabulary.size

        def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
            self.vocabulary, self.style = weights[:cut].reshape(-1, domains), weights[cut:].reshape(-1, domains)
            likely = self._posteriors(inputs, ids, lengths)
            gap = (likely - right) / len(words)
            slopes = [np.bincount(ids, gap[owner, k], len(self.vocabulary)) for k in range(domains)]
            slope = np.concatenate([np.stack(slopes, axis=1).ravel(), (inputs.T @ gap).ravel()]) + DECAY * weights
            return DECAY / 2 * (weights @ weights) - np.log(np.maximum((likely * right).sum(axis=1), 1e-300)).mean(), slope

        loss(descend(loss, np.zeros(cut + self.style.size)))

    def _scaled(self, style: np.ndarray) -> np.ndarray:
        """Style in units of its spread, within reason, and a constant."""
        return np.column_stack([np.clip((style - self.centre) / self.spread, -5, 5), np.ones(len(style))])

    def _posteriors(self, inputs: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        scores = inputs @ self.style
        some = lengths > 0
        if some.any():
            first = (np.cumsum(lengths) - lengths)[some]
            scores[some] += np.add.reduceat(self.vocabulary[ids], first, axis=0)
        likely = np.exp(scores - scores.max(axis=1, keepdims=True))
        return likely / likely.sum(axis=1, keepdims=True)

    def judge(self, style: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
        """Probability of each domain for each text."""
        return self._posteriors(self._scaled(style), np.concatenate(words), np.array([len(w) for w in words]))


def domain_posteriors(documents: DataFrame, labelled: DataFrame, sample: int = SAMPLE) -> tuple[DataFrame, list[str]]:
    """``documents`` with ``tokens`` (words) and ``posteriors``, and the domains' order.

    A logistic regression on style and vocabulary learns from about ``sample``
    rows of ``labelled`` (``doc_id``, ``domain``), the same ones each time; rows
    with a null in either are passed over. Every document is then judged by its
    whole text. With fewer than two domains there is nothing to tell apart: each
    posterior of the only domain is 1, and without labels there are none. If no
    labelled document is at hand, all posteriors are the labels' shares. A text
    that is null or has no words counts as one token. Columns named like the
    results are replaced.
    """
    kept = [c for c in documents.columns if c not in ("tokens", "posteriors")]
    known = labelled.where(F.col("domain").isNotNull() & F.col("doc_id").isNotNull())
    counts = {r["domain"]: r["count"] for r in known.groupBy("domain").count().collect()}
    domains = sorted(counts)
    total = sum(counts.values())
    fixed = [counts[d] / total for d in domains]
    model = None
    if len(domains) > 1:
        # The sample's bound makes it safe to broadcast, so no text is shuffled.
        chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < min(1.0, sample / total) * 1_000_000).limit(2 * sample)
        chosen = F.broadcast(chosen.select(F.col("doc_id").alias("_labelled"), "domain"))
        texts = documents.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("_labelled"))
        training = texts.select("doc_id", "domain", _sampled_traits("text").alias("t")).select("doc_id", "domain", "t.style", "t.words").toArrow()
        if training.num_rows:
            training = training.sort_by([("doc_id", "ascending"), ("domain", "ascending")])
            style = np.array(training["style"].to_pylist())
            words = [np.asarray(row.values) for row in training["words"]]
            model = Classifier(style, words, np.array([domains.index(d) for d in training["domain"].to_pylist()]), len(domains))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("tokens double, posteriors array<double>")
    def judge(texts: pa.Array) -> pa.Array:
        tokens, posteriors = [], []
        for group in text_groups(texts):
            n, style, words = _traits(group)
            tokens += n
            posteriors += shared.value.judge(style, words).tolist() if shared.value else [fixed] * len(group)
        return pa.StructArray.from_arrays([pa.array(tokens, pa.float64()), pa.array(posteriors, pa.list_(pa.float64()))], ["tokens", "posteriors"])

    return documents.select(*kept, judge("text").alias("_judged")).select(*kept, "_judged.*"), domains


def fit_rates(rows: DataFrame, domains: list[str], weights: dict[str, float], ease: float = EASE) -> DataFrame:
    """``rows`` (``tokens``, ``posteriors``) with ``rate``: how often to use each document.

    ``weights`` are the wanted shares of all tokens; a domain left out gets none.
    The total is the least one that uses every wanted document, so wanted
    domains are repeated where they fall short, and only unwanted ones shrink.
    Without any wanted domain every document is used once.

    The rates minimise the squared misses of the domains' totals, each relative to the domain's size, plus
    ``ease`` times the squared distance of the rates from 1, by projected gradient: gradient
    steps add up to one number for each domain, and a document's rate is what they
    make of 1, or 0 where that is negative. Steps are scaled by the curvature, so about ten are
    enough. ``rows`` is read once for each, so it should be a stored table.
    """
    unknown = set(weights) - set(domains)
    if unknown:
        raise ValueError(f"no labelled documents for {sorted(unknown)}")
    if not sum(weights.values()):
        return rows.withColumn("rate", F.lit(1.0))
    n = len(domains)
    shares = np.array([weights.get(d, 0.0) for d in domains]) / sum(weights.values())

    def rate(pull: np.ndarray) -> Column:
        moved = sum((F.lit(float(p)) * F.col("posteriors")[k] for k, p in enumerate(pull)), F.lit(0.0))
        return F.greatest(F.lit(0.0), 1 - moved)

    def measured(pull: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Half the squared rates, the domains' totals, and how these answer to a further pull."""
        used, p = F.col("tokens") * F.col("_rate"), [F.col("posteriors")[k] for k in range(n)]
        active = F.when(F.col("_rate") > 0, F.col("tokens"))
        sums = [F.sum(used * F.col("_rate")) / 2, *[F.sum(used * p[k]) for k in range(n)], *[F.sum(active * p[j] * p[k]) for j in range(n) for k in range(n)]]
        found = np.array([x or 0.0 for x in rows.withColumn("_rate", rate(pull)).agg(*sums).first()])
        return found[0], found[1 : n + 1], found[n + 1 :].reshape(n, n)

    pull = np.zeros(n)
    half, start, answer = measured(pull)
    if not start.any():
        return rows.withColumn("rate", F.lit(1.0))
    wanted = shares * HEADROOM * max(total / share for total, share in zip(start, shares, strict=True) if share)
    size = np.maximum(start, 1.0)

    def height(half: float, pull: np.ndarray) -> float:
        """What the steps descend: it is lowest where the rates are best."""
        return half + pull @ wanted + ease / 2 * (size * pull) @ pull

    totals = start
    while np.abs(miss := totals - wanted - ease * size * pull).max() > PRECISION * wanted.sum():
        step = np.linalg.solve(answer + ease * np.diag(size), miss)
        before = height(half, pull)
        while True:
            half, totals, answer = measured(pull + step)
            if height(half, pull + step) <= before - 1e-4 * (miss @ step) or np.abs(step).max() <= 1e-9 * (1 + np.abs(pull).max()):
                break
            step = step / 2
        pull = pull + step
        if np.abs(step).max() <= 1e-9 * (1 + np.abs(pull).max()):
            break
    return rows.withColumn("rate", rate(pull))


def copies(rate: Column, *key: str) -> Column:
    """A whole number of uses: the rate rounded up or down by the hash of ``key``, right on average."""
    return F.floor(rate + F.pmod(F.xxhash64(*key), F.lit(1_000_003)) / 1_000_003).cast("int")
