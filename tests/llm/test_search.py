"""Ranked search against plain Python over made-up texts."""

import math
import random
import re
from collections import Counter

from stridelake.llm.ranked_search import search_documents

from .conftest import prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranked(documents, items, top):
    """Every document scored for every item, in whole numbers."""
    counts = {doc: Counter(terms(text)) for doc, text in documents}
    n_documents = sum(1 for c in counts.values() if c)
    total = sum(c.total() for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    rows = set()
    for item, text in items:
        scores = []
        for doc, c in counts.items():
            m = 75 + 25 * c.total() * n_documents // total
            score = sum(
                math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t in terms(text) if t in c
            )
            if score > 0:
                scores.append((-score, doc))
        rows |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)}
    return rows


def test_ranking_equals_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}é" for i in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    documents = [(i, " ".join(rng.choices(vocabulary, weights, k=rng.randint(1, 60)))) for i in range(3000)]
    documents += [(3000 + i, documents[i % 7][1].upper()) for i in range(60)]
    items = [(i, " ".join(rng.choices(vocabulary, weights, k=rng.randint(1, 30)))) for i in range(25)]
    found = search_documents(
        spark.createDataFrame(documents, "doc_id long, text string").repartition(9), spark.createDataFrame(items, "item_id long, text string")
    )
    assert [f.name for f in found.schema] == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in found.collect()} == ranked(documents, items, 20)


def test_odd_rows(spark, odd, odd_rows, empty):
    items = [("a", "ZOË said 42 Zoë"), ("b", None), ("c", " .. "), (None, "x"), ("a", "ZOË said 42 Zoë"), ("d", "nowhere"), ("long", prose(2, 3000))]
    asked = spark.createDataFrame(items, "item_id string, text string")
    known = {doc: text for doc, text in odd_rows if doc not in (None, 1)}
    # The repeated document counts twice in all statistics.
    repeated = [*known.items(), (1, prose(1, 60)), (1.5, prose(1, 60))]
    expected = {(i, r, int(d), s) for i, r, d, s in ranked(repeated, set(items), 20)}
    assert {tuple(r) for r in search_documents(odd, asked).collect()} == expected
    assert search_documents(empty, asked).count() == 0
    assert search_documents(odd, asked.where("false")).columns == ["item_id", "rank", "doc_id", "score"]
