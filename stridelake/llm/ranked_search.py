"""The best documents for each of many queries, ranked by the weights of shared terms.

A MaxScore search with bounds for pairs of terms:

1. One pass over the texts keeps each document's length and its counts of the
   queries' terms. Term weights come from all documents.
2. The terms of a query are put in pairs. Each block of documents lists where
   both terms of a pair meet and keeps the largest joint impact. A pair adds no
   more than that, or than one of its terms alone, to any score; the largest
   impacts of two terms seldom lie in one document, so this is well below their sum.
3. With pairs in order of their bounds, those that cannot reach the score to beat
   together are set aside. Only documents with another term are candidates, and each
   is dropped as soon as the bounds of what is left cannot lift it high enough.
   A block whose bounds stay below the score to beat is passed over.

The first score to beat comes from a sample of documents. It can only be too low,
so the ranking is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import materialise
from .words import LETTERS, Words, text_groups

#: Terms as runs of ASCII letters, digits and bytes of other characters.
TERMS = LETTERS.copy()
TERMS[48:58] = np.arange(48, 58)

#: Occurrences of terms in the queries that are searched for together.
TERMS_AT_ONCE = 1_000_000
#: Share of the documents that gives the first scores to beat.
SCOUTS = 1 / 64


class Queries:
    """Queries as pairs of places in their sorted vocabulary; the place after the last stands for no term."""

    def __init__(self, ids: pa.Array, hashes: list[np.ndarray]):
        self.ids = ids
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.int64), *hashes]))
        self.terms = [np.unique(np.searchsorted(self.vocabulary, h), return_counts=True) for h in hashes]

    def weigh(self, n_documents: int, n_terms: int, frequencies: dict[int, int]) -> None:
        """Set the weights, and pair the terms of each query by weight: rare ones with rare ones."""
        self.n_documents, self.n_terms = n_documents, n_terms
        ratios = [(2 * n_documents + 2) / (2 * frequencies.get(t, 0) + 1) for t in range(len(self.vocabulary))]
        self.weights = np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)
        sides = []
        for terms, repeats in self.terms:
            order = np.argsort(-self.weights[terms], kind="stable")
            terms, repeats = np.append(terms[order], len(self.vocabulary)), np.append(repeats[order], 0)
            half = len(order) + len(order) % 2
            sides.append((terms[0:half:2], terms[1 : half + 1 : 2], repeats[0:half:2], repeats[1 : half + 1 : 2]))
        both = np.concatenate([np.zeros((0, 2), np.int64), *[np.stack(s[:2], axis=1) for s in sides]])
        self.pairs, places = np.unique(both, axis=0, return_inverse=True)
        cuts = np.cumsum([len(s[0]) for s in sides])[:-1]
        self.sides = list(zip(sides, np.split(places.ravel(), cuts), strict=True)) if sides else []
        self.beat = np.ones(len(sides), np.int64)


class Block:
    """The postings of some documents, with the largest impact of each term and pair."""

    def __init__(self, batch: pa.RecordBatch, queries: Queries):
        self.ids = batch.column("doc_id").to_numpy()
        lists = batch.column("terms")
        terms, tf = lists.flatten().to_numpy(), batch.column("counts").flatten().to_numpy()
        docs = np.repeat(np.arange(len(self.ids)), lists.value_lengths().to_numpy())
        length = 75 + 25 * batch.column("n").to_numpy() * queries.n_documents // queries.n_terms
        impacts = queries.weights[terms] * (1_000_000_000 * tf // (1000 * tf + 12 * length[docs]))
        order = np.argsort(terms, kind="stable")
        self.docs, self.impacts = docs[order], impacts[order]
        n = len(queries.vocabulary)
        self.first = np.searchsorted(terms[order], np.arange(n + 2))
        self.most = np.array([self.impacts[a:b].max(initial=0) for a, b in zip(self.first[:-1], self.first[1:], strict=True)], np.int64)
        self.joint = self.most[queries.pairs].max(axis=1, initial=0)
        one = np.zeros(len(self.ids), np.int64)
        for k, (a, b) in enumerate(queries.pairs):
            (docs_a, impacts_a), (docs_b, impacts_b) = self.postings(a), self.postings(b)
            one[docs_a] = impacts_a
            met = one[docs_b]
            self.joint[k] = max(self.joint[k], (met + impacts_b)[met > 0].max(initial=0))
            one[docs_a] = 0

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        at = slice(self.first[term], self.first[term + 1])
        return self.docs[at], self.impacts[at]

    def search(self, sides: tuple, pairs: np.ndarray, beat: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the documents that reach the score to beat."""
        left, right, times_left, times_right = sides
        apart = times_left * self.most[left] + times_right * self.most[right]
        bounds = np.minimum(apart, np.maximum(times_left, times_right) * self.joint[pairs])
        order = np.argsort(bounds, kind="stable")
        reach = np.cumsum(bounds[order])
        needed = int(np.searchsorted(reach, beat))
        scores = np.zeros(len(self.ids), np.int64)
        for k in order[needed:]:
            for term, times in ((left[k], times_left[k]), (right[k], times_right[k])):
                docs, impacts = self.postings(term)
                scores[docs] += times * impacts
        found = np.flatnonzero(scores)
        for j in range(needed - 1, -1, -1):
            found = found[scores[found] + reach[j] >= beat]
            if not len(found):
                break
            k = order[j]
            for term, times in ((left[k], times_left[k]), (right[k], times_right[k])):
                docs, impacts = self.postings(term)
                if len(docs):
                    at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
                    scores[found] += np.where(docs[at] == found, times * impacts[at], 0)
        found = found[scores[found] >= beat]
        return scores[found], self.ids[found]


def _hashed_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        words = Words(texts, TERMS)
        offsets = pa.array(words.first - words.first[0], pa.int32())
        lists = pa.ListArray.from_arrays(offsets, pa.array(words.hashes().view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("item_id"), lists], ["item_id", "terms"])


def _counted_terms(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id``, number of terms ``n``, and the vocabulary's ``terms`` in each document with their ``counts``."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            done = 0
            for texts in text_groups(batch.column("text")):
                words = Words(texts, TERMS)
                hashes = words.hashes().view(np.int64)
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                lengths = np.diff(words.first)
                owner = np.repeat(np.arange(len(texts)), lengths)
                hit = known[place] == hashes
                keys, counts = np.unique(owner[hit] * len(known) + place[hit], return_counts=True)
                offsets = pa.array(np.searchsorted(keys, np.arange(len(texts) + 1) * len(known)), pa.int32())
                columns = [
                    batch.column("doc_id").slice(done, len(texts)).cast(pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.ListArray.from_arrays(offsets, pa.array(keys % len(known), pa.int64())),
                    pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64())),
                ]
                done += len(texts)
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "counts"])

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id long, n long, terms array<long>, counts array<long>")


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms, n = np.unique(batch.column("terms").flatten().to_numpy(), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.int64()), pa.array(n, pa.int64())], ["term", "df"])


def _best(counted: DataFrame, queries: Queries, top: int, id_type: str) -> DataFrame:
    """The ``top`` documents of each query by its place in ``queries``."""
    shared = counted.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        beat = queries.beat.copy()
        kept = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(beat)
        for batch in batches:
            block = Block(batch, queries)
            for i, (sides, pairs) in enumerate(queries.sides):
                scores, ids = block.search(sides, pairs, beat[i])
                if len(ids):
                    scores, ids = np.append(kept[i][0], scores), np.append(kept[i][1], ids)
                    best = np.lexsort((ids, -scores))[:top]
                    kept[i] = scores[best], ids[best]
                    if len(best) == top:
                        beat[i] = scores[best[-1]]
        places = np.repeat(np.arange(len(kept)), [len(ids) for _, ids in kept])
        scores, ids = (np.concatenate([np.zeros(0, np.int64), *[k[side] for k in kept]]) for side in (0, 1))
        columns = [pa.array(places, pa.int64()), queries.ids.take(pa.array(places)), pa.array(ids), pa.array(scores)]
        yield pa.RecordBatch.from_arrays(columns, ["query", "item_id", "doc_id", "score"])

    found = counted.mapInArrow(search, f"query long, item_id {id_type}, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top)


def search_documents(documents: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the best ``documents`` for the text of each item.

    Only A-Z are lower-cased; a term is known by a 64-bit hash. Scores above 0 count, equal ones by
    ascending ``doc_id``. A null or empty text has no terms, so such an item
    finds nothing. A document with a null ``doc_id`` counts in no way. Equal rows of
    ``items`` count once; an ``item_id`` with several texts gets a ranking for
    each. Other columns are ignored. The driver holds ``TERMS_AT_ONCE`` terms of
    the items at a time, and the documents are read once for each such part.
    """
    documents = documents.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    id_type = dict(items.dtypes)["item_id"]
    items = items.select("item_id", "text").distinct()
    items = materialise(items.mapInArrow(_hashed_terms, f"item_id {id_type}, terms array<long>"), "search-items")
    parts = math.ceil((items.agg(F.sum(F.size("terms"))).first()[0] or 1) / TERMS_AT_ONCE)
    results = []
    for part in range(parts):
        asked = items.where(F.pmod(F.xxhash64("terms"), F.lit(parts)) == part).toArrow().combine_chunks()
        ids = pa.chunked_array(asked.column("item_id")).combine_chunks()
        queries = Queries(ids, [np.array(t, np.int64) for t in asked.column("terms").to_pylist()])
        if not len(queries.vocabulary):
            continue
        counted = materialise(_counted_terms(documents, queries.vocabulary), "search-terms")
        totals = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        df = counted.mapInArrow(_frequencies, "term long, df long").groupBy("term").agg(F.sum("df"))
        queries.weigh(totals[0], max(totals[1] or 0, 1), dict(map(tuple, df.collect())))
        scouts = _best(counted.sample(SCOUTS, seed=1), queries, top, id_type).where(F.col("rank") == top)
        for row in scouts.collect():
            queries.beat[row["query"]] = row["score"]
        results.append(_best(counted, queries, top, id_type).select("item_id", "rank", "doc_id", "score"))
    if not results:
        return documents.sparkSession.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, results)
