"""Languages, personal data, fingerprints, shards and mixtures on small made-up rows."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from stridelake.llm.hash_shards import shard_documents
from stridelake.llm.language_crf import fit_languages, label_languages
from stridelake.llm.neighbours import with_next
from stridelake.llm.personal_data import find_personal_data, strict_spans
from stridelake.llm.soft_mixture import HEADROOM, domain_posteriors, fit_rates
from stridelake.llm.version_sketch import fingerprint, likeness, part_digests

from .conftest import prose


def test_languages_on_held_out_texts(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    labelled = label_languages(documents.where(held_out), fit_languages(documents.where(~held_out)))
    assert labelled.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_languages_of_odd_rows(odd, odd_rows, empty):
    model = fit_languages(odd)
    got = label_languages(odd, model).collect()
    assert len(got) == len(odd_rows)
    assert all((r["lang_pred"] == "und") == (not re.search(r"[^\W\d_]", r["text"] or "")) and 0 <= r["score"] <= 1 for r in got)
    assert label_languages(empty, model).count() == 0
    assert {r["lang_pred"] for r in label_languages(odd, fit_languages(empty)).collect()} == {"und"}


# Invented addresses and numbers; none belongs to a person.
PRIVATE = [
    "a@b.c_d@e.f x@y @q.r z@@k.l", "1.2.3.4.5.6.7.8 300.1.1.1 0001.2.3.4", "4539 1488 0343 6467 and 4539148803436468 79927398713",
    "+1 (974) 555-3436. +12 +49 30 1234567-", "9" * 5000 + " a" * 3000, "@" * 3000, "+1" * 2000,
]


def test_strict_spans_equal_plain_patterns():
    def luhn(s):
        digits = [int(c) for c in s if c.isdigit()][::-1]
        return 16 <= len(digits) <= 19 and sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0

    plain = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", luhn),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= sum(c.isdigit() for c in s) <= 15),
    ]
    for text in PRIVATE:
        assert list(strict_spans(text)) == [(k, *m.span()) for k, p, good in plain for m in re.finditer(p, text) if good(m[0])], text[:40]


def test_personal_data_of_odd_rows(spark, odd, odd_rows, empty):
    assert find_personal_data(odd).count() == len(odd_rows)
    assert find_personal_data(empty).count() == 0
    found = find_personal_data(spark.createDataFrame([(0, "mail me: jo.do@post.example.com now")], "doc_id long, text string")).first()["found"]
    assert [(s["kind"], s["start"], s["end"]) for s in found] == [("email", 9, 31)]


def test_context_decides_on_loose_spans(spark):
    # Invented numbers and addresses.
    digits = [f"{i % 10}{(i * 7) % 10}{(i * 3) % 10}" for i in range(60)]
    rows = [(i, f"Please call +49 30 1234{d} or write to a{d}@post.example.com soon") for i, d in enumerate(digits)]
    rows += [(100 + i, f"You can call me on 0123 456 7{d} at night") for i, d in enumerate(digits)]
    rows += [(200 + i, f"We sent order no 0123 456 7{d} last week") for i, d in enumerate(digits)]
    rows += [(300, "call (555) 123-4567"), (301, "phone 612 345 678"), (302, "telefon 01 23 45 67 89"), (303, "mail jo at example dot com"), (304, "tel 1 612 345 678 900")]
    found = {r["doc_id"]: [(s["kind"], s["strict"]) for s in r["found"]] for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i] == [("email", True), ("phone", True)] for i in range(60))
    assert all(found[100 + i] == [("phone", False)] and found[200 + i] == [] for i in range(60))
    assert [found[300 + i] for i in range(5)] == [[("phone", False)]] * 3 + [[("email", False)], []]


def test_likeness_equals_set_overlap(spark):
    texts = [prose(1, 300), prose(1, 300) + " " + prose(2, 40), prose(3, 5), "", prose(4, 20_000), prose(4, 20_000)[:60_000]]
    pairs = spark.createDataFrame([(a, b) for a in texts for b in texts], "a string, b string")
    rows = pairs.select(part_digests(F.col("a")).alias("a"), part_digests(F.col("b")).alias("b")).select(
        "a", "b", likeness("a", "b").alias("near"), (fingerprint("a") == fingerprint("b")).alias("equal")
    )
    for row in rows.collect():
        a, b = set(row["a"]), set(row["b"])
        assert row["near"] == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)
        assert row["equal"] == (a == b)


def test_next_row_wraps_around(spark, odd, empty):
    rows = spark.createDataFrame([(i * i, f"t{i}") for i in range(300)], "doc_id long, text string").repartition(7)
    got = {r["text"]: r["next_text"] for r in with_next(rows, "doc_id", "text").collect()}
    assert got == {f"t{i}": f"t{(i + 1) % 300}" for i in range(300)}
    assert with_next(rows.where("doc_id = 4"), "doc_id", "text").where("text = next_text").count() == 1
    assert with_next(odd, "doc_id", "text").count() == odd.count()
    assert with_next(empty, "doc_id", "text").count() == 0


def test_shards_keep_their_limit(spark, odd, odd_rows, empty):
    rows = [(i, "x" * (i % 90)) for i in range(3_000)] + [(7, "y" * 50)] * 900
    got = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 5_000).collect()
    sizes = {}
    for r in got:
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + r["n_bytes"]
    assert len(got) == len(rows) and max(sizes.values()) <= 5_000 and sizes == {r["shard"]: r["shard_bytes"] for r in got}
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)
    assert shard_documents(odd, 1_000).count() == len(odd_rows)
    assert shard_documents(empty, 1_000).count() == 0


def test_mixture_meets_its_targets(spark, odd, odd_rows, empty):
    rows = [(i, (prose(i, 60) if i % 4 else "| 1 | 2 " * 30), "prose" if i % 4 else "table") for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    posteriors, domains = domain_posteriors(documents.drop("domain"), documents.where("doc_id < 200"))
    mixed = fit_rates(posteriors, domains, {"prose": 0.5, "table": 0.5})
    share = F.sum(F.col("tokens") * F.col("rate") * F.col("posteriors")[0]) / F.sum(F.col("tokens") * F.col("rate"))
    assert mixed.agg(share).first()[0] == pytest.approx(0.5, abs=0.02)
    alone, names = domain_posteriors(odd, documents.where("doc_id = 1"))
    assert names == ["prose"] and fit_rates(alone, names, {"prose": 1.0}).count() == len(odd_rows)
    few, names = domain_posteriors(empty, documents)
    assert fit_rates(few, names, {"prose": 1.0}).count() == 0


def test_a_filter_on_the_language_labels_each_text_once(odd):
    plan = label_languages(odd, fit_languages(odd)).where("lang_pred != 'und'")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_mixture_without_wanted_domains_uses_every_document_once(spark):
    rows = spark.createDataFrame([(1, 5.0, [1.0])], "doc_id long, tokens double, posteriors array<double>")
    assert fit_rates(rows, ["toxic"], {}).first()["rate"] == 1.0


def test_rates_are_the_least_squares_solution(spark):
    rng = np.random.default_rng(3)
    posteriors, tokens = rng.dirichlet([0.5, 0.7, 0.2], 300), rng.integers(1, 500, 300).astype(float)
    rows = spark.createDataFrame([(t, p.tolist()) for t, p in zip(tokens.tolist(), posteriors, strict=True)], "tokens double, posteriors array<double>")
    found = np.array([r["rate"] for r in fit_rates(rows, ["good", "plain", "toxic"], {"good": 0.85, "plain": 0.15}, ease=0.01).collect()])
    # The same problem by many plain steps.
    start = tokens @ posteriors
    wanted = np.array([0.85, 0.15, 0]) * HEADROOM * max(start[0] / 0.85, start[1] / 0.15)
    rate = np.ones(300)
    for _ in range(50_000):
        rate = np.maximum(0, rate - 0.9 * (posteriors @ ((rate * tokens @ posteriors - wanted) / start) + 0.01 * (rate - 1)))
    assert np.abs(found - rate).max() < 1e-3
    shares = found * tokens @ posteriors / (found * tokens).sum()
    assert abs(shares[0] - 0.85) < 0.05 and shares[2] < 0.03
