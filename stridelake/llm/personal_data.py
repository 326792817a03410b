"""Personal data in texts: exact patterns, and what several weak labelers agree on.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone
numbers; these spans always stand. Looser patterns propose more: addresses
written out in words, phone numbers without a country code, names after a
title. Three labelers (a gazetteer, the words before the span and the marks
around it) vote on every span for or against, or abstain. Expectation-maximisation
weighs the labelers by how well they agree, without any labelled text: strict
spans are known to be right, and show how votes on right ones look. A
classifier trained on the outcome decides on the loose spans by their form and
by the word that introduces them.

Votes and forms are few-valued, so the whole corpus shrinks to one count for
each combination; these counts are all that the driver sees.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import materialise

KINDS = ("email", "ip", "card", "phone", "name")
STRICT_KINDS = KINDS[:4]

ADDRESS_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: National phone numbers, by groups of digits.
NATIONAL = (
    r"\(?0[0-9]{1,4}\)?[ /-][0-9]{3,4}[ -]?[0-9]{3,5}",  # area code with a leading zero
    r"0[1-9](?:[ .-][0-9]{2}){4}",  # pairs
    r"(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}",  # three, three and four
    r"[6-9][0-9]{2}(?:(?:[ .-][0-9]{3}){2}|(?:[ .-][0-9]{2}){3})",  # nine digits
)
#: Loose spans; every repeat is bounded, so long texts cost no more for a character than short ones.
LOOSE = {
    "email": re.compile(
        r"\b[\w.+-]{1,64}(?: ?[(\[]at[)\]] ?[\w-]{1,63}(?: ?(?:\.|[(\[]dot[)\]]) ?[\w-]{1,63}){1,4}| at [\w-]{1,63}(?: dot [\w-]{1,63}){1,4})"
    ),
    "phone": re.compile(rf"(?<![\w+.,/-])(?<![0-9] )(?:{'|'.join(NATIONAL)})(?![\w-]|[ .,][0-9])"),
    "name": re.compile(r"\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Monsieur|Madame|Señor|Señora)\.? [A-ZÀ-Þ][\w'-]{1,40}(?: [A-ZÀ-Þ][\w'-]{1,40})?"),
}

#: Common top-level domains, calling codes, card issuers' first digits and titles.
GAZETTEER = {
    "email": re.compile(r"(?:com|org|net|edu|gov|info|io|de|fr|es|uk|it|nl|eu|ch|at)$", re.I),
    "ip": re.compile(r"(?!0|10\.|127\.|255\.|192\.168\.)"),
    "card": re.compile(r"[3-6]"),
    "phone": re.compile(r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|\(?[02-9]"),
    "name": re.compile(r"(?:Dr|Prof|Mrs|Mr|Ms|Herr|Frau)\b"),
}
#: Words before a span that speak for personal data, and those right before it that speak against it.
FOR = re.compile(r"\b(call|tel|phone|fax|mobile|mail|e-?mail|contact|write|reach|card|visa|address|ip|dear|signed|telefon|kontakt|téléphone|teléfono|correo)\b", re.I)
AGAINST = re.compile(
    r"\b(version|page|isbn|issn|doi|figure|table|section|chapter|line|id|item|order|invoice|part|model|serial|total|population)\b\W*(?:(?:no|nr|number|code|id)\b\W*)?$", re.I
)
CONTEXT_CHARS = 30

FOUND = "array<struct<kind: string, start: long, end: long, strict: boolean, votes: string, form: string>>"


def _passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Address spans, leftmost first; each ``@`` is looked at once, however long the text."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(ADDRESS_CHARS))
        host = HOST.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
        free = host.end() if host else at + 1
        at = text.find("@", free)


def strict_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans of the strict patterns, by kind and place. Matches that fail their check are passed over."""
    if "@" in text:
        yield from (("email", a, b) for a, b in _emails(text))
    for found in IP.finditer(text):
        parts = [part.lstrip("0") for part in found[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            yield "ip", *found.span()
    for found in CARD.finditer(text):
        digits = found[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            yield "card", *found.span()
    if "+" in text:
        for found in PHONE.finditer(text):
            if 8 <= sum(c.isdigit() for c in found[0]) <= 15:
                yield "phone", *found.span()


def _introduced(before: str) -> str:
    """The vote of the words before a span, followed by the word that decides it."""
    against = AGAINST.search(before)
    if against:
        return "-" + against[1].lower()
    cues = FOR.findall(before)
    return "+" + cues[-1].lower() if cues else "0"


def _judged(text: str, kind: str, start: int, end: int, strict: bool) -> dict:
    """A span with its labelers' votes (``+``, ``-`` or ``0`` each) and its form."""
    span, before, after = text[start:end], text[max(0, start - CONTEXT_CHARS) : start], text[end : end + 1]
    known = GAZETTEER[kind]
    listed = "+" if (known.search(span) if kind == "email" else known.match(span)) else "-"
    cue = _introduced(before)
    whole = (not before or before[-1].isspace() or before[-1] in "(<\"':") and (not after or after.isspace() or after in ".,;:)>\"'")
    marks = "".join(sorted({c for c in span if c in " -.()/"}))
    groups = "" if strict or kind != "phone" else "-".join(str(len(g)) for g in re.findall("[0-9]+", span))
    form = "|".join([kind, str(min(9, (end - start) // 4)), marks, groups, listed, cue[0], cue[1:]])
    return {"kind": kind, "start": start, "end": end, "strict": strict, "votes": listed + cue[0] + ("+" if whole else "-"), "form": form}


def find_spans(text: str) -> list[dict]:
    """All strict spans of a text, and the loose ones that no strict one touches."""
    spans = [_judged(text, *span, True) for span in strict_spans(text)]
    taken = sorted((s["start"], s["end"]) for s in spans)
    starts, reach = [a for a, _ in taken], [0, *accumulate((b for _, b in taken), max)]
    for kind, pattern in LOOSE.items():
        for found in pattern.finditer(text):
            a, b = found.span()
            if reach[bisect_left(starts, b)] <= a:
                spans.append(_judged(text, kind, a, b, False))
    return sorted(spans, key=lambda s: (KINDS.index(s["kind"]), s["start"]))


def estimate(votes: list[str], strict: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that spans with these votes are personal data, by expectation-maximisation.

    Every labeler has its own rates of votes for true and for false spans. Strict
    spans are true throughout, and an abstention says nothing. Before the votes, a
    loose span is as likely true as false: a share estimated along with the rates could
    explain the same votes in many ways. The start is the majority vote.
    """
    table = np.array([["-0+".index(v) - 1 for v in row] for row in votes])
    true = np.where(strict, 1.0, 1 / (1 + np.exp(1.5 - 1.5 * table.sum(axis=1))))
    for _ in range(rounds):
        odds = np.zeros((2, len(votes)))
        for side, belief in enumerate((1 - true, true)):
            for labeler in table.T:
                against, favour = ((belief * counts)[labeler == v].sum() + 1 for v in (-1, 1))
                odds[side] += np.select([labeler < 0, labeler > 0], np.log(np.array([against, favour]) / (against + favour)))
        true = np.where(strict, 1.0, 1 / (1 + np.exp(np.clip(odds[0] - odds[1], -30, 30))))
    return true


def classify(forms: list[str], targets: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probabilities from a logistic regression on the traits of each form."""
    traits = [{f.split("|")[0], *(f"{f.split('|')[0]}{i}{part}" for i, part in enumerate(f.split("|")[1:]))} for f in forms]
    names = sorted(set().union(*traits))
    x = np.array([[name in t for name in names] for t in traits], float)
    weights, share = np.zeros(len(names)), counts / counts.sum()
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (share * (targets - p)) - 1e-4 * weights
        curve = (x.T * (share * p * (1 - p))) @ x + 1e-4 * np.eye(len(names))
        step = np.linalg.solve(curve, slope)
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return 1 / (1 + np.exp(-x @ weights))


def find_personal_data(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``documents`` without ``text`` but with ``found``: the personal data in each whole text.

    ``found`` lists kind, start, end (code points, end exclusive) and whether a
    strict pattern found it, by kind and start; it is empty for a null or empty
    text. Loose spans count from a probability of ``threshold``. All rows are
    kept; a column named ``found`` is replaced.
    """

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        fields = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("strict", pa.bool_()), ("votes", pa.string()), ("form", pa.string())]
        return pa.array([find_spans(text.as_py() or "") for text in texts], pa.list_(pa.struct(fields)))

    kept = [c for c in documents.columns if c not in ("text", "found")]
    judged = materialise(documents.select(*kept, find("text").alias("found")), "personal-data")
    patterns = judged.select(F.explode("found").alias("s")).groupBy("s.kind", "s.votes", "s.form", "s.strict").count().collect()
    accepted: list[str] = []
    if patterns:
        counts = np.array([r["count"] for r in patterns], float)
        true = estimate([r["votes"] for r in patterns], np.array([r["strict"] for r in patterns]), counts)
        likely = classify([r["form"] for r in patterns], true, counts)
        accepted = sorted({r["form"] for r, p in zip(patterns, likely, strict=True) if p >= threshold and not r["strict"]})
    good = F.array(*[F.lit(form) for form in accepted]).cast("array<string>")
    spans = F.filter("found", lambda s: s["strict"] | F.array_contains(good, s["form"]))
    return judged.select(*kept, F.transform(spans, _without_votes).alias("found"))


def _without_votes(span: Column) -> Column:
    return F.struct(*[span[name].alias(name) for name in ("kind", "start", "end", "strict")])


def span_list(found: Column, keep: Callable[[Column], Column]) -> Column:
    """``kind:start:end`` of the spans that ``keep`` chooses, joined by commas."""
    return F.array_join(F.transform(F.filter(found, keep), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
