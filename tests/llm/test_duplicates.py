"""Near-duplicate groups against all pairs, and recurring lines and benchmark texts on made-up rows."""

import random
import re

from stridelake.llm.benchmark_templates import benchmark_leaks
from stridelake.llm.line_templates import drop_recurring_lines
from stridelake.llm.near_duplicates import near_duplicate_groups

from .conftest import prose


def brute_force(rows):
    """Component of every id by comparing all pairs of shingle sets."""
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(upper))
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    comp = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(comp[a], comp[b]), min(comp[a], comp[b])
                comp = {d: new if c == old else c for d, c in comp.items()}
    return {doc: (len(sets[doc]), comp[doc]) for doc in sets}


def edited(text, changes, rng):
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_equal_brute_force(spark):
    rng = random.Random(4)
    rows = []
    for base in range(40):
        text = prose(base, rng.choice([3, 6, 9, 10, 14, 40, 120, 400]))
        rows += [edited(text, rng.randrange(5), rng) for _ in range(rng.choice([1, 2, 12]))]
        words = text.split(" ")
        rows += [" ".join(words[: len(words) - cut]) for cut in (1, 2, len(words) // 6)]
    rows = list(enumerate(rng.sample(rows, len(rows))))
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute_force(rows)


def test_groups_of_odd_rows(odd, odd_rows, empty):
    got = near_duplicate_groups(odd).collect()
    assert len(got) == len(odd_rows)
    want = brute_force([r for r in odd_rows if r[0] is not None])
    assert all((r["n_shingles"], r["component_id"]) == want[r["doc_id"]] for r in got if r["doc_id"] is not None)
    assert [r["component_id"] for r in got if r["doc_id"] is None] == [None]
    assert near_duplicate_groups(empty).count() == 0


def test_recurring_lines_stay_with_the_first_document(spark, odd, odd_rows, empty):
    shared = "Report {} was written by the night shift at {} and sent to all"
    rows = [(i, f"{prose(i, 12)}\n{shared.format(i * 7, f'{i}:30')}\n{prose(50 + i, 12)}") for i in range(4)]
    got = {r["doc_id"]: r for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0]["text"] == rows[0][1]
    assert all(got[i]["text"] == f"{prose(i, 12)}\n{prose(50 + i, 12)}" for i in (1, 2, 3))
    assert [(got[i]["n_recurring"], got[i]["n_dropped"]) for i in range(4)] == [(1, 0), (1, 1), (1, 1), (1, 1)]
    left = drop_recurring_lines(odd).collect()
    assert len(left) == len(odd_rows)
    assert {r["doc_id"] for r in left if r["n_dropped"]} == {2}
    assert drop_recurring_lines(empty).count() == 0


def dropped(spark, texts):
    """Ids of the documents that lose a line."""
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["doc_id"] for r in drop_recurring_lines(rows).orderBy("doc_id").collect() if r["n_dropped"]]


def test_short_lines_recur_too(spark):
    texts = [f"{prose(i, 12)}\n\n{'All rights reserved.' if i < 4 else 'Seen twice.'}" for i in range(6)]
    assert dropped(spark, texts) == [1, 2, 3]


def test_fields_of_digits_and_of_words(spark):
    def among_prose(lines):
        return [f"{prose(i, 12)}\n{line}" for i, line in enumerate(lines)]

    assert dropped(spark, among_prose(["Viewed 1,234 times today", "Viewed 56 times today", "Viewed a7-x times today"])) == [1, 2]
    assert dropped(spark, among_prose(["Posted by Anna Smith", "Posted by Ben Jones", "Posted by Anna Brown", "Posted by Zoe Hill"])) == [1, 2, 3]
    long = "This notice was sent by {} to all members of {} last week"
    assert dropped(spark, among_prose([long.format(*x) for x in (("Anna", "Rome"), ("Ben", "Oslo"), ("Zoe", "Bern"))])) == [1, 2]
    assert dropped(spark, among_prose(["1 2 3 4", "5 6 7 8", "9 8 7 6"])) == []
    begun = ["We went " + prose(90 + i, 2 + i // 3 * 3) for i in range(24)]  # prose that begins alike, at many lengths
    assert dropped(spark, among_prose(begun)) == []


def test_names_of_any_length_and_lines_that_differ_in_meaning(spark):
    names = "Anna Ben Zoe Kim Lou Max Ida Tom Eva Jan".split()
    changed = [f"{prose(i, 12)}\nThis page was last changed by {' '.join(names[i % 6 : i % 6 + 1 + i % 5])}" for i in range(30)]
    assert dropped(spark, changed) == list(range(5, 30))  # one line of each of the five lengths stays
    said = "The man from the old town was clearly {} guilty today"
    assert dropped(spark, [f"{prose(i, 12)}\n{said.format(word)}" for i, word in enumerate(["not", "found"])]) == []


def test_many_recurring_lines_leave_the_others_in_order(spark):
    page = [f"{prose(i, 6)} end" for i in range(3_000)]
    own = [f"{prose(9_000 + i, 7)} own" for i in range(50)]
    mixed = [line for i, line in enumerate(page) for line in ([own[i // 60], "", line] if i % 60 == 0 else [line])]
    rows = spark.createDataFrame([(1, "\n".join(page)), (2, "\n".join(mixed))], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in drop_recurring_lines(rows).collect()}
    assert got == {1: "\n".join(page), 2: "\n".join(x for line in own for x in (line, ""))}


def test_reparameterised_questions_are_found(spark, odd, empty):
    item = "Anna walks 12 km to school with her brother and then 5 km back. How far does Anna walk in all?"
    texts = {
        1: f"{prose(1, 30)} {item} {prose(2, 30)}",
        2: f"{prose(3, 30)} {item.replace('Anna', 'Ben').replace('12', '31')} {prose(4, 30)}",
        3: f"{prose(5, 30)} {item.replace('Anna', 'Ben', 1)} {prose(6, 30)}",
        4: prose(7, 90),
    }
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, item), (0, item), (1, None), (2, "too short")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["verbatim"] for r in benchmark_leaks(documents, benchmark).collect()}
    assert got == {(1, 0): True, (2, 0): False}  # in document 3 the same name has two values
    assert benchmark_leaks(odd, benchmark).count() == benchmark_leaks(empty, benchmark).count() == 0
    assert benchmark_leaks(documents, benchmark.where("false")).count() == 0


def test_new_values_of_other_lengths_and_short_items(spark):
    walk = "Anna walks 12 km to school with her brother and then 5 km back. How far does Anna walk in all?"
    half = "the old baker sells seven loaves every single morning before noon but none after lunch today"
    parts = [prose(60 + i, 11).lower() for i in range(4)]
    items = [(0, walk), (4, " 12 ".join(parts)), (1, "What is 17 + 25?"), (2, "Anna, Ben, Carl, Dora, Emil, Fritz, Gina, Hugo, Ida"), (3, half)]
    texts = [
        walk.replace("12", "1.5").replace(" 5 ", " 2.5 "),
        walk.replace("Anna", "Mary Ann").replace("12", "1,200"),
        " about a dozen ".join(parts),
        items[2][1], items[3][1], " ".join(half.split()[:8]), "What is 17 + 26?", f"Question {walk.replace('Anna', 'Ben')}",
    ]
    rows = [(i, f"{prose(i, 30)} so {text} {prose(40 + i, 30)}") for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["verbatim"] for r in benchmark_leaks(documents, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert got == {(0, 0): False, (1, 0): False, (2, 4): False, (3, 1): True, (4, 2): True, (5, 3): True, (7, 0): False}


def test_tiny_items_leak_only_as_a_whole_text(spark):
    documents = spark.createDataFrame([(1, "The end of 12 days"), (2, "the!"), (3, "12"), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "The"), (2, "12"), (3, "end of"), (4, "")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(documents, items).collect()} == {(2, 1), (3, 2)}
