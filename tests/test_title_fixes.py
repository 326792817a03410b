"""Title corrections on made-up titles."""

from stridelake.operators.title_fixes import title_fixes

#: Titles and what they become; null where no correction is due.
TITLES = {
    "S1/12 - 2/4 - Marathon - Long run": None,
    "s1/12 - 2/4 - Marathon": "S1/12 - 2/4 - Marathon",
    "S1/12-2/4-Marathon-Easy": "S1/12 - 2/4 - Marathon - Easy",
    "S1/12 \u2013 2/4 \u2014 Semi-marathon": "S1/12 - 2/4 - Semi-marathon",
    "  S1/12\u00a0-\u00a02/4 -   10 km  plan ": "S1/12 - 2/4 - 10 km  plan",
    "S1/12- 2/4 - - x": "S1/12 - 2/4 -  - x",
    "S1/12-2/4-": "S1/12 - 2/4 - ",
    "S1/12 - 2/4 - Re\u0301cup": "S1/12 - 2/4 - R\u00e9cup",
    "S1/12 - 2/4 - R\u00e9cup": None,
    "S1/12 2/4 - Marathon": None,
    "S1/12 - 2/4b - Marathon": None,
    "Morning run - easy": None,
    "": None,
    None: None,
}


def test_titles_are_corrected_once(spark):
    rows = spark.createDataFrame([(i, 7, name) for i, name in enumerate(TITLES)], "id long, athlete long, name string")
    fixes = title_fixes(rows)
    assert {r["name"]: r["new_name"] for r in fixes.collect()} == {name: new for name, new in TITLES.items() if new}
    assert title_fixes(fixes.selectExpr("id", "athlete", "new_name AS name")).count() == 0
