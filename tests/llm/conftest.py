import os
import random

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
# Python workers import the library as the tests do.
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])

SYLLABLES = "ba ko ri tu mel san dor vi pe lo gra ten".split()


def prose(seed: int, words: int) -> str:
    """Made-up prose: words of random syllables in short sentences."""
    rng = random.Random(seed)
    text = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)]
    return " ".join(w.capitalize() if i % 9 == 0 else f"{w}." if i % 9 == 8 else w for i, w in enumerate(text))


@pytest.fixture(scope="session")
def odd_rows():
    """Documents with nulls, empty and very long texts, repeated rows and marks only."""
    return [
        (5, None), (3, ""), (9, "a"), (1, prose(1, 60)), (1, prose(1, 60)), (2, prose(1, 60)), (7, prose(2, 40_000)),
        (4, "Zoë  said:\n\n\"naïve\"\t42 \U0001f600 <|endoftext|> x"), (8, "... !! 12"), (None, prose(3, 20)), (6, "x" * 50_000),
    ]


@pytest.fixture(scope="session")
def odd(spark, odd_rows):
    """The odd documents, with extra columns named like results and intermediate columns."""
    rows = [(doc, text, "en", -1, "z") for doc, text in odd_rows]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_tokens int, id string").repartition(3)


@pytest.fixture(scope="session")
def empty(odd):
    return odd.where("false")
