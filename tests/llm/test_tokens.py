"""Token files and counts against the tokenizer library applied to whole texts."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stridelake.llm.token_counts import count_tokens
from stridelake.llm.token_files import pack, read_token_ids, unpack, write_token_ids
from stridelake.llm.tokenizer import _Words

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=400))
@settings(deadline=None)
def test_packed_ids_come_back(ids):
    ids = np.array(ids, np.uint32)
    assert (unpack(pack(ids)) == ids).all()


@pytest.mark.parametrize("name", FILES)
def test_remembered_words_give_the_library_ids(name, odd_rows):
    with open(path(name), "rb") as file:
        words = _Words(file.read())
    library = Tokenizer.from_file(path(name))
    texts = [text or "" for _, text in odd_rows] + [
        " a", "a ", "a  b", "a\n b", "it's 'a", "A\x1cb c", "é x", "İstanbul x", "a b c", "don't.\nNow 1,2 ok...", "\n", "µ ªº ß.",
    ]
    for text in texts:
        assert words.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids, text[:40]


@pytest.mark.parametrize("name", FILES)
def test_texts_encoded_together_keep_their_own_ids(name, odd_rows):
    with open(path(name), "rb") as file:
        words = _Words(file.read())
    texts = ["", "The end.", *[text or "" for _, text in odd_rows], "a\nb, c", " the", "Ünder the\nÉnd, x!", ""]
    want = [e.ids for e in Tokenizer.from_file(path(name)).encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in words.encode(texts)] == want
    assert words.encode([]) == []


def test_a_word_is_remembered_once_whatever_stands_around_it():
    with open(path(FILES[0]), "rb") as file:
        words = _Words(file.read())
    words.encode(["x the The the. the,\nthe THE"])
    assert list(words.words) == ["the"]


def test_very_long_words_are_encoded_but_not_remembered():
    with open(path(FILES[0]), "rb") as file:
        words = _Words(file.read())
    text = "x the " + "y" * 1_000
    assert words.encode([text])[0].tolist() == words.library.encode(text, add_special_tokens=False).ids
    assert list(words.words) == ["the"]


def test_token_files_round_trip(spark, odd, odd_rows, scratch):
    write_token_ids(odd, f"{scratch}/ids", path(FILES[0]), 1)
    got = read_token_ids(spark, f"{scratch}/ids").orderBy("start").collect()
    library = Tokenizer.from_file(path(FILES[0]))
    want = sorted((doc is not None, doc or 0, text or "") for doc, text in odd_rows)
    assert [r["doc_id"] for r in got] == [doc if known else None for known, doc, _ in want]
    start = 0
    for row, (_, _, text) in zip(got, want, strict=True):
        ids = [*library.encode(text, add_special_tokens=False).ids, 1]
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        start += len(ids)


def test_empty_table_gives_empty_token_files(spark, empty, scratch):
    write_token_ids(empty, f"{scratch}/ids", path(FILES[0]), 1)
    assert read_token_ids(spark, f"{scratch}/ids").count() == 0


def test_counts_come_from_the_cache_once_known(spark, odd, odd_rows, empty, scratch):
    library = Tokenizer.from_file(path(FILES[1]))
    want = sorted((doc or -1, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for doc, t in odd_rows)
    for _ in range(2):
        counted = count_tokens(odd, f"{scratch}/cache", path(FILES[1]))
        assert sorted((r["doc_id"] or -1, r["n_bytes"], r["n_tokens"]) for r in counted.collect()) == want
        assert spark.read.parquet(f"{scratch}/cache").count() == len({t or "" for _, t in odd_rows})
    assert count_tokens(empty, f"{scratch}/cache", path(FILES[1])).count() == 0


def test_sentencepiece_counts(spark, odd, odd_rows, scratch):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    counted = count_tokens(odd, f"{scratch}/cache", path("piece_bpe_32k.model"))
    assert sorted(r["n_tokens"] for r in counted.collect()) == sorted(len(library.encode(t or "")) for _, t in odd_rows)
