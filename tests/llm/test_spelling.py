"""Spelling variants, against all pairs of small made-up vocabularies."""

import random

import pytest

from orchard.llm import spelling


def _near(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


@pytest.mark.parametrize("letters", ["ab", "abcdé", "a"])
def test_near_words_match_all_pairs(spark, letters):
    rng = random.Random(len(letters))
    words = {"".join(rng.choice(letters) for _ in range(rng.randint(1, 9))) for _ in range(250)} | {"ab" * 60, "ab" * 59 + "a", ""}
    got = {(r["word"], r["near"]) for r in spelling.near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert got == {(a, b) for a in words for b in words if min(len(a), len(b)) >= 4 and _near(a, b)}


def test_variants_lead_to_their_most_common_form(spark):
    # Made-up misspellings: the chain recieveds -> recieved -> received, and a tie between two forms of "colouur".
    rows = [("received", 1000), ("recieved", 9), ("receivedd", 100), ("receiveddd", 20), ("colour", 50), ("coloour", 50), ("colouur", 10),
            ("colouur", 0), ("alone", 7), (None, 4), ("colouurs", 9)]
    got = {r["word"]: tuple(r)[1:] for r in spelling.group_variants(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert got == {
        "received": (None, "received", 1000, 1, None),
        "recieved": (None, "recieved", 9, 0, None),
        "receivedd": ("received", "received", 100, 2, 1000),
        "receiveddd": ("receivedd", "received", 20, 1, 100),
        "colour": (None, "colour", 50, 2, None),
        "coloour": (None, "coloour", 50, 2, None),
        "colouur": ("coloour", "coloour", 10, 3, 50),
        "colouurs": (None, "colouurs", 9, 1, None),
        "alone": (None, "alone", 7, 0, None),
    }


def test_counting_words(spark):
    texts = [(1, "Größe GRÖSSE größe, largest"), (2, None), (3, "LARGEST largest big big big"), (4, "")]
    runs = spelling.letter_runs(spark.createDataFrame(texts, "doc_id long, text string"), "[A-Za-zÀ-ÿ]+")
    assert runs.columns == ["doc_id", "run"]
    got = spelling.count_words(runs, min_chars=5, min_count=2, word="run").collect()
    assert sorted(map(tuple, got)) == [("größe", 2), ("largest", 3)]


def test_no_words(spark):
    assert not spelling.group_variants(spark.createDataFrame([], "word string, n long")).collect()
    with pytest.raises(ValueError):
        spelling.group_variants(spark.createDataFrame([], "word string, n long"), dominance=1)


def test_tables_of_words_are_never_broadcast(spark, monkeypatch):
    plans, store = [], spelling.stored

    def noted(df, name):
        plans.append(df._jdf.queryExecution().toString())
        return store(df, name)

    monkeypatch.setattr(spelling, "stored", noted)
    monkeypatch.setattr(spelling, "_BROADCAST_GRAMS", -1)
    words = spark.createDataFrame([("letter", 90), ("leter", 9), ("lettter", 1)], "word string, n long")
    noted(spelling.group_variants(words), "result")
    assert len(plans) > 3 and not [p for p in plans if "Broadcast" in p]
