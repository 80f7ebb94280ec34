"""Ranked lexical search, against scores worked out for every made-up document."""

import math
import random
import re
from collections import Counter

import pytest

from orchard.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _ranked(docs, items, k):
    counts = [(i, Counter(_terms(t))) for i, t in docs if i is not None and _terms(t)]
    n, length = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = set()
    for item, text in items:
        found = []
        for i, c in counts:
            m = 75 + 25 * sum(c.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in _terms(text) if c[t])
            if score > 0:
                found.append((-score, i))
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(found)[:k], 1)}
    return out


@pytest.mark.parametrize(("range_docs", "shard_terms", "items_at_once"), [(4096, 10**6, 100), (8, 2000, 7)])
def test_ranks_match_brute_force(spark, range_docs, shard_terms, items_at_once):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(150)] + ["É", "é", "ß7", "日本", "Word", "word"]
    draw = lambda n: " ".join(vocabulary[min(int(rng.expovariate(0.04)), len(vocabulary) - 1)] for _ in range(n))
    docs = [(i * 37 % 1009, draw(rng.randint(0, 60))) for i in range(400)]
    docs += [(2000 + i, docs[3][1]) for i in range(30)]
    docs += [(3000, None), (3001, ""), (3002, "-- !"), (None, draw(20)), (3003, "w3 " * 5000)]
    items = [(i, draw(rng.randint(1, 40))) for i in range(20)] + [(20, None), (21, "nowhere"), (22, "w1 w1 w1 w90"), (23, "?")]
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, term string, shard int")
    asked = spark.createDataFrame([*items, items[2], (None, "w1")], "item_id long, text string")
    got = lexical.rank_documents(table, asked, k=6, shard_terms=shard_terms, items_at_once=items_at_once, range_docs=range_docs).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == _ranked(docs, items, 6)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert not lexical.rank_documents(none, items).collect()
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert not lexical.rank_documents(some, items.where("item_id < 0")).collect()
