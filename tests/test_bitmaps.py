"""Counting and mining with bitmaps, against sets in plain Python."""

import itertools
import random

import numpy as np
import pytest
from orchard.operators import itemsets as its


def _entries(baskets):
    pairs = [(b, i) for b, items in baskets.items() for i in items]
    return np.array([b for b, _ in pairs], np.int64), np.array([i for _, i in pairs], np.int64)


@pytest.mark.parametrize(("block_entries", "at_once"), [(50, 3), (10**6, 10**6)])
def test_supports_over_many_blocks(spark, monkeypatch, block_entries, at_once):
    monkeypatch.setattr(its, "BLOCK_ENTRIES", block_entries)
    monkeypatch.setattr(its, "CANDIDATES_AT_ONCE", at_once)
    rng = random.Random(2)
    baskets = [(g, b, [rng.choice(range(8)) for _ in range(rng.randint(0, 9))]) for g in "xy" for b in range(60)]
    table = spark.createDataFrame(baskets, "segment string, basket_id long, items array<bigint>")
    sets = [list(s) for n in (1, 2, 4) for s in itertools.combinations(range(9), n)]
    asked = spark.createDataFrame([(g, s) for g in "xy" for s in [*sets, sets[0]]], "segment string, itemset array<bigint>")
    got = {(r["segment"], tuple(r["itemset"])): r["support"] for r in its.itemset_support(table, asked, ["segment"]).collect()}
    want = {(g, tuple(s)): sum(set(s) <= set(items) for h, _, items in baskets if h == g) for g in "xy" for s in sets}
    assert got == {k: n for k, n in want.items() if n}

    one = table.where("segment = 'x'").drop("segment")
    mined = {tuple(r["itemset"]): r["support"] for r in its.son_itemsets(one, 9, 2).collect()}
    assert mined == {tuple(r["itemset"]): r["support"] for r in its.frequent_itemsets(one, 9).collect()}
