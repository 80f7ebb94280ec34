"""Operators checked against brute force on random inputs built here."""

import itertools
import random

import numpy as np
import pytest

from orchard.functions.linkage import centroid_linkage
from orchard.operators import cluster as cl
from orchard.operators import itemsets as its


def brute_itemsets(baskets: dict[int, set[int]], s: int) -> dict[tuple, int]:
    items = sorted(set().union(*baskets.values())) if baskets else []
    out, size = {}, 1
    level = [(i,) for i in items]
    while level:
        nxt = []
        for c in level:
            n = sum(1 for b in baskets.values() if set(c) <= b)
            if n >= s:
                out[c] = n
                nxt.append(c)
        cand = {tuple(sorted(set(a) | set(b))) for a, b in itertools.combinations(nxt, 2)}
        level = sorted(c for c in cand if len(c) == size + 1)
        size += 1
    return out


def naive_linkage(ids, X, k):
    clusters = {int(i): [j] for j, i in enumerate(ids)}
    merges = []
    while len(clusters) > max(k, 1):
        keys = sorted(clusters)
        C = np.array([X[clusters[c]].mean(0) for c in keys])
        D = np.round(((C[:, None, :] - C[None, :, :]) ** 2).sum(-1), 9)
        iu = np.triu_indices(len(keys), 1)
        d = D[iu]
        sel = np.flatnonzero(d == d.min())
        a, b = sorted((keys[iu[0][t]], keys[iu[1][t]]) for t in sel)[0]
        clusters[a] += clusters.pop(b)
        merges.append((a, b, float(d.min()), len(clusters[a])))
    labels = {}
    for c, members in clusters.items():
        for j in members:
            labels[int(ids[j])] = c
    return labels, merges


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_miners_match_brute_force(spark, seed):
    rng = random.Random(seed)
    baskets = {b: {rng.choice([1, 1, 2, 3, 4, 5, 6, 7, 8]) for _ in range(rng.randint(1, 6))} for b in range(60)}
    baskets[60] = {1}  # a one-item basket
    df = spark.createDataFrame([(b, sorted(v)) for b, v in baskets.items()], "basket_id bigint, items array<bigint>")
    for s in (1, 3, 8, 61, 62):
        expected = brute_itemsets(baskets, s)
        for mined in (its.frequent_itemsets(df, s), its.levelwise_itemsets(df, s), its.son_itemsets(df, s, 3)):
            got = {tuple(r["itemset"]): r["support"] for r in mined.collect()}
            assert got == expected
        limited = {tuple(r["itemset"]): r["support"] for r in its.levelwise_itemsets(df, s, max_size=2).collect()}
        assert limited == {c: n for c, n in expected.items() if len(c) <= 2}


def _random_points(seed, n, dims=4):
    rng = np.random.default_rng(seed)
    X = np.round(rng.uniform(0, 3, size=(n, dims)), 1)
    X[5] = X[2]  # repeated coordinates under a new id
    X[9] = X[2]
    ids = rng.permutation(np.arange(1000, 1000 + 3 * n, 3))[:n]
    return ids, X


@pytest.mark.parametrize("seed", [4, 5])
def test_merge_kernel_matches_naive(seed):
    ids, X = _random_points(seed, 60)
    order = np.argsort(ids)
    labels, merges = naive_linkage(ids[order], X[order], 1)
    got_labels, got_merges = centroid_linkage(ids[order], np.ones(len(ids)), X[order], 1, history=True)
    assert len(got_merges) == len(merges)
    for g, m in zip(got_merges, merges):
        assert g[:2] == m[:2] and g[3] == m[3] and g[2] == pytest.approx(m[2])
    for k in (1, 3, 7, 59, 60, 80):
        expected, _ = naive_linkage(ids[order], X[order], k)
        got, _ = centroid_linkage(ids[order], np.ones(len(ids)), X[order], k)
        assert {int(i): int(c) for i, c in zip(ids[order], got)} == expected


def test_spark_agglomeration_matches_naive(spark):
    ids, X = _random_points(6, 40)
    rows = [(int(i), [float(v) for v in x], "ab"[int(i) % 2]) for i, x in zip(ids, X)]
    pts = spark.createDataFrame(rows, "point_id bigint, features array<double>, label string")
    order = np.argsort(ids)
    for k in (1, 4, 38, 39, 40):
        expected, _ = naive_linkage(ids[order], X[order], k)
        got = {r["point_id"]: r["cluster_id"] for r in cl.agglomerate(pts, k).collect()}
        assert got == expected, k


def test_agglomeration_of_many_vectors_is_exact(spark):
    X = np.random.default_rng(3).normal(size=(2300, 2))
    rows = [(i, [float(v) for v in x], "x") for i, x in enumerate(X)]
    pts = spark.createDataFrame(rows, "point_id bigint, features array<double>, label string")
    expected, _ = centroid_linkage(np.arange(len(X)), np.ones(len(X)), X, 400)
    got = {r["point_id"]: r["cluster_id"] for r in cl.agglomerate(pts, 400).collect()}
    assert got == dict(enumerate(expected.tolist()))


def test_closest_pair_matches_brute_force(spark):
    for seed in (7, 8):
        rng = np.random.default_rng(seed)
        X = np.round(rng.normal(size=(300, 4)), 2)
        rows = [(i, [float(v) for v in x], "x") for i, x in enumerate(X)]
        pts = spark.createDataFrame(rows, "point_id bigint, features array<double>, label string")
        d = np.round(((X[:, None] - X[None]) ** 2).sum(-1), 9)
        iu = np.triu_indices(len(X), 1)
        vals = d[iu]
        best = sorted((vals[t], iu[0][t], iu[1][t]) for t in np.flatnonzero(vals == vals.min()))[0]
        row = cl.closest_pair(pts).first()
        assert (row["left_id"], row["right_id"]) == (best[1], best[2])
        assert row["sq_dist"] == pytest.approx(best[0])


def test_summarized_clustering_recovers_separated_blobs(spark):
    rng = np.random.default_rng(9)
    centers = np.array([[0, 0, 0, 0], [10, 10, 10, 10], [20, 0, 20, 0]], dtype=float)
    rows = []
    for i in range(600):
        b = i % 3
        rows.append((i, [float(v) for v in centers[b] + rng.normal(scale=0.5, size=4)], str(b)))
    pts = spark.createDataFrame(rows, "point_id bigint, features array<double>, label string")
    got = cl.agglomerate_summarized(pts, 3, max_summaries=50).collect()
    assert {r["cluster_id"] for r in got} == {0, 1, 2}
    assert all(r["cluster_id"] == r["point_id"] % 3 for r in got)


def test_co_rated_counts_equal_pair_support(spark, sf0001):
    from pyspark.sql import functions as F

    from orchard.operators import baskets as bk
    from orchard.sources import tables

    pairs = bk.interactions(tables.movie_ratings(spark, sf0001))
    co = {r["movie_id"]: r["n_viewers"] for r in bk.co_rated_movies(pairs, 1).collect()}
    candidates = spark.createDataFrame([([1, m],) for m in co if m > 1] + [([m, 1],) for m in co if m < 1], "itemset array<bigint>")
    support = {tuple(r["itemset"]): r["support"] for r in its.itemset_support(bk.baskets_by_user(pairs), candidates).collect()}
    assert co and all(support[tuple(sorted((1, m)))] == n for m, n in co.items())
    assert bk.co_rated_movies(pairs, -5).count() == 0
    assert all(0 < r["share"] <= 1 for r in bk.co_rated_movies(pairs, 1).select(F.col("share")).collect())


def test_every_landed_line_is_accounted_for_once(spark, sf001):
    from orchard.sources import landed, tables

    lines = tables.landed_lines(spark, sf001)
    summary = landed.ingest_summary(lines).collect()
    assert all(r["n_lines"] == r["n_headers"] + r["n_valid"] + r["n_rejected"] for r in summary)
    valid = sum(reader(lines).count() for reader in landed.READERS.values())
    assert valid == sum(r["n_valid"] for r in summary)
    assert landed.quarantine_landed_lines(lines).count() == sum(r["n_rejected"] for r in summary)
    assert sum(r["n_lines"] for r in summary) == lines.count()


def test_grouped_support_keeps_groups_apart(spark):
    from orchard.operators.itemsets import itemset_support

    # The same basket id stands in two groups.
    rows = [("a", 1, [1, 2]), ("a", 2, [1, 2]), ("b", 1, [1, 2, 3])]
    baskets = spark.createDataFrame(rows, "g string, basket_id bigint, items array<bigint>")
    wanted = spark.createDataFrame([("a", [1, 2]), ("b", [1, 2])], "g string, itemset array<bigint>")
    got = {r["g"]: r["support"] for r in itemset_support(baskets, wanted, ["g"]).collect()}
    assert got == {"a": 2, "b": 1}


def test_distinct_viewer_estimates_are_close_for_every_movie(spark, sf001):
    from orchard.operators.sketches import approx_distinct_raters
    from orchard.sources.tables import movie_ratings

    pairs = movie_ratings(spark, sf001).select("user_id", "movie_id")
    true = {r[0]: r[1] for r in pairs.distinct().groupBy("movie_id").count().collect()}
    for r in approx_distinct_raters(pairs).collect():
        assert abs(r["approx_viewers"] - true[r["movie_id"]]) <= 0.05 * true[r["movie_id"]]
