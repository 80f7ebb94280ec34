"""ALS checks on a planted low-rank matrix built here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from orchard.operators import recommend as rc


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(3)
    users, movies = 60, 40
    u = rng.normal(size=(users, 2))
    m = rng.normal(size=(movies, 2))
    rows = []
    for i in range(users):
        for j in range(movies):
            if rng.random() < 0.6:
                # Large ids on purpose: they do not fit in 32 bits.
                rows.append((10_000_000_000 + i, 7_000_000_000 + j, float(3 + u[i] @ m[j])))
    return spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")


def test_factors_predictions_and_cold_starts(spark, planted):
    model = rc.als_fit(planted, rank=4, iterations=15, reg=0.01)
    factors = model.factors()
    assert factors.filter(F.size("features") != 4).count() == 0
    assert factors.filter(F.col("side") == "user").count() == planted.select("user_id").distinct().count()
    queries = spark.createDataFrame(
        [(10_000_000_000, 7_000_000_001), (99, 7_000_000_001), (10_000_000_000, 99), (99, 99)],
        "user_id bigint, movie_id bigint",
    )
    got = rc.als_predict(model, queries).collect()
    assert [(r["user_id"], r["movie_id"]) for r in got] == [(10_000_000_000, 7_000_000_001)]
    uf = {r["id"]: r["features"] for r in factors.filter(F.col("side") == "user").collect()}
    mf = {r["id"]: r["features"] for r in factors.filter(F.col("side") == "movie").collect()}
    expected = float(np.dot(uf[10_000_000_000], mf[7_000_000_001]))
    assert got[0]["prediction"] == pytest.approx(expected, rel=1e-5)
    again = rc.als_predict(rc.als_fit(planted, rank=4, iterations=15, reg=0.01), queries).first()
    assert again["prediction"] == got[0]["prediction"]


def test_planted_matrix_is_recovered(spark, planted):
    train, truth = planted.randomSplit([0.8, 0.2], seed=5)
    row = rc.factor_recovery(train, truth, rank=4, iterations=15, reg=0.01, min_keys=5).first()
    assert row["n"] > 0
    assert row["rmse"] <= 0.5 * row["mean_rmse"]


def test_top_n_skips_rated_movies(spark, planted):
    model = rc.als_fit(planted, rank=4, iterations=10, reg=0.01)
    top = rc.als_top_n(model, planted, 5)
    assert top.join(planted, ["user_id", "movie_id"], "left_semi").count() == 0
    unrated = planted.select("user_id").distinct().crossJoin(planted.select("movie_id").distinct()).join(
        planted, ["user_id", "movie_id"], "left_anti"
    )
    want = unrated.groupBy("user_id").count().select("user_id", F.least(F.col("count"), F.lit(5)).alias("k"))
    have = top.groupBy("user_id").count()
    assert want.join(have, "user_id", "left").filter(F.col("k") != F.coalesce("count", F.lit(0))).count() == 0


def test_top_lists_match_brute_force_with_ties(spark):
    # Movies 100 to 139 have one viewer each with equal ratings, so their factors are equal.
    rows = [(u, m, float(1 + (u * m) % 5)) for u in range(12) for m in range(30) if (u + m) % 3]
    rows += [(3, m, 5.0) for m in range(100, 140)]
    # Viewer 20 only rated 0, so all movies tie, and viewer 21 rated everything.
    rows += [(20, 4, 0.0)] + [(21, m, 3.0) for m in [*range(30), *range(100, 140)]]
    train = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")
    model = rc.als_fit(train, rank=4, iterations=3)
    factors = model.factors().collect()
    users = {r["id"]: r["features"] for r in factors if r["side"] == "user"}
    movies = {r["id"]: r["features"] for r in factors if r["side"] == "movie"}
    rated = {(u, m) for u, m, _ in rows}
    got = {}
    for r in rc.als_top_n(model, train, 10).collect():
        got.setdefault(r["user_id"], {})[r["rank"]] = r["movie_id"]
    assert 21 not in got and list(got[20].values()) == [0, 1, 2, 3, 5, 6, 7, 8, 9, 10]
    for u, f in users.items():
        scored = sorted((-sum(float(a) * float(b) for a, b in zip(f, g)), m) for m, g in movies.items() if (u, m) not in rated)
        assert [m for _, m in sorted(got.get(u, {}).items())] == [m for _, m in scored[:10]]
