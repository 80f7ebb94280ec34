"""Association rules and the recommendations from them on a small worked case."""

import pytest

from orchard.operators.rules import recommend_by_rules
from orchard.plans.rules import basket_recommendation_job, movie_members, movie_rules

# Made-up viewings: viewers of 1 usually rated 2, and all viewers of 1 and 3 rated 2.
BASKETS = {1: [1, 2, 3], 2: [1, 2, 3], 3: [1, 2], 4: [1], 5: [2, 4], 6: [1, 3], 7: [5]}


@pytest.fixture()
def ratings(spark):
    rows = [(u, m) for u, movies in BASKETS.items() for m in movies]
    return spark.createDataFrame(rows + rows[:4], "user_id bigint, movie_id bigint")


def test_rules_of_a_worked_case(ratings):
    got = {(tuple(r["antecedent"]), r["consequent"]): (r["support"], round(r["confidence"], 6), round(r["lift"], 6))
           for r in movie_rules(movie_members(ratings), 2, 0.6).collect()}
    assert got == {
        ((1,), 2): (3, 0.6, 1.05), ((1,), 3): (3, 0.6, 1.4), ((2,), 1): (3, 0.75, 1.05), ((3,), 1): (3, 1.0, 1.4),
        ((3,), 2): (2, 0.666667, 1.166667), ((1, 2), 3): (2, 0.666667, 1.555556), ((1, 3), 2): (2, 0.666667, 1.166667),
        ((2, 3), 1): (2, 1.0, 1.4),
    }


def test_recommendations_of_a_worked_case(spark, ratings, scratch):
    rows = basket_recommendation_job(ratings, 2, 0.6, f"{scratch}/rules").collect()
    got = {(r["user_id"], r["rank"]): (r["movie_id"], round(r["score"], 6)) for r in rows}
    assert got == {(3, 1): (3, 0.666667), (4, 1): (2, 0.6), (4, 2): (3, 0.6), (5, 1): (1, 0.75), (6, 1): (2, 0.666667)}
    assert spark.read.parquet(f"{scratch}/rules").count() == 8


def test_no_rules_and_bad_arguments(ratings, scratch):
    members = movie_members(ratings)
    none = movie_rules(members, 7, 0.5)
    assert not none.collect() and not recommend_by_rules(members, none).collect()
    for support, confidence in ((0, 0.5), (2, 0), (2, 1.1)):
        with pytest.raises(ValueError):
            basket_recommendation_job(ratings, support, confidence, f"{scratch}/rules")
