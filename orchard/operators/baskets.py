"""Interactions, segments and baskets.

An interaction is a distinct (viewer, movie) pair: every rating event counts,
whatever its value, null included.  A basket is the set of movies of one viewer
(``baskets_by_user``) or, transposed, the set of viewers of one movie
(``baskets_by_item``); items are stored as an ascending distinct array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def interactions(events: DataFrame) -> DataFrame:
    """Distinct (user_id, movie_id) pairs of the rating events."""
    return events.select("user_id", "movie_id").distinct()


def segment_interactions(pairs: DataFrame, viewers: DataFrame, gender: str | Column) -> DataFrame:
    """Pairs whose viewer has a profile with exactly the given gender value.

    The comparison is exact: case and surrounding spaces matter, and a null
    gender matches nothing.  Viewers without a profile drop out.
    """
    cond = F.col("gender") == (gender if isinstance(gender, Column) else F.lit(gender))
    profiles = viewers.select("user_id", "gender").filter(cond)
    return pairs.join(profiles, "user_id").select("user_id", "movie_id", "gender")


def baskets_by_user(pairs: DataFrame) -> DataFrame:
    """One basket per viewer: the ascending distinct movies they rated."""
    return pairs.groupBy(F.col("user_id").alias("basket_id")).agg(
        F.array_sort(F.collect_set("movie_id")).alias("items")
    )


def baskets_by_item(pairs: DataFrame) -> DataFrame:
    """One basket per movie: the ascending distinct viewers who rated it."""
    return pairs.groupBy(F.col("movie_id").alias("basket_id")).agg(
        F.array_sort(F.collect_set("user_id")).alias("items")
    )


def basket_members(pairs: DataFrame, basket: str, item: str) -> DataFrame:
    """Long form of baskets, ``(basket_id, item)``, from distinct pairs; no basket is built."""
    return pairs.select(F.col(basket).alias("basket_id"), F.col(item).alias("item"))


def co_rated_movies(pairs: DataFrame, movie_id: int) -> DataFrame:
    """Movies sharing viewers with ``movie_id``: how many, and what share of its viewers.

    The viewer count of ``movie_id`` is one scalar aggregate; the co-rating
    counts are a semi-join of all pairs to those viewers and one aggregate.
    """
    raters = pairs.filter(F.col("movie_id") == movie_id).select("user_id").distinct()
    n_raters = raters.count()
    share = F.col("n_viewers") / F.lit(float(n_raters) if n_raters else None)
    return (
        pairs.join(raters, "user_id", "left_semi")
        .filter(F.col("movie_id") != movie_id)
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n_viewers"))
        .select("movie_id", "n_viewers", share.alias("share"))
    )
