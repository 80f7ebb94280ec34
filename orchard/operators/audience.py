"""Recommendations for viewers without ratings, from what viewers of like gender and age enjoyed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orchard.functions.parsing import trimmed

LIKED_FROM = 4.0
AGE_SPAN = 5


def _top(likes: DataFrame, group: list[str], n: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("n_likes"), "movie_id")
    return likes.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= n)


def recommend_to_new_viewers(ratings: DataFrame, viewers: DataFrame, new: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` movies that most peers of each new viewer like: ``user_id, movie_id, n_likes, rank``.

    ``ratings`` has one rating per viewer and movie, of which 4 and more are likes, and ``new`` the distinct ``user_id``
    of the new viewers.  Peers have the same gender, but for case and surrounding white space, and an age at most five
    years away.  For a new viewer without a profile, gender or age, everyone is a peer.  Ties go to the smaller movie id.

    Likes are counted once per gender, age and movie, and each count is added to the ages it reaches.  So lists are made
    per gender and age, a few hundred at most, and new viewers only look theirs up.
    """
    profiles = viewers.groupBy("user_id").agg(F.min(F.struct(F.upper(trimmed(F.col("gender"))).alias("gender"), "age")).alias("p")).select(
        "user_id", "p.gender", "p.age"
    )
    known = profiles.where("gender is not null and age is not null")
    likes = ratings.where(F.col("rating") >= LIKED_FROM).select("user_id", "movie_id")
    counted = likes.join(known, "user_id").groupBy("gender", "age", "movie_id").agg(F.count(F.lit(1)).alias("n"))
    reached = counted.withColumn("age", F.explode(F.sequence(F.col("age") - AGE_SPAN, F.col("age") + AGE_SPAN)))
    of_peers = _top(reached.groupBy("gender", "age", "movie_id").agg(F.sum("n").alias("n_likes")), ["gender", "age"], n)
    everyone = likes.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_likes")).orderBy(F.desc("n_likes"), "movie_id").limit(n)
    # The overall list has n rows, so it can be sent to all tasks.
    of_all = _top(everyone.withColumn("_all", F.lit(0)), ["_all"], n)

    columns = ["user_id", "movie_id", "n_likes", "rank"]
    matched = new.join(known, "user_id").join(of_peers, ["gender", "age"]).select(*columns)
    unknown = new.join(known, "user_id", "left_anti").withColumn("_all", F.lit(0))
    return matched.unionByName(unknown.join(F.broadcast(of_all), "_all").select(*columns))
