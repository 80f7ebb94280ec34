"""Rating preparation: one rating per key, hold-out split and simple statistics.

Keys are ``(user_id, movie_id)``.  Raw rating events may contain exact re-sent
copies, re-ratings of a key and null ratings; :func:`clean_ratings` turns them
into one averaged rating per key, the table the recommenders train on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ["user_id", "movie_id"]


def clean_ratings(events: DataFrame) -> DataFrame:
    """One row per key with a non-null rating: the mean over its distinct events.

    Rows equal in every column count once.  The events are hash-partitioned
    on the key once; the de-duplication and the per-key mean then run in the
    same stage because that partitioning already clusters both groupings.
    """
    cols = events.columns
    rated = events.filter(F.col("rating").isNotNull()).repartition(*KEYS)
    distinct_rows = rated.select(*cols).distinct()
    return distinct_rows.groupBy(*KEYS).agg(
        F.avg("rating").alias("rating"), F.count(F.lit(1)).alias("n_events")
    )


def distinct_pairs(queries: DataFrame) -> DataFrame:
    """The distinct (user_id, movie_id) pairs of a query table."""
    return queries.select(*KEYS).distinct()


def holdout_train(ratings: DataFrame, queries: DataFrame) -> DataFrame:
    """Ratings whose key is not queried (an anti-join on both ids)."""
    return ratings.join(queries.select(*KEYS), KEYS, "left_anti").select(*KEYS, "rating")


def holdout_truth(ratings: DataFrame, queries: DataFrame) -> DataFrame:
    """Ratings whose key is queried; a repeated query still yields one row."""
    return ratings.join(queries.select(*KEYS), KEYS, "left_semi").select(*KEYS, "rating")


def distinct_ids(events: DataFrame, queries: DataFrame) -> DataFrame:
    """Distinct rated movies, rating viewers and queried movies, tagged by kind."""
    rated = events.filter(F.col("rating").isNotNull())
    parts = [
        rated.select(F.lit("rated_movie").alias("kind"), F.col("movie_id").alias("id")),
        rated.select(F.lit("rating_user").alias("kind"), F.col("user_id").alias("id")),
        queries.select(F.lit("queried_movie").alias("kind"), F.col("movie_id").alias("id")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.distinct()


def global_mean(train: DataFrame) -> DataFrame:
    """One row: the number of training keys and their mean rating."""
    return train.agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mu"))


def mean_rating(train: DataFrame) -> float | None:
    """The training mean as a Python scalar (a single aggregate, one value)."""
    return global_mean(train).first()["mu"]


def _bias(train: DataFrame, key: str, mu: float | None) -> DataFrame:
    mu_col = F.lit(mu).cast("double")
    return train.groupBy(key).agg(
        F.avg(F.col("rating") - mu_col).alias("bias"), F.count(F.lit(1)).alias("n")
    )


def user_bias(train: DataFrame, mu: float | None = None) -> DataFrame:
    """Each viewer's unregularised mean offset from the training mean."""
    return _bias(train, "user_id", mean_rating(train) if mu is None else mu)


def item_bias(train: DataFrame, mu: float | None = None) -> DataFrame:
    """Each movie's unregularised mean offset from the training mean."""
    return _bias(train, "movie_id", mean_rating(train) if mu is None else mu)


def item_vectors(train: DataFrame) -> DataFrame:
    """Each movie's sparse rating vector as a map from viewer to rating.

    This materialises a whole movie in one row, so it is meant for inspection
    and export; the recommenders work on the long (key, rating) form instead.
    """
    entries = F.array_sort(F.collect_list(F.struct("user_id", "rating")))
    return (
        train.filter(F.col("rating").isNotNull())
        .groupBy("movie_id")
        .agg(F.map_from_entries(entries).alias("ratings"))
    )


def user_histories(train: DataFrame) -> DataFrame:
    """The ascending distinct movies each viewer has a training rating for."""
    return (
        train.filter(F.col("rating").isNotNull())
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_set("movie_id")).alias("movies"))
    )


def center_ratings(train: DataFrame, by: str = "movie_id") -> DataFrame:
    """Subtract each group's mean rating from its ratings.

    The group means are an aggregate joined back, not a window: a window would
    put a very popular movie's ratings into one sorted task, while the
    aggregate combines map-side and the small means table can be broadcast.
    """
    means = train.groupBy(by).agg(F.avg("rating").alias("_mean"))
    return train.join(means, by).select(
        *[c for c in train.columns], (F.col("rating") - F.col("_mean")).alias("centered")
    )
