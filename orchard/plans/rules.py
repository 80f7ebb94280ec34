"""Jobs that suggest movies from what viewers rated together, one after another, or in the same age group."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from orchard.operators import baskets as bk
from orchard.operators import itemsets as its
from orchard.operators import ratings as rt
from orchard.operators import rules as rl
from orchard.operators.audience import recommend_to_new_viewers
from orchard.operators.sequences import movie_sequences
from orchard.plans.itemsets import support_for
from orchard.session import job_folder
from orchard.sources import tables

MIN_CONFIDENCE = 0.3


def movie_members(ratings: DataFrame) -> DataFrame:
    """Distinct (viewer, movie) entries of the viewers' baskets."""
    return bk.basket_members(bk.interactions(ratings), "user_id", "movie_id")


def movie_rules(members: DataFrame, min_support: int, min_confidence: float) -> DataFrame:
    """Association rules of the baskets at an absolute support and a confidence."""
    rl._check_confidence(min_confidence)
    found = its.frequent_itemsets(its.frequent_baskets(members, min_support), min_support).persist(StorageLevel.MEMORY_AND_DISK)
    return rl.association_rules(found, members.select("basket_id").distinct().count(), min_confidence)


def basket_recommendation_job(ratings: DataFrame, min_support: int, min_confidence: float, rules_path: str, n: int = 10) -> DataFrame:
    """Write the rules table at ``rules_path`` and recommend ``n`` unrated movies to every viewer that a rule applies to."""
    members = movie_members(ratings).persist(StorageLevel.MEMORY_AND_DISK)
    movie_rules(members, min_support, min_confidence).write.mode("overwrite").parquet(rules_path)
    return rl.recommend_by_rules(members, ratings.sparkSession.read.parquet(rules_path), n)


def _support(ratings: DataFrame) -> int:
    return support_for(ratings.select("user_id").distinct().count())


def run_movie_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = tables.movie_ratings(spark, data_dir)
    return movie_rules(movie_members(ratings).persist(StorageLevel.MEMORY_AND_DISK), _support(ratings), MIN_CONFIDENCE)


def run_basket_recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = tables.movie_ratings(spark, data_dir)
    return basket_recommendation_job(ratings, _support(ratings), MIN_CONFIDENCE, f"{job_folder(spark, 'rules')}/rules")


def movie_sequences_job(ratings: DataFrame, min_support: int, sequences_path: str) -> DataFrame:
    """Write the table of frequent viewing orders at ``sequences_path`` and return it."""
    movie_sequences(ratings, min_support).write.mode("overwrite").parquet(sequences_path)
    return ratings.sparkSession.read.parquet(sequences_path)


def run_movie_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = tables.movie_ratings(spark, data_dir)
    return movie_sequences_job(ratings, _support(ratings), f"{job_folder(spark, 'sequences')}/sequences")


def run_new_viewer_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten movies for every viewer with a profile or a query but no rating."""
    rated = rt.clean_ratings(tables.movie_ratings(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    viewers = tables.viewers(spark, data_dir)
    known = viewers.select("user_id").union(tables.rating_queries(spark, data_dir).select("user_id")).distinct()
    return recommend_to_new_viewers(rated, viewers, known.join(rated.select("user_id"), "user_id", "left_anti"))
