"""Frequent-itemset jobs over the stored ``movie_ratings`` and ``viewers`` tables.

Case 1 mines sets of movies rated together by the viewers of one segment
(baskets are viewers); case 2 mines sets of viewers who rated the same movies
(baskets are movies).  The query functions use a support of 2% of the baskets
(at least 2), which keeps the result size stable as the tables grow.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators import baskets as bk
from orchard.operators import itemsets as its
from orchard.operators.sketches import approx_distinct_raters
from orchard.session import job_folder
from orchard.sources import landed, tables

SUPPORT_FRACTION = 0.02
# Uploaded files rate few movies in common, so a smaller share of their viewers is enough.
UPLOADED_SUPPORT_FRACTION = 0.001
SON_CHUNKS = 2
EXTEND_SIZE = 3
MAX_SIZE = 3
CO_RATED_MOVIE = 1
SUPPORT_LADDER = (0.02, 0.03, 0.05)
CASE_SEGMENTS = {1: "M", 2: "F"}


def support_for(n_baskets: int, fraction: float = SUPPORT_FRACTION) -> int:
    """An absolute support that is a fixed share of the baskets, at least 2."""
    return max(2, math.ceil(fraction * n_baskets))


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.interactions(tables.movie_ratings(spark, data_dir))


def viewer_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.baskets_by_user(_pairs(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)


def _default_support(baskets: DataFrame) -> int:
    return support_for(baskets.count())


def run_segment_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.segment_interactions(_pairs(spark, data_dir), tables.viewers(spark, data_dir), "M")


def run_baskets_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.baskets_by_user(_pairs(spark, data_dir))


def run_baskets_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.baskets_by_item(_pairs(spark, data_dir))


def run_frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    baskets = viewer_baskets(spark, data_dir)
    return its.frequent_items(baskets, _default_support(baskets))


def _frequent_level(baskets: DataFrame, s: int, size: int) -> DataFrame:
    return its.levelwise_itemsets(baskets, s, max_size=size).filter(F.col("size") == size)


def run_extend_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    baskets = viewer_baskets(spark, data_dir)
    below = _frequent_level(baskets, _default_support(baskets), EXTEND_SIZE - 1)
    return its.extend_itemsets(below, EXTEND_SIZE - 1)


def run_itemset_support(spark: SparkSession, data_dir: str) -> DataFrame:
    baskets = viewer_baskets(spark, data_dir)
    below = _frequent_level(baskets, _default_support(baskets), EXTEND_SIZE - 1)
    return its.itemset_support(baskets, its.extend_itemsets(below, EXTEND_SIZE - 1))


def run_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    baskets = viewer_baskets(spark, data_dir)
    return its.frequent_itemsets(baskets, _default_support(baskets))


def run_son_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    baskets = viewer_baskets(spark, data_dir)
    return its.son_itemsets(baskets, _default_support(baskets), SON_CHUNKS)


def run_frequent_itemsets_max_size(spark: SparkSession, data_dir: str) -> DataFrame:
    baskets = viewer_baskets(spark, data_dir)
    return its.levelwise_itemsets(baskets, _default_support(baskets), MAX_SIZE)


def run_itemsets_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return its.itemsets_by_size(run_frequent_itemsets(spark, data_dir))


def run_write_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    baskets = viewer_baskets(spark, data_dir)
    s = _default_support(baskets)
    path = f"{job_folder(spark, 'itemsets')}/itemsets_{s}.txt"
    return its.write_itemsets(its.frequent_itemsets(baskets, s), path)


def run_co_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.co_rated_movies(_pairs(spark, data_dir), CO_RATED_MOVIE)


def run_itemsets_per_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent movie sets per stored gender value, all segments in the same passes."""
    pairs = _pairs(spark, data_dir)
    profiles = tables.viewers(spark, data_dir).select("user_id", "gender").filter(F.col("gender").isNotNull())
    segmented = pairs.join(profiles, "user_id")
    baskets = segmented.groupBy("gender", F.col("user_id").alias("basket_id")).agg(
        F.array_sort(F.collect_set("movie_id")).alias("items")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    s = support_for(bk.baskets_by_user(pairs).count())
    return its.levelwise_itemsets(baskets, s, group=["gender"])


# ---------------------------------------------------------------------------
# End-to-end jobs
# ---------------------------------------------------------------------------


@dataclass
class ItemsetReport:
    """The per-size rows of a mining job and the file it wrote."""

    by_size: DataFrame
    lines: DataFrame
    path: str


def case_members(case: int, ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Basket entries of case 1 (movies of male viewers) or case 2 (female viewers of a movie)."""
    if case not in CASE_SEGMENTS:
        raise ValueError(f"case must be 1 or 2, got {case!r}")
    kept = bk.segment_interactions(bk.interactions(ratings), users, CASE_SEGMENTS[case])
    return bk.basket_members(kept, *(("user_id", "movie_id") if case == 1 else ("movie_id", "user_id")))


def basket_itemsets_job(case: int, ratings: DataFrame, users: DataFrame, min_support: int, out_dir: str) -> ItemsetReport:
    """Mine all frequent itemsets of a case and write ``case<N>_<s>.txt``.

    ``ratings`` has ``user_id`` and ``movie_id``, ``users`` has ``user_id`` and ``gender``.  The file has
    one line per itemset size and is empty when nothing is frequent.
    """
    its._check_support(min_support)
    members = case_members(case, ratings, users).persist(StorageLevel.MEMORY_AND_DISK)
    baskets = its.frequent_baskets(members, min_support).persist(StorageLevel.MEMORY_AND_DISK)
    found = its.frequent_itemsets(baskets, min_support).persist(StorageLevel.MEMORY_AND_DISK)
    path = f"{out_dir.rstrip('/')}/case{case}_{min_support}.txt"
    lines = its.write_itemsets(found, path)
    return ItemsetReport(its.itemsets_by_size(found), lines, path)


def _case_job(spark: SparkSession, data_dir: str, case: int) -> DataFrame:
    ratings, users = tables.movie_ratings(spark, data_dir), tables.viewers(spark, data_dir)
    s = support_for(case_members(case, ratings, users).select("basket_id").distinct().count())
    return basket_itemsets_job(case, ratings, users, s, job_folder(spark, f"case{case}")).by_size


def uploaded_itemsets_job(ratings: DataFrame, users: DataFrame, min_support: int, out_dir: str) -> dict[int, ItemsetReport]:
    """Mine both cases from the uploaded lines of ``ratings.dat`` and ``users.dat``."""
    rated = landed.read_interactions(ratings)
    profiles = landed.read_users(users).select("user_id", F.col("attribute").alias("gender")).distinct()
    return {case: basket_itemsets_job(case, rated, profiles, min_support, out_dir) for case in CASE_SEGMENTS}


def run_uploaded_itemsets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = tables.landed_lines(spark, data_dir)
    s = support_for(landed.read_interactions(lines).select("user_id").distinct().count(), UPLOADED_SUPPORT_FRACTION)
    first, second = (
        report.by_size.select(F.lit(case).alias("case_no"), "size", "n_itemsets", "line")
        for case, report in uploaded_itemsets_job(lines, lines, s, job_folder(spark, "uploaded-itemsets")).items()
    )
    return first.union(second)


def run_viewer_basket_itemsets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _case_job(spark, data_dir, 1)


def run_movie_basket_itemsets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _case_job(spark, data_dir, 2)


def itemset_counts_by_support(baskets: DataFrame, supports: list[int]) -> DataFrame:
    """Itemset counts per size at each support, mined once at the lowest support.

    Raising the support only removes itemsets, so every threshold's result is
    a filter of the lowest one's.
    """
    if not supports:
        raise ValueError("supports must not be empty")
    for s in supports:
        its._check_support(s)
    found = its.frequent_itemsets(baskets, min(supports)).persist(StorageLevel.MEMORY_AND_DISK)
    parts = [
        found.filter(F.col("support") >= s)
        .groupBy("size")
        .agg(F.count(F.lit(1)).alias("n_itemsets"))
        .select(F.lit(s).cast("bigint").alias("support_threshold"), "size", "n_itemsets")
        for s in sorted(set(supports))
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_itemset_counts_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    members = case_members(1, tables.movie_ratings(spark, data_dir), tables.viewers(spark, data_dir)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    n = members.select("basket_id").distinct().count()
    supports = [support_for(n, f) for f in SUPPORT_LADDER]
    return itemset_counts_by_support(its.frequent_baskets(members, min(supports)), supports)


def run_approx_distinct_raters_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct viewers per movie, every rating row counting."""
    return approx_distinct_raters(tables.movie_ratings(spark, data_dir).select("user_id", "movie_id"))
