"""Every query with reference SQL gives the same rows as the SQL over the same tables."""

import importlib

import pytest

from oracle import assert_same_rows

PLANS = {
    "landed": [
        "read_interactions", "read_users", "read_ratings", "read_pairs", "read_points",
        "quarantine_landed_lines", "landed_file_ingest",
    ],
    "itemsets": [
        "segment_interactions", "baskets_by_user", "baskets_by_item", "frequent_items",
        "extend_itemsets", "itemset_support", "frequent_itemsets", "son_itemsets",
        "itemsets_by_size", "frequent_itemsets_max_size", "write_itemsets",
        "viewer_basket_itemsets_job", "movie_basket_itemsets_job", "itemsets_per_gender",
        "itemset_counts_by_support", "co_rated_movies",
    ],
    "recommend": [
        "clean_ratings", "holdout_train", "holdout_truth", "distinct_ids", "global_mean",
        "user_bias", "item_bias", "item_vectors", "user_histories", "center_ratings",
        "cosine_similarity", "item_similarity", "similar_movies_top_k", "item_neighbors",
        "predict_baseline", "clamp_predictions", "predict_item_cf", "prediction_errors",
        "error_histogram", "error_metrics", "item_cf_prediction_job", "write_predictions",
        "recommender_comparison_job", "segment_error_report", "cold_start_coverage",
        "item_cf_in_sample_scores", "item_cf_neighbor_coverage",
    ],
    "rules": ["movie_association_rules", "basket_recommendation_job", "movie_sequences_job", "new_viewer_recommendations_job"],
    "cluster": ["pair_distances", "closest_pair", "merge_clusters", "species_identification_job"],
}

CASES = [(plan, name) for plan, names in PLANS.items() for name in names]


def _run(spark, plan, name, data_dir):
    module = importlib.import_module(f"orchard.plans.{plan}")
    sql = getattr(importlib.import_module(f"orchard.plans.{plan}_sql"), f"{name.upper()}_SQL")
    return assert_same_rows(getattr(module, f"run_{name}")(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("plan,name", CASES)
def test_smallest_tables(spark, sf0001, plan, name):
    _run(spark, plan, name, sf0001)


# The full pair-similarity tables of the odd folder hold millions of rows; they
# are checked on the smallest folder only.
ODD_CASES = [c for c in CASES if c[1] not in ("cosine_similarity", "item_similarity")]


@pytest.mark.parametrize("plan,name", ODD_CASES)
def test_odd_tables(spark, odd, plan, name):
    """Nulls, repeated rows and repeated keys."""
    _run(spark, plan, name, odd)


@pytest.mark.parametrize(
    "plan,name",
    [
        ("itemsets", "frequent_itemsets"),
        ("itemsets", "son_itemsets"),
        ("itemsets", "movie_basket_itemsets_job"),
        ("recommend", "predict_item_cf"),
        ("recommend", "error_histogram"),
        ("landed", "landed_file_ingest"),
        ("cluster", "closest_pair"),
    ],
)
def test_larger_tables(spark, sf001, plan, name):
    _run(spark, plan, name, sf001)


@pytest.mark.parametrize("name", ["streaming_movie_rating_stats", "streaming_daily_ratings", "streaming_late_rows", "late_rows_daily_summary", "streaming_trending_movies"])
def test_streaming_final_tables(spark, sf0001, name):
    from orchard.streaming import jobs, jobs_sql

    df = getattr(jobs, f"run_{name}")(spark, sf0001)
    assert_same_rows(df, getattr(jobs_sql, f"{name.upper()}_SQL"), sf0001)


@pytest.mark.parametrize("name", ["streaming_movie_rating_stats", "streaming_daily_ratings", "streaming_late_rows", "late_rows_daily_summary", "streaming_trending_movies"])
def test_streaming_final_tables_on_odd_rows(spark, odd, name):
    from orchard.streaming import jobs, jobs_sql

    df = getattr(jobs, f"run_{name}")(spark, odd)
    assert_same_rows(df, getattr(jobs_sql, f"{name.upper()}_SQL"), odd)


def test_streamed_movie_support(spark, sf0001):
    from orchard.plans.itemsets_sql import FREQUENT_ITEMS_SQL
    from orchard.streaming import jobs

    assert_same_rows(jobs.run_streaming_frequent_movies(spark, sf0001), FREQUENT_ITEMS_SQL, sf0001)
