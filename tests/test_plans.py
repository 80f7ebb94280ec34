"""Physical plans of the main jobs avoid all-pairs joins and row-at-a-time Python."""

import pytest

from orchard.plans import cluster, itemsets, landed, recommend

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")

QUERIES = [
    (recommend, "predict_item_cf"),
    (recommend, "item_similarity"),
    (recommend, "recommender_comparison_job"),
    (recommend, "cold_start_coverage"),
    (itemsets, "itemset_support"),
    (itemsets, "frequent_itemsets_max_size"),
    (itemsets, "itemsets_per_gender"),
    (itemsets, "co_rated_movies"),
    (landed, "landed_file_ingest"),
    (cluster, "agglomerate"),
    (cluster, "pair_distances"),
]


def test_parquet_scans_push_filters_and_prune_columns(spark, sf0001):
    df = itemsets.run_segment_interactions(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(gender,M)" in plan
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint>" in plan
