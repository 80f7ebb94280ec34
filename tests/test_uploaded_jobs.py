"""The jobs that start from uploaded text lines, on a few lines made up for the tests."""

import os

import pytest

from orchard.plans import itemsets, recommend

SCHEMA = "file_name string, line_no long, line string"


def _lines(spark, **files):
    rows = [(name.replace("_", "."), i, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, SCHEMA)


def _uploaded(spark, ratings, pairs):
    header = ["userId,movieId,rating,timestamp"]
    return recommend.uploaded_ratings(_lines(spark, ratings_csv=header + ratings, testing_csv=["userId,movieId"] + pairs))


def test_uploaded_ratings_average_every_valid_line(spark):
    data = _uploaded(spark, ["1,2,4.0,9", "1,2,4.0,9", "1,2,1.0,9", "1,3,0.0,9", "1,x,5.0,9", "2,2,3.0,9"], ["1,2", "1,2", "7,8"])
    assert {tuple(r) for r in data.ratings.collect()} == {(1, 2, 3.0), (1, 3, 0.0), (2, 2, 3.0)}
    assert {tuple(r) for r in data.train.collect()} == {(1, 3, 0.0), (2, 2, 3.0)}
    assert {tuple(r) for r in data.truth.collect()} == {(1, 2, 3.0)}
    assert data.queries.count() == 2


def test_uploaded_item_cf_scores_every_pair(spark, scratch):
    data = _uploaded(spark, ["1,2,4.0,9", "1,3,2.0,9", "2,2,4.0,9"], ["1,2", "7,8"])
    report = recommend.item_cf_prediction_job(data, scratch)
    # The only training ratings are 2.0 for (1, 3) and 4.0 for (2, 2), so the mean is 3.0.
    found = {(r.user_id, r.movie_id): r.prediction for r in report.predictions.collect()}
    assert found == {(1, 2): pytest.approx(3.0), (7, 8): pytest.approx(3.0)}
    assert report.metrics.first().n == 1


def test_no_training_ratings(spark, scratch):
    data = _uploaded(spark, ["1,2,4.0,9"], ["1,2"])
    assert [r.prediction for r in recommend.item_cf_prediction_job(data, os.path.join(scratch, "cf")).predictions.collect()] == [None]
    assert recommend.als_prediction_job(data, os.path.join(scratch, "als")).predictions.collect() == []


def test_uploaded_itemsets_of_both_cases(spark, scratch):
    lines = _lines(
        spark,
        ratings_dat=["1::10::5::9", "1::11::5::9", "1::11::5::9", "2::10::5::9", "2::11::1::9", "3::10::5::9", "4::10::5::9", "broken"],
        users_dat=["1::M::20::1::2", "1::M::20::1::2", "2::M::20::1::2", "2::F::20::1::2", "3::F::20::1::2", "4::m::20::1::2"],
    )
    reports = itemsets.uploaded_itemsets_job(lines, lines, 2, scratch)
    rows = {case: {(r["size"], r.n_itemsets, r.line) for r in report.by_size.collect()} for case, report in reports.items()}
    assert rows == {1: {(1, 2, "(10),(11)"), (2, 1, "(10,11)")}, 2: {(1, 1, "(2)")}}
    with open(os.path.join(scratch, "case1_2.txt")) as file:
        assert file.read().splitlines() == ["(10),(11)", "(10,11)"]
    with pytest.raises(ValueError):
        itemsets.uploaded_itemsets_job(lines, lines, 0, scratch)
