"""Written report files hold exactly the numbered lines the jobs return."""

from orchard.plans import cluster, recommend
from files import read_text_file


def test_prediction_file_matches_lines(spark, sf0001, scratch):
    report = recommend.item_cf_prediction_job(recommend.stored_ratings(spark, sf0001), scratch)
    lines = [r["line"] for r in report.lines().orderBy("line_no").collect()]
    assert lines[0] == "UserID,MovieID,Pred_rating"
    assert read_text_file(spark, report.path) == lines
    assert len(lines) == report.predictions.count() + 1


def test_cluster_report_file_matches_lines(spark, sf0001, scratch):
    path = f"{scratch}/results.txt"
    report = cluster.clustering_job(cluster.points(spark, sf0001), 5, path)
    lines = [r["line"] for r in report.lines().orderBy("line_no").collect()]
    assert read_text_file(spark, path) == lines
    assert lines[-1].startswith("Number of points wrongly assigned:")
    assert sum(1 for line in lines if line.startswith("Cluster: ")) == 5


def test_error_report_file(spark, sf0001, scratch):
    report = recommend.item_cf_prediction_job(recommend.stored_ratings(spark, sf0001), scratch)
    lines = read_text_file(spark, f"{scratch}/errors.txt")
    assert [line.split(":")[0] for line in lines] == [">=0 and <1", ">=1 and <2", ">=2 and <3", ">=3 and <4", ">=4", "n", "mse", "rmse"]
    assert int(lines[5].split(": ")[1]) == report.metrics.first()["n"]
