"""Clustering and identification jobs over the stored ``specimens`` table.

Points are the specimens with all four measurements and a species; a point's
id is its specimen id and its label the trimmed species name.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators import cluster as cl
from orchard.operators.neighbors import label_by_neighbors
from orchard.session import job_folder
from orchard.sources import landed, tables

CLUSTERS_K = 5
VARIETIES_K = 3
MOST_CLUSTERS = 10
SUMMARIES_FOR_SCALE = 200

# Takes points and a number of clusters: cl.agglomerate is exact, cl.agglomerate_summarized scales.
Clustering = Callable[[DataFrame, int], DataFrame]


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.specimen_points(tables.specimens(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)


def run_pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.pair_distances(points(spark, data_dir))


def run_closest_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.closest_pair(points(spark, data_dir))


def run_merge_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.merge_clusters(points(spark, data_dir))


def run_agglomerate(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.agglomerate(points(spark, data_dir), CLUSTERS_K)


def run_agglomerate_summarized(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.agglomerate_summarized(points(spark, data_dir), CLUSTERS_K, SUMMARIES_FOR_SCALE)


def _members(spark: SparkSession, data_dir: str, clustering: Clustering = cl.agglomerate) -> DataFrame:
    pts = points(spark, data_dir)
    return cl.cluster_members(pts, clustering(pts, CLUSTERS_K)).persist(StorageLevel.MEMORY_AND_DISK)


def run_cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return _members(spark, data_dir)


def run_cluster_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.cluster_labels(_members(spark, data_dir))


def run_misassigned_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.misassigned_count(cl.cluster_labels(_members(spark, data_dir)))


def run_summarized_cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return _members(spark, data_dir, cl.agglomerate_summarized)


def run_summarized_cluster_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.cluster_labels(_members(spark, data_dir, cl.agglomerate_summarized))


def run_summarized_misassigned_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.misassigned_count(cl.cluster_labels(_members(spark, data_dir, cl.agglomerate_summarized)))


@dataclass
class ClusteringReport:
    """Clustered points with their cluster's majority label, the report file and misassignment."""

    assignments: DataFrame
    members: DataFrame
    labels: DataFrame
    misassigned: DataFrame
    path: str

    def lines(self) -> DataFrame:
        """The written report's lines, numbered from 0."""
        return cl.cluster_report_lines(self.members, self.labels)


def clustering_job(points: DataFrame, k: int, out_path: str, clustering: Clustering = cl.agglomerate) -> ClusteringReport:
    """Cluster labelled points into ``k`` clusters, write the report and count misassignments."""
    pts = points.select("point_id", "features", "label").persist(StorageLevel.MEMORY_AND_DISK)
    members = cl.cluster_members(pts, clustering(pts, k)).persist(StorageLevel.MEMORY_AND_DISK)
    labels = cl.cluster_labels(members).persist(StorageLevel.MEMORY_AND_DISK)
    cl.write_cluster_report(members, labels, out_path)
    assignments = members.join(labels.select("cluster_id", "majority_label"), "cluster_id").select(
        "point_id", "label", "cluster_id", "majority_label"
    )
    return ClusteringReport(assignments, members, labels, cl.misassigned_count(labels), out_path)


def _job(spark: SparkSession, data_dir: str, clustering: Clustering = cl.agglomerate) -> ClusteringReport:
    return clustering_job(points(spark, data_dir), CLUSTERS_K, f"{job_folder(spark, 'clustering')}/results.txt", clustering)


def run_uploaded_clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clustering job over the uploaded measurement file."""
    uploaded = landed.read_points(tables.landed_lines(spark, data_dir))
    return clustering_job(uploaded, CLUSTERS_K, f"{job_folder(spark, 'uploaded-clustering')}/results.txt", cl.agglomerate_summarized).assignments


def run_specimen_clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _job(spark, data_dir).assignments.drop("label")


def run_write_cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _job(spark, data_dir).lines()


def run_summarized_clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _job(spark, data_dir, cl.agglomerate_summarized).assignments.drop("label")


def run_summarized_cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _job(spark, data_dir, cl.agglomerate_summarized).lines()


def species_varieties_job(points: DataFrame, k: int, varieties_path: str) -> DataFrame:
    """Split the points of every label into ``k`` varieties and write a table that describes each by its mean measurements.

    Returns ``point_id, label, cluster_id``.  The written table has one row per cluster: ``label, cluster_id, n_points``
    and the mean of every measurement.
    """
    pts = points.select("point_id", "features", "label").persist(StorageLevel.MEMORY_AND_DISK)
    assigned = cl.agglomerate_summarized(pts, k, by=["label"]).select("point_id", "label", "cluster_id").persist(StorageLevel.MEMORY_AND_DISK)
    means = [F.avg(F.col("features")[i]).alias(name) for i, name in enumerate(tables.SPECIMEN_FEATURES)]
    described = assigned.join(pts.select("point_id", "features"), "point_id").groupBy("label", "cluster_id").agg(F.count(F.lit(1)).alias("n_points"), *means)
    described.write.mode("overwrite").parquet(varieties_path)
    return assigned


def run_species_varieties_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return species_varieties_job(points(spark, data_dir), VARIETIES_K, f"{job_folder(spark, 'varieties')}/varieties")


def run_cluster_count_tuning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread and misassigned specimens for one to ten clusters, to choose their number."""
    return cl.compare_cluster_counts(points(spark, data_dir), MOST_CLUSTERS)


@dataclass
class Identification:
    """Every specimen's predicted species, and how many labelled ones got another than their own."""

    specimens: DataFrame
    n_doubtful: int


def species_identification_job(specimens: DataFrame, k: int = 10) -> Identification:
    """Name the species of all measured specimens, labelled or not, from their ``k`` nearest labelled neighbours."""
    found = label_by_neighbors(cl.measured_points(specimens), k).persist(StorageLevel.MEMORY_AND_DISK)
    return Identification(found, found.where("label <> predicted_label").count())


def run_species_identification_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return species_identification_job(tables.specimens(spark, data_dir)).specimens
