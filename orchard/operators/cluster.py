"""Centroid-linkage clustering of labelled points, with its evaluation.

Points are ``(point_id, features array<double>, label)``.  A cluster's id is
its smallest point id and its centroid the mean of its members.  Distances are
squared Euclidean; ties go to the smallest id pair.

Merging is sequential, so it runs in one task (:mod:`orchard.functions.linkage`) over
weighted summaries of points.  ``agglomerate`` is exact at any size: only equal
points share a summary, and its one merge task holds all distinct vectors.
``agglomerate_summarized`` merges at most ``MAX_SUMMARIES`` summaries,
however many points there are; k-means groups close vectors first.  It can also
cluster many groups side by side, one merge task each; a grid fitted to each
group then takes the place of k-means, as one pass serves all groups.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.functions.linkage import DIGITS, centroid_linkage
from orchard.functions.parsing import trimmed
from orchard.operators.indexing import with_row_index
from orchard.sources.tables import SPECIMEN_FEATURES

# Most summaries that the merge task gets in summarised clustering.
MAX_SUMMARIES = 2000
KMEANS_SEED = 7
# Cells an axis that a group's grid may have.
GRID_CELLS = [1, 2, 3, 4, 5, 6, 8, 10, 12, 14, 16, 20, 24, 32, 48, 64, 128, 256, 1024]


def measured_points(specimens: DataFrame) -> DataFrame:
    """Specimens with all four measurements as points; the label is the species without surrounding white space, or null."""
    return specimens.dropna(subset=SPECIMEN_FEATURES).select(
        F.col("specimen_id").alias("point_id"),
        F.array(*[F.col(c) for c in SPECIMEN_FEATURES]).alias("features"),
        trimmed(F.col("species")).alias("label"),
    )


def specimen_points(specimens: DataFrame) -> DataFrame:
    """The measured specimens whose species is known."""
    return measured_points(specimens.dropna(subset=["species"]))


def squared_distance(a: Column, b: Column) -> Column:
    """Squared Euclidean distance of two equal-length double arrays."""
    diffs = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, v: acc + v)


def pair_distances(points: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Squared distances of point pairs ``(left_id, right_id)``.

    Without ``pairs``, each point is paired with the next point in id order.
    """
    feats = points.select("point_id", "features")
    if pairs is None:
        indexed = with_row_index(feats, ["point_id"], "_i")
        left = indexed.select(F.col("_i"), F.col("point_id").alias("left_id"), F.col("features").alias("_a"))
        right = indexed.select(
            (F.col("_i") - 1).alias("_i"), F.col("point_id").alias("right_id"), F.col("features").alias("_b")
        )
        joined = left.join(right, "_i")
    else:
        joined = (
            pairs.select("left_id", "right_id")
            .join(feats.select(F.col("point_id").alias("left_id"), F.col("features").alias("_a")), "left_id")
            .join(feats.select(F.col("point_id").alias("right_id"), F.col("features").alias("_b")), "right_id")
        )
    return joined.select("left_id", "right_id", squared_distance(F.col("_a"), F.col("_b")).alias("sq_dist"))


def _shifted(name: str):
    """A lambda adding an array element to column ``name``."""
    return lambda o: F.col(name) + o


def _duplicate_groups(points: DataFrame) -> DataFrame:
    """Identical feature vectors: smallest id, second smallest id, and count."""
    first = points.groupBy("features").agg(F.min("point_id").alias("g1"), F.count(F.lit(1)).alias("n"))
    second = (
        points.join(first.select("features", "g1"), "features")
        .filter(F.col("point_id") > F.col("g1"))
        .groupBy("features")
        .agg(F.min("point_id").alias("g2"))
    )
    return first.join(second, "features", "left")


def closest_pair(points: DataFrame, grid_dims: int = 3) -> DataFrame:
    """The pair of distinct points with the least squared distance, found exactly.

    Identical points are at distance 0 and win, smallest ids first.  Otherwise
    an upper bound ``d`` comes from neighbours in sorted order; points are
    bucketed into cells of side ``sqrt(d)`` on up to ``grid_dims`` coordinates
    and each cell is joined with its neighbour cells.  Dropping coordinates
    never lengthens a distance, so every pair within ``sqrt(d)`` is compared
    and the answer is exact.
    """
    spark = points.sparkSession
    schema = "left_id bigint, right_id bigint, sq_dist double"
    groups = _duplicate_groups(points).persist()
    candidates = []
    zero = groups.filter(F.col("g2").isNotNull()).agg(F.min(F.struct("g1", "g2")).alias("p")).first()["p"]
    if zero is not None:
        candidates.append((0.0, zero["g1"], zero["g2"], 0.0))
    reps = groups.select(F.col("g1").alias("point_id"), "features")
    n_reps = reps.count()
    if n_reps >= 2:
        dims = len(reps.select("features").first()["features"])
        use = min(grid_dims, dims)
        first_axis = F.col("features")[0]
        ordered = with_row_index(reps.withColumn("_x", first_axis), ["_x", "point_id"], "_i")
        nxt = ordered.select((F.col("_i") - 1).alias("_i"), F.col("features").alias("_b"))
        bound = ordered.join(nxt, "_i").agg(F.min(squared_distance(F.col("features"), F.col("_b"))).alias("d")).first()["d"]
        side = math.sqrt(bound + 10.0 ** (-DIGITS))
        cells = [F.floor(F.col("features")[i] / F.lit(side)) for i in range(use)]
        left = reps.select(F.col("point_id").alias("left_id"), F.col("features").alias("_a"), *[c.alias(f"_c{i}") for i, c in enumerate(cells)])
        offsets = F.array(*[F.lit(o) for o in (-1, 0, 1)])
        right = reps.select(F.col("point_id").alias("right_id"), F.col("features").alias("_b"), *[c.alias(f"_r{i}") for i, c in enumerate(cells)])
        for i in range(use):
            right = right.withColumn(f"_c{i}", F.explode(F.transform(offsets, _shifted(f"_r{i}"))))
        near = left.join(right, [f"_c{i}" for i in range(use)]).filter(F.col("left_id") < F.col("right_id"))
        dist = squared_distance(F.col("_a"), F.col("_b"))
        best = near.select(
            F.struct(F.round(dist, DIGITS).alias("r"), "left_id", "right_id", dist.alias("d")).alias("k")
        ).agg(F.min("k").alias("k")).first()["k"]
        if best is not None:
            candidates.append((best["r"], best["left_id"], best["right_id"], best["d"]))
    groups.unpersist()
    if not candidates:
        return spark.createDataFrame([], schema)
    r, lo, hi, d = min(candidates)
    return spark.createDataFrame([(lo, hi, d)], schema)


def cluster_centroids(points: DataFrame, assignments: DataFrame) -> DataFrame:
    """Per cluster of ``assignments`` (point_id, cluster_id): size and the mean of its members."""
    first = points.select("features").first()
    dims = len(first["features"]) if first else 0
    members = assignments.select("point_id", "cluster_id").join(points.select("point_id", "features"), "point_id")
    return members.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("size"),
        *[F.avg(F.col("features")[i]).alias(f"_m{i}") for i in range(dims)],
    ).select("cluster_id", "size", F.array(*[F.col(f"_m{i}") for i in range(dims)]).alias("centroid"))


def merge_clusters(points: DataFrame, assignments: DataFrame | None = None) -> DataFrame:
    """Clusters with their size and member-mean centroid (the true mean).

    Without ``assignments``, points with identical features form one cluster
    each, identified by their smallest point id.
    """
    if assignments is None:
        assignments = points.groupBy("features").agg(F.min("point_id").alias("cluster_id")).join(
            points.select("point_id", "features"), "features"
        ).select("point_id", "cluster_id")
    return cluster_centroids(points, assignments)


# ---------------------------------------------------------------------------
# Agglomeration
# ---------------------------------------------------------------------------

def _merge(summaries: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Merge each group's weighted summaries down to ``k``; returns ``(summary_id, cluster_id)``.

    One task holds all summaries of a group; its memory grows with their number, not with their pairs.
    """

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("summary_id")
        ids = pdf["summary_id"].to_numpy(np.int64)
        labels, _ = centroid_linkage(ids, pdf["weight"].to_numpy(np.float64), np.stack(pdf["sums"].to_numpy()), k)
        return pd.DataFrame({"summary_id": ids, "cluster_id": labels})

    return summaries.withColumn("_all", F.lit(0)).groupBy("_all", *by).applyInPandas(merge, "summary_id bigint, cluster_id bigint")


def _grid_summaries(points: DataFrame, by: Sequence[str], dims: int, max_summaries: int) -> DataFrame:
    """As :func:`_summarized_vectors` for every group of ``by``, with at most ``max_summaries`` summaries in each.

    A group with more distinct vectors gets a grid over its own range, the finest whose occupied cells are few enough.
    """
    vectors = points.groupBy(*by, "features").agg(F.min("point_id").alias("first_id"), F.count(F.lit(1)).alias("weight"))
    vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    edge = lambda of: F.array(*[of(F.col("features")[i]) for i in range(dims)])
    ranges = vectors.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), edge(F.min).alias("_low"), edge(F.max).alias("_high"))
    large = vectors.join(ranges.where(F.col("_n") > max_summaries), list(by))
    axis = lambda i: F.coalesce(F.try_divide(F.col("features")[i] - F.col("_low")[i], F.col("_high")[i] - F.col("_low")[i]), F.lit(0.0))
    cell = F.array(*[F.least(F.floor(axis(i) * F.col("_cells")), F.col("_cells") - 1).cast("int") for i in range(dims)])
    tried = large.withColumn("_cells", F.explode(F.array(*[F.lit(c) for c in GRID_CELLS]))).select(*by, "_cells", cell.alias("_cell")).distinct()
    occupied = tried.groupBy(*by, "_cells").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") <= max_summaries)
    finest = occupied.groupBy(*by).agg(F.max("_cells").alias("_cells"))
    placed = large.join(finest, list(by)).select(*by, "features", "first_id", "weight", cell.alias("_cell"))
    names = placed.groupBy(*by, "_cell").agg(F.min("first_id").alias("summary_id"))
    small = vectors.join(ranges.where(F.col("_n") <= max_summaries).select(*by), list(by)).withColumn("summary_id", F.col("first_id"))
    return small.unionByName(placed.join(names, [*by, "_cell"]).drop("_cell"))


def _summarized_vectors(points: DataFrame, max_summaries: int | None) -> DataFrame:
    """Each distinct vector with its smallest point id, its weight and the id of its summary.

    Up to ``max_summaries`` vectors, or all if it is None, are their own summaries.  More are grouped around that
    many centres by k-means, which gives crowded regions many small groups and
    distant points groups of their own.
    """
    vectors = points.groupBy("features").agg(F.min("point_id").alias("first_id"), F.count(F.lit(1)).alias("weight"))
    vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    if max_summaries is None or vectors.count() <= max_summaries:
        return vectors.withColumn("summary_id", F.col("first_id"))
    rows = vectors.select("*", array_to_vector("features").alias("_vector"))
    model = KMeans(
        k=max_summaries, featuresCol="_vector", weightCol="weight", predictionCol="_near", seed=KMEANS_SEED, maxIter=10
    ).fit(rows)
    near = model.transform(rows).drop("_vector")
    names = near.groupBy("_near").agg(F.min("first_id").alias("summary_id"))
    return near.join(names, "_near").drop("_near")


def _clustered(points: DataFrame, k: int, max_summaries: int | None, by: Sequence[str] = ()) -> DataFrame:
    if not isinstance(k, int) or k < 1:
        raise ValueError(f"k must be an integer >= 1, got {k!r}")
    first = points.select("features").first()
    if first is None:
        return points.sparkSession.createDataFrame([], "point_id bigint, summary_id bigint, cluster_id bigint")
    dims = len(first["features"])
    vectors = _grid_summaries(points, by, dims, max_summaries) if by else _summarized_vectors(points, max_summaries)
    sums = [F.sum(F.col("features")[i] * F.col("weight")) for i in range(dims)]
    summaries = vectors.groupBy(*by, "summary_id").agg(F.sum("weight").alias("weight"), F.array(*sums).alias("sums"))
    clusters = vectors.select(*by, "features", "summary_id").join(_merge(summaries, k, by), "summary_id")
    return points.select(*by, "point_id", "features").join(clusters, [*by, "features"]).select(*by, "point_id", "summary_id", "cluster_id")


def agglomerate_summarized(points: DataFrame, k: int, max_summaries: int = MAX_SUMMARIES, by: Sequence[str] = ()) -> DataFrame:
    """Approximate centroid linkage for any size, down to ``min(k, distinct vectors)`` clusters.

    Points with equal features share a cluster.  If there are more than ``max_summaries`` distinct vectors,
    close ones are summarised first and the summaries are merged, so clusters can differ from :func:`agglomerate`.
    Returns ``(point_id, summary_id, cluster_id)``, where ids are smallest member point ids.

    With ``by``, the points of every group of these columns are clustered on their own, all groups in the same pass, and
    the columns are returned too.  The numbers of clusters and summaries hold for each group.  Points with a null in
    ``by`` are left out.
    """
    if isinstance(k, int) and max_summaries < k:
        raise ValueError("max_summaries must be at least k")
    return _clustered(points, k, max_summaries, by)


def agglomerate(points: DataFrame, k: int) -> DataFrame:
    """Exact centroid linkage from single points down to ``min(k, points)`` clusters: ``(point_id, cluster_id)``.

    If ``k`` exceeds the number of distinct vectors, merging stops while equal points are still apart.
    """
    out = _clustered(points, k, None)
    sizes = points.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("features").alias("m")).first()
    if sizes["m"] > k:
        return out.select("point_id", "cluster_id")
    # Equal points merge at distance 0, in order of their smallest id and their own.
    equal = out.filter(F.col("point_id") != F.col("summary_id")).select("summary_id", "point_id")
    late = with_row_index(equal, ["summary_id", "point_id"], "_step", 1).filter(F.col("_step") > sizes["n"] - k)
    return out.join(late.select("point_id", "_step"), "point_id", "left").select(
        "point_id", F.when(F.col("_step").isNull(), F.col("cluster_id")).otherwise(F.col("point_id")).alias("cluster_id")
    )


def _merge_to_all(summaries: DataFrame, k_max: int) -> DataFrame:
    """``summary_id, clusters``: each summary's cluster when there are 1, 2, ... up to ``k_max`` clusters."""

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("summary_id")
        ids, weights, sums = pdf["summary_id"].to_numpy(np.int64), pdf["weight"].to_numpy(np.float64), np.stack(pdf["sums"].to_numpy())
        last, _ = centroid_linkage(ids, weights, sums, k_max)
        # Merging goes on from the last clusters as from any summaries, so fewer clusters come from them alone.
        names, at = np.unique(last, return_inverse=True)
        weights, sums = np.bincount(at, weights), np.stack([np.bincount(at, column) for column in sums.T], axis=1)
        steps = [centroid_linkage(names, weights, sums, k)[0][at] for k in range(1, len(names) + 1)]
        return pd.DataFrame({"summary_id": ids, "clusters": list(np.stack(steps, axis=1))})

    return summaries.withColumn("_all", F.lit(0)).groupBy("_all").applyInPandas(merge, "summary_id bigint, clusters array<bigint>")


def compare_cluster_counts(points: DataFrame, k_max: int, max_summaries: int = MAX_SUMMARIES) -> DataFrame:
    """Spread and misassigned points of every number of clusters from 1 to ``k_max``, from one run of merging.

    Clusters are those of :func:`agglomerate_summarized`.  Returns ``k, spread, n_wrong, variance_ratio, chosen``:
    ``spread`` sums the squared distances to the clusters' centroids, ``n_wrong`` counts the points whose label isn't
    their cluster's most frequent, and ``variance_ratio`` compares the spread between clusters with that within them.
    The greatest ratio is chosen, ties to fewer clusters.
    """
    if not isinstance(k_max, int) or k_max < 2:
        raise ValueError(f"k_max must be an integer >= 2, got {k_max!r}")
    if max_summaries < k_max:
        raise ValueError("max_summaries must be at least k_max")
    first = points.select("features").first()
    if first is None:
        return points.sparkSession.createDataFrame([], "k int, spread double, n_wrong bigint, variance_ratio double, chosen boolean")
    dims = len(first["features"])
    vectors = _summarized_vectors(points, max_summaries)
    sums = [F.sum(F.col("features")[i] * F.col("weight")) for i in range(dims)]
    merged = _merge_to_all(vectors.groupBy("summary_id").agg(F.sum("weight").alias("weight"), F.array(*sums).alias("sums")), k_max)
    labelled = points.groupBy("features", "label").agg(F.count(F.lit(1)).alias("n"))
    placed = labelled.join(vectors.select("features", "summary_id"), "features").join(merged, "summary_id").select(
        "features", "label", "n", F.posexplode("clusters").alias("step", "cluster_id")
    ).persist(StorageLevel.MEMORY_AND_DISK)

    keys = ["step", "cluster_id"]
    total = F.sum("n")
    centres = placed.groupBy(*keys).agg(F.array(*[F.sum(F.col("features")[i] * F.col("n")) / total for i in range(dims)]).alias("_centre"))
    # At most k_max rows for each of k_max steps.
    spread = placed.join(F.broadcast(centres), keys).groupBy("step").agg(
        F.round(F.sum(squared_distance(F.col("features"), F.col("_centre")) * F.col("n")), DIGITS).alias("spread"), total.alias("_points")
    )
    most = placed.groupBy(*keys, "label").agg(total.alias("n")).groupBy(*keys).agg((total - F.max("n")).alias("n_wrong"))
    rows = spread.join(most.groupBy("step").agg(F.sum("n_wrong").alias("n_wrong")), "step").withColumn("k", (F.col("step") + 1).cast("int"))
    whole = F.max(F.when(F.col("k") == 1, F.col("spread"))).over(Window.partitionBy())
    ratio = ((whole - F.col("spread")) / (F.col("k") - 1)) / (F.col("spread") / (F.col("_points") - F.col("k")))
    rated = rows.withColumn("variance_ratio", F.when((F.col("k") > 1) & (F.col("spread") > 0), ratio))
    best = F.row_number().over(Window.orderBy(F.desc_nulls_last("variance_ratio"), "k")) == 1
    return rated.select("k", "spread", "n_wrong", "variance_ratio", best.alias("chosen"))


# ---------------------------------------------------------------------------
# Labels and evaluation
# ---------------------------------------------------------------------------


def cluster_members(points: DataFrame, assignments: DataFrame) -> DataFrame:
    """Each clustered point with its cluster, features and label."""
    return assignments.select("point_id", "cluster_id").join(points, "point_id").select(
        "cluster_id", "point_id", "features", "label"
    )


def cluster_labels(members: DataFrame) -> DataFrame:
    """Per cluster: the most common label (ties to the smallest), size and that label's count."""
    counts = members.groupBy("cluster_id", "label").agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy("cluster_id").agg(
        F.min_by("label", F.struct((-F.col("_n")).alias("neg"), F.col("label").alias("l"))).alias("majority_label"),
        F.sum("_n").cast("bigint").alias("size"),
        F.max("_n").cast("bigint").alias("majority_count"),
    )


def misassigned_count(labels: DataFrame) -> DataFrame:
    """Points in total and points whose label is not their cluster's majority label."""
    return labels.agg(
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("n_points"),
        F.coalesce(F.sum(F.col("size") - F.col("majority_count")), F.lit(0)).cast("bigint").alias("n_wrong"),
    )


def _keyed_report_lines(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Report lines with sort keys ``_last, cluster_id, _sec, label, point_id``."""
    feats = F.array_join(F.transform("features", lambda x: x.cast("string")), ", ")
    none_s, none_l = F.lit(None).cast("string"), F.lit(None).cast("bigint")

    def section(df: DataFrame, sec: int, line) -> DataFrame:
        return df.select(F.lit(0).alias("_last"), "cluster_id", F.lit(sec).alias("_sec"),
                         none_s.alias("label"), none_l.alias("point_id"), line.alias("line"))

    member_lines = members.select(
        F.lit(0).alias("_last"), "cluster_id", F.lit(1).alias("_sec"), "label", "point_id",
        F.concat(F.lit("["), feats, F.lit(", "), F.col("label"), F.lit("]")).alias("line"),
    )
    head = section(labels, 0, F.concat(F.lit("Cluster: "), F.col("majority_label")))
    size = section(labels, 2, F.concat(F.lit("Number of points in this cluster:"), F.col("size").cast("string")))
    blank = section(labels, 3, F.lit(""))
    total = misassigned_count(labels).select(
        F.lit(1).alias("_last"), none_l.alias("cluster_id"), F.lit(0).alias("_sec"), none_s.alias("label"),
        none_l.alias("point_id"),
        F.concat(F.lit("Number of points wrongly assigned:"), F.col("n_wrong").cast("string")).alias("line"),
    )
    return member_lines.unionByName(head).unionByName(size).unionByName(blank).unionByName(total)


REPORT_ORDER = ["_last", "cluster_id", "_sec", "label", "point_id"]


def cluster_report_lines(members: DataFrame, labels: DataFrame) -> DataFrame:
    """``line_no, line`` of the text report, in report order.

    Per cluster in ascending id: ``Cluster: <majority label>``, one
    ``[f1, f2, f3, f4, <label>]`` line per member ordered by label then id,
    ``Number of points in this cluster:<size>`` and an empty line; the last
    line is ``Number of points wrongly assigned:<n>``.
    """
    numbered = with_row_index(_keyed_report_lines(members, labels), REPORT_ORDER, "line_no")
    return numbered.select("line_no", "line")


def write_cluster_report(members: DataFrame, labels: DataFrame, path: str) -> None:
    """Write the text report as one file at ``path``, replacing an earlier one."""
    from orchard.sources.text_sink import write_text_file

    write_text_file(_keyed_report_lines(members, labels), path, REPORT_ORDER)
