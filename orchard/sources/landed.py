"""Readers of uploaded text files stored line by line in ``landed_lines``.

``landed_lines(file_name, line_no, line)`` holds raw uploads.  Each file name
has a reader with a fixed positional layout:

* ``ratings.dat``    ``user::movie::stars::epoch``   -> :func:`read_interactions`
* ``users.dat``      ``user::gender::age::occ::zip`` -> :func:`read_users`
* ``ratings.csv``    ``user,movie,rating,epoch``     -> :func:`read_ratings`
* ``testing.csv``    ``user,movie``                  -> :func:`read_pairs`
* ``specimens.data`` four decimals and a label      -> :func:`read_points`

A line is judged ``valid`` (the reader returns a row), ``header`` (a CSV line
whose first field is ``userId``, skipped) or ``rejected``.  Rejected lines are
kept by :func:`quarantine_landed_lines` so bad input is never silently lost.
All parsing is column expressions, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.functions.parsing import as_finite_double, as_int64, field, fields
from orchard.operators.indexing import with_row_index

VALID = "valid"
HEADER = "header"
REJECTED = "rejected"
HEADER_FIELD = "userId"


@dataclass(frozen=True)
class LineRule:
    """How one file's lines are split, judged and typed."""

    file_name: str
    separator: str
    has_header: bool
    min_fields: int

    def parts(self) -> Column:
        return fields(F.col("line"), self.separator)

    def status(self) -> Column:
        parts = self.parts()
        valid = (F.size(parts) >= self.min_fields) & self.checks(parts)
        judged = F.when(valid, F.lit(VALID)).otherwise(F.lit(REJECTED))
        if self.has_header:
            return F.when(field(parts, 0) == F.lit(HEADER_FIELD), F.lit(HEADER)).otherwise(judged)
        return judged

    def checks(self, parts: Column) -> Column:
        raise NotImplementedError

    def columns(self, parts: Column) -> list[Column]:
        raise NotImplementedError


class _IdPairRule(LineRule):
    """Two leading integer fields: a viewer and a movie."""

    def checks(self, parts: Column) -> Column:
        return as_int64(field(parts, 0)).isNotNull() & as_int64(field(parts, 1)).isNotNull()

    def columns(self, parts: Column) -> list[Column]:
        return [
            as_int64(field(parts, 0)).alias("user_id"),
            as_int64(field(parts, 1)).alias("movie_id"),
        ]


class _UserRule(LineRule):
    def checks(self, parts: Column) -> Column:
        return as_int64(field(parts, 0)).isNotNull()

    def columns(self, parts: Column) -> list[Column]:
        attribute = field(parts, 1)
        return [
            as_int64(field(parts, 0)).alias("user_id"),
            F.when(attribute != F.lit(""), attribute).alias("attribute"),
        ]


class _RatingRule(_IdPairRule):
    def checks(self, parts: Column) -> Column:
        return super().checks(parts) & as_finite_double(field(parts, 2)).isNotNull()

    def columns(self, parts: Column) -> list[Column]:
        return super().columns(parts) + [as_finite_double(field(parts, 2)).alias("rating")]


class _PointRule(LineRule):
    def checks(self, parts: Column) -> Column:
        ok = F.lit(True)
        for i in range(4):
            ok = ok & as_finite_double(field(parts, i)).isNotNull()
        return ok

    def columns(self, parts: Column) -> list[Column]:
        return [
            F.array(*[as_finite_double(field(parts, i)) for i in range(4)]).alias("features"),
            field(parts, 4).alias("label"),
        ]


INTERACTIONS = _IdPairRule("ratings.dat", "::", False, 2)
USERS = _UserRule("users.dat", "::", False, 2)
RATINGS = _RatingRule("ratings.csv", ",", True, 3)
PAIRS = _IdPairRule("testing.csv", ",", True, 2)
POINTS = _PointRule("specimens.data", ",", False, 5)
RULES = {r.file_name: r for r in (INTERACTIONS, USERS, RATINGS, PAIRS, POINTS)}


def lines_from_text(spark, paths: str | list[str]) -> DataFrame:
    """Raw text files as ``(file_name, line_no, line)``, the layout the readers take.

    ``file_name`` is the file's base name and ``line_no`` counts lines from 1
    in file order.  Large files are read as several splits in parallel; lines
    are ordered by their split's byte offset (from the file metadata column)
    and then by position within the split, which
    ``monotonically_increasing_id`` preserves.
    """
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    numbered = with_row_index(raw, ["file_name", "_block", "_pos"], "_i")
    starts = numbered.groupBy("file_name").agg(F.min("_i").alias("_first"))
    return numbered.join(starts, "file_name").select(
        "file_name", (F.col("_i") - F.col("_first") + 1).alias("line_no"), "line"
    )


def _lines_of(lines: DataFrame, rule: LineRule) -> DataFrame:
    return lines.filter(F.col("file_name") == rule.file_name)


def _valid(lines: DataFrame, rule: LineRule) -> DataFrame:
    own = _lines_of(lines, rule).withColumn("_parts", rule.parts())
    return own.filter(rule.status() == F.lit(VALID)).select("line_no", *rule.columns(F.col("_parts")))


def read_interactions(lines: DataFrame) -> DataFrame:
    """``ratings.dat`` lines as ``(line_no, user_id, movie_id)``; later fields ignored."""
    return _valid(lines, INTERACTIONS)


def read_users(lines: DataFrame) -> DataFrame:
    """``users.dat`` lines as ``(line_no, user_id, attribute)``; empty attribute is null."""
    return _valid(lines, USERS)


def read_ratings(lines: DataFrame) -> DataFrame:
    """``ratings.csv`` lines as ``(line_no, user_id, movie_id, rating)``, headers skipped."""
    return _valid(lines, RATINGS)


def read_pairs(lines: DataFrame) -> DataFrame:
    """``testing.csv`` lines as ``(line_no, user_id, movie_id)``, headers skipped."""
    return _valid(lines, PAIRS)


def read_points(lines: DataFrame) -> DataFrame:
    """``specimens.data`` lines as numbered points ``(point_id, line_no, features, label)``.

    Valid lines are numbered 0, 1, 2, ... in ascending ``line_no`` without
    gathering them into one task.
    """
    valid = _valid(lines, POINTS)
    return with_row_index(valid, ["line_no"], "point_id").select("point_id", "line_no", "features", "label")


def judge_lines(lines: DataFrame) -> DataFrame:
    """Every landed line with its ``status`` under its file's rule.

    Lines of a file name without a reader are rejected.
    """
    status: Column = F.lit(REJECTED)
    for name, rule in RULES.items():
        status = F.when(F.col("file_name") == name, rule.status()).otherwise(status)
    return lines.select("file_name", "line_no", "line", status.alias("status"))


def quarantine_landed_lines(lines: DataFrame) -> DataFrame:
    """Every line its file's reader rejects, exactly as stored."""
    return judge_lines(lines).filter(F.col("status") == REJECTED).select("file_name", "line_no", "line")


def ingest_summary(lines: DataFrame) -> DataFrame:
    """Per file name: all lines, headers, valid and rejected lines."""
    judged = judge_lines(lines)

    def n(status: str) -> Column:
        return F.sum(F.when(F.col("status") == status, 1).otherwise(0)).cast("bigint")

    return judged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        n(HEADER).alias("n_headers"),
        n(VALID).alias("n_valid"),
        n(REJECTED).alias("n_rejected"),
    )


READERS = {
    "interactions": read_interactions,
    "users": read_users,
    "ratings": read_ratings,
    "pairs": read_pairs,
    "points": read_points,
}


def landed_file_ingest(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the five typed tables and the quarantine table, return the per-file summary.

    Each output is written with overwrite, so a rerun over the same input
    replaces its outputs instead of appending to them.
    """
    base = out_dir.rstrip("/")
    for name, reader in READERS.items():
        reader(lines).write.mode("overwrite").parquet(f"{base}/{name}")
    quarantine_landed_lines(lines).write.mode("overwrite").parquet(f"{base}/quarantine")
    return ingest_summary(lines)
