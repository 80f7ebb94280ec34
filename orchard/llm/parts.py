"""Joining rows to one row per key when many rows may share a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more than this share of all joined rows is split, so at most this many keys are.
SHARES = 2000


def join_counted(rows: DataFrame, counted: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Inner join of ``rows`` and ``counted`` on ``keys``, where no task gets more than a small share of the rows.

    ``counted`` is a stored table with one row per key, whose column ``size`` tells how many of ``rows`` have the key.  The
    rows of a large key are dealt to several parts and its counted row is copied to each.
    """
    share = max(1, (counted.agg(F.sum(size)).first()[0] or 0) // SHARES)
    parts = F.floor(F.col(size) / share).cast("int") + 1
    # At most SHARES keys can hold more than that share of the rows.
    large = F.broadcast(counted.where(F.col(size) > share).select(*keys, parts.alias("_parts")))
    part = F.pmod(F.xxhash64(*rows.columns), F.coalesce("_parts", F.lit(1))).cast("int")
    dealt = rows.join(large, keys, "left").select(*rows.columns, part.alias("_part"))
    last = F.when(F.col(size) > share, parts).otherwise(1) - 1
    copies = counted.withColumn("_part", F.explode(F.sequence(F.lit(0), last)))
    return dealt.join(copies, [*keys, "_part"]).drop("_part")
