"""Exact top-k inner products with a pivot table that rules candidates out.

The distance of every vector to a set of pivots is computed once.  By the
triangle inequality the largest difference between a query's and a candidate's
pivot distances is a lower bound on their own distance, and so gives an upper bound on their
inner product.  Candidates with similar pivot distances share one bound.  They are
evaluated in the order of their bounds, many queries at a time, and a query stops when no
later candidate can enter its k best.

Queries and candidates are dealt to blocks of bounded size.  A task compares one
block of queries with one of candidates and returns the k best of each query
there, from which the overall best are taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orchard.llm.store import stored

# Pivots, and the rows they are chosen from.  Any rows give right results; far ones give tighter bounds.
PIVOTS, _PIVOT_SAMPLE = 16, 1000
# Vector components in a block, so that long vectors take no more memory than many short ones.
_BLOCK_VALUES = 1 << 22
# Rows that share a bound, runs evaluated in one step, and queries that go through them together.
_RUN, _RUNS_AT_ONCE, _QUERIES = 64, 32, 256


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of each row to each pivot; of two lengths the shorter counts as filled up with zeros."""
    shared = min(rows.shape[1], pivots.shape[1])
    squares = (rows**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1)[None] - 2 * rows[:, :shared] @ pivots[:, :shared].T
    return np.sqrt(np.maximum(squares, 0))


def far_rows(rows: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Up to ``count`` rows far from each other: each next one is the row farthest from those before it."""
    chosen, far = [0], np.full(len(rows), np.inf)
    while len(chosen) < min(count, len(rows)):
        far = np.minimum(far, _distances(rows, rows[chosen[-1:]])[:, 0])
        chosen.append(int(far.argmax()))
    return rows[chosen]


def _with_pivot_distances(rows: DataFrame) -> DataFrame:
    """Add each vector's ``distances`` to pivots chosen from all rows, and store the result."""
    sample = rows.orderBy(F.xxhash64("id"), "id", "vector").limit(_PIVOT_SAMPLE).select("vector").toPandas()["vector"]
    pivots = np.zeros((len(sample), max(map(len, sample), default=0)))
    for i, vector in enumerate(sample):
        pivots[i, : len(vector)] = vector
    if len(sample):
        pivots = far_rows(pivots)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby("size"):
                yield same.assign(distances=list(_distances(np.stack(same["vector"]).astype(np.float64), pivots)))

    return stored(rows.mapInPandas(measure, "id long, asks boolean, size int, vector array<long>, distances array<double>"), "pivot-distances")


def top_of_block(
    query_ids: np.ndarray, queries: np.ndarray, to_queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, to_rows: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` best candidates of a block by inner product, ties to the smaller id, never itself.

    Vectors hold integers, and ``to_queries`` and ``to_rows`` their distances to the same pivots.  Returns query ids,
    candidate ids and scores.
    """
    largest = max(np.abs(queries).max(initial=0), np.abs(rows).max(initial=0))
    # Products are exact as doubles up to 2^53, and as 64-bit integers beyond.
    exact = np.float64 if float(largest) ** 2 * queries.shape[1] < 2**53 else np.int64
    real_queries, real_rows = queries.astype(np.float64), rows.astype(np.float64)
    # Rows near the same pivot, and as far from it, share a run.
    order = np.lexsort((to_rows.min(axis=1), to_rows.argmin(axis=1)))
    ids, rows, to_rows = ids[order], rows[order].astype(exact), to_rows[order]
    runs = np.arange(0, len(rows), _RUN)
    nearest, farthest = np.minimum.reduceat(to_rows, runs), np.maximum.reduceat(to_rows, runs)
    norms = np.maximum.reduceat((real_rows[order] ** 2).sum(axis=1), runs)
    out = []
    for i in range(0, len(queries), _QUERIES):
        part = slice(i, i + _QUERIES)
        apart = np.zeros((len(query_ids[part]), len(runs)))
        for p, own in enumerate(to_queries[part].T[:, :, None]):
            np.maximum(apart, np.maximum(nearest[:, p] - own, own - farthest[:, p]), out=apart)
        both = (real_queries[part] ** 2).sum(axis=1)[:, None] + norms
        # Rounding may not rule out a candidate that ties with the last place.
        bound = (both - apart**2) / 2 + 1e-6 * (1 + both)
        who, found, scores = _best_by_bound(query_ids[part], queries[part].astype(exact), ids, rows, runs, bound, k)
        out.append((query_ids[part][who], ids[found], scores.astype(np.int64)))
    return tuple(np.concatenate(c) for c in zip(*out)) if out else (ids[:0], ids[:0], np.zeros(0, np.int64))


def _best_by_bound(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, runs: np.ndarray, bound: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Evaluate runs of rows, those with the highest bounds first, until no query can gain from the rest.

    Returns the positions of queries and rows, and their scores.
    """
    by_bound = np.argsort(-bound.max(axis=0), kind="stable")
    still_possible = np.maximum.accumulate(bound[:, by_bound[::-1]], axis=1)[:, ::-1]
    none = -np.inf if rows.dtype == np.float64 else np.iinfo(np.int64).min
    last_place = np.full(len(queries), none, rows.dtype)
    who, found, best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, rows.dtype)
    for j in range(0, len(runs), _RUNS_AT_ONCE):
        asking = np.flatnonzero(still_possible[:, j] >= last_place)
        if not len(asking):
            break
        at = (runs[by_bound[j : j + _RUNS_AT_ONCE], None] + np.arange(_RUN)).ravel()
        at = at[at < len(rows)]
        scores = queries[asking] @ rows[at].T
        scores[query_ids[asking, None] == ids[at]] = none
        least = last_place[asking]
        if len(at) > k:
            least = np.maximum(least, np.partition(scores, len(at) - k, axis=1)[:, len(at) - k])
        q, r = np.nonzero((scores >= least[:, None]) & (scores > none))
        who, found, best = np.append(who, asking[q]), np.append(found, at[r]), np.append(best, scores[q, r])
        ranked = np.lexsort((ids[found], -best, who))
        ranked = ranked[np.arange(len(ranked)) - np.searchsorted(who[ranked], who[ranked]) < k]
        who, found, best = who[ranked], found[ranked], best[ranked]
        many = np.bincount(who, minlength=len(queries))
        full = many == k
        last_place[full] = best[np.cumsum(many)[full] - 1]
    return who, found, best


def top_inner_products(
    vectors: DataFrame, is_query: str, k: int = 20, id_column: str = "vec_id", vector: str = "embedding", scale: float = 64.0, block_rows: int = 65_536
) -> DataFrame:
    """The ``k`` candidates with the largest inner product for every query row.

    Components become ``floor(scale * x)``.  ``is_query`` is an SQL condition on the rows; every
    row is a candidate for all queries but itself.  Returns ``query_id``, ``rank`` from 1, the candidate's id and
    ``score``; ties go to the smaller id.  Null and empty vectors and those that hold a null or a non-finite component
    take no part, nor do null ids.  Vectors of other lengths aren't compared with each other.  Each row that repeats an
    id is a candidate, but an id asks once for each length, with its smallest vector.  A task compares at most about
    ``block_rows`` queries with as many rows, fewer if vectors are long.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = (
        vectors.where(F.col(id_column).isNotNull() & (F.size(vector) > 0) & F.forall(vector, finite))
        .select(
            F.col(id_column).cast("long").alias("id"), F.expr(f"coalesce({is_query}, false)").alias("asks"), F.size(vector).alias("size"),
            F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
        )
    )
    rows = _with_pivot_distances(rows)
    counts = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("asks").alias("queries"), F.max("size").alias("longest")).first()
    block_rows = min(block_rows, max(1, _BLOCK_VALUES // (counts["longest"] or 1)))
    blocks = lambda n: max(1, -(-n // block_rows))
    row_blocks, query_blocks = blocks(counts["rows"]), blocks(counts["queries"])
    deal = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asking = rows.where("asks").groupBy("id", "size").agg(F.min(F.struct("vector", "distances")).alias("least")).select("id", "size", "least.*")
    asked = asking.select("id", "size", "vector", "distances", deal(query_blocks, "query").alias("q"), every(row_blocks).alias("r"))
    held = rows.select("id", "size", "vector", "distances", every(query_blocks).alias("q"), deal(row_blocks, "row").alias("r"))

    def compare(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")
        sides = [(side["id"].to_numpy(), np.stack(side["vector"]), np.stack(side["distances"])) for side in (queries, candidates)]
        found = top_of_block(*sides[0], *sides[1], k)
        return pd.DataFrame(dict(zip(("query_id", "id", "score"), found)))

    keys = ["q", "r", "size"]
    best = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(compare, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_column), "score")
    )
