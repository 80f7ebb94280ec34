"""Near-duplicate documents by SimHash fingerprints, linked through BK-trees.

Every text gets a 64-bit fingerprint: each word shingle's XXH64 votes on every
bit.  Documents whose fingerprints differ in at most ``max_bits`` bits are
linked, and linked documents form groups.

Copies collapse first: the search runs over distinct fingerprints.  If two
fingerprints differ in at most r bits, one of r + 1 equal bands of bits is the
same in both, so it is enough to search among fingerprints that share a band.
Likewise k of r + k narrower bands are the same, which together are more bits.  The
more fingerprints there are, the more bits are asked to agree, so the sets
stay small; the links are the same for any k.
Each such set is indexed by BK-trees, where a child is keyed by its Hamming
distance to its parent and a search follows only the keys within r of the
query's own distance.  A set of more than ``shard_size`` fingerprints is cut
into shards with one tree each, and each tree is sent to the tasks that hold the
shards to compare with it.  From a set only links to the smallest fingerprint
reached in it come back, never all pairs, and the links are joined into groups
by ``connected_components``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.components import connected_components
from orchard.llm.store import stored

_SEED = 42
_BITS = 64


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a UTF-8 text: A-Z lower-cased, words split at ASCII white space.

    A text with fewer words than a shingle is one shingle; one without words
    gives 0.  A bit is set if it is set in over half of the shingles' hashes.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], _SEED) for a, b in zip(starts[: len(words) - width + 1].tolist(), (ends[width - 1 :] - 1).tolist())),
        np.uint64,
        len(words) - width + 1,
    )
    votes = np.zeros(_BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)]
        votes += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def with_fingerprint(docs: DataFrame, shingle_words: int = 3, text: str = "text", name: str = "simhash") -> DataFrame:
    """Add each text's fingerprint as a signed 64-bit integer; a null text counts as empty."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint((t or "").encode(), shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return docs.withColumn(name, of(F.col(text)))


class BKForest:
    """BK-trees over several sets of fingerprints, built and searched level by level."""

    def __init__(self, keys: np.ndarray, tree: np.ndarray):
        """``tree`` numbers each key's tree from 0; a tree's first key is its root."""
        self.keys = keys
        n = len(keys)
        roots = np.full(int(tree.max()) + 1 if n else 0, n)
        np.minimum.at(roots, tree, np.arange(n))
        self.roots = roots
        edge_of, child = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        rows = np.setdiff1d(np.arange(n), roots)
        at = roots[tree[rows]]
        while len(rows):
            # All keys that wait at a node with the same distance go below one child: the first of them.
            edge = at * (_BITS + 1) + np.bitwise_count(keys[rows] ^ keys[at])
            edges, firsts, group = np.unique(edge, return_index=True, return_inverse=True)
            edge_of.append(edges)
            child.append(rows[firsts])
            at = rows[firsts][group]
            keep = at != rows
            rows, at = rows[keep], at[keep]
        edge_of, child = np.concatenate(edge_of), np.concatenate(child)
        order = np.argsort(edge_of)
        self._edges, self._children = edge_of[order], child[order]

    def within(self, queries: np.ndarray, tree: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, key) of indexes at most ``radius`` bits apart; each query searches one tree."""
        found_query, found_key = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        who, node = np.arange(len(queries)), self.roots[tree]
        while len(who):
            far = np.bitwise_count(queries[who] ^ self.keys[node]).astype(np.int64)
            near = far <= radius
            found_query.append(who[near])
            found_key.append(node[near])
            low = np.searchsorted(self._edges, node * (_BITS + 1) + np.maximum(far - radius, 0))
            high = np.searchsorted(self._edges, node * (_BITS + 1) + np.minimum(far + radius, _BITS), side="right")
            many = high - low
            who = np.repeat(who, many)
            within = np.arange(len(who)) - np.repeat(np.cumsum(many) - many, many)
            node = self._children[np.repeat(low, many) + within]
        return np.concatenate(found_query), np.concatenate(found_key)


def _links(bucket: np.ndarray, is_tree: np.ndarray, is_query: np.ndarray, keys: np.ndarray, radius: int) -> pa.RecordBatch:
    """Links that connect the same fingerprints as all pairs within ``radius`` in each bucket."""
    _, group = np.unique(bucket, return_inverse=True)
    tree_rows = np.flatnonzero(is_tree)
    _, trees = np.unique(group[tree_rows], return_inverse=True)
    tree_of = np.full(group.max() + 1, -1)
    tree_of[group[tree_rows]] = trees
    query_rows = np.flatnonzero(is_query & (tree_of[group] >= 0))
    forest = BKForest(keys[tree_rows], trees)
    root = np.arange(len(keys))
    step = 4096
    for i in range(0, len(query_rows), step):
        part = query_rows[i : i + step]
        a, b = forest.within(keys[part], tree_of[group[part]], radius)
        a, b = part[a], tree_rows[b]
        while True:  # union by smallest index, with pointer jumping
            ra, rb = root[a], root[b]
            apart = ra != rb
            if not apart.any():
                break
            a, b = a[apart], b[apart]
            np.minimum.at(root, np.maximum(ra, rb)[apart], np.minimum(ra, rb)[apart])
            while not np.array_equal(above := root[root], root):
                root = above
    linked = np.flatnonzero(keys != keys[root])
    signed = keys.view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(signed[linked]), pa.array(signed[root[linked]])], names=["a", "b"])


def shared_bits(max_bits: int, count: int, set_size: int) -> list[int]:
    """Masks of bits, as signed integers, of which one at least is the same in any two fingerprints ``max_bits`` apart or less.

    They have so many bits that ``count`` evenly spread fingerprints fall into sets of ``set_size`` or fewer on average.
    """
    for bands in range(max_bits + 1, _BITS + 1):
        ends = [_BITS * i // bands for i in range(bands + 1)]
        parts = [(1 << high) - (1 << low) for low, high in zip(ends, ends[1:])]
        if count <= set_size << (bands - max_bits) * (_BITS // bands):
            masks = [sum(some) for some in combinations(parts, bands - max_bits)]
            return [m - (1 << _BITS) if m >> (_BITS - 1) else m for m in masks]
    raise ValueError(f"max_bits must be below {_BITS}, and count not astronomical: {max_bits!r}, {count!r}")


def fingerprint_links(prints: DataFrame, max_bits: int = 3, shard_size: int = 2048, expected: int | None = None) -> DataFrame:
    """Links ``a``, ``b`` that connect distinct fingerprints (column ``simhash``) like all close pairs do.

    ``expected`` is about how many there are, if known; they are counted otherwise.
    """
    masks = shared_bits(max_bits, prints.count() if expected is None else expected, shard_size)
    banded = prints.select("simhash", F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("simhash").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])).alias("bucket"))
    large = (
        banded.groupBy("bucket").count().where(F.col("count") > shard_size)
        .select("bucket", F.ceil(F.col("count") / shard_size).cast("int").alias("shards"))
    )
    shards = F.coalesce("shards", F.lit(1))
    cells = (
        banded.join(large, "bucket", "left")
        .withColumn("shards", shards)
        .withColumn("shard", F.pmod(F.xxhash64("simhash", F.lit("shard")), F.col("shards")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
        # The smaller shard's keys make the tree of a cell, and the larger shard's keys search it.
        .select(
            "simhash",
            F.xxhash64("bucket", F.least("shard", "other"), F.greatest("shard", "other")).alias("cell"),
            (F.col("shard") <= F.col("other")).alias("in_tree"),
            (F.col("shard") >= F.col("other")).alias("asks"),
        )
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted by cell; whole cells are searched together, and the last one waits for its end.
        waiting: list[pa.RecordBatch] = []
        rows = 0
        for batch in batches:
            waiting.append(batch)
            rows += batch.num_rows
            if rows < 200_000:
                continue
            table = pa.Table.from_batches(waiting).combine_chunks()
            cells_seen = table["cell"].to_numpy()
            end = int(np.flatnonzero(cells_seen == cells_seen[-1])[0])
            if end:
                yield run(table.slice(0, end))
            waiting, rows = table.slice(end).to_batches(), len(cells_seen) - end
        if rows:
            yield run(pa.Table.from_batches(waiting))

    def run(table: pa.Table) -> pa.RecordBatch:
        column = lambda name: table[name].to_numpy()
        return _links(column("cell"), column("in_tree"), column("asks"), column("simhash").view(np.uint64), max_bits)

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(search, "a long, b long")


def _grouped(docs: DataFrame, id_column: str, text: str, shingle_words: int, max_bits: int) -> DataFrame:
    """Per document ``id``, ``simhash``, its group's fingerprint ``component`` and smallest id ``component_id``."""
    prints = with_fingerprint(docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")), shingle_words)
    prints = stored(prints.select("id", "simhash"), "fingerprints")
    lowest = prints.groupBy("simhash").agg(F.min("id").alias("low"))
    components = connected_components(fingerprint_links(lowest.select("simhash"), max_bits, expected=prints.count()))
    grouped = lowest.join(components.withColumnRenamed("node", "simhash"), "simhash", "left").select(
        "simhash", "low", F.coalesce("component", "simhash").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("low").alias("component_id"))
    named = grouped.join(smallest, "component").select("simhash", "component", "component_id")
    return prints.join(named, "simhash").select("id", "simhash", "component", "component_id")


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Fingerprint every document and name its group of near duplicates.

    Returns ``id_column``, ``simhash`` and ``component_id``: the smallest id
    reachable over links, the document's own included.  Null, empty and
    blank texts have fingerprint 0 and are linked like any other; repeated ids
    keep their rows; an empty table gives no rows.  Other columns are ignored.
    """
    groups = _grouped(docs, id_column, text, shingle_words, max_bits)
    return groups.select(F.col("id").alias(id_column), "simhash", "component_id")


def keep_one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, all columns unchanged.

    If several rows of a group have that id, one of them is kept.  Rows that share an id but aren't near
    duplicates belong to different groups.  Rows with a null id are kept.
    """
    groups = stored(_grouped(docs, id_column, text, shingle_words, max_bits), "near-duplicate-groups")
    repeated = groups.where("id is not null").groupBy("id").count().where("count > 1").select(F.col("id").alias(id_column))
    extra = groups.where("component_id != id").select(F.col("id").alias(id_column))
    if not repeated.limit(1).count():
        return docs.join(extra, id_column, "left_anti")
    # An id doesn't tell its rows apart, so these are matched by fingerprint too.
    rows = docs.join(repeated, id_column, "left_semi").select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_column).alias("id"), F.col(text).alias("text")
    )
    first = (
        with_fingerprint(rows, shingle_words)
        .join(groups.where("component_id = id").distinct(), ["id", "simhash"])
        .groupBy("component").agg(F.min_by("row", F.coalesce("text", F.lit(""))).alias("row"))
    )
    return docs.join(extra.union(repeated).distinct(), id_column, "left_anti").select(docs.columns).union(first.select("row.*"))
