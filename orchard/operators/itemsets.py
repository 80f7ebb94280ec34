"""Frequent itemset mining over baskets at an absolute, inclusive support.

Support is a number of baskets and an itemset is frequent when at least that
many baskets contain all of its items.  Itemsets are ascending arrays.

Two miners give the same rows:

* :func:`frequent_itemsets` - Spark ML's parallel FP-growth, no size limit.
* :func:`levelwise_itemsets` - Apriori levels as DataFrame joins: candidates
  one size up (:func:`extend_itemsets`), an all-subsets prune, and a
  containment count (:func:`itemset_support`).  It supports a size limit and
  a grouping column, so one run mines many segments side by side.

:func:`son_itemsets` is the two-pass partitioned method: mine every chunk of
baskets at a scaled support, then count the union of local results globally.

Supports are counted in blocks of baskets (:mod:`orchard.functions.bitmaps`): a
task intersects the bitmaps of a candidate's items and returns one number per
candidate, so no row is made for a candidate and a basket.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from orchard.functions.bitmaps import count_sets, frequent_sets, item_bitmaps
from orchard.operators.pairs import self_pairs
from orchard.session import checkpoint_root
from orchard.sources.text_sink import write_text_file

ITEMSETS_SCHEMA = "itemset array<bigint>, size int, support bigint"
# Most basket entries in a block, and candidates counted in one task.
BLOCK_ENTRIES = 4_000_000
CANDIDATES_AT_ONCE = 500_000


def _check_support(min_support: int) -> None:
    if not isinstance(min_support, int) or isinstance(min_support, bool) or min_support < 1:
        raise ValueError(f"min_support must be an integer >= 1, got {min_support!r}")


def _empty(baskets: DataFrame, schema: str = ITEMSETS_SCHEMA) -> DataFrame:
    return baskets.sparkSession.createDataFrame([], schema)


def basket_items(baskets: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Long form ``(group..., basket_id, item)`` of baskets, duplicates removed."""
    return baskets.select(
        *group, "basket_id", F.explode(F.array_distinct("items")).alias("item")
    )


def frequent_items(baskets: DataFrame, min_support: int, group: Sequence[str] = ()) -> DataFrame:
    """Items contained in at least ``min_support`` baskets, with that count."""
    _check_support(min_support)
    counts = basket_items(baskets, group).groupBy(*group, "item").agg(
        F.count(F.lit(1)).alias("support")
    )
    return counts.filter(F.col("support") >= min_support)


def frequent_baskets(members: DataFrame, min_support: int) -> DataFrame:
    """Baskets of the frequent items alone, from distinct ``(basket_id, item)`` rows.

    Infrequent items are in no frequent itemset, so they go before any basket is built.
    """
    _check_support(min_support)
    kept = members.groupBy("item").agg(F.count(F.lit(1)).alias("support")).filter(F.col("support") >= min_support)
    return members.join(kept.select("item"), "item", "left_semi").groupBy("basket_id").agg(
        F.array_sort(F.collect_list("item")).alias("items")
    )


def _drop_one(itemset: str, size: int):
    """All subsets of ``itemset`` (of known ``size``) that leave out one position."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(size - 1)),
        lambda p: F.filter(F.col(itemset), lambda x, i: i != p),
    )


def extend_itemsets(
    itemsets: DataFrame, size: int | None = None, group: Sequence[str] = ()
) -> DataFrame:
    """Candidates one size up: each distinct union of two input sets with one more item.

    Input sets all have ``size`` items (read from the data when not given).
    Two sets whose union has one more item share all but one item, so they
    meet in an equi-join on their common subset (for singletons the empty
    set, which all share); subsets shared by many sets are split into block
    pairs so no task pairs them all.  No further subset test is applied here.
    """
    sets = itemsets.select(*group, "itemset")
    if size is None:
        first = sets.select(F.size("itemset").alias("s")).first()
        if first is None:
            return sets.limit(0)
        size = first["s"]
    subsets = sets.select(*group, "itemset", F.explode(_drop_one("itemset", size)).alias("_sub"))
    joined = self_pairs(subsets, [*group, "_sub"], "itemset", {"itemset": "_a"}, {"itemset": "_b"})
    union = F.array_sort(F.array_union("_a", "_b"))
    return (
        joined.select(*group, union.alias("itemset"))
        .filter(F.size("itemset") == size + 1)
        .distinct()
    )


def _prune(candidates: DataFrame, frequent: DataFrame, size: int, group: Sequence[str]) -> DataFrame:
    """Keep candidates of ``size`` items whose every one-smaller subset is frequent."""
    subsets = candidates.select(*group, "itemset", F.explode(_drop_one("itemset", size)).alias("_sub"))
    known = frequent.select(*group, F.col("itemset").alias("_sub"))
    present = subsets.join(known, [*group, "_sub"], "left_semi")
    return (
        present.groupBy(*group, "itemset")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") == size)
        .select(*group, "itemset")
    )


def _count_in_block(entries: pa.Table, candidates: pa.Table, group: Sequence[str]) -> pa.Table:
    """How many of one block's baskets hold each candidate."""
    names, maps = item_bitmaps(entries.column("basket_id").to_numpy(), entries.column("item").to_numpy())
    sets = candidates.column("itemset").combine_chunks()
    items, ends = sets.flatten().to_numpy(zero_copy_only=False), sets.offsets.to_numpy()
    ends = ends - ends[0]
    row = np.searchsorted(names, items)
    known = row < len(names)
    known[known] = names[row[known]] == items[known]
    sizes = np.diff(ends)
    counts = np.zeros(len(sets), np.int64)
    # A candidate with an item that the block lacks is in none of its baskets.
    lacking = np.append(0, np.cumsum(~known))
    whole = lacking[ends[1:]] == lacking[ends[:-1]]
    for size in np.unique(sizes[whole & (sizes > 0)]):
        at = np.flatnonzero(whole & (sizes == size))
        counts[at] = count_sets(maps, row[ends[at][:, None] + np.arange(size)])
    found = candidates.select([*group, "itemset"]).append_column("support", pa.array(counts))
    return found.filter(pa.array(counts > 0))


def itemset_support(
    baskets: DataFrame, candidates: DataFrame, group: Sequence[str] = (), members: DataFrame | None = None
) -> DataFrame:
    """How many baskets contain each candidate; candidates in no basket give no row.

    Baskets are dealt to blocks, and items that no candidate names are left out first.  A task counts all candidates
    of a block with bitmaps; only its sums are shuffled.  ``members`` is the long form of the baskets, if it is at hand.
    """
    group = list(group)
    checkpoint_root(baskets.sparkSession)
    members = members if members is not None else basket_items(baskets, group)
    candidates = candidates.select(*group, "itemset").distinct().checkpoint()
    named = candidates.select(*group, F.explode("itemset").alias("item")).distinct()
    entries = members.join(named, [*group, "item"], "left_semi")
    n_blocks = -(-members.count() // BLOCK_ENTRIES) or 1
    n_parts = -(-candidates.count() // CANDIDATES_AT_ONCE) or 1
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    keys = [*group, "_block", "_part"]
    blocks = entries.select(*group, "basket_id", "item", dealt("basket_id", n_blocks).alias("_block")).withColumn("_part", each(n_parts))
    asked = candidates.withColumn("_part", dealt("itemset", n_parts)).withColumn("_block", each(n_blocks))
    schema = StructType([*[candidates.schema[c] for c in group], candidates.schema["itemset"], StructField("support", LongType())])
    counted = blocks.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(lambda b, c: _count_in_block(b, c, group), schema)
    return counted.groupBy(*group, "itemset").agg(F.sum("support").alias("support"))


def levelwise_itemsets(
    baskets: DataFrame,
    min_support: int,
    max_size: int | None = None,
    group: Sequence[str] = (),
) -> DataFrame:
    """All frequent itemsets up to ``max_size`` items, mined level by level.

    With ``group`` columns on the baskets, every group is mined separately
    (support counted within the group) in the same distributed passes.
    Each level is checkpointed, so lineage stays short however many levels run.
    """
    _check_support(min_support)
    if max_size is not None and max_size < 1:
        raise ValueError(f"max_size must be >= 1, got {max_size!r}")
    checkpoint_root(baskets.sparkSession)
    group = list(group)
    members = basket_items(baskets, group).persist()
    counts = members.groupBy(*group, "item").agg(F.count(F.lit(1)).alias("support")).persist()
    level = counts.filter(F.col("support") >= min_support).select(
        *group, F.array("item").alias("itemset"), F.lit(1).alias("size"), "support"
    ).checkpoint()
    levels = [level]
    size = 1
    n_level = level.count()
    while n_level >= 2 and (max_size is None or size < max_size):
        candidates = extend_itemsets(level, size, group)
        if size + 1 > 2:
            candidates = _prune(candidates, level, size + 1, group)
        supported = itemset_support(baskets, candidates, group, members)
        level = (
            supported.filter(F.col("support") >= min_support)
            .select(*group, "itemset", F.lit(size + 1).alias("size"), "support")
            .checkpoint()
        )
        n_level = level.count()
        if n_level == 0:
            break
        levels.append(level)
        size += 1
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.select(*group, "itemset", F.col("size").cast("int"), F.col("support").cast("bigint"))


def frequent_itemsets(
    baskets: DataFrame, min_support: int, max_size: int | None = None
) -> DataFrame:
    """Every itemset contained in at least ``min_support`` baskets.

    Without a size limit this is FP-growth.  Spark ML takes a fraction and
    rounds the count threshold up, so ``(s - 0.5) / n`` yields exactly ``s``.
    """
    _check_support(min_support)
    if max_size is not None:
        return levelwise_itemsets(baskets, min_support, max_size)
    items = baskets.select(F.array_distinct("items").alias("items"))
    n = items.count()
    if n == 0 or min_support > n:
        return _empty(baskets)
    model = FPGrowth(itemsCol="items", minSupport=(min_support - 0.5) / n, minConfidence=1.0).fit(items)
    return model.freqItemsets.select(
        F.array_sort("items").alias("itemset"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("support"),
    ).filter(F.col("support") >= min_support)


def _mine_chunk(entries: pa.Table, least: int) -> pa.Table:
    names, maps = item_bitmaps(entries.column("basket_id").to_numpy(), entries.column("item").to_numpy())
    found = [names[list(rows)].tolist() for rows in frequent_sets(maps, least)]
    return pa.table({"itemset": pa.array(found, pa.list_(pa.int64()))})


def son_itemsets(baskets: DataFrame, min_support: int, chunks: int) -> DataFrame:
    """Two-pass partitioned mining with the same result as :func:`frequent_itemsets`.

    Pass 1 mines each chunk of baskets in one task, at the support divided by the number of chunks; an itemset
    frequent overall reaches that in at least one chunk, so none is lost.  Pass 2 counts the distinct local
    results over all baskets.  There are at least ``chunks`` chunks, and more if one would exceed ``BLOCK_ENTRIES``
    entries.  Items that are infrequent by themselves are left out before anything else.
    """
    _check_support(min_support)
    if not isinstance(chunks, int) or isinstance(chunks, bool) or chunks < 1:
        raise ValueError(f"chunks must be an integer >= 1, got {chunks!r}")
    members = basket_items(baskets)
    kept = members.join(frequent_items(baskets, min_support).select("item"), "item", "left_semi").persist()
    n_chunks = max(chunks, -(-kept.count() // BLOCK_ENTRIES))
    least = math.ceil(min_support / n_chunks)
    chunked = kept.withColumn("_chunk", F.pmod(F.xxhash64("basket_id"), F.lit(n_chunks)))
    local = chunked.groupBy("_chunk").applyInArrow(lambda entries: _mine_chunk(entries, least), "itemset array<bigint>")
    counted = itemset_support(baskets, local, members=kept)
    return counted.filter(F.col("support") >= min_support).select(
        "itemset", F.size("itemset").cast("int").alias("size"), F.col("support").cast("bigint")
    )


def itemsets_by_size(itemsets: DataFrame) -> DataFrame:
    """One row per size: the itemset count and the text line of that size.

    A line lists the size's itemsets as ``(a,b,c)``, items ascending and
    itemsets in ascending numeric lexicographic order, joined by ``,``.  The
    ordering is done on the numeric arrays before anything becomes text.
    """
    text = F.transform(
        F.array_sort(F.collect_list("itemset")),
        lambda s: F.concat(F.lit("("), F.array_join(F.transform(s, lambda x: x.cast("string")), ","), F.lit(")")),
    )
    return itemsets.groupBy(F.col("size").cast("int").alias("size")).agg(
        F.count(F.lit(1)).alias("n_itemsets"), F.array_join(text, ",").alias("line")
    )


def itemset_lines(itemsets: DataFrame) -> DataFrame:
    """``line_no, line``: the lines of :func:`itemsets_by_size` in ascending size from 0.

    There is one line per itemset size, a handful of rows, so a plain rank
    over the sizes is enough.
    """
    by_size = itemsets_by_size(itemsets)
    order = Window.orderBy("size")
    return by_size.select(
        (F.row_number().over(order) - 1).cast("bigint").alias("line_no"), "line"
    )


def write_itemsets(itemsets: DataFrame, path: str) -> DataFrame:
    """Write one line per itemset size at ``path`` (no counts) and return the lines."""
    lines = itemset_lines(itemsets).persist()
    write_text_file(lines, path)
    return lines
