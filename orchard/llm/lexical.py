"""Ranked lexical search: the documents that score highest for each item's terms.

Terms are runs of ASCII letters, digits and all characters beyond ASCII, with A-Z
in lower case; a 64-bit hash stands for each.  Scores are integers, so they are the
same on every machine: a term's weight falls with the number of documents that hold
it, and its impact on a document grows with its occurrences, less so in long ones.

Documents are dealt to shards of bounded size.  A shard's index holds, per term, one
compressed block of impacts for each range of documents, with the block's largest
impact.  The search is Block-Max MaxScore:

* the terms whose bounds together can't reach the k-th best score so far are
  non-essential; only documents that hold an essential term are looked at;
* a document is rejected as soon as its score so far and the block maxima of the
  terms left can't beat that score, and a term's block is decompressed only if some
  document is left that needs it.

Every shard returns its best k documents of each item, and those are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orchard.llm.store import stored
from orchard.llm.words import WORDS, slices, span_hashes, text_bytes, word_spans

_TERMS = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)]).astype(WORDS.dtype)
_FOLDED = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
# Terms in one shard, and items that one task searches for in it.
SHARD_TERMS = 8_000_000
ITEMS_AT_ONCE = 2000
# Documents in a range, at most 65,536; a block holds one term's impacts within a range.
RANGE_DOCS = 4096
# Leading bits of a term's hash in the table of wanted terms.
_WANTED_BITS = 20

_COUNTED = "id long, length long, terms array<long>, times array<int>"
_INDEX = "shard long, term long, range int, size int, top long, block binary"
_FOUND = "item_id long, doc_id long, score long"


def _count_terms(batch: pa.RecordBatch, wanted: np.ndarray | None) -> pa.RecordBatch:
    """Each row's number of terms, and its distinct wanted terms with their occurrences."""
    data, offsets = text_bytes(batch.column("text"))
    data = _FOLDED[data]
    starts, ends, bounds = word_spans(data, offsets, _TERMS)
    terms, rows = span_hashes(data, starts, ends), np.repeat(np.arange(batch.num_rows), np.diff(bounds))
    if wanted is not None:
        keep = wanted[terms >> np.uint64(64 - _WANTED_BITS)]
        terms, rows = terms[keep], rows[keep]
    order = np.lexsort((terms, rows))
    terms, rows = terms[order], rows[order]
    first = np.ones(len(terms), bool)
    first[1:] = (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1])
    at = np.flatnonzero(first)
    lists = pa.array(np.searchsorted(rows[at], np.arange(batch.num_rows + 1)), pa.int32())
    times = np.diff(np.append(at, len(terms))).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [
            batch.column("id").cast(pa.int64()), pa.array(np.diff(bounds), pa.int64()),
            pa.ListArray.from_arrays(lists, pa.array(terms[at].view(np.int64))), pa.ListArray.from_arrays(lists, pa.array(times)),
        ],
        ["id", "length", "terms", "times"],
    )


def _counted(table: DataFrame, row_id: str, text: str, wanted: np.ndarray | None = None) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield _count_terms(part, wanted)

    rows = table.select(F.col(row_id).alias("id"), F.col(text).alias("text")).where("id is not null")
    return rows.mapInArrow(count, _COUNTED).where("length > 0")


def _wanted_table(item_terms: DataFrame) -> np.ndarray:
    """A table of fixed size that marks the leading bits of all terms asked for.

    It lets tasks leave out most other terms at once, however many items there are; joins decide on the rest.
    """
    leading = F.shiftrightunsigned("term", 64 - _WANTED_BITS).alias("leading")
    # At most 2 ** _WANTED_BITS values.
    marked = np.zeros(1 << _WANTED_BITS, bool)
    marked[item_terms.select(leading).distinct().toPandas()["leading"].to_numpy(np.int64)] = True
    return marked


def _flat(table: pa.Table, column: str) -> np.ndarray:
    return table.column(column).combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _index_shard(table: pa.Table, range_docs: int) -> pa.Table:
    """Blocks of a shard's terms for each ``range_docs`` documents.  The block without a term holds the documents' ids, in order."""
    table = table.sort_by("id")
    ids = table.column("id").to_numpy()
    sizes = np.diff(table.column("terms").combine_chunks().offsets.to_numpy())
    terms, times = _flat(table, "terms"), _flat(table, "times").astype(np.int64)
    docs = np.repeat(np.arange(len(ids)), sizes)
    impacts = 1_000_000_000 * times // (1000 * times + 12 * table.column("norm").to_numpy()[docs])
    order = np.argsort(terms, kind="stable")
    terms, docs, impacts = terms[order], docs[order], impacts[order]
    new = np.ones(len(terms), bool)
    new[1:] = (terms[1:] != terms[:-1]) | (docs[1:] // range_docs != docs[:-1] // range_docs)
    starts = np.flatnonzero(new)
    stops = np.append(starts[1:], len(terms))
    places, small = (docs % range_docs).astype(np.uint16), impacts.astype(np.uint32)
    blocks = [
        pa.compress(places[a:b].tobytes() + small[a:b].tobytes(), "lz4_raw", asbytes=True) for a, b in zip(starts.tolist(), stops.tolist())
    ]
    shard = table.column("shard")[0].as_py()
    n = len(starts) + 1
    return pa.table({
        "shard": pa.array(np.full(n, shard)),
        "term": pa.array([None, *terms[starts].tolist()], pa.int64()),
        "range": pa.array(np.append(0, docs[starts] // range_docs), pa.int32()),
        "size": pa.array(np.append(len(ids), stops - starts), pa.int32()),
        "top": pa.array(np.append(0, np.maximum.reduceat(impacts, starts) if len(starts) else []).astype(np.int64)),
        "block": pa.array([pa.compress(ids.tobytes(), "lz4_raw", asbytes=True), *blocks], pa.binary()),
    })


class _Blocks:
    """One shard's blocks by term and range, decompressed at most once while a range is searched."""

    def __init__(self, index: pa.Table, range_docs: int):
        self.range_docs = range_docs
        has_term = index.column("term").is_valid().to_numpy()
        ids = index.filter(pa.array(~has_term))
        self.ids = np.frombuffer(pa.decompress(ids.column("block")[0].as_py(), 8 * ids.column("size")[0].as_py(), "lz4_raw"), np.int64)
        index = index.filter(pa.array(has_term))
        self.terms, self.number = np.unique(index.column("term").to_numpy(), return_inverse=True)
        self._size, self._data = index.column("size").to_numpy(), index.column("block")
        ranges = index.column("range").to_numpy()
        shape = (len(self.terms), -(-len(self.ids) // range_docs))
        self.tops = np.zeros(shape, np.int64)
        self.tops[self.number, ranges] = index.column("top").to_numpy()
        self._row = np.full(shape, -1)
        self._row[self.number, ranges] = np.arange(index.num_rows)
        self._open: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def next_range(self) -> None:
        self._open.clear()

    def impacts(self, term: int, at: int) -> tuple[np.ndarray, np.ndarray]:
        """Places within the range of the documents that hold the term, and the impacts on them."""
        if term not in self._open:
            row = self._row[term, at]
            n = int(self._size[row])
            data = pa.decompress(self._data[row].as_py(), 6 * n, "lz4_raw")
            self._open[term] = np.frombuffer(data, np.uint16, n), np.frombuffer(data, np.uint32, n, 2 * n).astype(np.int64)
        return self._open[term]


class _Item:
    """One item's terms in a shard, in ascending order of their bounds, and its best documents so far."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, tops: np.ndarray, k: int):
        bounds = weights * tops[terms].max(axis=1)
        order = np.argsort(bounds, kind="stable")
        self.terms, self.weights = terms[order], weights[order]
        self.reach = np.cumsum(bounds[order])
        self.tops = tops[self.terms] * self.weights[:, None]
        self.k, self.floor = k, 0
        self.scores, self.docs = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def search(self, blocks: _Blocks, at: int) -> None:
        """Look for documents above the floor in one range.

        Ranges come in ascending order of ids, so a later document of equal score ranks behind and isn't needed.
        """
        tops = self.tops[:, at]
        rest = int(tops.sum())
        if rest <= self.floor:
            return
        scores = np.zeros(blocks.range_docs, np.int64)
        essential = int(np.searchsorted(self.reach, self.floor, side="right"))
        for i in range(len(tops) - 1, essential - 1, -1):
            if tops[i]:
                places, impacts = blocks.impacts(self.terms[i], at)
                scores[places] += self.weights[i] * impacts
                rest -= int(tops[i])
        left = np.flatnonzero((scores > 0) & (scores + rest > self.floor))
        for i in range(essential - 1, -1, -1):
            if not len(left):
                return
            if tops[i]:
                places, impacts = blocks.impacts(self.terms[i], at)
                scores[places] += self.weights[i] * impacts
                rest -= int(tops[i])
                left = left[scores[left] + rest > self.floor]
        self._keep(scores[left], at * blocks.range_docs + left)

    def _keep(self, scores: np.ndarray, docs: np.ndarray) -> None:
        scores, docs = np.concatenate([self.scores, scores]), np.concatenate([self.docs, docs])
        best = np.lexsort((docs, -scores))[: self.k]
        self.scores, self.docs = scores[best], docs[best]
        if len(best) == self.k:
            self.floor = int(self.scores[-1])


def _search_shard(index: pa.Table, asked: pa.Table, k: int, range_docs: int) -> pa.Table:
    """The best ``k`` documents of each item in one shard."""
    none = pa.table({c: pa.array([], pa.int64()) for c in ("item_id", "doc_id", "score")})
    if not index.num_rows or not asked.num_rows:
        return none
    blocks = _Blocks(index, range_docs)
    asked = asked.sort_by("item_id")
    items, terms, weights = (asked.column(c).to_numpy() for c in ("item_id", "term", "weight"))
    at = np.searchsorted(blocks.terms, terms)
    known = (at < len(blocks.terms)) & (weights > 0)
    known[known] = blocks.terms[at[known]] == terms[known]
    items, at, weights = items[known], at[known], weights[known]
    if not len(items):
        return none
    names, starts = np.unique(items, return_index=True)
    stops = np.append(starts[1:], len(items))
    searches = [_Item(at[a:b], weights[a:b], blocks.tops, k) for a, b in zip(starts.tolist(), stops.tolist())]
    for n in range(blocks.tops.shape[1]):
        blocks.next_range()
        for search in searches:
            search.search(blocks, n)
    return pa.table({
        "item_id": np.repeat(names, [len(s.docs) for s in searches]),
        "doc_id": blocks.ids[np.concatenate([s.docs for s in searches])],
        "score": np.concatenate([s.scores for s in searches]),
    })


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 20, text: str = "text", doc_id: str = "doc_id", item_id: str = "item_id",
    shard_terms: int = SHARD_TERMS, items_at_once: int = ITEMS_AT_ONCE, range_docs: int = RANGE_DOCS,
) -> DataFrame:
    """The ``k`` highest-scoring documents for every item: ``item_id, rank, doc_id, score``.

    An item's terms are those of its ``text``, repeats included.  With N the documents that hold a term at all, L their
    terms and df the documents with a given term, that term's weight is floor(1000 ln((2N + 2) / (2 df + 1))).  In a
    document of n terms it scores weight * (10^9 tf div (1000 tf + 12 m)), where m = 75 + (25 n N div L).  Ranks start at
    1, equal scores go by ascending document id, and documents with score 0 are left out.

    Null and empty texts have no terms.  Rows without an id take no part; of items with equal ids the largest text
    counts; documents with equal ids are ranked each.  Documents are searched in shards of about ``shard_terms`` terms,
    for ``items_at_once`` items at a time, and in blocks that span ``range_docs`` documents.
    """
    single = items.groupBy(F.col(item_id).alias("item_id")).agg(F.max(text).alias("text"))
    asked = _counted(single, "item_id", "text").select(F.col("id").alias("item_id"), F.explode(F.arrays_zip("terms", "times")).alias("t"))
    asked = stored(asked.select("item_id", F.col("t.terms").alias("term"), F.col("t.times").alias("times")), "item-terms")

    counted = stored(_counted(docs, doc_id, text, _wanted_table(asked)), "document-terms")
    total = counted.agg(F.count(F.lit(1)).alias("documents"), F.sum("length").alias("terms")).first()
    n, length = total["documents"], total["terms"] or 1
    shards = -(-length // shard_terms)

    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n + 2) / (2 * F.col("df") + 1)))
    weighted = stored(asked.join(holding, "term").select("item_id", "term", (F.col("times") * weight).alias("weight")), "item-weights")

    dealt = counted.select(
        F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"), "id", F.expr(f"75 + (25 * length * {n}L) div {length}L").alias("norm"), "terms", "times"
    )
    index = stored(dealt.groupBy("shard").applyInArrow(lambda rows: _index_shard(rows, range_docs), _INDEX), "lexical-index")

    parts = -(-asked.select("item_id").distinct().count() // items_at_once) or 1
    each = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    of_shard = index.withColumn("part", each(parts))
    of_items = weighted.withColumn("part", F.pmod(F.xxhash64("item_id"), F.lit(parts)).cast("long")).withColumn("shard", each(shards))
    found = of_shard.groupBy("shard", "part").cogroup(of_items.groupBy("shard", "part")).applyInArrow(
        lambda blocks, terms: _search_shard(blocks, terms, k, range_docs), _FOUND
    )
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
