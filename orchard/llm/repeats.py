"""Removal of word passages that a corpus repeats, by seed and extend.

A window is ``window`` consecutive words of one document.  A word is removed if
some window that covers it occurs again anywhere, in the same document or in
another.  The search never compares all pairs of a group:

* **Seeds.**  In every window the k-gram with the smallest hash, the leftmost
  among equals, is its anchor.  Equal windows have equal anchors, so only
  anchors that occur more than once can seed a repeat.
* **Extension.**  The consecutive windows that share one anchor cover a span that
  reaches from the anchor as far as it can both ways.  If all occurrences of
  an anchor have the same span, all its windows repeat.  Otherwise the
  different spans, each taken once however often it occurs, are extended
  window by window to find how far each one agrees with any other.
* **Maximal repeats.**  Repeated windows that touch or overlap are merged, which
  gives the maximal passages of at least ``window`` words to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.parts import join_counted
from orchard.llm.store import stored
from orchard.llm.words import SequenceHasher, leftmost_minimum, slices, span_hashes, text_bytes, word_spans


def _hashed_words(texts: pa.Array) -> tuple[SequenceHasher, np.ndarray]:
    data, offsets = text_bytes(texts)
    starts, ends, bounds = word_spans(data, offsets)
    return SequenceHasher(span_hashes(data, starts, ends)), bounds


def anchored_spans(docs: DataFrame, window: int = 35, seed_words: int = 5) -> DataFrame:
    """One row per anchor of each document: runs of windows that share the anchor.

    Takes ``id`` and ``text``.  Returns ``anchor`` and ``span`` (hashes), ``id``, ``start``
    (the first window's word index) and ``windows`` (how many share the anchor).
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            hasher, bounds = _hashed_words(batch.column("text"))
            n = int(bounds[-1])
            if n < window:
                continue
            grams = hasher(np.arange(n - seed_words + 1), seed_words)
            anchor_at = leftmost_minimum(grams, window - seed_words + 1)
            # Windows that would run past their document's end don't exist.
            row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            first = np.flatnonzero(row[: n - window + 1] == row[window - 1 :])
            if not len(first):
                continue
            at = anchor_at[first]
            new = np.concatenate([[True], (at[1:] != at[:-1]) | (row[first[1:]] != row[first[:-1]])])
            begin = np.flatnonzero(new)
            many = np.diff(np.append(begin, len(first)))
            start = first[begin]
            owner = row[start]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(grams[at[begin]].view(np.int64)),
                    pa.array(hasher(start, many + window - 1).view(np.int64)),
                    batch.column("id").take(pa.array(owner)),
                    pa.array((start - bounds[owner]).astype(np.int32)),
                    pa.array(many.astype(np.int32)),
                ],
                names=["anchor", "span", "id", "start", "windows"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(find, f"anchor long, span long, id {kind}, start int, windows int")


def _windows_of(texts: DataFrame, spans: DataFrame, window: int) -> DataFrame:
    """The window hashes of given spans: ``anchor``, ``span``, ``copies``, ``place`` in the span, ``hash``."""
    wanted = spans.groupBy("id").agg(F.collect_list(F.struct("anchor", "span", "copies", "start", "windows")).alias("spans"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asking = (batch.filter(batch.column("spans").is_valid()) for batch in batches)
        for batch in (part for whole in asking for part in slices(whole, "text")):
            hasher, bounds = _hashed_words(batch.column("text"))
            lists = batch.column("spans")
            asked = lists.flatten()
            many = asked.field("windows").to_numpy()
            row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            place = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            start = np.repeat(bounds[row] + asked.field("start").to_numpy(), many) + place
            of = pa.array(np.repeat(np.arange(len(many)), many))
            yield pa.RecordBatch.from_arrays(
                [asked.field(c).take(of) for c in ("anchor", "span", "copies")]
                + [pa.array(place.astype(np.int32)), pa.array(hasher(start, window).view(np.int64))],
                names=["anchor", "span", "copies", "place", "hash"],
            )

    # A left join lets the removal that follows use the same shuffle of the texts.
    return texts.join(wanted, "id", "left").select("text", "spans").mapInArrow(
        read, "anchor long, span long, copies long, place int, hash long"
    )


def repeated_windows(docs: DataFrame, window: int = 35, seed_words: int = 5) -> DataFrame:
    """Where windows repeat: ``id``, ``start`` and ``mask``, whose bit i says that the window at start + i repeats.

    ``docs`` has ``id``, which names a row, and ``text``.
    """
    if not seed_words <= window <= seed_words + 62:
        raise ValueError("a window must hold 1 to 63 seeds")
    spans = anchored_spans(docs, window, seed_words)
    seeds = (
        spans.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("span").alias("low"), F.max("span").alias("high"))
        .where("n > 1").select("anchor", "n", (F.col("low") != F.col("high")).alias("varies"))
    )
    # A common passage gives all its documents the same anchors, so these joins deal an anchor's rows to several parts.
    seeded = stored(join_counted(spans, stored(seeds, "anchor-counts"), ["anchor"], "n").drop("n"), "repeated-seeds")
    each = seeded.groupBy("anchor", "span", "varies").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "start", "windows")).alias("at")
    ).select("anchor", "span", "varies", "copies", "at.*")
    # All windows of a span that occurs again repeat; a span of its own may share some with its anchor's other spans.
    whole = each.where("copies > 1").select("anchor", "span", "copies", F.expr("shiftleft(1L, windows) - 1").alias("mask"))
    windows = _windows_of(docs, each.where("varies"), window)
    again = windows.groupBy("anchor", "hash").agg(F.sum("copies").alias("n")).where("n > 1").select("anchor", "hash")
    partly = (
        windows.where("copies = 1").join(again, ["anchor", "hash"])
        .groupBy("anchor", "span").agg(F.lit(1).cast("long").alias("copies"), F.expr("bit_or(shiftleft(1L, place))").alias("mask"))
    )
    return join_counted(seeded, stored(whole.union(partly), "repeated-spans"), ["anchor", "span"], "copies").select("id", "start", "mask")


def remove_repeats(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", window: int = 35, seed_words: int = 5, keep_unchanged: bool = False
) -> DataFrame:
    """Remove every passage of ``window`` or more words that occurs again.

    ``id_column`` must name a row.  All columns stay; ``text`` becomes the kept words joined by
    one space, and ``n_words`` and ``n_removed`` are added, replacing columns of
    these names.  Null, empty and blank texts and those shorter than a window lose
    nothing; a null text gives an empty one.  With ``keep_unchanged``, texts that lose nothing stay
    as they are, white space and nulls included.
    """
    named = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    found = repeated_windows(named, window, seed_words)
    cuts = found.groupBy("id").agg(F.collect_list(F.struct("start", "mask")).alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            kept, counts, removed = [], [], []
            texts = batch.column("text").cast(pa.binary())
            for value, runs in zip(texts, batch.column("cuts")):
                whole = value.as_py()
                words = (whole or b"").split()
                counts.append(len(words))
                if runs.is_valid and len(runs.values):
                    start = runs.values.field("start").to_numpy()
                    mask = runs.values.field("mask").to_numpy()
                    bits = (mask[:, None] >> np.arange(63)) & 1 == 1
                    first = (start[:, None] + np.arange(63))[bits]
                    steps = np.zeros(len(words) + 1, np.int64)
                    np.add.at(steps, first, 1)
                    np.add.at(steps, first + window, -1)
                    gone = np.cumsum(steps)[:-1] > 0
                    removed.append(int(gone.sum()))
                    words = [w for w, drop in zip(words, gone.tolist()) if not drop]
                else:
                    removed.append(0)
                kept.append(whole if keep_unchanged and not removed[-1] else b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in rest]
                + [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                names=[*rest, "kept", "n_words", "n_removed"],
            )

    others = [c for c in docs.columns if c not in (text, "n_words", "n_removed")]
    rest = ["id" if c == id_column else f"c{i}" for i, c in enumerate(others)]
    types = ", ".join(f"{alias} {docs.schema[c].dataType.simpleString()}" for c, alias in zip(others, rest))
    keyed = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"), *[F.col(c).alias(a) for c, a in zip(others, rest) if c != id_column])
    out = keyed.join(cuts, "id", "left").mapInArrow(cut, f"{types}, kept string, n_words long, n_removed long")
    columns = {**dict(zip(others, rest)), text: "kept", "n_words": "n_words", "n_removed": "n_removed"}
    order = [c for c in docs.columns if c in columns] + [c for c in ("n_words", "n_removed") if c not in docs.columns]
    return out.select(*[F.col(columns[c]).alias(c) for c in order])
