"""Packing tokenised documents into training sequences of several lengths.

Documents are routed by their token count to tiers of 4096, 2048, 1024 and 512
tokens.  A document longer than the longest window fills whole windows first and
is routed by what is left.  Each tier's windows start with the documents routed
to it; gaps are filled with the largest shorter documents that fit, and the last
gap with a piece cut from a shorter document.  What is left at the end is cut into
windows of a power of two, so no window needs padding.  Full windows are then
dealt to step groups of nearly equal token counts.

Every task packs the documents it reads.  It holds the tokens of a bounded pool of
documents at a time, and no document leaves its task.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator
from heapq import heapify, heapreplace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.words import slices

TIERS = (4096, 2048, 1024, 512)
_CACHED_WORDS = 400_000
_POOL_TOKENS = 2_000_000


class WordTokenizer:
    """Token ids of whole texts, with the ids of words seen before kept at hand.

    The vocabulary drops white space and never joins text across it, so a text's
    ids are those of its words one after the other.  The kept words are bounded.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ids of each UTF-8 text as unsigned 32-bit integers."""
        # Letter case doesn't matter, except in the special tokens' names.
        split = [(t if b"<|" in t else t.lower()).split() for t in texts]
        if len(self._known) > _CACHED_WORDS:  # words in use come back from the older half
            self._known, self._older = {}, self._known
        known, older = self._known, self._older
        new = set().union(*split).difference(known)
        known.update({w: older[w] for w in new if w in older})
        new = [w for w in new if w not in known]
        if new:
            whole = [w.decode() for w in new]
            found = self._tokenizer.encode(" ".join(whole), add_special_tokens=False)
            ids = np.array(found.ids, "<u4")
            begins = np.array([a for a, _ in found.offsets], np.int64)
            edges = np.cumsum([0] + [len(w) + 1 for w in whole])
            cuts = np.searchsorted(begins, edges).tolist()
            for word, a, b in zip(new, cuts, cuts[1:]):
                known[word] = ids[a:b].tobytes()
        return [np.frombuffer(b"".join([known[w] for w in words]), "<u4") for words in split]


_TOKENIZERS: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each worker process."""
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]


class _Pool:
    """Unplaced ends of documents, kept by length."""

    def __init__(self) -> None:
        self._items: list[tuple[int, int, int]] = []  # (tokens left, document, start)

    def add(self, doc: int, start: int, left: int) -> None:
        if left:
            insort(self._items, (left, doc, start))

    def largest(self, limit: int) -> tuple[int, int, int] | None:
        """Take the largest item of at most ``limit`` tokens."""
        at = bisect_right(self._items, (limit + 1,))
        return self._items.pop(at - 1) if at else None

    def next_above(self, limit: int) -> tuple[int, int, int] | None:
        """Take the smallest item of more than ``limit`` tokens."""
        at = bisect_right(self._items, (limit + 1,))
        return self._items.pop(at) if at < len(self._items) else None

    def __len__(self) -> int:
        return len(self._items)


def pack(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> list[list[tuple[int, int, int]]]:
    """Place documents of the given token counts into sequences of (document, start, tokens) pieces.

    Every token lands in exactly one piece.  Each sequence is as long as a tier or, at the end, a
    smaller power of two.
    """
    longest, sequences, pool = tiers[0], [], _Pool()
    for doc, n in enumerate(lengths):
        whole = n - n % longest
        sequences += [[(doc, s, longest)] for s in range(0, whole, longest)]
        pool.add(doc, whole, n - whole)
    for tier, below in zip(tiers, (*tiers[1:], 0)):
        # The documents of this tier are longer than the next one's windows.
        while first := pool.largest(tier):
            left, doc, start = first
            if left <= below:
                pool.add(doc, start, left)
                break
            pieces, gap = [(doc, start, left)], tier - left
            while gap:
                if (item := pool.largest(gap)) is None and (item := pool.next_above(gap)) is None:
                    break
                left, doc, start = item
                used = min(left, gap)
                pieces.append((doc, start, used))
                pool.add(doc, start + used, left - used)
                gap -= used
            sequences += [pieces] if not gap else _powers_of_two(pieces, tier)
    return sequences


def _powers_of_two(pieces: list[tuple[int, int, int]], largest: int) -> list[list[tuple[int, int, int]]]:
    """Cut the last pieces into sequences whose lengths are powers of two."""
    out, waiting = [], pieces[::-1]
    total = sum(n for _, _, n in pieces)
    size = largest
    while total:
        while size > total:
            size //= 2
        row, gap = [], size
        while gap:
            doc, start, n = waiting.pop()
            used = min(n, gap)
            row.append((doc, start, used))
            if n > used:
                waiting.append((doc, start + used, n - used))
            gap -= used
        out.append(row)
        total -= size
    return out


def _step_groups(sizes: list[int], step_tokens: int) -> list[int]:
    """Deal sequences to steps of about ``step_tokens`` tokens: the longest first, each to the emptiest step."""
    steps = max(1, round(sum(sizes) / step_tokens))
    loads = [(0, s) for s in range(steps)]
    heapify(loads)
    out = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        load, step = loads[0]
        out[i] = step
        heapreplace(loads, (load + sizes[i], step))
    return out


def pack_documents(
    docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text: str = "text", end_id: int = 2, tiers: tuple[int, ...] = TIERS, step_tokens: int = 131_072
) -> DataFrame:
    """Tokenise whole documents, end each with ``end_id`` and pack them into sequences.

    Returns one row per piece: ``id_column``, ``start`` (the document's ids before it), ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit integers), ``doc_tokens``, ``sequence_id``,
    ``offset`` (in the sequence), ``sequence_length``, ``step_group`` and ``ids``.  Null and empty texts
    have ``end_id`` alone.  Repeated rows are packed as often as they occur; other columns are ignored.
    ``tiers`` are powers of two, the longest first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(tokenizer_file).encode
        base = TaskContext.get().partitionId() << 32
        names, tokens, held, sequence, step = [], [], 0, 0, 0

        def flush() -> pa.RecordBatch:
            nonlocal sequence, step
            packed = pack([len(t) for t in tokens], tiers)
            sizes = [sum(n for _, _, n in row) for row in packed]
            groups = _step_groups(sizes, step_tokens)
            doc, start, length, crc, at, place, size, group, ids = ([] for _ in range(9))
            for i, row in enumerate(packed):
                offset = 0
                for d, s, n in row:
                    piece = tokens[d][s : s + n]
                    doc.append(d), start.append(s), length.append(n), crc.append(zlib.crc32(piece))
                    at.append(base + sequence + i), place.append(offset), size.append(sizes[i]), group.append(base + step + groups[i])
                    ids.append(piece)
                    offset += n
            sequence, step = sequence + len(packed), step + max(groups, default=0) + 1
            bounds = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
            flat = np.concatenate(ids).astype(np.int32) if ids else np.zeros(0, np.int32)
            of = pa.array(doc, pa.int64())
            return pa.RecordBatch.from_arrays(
                [pa.concat_arrays(names).take(of), *[pa.array(x, pa.int64()) for x in (start, length, crc)]]
                + [pa.array([len(t) for t in tokens], pa.int64()).take(of), *[pa.array(x, pa.int64()) for x in (at, place, size, group)]]
                + [pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat))],
                names=[n for n, _ in columns],
            )

        for batch in (part for whole in batches for part in slices(whole, "text", 2_000_000)):
            names.append(batch.column("id"))
            for ids in encode([t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]):
                tokens.append(np.append(ids, np.uint32(end_id)).astype("<u4"))
                held += len(tokens[-1])
            if held >= _POOL_TOKENS:
                yield flush()
                names, tokens, held = [], [], 0
        if tokens:
            yield flush()

    kind = docs.schema[id_column].dataType.simpleString()
    columns = [("id", kind)] + [(c, "long") for c in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "sequence_length", "step_group")] + [("ids", "array<int>")]
    named = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    return named.mapInArrow(run, ", ".join(f"{c} {t}" for c, t in columns)).withColumnRenamed("id", id_column)
