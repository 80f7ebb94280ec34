"""Removing lines that many documents share, such as menus, notices and licence lines.

Lines are compared by a key: the line without ASCII white space at its ends and
with A-Z in lower case.  Only 128-bit hashes of the keys are stored, shuffled and
counted.  What comes back to a document is the list of places whose lines go, so
the texts themselves move once, and not at all where Spark can send those lists
to the texts.

A key that a large share of all documents hold is a hot group.  It is counted
with partial sums, and its lines are dealt to several parts before they meet
the count.  Everything is made of built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.llm.folding import lower_ascii
from orchard.llm.parts import join_counted
from orchard.llm.store import stored

_WHITE_SPACE = " \t\n\x0b\f\r"
_KEY = ["_high", "_low"]


def line_key(line: Column) -> Column:
    """What two lines must have in common to count as the same line."""
    return lower_ascii(F.btrim(line, F.lit(_WHITE_SPACE)))


def _document(doc_id: str, text: str) -> list[Column]:
    """A row's place among the documents, those without an id last, and a hash that tells apart rows of one id."""
    return [F.coalesce(F.col(doc_id), F.lit((1 << 63) - 1)).alias("_doc"), F.xxhash64(text).alias("_content")]


def _hashed_lines(docs: DataFrame, min_chars: int, text: str, doc_id: str) -> DataFrame:
    """``_doc, _content, _place`` and the key hashes of every line that is long enough to count."""
    lines = docs.select(*_document(doc_id, text), F.posexplode(F.split(text, "\n", -1)).alias("_place", "_line"))
    keyed = lines.select("_doc", "_content", "_place", line_key(F.col("_line")).alias("_key"))
    return keyed.where(F.char_length("_key") >= min_chars).select(
        "_doc", "_content", "_place", F.xxhash64("_key").alias("_high"), F.xxhash64(F.lit("line"), "_key").alias("_low")
    )


def _repeated_keys(lines: DataFrame, min_docs: int) -> DataFrame:
    """Keys in at least ``min_docs`` documents, with the first of those documents and the number of lines."""
    per_document = lines.groupBy(*_KEY, "_doc").agg(F.count(F.lit(1)).alias("_lines"))
    held = per_document.groupBy(*_KEY).agg(
        F.count(F.lit(1)).alias("_docs"), F.min("_doc").alias("_first"), F.sum("_lines").alias("_lines")
    )
    return stored(held.where(F.col("_docs") >= min_docs).drop("_docs"), "repeated-lines")


def _dropped_places(lines: DataFrame, repeated: DataFrame) -> DataFrame:
    """Per document, the ascending places of its lines that an earlier document already holds."""
    met = join_counted(lines, repeated, _KEY, "_lines")
    return met.where("_doc > _first").groupBy("_doc", "_content").agg(F.sort_array(F.collect_set("_place")).alias("_gone"))


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = 2, min_chars: int = 10, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """Drop every line found in ``min_docs`` or more documents, except in the document with the smallest id.

    Lines end at ``\\n`` and are compared by :func:`line_key`; keys of fewer than ``min_chars`` code points always
    stay.  All lines of a key stay or go together within a document.  Returns the columns of ``docs`` with the
    remaining text, plus ``n_lines``, the lines before dropping, and ``n_dropped``.

    A null or empty text is one empty line, and a null text stays null.  Rows of equal id are one document, whose
    lines don't repeat each other; rows without an id are one document behind all others.  Columns of ``docs``
    called ``n_lines`` or ``n_dropped`` are replaced.
    """
    lines = stored(_hashed_lines(docs, min_chars, text, doc_id), "line-hashes")
    gone = _dropped_places(lines, _repeated_keys(lines, min_docs))
    others = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("_row"), *_document(doc_id, text))
    split = rows.join(gone, ["_doc", "_content"], "left").select("_row", "_gone", F.split(f"_row.{text}", "\n", -1).alias("_lines"))
    # The lines that stay are the runs between dropped places, so the work is linear in the lines.
    before = lambda i: F.coalesce(F.get("_gone", i - 1), F.lit(-1))
    after = lambda i: F.coalesce(F.get("_gone", i), F.size("_lines"))
    runs = F.transform(F.sequence(F.lit(0), F.size("_gone")), lambda i: F.slice("_lines", before(i) + 2, after(i) - before(i) - 1))
    kept = F.when(F.col("_gone").isNull(), F.col(f"_row.{text}")).otherwise(F.array_join(F.flatten(runs), "\n"))
    return split.select(
        *[kept.alias(c) if c == text else F.col(f"_row.`{c}`").alias(c) for c in others],
        F.greatest(F.size("_lines"), F.lit(1)).cast("long").alias("n_lines"),
        F.greatest(F.size("_gone"), F.lit(0)).cast("long").alias("n_dropped"),
    )
