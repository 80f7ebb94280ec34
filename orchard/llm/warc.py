"""Web archives (WARC): writing records, reading them back and assembling captures.

A capture of a page is several records: the request, the response or a revisit
that stands for an equal response, and metadata.  ``assemble_captures`` joins
them through their WARC-Concurrent-To identifiers into one nested row.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Header names by column, in the order in which they are written.
_HEADERS = {
    "record_type": "WARC-Type", "record_id": "WARC-Record-ID", "date": "WARC-Date", "target_uri": "WARC-Target-URI",
    "concurrent_to": "WARC-Concurrent-To", "refers_to": "WARC-Refers-To", "profile": "WARC-Profile",
    "payload_digest": "WARC-Payload-Digest", "content_type": "Content-Type",
}
_IDS = ("record_id", "concurrent_to", "refers_to")
_FIELDS = [c for c in _HEADERS if c != "profile"]


def mark_revisits(captures: DataFrame, order: str, payload: str = "payload", least_bytes: int = 1000) -> DataFrame:
    """Add ``payload_bytes``, ``payload_digest`` (SHA-1 in hexadecimal) and ``original``.

    Of captures with equal payloads of at least ``least_bytes`` bytes, the one with the largest ``order`` is the
    original and the others name its ``order``; it is null for originals.  A null payload counts as empty.
    ``order`` identifies a capture.
    """
    data = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    sized = captures.withColumn("payload_bytes", F.octet_length(data).cast("long")).withColumn("payload_digest", F.sha1(data))
    # Small payloads are never shared, so each has a key of its own.
    keyed = sized.withColumn("__key", F.when(F.col("payload_bytes") >= least_bytes, F.col("payload_digest")).otherwise(F.concat_ws(" ", F.lit("small"), order)))
    shared = keyed.groupBy("__key").agg(F.max(order).alias("__last"), F.count(F.lit(1)).alias("__n")).where("__n > 1").drop("__n")
    return keyed.join(shared, "__key", "left").withColumn("original", F.when(F.col("__last") != F.col(order), F.col("__last"))).drop("__key", "__last")


def write_archive(records: DataFrame, folder: str, records_per_file: int = 5000) -> None:
    """Write records as gzipped WARC files into a new folder.

    ``records`` has ``record_type``, ``record_id``, ``date``, ``target_uri``, ``concurrent_to``, ``refers_to``, ``payload_digest``,
    ``content_type`` and ``block``, all strings; other columns are ignored.  Null fields have no header, a null block
    is empty, and line breaks in a field become spaces.  The files are text whose lines end like WARC records do.
    """
    profile = F.when(F.col("record_type") == "revisit", _PROFILE)

    def header(column: str, name: str) -> Column:
        value = profile if column == "profile" else F.regexp_replace(F.col(column), r"[\r\n]+", " ")
        if column in _IDS:
            value = F.concat(F.lit("<"), value, F.lit(">"))
        return F.concat(F.lit(f"{name}: "), F.concat(F.lit("sha1:"), value) if column == "payload_digest" else value)

    block = F.coalesce("block", F.lit(""))
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    head = F.concat_ws("\r\n", F.lit("WARC/1.1"), *[header(c, n) for c, n in _HEADERS.items()], length)
    records.select(F.concat(head, F.lit(_END), block).alias("value")).write.option("lineSep", _END).option(
        "compression", "gzip"
    ).option("maxRecordsPerFile", records_per_file).text(folder)


def _parse(data: bytes) -> Iterator[dict]:
    """The records of one uncompressed file; a file that ends within a record loses that record."""
    at = 0
    while (end := data.find(b"\r\n\r\n", at)) >= 0:
        lines = data[at:end].strip().decode(errors="replace").split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        head = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        start, size = end + 4, int(head["content-length"])
        if start + size > len(data):
            return
        record = {c: head.get(_HEADERS[c].lower()) for c in _FIELDS}
        for column in _IDS:
            record[column] = record[column] and record[column].strip("<>")
        record["payload_digest"] = record["payload_digest"] and record["payload_digest"].removeprefix("sha1:")
        block = data[start : start + size]
        if (record["content_type"] or "").startswith("application/http"):
            record["http_header"], _, block = (part for part in block.partition(b"\r\n\r\n"))
            record["http_header"] = record["http_header"].decode(errors="replace")
        yield record | {"payload": block}
        at = start + size + 4


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the WARC files of a folder, gzipped or plain: one row per record.

    Besides the columns that ``write_archive`` takes there are ``http_header``, ``payload`` (binary, without the HTTP header) and, counted
    from it, ``payload_bytes`` and ``read_digest``.  Digests other than SHA-1 keep their label.  A task holds one
    file at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.schema([(c, pa.string()) for c in _FIELDS] + [("http_header", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("read_digest", pa.string())])
        for content in (value for batch in batches for value in batch.column("content")):
            data = content.as_py()
            rows, held = [], 0
            for row in _parse(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                size = len(row["payload"])
                rows.append(row | {"payload_bytes": size, "read_digest": hashlib.sha1(row["payload"]).hexdigest()})
                held += size
                if held > 8_000_000:
                    yield pa.RecordBatch.from_pylist(rows, kind)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, kind)

    columns = ", ".join(f"{c} string" for c in [*_FIELDS, "http_header"])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.{gz,txt,warc}").load(folder).select("content")
    return files.mapInArrow(run, f"{columns}, payload binary, payload_bytes long, read_digest string")


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture_id``, ``request``, ``response`` and ``metadata``.

    Records belong together if they name the same record in ``concurrent_to`` or are that record.  ``response`` holds the response
    or revisit; ``metadata`` is a list.  Missing parts are null or an empty list, of repeated records the
    one with the smallest id counts, and records without an id are left out.  The structs have all columns of
    ``records``, so drop those that aren't needed, the payload above all.
    """
    row = F.struct("record_id", *[c for c in records.columns if c != "record_id"])
    part = lambda *kinds: F.when(F.col("record_type").isin(*kinds), row)
    return records.where("record_id is not null").groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        F.min(part("request")).alias("request"),
        F.min(part("response", "revisit")).alias("response"),
        F.sort_array(F.collect_set(part("metadata"))).alias("metadata"),
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add ``full_bytes`` and ``full_digest``: size and digest of the payload that each response has or refers to.

    A revisit of a missing record has a null size and the digest that it states.
    """
    originals = captures.where("response.record_type = 'response'").select(
        F.col("response.record_id").alias("__id"), F.col("response.payload_bytes").alias("__bytes")
    )
    # Records that refer to none have keys of their own, so they don't meet in one task.
    asked = captures.withColumn("__id", F.coalesce("response.refers_to", F.concat(F.lit("none "), "capture_id")))
    revisit = F.col("response.record_type") == "revisit"
    return asked.join(originals, "__id", "left").withColumn(
        "full_bytes", F.when(revisit, F.col("__bytes")).otherwise(F.col("response.payload_bytes"))
    ).withColumn("full_digest", F.when(revisit, F.col("response.payload_digest")).otherwise(F.col("response.read_digest"))).drop("__id", "__bytes")
