"""Training-data pipeline: from stored documents to packed training sequences.

``STAGES`` lists the stages in order.  Each takes the session, the documents that
the stage before kept and the folder of stored tables, and returns a
DataFrame; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm import credentials, packing, queries, repeats, simhash
from orchard.llm.store import corpus_table, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scored = queries.with_quality(spark, docs.withColumn("__row", F.struct(*docs.columns)).select("text", "__row"), sf_dir)
    return scored.where(F.col("score") >= queries.LEAST_QUALITY).select("__row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return simhash.keep_one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 35 or more words that occur again; documents without one keep their text as it is."""
    cut = repeats.remove_repeats(docs, keep_unchanged=True)
    return _recounted(cut, docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secret values by a mark."""
    return _recounted(credentials.redact_secrets(docs, queries.tokenizer_file("byte_bpe_50k.json")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences, one row per piece with its ids."""
    return packing.pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json"))


def _recounted(changed: DataFrame, docs: DataFrame) -> DataFrame:
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result but the last is written and read again."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
