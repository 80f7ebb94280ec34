"""Corpus jobs over the stored tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm import credentials, lexical, lines, packing, pivots, quality, repeats, simhash
from orchard.llm.store import corpus_table

# A document with a lower quality score is rejected.
LEAST_QUALITY = 0.3
HOLD_OUT_FOLDS = 5


def held_out(id_column: str = "doc_id"):
    """Whether a document is kept out of training: a fixed fifth by a checksum of its id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % HOLD_OUT_FOLDS == 0


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def with_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add a quality score to ``docs``, from a model trained on the folder's labelled documents."""
    labels = corpus_table(spark, data_dir, "labels").where(~held_out())
    model = quality.train_quality_model(corpus_table(spark, data_dir, "documents"), labels)
    return quality.score_quality(docs, model)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model that never saw the held-out fifth's labels."""
    scored = with_quality(spark, corpus_table(spark, data_dir, "documents").select("doc_id", "text"), data_dir)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash over three-word shingles and its group within three bits."""
    groups = simhash.near_duplicate_groups(corpus_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 35 or more words that occur again, and report what each document keeps."""
    cut = repeats.remove_repeats(corpus_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per format and all spans."""
    found = credentials.scan_secrets(corpus_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return credentials.secret_digests(found)


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 4096 tokens."""
    packed = packing.pack_documents(corpus_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.drop("ids")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty largest inner products of every twentieth vector with all others."""
    return pivots.top_inner_products(corpus_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines of ten or more characters that an earlier document already holds, and report what each document keeps."""
    cut = lines.drop_repeated_lines(corpus_table(spark, data_dir, "documents").select("doc_id", "text"))
    kept = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return cut.select("doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item's terms best, to look for benchmark text in the corpus."""
    return lexical.rank_documents(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
