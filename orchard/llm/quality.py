"""Text quality by logistic regression over hashed word n-grams.

The model is trained with follow-the-regularised-leader (FTRL-Proximal) updates
and scores a text as one sparse dot product.  Features are the hashed words and
word pairs of the whole text, each weighted by its share of the text.  Runs of
punctuation and symbols count as words.  A word that repeats one of the two
words before it becomes a common repeat mark, so that stuttering texts share
features whatever words they repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.words import WORDS_AND_SYMBOLS, mix, slices, span_hashes, text_bytes, word_spans

_BITS = 18
_REPEAT = np.uint64(1)
_SCALE = 20.0


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature indexes of all texts one after the other, and each text's bounds in them."""
    data, offsets = text_bytes(texts)
    starts, ends, bounds = word_spans(data, offsets, WORDS_AND_SYMBOLS)
    words = span_hashes(data, starts, ends)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    marked = words.copy()
    for back in (1, 2):
        same = (words[back:] == words[:-back]) & (row[back:] == row[:-back])
        marked[back:][same] = _REPEAT
    pairs = np.flatnonzero(row[1:] == row[:-1])
    both = np.concatenate([marked, mix(marked[pairs] * np.uint64(3) + marked[pairs + 1])])
    order = np.argsort(np.concatenate([row, row[pairs]]), kind="stable")
    index = (mix(both[order]) >> np.uint64(64 - _BITS)).astype(np.int32)
    many = np.diff(bounds)
    return index, np.concatenate([[0], np.cumsum(many + np.maximum(many - 1, 0))])


@dataclass(frozen=True)
class QualityModel:
    """Weights of the hashed features, and the bias.  Its size doesn't depend on the data."""

    weights: np.ndarray
    bias: float


def _ftrl(examples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int, alpha: float = 0.5, beta: float = 1.0, l1: float = 1e-4, l2: float = 1e-3) -> np.ndarray:
    """Weights after FTRL-Proximal updates; the last weight is the bias."""
    z, n = np.zeros((1 << _BITS) + 1), np.zeros((1 << _BITS) + 1)

    def weights(zi: np.ndarray, ni: np.ndarray) -> np.ndarray:
        return np.where(np.abs(zi) <= l1, 0.0, (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(ni)) / alpha + l2))

    for _ in range(epochs):
        for index, value, label in examples:
            zi, ni = z[index], n[index]
            w = weights(zi, ni)
            step = (1 / (1 + np.exp(-np.clip(w @ value, -35, 35))) - label) * value
            z[index] = zi + step - (np.sqrt(ni + step * step) - np.sqrt(ni)) / alpha * w
            n[index] = ni + step * step
    return weights(z, n)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "quality", sample_rows: int = 8000, epochs: int = 3
) -> QualityModel:
    """Fit the model on at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    Null ids and labels don't count, and of several labels for an id the smallest does.  Without
    labelled documents all weights are 0 and every score is 0.5.  One task trains on the sample, whose
    size doesn't grow with the corpus.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col(id_column).isNotNull())
        .groupBy(F.col(id_column).alias("id")).agg(F.min(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    )
    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            index, bounds = _features(batch.column("text"))
            rows = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(index))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), rows], names=["id", "label", "features"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            for features, y in zip(batch.column("features"), batch.column("label").to_pylist()):
                index, many = np.unique(features.values.to_numpy(), return_counts=True)
                value = np.append(many * (_SCALE / max(1, many.sum())), 1.0)
                examples.append((np.append(index, 1 << _BITS), value, y))
        yield pa.RecordBatch.from_arrays([pa.array([_ftrl(examples, epochs).astype("<f4").tobytes()])], names=["weights"])

    kind = texts.schema["id"].dataType.simpleString()
    features = texts.join(F.broadcast(chosen), "id").mapInArrow(extract, f"id {kind}, label int, features array<int>")
    one = features.repartition(1).sortWithinPartitions(F.xxhash64("id"), "id").select("label", "features")
    found = one.mapInArrow(train, "weights binary").first()
    weights = np.frombuffer(found["weights"], "<f4") if found else np.zeros((1 << _BITS) + 1, np.float32)
    return QualityModel(weights[:-1], float(weights[-1]))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", name: str = "score") -> DataFrame:
    """Add each whole text's score from 0 to 1, replacing a column of this name.

    Null, empty and blank texts get the score that the bias alone gives.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        own, out = shared.value, []
        whole = pa.RecordBatch.from_arrays([texts], names=["text"])
        for part in slices(whole, "text"):
            index, bounds = _features(part.column("text"))
            sums = np.concatenate([[0.0], np.cumsum(own.weights[index], dtype=np.float64)])
            many = np.diff(bounds)
            out.append(own.bias + _SCALE * (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(many, 1))
        logit = np.concatenate(out) if out else np.zeros(0)
        return pa.array(1 / (1 + np.exp(-logit)))

    return docs.withColumn(name, score(F.col(text)))
