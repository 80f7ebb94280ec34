"""The whole pipeline, from stored documents to packed sequences."""

import re

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from orchard.llm import queries

KEY_ID = re.compile(r"AKIA[A-Z0-9]{16,}")


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_pipeline_packs_clean_documents(spark, request, tables):
    folder = request.getfixturevalue(tables)
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    documents, sequences = {}, {}
    for r in corpus_pipeline.run(spark, folder).collect():
        documents.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append(r)
    assert set(documents) <= set(texts) and len(documents) > len(texts) / 3
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r["offset"])
        ends = [r["offset"] + r["length"] for r in pieces]
        assert [r["offset"] for r in pieces] == [0, *ends[:-1]] and ends[-1] <= 4096

    tokenizer = Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json"))
    kept = {}
    for i, pieces in documents.items():
        ids = [x for r in sorted(pieces, key=lambda r: r["start"]) for x in r["ids"]]
        assert ids[-1] == 2
        kept[i] = tokenizer.decode(ids[:-1], skip_special_tokens=False)
    assert not any(map(KEY_ID.search, kept.values()))
    long = [t for t in kept.values() if len(t.split()) >= 35]
    assert long and len(set(long)) == len(long)
