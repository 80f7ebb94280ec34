"""Dropping repeated lines, against a plain loop over made-up texts."""

import random

import pytest

from orchard.llm import lines

SCHEMA = "doc_id long, text string, n_lines string, _row int, _doc long"
SPACE = " \t\n\x0b\x0c\r"


def _fold(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def _expected(rows, min_docs, min_chars):
    holders = {}
    last = 1 << 63
    for i, t in rows:
        for line in (t or "").split("\n"):
            if len(_fold(line)) >= min_chars:
                holders.setdefault(_fold(line), set()).add(last if i is None else i)
    gone = lambda i, line: len(holders.get(_fold(line), ())) >= min_docs and (last if i is None else i) > min(holders[_fold(line)])
    out = []
    for i, t in rows:
        split = (t or "").split("\n")
        kept = [x for x in split if not gone(i, x)]
        out.append((i, "\n".join(kept) if t is not None else None, len(split), len(split) - len(kept)))
    return out


@pytest.mark.parametrize("min_docs", [2, 3])
def test_shared_lines_stay_in_the_first_document(spark, min_docs):
    rng = random.Random(min_docs)
    pool = ["Terms of use", " terms OF use\t", "ÉTÉ in the city", "été in the city", "short", "", "  ", "x" * 3000, "Kelvin K sign", "kelvin k sign"]
    pool += [f"line number {i}" for i in range(12)]
    rows = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randint(0, 9)))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, "\n\n"), (None, "line number 3\nline number 3\nown line here"), (None, "own line here")]
    rows += [(5, rows[5][1]), (7, "another text\nof the same id"), (63, "another text\n" * 4000)]
    table = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA)
    got = lines.drop_repeated_lines(table, min_docs=min_docs, min_chars=8)
    assert got.columns == ["doc_id", "text", "_row", "_doc", "n_lines", "n_dropped"]
    key = lambda r: tuple((x is None, x) for x in r)
    found = [(r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in got.collect()]
    assert sorted(found, key=key) == sorted(_expected(rows, min_docs, 8), key=key)


def test_a_line_in_all_documents_is_dealt_to_parts(spark):
    rows = [(i, f"the same notice\nonly in document {i}") for i in range(3000)]
    got = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = {r["doc_id"]: r["text"] for r in got.collect()}
    assert texts == {i: t if i == 0 else t.split("\n")[1] for i, t in rows}


def test_no_documents(spark):
    assert not lines.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect()
