"""Search, signatures, pieces, tool calls and web archives on small made-up rows."""

import hashlib
import json

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from orchard.llm import order_minhash, pivots, queries, tool_calls, warc


@pytest.mark.parametrize("block_rows", [40, 10_000])
def test_top_products_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in np.round(rng.normal(size=5), 1)], "x") for i in range(150)]
    odd = [(150, None, "x"), (151, [1.0, None, 0.0, 0.0, 0.0], "x"), (152, [float("nan")] * 5, "x"), (153, [], "x"), (155, [1.0, 2.0], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score string")
    got = {}
    for r in pivots.top_inner_products(table, "vec_id % 5 = 0", k=7, block_rows=block_rows).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    whole = np.floor(64 * np.array([v for _, v, _ in rows], np.float32).astype(float)).astype(int)
    for q in range(0, 150, 5):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(150) if i != q)[:7]
        assert sorted(got.pop(q)) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert not got


@pytest.mark.parametrize(("largest", "size"), [(2, 3), (60, 24), (2**31, 4)])
def test_block_search_over_many_runs(largest, size):
    rng = np.random.default_rng(largest)
    centres = rng.integers(-largest, largest + 1, (12, size))
    rows = centres[rng.integers(0, 12, 5000)] + rng.integers(-1, 2, (5000, size))
    ids = rng.permutation(5000)
    asks = ids % 16 == 0
    table = pivots.far_rows(rows[:1000].astype(float))
    apart = np.linalg.norm(rows[:, None].astype(float) - table, axis=2)
    got = sorted(zip(*[c.tolist() for c in pivots.top_of_block(ids[asks], rows[asks], apart[asks], ids, rows, apart, 9)]))
    want = []
    for q, vector in zip(ids[asks].tolist(), rows[asks]):
        scores = rows @ vector
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:9]
        want += [(q, int(ids[i]), int(scores[i])) for i in best]
    assert got == sorted(want)


def test_repeated_vectors_are_candidates_but_ask_once(spark):
    rows = [(0, [2.0]), (0, [1.0]), (1, [3.0]), (1, [3.0]), (2, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = pivots.top_inner_products(table, "vec_id = 0", k=3, scale=1.0).orderBy("rank").collect()
    assert [(r["query_id"], r["vec_id"], r["score"]) for r in found] == [(0, 1, 3), (0, 1, 3), (0, 2, 1)]


def test_signatures_follow_order_and_edits(spark):
    words = [f"w{i}" for i in range(300)]
    moved = words[150:] + words[:150]
    mixed = [w for pair in zip(words[:150], words[150:]) for w in pair]
    texts = [" ".join(words), "  " + "\n".join(words), " ".join(words[:280]), " ".join(moved), " ".join(mixed), "", None, "a b", "a " * 400]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, words int")
    signed = order_minhash.with_order_minhash(table)
    assert signed.columns == ["doc_id", "text", "words", "signature"]
    rows = [(r["doc_id"], r["signature"]) for r in signed.collect()]
    pairs = spark.createDataFrame([(*r, rows[0][1]) for r in rows], "doc_id long, signature array<long>, first array<long>")
    like = {r[0]: r[1] for r in pairs.select("doc_id", order_minhash.likeness(F.col("signature"), F.col("first"))).collect()}
    assert like[0] == like[1] == 1 and 0.6 < like[2] < 1 and like[3] < like[2] and like[4] < 0.1 and like[5] == like[6] == 0
    assert {i for i, signature in rows if not signature} == {5, 6}


def test_short_and_unspaced_texts_are_like_their_edits(spark):
    unspaced = "".join(chr(0x4E00 + i * 37 % 5000) for i in range(600))
    pairs = [("one two three four", "one two three else"), ("one two three", "one two x"), (unspaced, unspaced[:400] + "x" * 200), (unspaced, "y" + unspaced)]
    sign = lambda c: order_minhash.with_order_minhash(spark.createDataFrame([(i, p[c]) for i, p in enumerate(pairs)], "i long, text string"), name=f"s{c}").drop("text")
    like = [r[0] for r in sign(0).join(sign(1), "i").orderBy("i").select(order_minhash.likeness(F.col("s0"), F.col("s1"))).collect()]
    assert min(like) > 0.2 and like[3] > 0.8


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Made-up calls: c uses b, b uses a, d and e use each other, f has no result, and g broken arguments.
    calls = [
        ("k", 5, "a", "add", '{"y": 2.0, "x": 1}', None), ("k", 1, "b", "add", '{"x": "1"}', "a"), ("k", 3, "c", "none", "{}", "b"),
        ("k", 6, "d", "add", '{"x": 1}', "e"), ("k", 7, "e", "add", '{"x": 1}', "d"), ("k", 8, "f", "add", '{"x": 1}', "gone"),
        ("k", 9, "g", "add", "{", None), ("k", 9, "a", "late", "{}", None), (None, None, None, None, None, None),
    ]
    table = spark.createDataFrame(calls, "conversation_id string, turn int, call_id string, tool string, arguments string, uses string")
    results = spark.createDataFrame([(c, 9, f"r{c}") for c in "abcdegz"], "call_id string, turn int, content string")
    schema = {"add": {"type": "object", "required": ["x"], "properties": {"x": {"type": "integer"}}}}
    got = {r["call_id"]: r for r in tool_calls.link_tool_calls(table, results, schema).collect()}
    assert {c: (r["status"], r["level"]) for c, r in got.items()} == {
        "a": ("linked", 0), "b": ("linked", 1), "c": ("linked", 2), "d": ("linked", None), "e": ("linked", None),
        "f": ("unanswered", 0), "g": ("linked", 0), "z": ("orphaned", None),
    }
    assert got["a"]["message"] == '{"call":{"arguments":{"x":1,"y":2},"name":"add"},"id":"a","result":"ra"}'
    assert [got[c]["errors"] for c in "abcg"] == [[], ["$.x: not of type integer"], ["$: unknown tool"], ["$: not JSON"]]
    assert json.loads(got["z"]["message"])["call"] is None


def test_levels_of_calls_that_use_several(spark):
    rng = np.random.default_rng(8)
    # Made-up calls that use up to three earlier ones; some ids are null, repeated or unknown, and 61 to 63 use each other.
    uses = {i: [int(x) for x in rng.integers(max(0, i - 6), i, rng.choice([0, 1, 1, 3]))] if i else [] for i in range(60)}
    uses |= {61: [62], 62: [63, 5], 63: [61], 64: [63, 1], 65: [64], 66: [59, 59, None, 999], 67: None, 68: [68]}
    table = spark.createDataFrame([(str(i), None if u is None else [None if x is None else str(x) for x in u]) for i, u in uses.items()], "call_id string, uses array<string>")
    want = {}
    for i in [*range(60), 66, 67]:
        want[str(i)] = max((want[str(u)] + 1 for u in uses[i] or [] if str(u) in want), default=0)
    assert {r["call_id"]: r["level"] for r in tool_calls.call_levels(table).collect()} == want
    assert not tool_calls.call_levels(table.limit(0)).collect()


def test_calls_can_name_a_list(spark):
    calls = [("k", 1, "a", "add", "{}", []), ("k", 2, "b", "add", "{}", ["a"]), ("k", 3, "c", "add", "{}", ["a", "b"])]
    table = spark.createDataFrame(calls, "conversation_id string, turn int, call_id string, tool string, arguments string, uses array<string>")
    results = spark.createDataFrame([("c", 4, "x")], "call_id string, turn int, content string")
    got = {r["call_id"]: (r["level"], r["uses"], r["status"]) for r in tool_calls.link_tool_calls(table, results, {"add": {}}).collect()}
    assert got == {"a": (0, [], "unanswered"), "b": (1, ["a"], "unanswered"), "c": (2, ["a", "b"], "linked")}


def test_archive_round_trip(spark, scratch):
    big = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 100
    pages = spark.createDataFrame([(1, big), (2, "small"), (3, big), (4, None), (5, "small")], "page long, payload string")
    marked = warc.mark_revisits(pages, "page")
    name = lambda kind, c: F.concat(F.lit(f"urn:{kind}:"), F.col(c).cast("string"))
    none = F.lit(None).cast("string")
    is_first = F.col("original").isNull()
    fields = lambda **c: F.struct(*[c.get(n, none).alias(n) for n in (
        "record_type", "record_id", "date", "target_uri", "concurrent_to", "refers_to", "payload_digest", "content_type", "block")])
    records = marked.select(F.explode(F.array(
        fields(record_type=F.lit("request"), record_id=name("request", "page"), concurrent_to=name("page", "page")),
        fields(record_type=F.when(is_first, "response").otherwise("revisit"), record_id=name("page", "page"), refers_to=name("page", "original"),
               payload_digest=F.col("payload_digest"), block=F.when(is_first, F.col("payload"))),
    )).alias("r")).select("r.*")
    warc.write_archive(records, f"{scratch}/archive", records_per_file=3)
    captures = warc.resolve_revisits(warc.assemble_captures(warc.read_archive(spark, f"{scratch}/archive").drop("payload")))
    got = {r["capture_id"][-1]: r for r in captures.collect()}
    payloads = {"1": big, "2": "small", "3": big, "4": "", "5": "small"}
    assert {k: (r["full_bytes"], r["full_digest"]) for k, r in got.items()} == {
        k: (len(p.encode()), hashlib.sha1(p.encode()).hexdigest()) for k, p in payloads.items()
    }
    assert {k: r["response"]["refers_to"] for k, r in got.items()} == {"1": "urn:page:3", "2": None, "3": None, "4": None, "5": None}
    assert all(r["request"] and not r["metadata"] for r in got.values())
