"""Costs, training and signatures against plain versions that follow their definitions step by step."""

import math
import random
import re
import struct

import numpy as np
import pytest
import xxhash

from orchard.llm import credentials, order_minhash, quality

RANKS = {"dog": 3, "pass": 2, "o": 40, "summer": 9}


def _segment_cost(s):
    """The cheapest way to guess ``s`` as one segment."""
    single = lambda part: sum(math.log10(10 if c.isdigit() else 26 if c.isalpha() else 33) for c in part)
    costs, lower = [single(s)], s.lower()
    plain = lower.translate(str.maketrans("013457@$!", "oieastasi"))
    if rank := RANKS.get(lower) or RANKS.get(plain, 0) * 4:
        costs.append(math.log10(rank * (1 if s.islower() else 4)))
    year, month, day = r"(19|20)\d\d", r"(0[1-9]|1[0-2])", r"(0[1-9]|[12]\d|3[01])"
    if re.fullmatch(year, s):
        costs.append(math.log10(120))
    if any(re.fullmatch(form, s) for sep in ("", "-", "/", r"\.", "_") for form in (year + sep + month + sep + day, day + sep + month + sep + year)):
        costs.append(math.log10(120 * 365))
    for size in range(1, len(s) // 2 + 1):
        if s == s[:size] * (len(s) // size):
            costs.append(single(s[:size]) + math.log10(len(s) // size))
    rows = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
    place = {c: (x, y) for y, row in enumerate(rows) for x, c in enumerate(row)}
    near = lambda a, b: a in place and b in place and a != b and all(abs(i - j) <= 1 for i, j in zip(place[a], place[b]))
    if len(s) > 2 and all(map(near, lower, lower[1:])):
        costs.append(math.log10(len(place) * len(s)) + 0.3 * (len(s) - 2))
    return min(costs)


def test_guess_cost_is_the_least_of_all_segmentations():
    rng = random.Random(2)
    # Made-up values from parts that overlap in many ways.
    parts = ["dog", "D0g", "pass", "p4ss", "2019", "11", "1111", "20011231", "31-12-1999", "qwe", "xX", "abab", "$", "o", "2", "é"]
    for _ in range(300):
        value = "".join(rng.choice(parts) for _ in range(rng.randint(1, 5)))[:14]
        best = [0.0]
        for end in range(1, len(value) + 1):
            best.append(min(best[i] + (math.log10(2) if i else 0) + _segment_cost(value[i:end]) for i in range(end)))
        assert credentials.guess_cost(value, RANKS) == pytest.approx(best[-1]), value


def test_training_follows_the_update_rule():
    rng = random.Random(6)
    bias = 1 << 18
    examples = [({**{rng.randrange(30): rng.random() for _ in range(5)}, bias: 1.0}, rng.randrange(2)) for _ in range(80)]
    alpha, beta, l1, l2 = 0.5, 1.0, 1e-4, 1e-3
    z, n = {}, {}

    def weight(i):
        at = z.get(i, 0.0)
        return 0.0 if abs(at) <= l1 else -(at - math.copysign(l1, at)) / ((beta + math.sqrt(n[i])) / alpha + l2)

    for _ in range(2):
        for features, label in examples:
            weights = {i: weight(i) for i in features}
            p = 1 / (1 + math.exp(-sum(weights[i] * x for i, x in features.items())))
            for i, x in features.items():
                g, before = (p - label) * x, n.get(i, 0.0)
                n[i] = before + g * g
                z[i] = z.get(i, 0.0) + g - (math.sqrt(n[i]) - math.sqrt(before)) / alpha * weights[i]
    got = quality._ftrl([(np.array(list(f)), np.array(list(f.values())), y) for f, y in examples], 2, alpha, beta, l1, l2)
    assert set(np.flatnonzero(got)) <= set(z)
    assert [got[i] for i in z] == pytest.approx([weight(i) for i in z])


def _hash(*values):
    """Spark's xxhash64: each value's hash is the next one's seed, and nulls are passed over."""
    seed = 42
    for v in values:
        if v is not None:
            seed = xxhash.xxh64_intdigest(v.encode() if isinstance(v, str) else v, seed)
    return seed - (1 << 64) if seed >> 63 else seed


def test_signatures_match_their_definition(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 2) for _ in range(n)) for n in (1, 2, 3, 17, 60, 400)]
    found = order_minhash.with_order_minhash(spark.createDataFrame(list(enumerate(texts)), "i long, text string")).collect()
    long = lambda x: struct.pack("<q", x)
    for row in found:
        words, seen, slots = row["text"].split(" "), {}, {}
        for place, word in enumerate(words):
            kmer = _hash(words[place - 1] if place else None, word) >> 24
            seen[kmer] = seen.get(kmer, -1) + 1
            numbered = _hash(long(kmer), struct.pack("<i", seen[kmer])) >> 24
            slots.setdefault((numbered >> 35) & 31, []).append((numbered, place))
        want = set()
        for slot, kmers in slots.items():
            in_text_order = sorted(sorted(kmers)[:2], key=lambda k: k[1])
            want.add(slot << 32 | _hash(*[long(k) for k, _ in in_text_order]) & 0xFFFFFFFF)
        assert set(row["signature"]) == want and len(row["signature"]) == len(want)
