"""Secrets in texts: known formats, and credential values that are hard to guess.

Three formats are always reported: assignments of a value to a credential name,
access key ids and long hexadecimal strings.  Looser phrases, such as "the
password is ...", are reported only if the value would take many guesses.  A
value's guess cost is the cheapest way to cut it into common words, dates,
repeats, keyboard walks and characters tried one by one.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orchard.llm.words import slices

KINDS = ("assign", "access", "hex", "guess")

# Credential assignments, access key ids and hexadecimal strings, each with its least length.
_ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_HEX = re.compile(rb"[0-9a-f]+")
_ASSIGN_LEAST, _ACCESS_LEAST, _HEX_LEAST = 6, 20, 24
# Looser phrases that introduce a credential.  Its name may have more parts, as in aws_secret_access_key; the search
# goes on from the last part that names a credential, so that long names are read once.
_WORD = rb"(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|api[ _-]?key|bearer)(?![A-Za-z0-9])"
_PHRASE = re.compile(
    rb"(?<![A-Za-z0-9])" + _WORD + rb"(?:[_-]+(?!" + _WORD + rb")[A-Za-z0-9]+)*+"
    rb"""(?:["']?\s*(?:=>|->|[:=]=?|\bis\b)\s*|(?<=bearer)\s+)["']?(?=[^\s"'<>])""", re.I
)
# A quoted value may hold the other quote and angle brackets.
_QUOTED = {b'"': re.compile(rb'[^\s"]*'), b"'": re.compile(rb"[^\s']*")}
_BARE = re.compile(rb"""[^\s"'<>]*""")
_VALUE_LEAST = 6
# Guess costs from here on are reported as this or more.
_COST_MOST = 30.0
_NAMES = (b"pass", b"pwd", b"secret", b"token", b"api", b"credential", b"bearer")
_HEX_MARK = bytes(0x68 if chr(b) in "0123456789abcdef" else 0x20 for b in range(256))

# Words that people use in passwords, most common first.
_PASSWORD_WORDS = (
    "password", "admin", "welcome", "qwerty", "letmein", "login", "master", "hello", "monkey", "dragon",
    "secret", "love", "sunshine", "princess", "football", "baseball", "shadow", "superman", "batman", "trustno",
    "iloveyou", "starwars", "summer", "winter", "spring", "autumn", "user", "test", "guest", "root",
    "pass", "changeme", "default", "server", "system", "access", "computer", "internet", "freedom", "whatever",
)
_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
_YEAR, _MONTH, _DAY = r"(?:19|20)\d\d", r"(?:0[1-9]|1[0-2])", r"(?:0[1-9]|[12]\d|3[01])"
_DATES = [re.compile(p) for p in (_YEAR, rf"{_YEAR}([-/._]?){_MONTH}\1{_DAY}", rf"{_DAY}([-/._]?){_MONTH}\1{_YEAR}")]
_PLAIN = str.maketrans("013457@$!", "oieastasi")


def _neighbours() -> dict[str, set[str]]:
    near: dict[str, set[str]] = {}
    for y, row in enumerate(_ROWS):
        for x, key in enumerate(row):
            near[key] = {r[i] for r, i in [(row, x - 1), (row, x + 1)] if 0 <= i < len(r)}
            for other in _ROWS[max(0, y - 1) : y] + _ROWS[y + 1 : y + 2]:
                near[key] |= {other[i] for i in (x - 1, x, x + 1) if 0 <= i < len(other)}
    return near


_NEAR = _neighbours()
_LONGEST = 32


def _character_cost(c: str) -> float:
    return math.log10(10 if c.isdigit() else 26 if c.isalpha() else 33)


def guess_cost(value: str, ranks: dict[str, int], enough: float = math.inf) -> float:
    """Decimal logarithm of the guesses that the cheapest segmentation of ``value`` takes.

    ``ranks`` maps common words to their rank from 1.  Each segment after the first doubles the
    guesses.  Stops with ``enough`` or more once no ending can be cheaper.
    """
    lower = value.lower()
    plain = lower.translate(_PLAIN)
    n = len(value)
    best = [0.0] + [math.inf] * n
    repeats_to = [0] * (_LONGEST // 2 + 1)  # by period: where the repeats that were met last end
    check = _LONGEST
    for i in range(n):
        here = best[i] + (math.log10(2) if i else 0)
        if i == check:  # each check reads the whole rest, so they get rarer
            if min(best[i:]) >= enough:
                return enough
            check *= 2

        def offer(end: int, cost: float) -> None:
            best[end] = min(best[end], here + cost)

        brute = 0.0
        for j in range(i, min(n, i + _LONGEST)):
            brute += _character_cost(value[j])
            offer(j + 1, brute)
            rank = ranks.get(lower[i : j + 1]) or ranks.get(plain[i : j + 1], 0) * 4
            if rank:
                offer(j + 1, math.log10(rank * (1 if value[i : j + 1].islower() else 4)))
        for date in filter(None, (form.match(value, i) for form in _DATES)):
            offer(date.end(), math.log10(120 if date.end() - i == 4 else 120 * 365))
        for size in range(1, min(_LONGEST, n - i) // 2 + 1):
            end = max(repeats_to[size], i + size)
            while end < n and value[end] == value[end - size]:
                end += 1
            repeats_to[size] = end
            most = (end - i) // size
            if most > 1:
                once = sum(map(_character_cost, value[i : i + size]))
                # The next segment may begin before the repeats end, but not by more than it can be long.
                for times in range(max(2, most - _LONGEST // size), most + 1):
                    offer(i + times * size, once + math.log10(times))
        end = i + 1
        while end < min(n, i + _LONGEST) and lower[end] in _NEAR.get(lower[end - 1], ()):
            end += 1
            if end - i >= 3:
                offer(end, math.log10(len(_NEAR) * (end - i)) + 0.3 * (end - i - 2))
    return best[n]


@dataclass(frozen=True)
class Secret:
    """One find: its kind, the bytes it spans, and the bytes of the value to hide."""

    kind: str
    start: int
    end: int
    value_start: int


def _value_end(text: bytes, start: int) -> int:
    """Where the whole value that starts at ``start`` ends; closing punctuation belongs to it only within quotes."""
    quote = text[start - 1 : start]
    end = _QUOTED.get(quote, _BARE).match(text, start).end()
    if quote in _QUOTED and text[end : end + 1] == quote:
        return end
    return start + len(text[start:end].rstrip(b".,;:!?)]}`"))


def find_secrets(text: bytes, ranks: dict[str, int], least_cost: float) -> list[Secret]:
    """All secrets of a UTF-8 text by start, then kind.

    An assignment's span ends at the first character that keys and tokens don't have.  If the value goes on
    there and is hard to guess, a guess span covers all of it.
    """
    found: list[Secret] = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        assigned = list(_ASSIGN.finditer(text))
        found += [Secret("assign", *m.span(), m.start(2)) for m in assigned if len(m[2]) >= _ASSIGN_LEAST]
        known, seen = [s.value_start for s in found], 0
        values = {m.start(2): m.start() for m in assigned} | {m.end(): m.start() for m in _PHRASE.finditer(text)}
        for start, name in sorted(values.items()):
            if start < seen:  # within the value before
                continue
            seen = end = _value_end(text, start)
            at = bisect_right(known, start) - 1
            plain = text[start:end].decode()
            if len(plain) < _VALUE_LEAST or (at >= 0 and end <= found[at].end):
                continue
            if any(c.isalnum() for c in plain) and guess_cost(plain, ranks, least_cost) >= least_cost:
                found.append(Secret("guess", name, end, start))
    if b"AKIA" in text:
        found += [Secret("access", *m.span(), m.start()) for m in _ACCESS.finditer(text) if len(m[0]) >= _ACCESS_LEAST]
    if b"h" * _HEX_LEAST in text.translate(_HEX_MARK):
        found += [Secret("hex", *m.span(), m.start()) for m in _HEX.finditer(text) if len(m[0]) >= _HEX_LEAST]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def _code_points(text: bytes, places: set[int]) -> dict[int, int]:
    out, count, last = {}, 0, 0
    for place in sorted(places):
        count += len(text[last:place].decode())
        out[place], last = count, place
    return out


def word_ranks(vocabulary_file: str) -> dict[str, int]:
    """Ranks from 1 of common words: those of passwords, then the words and word parts of a tokenizer's vocabulary.

    Marks of word starts and ends are left out.  A vocabulary lists common entries first, and holds so many that
    ordinary words in a text are cheap to guess.
    """
    entries = Tokenizer.from_file(vocabulary_file).get_vocab()
    parts = (entry.removeprefix("Ġ").removesuffix("</w>").lower() for entry in sorted(entries, key=entries.get))
    words = dict.fromkeys([*_PASSWORD_WORDS, *(p for p in parts if len(p) > 2 and p.isascii() and p.isalpha())])
    return {word: rank for rank, word in enumerate(words, 1)}


def scan_secrets(
    docs: DataFrame, vocabulary_file: str, id_column: str = "doc_id", text: str = "text", least_cost: float = 8.0
) -> DataFrame:
    """List each text's secrets: ``id_column`` and ``secrets``, an array of (kind, start, end, cost).

    Offsets count code points; ``end`` is exclusive.  ``cost`` is the guess cost of a value that a credential's name
    introduces (kinds assign and guess), so that weak and made-up ones can be told from keys; it is null for the others
    and exact below 30.  ``least_cost`` is the decimal logarithm of the guesses
    from which a value in a loose phrase counts; ``vocabulary_file`` gives the common words (see :func:`word_ranks`).
    Null and empty texts have none, repeated rows stay, and other columns are ignored.
    """
    ranks = word_ranks(vocabulary_file)

    def cost(value: bytes, s: Secret) -> float | None:
        return guess_cost(value[s.value_start : s.end].decode(), ranks, _COST_MOST) if s.kind in ("assign", "guess") else None

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("cost", pa.float64())]))
        for batch in (part for whole in batches for part in slices(whole, "text")):
            rows = []
            for value in batch.column("text").cast(pa.binary()).to_pylist():
                found = find_secrets(value, ranks, least_cost) if value else []
                at = _code_points(value, {p for s in found for p in (s.start, s.end)}) if found else {}
                rows.append([{"kind": s.kind, "start": at[s.start], "end": at[s.end], "cost": cost(value, s)} for s in found])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(rows, kind)], names=["id", "secrets"])

    kind = docs.schema[id_column].dataType.simpleString()
    return (
        docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
        .mapInArrow(scan, f"id {kind}, secrets array<struct<kind: string, start: long, end: long, cost: double>>")
        .withColumnRenamed("id", id_column)
    )


def redact_secrets(
    docs: DataFrame, vocabulary_file: str, text: str = "text", least_cost: float = 8.0, mark: str = "[SECRET]"
) -> DataFrame:
    """Replace every secret value by ``mark``; a credential's name stays.

    Overlapping values get one mark.  Texts without secrets and null texts stay as they are.
    """
    ranks, hidden = word_ranks(vocabulary_file), mark.encode()

    def clean(value: bytes | None) -> bytes | None:
        if not value or not (found := find_secrets(value, ranks, least_cost)):
            return value
        out, last = [], 0
        for start, end in sorted((s.value_start, s.end) for s in found):
            if start >= last:
                out += [value[last:start], hidden]
            last = max(last, end)
        return b"".join([*out, value[last:]])

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array([clean(v) for v in texts.cast(pa.binary()).to_pylist()], pa.binary()).cast(pa.string())

    return docs.withColumn(text, redact(F.col(text)))


def secret_digests(found: DataFrame) -> DataFrame:
    """Per row of ``scan_secrets``: counts per format, the hash of the format spans, all spans as text, and their guess costs."""
    spans = lambda which: F.array_join(F.transform(which, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"] != "guess")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        *[c for c in found.columns if c != "secrets"],
        *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(spans(base), 256).alias("base_sha256"),
        spans(F.col("secrets")).alias("spans"),
        count("guess").alias("n_guess"),
        F.transform("secrets", lambda s: s["cost"]).alias("guess_costs"),
    )
