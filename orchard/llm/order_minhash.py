"""Order MinHash signatures: document fingerprints that follow edit distance.

Plain MinHash sees a text as a set of k-mers, so moved passages change nothing.
Order MinHash (Marcais et al., 2019) picks a few k-mers with the smallest
hashes, keeps them in text order and hashes the tuple.  The k-mers here are word
k-mers, numbered by occurrence so that repeats differ.  One random hash deals all
of a text's k-mers to slots, and each slot takes the tuple of its own smallest k-mers;
this gives as many independent picks as one hash function per slot would.

Everything is made of built-in SQL functions, one row per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Word positions take the low bits of a packed integer and hashes the rest.
_PLACE_BITS = 24
_PLACE = (1 << _PLACE_BITS) - 1
_SLOT_BITS = 5
_BETWEEN_WORDS = r"[\x20\x09-\x0D]+|(?<=[^\x20\x09-\x0D]{20})"


def _hash_part(x: Column) -> Column:
    return F.shiftright(x, _PLACE_BITS)


def _packed(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(place.bitwiseAND(F.lit(_PLACE)))


def _slot(x: Column) -> Column:
    return F.shiftrightunsigned(x, 64 - _SLOT_BITS)


def with_order_minhash(docs: DataFrame, text: str = "text", name: str = "signature", k: int = 2) -> DataFrame:
    """Add each whole text's signature: an array with one integer for each slot in use.

    Words are runs without ASCII white space; behind its twentieth character each character of a run is a word, so texts
    in scripts without spaces have k-mers too.  A k-mer ends at every word, and the first ones are shorter, so short texts
    share some with their edits.  A null, empty or blank text has an empty signature.  Equal word sequences have equal signatures.
    A column called ``name`` is replaced; the others stay, whatever their names.  Write the result to a table
    before filtering or joining on it: the optimizer would repeat the signature's expressions in the condition.
    """
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != name]).alias("row")
    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), _BETWEEN_WORDS), "")
    kmer = lambda i: F.xxhash64(*[F.get("words", i - j) for j in reversed(range(k))])
    # Sorting packed k-mers brings equal ones together, in text order.
    kmers = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0))), lambda i: _packed(kmer(i), i.cast("long")))
    )
    is_new = lambda i: (i == 0) | (_hash_part(F.get("kmers", i)) != _hash_part(F.get("kmers", i - 1)))
    runs = F.filter(F.sequence(F.lit(0), F.size("kmers") - 1), is_new)
    occurrences = F.flatten(
        F.transform("runs", lambda first, j: F.sequence(F.lit(0), F.coalesce(F.get("runs", j + 1), F.size("kmers")) - first - 1))
    )
    numbered = F.sort_array(F.zip_with("kmers", occurrences, lambda x, n: _packed(F.xxhash64(_hash_part(x), n), x)))
    # A slot's k-mers are neighbours now, the smallest first.
    smallest = F.filter("numbered", lambda x, i: (i < 2) | (_slot(x) != _slot(F.get("numbered", i - 2))))
    first = lambda x, i: (i == 0) | (_slot(x) != _slot(F.get("smallest", i - 1)))
    place = lambda x: x.bitwiseAND(F.lit(_PLACE))

    def in_text_order(x: Column) -> Column:
        other = F.get("smallest", F.array_position("smallest", x).cast("int"))
        paired = _slot(other) == _slot(x)
        return (
            F.when(paired & (place(other) < place(x)), F.xxhash64(_hash_part(other), _hash_part(x)))
            .when(paired, F.xxhash64(_hash_part(x), _hash_part(other)))
            .otherwise(F.xxhash64(_hash_part(x)))
        )

    tuples = F.transform(
        F.filter("smallest", first),
        lambda x: F.shiftleft(_slot(x), 32).bitwiseOR(in_text_order(x).bitwiseAND(F.lit(0xFFFFFFFF))),
    )
    return (
        docs.select(own, words.alias("words"))
        .select("row", "words", kmers.alias("kmers"))
        .select("row", "words", "kmers", runs.alias("runs"))
        .select("row", "words", numbered.alias("numbered"))
        .select("row", "words", smallest.alias("smallest"))
        .select("row.*", F.when(F.size("words") > 0, tuples).otherwise(F.array().cast("array<bigint>")).alias(name))
    )


def signature_text(signature: Column) -> Column:
    """A signature as hexadecimal text, ten digits for each slot in use."""
    return F.lower(F.array_join(F.transform(signature, lambda x: F.lpad(F.hex(x), 10, "0")), ""))


def likeness(one: Column, other: Column) -> Column:
    """Share of the slots in use whose tuples agree, from 0 to 1; two empty signatures are alike."""
    slots = lambda s: F.transform(s, lambda x: F.shiftright(x, 32))
    used = F.size(F.array_union(slots(one), slots(other)))
    return F.when(used == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / used)
