"""Grouping spelling variants: words one edit apart, each led to its most common form.

Near words are found with pivotal grams (Deng et al., 2014).  A word's bigrams are
ordered from rare to common, and its first three are its prefix.  Two bigrams of
the prefix that don't overlap are its pivots; dynamic programming picks the pair
with the fewest occurrences.  One edit breaks at most one pivot, and of two near
words the one whose prefix ends earlier in that order has its unbroken pivot in
the other's prefix.  So it is enough to look up every word's pivots among the
prefixes.

An unbroken pivot also fixes where it can stand in the other word: the text on one
of its sides must be the same there, and so must half of the text on the other
side.  The lookup key holds both and the lengths, so words that merely share a
common bigram don't meet.  Every edit lies behind the first pivot or before the
second, so each pivot is looked up with one side.

Tables of words are joined by sorting.  Stored, they are so much smaller than in memory
that Spark would broadcast them, and their size grows with the vocabulary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.llm.folding import lower_ascii
from orchard.llm.store import stored

# One edit can break two bigrams, so a prefix has one more and holds two that don't overlap.
_PREFIX = 3
_NEVER = 1 << 60
# Bigrams whose counts are sent to all tasks; an alphabet of 700 letters has fewer.  More are joined by shuffling.
_BROADCAST_GRAMS = 500_000
# The shortest words that have two bigrams which do not overlap.
_LEAST_CHARS = 4


def letter_runs(docs: DataFrame, pattern: str, text: str = "text") -> DataFrame:
    """Every match of ``pattern`` in the whole texts, in column ``run`` with A-Z in lower case, beside the other columns.

    A null text has no match.  A column called ``run`` is replaced.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "run")]
    found = docs.select(*others, F.explode(F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).alias("run"))
    return found.withColumn("run", lower_ascii(F.col("run")))


def count_words(words: DataFrame, min_chars: int = 6, min_count: int = 5, word: str = "word") -> DataFrame:
    """``word, n``: the distinct words of at least ``min_chars`` code points that occur ``min_count`` times or more."""
    long_enough = words.where(F.char_length(word) >= min_chars)
    return long_enough.groupBy(F.col(word).alias("word")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def _pivots(prefix: Column) -> Column:
    """Places of the two bigrams in ``prefix`` that don't overlap and have the fewest occurrences together.

    ``prefix`` is ordered by place.  ``ready`` is the cheapest bigram that ends before the one at hand, and ``held`` the
    one just before it, which may overlap it.
    """
    never = F.lit(_NEVER).cast("long")
    nowhere = F.lit(-9)
    one = F.struct(never.alias("cost"), nowhere.alias("place"))
    start = F.struct(one.alias("ready"), one.alias("held"), F.struct(never.alias("cost"), nowhere.alias("a"), nowhere.alias("b")).alias("pair"))

    def step(state: Column, gram: Column) -> Column:
        seen = F.least(state["ready"], state["held"])
        apart = F.when(state["held"]["place"] + 2 <= gram["place"], seen).otherwise(state["ready"])
        pair = F.struct((apart["cost"] + gram["count"]).alias("cost"), apart["place"].alias("a"), gram["place"].alias("b"))
        return F.struct(
            seen.alias("ready"),
            F.struct(gram["count"].alias("cost"), gram["place"].alias("place")).alias("held"),
            F.least(state["pair"], pair).alias("pair"),
        )

    best = F.aggregate(prefix, start, step)["pair"]
    return F.array(best["a"], best["b"])


def _with_grams(words: DataFrame) -> DataFrame:
    """``word, prefix, pivots`` of every word: prefix bigrams with place and occurrences, and the places of the pivots."""
    places = F.sequence(F.lit(0), F.char_length("word") - 2)
    grams = words.select("word", F.explode(places).alias("place")).withColumn("gram", F.col("word").substr(F.col("place") + 1, F.lit(2)))
    counts = stored(grams.groupBy("gram").agg(F.count(F.lit(1)).alias("count")), "gram-counts")
    if counts.count() <= _BROADCAST_GRAMS:
        counts = F.broadcast(counts)
    else:
        counts = counts.hint("merge")
    ranked = grams.join(counts, "gram").groupBy("word").agg(F.sort_array(F.collect_list(F.struct("count", "gram", "place"))).alias("grams"))
    last = F.get("grams", F.lit(_PREFIX - 1))
    # Further occurrences of the last bigram belong to the prefix too: an edit may leave any of them.
    within = F.filter("grams", lambda g: F.struct(g["count"], g["gram"]) <= F.struct(last["count"], last["gram"]))
    by_place = F.array_sort(F.transform(within, lambda g: F.struct(g["place"].alias("place"), g["count"].alias("count"))))
    return ranked.select("word", by_place.alias("prefix")).select("word", "prefix", _pivots(F.col("prefix")).alias("pivots"))


def _ends(first: Column, last: Column, asked: Column, indexed: Column) -> Column:
    """Lookup key of a word's ``first`` and ``last`` characters, for a word of length ``asked`` that meets one of length ``indexed``."""
    word = F.col("word")
    return F.xxhash64(word.substr(F.lit(1), first), word.substr(F.char_length("word") - last + 1, last), asked, indexed)


def _keys_behind(place: Column, asked: Column, indexed: Column) -> list[Column]:
    """Keys for an edit behind the bigram at ``place``: in the latter half of what follows it, or in the former."""
    fixed = place + 2
    rest = F.greatest(F.least(asked, indexed) - fixed, F.lit(0))
    half = F.shiftright(rest, 1)
    return [_ends(fixed + half, F.lit(0), asked, indexed), _ends(fixed, rest - half, asked, indexed)]


def _keys_before(place: Column, asked: Column, indexed: Column) -> list[Column]:
    """Keys for an edit before the bigram at ``place``: in the latter half of what comes before it, or in the former."""
    fixed = F.char_length("word") - place
    rest = F.greatest(F.least(asked, indexed) - fixed, F.lit(0))
    half = F.shiftright(rest, 1)
    return [_ends(half, fixed, asked, indexed), _ends(F.lit(0), fixed + rest - half, asked, indexed)]


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``word, near`` of the table's distinct ``word`` values that one inserted, deleted or replaced code point turns into each other.

    Every pair comes in both orders.  Words of fewer than four code points take no part.
    """
    grams = stored(_with_grams(words.where(F.char_length("word") >= _LEAST_CHARS).select("word").distinct()), "word-grams")
    length = F.char_length("word")
    lengths = (length - 1, length, length + 1)
    kept = lambda g: F.array(*[key for n in lengths for keys in (_keys_behind, _keys_before) for key in keys(g["place"], n, length)])
    index = grams.select(F.col("word").alias("near"), F.explode(F.flatten(F.transform("prefix", kept))).alias("key"))
    first, second = F.col("pivots")[0], F.col("pivots")[1]
    asked = F.array(*[key for n in lengths for key in (*_keys_behind(first, length, n), *_keys_before(second, length, n))])
    met = grams.select("word", F.explode(asked).alias("key")).join(index.hint("merge"), "key").where("word <> near")
    pairs = met.where(F.levenshtein("word", "near", 1) == 1)
    return pairs.select("word", "near").union(pairs.select("near", "word")).distinct()


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``word -> form`` to the end: ``word, root``.  Each round doubles the steps taken."""
    current = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        following = current.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        further = current.join(following.hint("merge"), "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved"))
        further = stored(further, "word-roots")
        current = further.drop("_moved")
        if further.where("_moved").isEmpty():
            return current


def group_variants(words: DataFrame, dominance: int = 5) -> DataFrame:
    """Lead every word to the form it is probably a misspelling of.

    ``words`` has distinct ``word`` values and their occurrences ``n``.  A word's ``form`` is its near word with
    the most occurrences (ties: the first in code-point order), if that has at least ``dominance`` times the word's
    own; else null.  Returns ``word, form, root, n, n_near, form_n``: ``root`` is the last form of the chain that
    starts at the word (the word itself if it has none), ``n_near`` the number of near words and ``form_n`` the
    form's occurrences.  ``dominance`` must exceed 1, so that chains end.  Rows without a word are left out, and
    rows of equal words count together.
    """
    if dominance <= 1:
        raise ValueError(f"dominance must be above 1, got {dominance!r}")
    counted = stored(words.where(F.col("word").isNotNull()).groupBy("word").agg(F.sum("n").cast("long").alias("n")), "words")
    pairs = near_words(counted).join(counted.select(F.col("word").alias("near"), F.col("n").alias("near_n")).hint("merge"), "near")
    first = F.struct((-F.col("near_n")).alias("n"), F.col("near"))
    nearest = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(first).alias("best"))
    leads = -F.col("best.n") >= dominance * F.col("n")
    formed = counted.join(nearest.hint("merge"), "word", "left").select(
        "word", F.when(leads, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(leads, -F.col("best.n")).alias("form_n"),
    )
    formed = stored(formed, "word-forms")
    roots = _last_forms(formed.where("form is not null"))
    return formed.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
