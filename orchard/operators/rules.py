"""Association rules between movies, and recommendations from them.

A rule says that viewers who rated all movies of its antecedent also rated its
consequent.  Rules come from frequent itemsets, whose subsets are frequent as
well, so every support that a rule needs is in the itemset table already.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Decimal places to which confidences are compared.
DIGITS = 9


def _check_confidence(min_confidence: float) -> None:
    if not 0 < min_confidence <= 1:
        raise ValueError(f"min_confidence must be above 0 and at most 1, got {min_confidence!r}")


def association_rules(itemsets: DataFrame, n_baskets: int, min_confidence: float) -> DataFrame:
    """All rules with one consequent and at least ``min_confidence``, from all frequent itemsets.

    Returns ``antecedent, consequent, support, confidence, lift``.  ``support`` counts the baskets that hold the
    whole rule.  Confidence is its share of the baskets that hold the antecedent, and lift is that share divided by the
    consequent's share of all baskets.
    """
    _check_confidence(min_confidence)
    whole = itemsets.where(F.size("itemset") > 1).select("itemset", "support", F.explode("itemset").alias("consequent"))
    split = whole.select(F.array_except("itemset", F.array("consequent")).alias("antecedent"), "consequent", "support")
    known = itemsets.select(F.col("itemset").alias("antecedent"), F.col("support").alias("_with"))
    single = itemsets.where(F.size("itemset") == 1).select(F.col("itemset")[0].alias("consequent"), F.col("support").alias("_of"))
    confidence = F.col("support") / F.col("_with")
    return (
        split.join(known, "antecedent")
        .withColumn("confidence", confidence)
        .where(F.round("confidence", DIGITS) >= min_confidence)
        .join(single, "consequent")
        .select("antecedent", "consequent", "support", "confidence", (F.col("confidence") / (F.col("_of") / F.lit(n_baskets))).alias("lift"))
    )


def recommend_by_rules(members: DataFrame, rules: DataFrame, n: int = 10) -> DataFrame:
    """Each basket's ``n`` best movies that it lacks: ``user_id, movie_id, score, rank``.

    ``members`` has distinct ``(basket_id, item)`` rows.  A rule applies to a basket that holds its whole antecedent but
    not its consequent, and a movie's score is the highest confidence of the applying rules that name it.  Ties go to
    the smaller movie id.

    Rules with the same antecedent are matched once.  An antecedent is looked up by its rarest movie, so it only meets
    baskets that hold that one, and baskets shrink to the movies that rules name before they are built.
    """
    best = rules.groupBy("antecedent").agg(
        F.collect_list(F.struct(F.col("consequent").alias("movie_id"), F.round("confidence", DIGITS).alias("score"))).alias("leads")
    )
    named = rules.select(F.explode(F.array_append("antecedent", F.col("consequent"))).alias("item")).distinct()
    kept = members.join(named, "item", "left_semi")
    counts = kept.groupBy("item").agg(F.count(F.lit(1)).alias("_n"))
    rarest = best.select("antecedent", F.explode("antecedent").alias("item")).join(counts, "item").groupBy("antecedent").agg(
        F.min_by("item", F.struct("_n", "item")).alias("item")
    )
    indexed = best.join(rarest, "antecedent")
    baskets = kept.groupBy("basket_id").agg(F.collect_list("item").alias("items"))
    met = baskets.select("basket_id", "items", F.explode("items").alias("item")).join(indexed, "item")
    applying = met.where(F.forall("antecedent", lambda x: F.array_contains("items", x)))
    lacking = F.filter("leads", lambda lead: ~F.array_contains("items", lead["movie_id"]))
    scored = applying.select("basket_id", F.explode(lacking).alias("lead")).groupBy("basket_id", "lead.movie_id").agg(F.max("lead.score").alias("score"))
    order = Window.partitionBy("basket_id").orderBy(F.desc("score"), "movie_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select(
        F.col("basket_id").alias("user_id"), "movie_id", "score", F.col("rank").cast("int").alias("rank")
    )
