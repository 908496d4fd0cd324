"""Likely missing edges: items a basket probably should hold but does not.

Association rules ``x -> y`` are learnt from pair co-occurrence: a rule
needs the pair to be held by at least ``min_pair_support`` baskets and a
confidence ``support(x, y) / support(x)`` of at least ``min_confidence``.
A basket holding ``x`` but not ``y`` is a candidate for the edge
``(y, basket)``; its score is the highest confidence among the basket's
rules for ``y`` (``evidence`` counts them, ``lift`` compares the best
confidence with y's base rate ``support(y) / N``).

Everything is joins and aggregates: rules are joined to the edges on the
antecedent item, existing edges are removed with an anti-join on
``(basket, item)``, and candidates are reduced per ``(basket, item)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lattice.operators.graph import item_support
from lattice.operators.itemsets import frequent_pairs


def association_rules(graph: DataFrame, n_baskets: int, min_pair_support: int, min_confidence: float) -> DataFrame:
    """Rules ``antecedent -> consequent`` with support, confidence and lift."""
    pairs = frequent_pairs(graph, min_pair_support).select(
        F.col("items")[0].alias("a"), F.col("items")[1].alias("b"), "support"
    )
    both_ways = pairs.select(F.col("a").alias("antecedent"), F.col("b").alias("consequent"), "support").unionByName(
        pairs.select(F.col("b").alias("antecedent"), F.col("a").alias("consequent"), "support")
    )
    singles = item_support(graph)
    ant = singles.select(F.col("item").alias("antecedent"), F.col("support").alias("ant_support"))
    con = singles.select(F.col("item").alias("consequent"), F.col("support").alias("con_support"))
    rules = both_ways.join(ant, "antecedent").join(con, "consequent")
    rules = rules.withColumn("confidence", F.col("support") / F.col("ant_support"))
    rules = rules.withColumn("lift", F.col("confidence") / (F.col("con_support") / F.lit(n_baskets)))
    return rules.where(F.col("confidence") >= min_confidence).select(
        "antecedent", "consequent", "support", "confidence", "lift"
    )


def likely_missing_edges(
    graph: DataFrame,
    n_baskets: int,
    min_pair_support: int,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Scored candidate edges ``basket, item, score, evidence, lift, antecedent``."""
    rules = association_rules(graph, n_baskets, min_pair_support, min_confidence)
    held = graph.select("basket", F.col("item").alias("antecedent"))
    candidates = held.join(rules, "antecedent").select(
        "basket", F.col("consequent").alias("item"), "confidence", "lift", "antecedent"
    )
    missing = candidates.join(graph.select("basket", "item"), ["basket", "item"], "left_anti")
    best = F.max_by(F.struct("confidence", "lift", "antecedent"), F.struct("confidence", F.col("antecedent") * -1))
    scored = missing.groupBy("basket", "item").agg(best.alias("_best"), F.count(F.lit(1)).alias("evidence"))
    return scored.select(
        "basket",
        "item",
        F.col("_best.confidence").alias("score"),
        F.col("evidence").cast("bigint").alias("evidence"),
        F.col("_best.lift").alias("lift"),
        F.col("_best.antecedent").alias("antecedent"),
    )


def holdout_evaluation(
    graph: DataFrame,
    min_pair_support: int,
    min_confidence: float = 0.5,
    holdout_percent: int = 5,
    seed: int = 7,
) -> DataFrame:
    """How well co-occurrence rules recover edges hidden from them.

    A hash-chosen ``holdout_percent`` of the edges of baskets with at least
    three items is hidden; rules are learnt from the remaining edges and the
    scored candidates are compared with the hidden ones. One row per score
    band of width 0.1: ``band_low, n_predicted, n_hits, precision,
    n_held_out, recall``, where recall counts hidden edges recovered at a
    score at least ``band_low``.
    """
    widths = graph.groupBy("basket").agg(F.count(F.lit(1)).alias("_w"))
    picked = F.pmod(F.xxhash64(F.lit(seed), "item", "basket"), F.lit(100)) < holdout_percent
    tagged = graph.join(widths, "basket").withColumn("_hidden", picked & (F.col("_w") >= 3))
    hidden = tagged.where("_hidden").select("basket", "item")
    train = tagged.where(~F.col("_hidden")).select("item", "basket")
    n_train = train.select("basket").distinct().count()
    n_hidden = hidden.count()
    scored = likely_missing_edges(train, n_train, min_pair_support, min_confidence)
    hits = scored.join(hidden.withColumn("_hit", F.lit(1)), ["basket", "item"], "left")
    banded = hits.select(
        (F.floor(F.col("score") * 10) / 10).alias("band_low"),
        F.coalesce(F.col("_hit"), F.lit(0)).alias("_hit"),
    ).withColumn("band_low", F.least(F.col("band_low"), F.lit(0.9)))
    per_band = banded.groupBy("band_low").agg(
        F.count(F.lit(1)).alias("n_predicted"), F.sum("_hit").cast("bigint").alias("n_hits")
    )
    # Cumulative hits from the top band down: a window over at most ten rows.
    down = Window.orderBy(F.col("band_low").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return per_band.select(
        F.col("band_low").cast("double").alias("band_low"),
        F.col("n_predicted").cast("bigint").alias("n_predicted"),
        "n_hits",
        (F.col("n_hits") / F.col("n_predicted")).alias("precision"),
        F.lit(n_hidden).cast("bigint").alias("n_held_out"),
        (F.sum("n_hits").over(down) / F.lit(max(n_hidden, 1))).alias("recall"),
    )
