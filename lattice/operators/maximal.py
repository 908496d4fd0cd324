"""Maximal bicliques: closed item sets with their full basket sets.

A pair (I, B) is a maximal biclique when B is exactly the set of baskets
holding all of I and I is exactly the set of items common to all of B, i.e.
I is a *closed* item set and B its tidset. The search starts from every item
pair held by at least ``min_baskets`` baskets, takes its closure, and then
repeatedly extends each newly found closed set X by one item y that at least
``min_baskets`` of X's baskets hold, closing X + {y} again. Every closed set
with at least two items is reached this way (each step stays inside it and
grows), and the loop ends when a round finds nothing new.

Tidsets are kept in long form – ``(set, basket)`` rows – so a set held by a
huge number of baskets is spread over tasks like any other rows; closures
are computed with a join on ``basket`` and a count per ``(set, item)``. The join
goes through the frequent pairs of a set's first item, so a very wide basket
brings in only the items that can belong to the set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lattice.operators.bicliques import frequent_occurrences
from lattice.operators.storage import materialize


def _beside(tidsets: DataFrame, near: DataFrame, first: str) -> DataFrame:
    """Each row of ``tidsets`` with every ``item`` of its basket that is ``near`` the first item of its set."""
    return tidsets.withColumn("first", F.col(first)[0]).join(near, ["basket", "first"]).drop("first")


def _closure(tidsets: DataFrame, near: DataFrame, keys: list[str]) -> DataFrame:
    """For tidsets ``keys..., basket``: ``keys..., items, support`` where items are
    the items held by every basket of the tidset (sorted) and support its size."""
    sizes = tidsets.groupBy(*keys).agg(F.count(F.lit(1)).alias("support"))
    hits = _beside(tidsets, near, keys[0]).groupBy(*keys, "item").agg(F.count(F.lit(1)).alias("_c"))
    common = hits.join(sizes, keys).where(F.col("_c") == F.col("support"))
    return common.groupBy(*keys, "support").agg(F.sort_array(F.collect_list("item")).alias("items"))


def _pick_new(closed: DataFrame, tidsets: DataFrame, keys: list[str], known: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Distinct new closed sets and one tidset each (every generator of a set has the same tidset)."""
    fresh = closed if known is None else closed.join(known.select("items"), "items", "left_anti")
    rep = fresh.groupBy("items", "support").agg(F.min(F.struct(*keys)).alias("_rep"))
    # Written once: both the new sets and their tidsets come from it.
    rep = materialize(rep.select("items", "support", *[F.col(f"_rep.{k}").alias(k) for k in keys]))
    sets = rep.select("items", "support")
    tids = materialize(tidsets.join(rep.select("items", *keys), keys).select("items", "basket"))
    return sets, tids


def maximal_bicliques(graph: DataFrame, min_items: int = 2, min_baskets: int = 2) -> DataFrame:
    """All maximal bicliques with at least ``min_items`` items and ``min_baskets`` baskets.

    Returns ``items ARRAY, baskets ARRAY (byte order), n_items INT, n_baskets INT``.
    """
    if min_items < 2 or min_baskets < 1:
        raise ValueError("min_items must be at least 2 and min_baskets at least 1")
    graph = graph.select("item", "basket")
    # Tidsets feed both a closure and the choice of new sets: each is written once.
    seeds = materialize(frequent_occurrences(graph, 2, min_baskets).select(F.col("items").alias("seed"), "basket"))
    one, other = F.col("seed")[0], F.col("seed")[1]
    ways = F.array(*[F.struct(a.alias("first"), b.alias("item")) for a in (one, other) for b in (one, other)])
    near = materialize(seeds.select("basket", F.explode(ways).alias("w")).select("basket", "w.*").distinct())
    closed = _closure(seeds, near, ["seed"])
    sets, tids = _pick_new(closed, seeds, ["seed"], None)
    all_tids = [tids]
    known = sets
    while not sets.isEmpty():
        ext = _beside(tids, near, "items").where(~F.array_contains("items", F.col("item")))
        grow = (
            ext.groupBy("items", "item")
            .agg(F.count(F.lit(1)).alias("_c"))
            .where(F.col("_c") >= min_baskets)
            .select("items", "item")
        )
        new_tids = materialize(
            ext.join(grow, ["items", "item"], "left_semi").select(
                F.col("items").alias("parent"), F.col("item").alias("added"), "basket"
            )
        )
        closed = _closure(new_tids, near, ["parent", "added"])
        sets, tids = _pick_new(closed, new_tids, ["parent", "added"], known)
        all_tids.append(tids)
        known = known.unionByName(sets)
    found_tids = all_tids[0]
    for t in all_tids[1:]:
        found_tids = found_tids.unionByName(t)
    out = found_tids.groupBy("items").agg(F.sort_array(F.collect_list("basket")).alias("baskets"))
    out = out.select(
        "items",
        "baskets",
        F.size("items").cast("int").alias("n_items"),
        F.size("baskets").cast("int").alias("n_baskets"),
    )
    return out.where((F.col("n_items") >= min_items) & (F.col("n_baskets") >= min_baskets))
