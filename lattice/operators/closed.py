"""Closed frequent item sets: the lossless summary of all frequent sets.

A set is closed if every further item lowers its support. The search goes from
closed set to closed set and meets each once, without listing the frequent sets
between them (prefix-preserving extension, Uno et al., FIMI 2004): a closed set is
extended by an item greater than its last extension, the result is filled up with
all items that its baskets share, and it counts only if that adds no item below
the extension. One level of the search is one join of the sets' baskets with their
edges and one count, whatever the number of sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lattice.operators.graph import item_support
from lattice.operators.storage import materialize


def closed_itemsets(graph: DataFrame, s: int) -> DataFrame:
    """``items, size, support`` of all closed non-empty sets in at least ``s`` baskets."""
    if s < 1:
        raise ValueError(f"minimum support s must be at least 1, got {s}")
    n = graph.select("basket").distinct().count()
    frequent = materialize(item_support(graph).where(F.col("support") >= s))
    edges = materialize(graph.join(frequent.select("item"), "item", "left_semi").select("basket", "item"))

    # The items of every basket are the closure of the empty set, where the search starts.
    everywhere = frequent.where(F.col("support") == n)
    root = everywhere.agg(F.sort_array(F.collect_list("item")).alias("items"))
    found = [root.where(F.size("items") > 0).select("items", F.lit(n).cast("bigint").alias("support"))]
    first = edges.join(everywhere.select("item"), "item", "left_anti").crossJoin(F.broadcast(root))
    reached = first.select(F.col("items").alias("parent"), F.col("item").alias("added"), "basket")
    while True:
        held = materialize(reached.join(edges, "basket"))
        counts = held.groupBy("parent", "added", "item").agg(F.count("*").alias("n")).where(F.col("n") >= s)
        # At most as many entries as there are frequent items.
        beside = counts.groupBy("parent", "added").agg(
            F.max("n").alias("support"), F.sort_array(F.collect_list(F.struct("item", "n"))).alias("beside")
        )
        sets = beside.select(
            "parent",
            "added",
            "support",
            F.expr("transform(filter(beside, b -> b.n = support), b -> b.item)").alias("items"),
            F.expr("transform(filter(beside, b -> b.n < support AND b.item > added), b -> b.item)").alias("next"),
        )
        sets = materialize(sets.where("size(array_except(filter(items, i -> i < added), parent)) = 0"))
        found.append(sets.select("items", "support"))
        steps = sets.select("parent", "added", "items", F.explode("next").alias("item"))
        if steps.isEmpty():
            break
        grown = held.join(steps, ["parent", "added", "item"])
        reached = grown.select(F.col("items").alias("parent"), F.col("item").alias("added"), "basket")
    result = found[0]
    for level in found[1:]:
        result = result.union(level)
    return result.select("items", F.size("items").alias("size"), "support")
