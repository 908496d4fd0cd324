"""The dense core of a bipartite graph.

The core is the largest set of edges in which every item keeps at least
``min_baskets`` baskets and every basket at least ``min_items`` items. Every
complete subgraph of that size lies wholly inside it, so a search for dense
groups can start from the core instead of the whole graph.

Items and baskets that are too weak go in rounds, as taking one away can weaken
its neighbours. A round is two counts and two semi-joins over the whole graph,
and the first few remove nearly everything. As soon as no more than ``LOCAL`` edges
are left, one task takes them away one after the other, so a long chain of weak
vertices doesn't cost a round for each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lattice.operators.storage import materialize

#: Edges that one task trims on its own, at some 100 bytes each.
LOCAL = 1_000_000


def trim(items: np.ndarray, baskets: np.ndarray, min_baskets: int, min_items: int) -> np.ndarray:
    """Which edges are in the core; the ends of each are numbers from 0 on."""
    n_items = int(items.max(initial=-1)) + 1
    ends = np.concatenate((items, baskets + n_items))
    degree = np.bincount(ends)
    least = np.where(np.arange(len(degree)) < n_items, min_baskets, min_items)
    # The edges of vertex v are by_end[first[v] : first[v + 1]].
    by_end = np.argsort(ends, kind="stable") % max(1, len(items))
    first = np.concatenate(([0], np.cumsum(degree)))
    kept = np.ones(len(items), dtype=bool)
    weak = np.flatnonzero(degree < least).tolist()
    while weak:
        vertex = weak.pop()
        edges = by_end[first[vertex] : first[vertex + 1]]
        edges = edges[kept[edges]]
        kept[edges] = False
        others = baskets[edges] + n_items if vertex < n_items else items[edges]
        degree[others] -= 1
        # A vertex is listed once: when it falls just below its limit.
        weak += others[degree[others] == least[others] - 1].tolist()
    return kept


def dense_core(graph: DataFrame, min_items: int, min_baskets: int, local: int = LOCAL) -> DataFrame:
    """``item, basket, item_baskets, basket_items`` of the core's edges; the last two count the neighbours in the core."""

    def trim_all(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if held := list(parts):
            edges = pd.concat(held)
            codes = [pd.factorize(edges[c])[0] for c in ("item", "basket")]
            yield edges[trim(*codes, min_baskets, min_items)]

    edges = materialize(graph.select("item", "basket"))
    n, before = edges.count(), None
    while n > local and n != before:
        for end, least in (("item", min_baskets), ("basket", min_items)):
            strong = edges.groupBy(end).agg(F.count("*").alias("n")).where(F.col("n") >= least)
            edges = materialize(edges.join(strong.select(end), end, "left_semi").select("item", "basket"))
        n, before = edges.count(), n
    if n <= local:
        edges = materialize(edges.coalesce(1).mapInPandas(trim_all, edges.schema))
    by_item = edges.groupBy("item").agg(F.count("*").alias("item_baskets"))
    by_basket = edges.groupBy("basket").agg(F.count("*").alias("basket_items"))
    return edges.join(by_item, "item").join(by_basket, "basket").select("item", "basket", "item_baskets", "basket_items")
