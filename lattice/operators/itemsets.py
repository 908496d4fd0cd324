"""Exact frequent-itemset mining (Apriori, level-wise) as Spark joins and aggregates.

Item sets are ``items ARRAY<BIGINT>`` sorted ascending with no repeats, next to
``support BIGINT``. The search never builds per-basket arrays: it works on
*occurrences*, rows ``(basket, items, last)`` saying that a basket holds a
given set, whose greatest item is ``last``. One level extends the
occurrences of the frequent (k-1)-sets by joining them with the basket's
edges on ``basket`` and ``item > last`` – so every k-set in a basket is made
exactly once, already sorted – and keeps only candidates that survived the
Apriori pruning. Counting a level is a partial + final aggregate on ``items``.

Items below the minimum support are removed before any combination is made,
so a wide basket only expands over its frequent items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lattice.operators.graph import item_support
from lattice.operators.storage import materialize


def _check_k_s(k: int, s: int, allow_zero_support: bool = False) -> None:
    if k < 1:
        raise ValueError(f"itemset size k must be at least 1, got {k}")
    if s < 1 and not (allow_zero_support and s == 0):
        raise ValueError(f"minimum support s must be at least 1, got {s}")


def _as_items(col: str) -> Column:
    return F.array(F.col(col))


def frequent_items(graph: DataFrame, s: int) -> DataFrame:
    """Level 1: items in at least ``s`` baskets, as ``items=[item], support``."""
    _check_k_s(1, s)
    return (
        item_support(graph)
        .where(F.col("support") >= s)
        .select(_as_items("item").alias("items"), F.col("support").cast("bigint").alias("support"))
    )


def _frequent_edges(graph: DataFrame, s: int) -> DataFrame:
    """Edges of items that are frequent on their own (only they can be in a frequent set)."""
    keep = item_support(graph).where(F.col("support") >= s).select("item")
    return graph.join(keep, "item", "left_semi")


def occurrences_of_items(edges: DataFrame) -> DataFrame:
    """Level-1 occurrences ``(basket, items=[item], last=item)``; other columns are kept."""
    extra = [c for c in edges.columns if c not in ("basket", "item")]
    return edges.select("basket", *extra, _as_items("item").alias("items"), F.col("item").alias("last"))


def extend_occurrences(occ: DataFrame, edges: DataFrame, allowed: DataFrame | None = None) -> DataFrame:
    """Extend each occurrence by one more item of the same basket, greater than ``last``.

    ``allowed`` (a frame with ``items``) restricts the new sets; it is a
    semi-join, broadcast by adaptive execution when it turns out small.
    """
    o = occ.alias("o")
    e = edges.select("basket", "item").alias("e")
    cond = (F.col("o.basket") == F.col("e.basket")) & (F.col("e.item") > F.col("o.last"))
    extra = [c for c in occ.columns if c not in ("basket", "items", "last")]
    ext = o.join(e, cond, "inner").select(
        F.col("o.basket").alias("basket"),
        *[F.col(f"o.{c}").alias(c) for c in extra],
        F.concat(F.col("o.items"), F.array(F.col("e.item"))).alias("items"),
        F.col("e.item").alias("last"),
    )
    if allowed is not None:
        ext = ext.join(allowed.select("items").distinct(), "items", "left_semi")
    return ext


def count_occurrences(occ: DataFrame, group: list[str] | None = None, out: str = "support") -> DataFrame:
    """Support per item set (and per extra group column): baskets holding it."""
    group = group or []
    return occ.groupBy(*group, "items").agg(F.count(F.lit(1)).cast("bigint").alias(out))


def candidate_pairs(l1: DataFrame) -> DataFrame:
    """C2: every unordered pair of the given frequent items, occurring or not.

    The result has m(m-1)/2 rows for m items by definition; it is built with a
    non-equi self-join of the (small, level-1) frequent item list.
    """
    a = l1.select(F.col("items")[0].alias("a"))
    b = l1.select(F.col("items")[0].alias("b"))
    return a.join(b, F.col("a") < F.col("b"), "inner").select(F.array("a", "b").alias("items"))


def _leave_one_out(items: Column) -> Column:
    """All subsets of ``items`` with one element removed (by position)."""
    return F.transform(
        F.sequence(F.lit(1), F.size(items)),
        lambda i: F.filter(items, lambda x, j: j != i - 1),
    )


def candidate_itemsets(prev: DataFrame) -> DataFrame:
    """C(k+1): distinct unions of two frequent k-sets that share k-1 items.

    Each k-set is exploded into its (k-1)-subsets; two sets meeting on a
    subset are joined (equi-join on the subset) and their union is a
    candidate. No subset check: see :func:`prune_candidates`.
    """
    subs = prev.select("items", F.explode(_leave_one_out(F.col("items"))).alias("sub"))
    a = subs.alias("a")
    b = subs.alias("b")
    joined = a.join(b, (F.col("a.sub") == F.col("b.sub")) & (F.col("a.items") < F.col("b.items")), "inner")
    return joined.select(F.array_sort(F.array_union("a.items", "b.items")).alias("items")).distinct()


def prefix_candidates(prev: DataFrame) -> DataFrame:
    """C(k+1) by the classic prefix join: two k-sets equal but for their last item."""
    p = prev.select(
        F.slice("items", F.lit(1), F.size("items") - 1).alias("prefix"),
        F.element_at("items", -1).alias("last"),
    )
    a = p.alias("a")
    b = p.alias("b")
    joined = a.join(b, (F.col("a.prefix") == F.col("b.prefix")) & (F.col("a.last") < F.col("b.last")), "inner")
    return joined.select(F.concat("a.prefix", F.array("a.last", "b.last")).alias("items"))


def prune_candidates(candidates: DataFrame, prev: DataFrame) -> DataFrame:
    """Keep candidates all of whose one-smaller subsets are in ``prev``."""
    cands = candidates.select("items").distinct()
    subs = cands.select("items", F.explode(_leave_one_out(F.col("items"))).alias("sub"))
    found = subs.join(prev.select(F.col("items").alias("sub")), "sub", "left_semi")
    return (
        found.groupBy("items")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") == F.size("items"))
        .select("items")
    )


class LevelResult:
    """Frequent sets of one level and their occurrences in baskets."""

    def __init__(self, frequent: DataFrame, occurrences: DataFrame):
        self.frequent = frequent
        self.occurrences = occurrences


def mine_levels(graph: DataFrame, k: int, s: int, checkpoint_levels: bool = False) -> LevelResult:
    """Level-wise search up to size ``k``; returns level k's sets and occurrences.

    ``frequent``: ``items, support`` with support >= s. ``occurrences``:
    ``basket, items, last`` of those sets only.
    """
    _check_k_s(k, s)
    edges = _frequent_edges(graph, s)
    occ = occurrences_of_items(edges)
    level = count_occurrences(occ).where(F.col("support") >= s)
    for size in range(2, k + 1):
        allowed = None if size == 2 else prune_candidates(prefix_candidates(level), level)
        occ = extend_occurrences(occ, edges, allowed)
        level = count_occurrences(occ).where(F.col("support") >= s)
        if size < k:
            # The level feeds the semi-join below and the next level's candidates;
            # writing it once keeps the plan linear in k instead of doubling per level.
            level = materialize(level)
        occ = occ.join(level.select("items"), "items", "left_semi")
        if checkpoint_levels:
            occ = materialize(occ)
    return LevelResult(level, occ.select("basket", "items", "last"))


def frequent_pairs(graph: DataFrame, s: int) -> DataFrame:
    """L2: pairs held together by at least ``s`` baskets."""
    return mine_levels(graph, 2, s).frequent


def apriori(graph: DataFrame, k: int, s: int) -> DataFrame:
    """Frequent item sets of exactly ``k`` items: ``items, support``."""
    return mine_levels(graph, k, s).frequent


def frequent_itemsets_all_sizes(graph: DataFrame, s: int) -> DataFrame:
    """Every frequent set of every size, level after level until one is empty.

    Each level is checkpointed: the loop needs its emptiness, and the next
    level starts from the written occurrences instead of a growing plan.
    Returns ``items, size, support``.
    """
    _check_k_s(1, s)
    edges = materialize(_frequent_edges(graph, s))
    occ = occurrences_of_items(edges)
    level = materialize(count_occurrences(occ).where(F.col("support") >= s))
    levels = [level]
    size = 1
    while not level.isEmpty():
        size += 1
        allowed = None if size == 2 else prune_candidates(prefix_candidates(level), level)
        # The extension is written once; the level's count and the next extension read it.
        occ = materialize(extend_occurrences(occ, edges, allowed))
        level = materialize(count_occurrences(occ).where(F.col("support") >= s))
        occ = occ.join(level.select("items"), "items", "left_semi")
        levels.append(level)
    result = levels[0]
    for lv in levels[1:]:
        result = result.unionByName(lv)
    return result.select("items", F.size("items").cast("int").alias("size"), "support")


def containment_join(itemsets: DataFrame, graph: DataFrame, sizes: list[int] | None = None) -> DataFrame:
    """Set-containment join: ``(items, basket)`` for every basket holding the whole set.

    Equi-joins only: the sets' prefixes of growing length are matched against
    the baskets' edges, one item at a time, so a basket is only extended along
    prefixes that some wanted set starts with. Sets may have any sizes;
    ``sizes`` (the set sizes present, when known) saves a pass over the sets; a
    set of another size is an error.
    """
    sets = itemsets.select("items").distinct().where(F.size("items") >= 1)
    if not sizes:
        sets = materialize(sets)
        # One value per distinct set size: a handful of rows.
        sizes = [r[0] for r in sets.select(F.size("items")).distinct().collect()]
    else:
        known = F.size("items").isin(list(sizes))
        sets = sets.where(F.when(known, True).otherwise(F.raise_error(F.lit("an item set has a size not in sizes"))))
    if not sizes:
        return graph.sparkSession.createDataFrame([], "items array<bigint>, basket string")
    wanted_sizes = set(sizes)
    wanted_items = sets.select(F.explode("items").alias("item")).distinct()
    edges = graph.join(wanted_items, "item", "left_semi")
    occ = occurrences_of_items(edges).join(
        sets.select(F.slice("items", 1, 1).alias("items")).distinct(), "items", "left_semi"
    )
    parts = []
    if 1 in wanted_sizes:
        parts.append(occ.join(sets, "items", "left_semi").select("items", "basket"))
    for size in range(2, max(wanted_sizes) + 1):
        prefixes = sets.where(F.size("items") >= size).select(F.slice("items", 1, size).alias("items"))
        occ = extend_occurrences(occ, edges, prefixes)
        if size in wanted_sizes:
            parts.append(occ.join(sets, "items", "left_semi").select("items", "basket"))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found


def itemset_support(itemsets: DataFrame, graph: DataFrame, s: int = 0, sizes: list[int] | None = None) -> DataFrame:
    """Exact support of the given sets over the whole graph, kept when ``>= s``.

    With ``s = 0`` every given set is returned, sets found in no basket with 0.
    """
    if s < 0:
        raise ValueError("minimum support must not be negative")
    counts = containment_join(itemsets, graph, sizes).groupBy("items").agg(F.count(F.lit(1)).alias("_c"))
    sets = itemsets.select("items").distinct()
    joined = sets.join(counts, "items", "left")
    out = joined.select("items", F.coalesce(F.col("_c"), F.lit(0)).cast("bigint").alias("support"))
    return out.where(F.col("support") >= s) if s > 0 else out


def join_containment(itemsets: DataFrame, graph: DataFrame) -> DataFrame:
    """Set-containment join ``itemset ⊆ basket``; see :func:`containment_join`."""
    return containment_join(itemsets, graph)
