"""The bipartite edge graph: deduplication, baskets and size profiles.

An *item* is a left vertex and a *basket* a right vertex. The graph is the set
of distinct ``(item, basket)`` pairs with both ends non-null; basket ids are
compared byte for byte. The *support* of an item set is the number of baskets
having an edge to every item of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def edge_graph(edges: DataFrame, item: str = "item", basket: str = "basket") -> DataFrame:
    """Distinct ``(item, basket)`` pairs with both ends non-null.

    The deduplication aggregates partially before its shuffle and shuffles on
    the pair, so a hot item or a hot basket is spread over many tasks.
    """
    return (
        edges.where(F.col(item).isNotNull() & F.col(basket).isNotNull())
        .select(F.col(item).alias("item"), F.col(basket).alias("basket"))
        .distinct()
    )


def _dealt(edges: DataFrame) -> DataFrame:
    """Usable rows, dealt by pair over all ``spark.sql.shuffle.partitions``.

    Nearly all pairs differ, so grouping before the shuffle, or in fewer and
    larger partitions after it, would hold millions of them in one task.
    """
    n = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return edges.where(F.col("item").isNotNull() & F.col("basket").isNotNull()).repartition(n, "item", "basket")


def count_baskets(graph: DataFrame) -> DataFrame:
    """One row: ``n_baskets``, the number of distinct baskets N."""
    return graph.agg(F.countDistinct("basket").alias("n_baskets"))


def n_baskets(graph: DataFrame) -> int:
    """N as a Python int (one scalar to the driver)."""
    return int(graph.select("basket").distinct().count())


def support_threshold(n: int, divisor: int) -> int:
    """``ceil(n / divisor)`` in integers."""
    return (n + divisor - 1) // divisor


def build_baskets(edges: DataFrame) -> DataFrame:
    """One row per basket: its distinct items ascending and their number.

    Takes edge rows (repeats and nulls allowed) and deduplicates while
    grouping: ``collect_set`` removes repeats map-side, so the rows are shuffled
    once, by basket. Returns ``basket, items ARRAY<BIGINT>, width INT``.
    """
    both = edges.where(F.col("item").isNotNull() & F.col("basket").isNotNull())
    return both.groupBy("basket").agg(F.sort_array(F.collect_set("item")).alias("items")).select(
        "basket", "items", F.size("items").alias("width")
    )


def distinct_items(graph: DataFrame) -> DataFrame:
    """The item universe of the graph."""
    return graph.select("item").distinct()


def sort_edges(edges: DataFrame) -> DataFrame:
    """Every edge row ordered by item, then basket (byte order), nulls last.

    A range-partitioned global sort: each task sorts one key range.
    """
    return edges.orderBy(F.col("item").asc_nulls_last(), F.col("basket").asc_nulls_last())


def graph_summary(edges: DataFrame) -> DataFrame:
    """One row: ``n_baskets, n_items, n_edges, n_rows, n_null_rows``."""
    rows = edges.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("item").isNull() | F.col("basket").isNull(), 1)).alias("n_null_rows"),
    )
    sizes = edge_graph(_dealt(edges)).agg(
        F.countDistinct("basket").alias("n_baskets"),
        F.countDistinct("item").alias("n_items"),
        F.count(F.lit(1)).alias("n_edges"),
    )
    return sizes.crossJoin(rows).select(
        *[F.col(c).cast("bigint").alias(c) for c in ("n_baskets", "n_items", "n_edges", "n_rows", "n_null_rows")]
    )


def item_support(graph: DataFrame) -> DataFrame:
    """``item, support``: baskets per item (the graph holds each pair once)."""
    return graph.groupBy("item").agg(F.count(F.lit(1)).alias("support"))


def basket_width_profile(graph: DataFrame) -> DataFrame:
    """Per basket width w: baskets of that width and the pairs and triples they hold."""
    widths = graph.groupBy("basket").agg(F.count(F.lit(1)).cast("int").alias("width"))
    w = F.col("width").cast("bigint")
    return (
        widths.groupBy("width")
        .agg(F.count(F.lit(1)).alias("n_baskets"))
        .select(
            "width",
            "n_baskets",
            (F.col("n_baskets") * F.call_function("div", w * (w - 1), F.lit(2))).alias("n_pairs"),
            (F.col("n_baskets") * F.call_function("div", w * (w - 1) * (w - 2), F.lit(6))).alias("n_triples"),
        )
    )


def top_items_by_support(graph: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` items in the most baskets: ``rank, item, support, share``.

    Ties go to the smaller item. The top-``n`` is taken per partition and
    merged (no global sort of all items); only those ``n`` rows are ranked.
    """
    support = item_support(graph)
    top = support.orderBy(F.col("support").desc(), F.col("item").asc()).limit(n)
    total = count_baskets(graph)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("support").desc(), F.col("item").asc())).cast("int")
    )
    return ranked.crossJoin(total).select(
        "rank",
        "item",
        F.col("support").cast("bigint").alias("support"),
        (F.col("support") / F.col("n_baskets")).cast("double").alias("share"),
    )


def edge_repeats(edges: DataFrame) -> DataFrame:
    """Edges recorded on two or more rows: ``item, basket, n_rows, n_seen``."""
    return (
        _dealt(edges)
        .groupBy("item", "basket")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("seen_at").alias("n_seen"))
        .where(F.col("n_rows") >= 2)
    )
