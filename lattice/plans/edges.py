"""Queries over the typed ``edges`` table: basket profiles, itemset mining, bicliques.

Thresholds are shares of N, the number of distinct baskets, rounded up:
``ceil(N / 100)`` for single items, ``ceil(N / 500)`` for pairs,
``ceil(N / 1000)`` for three-item sets and ``ceil(N / 200)`` for the search
over all sizes. N is computed once from the deduplicated graph, which is
checkpointed because every mining query reads it several times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lattice.operators import bicliques as bq
from lattice.operators import graph as gr
from lattice.operators import itemsets as it
from lattice.operators import recommend as rc
from lattice.operators import son as sn
from lattice.operators.closed import closed_itemsets
from lattice.operators.core import dense_core
from lattice.operators.storage import materialize
from lattice.sources.tables import read_table

ITEM_SHARE = 100
PAIR_SHARE = 500
TRIPLE_SHARE = 1000
ALL_SIZES_SHARE = 200
SON_CHUNKS = 3


def edges_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "edges")


def load_graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """The deduplicated graph (checkpointed) and its number of baskets N."""
    graph = materialize(gr.edge_graph(edges_table(spark, data_dir).select("item", "basket")))
    return graph, gr.n_baskets(graph)


def _threshold(n: int, share: int) -> int:
    return max(1, gr.support_threshold(n, share))


def build_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One adjacency row per basket: ``basket, items, width``."""
    return gr.build_baskets(edges_table(spark, data_dir).select("item", "basket"))


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of graph sizes and unusable rows."""
    return gr.graph_summary(edges_table(spark, data_dir).select("item", "basket"))


def distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item universe of the graph."""
    return gr.distinct_items(gr.edge_graph(edges_table(spark, data_dir)))


def sort_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edge row, ordered by item then basket."""
    return gr.sort_edges(edges_table(spark, data_dir).select("item", "basket", "seen_at"))


def basket_width_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets, pairs and triples per basket width."""
    return gr.basket_width_profile(gr.edge_graph(edges_table(spark, data_dir)))


def top_items_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 items in the most baskets, with their share of all baskets."""
    return gr.top_items_by_support(gr.edge_graph(edges_table(spark, data_dir)), 100)


def edge_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges recorded on more than one row."""
    return gr.edge_repeats(edges_table(spark, data_dir).select("item", "basket", "seen_at"))


def frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items in at least ceil(N/100) baskets."""
    graph, n = load_graph(spark, data_dir)
    return it.frequent_items(graph, _threshold(n, ITEM_SHARE))


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of items that are frequent on their own (ceil(N/100))."""
    graph, n = load_graph(spark, data_dir)
    return it.candidate_pairs(materialize(it.frequent_items(graph, _threshold(n, ITEM_SHARE))))


def frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs held together by at least ceil(N/500) baskets."""
    graph, n = load_graph(spark, data_dir)
    return it.frequent_pairs(graph, _threshold(n, PAIR_SHARE))


def candidate_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-item unions of two frequent pairs (ceil(N/500)) sharing one item."""
    graph, n = load_graph(spark, data_dir)
    pairs = materialize(it.frequent_pairs(graph, _threshold(n, PAIR_SHARE)))
    return it.candidate_itemsets(pairs)


def prune_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-item candidates whose three pairs are all frequent (ceil(N/500))."""
    graph, n = load_graph(spark, data_dir)
    pairs = materialize(it.frequent_pairs(graph, _threshold(n, PAIR_SHARE)))
    return it.prune_candidates(it.candidate_itemsets(pairs), pairs)


def apriori(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-item sets in at least ceil(N/1000) baskets, level by level."""
    graph, n = load_graph(spark, data_dir)
    return it.apriori(graph, 3, _threshold(n, TRIPLE_SHARE))


def frequent_itemsets_all_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every set of any size in at least ceil(N/200) baskets."""
    graph, n = load_graph(spark, data_dir)
    return it.frequent_itemsets_all_sizes(graph, _threshold(n, ALL_SIZES_SHARE))


def _rank_chunks(graph: DataFrame) -> DataFrame:
    return materialize(sn.assign_chunks(graph, SON_CHUNKS, by="rank"))


def son_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three chunks of baskets (byte-order number mod 3) with scaled thresholds."""
    graph, n = load_graph(spark, data_dir)
    return sn.son_chunks(_rank_chunks(graph), _threshold(n, TRIPLE_SHARE))


def son_local_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass one of two-pass mining: three-item sets frequent within each chunk."""
    graph, n = load_graph(spark, data_dir)
    return sn.son_local_itemsets(graph, _rank_chunks(graph), 3, _threshold(n, TRIPLE_SHARE))


def union_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-item sets frequent in at least one chunk."""
    graph, n = load_graph(spark, data_dir)
    local = sn.son_local_itemsets(graph, _rank_chunks(graph), 3, _threshold(n, TRIPLE_SHARE))
    return sn.union_candidates(local)


def son(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-item sets in at least ceil(N/1000) baskets, in two passes."""
    graph, n = load_graph(spark, data_dir)
    return sn.son(graph, 3, _threshold(n, TRIPLE_SHARE))


def _frequent_pair_containment(graph: DataFrame, n: int) -> DataFrame:
    level = it.mine_levels(graph, 2, _threshold(n, PAIR_SHARE))
    return level.occurrences.select("items", "basket")


def join_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (frequent pair, basket holding both items), pairs at ceil(N/500)."""
    graph, n = load_graph(spark, data_dir)
    return _frequent_pair_containment(graph, n)


def common_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per frequent pair (ceil(N/500)): every basket holding both items."""
    graph, n = load_graph(spark, data_dir)
    return bq.common_neighbors(_frequent_pair_containment(graph, n)).select("items", "support", "baskets")


def itemset_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact support of every pair of frequent items (ceil(N/100)), zeros kept."""
    graph, n = load_graph(spark, data_dir)
    singles = materialize(it.frequent_items(graph, _threshold(n, ITEM_SHARE)))
    return it.itemset_support(it.candidate_pairs(singles), graph, 0, sizes=[2])


def biclique_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per frequent pair (ceil(N/500)): number of 2x2 bicliques it yields."""
    graph, n = load_graph(spark, data_dir)
    return bq.biclique_counts(it.frequent_pairs(graph, _threshold(n, PAIR_SHARE)), 2)


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules x -> y between items held together by at least ceil(N/500) baskets,
    with confidence support(x, y) / support(x) of at least one half, and lift."""
    graph, n = load_graph(spark, data_dir)
    return rc.association_rules(graph, n, _threshold(n, PAIR_SHARE), 0.5)


def biclique_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edges that can be part of a complete subgraph of at least 3 items and 10 baskets."""
    return dense_core(gr.edge_graph(edges_table(spark, data_dir)), min_items=3, min_baskets=10)


def closed_itemsets_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed item sets of any size in at least ceil(N/200) baskets."""
    graph, n = load_graph(spark, data_dir)
    return closed_itemsets(graph, _threshold(n, ALL_SIZES_SHARE))
