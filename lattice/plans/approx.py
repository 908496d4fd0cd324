"""Approximate and learnt queries over the ``edges`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lattice.operators import approx as ap
from lattice.operators import graph as gr
from lattice.operators import recommend as rc
from lattice.operators.storage import materialize
from lattice.sources.tables import read_table


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "edges").select("item", "basket")


def approx_graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct baskets, items and edges (within 2%)."""
    return ap.approx_graph_size(_edges(spark, data_dir))


def approx_frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items in at least 1% of baskets, from bounded per-task summaries of a basket sample."""
    edges = _edges(spark, data_dir)
    rate = ap.item_sample_rate(ap.approx_baskets(edges))
    sample = ap.sample_baskets(edges, rate)
    return ap.approx_frequent_items(sample, gr.n_baskets(sample), sample.count(), rate=rate)


def sampled_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent pairs (ceil(N/500)) estimated from a sample of whole baskets."""
    edges = _edges(spark, data_dir)
    return ap.sampled_frequent_pairs(edges, max(1, gr.support_threshold(ap.approx_baskets(edges), 500)))


def likely_missing_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges a basket probably lacks, scored by the best co-occurrence rule."""
    graph = materialize(gr.edge_graph(_edges(spark, data_dir)))
    n = gr.n_baskets(graph)
    return rc.likely_missing_edges(graph, n, max(2, gr.support_threshold(n, 500)), 0.5)


def missing_edge_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of likely_missing_edges on 5% of edges hidden from it."""
    graph = materialize(gr.edge_graph(_edges(spark, data_dir)))
    n = gr.n_baskets(graph)
    return rc.holdout_evaluation(graph, max(2, gr.support_threshold(n, 500)), 0.5)
