"""Approximate queries checked against exact answers; missing-edge scoring on held-out edges."""

import random

import pytest
from pyspark.sql import functions as F

from lattice.operators import approx as ap
from lattice.operators import graph as gr
from lattice.operators.recommend import holdout_evaluation, likely_missing_edges
from lattice.plans import approx, reference_sql
from tests.compare import duckdb_rows


@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_approx_graph_size_within_two_percent(spark, request, where):
    data_dir = request.getfixturevalue(where)
    got = approx.approx_graph_size(spark, data_dir).first()
    _, exact = duckdb_rows(data_dir, reference_sql("graph_summary"))
    n_baskets, n_items, n_edges = exact[0][:3]
    assert abs(got["est_baskets"] - n_baskets) <= 0.02 * n_baskets
    assert abs(got["est_items"] - n_items) <= 0.02 * n_items
    assert abs(got["est_edges"] - n_edges) <= 0.02 * n_edges


@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_approx_frequent_items_bounds(spark, request, where):
    data_dir = request.getfixturevalue(where)
    edges = spark.read.parquet(f"{data_dir}/edges.parquet")
    graph = gr.edge_graph(edges)
    exact = {r["item"]: r["support"] for r in gr.item_support(graph).collect()}
    n = graph.select("basket").distinct().count()
    s, eps = -(-n // 100), -(-n // 1000)
    # Few counters per task (a large error budget) to exercise the summary cut.
    for n_edges in [graph.count(), 50 * graph.count()]:
        got = {r["item"]: r["est_support"] for r in ap.approx_frequent_items(graph, n, n_edges).collect()}
        k_eps = max(1, -(-n_edges // eps))
        assert {i for i, v in exact.items() if v >= s} <= set(got)
        for item, est in got.items():
            assert exact[item] >= s - eps
            assert abs(est - exact[item]) <= max(eps, n_edges // (k_eps + 1))
    got = {r["item"]: r["est_support"] for r in approx.approx_frequent_items(spark, data_dir).collect()}
    assert {i for i, v in exact.items() if v >= s} <= set(got)
    assert all(abs(est - exact[i]) <= eps for i, est in got.items())


def test_sample_rate_shrinks_with_support():
    assert ap.sample_rate(10) == pytest.approx(1 / (1 + 0.04 * 0.8 * 10 / 25))
    assert ap.sample_rate(10**7) < 0.001


def test_samples_keep_their_bounds_with_a_hot_edge(spark):
    n = 60_000
    baskets = spark.range(n).select(F.concat(F.lit("b"), "id").alias("basket"), "id")
    # Item k is in every k-th basket; one edge arrives 10,000 times.
    items = F.explode(F.filter(F.array(*map(F.lit, [1, 2, 3, 50, 90, 99, 101, 130])), lambda k: F.col("id") % k == 0))
    edges = baskets.select(items.alias("item"), "basket")
    edges = edges.unionByName(spark.range(10_000).select(F.lit(130).alias("item"), F.lit("b0").alias("basket")))

    rate = ap.item_sample_rate(n, error_share=20)
    assert rate < 0.5
    sample = ap.sample_baskets(edges, rate)
    assert sample.count() == sample.distinct().count()
    found = ap.approx_frequent_items(sample, gr.n_baskets(sample), sample.count(), share=5, error_share=20, rate=rate)
    got = {r["item"]: r["est_support"] for r in found.collect()}
    assert set(got) == {1, 2, 3}
    assert all(abs(est - n / item) <= n / 20 for item, est in got.items())

    assert ap.sample_rate(9000) < 0.1
    pairs = {tuple(r["items"]): r["est_support"] for r in ap.sampled_frequent_pairs(edges, 9000).collect()}
    assert {(1, 2), (1, 3), (2, 3)} >= set(pairs) >= {(1, 2), (1, 3)}
    assert all(abs(est - n / (a * b)) <= 0.2 * n / (a * b) for (a, b), est in pairs.items())


def test_likely_missing_edges_recovers_held_out_edges(spark):
    rnd = random.Random(11)
    baskets = {}
    for b in range(200):
        items = set(rnd.sample(range(100, 160), 3))
        if b < 60:
            items |= {1, 2, 3}
        baskets[f"b{b:03d}"] = items
    held_out = set()
    for b in rnd.sample([f"b{i:03d}" for i in range(60)], 8):
        baskets[b].discard(3)
        held_out.add((b, 3))
    rows = [(i, b) for b, items in baskets.items() for i in items]
    graph = gr.edge_graph(spark.createDataFrame(rows, "item bigint, basket string"))
    found = likely_missing_edges(graph, len(baskets), min_pair_support=10, min_confidence=0.5)
    top = found.orderBy(F.col("score").desc(), "basket", "item").limit(len(held_out) * 3).collect()
    predicted = {(r["basket"], r["item"]) for r in top}
    assert held_out <= predicted
    # no predicted edge already exists
    assert not any(r["item"] in baskets[r["basket"]] for r in found.collect())


def test_holdout_evaluation_recovers_bundle_edges(spark):
    rnd = random.Random(3)
    rows = []
    for b in range(400):
        items = set(rnd.sample(range(100, 400), 2))
        if b % 2 == 0:
            items |= {1, 2, 3, 4}
        rows += [(i, f"b{b}") for i in items]
    graph = gr.edge_graph(spark.createDataFrame(rows, "item bigint, basket string"))
    bands = {r["band_low"]: r for r in holdout_evaluation(graph, 10, 0.5, holdout_percent=10).collect()}
    top = bands[max(bands)]
    assert top["precision"] > 0.5
    assert max(r["recall"] for r in bands.values()) > 0.5
    assert all(r["n_hits"] <= r["n_predicted"] for r in bands.values())
