"""Physical-plan checks: no all-pairs joins, no Python in the mining plans, pruned scans."""

import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F

from lattice.operators import graph as gr
from lattice.operators import itemsets as it
from lattice.plans import cities, edges, landed


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["frequent_pairs", "apriori", "son", "join_containment", "common_neighbors", "biclique_counts", "build_baskets"],
)
def test_mining_plans_have_no_all_pairs_join_and_no_python(spark, sf001, name):
    plan = physical_plan(getattr(edges, name)(spark, sf001))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
        assert banned not in plan, (name, banned)


def test_biclique_plans_have_no_all_pairs_join(spark, sf001):
    for df in (landed.bicliques_apriori(spark, sf001), landed.bicliques_son(spark, sf001), landed.expand_combinations(spark, sf001)):
        plan = physical_plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_city_count_scan_is_pruned_and_filtered(spark, sf001):
    plan = physical_plan(cities.count_by_name(spark, sf001))
    assert "PushedFilters: [IsNotNull(population), GreaterThan(population,1000000)" in plan
    assert "ReadSchema: struct<country_code:string,population:bigint>" in plan


def test_apriori_matches_fpgrowth(spark, sf001):
    graph = gr.edge_graph(spark.read.parquet(f"{sf001}/edges.parquet"))
    n = graph.select("basket").distinct().count()
    s = -(-n // 100)
    baskets = graph.groupBy("basket").agg(F.collect_list("item").alias("items"))
    # FPGrowth compares a float share; half a basket below s keeps support s in.
    model = FPGrowth(itemsCol="items", minSupport=(s - 0.5) / n).fit(baskets)
    fp = {tuple(sorted(r["items"])): r["freq"] for r in model.freqItemsets.collect()}
    for k in (1, 2, 3):
        ours = {tuple(r["items"]): r["support"] for r in it.apriori(graph, k, s).collect()}
        assert ours == {key: v for key, v in fp.items() if len(key) == k}
