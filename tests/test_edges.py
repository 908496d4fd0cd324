import pytest
from pyspark.sql import functions as F

from lattice.operators import graph as gr

QUERIES = [
    "build_baskets",
    "graph_summary",
    "distinct_items",
    "basket_width_profile",
    "top_items_by_support",
    "edge_repeats",
    "frequent_items",
    "candidate_pairs",
    "frequent_pairs",
    "biclique_counts",
    "candidate_itemsets",
    "prune_candidates",
    "join_containment",
    "common_neighbors",
    "itemset_support",
    "apriori",
    "son",
    "son_chunks",
    "son_local_itemsets",
    "union_candidates",
    "association_rules",
]


def pairs_twice(spark):
    """5,000 pairs, each on two rows seen at different times."""
    return spark.range(10_000).selectExpr(
        "id % 5000 AS item", "string(id % 50) AS basket", "timestamp_seconds(id) AS seen_at"
    )


def test_repeats_are_counted_in_all_partitions(spark):
    found = gr.edge_repeats(pairs_twice(spark)).withColumn("part", F.spark_partition_id())
    shares = found.groupBy("part").agg(F.count("*").alias("n"), F.max("n_rows"), F.max("n_seen")).collect()
    assert len(shares) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sum(r["n"] for r in shares) == 5000 and {tuple(r)[2:] for r in shares} == {(2, 2)}


def test_summary_deals_rows_by_pair_before_it_groups_them(spark, capsys):
    found = gr.graph_summary(pairs_twice(spark))
    assert tuple(found.first()) == (50, 5000, 5000, 10_000, 0)
    capsys.readouterr()
    found.explain()
    n = spark.conf.get("spark.sql.shuffle.partitions")
    plan = capsys.readouterr().out
    dealt = [line for line in plan.splitlines() if "REPARTITION_BY_NUM" in line]
    assert len(dealt) == 1 and "hashpartitioning(item" in dealt[0] and f", {n})" in dealt[0]
