"""The dense core and the closed item sets against their definitions, on small random graphs."""

import itertools
import random

import pytest

from lattice.operators.closed import closed_itemsets
from lattice.operators.core import dense_core
from lattice.operators.itemsets import frequent_itemsets_all_sizes
from lattice.plans import edges


def table(spark, found):
    return spark.createDataFrame(sorted(found, key=str), "item bigint, basket string")


def random_graph(seed, items=12, baskets=30):
    draw = random.Random(seed)
    share = draw.choice([0.2, 0.4, 0.6])
    return {(i, str(b)) for i in range(items) for b in range(baskets) if draw.random() < share}


def trimmed(found, min_items, min_baskets):
    """Take away weak edges until nothing changes."""
    while True:
        by_item = {i: sum(e[0] == i for e in found) for i, _ in found}
        by_basket = {b: sum(e[1] == b for e in found) for _, b in found}
        kept = {(i, b) for i, b in found if by_item[i] >= min_baskets and by_basket[b] >= min_items}
        if kept == found:
            return sorted((i, b, by_item[i], by_basket[b]) for i, b in found)
        found = kept


@pytest.mark.parametrize("local", [0, 60, 10_000])
@pytest.mark.parametrize("seed", range(4))
def test_core_equals_repeated_trimming(spark, seed, local):
    found = random_graph(seed)
    for k, s in [(3, 8), (5, 10), (2, 2)]:
        got = dense_core(table(spark, found), min_items=k, min_baskets=s, local=local)
        assert got.columns == ["item", "basket", "item_baskets", "basket_items"]
        assert sorted(tuple(r) for r in got.collect()) == trimmed(found, k, s)


def test_core_of_a_long_chain_is_empty(spark):
    # Each end of the chain is weak only after its neighbour went.
    n = 40_000
    chain = spark.range(n).selectExpr("explode(array(struct(id AS item, id AS b), struct(id + 1 AS item, id AS b))) AS e")
    chain = chain.selectExpr("e.item", "cast(e.b AS string) AS basket")
    assert dense_core(chain, min_items=2, min_baskets=2).isEmpty()
    closed = chain.union(spark.createDataFrame([(0, "ring"), (n, "ring")], "item bigint, basket string"))
    assert dense_core(closed, min_items=2, min_baskets=2).count() == 2 * n + 2


def test_core_without_edges(spark):
    assert dense_core(table(spark, []), 3, 10).isEmpty()


def brute_closed(found, s):
    baskets = {}
    for i, b in found:
        baskets.setdefault(b, set()).add(i)
    closed = set()
    items = sorted({i for i, _ in found})
    for size in range(1, len(items) + 1):
        for some in itertools.combinations(items, size):
            holding = [own for own in baskets.values() if own.issuperset(some)]
            if len(holding) >= s and set.intersection(*holding) == set(some):
                closed.add((some, size, len(holding)))
    return closed


def rows(df):
    return {(tuple(r.items), r["size"], r.support) for r in df.collect()}


@pytest.mark.parametrize("seed", range(5))
def test_closed_sets_equal_brute_force(spark, seed):
    found = random_graph(seed, items=8, baskets=20)
    if seed % 2:
        found |= {(item, str(b)) for item in (3, 5) for b in range(20)}
    for s in (1, 4):
        got = closed_itemsets(table(spark, found), s)
        assert got.count() == len(rows(got))
        assert rows(got) == brute_closed(found, s)


def test_all_frequent_sets_can_be_rebuilt(spark, sf01):
    graph, n = edges.load_graph(spark, sf01)
    s = -(-n // 200)
    closed = rows(closed_itemsets(graph, s))
    frequent = rows(frequent_itemsets_all_sizes(graph, s))
    assert closed <= frequent
    for items, _, support in frequent:
        assert support == max(n for other, _, n in closed if set(items) <= set(other))


def test_closed_sets_without_edges(spark):
    assert closed_itemsets(table(spark, []), 2).isEmpty()
    with pytest.raises(ValueError):
        closed_itemsets(table(spark, []), 0)
