"""Golden grids, brute-force comparisons and laws of the mining operators."""

import itertools
import random
import time

import pytest
from lattice.operators import graph as gr
from lattice.operators import itemsets as it
from lattice.operators import son as sn
from lattice.operators.maximal import maximal_bicliques

SMALL = {"a": [1, 2, 3, 4], "b": [1, 3, 4], "c": [1, 2, 3, 4], "d": [1, 4]}
WIDE = {"a": [1, 2, 3, 5, 6, 7], "b": [1, 2, 5, 6], "c": [1, 2, 3, 5, 6, 7], "d": [7]}

# (frequent itemsets, bicliques) for k = row, s = 1..4
SMALL_GRID = {
    1: [(4, 13), (4, 16), (3, 9), (2, 2)],
    2: [(6, 16), (6, 15), (3, 6), (1, 1)],
    3: [(4, 9), (4, 6), (1, 1), (0, 0)],
    4: [(1, 2), (1, 1), (0, 0), (0, 0)],
}
WIDE_GRID = {
    1: [(6, 17), (6, 16), (5, 5), (0, 0)],
    2: [(15, 36), (15, 27), (6, 6), (0, 0)],
    3: [(20, 44), (20, 28), (4, 4), (0, 0)],
    4: [(15, 31), (15, 17), (1, 1), (0, 0)],
    5: [(6, 12), (6, 6), (0, 0), (0, 0)],
    6: [(1, 2), (1, 1), (0, 0), (0, 0)],
}


def graph_of(spark, baskets, extra_rows=()):
    rows = [(i, b) for b, items in baskets.items() for i in items] + list(extra_rows)
    return gr.edge_graph(spark.createDataFrame(rows, "item bigint, basket string"))


def brute_support(baskets, itemset):
    return sum(1 for items in baskets.values() if set(itemset) <= set(items))


def brute_frequent(baskets, k, s):
    universe = sorted({i for items in baskets.values() for i in items})
    out = {}
    for combo in itertools.combinations(universe, k):
        sup = brute_support(baskets, combo)
        if sup >= s:
            out[combo] = sup
    return out


def as_dict(df):
    return {tuple(r["items"]): r["support"] for r in df.collect()}


def random_baskets(seed, n_baskets=40, n_items=12, max_width=7):
    rnd = random.Random(seed)
    out = {}
    for b in range(n_baskets):
        width = rnd.randint(0, max_width)
        out[str(b)] = rnd.sample(range(1, n_items + 1), width)
    # a recurring bundle makes larger frequent sets
    for b in rnd.sample(sorted(out), n_baskets // 3):
        out[b] = sorted(set(out[b]) | {2, 5, 9})
    return {b: items for b, items in out.items() if items}


@pytest.mark.parametrize("seed", [1, 2])
def test_apriori_and_son_match_brute_force(spark, seed):
    baskets = random_baskets(seed)
    # repeated rows and a null row must change nothing
    extra = [(2, next(iter(baskets))), (None, "x"), (3, None)]
    graph = graph_of(spark, baskets, extra)
    for k, s in [(1, 5), (2, 4), (3, 3), (4, 3)]:
        expected = brute_frequent(baskets, k, s)
        assert as_dict(it.apriori(graph, k, s)) == expected, (k, s)
        for n_chunks, by in [(1, "hash"), (3, "rank"), (100, "rank")][: 3 if k == 3 else 1]:
            assert as_dict(sn.son(graph, k, s, n_chunks, by)) == expected, (k, s, n_chunks, by)


def test_all_sizes_matches_brute_force(spark):
    baskets = random_baskets(3)
    graph = graph_of(spark, baskets)
    s = 4
    expected = {}
    for k in range(1, 8):
        level = brute_frequent(baskets, k, s)
        if not level:
            break
        expected.update(level)
    got = {tuple(r["items"]): (r["size"], r["support"]) for r in it.frequent_itemsets_all_sizes(graph, s).collect()}
    assert got == {k: (len(k), v) for k, v in expected.items()}


def test_candidates_and_pruning(spark):
    baskets = random_baskets(5)
    graph = graph_of(spark, baskets)
    l2 = it.frequent_pairs(graph, 4)
    pairs = set(brute_frequent(baskets, 2, 4))
    cands = {tuple(r["items"]) for r in it.candidate_itemsets(l2).collect()}
    expected = set()
    for p, q in itertools.combinations(pairs, 2):
        u = tuple(sorted(set(p) | set(q)))
        if len(u) == 3:
            expected.add(u)
    assert cands == expected
    pruned = {tuple(r["items"]) for r in it.prune_candidates(it.candidate_itemsets(l2), l2).collect()}
    assert pruned == {c for c in expected if all(tuple(sorted(x)) in pairs for x in itertools.combinations(c, 2))}


def test_itemset_support_keeps_zeros(spark):
    graph = graph_of(spark, SMALL)
    sets = spark.createDataFrame([([1, 2],), ([2, 9],), ([1, 3, 4],), ([7],)], "items array<bigint>")
    got = as_dict(it.itemset_support(sets, graph, 0))
    assert got == {(1, 2): 2, (2, 9): 0, (1, 3, 4): 3, (7,): 0}


def brute_maximal(baskets, min_items=2, min_baskets=2):
    names = sorted(baskets)
    out = set()
    for r in range(min_baskets, len(names) + 1):
        for group in itertools.combinations(names, r):
            common = set.intersection(*(set(baskets[b]) for b in group))
            if len(common) < min_items:
                continue
            holders = tuple(sorted(b for b in names if common <= set(baskets[b])))
            if holders == group:
                out.add((tuple(sorted(common)), group))
    return out


@pytest.mark.parametrize("seed", [6, 7])
def test_maximal_bicliques_match_brute_force(spark, seed):
    baskets = random_baskets(seed, n_baskets=14, n_items=9, max_width=6)
    graph = graph_of(spark, baskets)
    got = {(tuple(r["items"]), tuple(r["baskets"])) for r in maximal_bicliques(graph).collect()}
    assert got == brute_maximal(baskets)


def test_maximal_bicliques_not_reachable_from_pairs(spark):
    # Every pair of {1,2,3,4} also occurs in other baskets, so the closed set
    # {1,2,3,4} is the closure of no single pair.
    baskets = {
        "b1": [1, 2, 3, 4], "b2": [1, 2, 3, 4], "b3": [1, 2, 5], "b4": [3, 4, 6],
        "b5": [1, 3, 7], "b6": [2, 4, 8], "b7": [1, 4, 9], "b8": [2, 3, 10],
    }
    graph = graph_of(spark, baskets)
    got = {(tuple(r["items"]), tuple(r["baskets"])) for r in maximal_bicliques(graph).collect()}
    assert ((1, 2, 3, 4), ("b1", "b2")) in got
    assert got == brute_maximal(baskets)


def test_rank_chunks_are_dense_and_ordered(spark):
    names = [str(i) for i in range(50)] + ["", " x"]
    graph = graph_of(spark, {b: [1] for b in names})
    ranks = {r["basket"]: r["rank"] for r in sn.basket_ranks(graph, partitions=4).collect()}
    ordered = sorted(names, key=lambda b: b.encode("utf-8"))
    assert ranks == {b: i for i, b in enumerate(ordered)}


def test_invalid_parameters(spark):
    graph = graph_of(spark, SMALL)
    with pytest.raises(ValueError):
        it.apriori(graph, 0, 2)
    with pytest.raises(ValueError):
        it.apriori(graph, 2, 0)


def test_chunk_thresholds_are_exact(spark):
    # Two chunks of 3 and 4 baskets; s * n lies beyond what a double holds exactly.
    chunks = spark.createDataFrame([(f"b{i}", int(i > 2)) for i in range(7)], "basket string, chunk int")
    s = 2**62 + 1
    found = {r.chunk: r.local_threshold for r in sn.son_chunks(chunks, s).collect()}
    assert found == {0: s * 3 // 7, 1: s * 4 // 7}


def test_unknown_set_size_is_an_error(spark):
    sets = spark.createDataFrame([([1],), ([1, 2],)], "items array<long>")
    with pytest.raises(Exception, match="size"):
        it.itemset_support(sets, graph_of(spark, SMALL), sizes=[2]).collect()


@pytest.mark.parametrize("k,s", [(1, 3), (2, 3), (3, 3), (4, 2)])
def test_two_passes_for_any_number_of_chunks(spark, k, s):
    draw = random.Random(10 * k + s)
    baskets = {str(b): {i for i in range(9) if draw.random() < 0.4} for b in range(40)}
    graph = graph_of(spark, baskets).cache()
    expected = brute_frequent(baskets, k, s)
    for n_chunks in (1, 3, 50, None):
        found = sn.son(graph, k, s, n_chunks)
        assert {tuple(r["items"]): r["support"] for r in found.collect()} == expected


def test_first_pass_drops_candidates(spark):
    # Pair (1, 2) is in all baskets, every other pair in one.
    baskets = {str(b): {1, 2, 100 + b, 100 + (b + 1) % 60} for b in range(60)}
    found = sn.son_candidates(graph_of(spark, baskets), 2, 2, 1)
    candidates = {tuple(r["items"]) for r in found.collect()}
    assert (1, 2) in candidates and (100, 101) not in candidates and (1, 100) in candidates
    strict = sn.son_candidates(graph_of(spark, baskets), 2, 20, 3)
    assert {tuple(r["items"]) for r in strict.collect()} == {(1, 2)}
