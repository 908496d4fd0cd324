import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lattice.llm import jaccard
from lattice.operators.components import connected_components
from lattice.llm.jaccard import link_groups
from lattice.llm.shingles import BLOCK, shingle_set, shingle_sets
from tests.llm.rows import ODD, prose, table


def shingles(text, width=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = min(width, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()


def brute_force(rows, percent=80):
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if common and 100 * common >= percent * (len(a) + len(sets[j]) - common):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((k for (k, _), h in zip(rows, group) if h == g and k is not None), default=None) for g in group}
    return sorted(((k, len(s), least[g]) for (k, _), s, g in zip(rows, sets, group)), key=str)


def edited(text, seed, changes):
    draw, words = random.Random(seed), text.split()
    for i in range(changes):
        words[draw.randrange(len(words))] = f"changed{seed}x{i}"
    return " ".join(words)


def check(spark, rows):
    got = link_groups(table(spark, rows))
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted((tuple(r) for r in got.collect()), key=str) == brute_force(rows)


@pytest.mark.parametrize("length", [5, 12, 40, 150, 600])
def test_edited_copies_of_every_length(spark, length):
    rows = []
    for base in range(12):
        text = prose(base, length)
        rows += [(1000 * base + c, edited(text, 100 * base + c, c * length // 120)) for c in range(5)]
    check(spark, rows)


def test_large_family_and_shared_passage(spark):
    text, passage = prose(1, 120), prose(2, 60)
    rows = [(i, edited(text, i, i % 4)) for i in range(60)]
    rows += [(100 + i, f"{prose(100 + i, 50)} {passage} {prose(200 + i, 40)}") for i in range(50)]
    check(spark, rows)


def test_quoted_passages_do_not_make_one_large_family(spark, monkeypatch):
    compared = []

    def links(members, percent, run=jaccard._family_links):
        members = members.localCheckpoint()
        compared.extend(r["count"] for r in members.groupBy("component").count().collect())
        return run(members, percent)

    monkeypatch.setattr(jaccard, "_family_links", links)
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 16)
    passage = prose(2, 90)
    rows = [(i, f"{prose(100 + i, 25)} {passage} {prose(200 + i, 25)}") for i in range(60)]
    rows += [(500 + i, edited(rows[7][1], i, 1)) for i in range(4)]
    check(spark, rows)
    assert max(compared) == 5


def test_links_at_the_limit(spark):
    # 8 of 10 shingles in common link, 7 of 9 do not.
    words = prose(5, 40).split()
    line = lambda n, tail: " ".join([f"w{i}" for i in range(n)] + tail)
    rows = [(1, line(12, ["a"])), (2, line(12, ["b"])), (3, line(11, ["c"])), (4, line(11, ["d"])), (5, " ".join(words))]
    check(spark, rows)


def test_odd_rows(spark):
    check(spark, ODD)
    assert link_groups(table(spark, [])).count() == 0


def test_components_of_a_star_and_a_chain(spark):
    edges = [(0, i) for i in range(1, 200)] + [(i, i + 1) for i in range(1000, 1060)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(200)} | {(i, 1000) for i in range(1000, 1061)}
    assert len(found) == 261


def test_very_many_copies_of_one_row(spark):
    text = prose(3, 80)
    rows = spark.range(50_000).selectExpr("7L AS doc_id").withColumn("text", F.lit(text))
    near = spark.createDataFrame([(3, edited(text, 1, 1))], "doc_id long, text string")
    found = link_groups(rows.union(near)).groupBy("doc_id", "component_id").count()
    assert sorted(tuple(r) for r in found.collect()) == [(3, 3, 1), (7, 3, 50_000)]


def test_texts_hashed_together_have_the_same_shingles():
    texts = [text for _, text in ODD] + [prose(i, i) for i in range(1, 300)] + ["word " * (BLOCK // 4), "last"]
    together = shingle_sets(texts)
    assert len(together) == len(texts)
    assert all(np.array_equal(a, shingle_set(text)) for a, text in zip(together, texts))


@pytest.mark.parametrize("percent", [30, 50, 80, 95])
def test_similar_sets_share_more_signatures_than_they_can_spare(percent):
    draw = random.Random(percent)
    for _ in range(3000):
        common = draw.randrange(1, 400)
        rest = common * (100 - percent) // percent
        left = draw.randint(0, rest)
        ids = draw.sample(range(10**6), common + rest)
        a, b = sorted(ids[: common + left]), sorted(ids[:common] + ids[common + left :])
        if a != b:
            shared = set(a[: jaccard._prefix(len(a), percent)]) & set(b[: jaccard._prefix(len(b), percent)])
            assert len(shared) > max(jaccard._spare(len(a), percent), jaccard._spare(len(b), percent))


def test_few_signatures_for_each_set():
    assert all(jaccard._prefix(size, 80) <= 5 + 0.28 * size for size in range(1, 5000))
