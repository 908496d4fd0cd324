import re

import pytest

from lattice.llm.contamination import find_items
from tests.llm.rows import ODD, prose, table


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_force(rows, items):
    out = []
    for key, text in rows:
        own, hit, found = words(text), set(), set()
        for item, item_text in items:
            passage = words(item_text)
            n = min(10, len(passage))
            windows = {tuple(passage[i : i + n]) for i in range(len(passage) - n + 1)} if n else ()
            for i in range(len(own) - n + 1):
                if tuple(own[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found.add(item)
        out.append((key, len(own), len(hit), sorted(str(i) for i in found if i is not None)))
    return sorted(out, key=str)


def check(spark, rows, items, **limits):
    benchmark = spark.createDataFrame([(*i, "x", 1) for i in items], "item_id long, text string, words string, n int")
    got = find_items(table(spark, rows), benchmark, **limits)
    assert got.columns == ["doc_id", "n_words", "n_hit", "items"]
    assert sorted((tuple(r) for r in got.collect()), key=str) == brute_force(rows, items)


ITEMS = [(i, prose(i, 12 + 3 * i)) for i in range(12)]
ODD_ITEMS = [(20, None), (21, ""), (22, "  ..."), (23, "lonely"), (24, "Three Short Words"), (None, prose(99, 15)), ITEMS[3], (25, ITEMS[4][1])]


def documents():
    passage = lambda i: ITEMS[i][1]
    cut = lambda i, a, b: " ".join(passage(i).split()[a:b])
    rows = [(100 + i, f"{prose(200 + i, 40)} {passage(i % 12).upper()}! {prose(300 + i, i)}") for i in range(30)]
    rows += [(150, cut(5, 2, 11)), (151, cut(5, 2, 12)), (152, cut(5, 0, 14) + " " + cut(5, 9, 25)), (153, passage(11) + "\n" + passage(3))]
    rows += [(160, "a lonely word"), (161, "these three short words here, three short words"), (162, prose(99, 15)), (163, passage(4) * 2)]
    return rows + [(170, passage(7))] * 5 + ODD


@pytest.mark.parametrize("few_windows", [1000, 0])
def test_equal_to_brute_force(spark, few_windows):
    check(spark, documents(), ITEMS, few_windows=few_windows)
    check(spark, documents(), ITEMS + ODD_ITEMS, few_windows=few_windows)


def test_without_items_or_documents(spark):
    check(spark, documents(), [])
    check(spark, documents(), ODD_ITEMS[:3])
    check(spark, [], ITEMS)
