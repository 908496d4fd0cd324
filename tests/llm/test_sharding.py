import zlib
from collections import defaultdict

from lattice.llm.sharding import shard_rows
from tests.llm.rows import ODD, prose, table


def placed(docs, n_shards=3, **options):
    return [r.asDict() for r in shard_rows(docs, n_shards, **options).collect()]


def test_shards_are_even_and_gapless(spark):
    rows = [(i, prose(i, 5)) for i in range(997)] + ODD + [(3, "often")] * 500
    found = placed(table(spark, rows))
    want = sorted((repr(k), len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for k, t in rows)
    assert sorted((repr(r["doc_id"]), r["size"], r["text_crc32"]) for r in found) == want
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    sizes = [len(s) for s in slots.values()]
    assert len(sizes) == 3 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_order_is_shuffled_and_reproducible(spark):
    docs = table(spark, [(i, prose(i, 5)) for i in range(400)])
    one, again, other = placed(docs), placed(docs.repartition(7)), placed(docs, seed=2)
    key = lambda rows: sorted((r["doc_id"], r["shard"], r["slot"]) for r in rows)
    assert key(one) == key(again) != key(other)
    by_number = [r["shard"] + 3 * r["slot"] for r in sorted(one, key=lambda r: r["row_number"])]
    assert sum(abs(a - b) for a, b in zip(by_number, by_number[1:])) > 400 * 400 / 5


def test_few_or_no_rows(spark):
    assert placed(table(spark, [])) == []
    for n in (1, 2, 5):
        assert len({(r["shard"], r["slot"]) for r in placed(table(spark, ODD[:n]))}) == n
