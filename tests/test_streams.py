"""Streaming queries: equal to their batch statement, and restart-safe."""

import os

import pytest
from pyspark.sql import functions as F
from lattice.streaming import cities as city_streams
from lattice.streaming import edges as edge_streams
from lattice.streaming.common import read_batches, run_available

QUERIES = [
    "item_support_stream",
    "edge_dedup_stream",
    "daily_activity_stream",
    "frequent_pairs_stream",
    "city_count_stream",
    "city_current_count_stream",
]


def _split_edges(spark, data_dir, folder, parts):
    edges = spark.read.parquet(os.path.join(data_dir, "edges.parquet"))
    # Slices in seen_at order, so later files hold late rows for earlier baskets too.
    ranked = edges.withColumn("_part", F.pmod(F.xxhash64("item", "basket", "seen_at"), F.lit(parts)))
    for p in range(parts):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{p}"))


def test_repeated_delivery_changes_no_support(spark, scratch_dir):
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    edges = spark.createDataFrame([(i, b, None) for i in (1, 2) for b in "ab"], "item long, basket string, seen_at timestamp")

    def deliver():
        edges.coalesce(1).write.mode("append").parquet(landing)
        for start in (edge_streams.start_frequent_pairs, edge_streams.start_edge_dedup):
            run_available(start(spark.readStream.schema(edges.schema).parquet(landing), f"{out}/{start.__name__}"))

    for _ in range(3):
        deliver()
        pairs = edge_streams.frequent_pairs_result(spark, f"{out}/start_frequent_pairs").collect()
        assert [tuple(r) for r in pairs] == [([1, 2], 2)]


def test_pairs_of_rare_items_are_not_counted(spark, scratch_dir):
    """Items become frequent, cease to be and return; a wide basket of rare items adds no pairs."""
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    wide = [(i, "wide") for i in range(1000, 3000)]
    batches = [
        [(i, f"a{b}") for b in range(8) for i in (1, 2)] + [(i, f"b{b}") for b in range(4) for i in (3, 4)] + wide,
        [(5, f"c{b}") for b in range(30)] + [(3, "a0"), (3, "a0")],  # 3 and 4 fall below a tenth of the baskets
        [(i, f"d{b}") for b in range(9) for i in (3, 4)] + [(1, "b0"), (2, "c0"), (1, "c0")],
        [(3, "c1"), (4, "c1")],
    ]
    held = {}
    for rows in batches:
        edges = spark.createDataFrame(rows, "item bigint, basket string")
        edges.coalesce(1).write.mode("append").parquet(landing)
        run_available(edge_streams.start_frequent_pairs(spark.readStream.schema(edges.schema).parquet(landing), out, share=5))
        for item, basket in rows:
            held.setdefault(basket, set()).add(item)
        least = -(-len(held) // 5)
        few = {(a, b): sum({a, b} <= items for items in held.values()) for a in range(1, 6) for b in range(a + 1, 6)}
        got = {tuple(r["items"]): r["support"] for r in edge_streams.frequent_pairs_result(spark, out, share=5).collect()}
        assert got == {pair: n for pair, n in few.items() if n >= least}
    counted = read_batches(spark, f"{out}/pair_deltas", "a bigint, b bigint, added bigint, whole boolean")
    assert counted.where("a >= 1000 OR b >= 1000").isEmpty()


def test_only_a_missing_folder_reads_as_empty(spark, scratch_dir):
    assert read_batches(spark, os.path.join(scratch_dir, "none"), "a int").count() == 0
    broken = os.path.join(scratch_dir, "broken", "batch_id=0")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-0.parquet"), "w") as f:
        f.write("not a table")
    with pytest.raises(Exception):
        read_batches(spark, os.path.dirname(broken), "a int").collect()


def country(line_id, code, name):
    return (line_id, "c", "\t".join([code, name, *["x"] * 13]))


def city(line_id, number, code, population):
    return (line_id, "t", f"{number}\tCity\t{code}\tDistrict\t{population}")


LARGE, SMALL = 2_000_000, 5
#: Invented lines, in the order of their numbers.
CORRECTED = {
    "city": [
        *[city(10 + i, i, "AAA", LARGE) for i in range(4)],
        *[city(20 + i, 10 + i, "BBB", LARGE) for i in range(3)],
        city(30, 0, "AAA", SMALL),
        city(31, 1, "AAA", SMALL),
        city(32, 1, "BBB", LARGE),
        city(33, 99, "CCC", "n/a"),
        city(34, 50, "CCC", LARGE),
        city(35, 51, "CCC", LARGE),
    ],
    "country": [country(11, "AAA", "Alpha"), country(12, "BBB", "Beta"), country(40, "CCC", "Beta"), (41, "c", "short\tline")],
}


@pytest.mark.parametrize("order", [lambda rows: rows, lambda rows: rows[::-1], lambda rows: rows[1::2] + rows[::2]])
def test_corrections_in_any_order_and_after_restarts(spark, scratch_dir, order):
    schema = "line_id long, path string, line string"
    out = os.path.join(scratch_dir, "out")

    def deliver(kind, rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(os.path.join(scratch_dir, kind))

    def run():
        sources = [spark.readStream.schema(schema).parquet(os.path.join(scratch_dir, kind)) for kind in ("city", "country")]
        run_available(city_streams.start_current_city_count(*sources, out))
        return {tuple(r) for r in city_streams.city_count_result(spark, out).collect()}

    deliver("country", order(CORRECTED["country"])[:2])
    lines = order(CORRECTED["city"])
    for part in (lines[:8], lines[8:]):
        deliver("city", part)
        run()
    deliver("country", order(CORRECTED["country"])[2:])
    deliver("city", lines[:3])
    # Two cities of AAA are left; BBB has four and CCC two under one name.
    assert run() == {("Beta", 6)}
    assert run() == {("Beta", 6)}
    rejects = [r.line_id for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()]
    assert set(rejects) == {33, 41}


def test_a_correction_removes_a_name(spark, scratch_dir):
    lines, out = os.path.join(scratch_dir, "lines"), os.path.join(scratch_dir, "out")
    schema = "line_id long, path string, line string"
    found = []
    for rows in ([country(1, "AAA", "Alpha"), *[city(2 + i, i, "AAA", LARGE) for i in range(3)]], [city(9, 0, "AAA", SMALL)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(lines)
        every = spark.readStream.schema(schema).parquet(lines)
        run_available(city_streams.start_current_city_count(every.where("path = 't'"), every.where("path = 'c'"), out))
        found.append([tuple(r) for r in city_streams.city_count_result(spark, out).collect()])
    assert found == [[("Alpha", 3)], []]


def test_many_cities_are_counted_in_few_calls(spark, scratch_dir):
    lines, out = os.path.join(scratch_dir, "lines"), os.path.join(scratch_dir, "out")
    fields = F.concat_ws("\t", "id", F.lit("Town"), F.lit("AAA"), F.lit("D"), F.lit(LARGE))
    towns = spark.range(60_000).select(F.col("id").alias("line_id"), F.lit("t").alias("path"), fields.alias("line"))
    schema = "line_id long, path string, line string"
    towns.union(spark.createDataFrame([country(1, "AAA", "Alpha")], schema)).coalesce(1).write.parquet(lines)
    every = spark.readStream.schema(schema).parquet(lines)
    queries = city_streams.start_current_city_count(every.where("path = 't'"), every.where("path = 'c'"), out)
    run_available(queries)
    assert [tuple(r) for r in city_streams.city_count_result(spark, out).collect()] == [("Alpha", 60_000)]
    (state,) = queries[1].lastProgress["stateOperators"]
    assert state["numRowsTotal"] <= city_streams.BUCKETS


def test_published_counts_are_made_in_many_tasks(spark, tmp_path):
    session = spark.newSession()
    # Micro-batches run without adaptive execution.
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "7")
    rows = session.range(0, 50, 1, 1).selectExpr("cast(id % 9 as string) AS name")
    session.sparkContext.setJobGroup("publish", "counts")
    try:
        city_streams._publish_counts(rows.groupBy("name").agg(F.count("*").alias("n")), str(tmp_path / "counts"), 0)
    finally:
        session.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = session.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("publish") for s in tracker.getJobInfo(job).stageIds]
    assert max(tracker.getStageInfo(s).numTasks for s in stages if tracker.getStageInfo(s)) >= 7
    assert city_streams.city_count_result(session, str(tmp_path)).count() == 9
