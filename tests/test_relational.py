"""The two large-city counts on rows built to separate them."""

from lattice.operators import relational as rel


def test_name_and_code_counts_part_ways(spark):
    fact_rows = (
        [("AAA", 1_000_000)] * 3
        + [("BBB", 2_000_000)] * 3
        + [("CC1", 2_000_000)] * 2
        + [("CC2", 2_000_000)] * 2
        + [("DDD", 2_000_000)] * 3
        + [("EEE", 2_000_000)] * 2
        + [(None, 5_000_000)] * 3
        + [("FFF", None)] * 3
    )
    fact = spark.createDataFrame(fact_rows, "country_code string, population bigint")
    dim = spark.createDataFrame(
        [("AAA", "Edge"), ("CC1", "Twin"), ("CC2", "Twin"), ("DDD", "Dup"), ("DDD", "Dup"), ("EEE", "Few")],
        "code string, name string",
    )
    by_name = {tuple(r) for r in rel.count_by_name(fact, dim).collect()}
    assert by_name == {("Twin", 4), ("Dup", 6)}
    by_code = [tuple(r) for r in rel.count_by_code(fact, dim).collect()]
    assert by_code == [("AAA", "Edge", 3), ("BBB", "", 3), ("DDD", "Dup", 3)]


def test_filter_threshold_parses_strings(spark):
    df = spark.createDataFrame([("5",), ("6",), ("x",), (None,)], "m string")
    assert [r[0] for r in rel.filter_threshold(df, "m", 5).collect()] == ["6"]
    assert sorted(r[0] for r in rel.filter_threshold(df, "m", 5, inclusive=True).collect()) == ["5", "6"]


def test_join_lookup_defaults_and_greatest_name(spark):
    fact = spark.createDataFrame([(1, "A"), (2, "B"), (3, None)], "id int, code string")
    dim = spark.createDataFrame([("A", "alpha"), ("A", "beta")], "code string, name string")
    got = {r["id"]: r["label"] for r in rel.join_lookup(fact, dim, "code", "code", "name").collect()}
    assert got == {1: "beta", 2: "", 3: ""}
