"""Parsing of landed lines, delimited files and the text sinks."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lattice.functions.parsing import csv_fields, unquote_csv
from lattice.plans import landed as landed_plans
from lattice.plans import reference_sql
from lattice.sources import landed
from lattice.sources.sinks import NO_BICLIQUES_MESSAGE, sink_biclique_report
from tests.compare import assert_same_rows


def lines_df(spark, lines):
    return spark.createDataFrame(
        [(i, "landing/x/dt=2026-01-01/f.txt", line) for i, line in enumerate(lines)],
        "line_id bigint, path string, line string",
    )


def write_lines(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_edge_lines_plain_split(spark):
    lines = ["1,a", "1,a", "", "2", "3,b,c", '6,"x,y"', "4,", "5, a", "x,a", "item,basket", " 7 ,b", "+8,c", "99999999999999999999,d"]
    rows, rejects = landed.edge_lines(lines_df(spark, lines))
    got = sorted((r["item"], r["basket"]) for r in rows.collect())
    assert got == [(1, "a"), (1, "a"), (4, ""), (5, " a"), (7, "b"), (8, "c")]
    reasons = {r["line"]: r["reason"] for r in rejects.collect()}
    assert reasons == {
        "": "field_count", "2": "field_count", "3,b,c": "field_count", '6,"x,y"': "field_count",
        "x,a": "bad_item", "item,basket": "bad_item", "99999999999999999999,d": "bad_item",
    }
    assert rows.count() + rejects.count() == len(lines)


def test_edge_lines_quoted_csv(spark):
    lines = ['6,"x,y"', '7,"q""r"', '"8",z', "4,", "", "item,basket", '9,"a,b",c', '"ab"c,d']
    rows, rejects = landed.edge_lines_csv(lines_df(spark, lines))
    got = sorted((r["item"], r["basket"]) for r in rows.collect())
    assert got == [(4, ""), (6, "x,y"), (7, 'q"r'), (8, "z")]
    assert rows.count() + rejects.count() == len(lines)


def test_city_lines(spark):
    lines = ["1\tA\tAAA\tD\t5", "2\tB\tBBB\t\t1,250,000", "x\tC\tCCC\tD\t7", "3\tC", "", "4\t É \tabc \t\t 12 \textra"]
    rows, rejects = landed.city_lines(lines_df(spark, lines))
    got = sorted(tuple(r[c] for c in ("id", "name", "country_code", "district", "population")) for r in rows.collect())
    assert got == [(1, "A", "AAA", "D", 5), (4, " É ", "abc ", "", 12)]
    reasons = sorted(r["reason"] for r in rejects.collect())
    assert reasons == ["bad_id", "bad_population", "short", "short"]


def test_country_lines(spark):
    good = "AAA\tAlpha\tAsia\tEast\t10.5\t-300\t1000\t70\t1.2\t\tAl\tRepublic\t\t7\tAA"
    bad = "BBB\tBeta\tAsia\tEast\tn/a\t1900\t1000\t70\t1.2\t\tBe\tRepublic\tX\t7\tBB"
    rows, rejects = landed.country_lines(lines_df(spark, [good, bad, "short\tline"]))
    (r,) = rows.collect()
    assert (r["code"], r["indep_year"], r["gnp_old"], r["head_of_state"], str(r["surface_area"])) == ("AAA", -300, None, None, "10.50")
    assert sorted(x["reason"] for x in rejects.collect()) == ["bad_number", "short"]


def test_biclique_report_sink(spark, scratch_dir):
    found = spark.createDataFrame([([1, 3], ["a", "b"])], "items array<bigint>, baskets array<string>")
    out = os.path.join(scratch_dir, "report")
    sink_biclique_report(found, out)
    assert [r[0] for r in spark.read.text(out).collect()] == ["{1,3}{a,b}"]
    empty = os.path.join(scratch_dir, "empty")
    sink_biclique_report(found.where("false"), empty)
    assert [r[0] for r in spark.read.text(empty).collect()] == [NO_BICLIQUES_MESSAGE]


@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_edge_csv_parse_matches_sql(spark, request, where):
    data_dir = request.getfixturevalue(where)
    assert_same_rows(landed_plans.edge_csv_parse(spark, data_dir), data_dir, reference_sql("edge_csv_parse"))


def test_long_quoted_fields_come_back_whole(spark):
    baskets = ["x" * 200_000, 'a"b' * 60_000, "next\u0085line and, comma", '"', ""]
    rows = [(i, '%d,"%s"' % (i, b.replace('"', '""'))) for i, b in enumerate(baskets)]
    fields = csv_fields("line")
    df = spark.createDataFrame(rows, "id int, line string")
    got = df.select("id", F.size(fields).alias("n"), unquote_csv(F.get(fields, 1)).alias("b")).collect()
    assert {r.id: (r.n, r.b) for r in got} == {i: (2, b) for i, b in enumerate(baskets)}
