"""Latest-line-wins merges: batch-wise equals all at once, and re-merging changes nothing."""

import pytest
from pyspark.sql import functions as F

from lattice.operators.graph import sort_edges
from lattice.operators.upsert import upsert_latest
from lattice.plans.landed import CITY_VALUE_FIELDS, COUNTRY_VALUE_FIELDS
from lattice.sources import landed


def rows_of(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0] is None, str(r[0])))


@pytest.mark.parametrize(
    "table,parse,key,fields",
    [
        ("city_text", landed.city_lines, "id", CITY_VALUE_FIELDS),
        ("country_text", landed.country_lines, "code", COUNTRY_VALUE_FIELDS),
    ],
)
def test_batches_equal_one_merge_and_rerun_is_noop(spark, sf01, table, parse, key, fields):
    lines = spark.read.parquet(f"{sf01}/{table}.parquet")
    rows, _ = parse(lines)
    rows = rows.select(key, *fields, "line_id")
    cols = [key, *fields, "line_id", "versions"]
    whole = upsert_latest(None, rows, key, fields).select(*cols)
    bounds = [int(x) for x in lines.approxQuantile("line_id", [0.3, 0.7], 0.0)]
    b1 = rows.where(F.col("line_id") <= bounds[0])
    b2 = rows.where((F.col("line_id") > bounds[0]) & (F.col("line_id") <= bounds[1]))
    b3 = rows.where(F.col("line_id") > bounds[1])
    state = upsert_latest(None, b1, key, fields)
    state = upsert_latest(state, b2, key, fields)
    state = upsert_latest(state, b2, key, fields)  # the same batch again
    state = upsert_latest(state, b3, key, fields).select(*cols)
    assert rows_of(state, key) == rows_of(whole, key)
    again = upsert_latest(state, b3, key, fields).select(*cols)
    assert rows_of(again, key) == rows_of(whole, key)


def test_sort_edges_order(spark):
    rows = [(2, "9"), (2, "10"), (None, "a"), (1, None), (1, "b"), (1, " a"), (2, None)]
    df = spark.createDataFrame(rows, "item bigint, basket string")
    got = [tuple(r) for r in sort_edges(df).collect()]
    assert got == [(1, " a"), (1, "b"), (1, None), (2, "10"), (2, "9"), (2, None), (None, "a")]
