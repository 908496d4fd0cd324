"""Queries over landed raw lines: ``city_text``, ``country_text`` and ``edge_text``.

Landed lines are parsed with the strict rules of :mod:`lattice.sources.landed`:
valid lines become typed rows, the others go to a quarantine with a reason.
The ingest and upsert queries write their tables (and quarantines) as Parquet
under a fresh folder of the session's checkpoint root and return the table
they wrote; the others return lazy results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lattice.operators import bicliques as bq
from lattice.operators import graph as gr
from lattice.operators import upsert as up
from lattice.operators.maximal import maximal_bicliques as find_maximal
from lattice.operators.storage import materialize, scratch_path
from lattice.sources import landed
from lattice.sources.tables import read_table
from lattice.sources.versions import publish, read_newest

LARGE_CITY = 1_000_000
MIN_CITIES = 3


def _lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name).select("line_id", "path", "loaded_at", "line")


def write_with_quarantine(rows: DataFrame, rejects: DataFrame, path: str) -> DataFrame:
    """Write typed rows to ``<path>/rows`` and rejects to ``<path>/quarantine``; return the rows table."""
    rows.write.mode("errorifexists").parquet(f"{path}/rows")
    rejects.write.mode("errorifexists").parquet(f"{path}/quarantine")
    return rows.sparkSession.read.parquet(f"{path}/rows")


# ---- edge lines -------------------------------------------------------------


def edge_text_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed edges of every valid landed edge line (split on every comma)."""
    rows, rejects = landed.edge_lines(_lines(spark, data_dir, "edge_text"))
    out = write_with_quarantine(
        rows.select("line_id", "item", "basket", "loaded_at"), rejects, scratch_path(spark, "edge-ingest")
    )
    return out


def edge_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed edge lines that cannot be parsed, with the reason."""
    _, rejects = landed.edge_lines(_lines(spark, data_dir, "edge_text"))
    return rejects


def edge_csv_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed edge lines read as quoted CSV: ``line_id, item, basket``."""
    rows, _ = landed.edge_lines_csv(_lines(spark, data_dir, "edge_text"))
    return rows.select("line_id", "item", "basket")


def landed_edge_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """The graph of the landed edge list (comma split), deduplicated and checkpointed."""
    rows, _ = landed.edge_lines(_lines(spark, data_dir, "edge_text"))
    return materialize(gr.edge_graph(rows))


def bicliques_apriori(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 2-item x 2-basket biclique of the landed edge list, via level-wise mining."""
    return bq.bicliques_apriori(landed_edge_graph(spark, data_dir), 2, 2)


def bicliques_son(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 2-item x 2-basket biclique of the landed edge list, via two-pass mining."""
    return bq.bicliques_son(landed_edge_graph(spark, data_dir), 2, 2)


def expand_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 3-item x 2-basket biclique of the landed edge list."""
    return bq.bicliques_apriori(landed_edge_graph(spark, data_dir), 3, 2)


def maximal_bicliques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal bicliques with at least 2 items and 2 baskets of the landed edge list."""
    return find_maximal(landed_edge_graph(spark, data_dir), 2, 2)


# ---- city and country lines -------------------------------------------------


def city_text_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed city rows of every valid landed city line."""
    rows, rejects = landed.city_lines(_lines(spark, data_dir, "city_text"))
    cols = ["line_id", "id", "name", "country_code", "district", "population"]
    return write_with_quarantine(rows.select(*cols), rejects, scratch_path(spark, "city-ingest"))


def city_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed city lines that cannot be parsed, with the reason."""
    _, rejects = landed.city_lines(_lines(spark, data_dir, "city_text"))
    return rejects


def country_text_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed 15-column country rows of every valid landed country line."""
    rows, rejects = landed.country_lines(_lines(spark, data_dir, "country_text"))
    cols = ["line_id"] + [name for name, _ in landed.COUNTRY_FIELDS]
    return write_with_quarantine(rows.select(*cols), rejects, scratch_path(spark, "country-ingest"))


CITY_VALUE_FIELDS = ["name", "country_code", "district", "population"]
COUNTRY_VALUE_FIELDS = ["name", "continent", "region", "population", "life_expectancy", "gnp"]


def _upsert(table_dir: str, rows: DataFrame, rejects: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Merge ``rows`` into the stored table at ``table_dir`` and publish its next version."""
    spark = rows.sparkSession
    state = up.upsert_latest(read_newest(spark, table_dir), rows, key, fields)
    rejects.write.mode("append").parquet(f"{table_dir}/quarantine")
    return publish(state, table_dir).select(key, *fields, "line_id", "versions")


def city_latest_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Current city table: newest valid line per city id, with its version count.

    Lines are merged into the stored table at ``table_dir``, or into a new one.
    Lines that were merged before change nothing."""
    rows, rejects = landed.city_lines(_lines(spark, data_dir, "city_text"))
    return _upsert(table_dir or scratch_path(spark, "city-current"), rows, rejects, "id", CITY_VALUE_FIELDS)


def country_latest_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Current country table: newest valid line per code, with its version count.

    Lines are merged into the stored table at ``table_dir``, or into a new one.
    Lines that were merged before change nothing."""
    rows, rejects = landed.country_lines(_lines(spark, data_dir, "country_text"))
    return _upsert(table_dir or scratch_path(spark, "country-current"), rows, rejects, "code", COUNTRY_VALUE_FIELDS)


def large_city_count_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large-city count per country name over the current city and country lines."""
    cities, _ = landed.city_lines(_lines(spark, data_dir, "city_text"))
    current_cities = up.latest_per_key(cities, "id", ["country_code", "population"])
    country = _lines(spark, data_dir, "country_text").withColumn("_f", F.split("line", "\t", -1))
    country = country.where(F.size("_f") >= 15).select(
        "line_id", F.get("_f", 0).alias("code"), F.get("_f", 1).alias("name")
    )
    current_countries = up.latest_per_key(country, "code", ["name"])
    large = current_cities.where(F.col("population") > LARGE_CITY)
    per_code = large.groupBy("country_code").agg(F.count(F.lit(1)).alias("k_n"))
    joined = per_code.join(current_countries, per_code["country_code"] == current_countries["code"], "inner")
    return (
        joined.groupBy("name")
        .agg(F.sum("k_n").cast("bigint").alias("n"))
        .where(F.col("n") >= MIN_CITIES)
    )


def late_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed city and edge files that arrived two or more days after their path date."""
    files = _lines(spark, data_dir, "city_text").select("path", "loaded_at").unionByName(
        _lines(spark, data_dir, "edge_text").select("path", "loaded_at")
    )
    per_file = files.groupBy("path").agg(
        F.max("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("n_lines")
    )
    file_date = F.to_date(F.regexp_extract("path", r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), "yyyy-MM-dd")
    # The UTC calendar date of an instant, whatever the session time zone.
    loaded_day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    out = per_file.select(
        "path",
        file_date.alias("file_date"),
        "loaded_at",
        F.datediff(loaded_day, file_date).cast("int").alias("days_late"),
        F.col("n_lines").cast("bigint").alias("n_lines"),
    )
    return out.where(F.col("days_late") >= 2)
