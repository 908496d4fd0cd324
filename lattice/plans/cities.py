"""Queries over the typed ``city`` and ``country`` tables.

The large-city counts exist in two flavours that disagree on purpose: the
name count uses a strict threshold and an inner join and merges codes that
share a name; the code count uses an inclusive threshold, counts per code
before a left lookup of one name, and keeps codes missing from ``country``.
The data checks explain where the two part ways.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lattice.functions.parsing import repair_double_encoding
from lattice.operators import relational as rel
from lattice.sources.tables import read_table

LARGE_CITY = 1_000_000
MIN_CITIES = 3


def _city(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "city")


def _country(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "country")


def large_cities_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities with population strictly above one million: ``id, country_code, name``."""
    city = _city(spark, data_dir)
    return rel.filter_threshold(city, "population", LARGE_CITY, inclusive=False).select("id", "country_code", "name")


def large_cities_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities with population of at least one million: ``id, country_code, name``."""
    city = _city(spark, data_dir)
    return rel.filter_threshold(city, "population", LARGE_CITY, inclusive=True).select("id", "country_code", "name")


def city_country_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join of cities and countries on the exact code."""
    city = _city(spark, data_dir).select("id", "name", "country_code", "population")
    country = _country(spark, data_dir).select("code", F.col("name").alias("country_name"))
    return rel.join_inner(city, country, "country_code", "code").select(
        "id", F.col("name").alias("city_name"), "country_code", "country_name", "population"
    )


def city_country_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every city row with one country name (greatest for the code, ``''`` if none)."""
    city = _city(spark, data_dir).select("id", "country_code")
    country = _country(spark, data_dir)
    return rel.join_lookup(city, country, "country_code", "code", "name", out_label="country_name").select(
        "id", "country_code", "country_name"
    )


def city_count_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """City rows per non-null country code."""
    city = _city(spark, data_dir).select("country_code").where(F.col("country_code").isNotNull())
    return rel.count_by(city, ["country_code"])


def count_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country names with at least three cities above one million (inner join, per name)."""
    return rel.count_by_name(_city(spark, data_dir), _country(spark, data_dir), threshold=LARGE_CITY, min_count=MIN_CITIES)


def count_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes with at least three cities of at least one million, labelled with a name."""
    return rel.count_by_code(_city(spark, data_dir), _country(spark, data_dir), threshold=LARGE_CITY, min_count=MIN_CITIES)


def orphan_city_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes used by cities but listed by no country row, with city counts."""
    city = _city(spark, data_dir).where(F.col("country_code").isNotNull())
    per_code = city.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("n_cities"),
        F.count(F.when(F.col("population") > LARGE_CITY, 1)).alias("n_large"),
    )
    codes = _country(spark, data_dir).select(F.col("code").alias("country_code"))
    return per_code.join(codes, "country_code", "left_anti")


def duplicate_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes on two or more country rows, with their distinct names."""
    country = _country(spark, data_dir)
    return (
        country.groupBy("code")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sort_array(F.collect_set("name")).alias("names"))
        .where(F.col("n_rows") >= 2)
    )


def shared_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names carried by two or more distinct codes, with those codes."""
    country = _country(spark, data_dir).where(F.col("code").isNotNull())
    return (
        country.groupBy("name")
        .agg(F.sort_array(F.collect_set("code")).alias("codes"))
        .where(F.size("codes") >= 2)
    )


def name_code_count_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names where the name count and the code count (summed per name) disagree."""
    by_name = count_by_name(spark, data_dir).select("name", F.col("n").alias("n_by_name"))
    by_code = (
        count_by_code(spark, data_dir)
        .groupBy("name")
        .agg(F.sum("n").cast("bigint").alias("n_by_code"))
    )
    both = by_name.join(by_code, by_name["name"].eqNullSafe(by_code["name"]), "full_outer").select(
        F.coalesce(by_name["name"], by_code["name"]).alias("name"), "n_by_name", "n_by_code"
    )
    return both.where(~F.col("n_by_name").eqNullSafe(F.col("n_by_code")))


def city_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city once, with repaired names and codes, and whether its country is listed.

    Names lose one round of double encoding and blanks around them; codes lose blanks
    and become upper case, on both sides of the lookup. Missing values stay missing."""
    code = lambda c: F.translate(F.trim(c), ascii_lowercase, ascii_uppercase)
    city = _city(spark, data_dir).dropDuplicates(["id"])
    known = _country(spark, data_dir).select(code("code").alias("_known")).distinct()
    city = city.withColumn("country_code", code("country_code"))
    return city.join(known, F.col("country_code") == F.col("_known"), "left").select(
        "id",
        F.trim(repair_double_encoding("name")).alias("name"),
        "country_code",
        "district",
        "population",
        F.isnotnull("_known").alias("known_country"),
    )
