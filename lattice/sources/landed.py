"""Parsing of landed text lines into typed rows plus a quarantine of bad lines.

A landed-lines DataFrame has at least ``line_id BIGINT, path STRING, line
STRING`` (and usually ``loaded_at TIMESTAMP``): one row per raw line of a
landed file. Each parser returns ``(rows, rejects)``: the typed rows of the
valid lines and one ``(line_id, path, reason, line)`` row per invalid line,
so that every line lands in exactly one of the two outputs. All work is
per-row JVM expressions: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lattice.functions.parsing import (
    csv_fields,
    parse_bigint,
    plain_decimal,
    split_fields,
    unquote_csv,
)

# Positional layout of a city line (tab-separated).
CITY_FIELDS = ["id", "name", "country_code", "district", "population"]

# Positional layout of a country line (tab-separated) with the type of each field.
COUNTRY_FIELDS = [
    ("code", "string"),
    ("name", "string"),
    ("continent", "string"),
    ("region", "string"),
    ("surface_area", "decimal(10,2)"),
    ("indep_year", "int"),
    ("population", "bigint"),
    ("life_expectancy", "decimal(3,1)"),
    ("gnp", "decimal(10,2)"),
    ("gnp_old", "decimal(10,2)"),
    ("local_name", "string"),
    ("government_form", "string"),
    ("head_of_state", "string"),
    ("capital", "bigint"),
    ("code2", "string"),
]

REJECT_COLUMNS = ["line_id", "path", "reason", "line"]


def _rejects(df: DataFrame, reason: Column) -> DataFrame:
    return (
        df.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*REJECT_COLUMNS)
    )


def _keep(df: DataFrame, extra: list[str]) -> list[str]:
    return [c for c in extra if c in df.columns]


def city_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Landed city lines -> (typed city rows, rejects).

    Valid: at least 5 tab-separated fields, first and fifth fields integers.
    Text fields stay byte for byte; fields after the fifth are ignored.
    Reasons: ``short``, ``bad_id``, ``bad_population`` (first that applies).
    """
    f = split_fields("line", "\t")
    parsed = lines.withColumn("_f", f).withColumn("_id", parse_bigint(F.get("_f", 0))).withColumn(
        "_pop", parse_bigint(F.get("_f", 4))
    )
    reason = (
        F.when(F.size("_f") < 5, F.lit("short"))
        .when(F.col("_id").isNull(), F.lit("bad_id"))
        .when(F.col("_pop").isNull(), F.lit("bad_population"))
    )
    rows = parsed.where((F.size("_f") >= 5) & F.col("_id").isNotNull() & F.col("_pop").isNotNull()).select(
        "line_id",
        F.col("_id").alias("id"),
        F.get("_f", 1).alias("name"),
        F.get("_f", 2).alias("country_code"),
        F.get("_f", 3).alias("district"),
        F.col("_pop").alias("population"),
        *_keep(lines, ["path", "loaded_at"]),
    )
    return rows, _rejects(parsed, reason)


def city_population_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Landed city lines as the large-city counts read them: only the code (third
    field) and population (fifth) matter, so a line is valid with at least 5
    fields and an integer population. Reasons: ``short``, ``bad_population``.
    """
    f = split_fields("line", "\t")
    parsed = lines.withColumn("_f", f).withColumn("_pop", parse_bigint(F.get("_f", 4)))
    reason = F.when(F.size("_f") < 5, F.lit("short")).when(F.col("_pop").isNull(), F.lit("bad_population"))
    rows = parsed.where((F.size("_f") >= 5) & F.col("_pop").isNotNull()).select(
        "line_id",
        F.get("_f", 2).alias("country_code"),
        F.col("_pop").alias("population"),
    )
    return rows, _rejects(parsed, reason)


def country_name_lines(lines: DataFrame, min_fields: int = 2) -> tuple[DataFrame, DataFrame]:
    """Landed country lines reduced to (code, name): valid with at least ``min_fields`` fields."""
    f = split_fields("line", "\t")
    parsed = lines.withColumn("_f", f)
    reason = F.when(F.size("_f") < min_fields, F.lit("short"))
    rows = parsed.where(F.size("_f") >= min_fields).select(
        "line_id", F.get("_f", 0).alias("code"), F.get("_f", 1).alias("name")
    )
    return rows, _rejects(parsed, reason)


def country_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Landed country lines -> (typed 15-column country rows, rejects).

    Valid: at least 15 fields; population an integer; every other numeric field
    empty (-> null) or a plain decimal number that fits its type. An empty
    head_of_state becomes null; other text stays byte for byte.
    Reasons: ``short``, ``bad_population``, ``bad_number``.
    """
    parsed = lines.withColumn("_f", split_fields("line", "\t"))
    typed: dict[str, Column] = {}
    bad_number: Column = F.lit(False)
    for pos, (name, type_name) in enumerate(COUNTRY_FIELDS):
        raw = F.get("_f", pos)
        if name == "population":
            typed[name] = parse_bigint(raw)
        elif type_name == "string":
            typed[name] = F.nullif(raw, F.lit("")) if name == "head_of_state" else raw
        else:
            value = plain_decimal(raw, type_name)
            typed[name] = value
            bad_number = bad_number | ((raw != "") & value.isNull())
    parsed = parsed.withColumns({f"_t_{k}": v for k, v in typed.items()}).withColumn("_bad", bad_number)
    reason = (
        F.when(F.size("_f") < 15, F.lit("short"))
        .when(F.col("_t_population").isNull(), F.lit("bad_population"))
        .when(F.col("_bad"), F.lit("bad_number"))
    )
    parsed = parsed.withColumn("reason", reason)
    rows = parsed.where(F.col("reason").isNull()).select(
        "line_id",
        *[F.col(f"_t_{name}").alias(name) for name, _ in COUNTRY_FIELDS],
        *_keep(lines, ["path", "loaded_at"]),
    )
    rejects = parsed.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    return rows, rejects


def _edge_rows(lines: DataFrame, fields: Column, unquote: bool, text_items: bool = False) -> tuple[DataFrame, DataFrame]:
    parsed = lines.withColumn("_f", fields)
    first = F.get("_f", 0)
    second = F.get("_f", 1)
    if unquote:
        first, second = unquote_csv(first), unquote_csv(second)
    parsed = parsed.withColumn("_item", first if text_items else parse_bigint(first)).withColumn("_basket", second)
    reason = F.when(F.size("_f") != 2, F.lit("field_count")).when(F.col("_item").isNull(), F.lit("bad_item"))
    parsed = parsed.withColumn("reason", reason)
    rows = parsed.where(F.col("reason").isNull()).select(
        "line_id",
        F.col("_item").alias("item"),
        F.col("_basket").alias("basket"),
        *_keep(lines, ["path", "loaded_at"]),
    )
    rejects = parsed.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    return rows, rejects


def edge_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Landed ``item,basket`` lines split on every comma (no quoting) -> (edges, rejects).

    Valid: exactly two fields and an integer item. The basket is the second
    field byte for byte. Reasons: ``field_count``, ``bad_item``.
    """
    return _edge_rows(lines, split_fields("line", ","), unquote=False)


def edge_lines_csv(lines: DataFrame, text_items: bool = False) -> tuple[DataFrame, DataFrame]:
    """Landed edge lines read as quoted CSV -> (edges, rejects).

    A field that starts with a double quote runs to its closing quote and may
    hold commas; the quotes are removed and doubled quotes undoubled. Headers,
    blank lines and bad items are rejected like in :func:`edge_lines`. With
    ``text_items`` the item is any text, kept as it is.
    """
    return _edge_rows(lines, csv_fields("line"), unquote=True, text_items=text_items)
