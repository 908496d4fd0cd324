"""Streaming queries run to completion over a table, for checks and backfills.

Each function streams a whole table through the streaming job with an
``availableNow`` trigger, under a fresh folder of the session's checkpoint
root, and returns the published result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lattice.operators.storage import scratch_path
from lattice.sources.tables import read_table, table_path
from lattice.streaming import cities as city_streams
from lattice.streaming import edges as edge_streams
from lattice.streaming.common import run_available, stream_parquet


def item_support_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: distinct baskets, rows and first/last observation, kept by a stream."""
    out = scratch_path(spark, "item-support")
    run_available(edge_streams.start_item_support(stream_parquet(spark, table_path(data_dir, "edges")), out))
    return edge_streams.item_support_result(spark, out)


def edge_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct edge once with first/last observation and row count, kept by a stream."""
    out = scratch_path(spark, "edge-dedup")
    run_available(edge_streams.start_edge_dedup(stream_parquet(spark, table_path(data_dir, "edges")), out))
    return edge_streams.edge_dedup_result(spark, out)


def daily_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, baskets and items per UTC day of observation, kept by a stream."""
    out = scratch_path(spark, "daily-activity")
    run_available(edge_streams.start_daily_activity(stream_parquet(spark, table_path(data_dir, "edges")), out))
    return edge_streams.daily_activity_result(spark, out)


def frequent_pairs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs held by at least ceil(N/500) baskets, kept current as edges stream in."""
    out = scratch_path(spark, "frequent-pairs")
    run_available(edge_streams.start_frequent_pairs(stream_parquet(spark, table_path(data_dir, "edges")), out))
    return edge_streams.frequent_pairs_result(spark, out)


def city_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country name: large landed cities, kept current as city lines stream in."""
    out = scratch_path(spark, "city-count")
    lines = stream_parquet(spark, table_path(data_dir, "city_text"))
    countries = read_table(spark, data_dir, "country_text")
    run_available(city_streams.start_city_count(lines, countries, out))
    return city_streams.city_count_result(spark, out)


def city_current_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country name: large cities by their current lines, kept while cities and countries are corrected."""
    out = scratch_path(spark, "city-current-count")
    lines = [stream_parquet(spark, table_path(data_dir, name)) for name in ("city_text", "country_text")]
    run_available(city_streams.start_current_city_count(*lines, out))
    return city_streams.city_count_result(spark, out)
