"""Streaming large-city counts per country name: over all lines, or over the current line of each city."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lattice.operators import relational as rel
from lattice.sources import landed
from lattice.streaming.common import latest_version, publish_batches


def _publish_counts(counts: DataFrame, path: str, batch_id: int) -> None:
    # One file, so that a version appears at once; the row without a count marks it, even if empty.
    # The shuffle leaves a task to each part of the counts. One task for all would hold the memory of all.
    marked = counts.unionByName(counts.sparkSession.createDataFrame([(None, None)], "name string, n bigint"))
    publish_batches(path)(marked.repartition(1), batch_id)


def start_city_count(
    city_lines: DataFrame,
    country_lines: DataFrame,
    out: str,
    trigger: dict | None = None,
    threshold: int = 1_000_000,
    min_count: int = 3,
) -> list[StreamingQuery]:
    """Count large cities per code in streaming state and publish per-name counts.

    ``city_lines`` is a stream of landed lines, ``country_lines`` a static table of
    landed country lines. Bad city lines are appended to ``<out>/quarantine``.
    Every micro-batch publishes the full per-name result (names with at least
    ``min_count``) as a new version under ``<out>/counts``; the per-code state is
    small (one row per code), so the name join runs on the complete per-code table.
    """
    trigger = trigger or {"availableNow": True}
    rows, rejects = landed.city_population_lines(city_lines)
    quarantine = (
        rejects.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{out}/_checkpoints/quarantine")
        .option("path", f"{out}/quarantine")
        .trigger(**trigger)
        .start()
    )
    per_code = (
        rows.where(F.col("population") > threshold)
        .groupBy("country_code")
        .agg(F.count(F.lit(1)).alias("k_n"))
    )
    countries, _ = landed.country_name_lines(country_lines)
    countries = countries.select("code", "name")

    def publish(codes: DataFrame, batch_id: int) -> None:
        joined = codes.join(countries, codes["country_code"] == countries["code"], "inner")
        counts = rel.having_min_count(
            joined.groupBy("name").agg(F.sum("k_n").cast("bigint").alias("n")), min_count
        )
        _publish_counts(counts, f"{out}/counts", batch_id)

    counting = (
        per_code.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{out}/_checkpoints/counts")
        .foreachBatch(publish)
        .trigger(**trigger)
        .start()
    )
    return [quarantine, counting]


def city_count_result(spark: SparkSession, out: str) -> DataFrame:
    """The latest published version of the counts."""
    return latest_version(spark, f"{out}/counts", "name string, n bigint").where(F.col("n").isNotNull())


#: Cities and countries share this many states. It must not change while a stream goes on.
BUCKETS = 1024
KEY = ["kind", "key"]
LINE = [*KEY, "line_id", "code", "large"]
LINES = "kind array<string>, key array<string>, line_id array<bigint>, code array<string>, large array<int>"


def _newest(rows: pd.DataFrame) -> pd.DataFrame:
    """The row with the greatest ``line_id`` for each city or country; of equal ones the first."""
    return rows.iloc[::-1].sort_values("line_id", kind="stable").drop_duplicates(KEY, keep="last")


def _newest_changes(
    key: tuple, parts: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """What the newest lines of a bucket change: cities taken from or added to codes, and names."""
    kept = pd.DataFrame(dict(zip(LINE, state.get if state.exists else [[]] * len(LINE))))
    kept = kept.astype({"line_id": "int64", "large": "int64"})
    now = kept.assign(name=None, new=False)
    for part in parts:
        now = _newest(pd.concat([now, part[[*LINE, "name"]].assign(new=True)], ignore_index=True))
    changed = now[now["new"]]
    state.update(tuple(now[c].tolist() for c in LINE))
    taken = kept.merge(changed[KEY], on=KEY)
    cities = pd.concat([changed.assign(n=changed["large"]), taken.assign(n=-taken["large"])], ignore_index=True)
    cities = cities[cities["kind"] == "city"].groupby("code", as_index=False)["n"].sum()
    countries = changed[changed["kind"] == "country"]
    yield pd.concat([cities.assign(name=None), countries.assign(n=0)], ignore_index=True)[["code", "n", "name"]]


CODES = "code string, n bigint, name string"


def start_current_city_count(
    city_lines: DataFrame,
    country_lines: DataFrame,
    out: str,
    trigger: dict | None = None,
    threshold: int = 1_000_000,
    min_count: int = 3,
) -> list[StreamingQuery]:
    """Count large cities per country name while cities and countries are corrected.

    Both inputs are streams of landed lines. The line with the greatest ``line_id``
    decides for a city id and for a country code, in whatever order lines arrive.
    The state keeps what each city last counted for, so a correction first takes
    that back. Every micro-batch publishes the whole result as a new version under
    ``<out>/counts`` and the counts per code it came from under ``<out>/codes``.
    A restart repeats the batch that was cut off and overwrites what it wrote. Bad
    lines are appended to ``<out>/quarantine``.
    """
    trigger = trigger or {"availableNow": True}
    cities, bad_cities = landed.city_lines(city_lines)
    countries, bad_countries = landed.country_name_lines(country_lines, len(landed.COUNTRY_FIELDS))
    quarantine = (
        bad_cities.union(bad_countries)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{out}/_checkpoints/quarantine")
        .option("path", f"{out}/quarantine")
        .trigger(**trigger)
        .start()
    )
    large = (F.col("population") > threshold).cast("int").alias("large")
    city = cities.select(
        F.lit("city").alias("kind"),
        F.col("id").cast("string").alias("key"),
        "line_id",
        F.col("country_code").alias("code"),
        large,
        F.lit("").alias("name"),
    )
    country = countries.select(F.lit("country"), "code", "line_id", "code", F.lit(0), "name")
    # A call for every city would cost more than all else, so each one serves a bucket of them.
    bucket = F.pmod(F.xxhash64("kind", "key"), F.lit(BUCKETS)).alias("bucket")
    changes = city.union(country).select("*", bucket).groupBy("bucket").applyInPandasWithState(
        _newest_changes, CODES, LINES, "update", GroupStateTimeout.NoTimeout
    )

    def publish(changed: DataFrame, batch_id: int) -> None:
        before = latest_version(changed.sparkSession, f"{out}/codes", CODES, before=batch_id)
        both = before.withColumn("step", F.lit(0)).union(changed.withColumn("step", F.lit(1)))
        newest_name = F.max_by("name", F.when(F.col("name").isNotNull(), F.col("step")))
        codes = both.where(F.col("code").isNotNull()).groupBy("code").agg(F.sum("n").alias("n"), newest_name.alias("name"))
        publish_batches(f"{out}/codes")(codes.repartition(1), batch_id)
        codes = latest_version(changed.sparkSession, f"{out}/codes", CODES, before=batch_id + 1)
        named = codes.where(F.col("name").isNotNull()).groupBy("name").agg(F.sum("n").alias("n"))
        _publish_counts(rel.having_min_count(named, min_count), f"{out}/counts", batch_id)

    counting = (
        changes.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out}/_checkpoints/counts")
        .foreachBatch(publish)
        .trigger(**trigger)
        .start()
    )
    return [quarantine, counting]
