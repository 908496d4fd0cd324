"""Streaming queries over arriving edge rows.

Exact distinct counts need the set of distinct keys seen so far, which Spark
keeps in its fault-tolerant state store (``dropDuplicates`` without a
watermark: nothing is ever dropped for lateness). Aggregates run in update
mode and publish only the keys a micro-batch changed, as an append-only
change log; the current table is the latest row per key of that log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lattice.operators.graph import support_threshold
from lattice.operators.storage import materialize
from lattice.streaming.common import latest_rows, publish_batches, read_batches


def _both_ends(df: DataFrame) -> DataFrame:
    return df.where(F.col("item").isNotNull() & F.col("basket").isNotNull())


def _start(df: DataFrame, out: str, name: str, mode: str, trigger: dict) -> StreamingQuery:
    return (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{out}/_checkpoints/{name}")
        .foreachBatch(publish_batches(f"{out}/{name}"))
        .trigger(**trigger)
        .start()
    )


# ---- item support -----------------------------------------------------------


def start_item_support(edges: DataFrame, out: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Per item: distinct baskets (support), rows, first and last ``seen_at``."""
    trigger = trigger or {"availableNow": True}
    rows = _both_ends(edges)
    support = rows.dropDuplicates(["item", "basket"]).groupBy("item").agg(F.count(F.lit(1)).alias("support"))
    activity = rows.groupBy("item").agg(
        F.count(F.lit(1)).alias("edge_rows"),
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
    )
    return [
        _start(support, out, "support", "update", trigger),
        _start(activity, out, "activity", "update", trigger),
    ]


def item_support_result(spark: SparkSession, out: str) -> DataFrame:
    support = latest_rows(read_batches(spark, f"{out}/support", "item bigint, support bigint"), ["item"])
    activity = latest_rows(
        read_batches(spark, f"{out}/activity", "item bigint, edge_rows bigint, first_seen timestamp, last_seen timestamp"),
        ["item"],
    )
    return support.join(activity, "item").select(
        "item",
        F.col("support").cast("bigint").alias("support"),
        F.col("edge_rows").cast("bigint").alias("edge_rows"),
        "first_seen",
        "last_seen",
    )


# ---- edge deduplication -----------------------------------------------------


def start_edge_dedup(edges: DataFrame, out: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Write each new distinct edge once (append) and keep per-edge statistics."""
    trigger = trigger or {"availableNow": True}
    rows = _both_ends(edges)
    distinct_edges = (
        rows.dropDuplicates(["item", "basket"])
        .select("item", "basket", "seen_at")
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{out}/_checkpoints/edges")
        .option("path", f"{out}/edges")
        .trigger(**trigger)
        .start()
    )
    stats = rows.groupBy("item", "basket").agg(
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return [distinct_edges, _start(stats, out, "edge_stats", "update", trigger)]


def deduplicated_edges(spark: SparkSession, out: str) -> DataFrame:
    """The deduplicated edge table: every distinct edge exactly once."""
    return spark.read.parquet(f"{out}/edges")


def edge_dedup_result(spark: SparkSession, out: str) -> DataFrame:
    schema = "item bigint, basket string, first_seen timestamp, last_seen timestamp, n_rows bigint"
    stats = latest_rows(read_batches(spark, f"{out}/edge_stats", schema), ["item", "basket"])
    return stats.select("item", "basket", "first_seen", "last_seen", F.col("n_rows").cast("bigint").alias("n_rows"))


# ---- daily activity ---------------------------------------------------------


def utc_day(ts: str) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def start_daily_activity(edges: DataFrame, out: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Per UTC day of ``seen_at``: rows, distinct baskets and distinct items."""
    trigger = trigger or {"availableNow": True}
    dated = edges.withColumn("day", utc_day("seen_at"))
    rows = dated.groupBy("day").agg(F.count(F.lit(1)).alias("n_rows"))
    keyed = dated.select(
        "day",
        F.explode(
            F.array(
                F.struct(F.lit("basket").alias("kind"), F.col("basket").alias("value")),
                F.struct(F.lit("item").alias("kind"), F.col("item").cast("string").alias("value")),
            )
        ).alias("k"),
    ).select("day", "k.kind", "k.value")
    distinct = (
        keyed.where(F.col("value").isNotNull())
        .dropDuplicates(["day", "kind", "value"])
        .groupBy("day", "kind")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return [_start(rows, out, "rows", "update", trigger), _start(distinct, out, "distinct", "update", trigger)]


def daily_activity_result(spark: SparkSession, out: str) -> DataFrame:
    rows = latest_rows(read_batches(spark, f"{out}/rows", "day date, n_rows bigint"), ["day"])
    distinct = latest_rows(read_batches(spark, f"{out}/distinct", "day date, kind string, n bigint"), ["day", "kind"])
    per_day = distinct.groupBy("day").agg(
        F.sum(F.when(F.col("kind") == "basket", F.col("n")).otherwise(0)).alias("n_baskets"),
        F.sum(F.when(F.col("kind") == "item", F.col("n")).otherwise(0)).alias("n_items"),
    )
    return rows.join(per_day, "day", "left").select(
        "day",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.coalesce("n_baskets", F.lit(0)).cast("bigint").alias("n_baskets"),
        F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
    )


# ---- frequent pairs ---------------------------------------------------------


EDGE_BUCKETS = 64


def _bucket() -> Column:
    return F.pmod(F.xxhash64("basket"), F.lit(EDGE_BUCKETS)).cast("int")


COUNTS = "item bigint, added bigint"


def _frequent_items(counts: DataFrame, share: int, batch_id: int) -> DataFrame:
    """Items in at least ``ceil(N / share)`` baskets after ``batch_id``, and whether they were ``fresh`` then.

    ``counts`` holds the baskets each batch added to an item. Rows without an
    item count the new baskets. There are at most ``share`` times the mean
    number of items in a basket.
    """
    earlier = F.when(F.col("batch_id") < batch_id, F.col("added")).otherwise(0)
    support = counts.groupBy("item").agg(F.sum("added").alias("n"), F.sum(earlier).alias("before"))
    totals = support.where("item IS NULL").first()
    if totals is None:
        return support.where("false").select("item", F.lit(False).alias("fresh"))
    now, before = (max(1, support_threshold(totals[c], share)) for c in ("n", "before"))
    return support.where(F.col("item").isNotNull() & (F.col("n") >= now)).select(
        "item", (F.col("before") < before).alias("fresh")
    )


def _pairs(one: DataFrame, other: DataFrame, on: Column) -> DataFrame:
    """Per pair of items, the baskets with an edge of ``one`` (n) and an edge of ``other`` (o) where ``on`` holds."""
    met = one.alias("n").join(other.alias("o"), (F.col("n.basket") == F.col("o.basket")) & on)
    ends = met.select(F.least("n.item", "o.item").alias("a"), F.greatest("n.item", "o.item").alias("b"))
    return ends.groupBy("a", "b").agg(F.count(F.lit(1)).alias("added"))


def _pair_deltas(out: str, share: int):
    """foreachBatch step: new distinct edges and the pair supports they add.

    Only pairs of frequent items have counters. A new edge (i, b) adds one basket
    to every pair {i, j} of them with j already in b or arriving with it. When an
    item becomes frequent, its pairs are counted afresh over all stored edges;
    such rows are ``whole`` and replace what earlier batches said.

    Only batches before this one count as old, so a re-run of a batch recomputes
    the same output and overwrites it: each batch is applied exactly once.
    Stored edges are partitioned by a hash bucket of the basket, and without
    newly frequent items a batch reads only the buckets its own baskets fall in.
    """
    edges_path = f"{out}/edges"
    counts_path = f"{out}/item_counts"
    deltas_path = f"{out}/pair_deltas"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        incoming = materialize(_both_ends(batch).select("item", "basket").distinct().withColumn("bucket", _bucket()))
        touched = [r[0] for r in incoming.select("bucket").distinct().collect()]  # at most EDGE_BUCKETS values
        stored = read_batches(spark, edges_path, "item bigint, basket string, bucket int", before=batch_id)
        old = stored.where(F.col("bucket").isin(touched)).select("item", "basket")
        new = incoming.select("item", "basket").join(old, ["item", "basket"], "left_anti")
        new.withColumn("bucket", _bucket()).write.mode("overwrite").partitionBy("bucket").parquet(
            f"{edges_path}/batch_id={batch_id}"
        )
        # With its schema given, a batch that brought only known edges reads as empty.
        written = spark.read.schema("item bigint, basket string, bucket int")
        new = written.parquet(f"{edges_path}/batch_id={batch_id}").select("item", "basket")

        baskets = new.select("basket").distinct().join(old, "basket", "left_anti")
        added = new.groupBy("item").agg(F.count(F.lit(1)).alias("added")).unionByName(
            baskets.agg(F.lit(None).cast("bigint").alias("item"), F.count(F.lit(1)).alias("added"))
        )
        added.write.mode("overwrite").parquet(f"{counts_path}/batch_id={batch_id}")
        counts = read_batches(spark, counts_path, COUNTS, before=batch_id + 1)
        frequent = materialize(_frequent_items(counts, share, batch_id))

        steady = frequent.where("NOT fresh").select("item")
        late, early = new.join(steady, "item"), old.join(steady, "item")
        deltas = _pairs(late, early, F.lit(True)).unionByName(_pairs(late, late, F.col("n.item") < F.col("o.item")))
        deltas = deltas.withColumn("whole", F.lit(False))
        if not frequent.where("fresh").isEmpty():
            known = stored.select("item", "basket").unionByName(new).join(frequent, "item")
            once = (F.col("n.item") != F.col("o.item")) & (~F.col("o.fresh") | (F.col("n.item") < F.col("o.item")))
            filled = _pairs(known.where("fresh"), known, once)
            deltas = deltas.unionByName(filled.withColumn("whole", F.lit(True)))
        deltas.write.mode("overwrite").parquet(f"{deltas_path}/batch_id={batch_id}")

    return process


def start_frequent_pairs(edges: DataFrame, out: str, trigger: dict | None = None, share: int = 500) -> list[StreamingQuery]:
    """Keep the supports of frequent pairs current as edges arrive, late rows for old baskets included."""
    trigger = trigger or {"availableNow": True}
    q = (
        edges.select("item", "basket")
        .writeStream.option("checkpointLocation", f"{out}/_checkpoints/pairs")
        .foreachBatch(_pair_deltas(out, share))
        .trigger(**trigger)
        .start()
    )
    return [q]


def frequent_pairs_result(spark: SparkSession, out: str, share: int = 500) -> DataFrame:
    """Pairs held by at least ceil(N / share) baskets, N = distinct baskets so far.

    ``share`` is at most the one that the stream was started with.
    """
    n = read_batches(spark, f"{out}/item_counts", COUNTS).where("item IS NULL").agg(F.sum("added")).first()[0]
    s = max(1, support_threshold(n or 0, share))
    deltas = read_batches(spark, f"{out}/pair_deltas", "a bigint, b bigint, added bigint, whole boolean")
    # A pair's count starts with its latest whole row, or with its first row.
    since = F.max(F.when(F.col("whole"), F.col("batch_id"))).over(Window.partitionBy("a", "b"))
    current = deltas.withColumn("since", F.coalesce(since, F.lit(0))).where("batch_id >= since")
    support = current.groupBy("a", "b").agg(F.sum("added").cast("bigint").alias("support"))
    return support.where(F.col("support") >= s).select(F.array("a", "b").alias("items"), "support")
