"""Reproducible shuffle of a table into shards whose sizes differ by one row at most.

Every row gets a global number: rows are dealt to buckets by hash, counted per
bucket and numbered within it, so no task sees more than one bucket and the
number depends on the rows alone. A Feistel network then permutes the numbers.
It works on pairs (number div b, number mod b) with a * b slightly above the
row count; results outside the row count are fed in again (cycle walking), so
the outcome is a permutation of exactly the row numbers. Shard and slot are the
remainder and quotient of the permuted number, hence computable for any row.

Rows that are equal in key, size and checksum are counted before they are
dealt, so a row repeated very often does not fill one task. Null keys and texts
are ordinary values; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUNDS = 6
#: More results in a row outside the row count than this cannot occur below
#: 1000 rows, and have a chance under 10**-70 above.
WALK = 64


def _encrypt(x: Column, a: Column, b: Column, seed: int) -> Column:
    """One pass of the Feistel network over 0 .. a*b-1, for an even number of rounds."""
    left, right = F.floor(x / b).cast("bigint"), x % b
    state = F.struct(left.alias("l"), right.alias("r"))

    def mix(s: Column, i: Column) -> Column:
        modulus = F.when(i % 2 == 0, a).otherwise(b)
        noise = F.pmod(F.xxhash64(F.lit(seed), i, s["r"]), modulus)
        return F.struct(s["r"].alias("l"), ((s["l"] + noise) % modulus).alias("r"))

    rounds = F.array(*[F.lit(i) for i in range(ROUNDS)])
    return F.aggregate(rounds, state, mix, lambda s: s["l"] * b + s["r"])


def permuted(number: Column, total: Column, seed: int) -> Column:
    """The place of row ``number`` in a pseudo-random permutation of 0 .. total-1."""
    a = F.ceil(F.sqrt(total.cast("double"))).cast("bigint")
    b = F.ceil(total / a).cast("bigint")
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(WALK)),
        _encrypt(number, a, b, seed),
        lambda x, _: F.when(x < total, x).otherwise(_encrypt(x, a, b, seed)),
    )


def shard_rows(
    docs: DataFrame, n_shards: int, key: str = "doc_id", text: str = "text", seed: int = 1, n_buckets: int = 4096
) -> DataFrame:
    """Shard and slot of every row of ``docs``: ``key, size, text_crc32, row_number, shard, slot``.

    ``size`` is the number of UTF-8 bytes of the text plus one. Slots are
    gapless from 0 in each shard. Choose ``n_buckets`` so that a bucket's rows,
    some 30 bytes each, sort comfortably in one task.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    narrow = docs.select(
        F.col(key),
        (F.octet_length(body) + 1).cast("bigint").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
    )
    same = narrow.groupBy(key, "size", "text_crc32").agg(F.count("*").alias("_copies"))
    dealt = same.withColumn("_bucket", F.pmod(F.xxhash64(key, "size", "text_crc32"), F.lit(n_buckets)))

    sizes = dealt.groupBy("_bucket").agg(F.sum("_copies").alias("_n"))
    # One row per bucket, so these windows and the broadcast have a fixed bound.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"),
    )
    within = Window.partitionBy("_bucket").orderBy(key, "size", "text_crc32")
    earlier = F.coalesce(F.sum("_copies").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = dealt.withColumn("_first", earlier).join(F.broadcast(starts), "_bucket")

    # Copies are written out in two steps, which keeps each array short.
    block = 1 << 16
    blocks = placed.withColumn("_block", F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / block))))
    last = F.least(F.col("_copies") - F.col("_block") * block, F.lit(block)) - 1
    rows = blocks.withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("bigint"), last)))
    numbered = rows.withColumn(
        "row_number", F.col("_start") + F.col("_first") + F.col("_block") * block + F.col("_copy")
    ).withColumn("_place", permuted(F.col("row_number"), F.col("_total"), seed))
    return numbered.select(
        key,
        "size",
        "text_crc32",
        "row_number",
        (F.col("_place") % n_shards).cast("int").alias("shard"),
        F.floor(F.col("_place") / n_shards).cast("bigint").alias("slot"),
    )
