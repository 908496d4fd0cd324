"""Cheap separation of the rows that a join on a key can touch from the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMBERS = 1 << 20


def sift(rows: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` may be in the one column of ``keys``, and those where it surely is not.

    Keys are compared by hash numbers below ``NUMBERS``, so what is broadcast
    has a fixed bound. The exact join that follows then moves few long rows.
    """
    number = lambda c: F.pmod(F.xxhash64(c), F.lit(NUMBERS)).cast("int")
    numbers = F.broadcast(keys.select(number(F.col(keys.columns[0])).alias("_number")).distinct())
    matches = number(F.col(key)) == F.col("_number")
    return rows.join(numbers, matches, "left_semi"), rows.join(numbers, matches, "left_anti")
