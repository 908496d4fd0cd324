"""Filter, join and count operators and the large-city count queries.

Both count queries aggregate the (large) fact side per code before any join,
so a code holding a large share of the rows is pre-aggregated map-side and
only one row per code reaches the join with the (small) dimension. The join
strategy is left to Catalyst and adaptive execution, which broadcast the
dimension side once its real size is known.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_threshold(df: DataFrame, col: str, threshold: int, inclusive: bool = False) -> DataFrame:
    """Rows whose ``col`` is above ``threshold`` (``>=`` when ``inclusive``).

    A string measure is parsed as BIGINT first; null measures never pass.
    """
    c = F.col(col)
    if dict(df.dtypes).get(col) == "string":
        c = c.try_cast("bigint")
    return df.where(c >= threshold) if inclusive else df.where(c > threshold)


def project_key_label(df: DataFrame, key: str, label: str) -> DataFrame:
    """Keep only the join key and the label."""
    return df.select(key, label)


def join_inner(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str | None = None) -> DataFrame:
    """Inner equi-join: unmatched fact rows drop out, repeated dimension keys multiply rows."""
    dim_key = dim_key or fact_key
    return fact.join(dim, fact[fact_key] == dim[dim_key], "inner")


def lookup_table(dim: DataFrame, key: str, label: str, out_key: str = "key", out_label: str = "label") -> DataFrame:
    """One label per dimension key: the greatest in binary order (deterministic)."""
    return dim.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(out_key)).agg(
        F.max(label).alias(out_label)
    )


def join_lookup(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    label: str,
    out_label: str = "label",
    default: str = "",
) -> DataFrame:
    """Left lookup of one label per fact row; ``default`` when the key is unknown or null."""
    names = lookup_table(dim, dim_key, label, "_lookup_key", "_lookup_label")
    joined = fact.join(names, fact[fact_key] == names["_lookup_key"], "left")
    return joined.withColumn(out_label, F.coalesce(F.col("_lookup_label"), F.lit(default))).drop(
        "_lookup_key", "_lookup_label"
    )


def count_by(df: DataFrame, keys: Sequence[str], out: str = "n") -> DataFrame:
    """Grouped row count (partial and final aggregation)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def having_min_count(counts: DataFrame, min_count: int = 3, col: str = "n") -> DataFrame:
    """Keep groups whose count is at least ``min_count``."""
    return counts.where(F.col(col) >= min_count)


def count_by_name(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str = "country_code",
    dim_key: str = "code",
    label: str = "name",
    measure: str = "population",
    threshold: int = 1_000_000,
    min_count: int = 3,
) -> DataFrame:
    """Per dimension label: number of (fact row, dimension row) pairs of rows
    with ``measure > threshold`` matched on the key; labels with at least
    ``min_count`` pairs. Returns ``name, n``.

    The fact side is counted per key first; a key listed on several
    dimension rows contributes its count once per row, which equals counting
    the joined pairs.
    """
    per_key = count_by(
        filter_threshold(fact, measure, threshold, inclusive=False).where(F.col(fact_key).isNotNull()),
        [fact_key],
        "k_n",
    )
    pairs = per_key.join(dim.select(dim_key, label), per_key[fact_key] == dim[dim_key], "inner")
    counts = pairs.groupBy(F.col(label).alias("name")).agg(F.sum("k_n").cast("bigint").alias("n"))
    return having_min_count(counts, min_count)


def count_by_code(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str = "country_code",
    dim_key: str = "code",
    label: str = "name",
    measure: str = "population",
    threshold: int = 1_000_000,
    min_count: int = 3,
) -> DataFrame:
    """Per fact key: rows with ``measure >= threshold``, kept when at least
    ``min_count``; labelled with the greatest dimension label of the key or
    ``''``. Returns ``code, name, n`` ordered by code.
    """
    kept = filter_threshold(fact, measure, threshold, inclusive=True).where(F.col(fact_key).isNotNull())
    counts = having_min_count(count_by(kept.select(F.col(fact_key).alias("code")), ["code"]), min_count)
    labelled = join_lookup(counts, dim, "code", dim_key, label, out_label="name")
    return labelled.select("code", "name", F.col("n").cast("bigint").alias("n")).orderBy("code")
