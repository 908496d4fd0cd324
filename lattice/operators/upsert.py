"""Keyed "latest line wins" merges of landed rows into a current table.

The current table holds one row per key: the fields of the key's newest
line (greatest ``line_id``), that ``line_id`` and ``versions``, the number of
lines merged for the key. Merging is incremental and idempotent: a batch's
lines that are not newer than the key's current ``line_id`` are skipped, so
re-merging a processed batch changes nothing, and merging batches one after
another in ``line_id`` order equals merging them all at once.

The newest row per key is found with ``max_by`` – a partial aggregate, so a
key with very many lines is reduced map-side before its shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(rows: DataFrame, key: str, fields: Sequence[str], order: str = "line_id") -> DataFrame:
    """One row per key: ``key, fields..., order, versions`` from the newest row."""
    packed = F.struct(*[F.col(c) for c in fields], F.col(order).alias(order))
    latest = rows.groupBy(key).agg(
        F.max_by(packed, F.col(order)).alias("_latest"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
    )
    return latest.select(key, *[F.col(f"_latest.{c}").alias(c) for c in fields], F.col(f"_latest.{order}").alias(order), "versions")


def merge_newest(rows: DataFrame, key: str, order: str = "line_id") -> DataFrame:
    """One whole row per key: the one with the greatest ``order``; rows without it come before all others."""
    newest = F.max_by(F.struct(*rows.columns), F.struct(F.isnotnull(order), order))
    return rows.groupBy(F.col(key).alias("_key")).agg(newest.alias("_row")).select("_row.*")


def upsert_latest(
    state: DataFrame | None,
    batch: DataFrame,
    key: str,
    fields: Sequence[str],
    order: str = "line_id",
) -> DataFrame:
    """Merge ``batch`` rows (``key, fields..., order``) into ``state`` (as returned
    by this function or :func:`latest_per_key`). Returns the new state."""
    if state is None:
        return latest_per_key(batch, key, fields, order)
    seen = state.select(F.col(key).alias("_k"), F.col(order).alias("_seen"))
    fresh = batch.join(seen, batch[key].eqNullSafe(seen["_k"]), "left")
    fresh = fresh.where(F.col("_seen").isNull() | (F.col(order) > F.col("_seen"))).drop("_k", "_seen")
    incoming = latest_per_key(fresh, key, fields, order).alias("b")
    current = state.alias("s")
    merged = current.join(incoming, F.col(f"s.{key}").eqNullSafe(F.col(f"b.{key}")), "full_outer")
    has_new = F.col(f"b.{order}").isNotNull()
    out = [F.coalesce(F.col(f"b.{key}"), F.col(f"s.{key}")).alias(key)]
    for c in [*fields, order]:
        out.append(F.when(has_new, F.col(f"b.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
    out.append((F.coalesce(F.col("s.versions"), F.lit(0)) + F.coalesce(F.col("b.versions"), F.lit(0))).cast("bigint").alias("versions"))
    return merged.select(*out)
