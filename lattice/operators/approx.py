"""Approximate summaries of the edge graph with stated error bounds.

* :func:`approx_graph_size` – HyperLogLog++ distinct counts (Spark's
  ``approx_count_distinct``), relative standard deviation 0.5%.
* :func:`approx_frequent_items` – heavy hitters from mergeable Misra-Gries
  summaries: each task keeps at most ``k`` counters, and the summed
  summaries underestimate every support by less than ``E / (k + 1)``.
* :func:`sampled_frequent_pairs` – frequent pairs mined on a hash sample of
  whole baskets, with the sample rate chosen for a 20% error band.

Both look at a hash sample of whole baskets, chosen before repeated edges are
removed, so only the sample is shuffled. The sample grows with the baskets up to
the number that the error bound needs and then stays that large.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lattice.operators.graph import edge_graph, support_threshold
from lattice.operators.itemsets import frequent_pairs
from lattice.operators.storage import materialize


def approx_graph_size(edges: DataFrame, rsd: float = 0.005) -> DataFrame:
    """One row: estimated distinct baskets, items and (item, basket) edges.

    Repeated rows hash to the same sketch register and change nothing.
    """
    both = edges.where(F.col("item").isNotNull() & F.col("basket").isNotNull())
    return both.agg(
        F.approx_count_distinct("basket", rsd).cast("bigint").alias("est_baskets"),
        F.approx_count_distinct("item", rsd).cast("bigint").alias("est_items"),
        F.approx_count_distinct(F.struct("item", "basket"), rsd).cast("bigint").alias("est_edges"),
    )


def _misra_gries(k: int):
    """A mapInPandas function: the Misra-Gries summary (<= k counters) of the
    ``item`` column of one partition, folded batch by batch."""

    def reduce_to(counts: pd.Series) -> pd.Series:
        if len(counts) <= k:
            return counts
        cut = counts.nlargest(k + 1).iloc[-1]
        kept = counts[counts > cut] - cut
        return kept

    def summarize(batches):
        counts = pd.Series(dtype="int64")
        for batch in batches:
            counts = counts.add(batch["item"].value_counts(), fill_value=0).astype("int64")
            if len(counts) > 2 * k:
                counts = reduce_to(counts)
        counts = reduce_to(counts)
        yield pd.DataFrame({"item": counts.index.astype("int64"), "count": counts.values.astype("int64")})

    return summarize


def approx_baskets(edges: DataFrame, rsd: float = 0.005) -> int:
    """The estimated number of baskets with an edge, in one pass without a shuffle of rows."""
    return int(approx_graph_size(edges, rsd).first()["est_baskets"])


def sample_rate(s: int, band: float = 0.2, z: float = 5.0, low: float = 0.8) -> float:
    """Basket sample rate keeping a support of ``low * s`` within the share ``band`` at ``z`` sigmas."""
    if s <= 0:
        return 1.0
    return min(1.0, 1.0 / (1.0 + band * band * low * s / (z * z)))


def sample_baskets(edges: DataFrame, rate: float, seed: int = 17) -> DataFrame:
    """The distinct edges of a hash sample of whole baskets, written once.

    Repeated edges are removed after the sample is taken, and cannot change it.
    """
    buckets = 1 << 24
    keep = F.pmod(F.xxhash64(F.lit(seed), "basket"), F.lit(buckets)) < int(rate * buckets)
    return materialize(edge_graph(edges.where(keep) if rate < 1.0 else edges))


def approx_frequent_items(
    graph: DataFrame, n_baskets: int, n_edges: int, share: int = 100, error_share: int = 1000, rate: float = 1.0
) -> DataFrame:
    """Items in at least ``ceil(N / share)`` baskets, with estimated supports.

    ``graph`` holds each (item, basket) of a sample of whole baskets once;
    ``n_baskets`` and ``n_edges`` count the sample and ``rate`` is its share of all
    baskets. Half of the error ``N / error_share`` is left to the sample (see
    ``item_sample_rate``), and half to the summaries. Every item reaching the
    threshold is reported, and none that misses it by more than the error. Memory
    per task is ``k = ceil(E / eps)`` counters, whatever the number of items.
    """
    s = support_threshold(n_baskets, share)
    eps = max(1, n_baskets // (2 * error_share))
    k = max(1, math.ceil(n_edges / eps))
    summaries = graph.select("item").mapInPandas(_misra_gries(k), "item long, count long")
    counts = summaries.groupBy("item").agg(F.sum("count").alias("n"))
    # The sample errs with the root of the support: near the threshold by far less than for an item of every basket.
    strayed = int(n_baskets / (2 * error_share * math.sqrt(share)))
    estimates = counts.where(F.col("n") >= s - eps + 1 - strayed)
    return estimates.select("item", F.round(F.col("n") / F.lit(rate)).cast("bigint").alias("est_support"))


def item_sample_rate(n_baskets: int, error_share: int = 1000) -> float:
    """The basket sample rate that keeps every item's support within ``N / (2 * error_share)``."""
    return sample_rate(n_baskets, band=1 / (2 * error_share), low=1.0)


def sampled_frequent_pairs(edges: DataFrame, s: int, seed: int = 17) -> DataFrame:
    """Frequent pairs (support >= ``s``) estimated from a hash sample of whole baskets.

    Returns ``items, est_support`` with ``est_support = sample support / rate``.
    """
    rate = sample_rate(s)
    local_s = max(1, math.ceil(s * rate - 1e-9))
    pairs = frequent_pairs(sample_baskets(edges, rate, seed), local_s)
    est = F.round(F.col("support") / F.lit(rate)).cast("bigint")
    return pairs.select("items", est.alias("est_support")).where(F.col("est_support") >= s)
