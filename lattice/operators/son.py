"""Two-pass (SON) frequent-itemset mining.

Pass one divides the baskets into chunks and finds, in each chunk, the sets
frequent at the chunk's share of the threshold. A set frequent overall is
frequent in at least one chunk, so the union of the chunks' sets is a
complete candidate list. Pass two counts the candidates exactly over all
baskets and keeps those reaching the threshold.

:func:`son` mines each chunk in one task, on bitmaps, and makes as many chunks
as fit into memory. :func:`son_local_itemsets` reports what each of a few given
chunks holds, however large they are: there a chunk is a column of the
level-wise search of :mod:`lattice.operators.itemsets`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lattice.operators.graph import item_support
from lattice.operators.itemsets import (
    _check_k_s,
    count_occurrences,
    extend_occurrences,
    itemset_support,
    occurrences_of_items,
    prefix_candidates,
    prune_candidates,
)
from lattice.operators.storage import materialize

#: Edges in a chunk that one task mines; with their text ids they take some 100 MB.
CHUNK_EDGES = 1_000_000
#: Most sets that leave a task at once.
SETS = 100_000


def basket_ranks(graph: DataFrame, partitions: int | None = None) -> DataFrame:
    """``basket, rank``: baskets numbered 0, 1, 2, ... in byte order of their ids.

    A distributed dense numbering: the basket ids are range-partitioned and
    sorted, each task numbers its own rows, and a per-partition offset (one
    row per partition) turns local numbers into global ones. No single task
    ever sees all baskets.
    """
    spark = graph.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = (
        graph.select("basket")
        .distinct()
        .repartitionByRange(n_parts, "basket")
        .sortWithinPartitions("basket")
        .select(
            "basket",
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_mono"),
        )
    )
    ids = materialize(ids)
    # monotonically_increasing_id puts the partition index in the upper 31 bits.
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    sizes = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    return ids.join(F.broadcast(offsets), "_part").select("basket", (F.col("_off") + local).alias("rank"))


def assign_chunks(graph: DataFrame, n_chunks: int = 3, by: str = "rank") -> DataFrame:
    """``basket, chunk`` for every basket of the graph.

    ``by="rank"``: chunk = (byte-order number of the basket) mod ``n_chunks``.
    ``by="hash"``: chunk = xxhash64(basket) mod ``n_chunks``, no sort needed.
    """
    if n_chunks < 1:
        raise ValueError("n_chunks must be at least 1")
    if by == "rank":
        return basket_ranks(graph).select("basket", F.pmod("rank", F.lit(n_chunks)).cast("int").alias("chunk"))
    if by == "hash":
        return (
            graph.select("basket")
            .distinct()
            .select("basket", F.pmod(F.xxhash64("basket"), F.lit(n_chunks)).cast("int").alias("chunk"))
        )
    raise ValueError(f"unknown chunking {by!r}")


def son_chunks(chunks: DataFrame, s: int) -> DataFrame:
    """Per non-empty chunk: ``chunk, n_baskets, local_threshold = floor(s*n/N)``.

    ``chunks`` holds ``basket, chunk`` (or a graph with a ``chunk`` column);
    one row per chunk comes out, N being the sum of the chunk sizes.
    """
    _check_k_s(1, s)
    sizes = chunks.groupBy("chunk").agg(F.countDistinct("basket").alias("n_baskets"))
    total = F.sum("n_baskets").over(Window.partitionBy())
    return sizes.select(
        F.col("chunk").cast("int").alias("chunk"),
        F.col("n_baskets").cast("bigint").alias("n_baskets"),
        # Integer division; the product can exceed a BIGINT.
        F.call_function("div", F.lit(s).cast("decimal(19,0)") * F.col("n_baskets"), total).alias("local_threshold"),
    )


def chunk_thresholds(chunks: DataFrame, s: int) -> dict[int, int]:
    """``{chunk: max(1, floor(s * n / N))}`` – one entry per chunk, a bounded driver value."""
    rows = son_chunks(chunks, s).collect()
    return {int(r["chunk"]): max(1, int(r["local_threshold"])) for r in rows}


def threshold_of(thresholds: dict[int, int]) -> Column:
    """The chunk's threshold as a literal map lookup: no join, stays in generated code."""
    pairs = []
    for chunk, t in sorted(thresholds.items()):
        pairs += [F.lit(chunk), F.lit(t)]
    return F.create_map(*pairs)[F.col("chunk")]


def son_local_itemsets(graph: DataFrame, chunks: DataFrame | None, k: int, s: int) -> DataFrame:
    """Pass one: per chunk, the k-sets held by at least ``t`` of its baskets,
    ``t = max(1, floor(s * n / N))`` for a chunk of ``n`` baskets.

    ``chunks`` maps ``basket -> chunk``; pass None when ``graph`` already has a
    ``chunk`` column. Returns ``chunk, items, local_support``. Exact within
    each chunk: the level-wise pruning uses the chunk's own threshold.
    """
    _check_k_s(k, s)
    tagged = graph.select("item", "basket", "chunk") if chunks is None else graph.join(chunks, "basket")
    thresholds = chunk_thresholds(tagged, s)
    if not thresholds:
        return graph.sparkSession.createDataFrame([], "chunk int, items array<bigint>, local_support bigint")
    threshold = threshold_of(thresholds)

    def frequent(occ: DataFrame) -> DataFrame:
        counted = count_occurrences(occ, ["chunk"], "local_support")
        return counted.where(F.col("local_support") >= threshold)

    item_counts = tagged.groupBy("chunk", "item").agg(F.count(F.lit(1)).alias("local_support"))
    frequent_items = item_counts.where(F.col("local_support") >= threshold)
    edges = tagged.join(frequent_items.select("chunk", "item"), ["chunk", "item"], "left_semi")
    occ = occurrences_of_items(edges.select("basket", "item", "chunk"))
    level = frequent(occ)
    for size in range(2, k + 1):
        if size == 2:
            allowed = None
        else:
            # Candidates from all chunks' frequent sets; the per-chunk count decides.
            prev = level.select("items").distinct()
            allowed = prune_candidates(prefix_candidates(prev), prev)
        occ = extend_occurrences(occ, edges.select("basket", "item"), allowed)
        level = frequent(occ)
        if size < k:
            # Written once so the plan stays linear in k.
            level = materialize(level)
        occ = occ.join(level.select("chunk", "items"), ["chunk", "items"], "left_semi")
    return level.select("chunk", "items", "local_support")


def union_candidates(*local_itemsets: DataFrame) -> DataFrame:
    """Distinct item sets found by any chunk."""
    frames = [df.select("items") for df in local_itemsets]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out.distinct()


def chunk_itemsets(items: np.ndarray, baskets: np.ndarray, k: int, t: int) -> Iterator[np.ndarray]:
    """Arrays of ``k``-sets, one in each row, that at least ``t`` baskets of a chunk hold.

    The chunk's distinct edges are given as numbers from 0 on. For each item the
    baskets that hold it are taken alone: the items that are frequent there become
    rows of a bitmap over those baskets, and larger sets come from joining rows.
    """
    counts = np.bincount(items)
    edges = counts[items] >= t
    items, baskets = items[edges], baskets[edges]
    if k == 1:
        yield np.unique(items)[:, None]
        return
    order = np.argsort(baskets, kind="stable")
    width = np.bincount(baskets)
    held, first = items[order], np.cumsum(width) - width
    by_item = np.argsort(items, kind="stable")
    found_in = np.split(baskets[by_item], np.flatnonzero(np.diff(items[by_item])) + 1)
    place = np.zeros(len(counts), dtype=np.int64)

    def grow(prefix: tuple[int, ...], names: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
        if len(prefix) == k - 1:
            yield np.column_stack([np.full(len(names), i) for i in prefix] + [names])
            return
        for i, name in enumerate(names[:-1]):
            both = rows[i + 1 :] & rows[i]
            frequent = np.bitwise_count(both).sum(axis=1) >= t
            if frequent.any():
                yield from grow((*prefix, name), names[i + 1 :][frequent], both[frequent])

    for item, own in zip(np.unique(items), found_in):
        # All items of the item's baskets, and which of these baskets each one is from.
        basket = np.repeat(np.arange(len(own)), width[own])
        start = np.cumsum(width[own]) - width[own]
        beside = held[np.arange(len(basket)) - start[basket] + first[own][basket]]
        later = beside > item
        beside, basket = beside[later], basket[later]
        names, n = np.unique(beside, return_counts=True)
        names = names[n >= t]
        if len(names) < k - 1:
            continue
        if k == 2:
            yield from grow((item,), names, np.empty(0))
            continue
        place[names] = np.arange(1, len(names) + 1)
        bits = np.zeros((len(names) + 1, -(-len(own) // 64) * 64), dtype=bool)
        bits[place[beside], basket] = True
        place[names] = 0
        yield from grow((item,), names, np.packbits(bits[1:], axis=1).view(np.uint64))


def son_candidates(graph: DataFrame, k: int, s: int, n_chunks: int | None = None, by: str = "hash") -> DataFrame:
    """Pass one of :func:`son`: ``items`` of every ``k``-set that some chunk holds often enough.

    A set in ``s`` of all N baskets is in at least ``s * n / N`` of the n baskets of
    some chunk, rounded up. Only edges of items in ``s`` baskets are looked at. Each
    chunk is mined in one task; without ``n_chunks`` there are as many as keep them at
    about ``CHUNK_EDGES`` edges. Where ``s`` is less than the number of chunks, one
    basket is often enough, and this pass excludes nothing that occurs.
    """
    frequent = item_support(graph).where(F.col("support") >= s)
    edges = materialize(graph.join(frequent.select("item"), "item", "left_semi").select("item", "basket"))
    n_chunks = n_chunks or max(1, -(-edges.count() // CHUNK_EDGES))
    n_baskets = edges.select("basket").distinct().count()
    if by == "hash":
        tagged = edges.withColumn("chunk", F.pmod(F.xxhash64("basket"), F.lit(n_chunks)))
    else:
        tagged = edges.join(assign_chunks(graph, n_chunks, by), "basket")

    kind = graph.schema["item"].dataType.simpleString()

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = pa.Table.from_batches(batches)
        items, names = pd.factorize(chunk["item"].to_pandas(), sort=True)
        baskets, own = pd.factorize(chunk["basket"].to_pandas())
        names = pa.array(names, chunk.schema.field("item").type)
        # Sets leave as they are found: a chunk can hold many more than fit into memory.
        for sets in chunk_itemsets(items, baskets, k, max(1, -(-s * len(own) // n_baskets))):
            for first in range(0, len(sets), SETS):
                part = sets[first : first + SETS]
                lists = pa.ListArray.from_arrays(np.arange(0, part.size + 1, k, dtype=np.int32), names.take(pa.array(part.ravel())))
                yield pa.RecordBatch.from_arrays([lists], ["items"])

    return tagged.groupBy("chunk").applyInArrow(mine, f"items array<{kind}>").distinct()


def son(graph: DataFrame, k: int, s: int, n_chunks: int | None = None, by: str = "hash") -> DataFrame:
    """Frequent sets of exactly ``k`` items in two passes: ``items, support``.

    Equal to :func:`lattice.operators.itemsets.apriori` for any chunking.
    """
    _check_k_s(k, s)
    candidates = materialize(son_candidates(graph, k, s, n_chunks, by))
    return itemset_support(candidates, graph, s, sizes=[k])
