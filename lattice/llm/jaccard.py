"""Groups of documents linked by the Jaccard similarity of their word shingles.

Exact similarity join by prefixes (Chaudhuri et al., ICDE 2006). All sets are
ordered by the hashes of their elements. Two sets with the wanted similarity
share most elements, so they share some of the first ones: with ``spare`` more
elements than needed for one in common, they share more than ``spare``. The
first elements of a set are its signatures.

Signatures held by few sets give pairs, which stay if they share as many
signatures as similar sets must. A signature held by many (a passage or a family
of near copies) is not expanded. A set that holds at most ``spare`` such
signatures still shares others with every similar set; the others are joined to
the holders of their signatures, but for the most widely held ones that similar
sets can do without. What is connected so far is a family. Passages that many
documents quote connect unrelated ones, ever more of them in a growing table. So
a family of more than one block is split by the same rules with all elements as
signatures. Each family is then compared block by block. No candidate is
dropped, and no task sees more than two blocks. Equal sets are one set
throughout.

Texts without words, null texts included, are linked with nothing. Repeated rows
are linked by their equal texts. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lattice.operators.components import connected_components
from lattice.llm.sifting import sift
from lattice.llm.shingles import mix, shingle_sets
from lattice.operators.storage import materialize

_U = np.uint64

#: A signature held by more sets than this is not expanded into pairs.
FEW = 12
#: Most elements and sets in one block of a family.
BLOCK_ELEMENTS, BLOCK_SETS = 1 << 18, 1024


def _spare(size: int, percent: int) -> int:
    """How many signatures similar sets share beyond one, at least, if either has ``size`` elements."""
    return min(2 + size // 16, -(-percent * size // 100) - 1)


def _prefix(size: int, percent: int) -> int:
    """How many of its first elements are the signatures of a set of ``size``."""
    largest = 100 * size // percent
    if largest == size:
        return 0  # Every similar set is equal.
    return min(size, size - -(-percent * size // 100) + 1 + _spare(largest, percent))


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Smaller batches, which bound what a task holds."""
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts).view(np.int64)))


def _prints(sets: list[np.ndarray]) -> np.ndarray:
    """One number for each set, equal for equal sets."""
    sizes = np.array([len(s) for s in sets])
    sums = np.concatenate((np.zeros(1, dtype=_U), np.cumsum(mix(np.concatenate(sets), 99), dtype=_U)))
    ends = np.cumsum(sizes)
    return mix(sums[ends] - sums[ends - sizes] + sizes.astype(_U)).view(np.int64)


def _sets(docs: DataFrame, key: str, text: str, width: int, percent: int) -> DataFrame:
    """``key, size, print, spare, sigs`` of every document; equal sets have equal prints, empty ones null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            sets = shingle_sets(batch[1].to_pylist(), width)
            sizes = [len(s) for s in sets]
            columns = [
                batch[0],
                pa.array(sizes, pa.int64()),
                pa.array(_prints(sets), mask=np.array(sizes) == 0),
                pa.array([_spare(n, percent) for n in sizes], pa.int32()),
                _lists([s[: _prefix(len(s), percent)] for s in sets]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["key", "size", "print", "spare", "sigs"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"key {kind}, size long, print long, spare int, sigs array<long>")


def _elements(docs: DataFrame, text: str, width: int) -> DataFrame:
    """The sets of documents that carry the ``print`` they are wanted for, in ``elements``, once for each task."""
    names = ["component", "blocks", "print", "elements"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = set()
        for batch in _slices(batches):
            right = []
            sets = shingle_sets(batch[3].to_pylist(), width)
            for s, own, p in zip(sets, _prints(sets).tolist(), batch[2].to_pylist()):
                right.append(bool(len(s)) and p not in done and own == p)
                if right[-1]:
                    done.add(p)
            right = pa.array(right, pa.bool_())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], _lists(sets)], names).filter(right)

    schema = "component long, blocks int, print long, elements array<long>"
    return docs.select("component", "blocks", "print", text).mapInArrow(run, schema)


def _linked(prints: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Each set of a block and the smallest-numbered one that links lead to."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[code] > 1
    owner, code = owner[shared], np.unique(code[shared], return_inverse=True)[1]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    codes = int(code[-1]) + 1 if len(code) else 0
    for first in range(0, codes, 2048):
        a, b = np.searchsorted(code, [first, first + 2048])
        has = np.zeros((len(sets), min(2048, codes - first)), dtype=np.float32)
        has[owner[a:b], code[a:b] - first] = 1
        common += has @ has.T
    link = (100 + percent) * common.astype(np.int64) >= percent * (sizes[:, None] + sizes)
    np.fill_diagonal(link, True)
    label = np.arange(len(sets))
    while True:
        least = np.where(link, label, len(sets)).min(axis=1)
        least = least[least]
        if (least == label).all():
            return prints, prints[label]
        label = least


def _family_links(members: DataFrame, percent: int) -> DataFrame:
    """Edges that join what is linked within each family of ``component, blocks, print, elements``."""
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    dealt = members.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    meets = dealt.select(
        "component",
        F.least("_own", "_other").alias("i"),
        F.greatest("_own", "_other").alias("j"),
        "print",
        "elements",
    )

    def run(table: pa.Table) -> pa.Table:
        # Repeated rows come once from each task.
        prints, first = np.unique(table["print"].to_numpy(), return_index=True)
        sets = [np.asarray(s.values) for s in table["elements"].take(first)]
        a, b = _linked(prints, sets, percent)
        return pa.table({"a": a[a != b], "b": b[a != b]})

    return meets.groupBy("component", "i", "j").applyInArrow(run, "a long, b long")


def _shared(held: DataFrame) -> DataFrame:
    """``sig, print, spare, holders`` of signatures that several sets hold, each set once."""
    by_print = "OVER (PARTITION BY sig ORDER BY print)"
    near = {"_before": F.expr(f"lag(print) {by_print}"), "_after": F.expr(f"lead(print) {by_print}")}
    # Most signatures have one holder and leave here, before the count.
    first = "_before IS NULL AND _after IS NOT NULL OR _before != print"
    once = held.withColumns(near).where(first).drop(*near)
    return materialize(once.withColumn("holders", F.expr("count(*) OVER (PARTITION BY sig)")).where("holders > 1"))


def _candidates(shared: DataFrame) -> DataFrame:
    """Edges ``a, b`` that connect all similar sets, from ``sig, print, spare, holders``.

    Similar sets share more than ``spare`` signatures, for the ``spare`` of either.
    """
    many = shared.where(F.col("holders") > FEW)
    left = F.min("spare") - F.count_if(F.col("holders") > FEW)
    spares = shared.groupBy("print").agg(left.alias("left"))

    # Pairs that share enough signatures, counting widely held ones as shared.
    few = shared.where(F.col("holders") <= FEW).groupBy("sig")
    lists = few.agg(F.sort_array(F.collect_list("print")).alias("m")).groupBy("m").agg(F.count("*").alias("n"))
    pairs = (
        lists.select("m", "n", F.posexplode("m").alias("i", "a"))
        .select("n", "a", F.explode(F.slice("m", F.col("i") + 2, FEW)).alias("b"))
        .groupBy("a", "b")
        .agg(F.sum("n").alias("n"))
    )
    for side in ("a", "b"):
        pairs = pairs.join(spares.withColumnRenamed("print", side), side).where("n > left").drop("left")

    # The least held signature that similar sets share is never among the `spare` most widely held ones of either.
    place = F.expr("row_number() OVER (PARTITION BY print ORDER BY holders DESC, sig DESC)")
    exposed = many.withColumn("_place", place).where("_place > spare")
    first = exposed.groupBy("sig").agg(F.min("print").alias("b"))
    return pairs.select("a", "b").union(exposed.join(first, "sig").select(F.col("print").alias("a"), "b"))


def link_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """``key, n_shingles, component_id`` of every document.

    Two documents are linked when their sets of ``width``-word shingles, in
    lower case, share at least ``percent`` per cent of their union. The
    component is the smallest key reachable by links.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    sets = materialize(_sets(docs, "key", "text", width, percent))

    def members(edges: DataFrame) -> DataFrame:
        """One document for each set on an edge, with its family and the blocks of that."""
        families = connected_components(edges).withColumnRenamed("node", "print")
        one = sets.groupBy("print").agg(F.min("key").alias("_key"), F.min("size").alias("size")).join(families, "print")
        total = one.groupBy("component").agg(F.sum("size").alias("_size"), F.count("*").alias("_n"))
        blocks = F.ceil(F.greatest(F.col("_size") / BLOCK_ELEMENTS, F.col("_n") / BLOCK_SETS)).cast("int")
        return materialize(one.join(total, "component").select("_key", "print", "component", blocks.alias("blocks")))

    def elements(some: DataFrame) -> DataFrame:
        maybe, _ = sift(docs, "key", some.select("_key"))
        return _elements(maybe.join(some, F.col("key").eqNullSafe(F.col("_key"))), "text", width)

    found = members(_candidates(_shared(sets.select(F.explode("sigs").alias("sig"), "print", "spare"))))
    large = found.where("blocks > 1")
    if not large.isEmpty():
        # Single elements as signatures: similar sets share `percent` per cent of either.
        spare = F.ceil(F.size("elements") * percent / 100).cast("int") - 1
        held = elements(large).select(F.explode("elements").alias("sig"), "print", spare.alias("spare"))
        found = found.where("blocks = 1").union(members(_candidates(_shared(held))))
    groups = connected_components(_family_links(elements(found), percent))

    grouped = sets.where("print IS NOT NULL").join(groups, F.col("print") == F.col("node"), "left")
    grouped = grouped.select("key", "size", F.coalesce("component", "print").alias("_group"))
    least = grouped.groupBy("_group").agg(F.min("key").alias("component_id"))
    alone = sets.where("print IS NULL").select("key", "size", F.col("key").alias("component_id"))
    found = grouped.join(least, "_group").select("key", "size", "component_id").union(alone)
    return found.toDF(key, "n_shingles", "component_id")
