"""Hard negatives for contrastive training, by a vertical scan of the vectors.

For each anchor, its positives are the nearest rows of the same label, and the hard
negatives of a positive are the best rows of other labels that score between
``floor_percent`` per cent of the positive's score and that score itself. Scores
are integer inner products; equal ones are ordered by id.

Each task holds its rows by dimension and reads the dimensions in the anchor's
order of descending magnitude (de Vries et al., SIGMOD 2002). What the remaining
dimensions can still add to a score lies between bounds from their least and
greatest values in the block. Rows whose bounds miss all wanted windows of scores
leave the candidate bitmap, and few rows reach the last dimensions.

Every anchor meets every row, so the work grows with anchors times rows. Anchors go
to the tasks in chunks of about ``ANCHORS``; each chunk is one pass over the rows
for the positives and one for the negatives, and only the best few rows of each
task are shuffled.

Rows with a null id, label or vector, an empty vector, or a null or non-finite
component take no part. Rows with one id count as one: the least by label, then
vector. Vectors of different lengths are never compared. An anchor without a
positive or without a negative in a window gives no row, an empty table an empty
result. Scaled components are whole numbers and should stay below 2**28.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lattice.operators.storage import materialize

ANCHORS = 4096
#: Rows that a task scans at once.
BLOCK = 1 << 15
#: Dimensions read between two looks at the bitmap.
STEP = 8

#: One scored row of one anchor's window: anchor, number of the window, row id and score.
SCORED = "anchor_id long, target int, row_id long, score long"


def usable(rows: DataFrame, key: str, label: str, vector: str, scale: int) -> DataFrame:
    """``row_id, label, vector`` with whole components ``floor(scale * x)``, once for each id."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    values = F.col(vector).cast("array<double>")
    kept = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & (F.size(values) > 0) & F.forall(values, finite))
    whole = F.transform(values, lambda x: F.floor(x * scale).cast("long"))
    packed = F.struct(F.col(label).alias("label"), whole.alias("vector"))
    found = kept.groupBy(F.col(key).cast("long").alias("row_id")).agg(F.min(packed).alias("one"))
    return found.select("row_id", "one.label", "one.vector")


class Block:
    """Rows of one vector length, held by dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels = ids[order], labels[order]
        self.columns = np.ascontiguousarray(vectors[order].T)
        self.least, self.greatest = self.columns.min(axis=1), self.columns.max(axis=1)

    def best(self, anchor: np.ndarray, alive: np.ndarray, low: np.ndarray, high: np.ndarray, most: int):
        """For each window of scores ``low`` to ``high``: the places and scores of its ``most`` best rows."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort(np.outer(anchor, (1, 1)) * np.stack((self.least, self.greatest), axis=1), axis=1)[order]
        rest = ends[::-1].cumsum(axis=0)[::-1]
        score = np.zeros(len(alive), dtype=np.int64)
        low = low.copy()
        for at in range(0, len(order), STEP):
            dims = order[at : at + STEP]
            # All rows are read in place as long as most of them are alive.
            part = self.columns[dims] if len(alive) == len(self.ids) else self.columns[dims[:, None], alive]
            score += anchor[dims] @ part
            after = rest[at + STEP] if at + STEP < len(order) else (0, 0)
            if len(alive) > most:
                for i in range(len(low)):
                    # Rows certain to lie in the window push its lower end up to the worst of the best.
                    certain = score[(score + after[0] >= low[i]) & (score + after[1] <= high[i])]
                    if len(certain) >= most:
                        low[i] = max(low[i], np.partition(certain, -most)[-most] + after[0])
            kept = np.zeros(len(alive), dtype=bool)
            for floor, top in zip(low, high):
                kept |= (score + after[1] >= floor) & (score + after[0] <= top)
            if not kept.all():
                alive, score = alive[kept], score[kept]
            if not len(alive):
                break
        for floor, top in zip(low, high):
            inside = np.flatnonzero((score >= floor) & (score <= top))
            # Rows stand in id order, so a stable sort settles ties.
            inside = inside[np.argsort(-score[inside], kind="stable")[:most]]
            yield alive[inside], score[inside]


#: An anchor: its id, label, vector, and the windows of scores that are looked for.
Anchor = tuple[int, int, np.ndarray, np.ndarray, np.ndarray]


def _scan(rows: DataFrame, anchors: list[Anchor], same_label: bool, most: int) -> DataFrame:
    """The best rows of each task for each anchor and window, as ``SCORED``."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        held: dict[int, list] = defaultdict(list)
        for batch in batches:
            sizes = np.diff(batch[2].offsets.to_numpy())
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                vectors = own[2].flatten().to_numpy().reshape(-1, size)
                held[size].append((own[0].to_numpy(), own[1].to_numpy(), vectors))
                if sum(len(part[0]) for part in held[size]) >= BLOCK:
                    yield Block(*map(np.concatenate, zip(*held.pop(size))))
        for parts in held.values():
            yield Block(*map(np.concatenate, zip(*parts)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = []
            for anchor, label, vector, low, high in anchors:
                if len(vector) == len(block.columns):
                    wanted = block.labels == label if same_label else block.labels != label
                    alive = np.flatnonzero(wanted & (block.ids != anchor))
                    for target, (places, scores) in enumerate(block.best(vector, alive, low, high, most)):
                        n = len(places)
                        found.append((np.full(n, anchor), np.full(n, target), block.ids[places], scores))
            if found:
                anchor, target, row, score = map(np.concatenate, zip(*found))
                names = ["anchor_id", "target", "row_id", "score"]
                yield pa.RecordBatch.from_arrays([*map(pa.array, (anchor, target.astype(np.int32), row, score))], names)

    return rows.select("row_id", F.col("label").cast("long").alias("label"), "vector").mapInArrow(run, SCORED)


def _ranked(scored: DataFrame, most: int) -> DataFrame:
    """The ``most`` best rows of each anchor and window, over all tasks, with their ``rank`` from 1."""
    order = Window.partitionBy("anchor_id", "target").orderBy(F.desc("score"), "row_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    key: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 5,
    floor_percent: int = 80,
    chunk: int = ANCHORS,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``is_anchor`` is a condition on ``row_id``, the ids as whole numbers.
    """
    table = materialize(usable(rows, key, label, vector, scale))
    anchors = table.where(is_anchor)
    chunks = max(1, -(-anchors.count() // chunk))
    number = F.pmod(F.xxhash64("row_id"), F.lit(chunks))
    found = []
    for i in range(chunks):
        own = [(r.row_id, r.label, np.array(r.vector, dtype=np.int64)) for r in anchors.where(number == i).collect()]
        anywhere = np.array([-(2**62)]), np.array([2**62])
        near = materialize(_ranked(_scan(table, [(*a, *anywhere) for a in own], True, positives), positives))
        scores = defaultdict(list)
        for r in near.orderBy("anchor_id", "rank").collect():
            scores[r.anchor_id].append(r.score)
        wanted = []
        for anchor in own:
            high = np.array(scores[anchor[0]], dtype=np.int64)
            # The least whole score that is at least so many per cent; a negative score leaves an empty window.
            wanted.append((*anchor, -(-floor_percent * high // 100), high))
        hard = _ranked(_scan(table, wanted, False, negatives), negatives)
        own_rank = (F.col("rank") - 1).alias("target")
        positive = near.select("anchor_id", own_rank, F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score"))
        found.append(materialize(hard.join(positive, ["anchor_id", "target"])))
    result = found[0]
    for part in found[1:]:
        result = result.union(part)
    result = result.withColumnsRenamed({"row_id": "negative_id", "score": "negative_score"})
    return result.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
