"""Periodic runs in texts: stretches of words that repeat themselves at least four times.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q``
apart are equal), at least ``max(6, 4 * q)`` words long, that no neighbouring
word extends. All runs are found, in time that grows with the text and not with
the square of its length:

* Periods below ``SHORT`` come from comparing the words with themselves at each lag.
* For longer ones, of ``w`` to ``2 * w`` words, blocks of ``w / 2`` words get a
  hash, and the least hash of every window of ``2 * w`` blocks is marked. A run
  holds two such windows one period apart with equal content, so their marks are
  equal and one period apart as well. Each pair of equal marks at such a distance
  is compared word by word and extended to both sides. The scale ``w`` doubles
  until it passes a quarter of the longest text.
* Blocks that repeat within themselves are never marked: they belong to runs of
  much shorter periods, which are known by then. That bounds the pairs of a mark.

Words are runs of anything but ASCII white space. Null, empty and blank texts
have no runs. Repeated rows give repeated results, an empty table an empty one.
Texts are handled whole, in groups of about ``GROUP`` bytes; a longer text is a
group of its own. Further columns are left out.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lattice.llm.shingles import mix

SHORT = 16
GROUP = 1 << 21
_U = np.uint64
_NEVER = _U(2**64 - 1)


def _least_length(period: int) -> int:
    return max(6, 4 * period)


def _over_windows(op: np.ufunc, x: np.ndarray, width: int, beyond: np.uint64) -> np.ndarray:
    """``op`` over each ``x[i : i + width]``, with ``beyond`` for what lies past the end."""
    blocks = np.full((len(x) // width + 2, width), beyond, dtype=x.dtype)
    blocks.ravel()[: len(x)] = x
    from_start = op.accumulate(blocks, axis=1).ravel()
    to_end = op.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return op(to_end[: len(x)], from_start[width - 1 : width - 1 + len(x)])


def _window_minima(keys: np.ndarray, width: int) -> np.ndarray:
    """Places that hold the least key of some window of ``width`` places."""
    least = _over_windows(np.minimum, keys, width, _NEVER)
    before = np.concatenate((np.zeros(width - 1, dtype=keys.dtype), least))
    highest = _over_windows(np.maximum, before, width, _U(0))[: len(keys)]
    return np.flatnonzero((highest == keys) & (keys != _NEVER))


def _equal_at_lag(words: np.ndarray, lag: int) -> Iterator[tuple[int, int]]:
    """Start and end of every stretch of period ``lag`` that is long enough."""
    equal = np.flatnonzero(words[:-lag] == words[lag:])
    if len(equal):
        breaks = np.flatnonzero(np.diff(equal) > 1)
        first = equal[np.concatenate(([0], breaks + 1))]
        end = equal[np.concatenate((breaks, [len(equal) - 1]))] + 1 + lag
        long = end - first >= _least_length(lag)
        yield from zip(first[long].tolist(), end[long].tolist())


def _reach(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many words from ``at`` on equal those ``lag`` later, going by ``step`` (1 or -1)."""
    found, size = 0, 64
    while True:
        a = at + step * found
        low, high = (a, min(a + size, len(words) - lag)) if step > 0 else (max(a - size + 1, 0), a + 1)
        equal = (words[low:high] == words[low + lag : high + lag])[::step]
        if not equal.all():
            return found + int(equal.argmin())
        found += len(equal)
        if len(equal) < size:
            return found
        size *= 2


def _pairs(keys: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Marked places with an equal mark ``width`` to ``2 * width`` places later, and those distances."""
    marked = _window_minima(keys, 2 * width)
    marked = marked[np.argsort(keys[marked], kind="stable")]
    own, places, lags = keys[marked], [], []
    for ahead in range(1, len(marked)):
        lag = marked[ahead:] - marked[:-ahead]
        near = (own[ahead:] == own[:-ahead]) & (lag < 2 * width)
        if not near.any():
            break
        near &= lag >= width
        places.append(marked[:-ahead][near])
        lags.append(lag[near])
    return (np.concatenate(places), np.concatenate(lags)) if places else (marked[:0], marked[:0])


def find_runs(words: np.ndarray, lengths: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, end, period)`` of all runs, in order of start and period.

    ``words`` holds texts of ``lengths`` words as numbers, each followed by a
    number that occurs nowhere else.
    """
    runs: dict[tuple[int, int], int] = {}
    longest = int(lengths.max(initial=0))
    # A run of period q also has the periods 2q, 3q, ...: the first one found is the smallest.
    for lag in range(1, min(SHORT, longest // 4 + 1)):
        for run in _equal_at_lag(words, lag):
            runs.setdefault(run, lag)
    hashes, where, size, width = mix(words.astype(_U)), np.arange(len(words)), 1, SHORT
    while 4 * width <= longest:
        kept = np.repeat(lengths >= 4 * width, lengths + 1)
        hashes, where, lengths = hashes[kept], where[kept], lengths[lengths >= 4 * width]
        while size < width // 2:
            hashes[:-size] = mix(hashes[:-size] * _U(0x9E3779B97F4A7C15) + hashes[size:])
            size *= 2
        keys = hashes.copy()
        for (start, end), period in runs.items():
            if 4 * period <= size <= end - start:
                low, high = np.searchsorted(where, (start, end - size + 1))
                keys[low:high] = _NEVER
        places, lags = _pairs(keys, width)
        order = np.lexsort((places, lags))
        last, done = 0, 0
        for at, lag in zip(where[places[order]].tolist(), lags[order].tolist()):
            if lag == last and at < done:
                continue
            start = at + 1 - _reach(words, at, lag, -1)
            done, last = at + _reach(words, at, lag, 1), lag
            if done + lag - start >= _least_length(lag):
                runs.setdefault((start, done + lag), lag)
        width *= 2
    return sorted((start, end, period) for (start, end), period in runs.items())


def _of_group(texts: list[bytes | None]) -> tuple[list[list[dict]], list[bytes]]:
    """The runs of each text, and each text without repetitions."""
    split = [(t or b"").split() for t in texts]
    lengths = np.array([len(words) for words in split], dtype=np.int64)
    starts = np.cumsum(lengths + 1) - lengths - 1
    number = defaultdict(count().__next__)
    flat = [word for words in split for word in words]
    is_word = np.ones(len(flat) + len(split), dtype=bool)
    is_word[starts + lengths] = False
    words = np.empty(len(is_word), dtype=np.int64)
    words[is_word] = np.fromiter(map(number.__getitem__, flat), dtype=np.int64, count=len(flat))
    words[~is_word] = -1 - np.arange(len(split))
    found: list[list[dict]] = [[] for _ in split]
    change = np.zeros(len(words) + 1, dtype=np.int64)
    runs = find_runs(words, lengths)
    for (start, end, period), i in zip(runs, np.searchsorted(starts, [r[0] for r in runs], "right") - 1):
        found[i].append({"start": start - int(starts[i]), "length": end - start, "period": period})
        change[start + period] += 1
        change[end] -= 1
    kept = np.cumsum(change) == 0
    for i, own in enumerate(found):
        if own:
            split[i] = compress(split[i], kept[starts[i] : starts[i] + lengths[i]].tolist())
    return found, [b" ".join(words) for words in split]


def _groups(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """First row and number of rows of groups of texts, each of about ``GROUP`` bytes."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        limit = (ends[at - 1] if at else 0) + GROUP
        end = max(at + 1, int(np.searchsorted(ends, limit, "right")))
        yield at, end - at
        at = end


def repetitions(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, runs, collapsed`` of every document.

    ``runs`` lists ``start``, ``length`` and ``period`` in words, by start and
    period. ``collapsed`` is the text without all but the first period of each
    run, its words joined by single blanks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n in _groups(batch[1]):
                part = batch.slice(first, n)
                found, collapsed = _of_group(part[1].cast(pa.binary()).to_pylist())
                columns = [part[0], pa.array(found, run_type), pa.array(collapsed, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["key", "runs", "collapsed"])

    run_type = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed binary"
    found = docs.select(key, text).mapInArrow(run, schema)
    return found.select(F.col("key").alias(key), "runs", F.col("collapsed").cast("string").alias("collapsed"))


def run_report(found: DataFrame) -> DataFrame:
    """One row per row of :func:`repetitions`: its longest run, and digests of all runs and the collapsed text.

    Of equally long runs the first counts, then the one of the smallest period.
    Without a run, ``start``, ``length``, ``period`` and ``exponent_milli`` are null.
    """
    ranked = lambda r: F.struct(r["length"], (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    lines = F.concat(F.array_join(F.transform("runs", line), "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    key = found.columns[0]
    return found.withColumn("_longest", F.array_max(F.transform("runs", ranked))).select(
        key,
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.before")).alias("start"),
        F.col("_longest.length").alias("length"),
        (-F.col("_longest.shorter")).alias("period"),
        F.expr("1000 * _longest.length div -_longest.shorter").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
