"""Packing tokenised documents into as few fixed-length sequences as possible.

Only piece lengths matter for a packing, and there are at most ``capacity`` of
them, so the search runs on the histogram of lengths, whatever the size of the
corpus. It is bin completion (Korf, AAAI 2002): take the largest length left,
enumerate the ways to fill up its sequence depth first, and cut branches that
cannot waste less than the best one known, which starts as the best-fit one.
A filling is dominated, and skipped, if a larger piece would fit in place of
one of its pieces at no more waste; longest-first order makes sure of that. The
filling found is used for as many sequences as the histogram allows.

Spark then numbers the pieces of each length and looks up their places.

Null and empty texts become one piece that holds only the end token. Repeated
rows are packed as often as they occur. An empty table gives an empty result.
"""

from __future__ import annotations

import gc
import json
import os
import re
import threading
import zlib
from array import array
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lattice.operators.storage import materialize

CAPACITY = 2048
#: Branches looked at before the search for one filling settles for the best so far.
EFFORT = 5000
#: Sequences filled, and branches looked at for that, in one search for a better packing of some sequences.
PACKINGS, BRANCHES = 20_000, 500_000
#: Pieces in the sequences that are packed anew together: few are searched through, more can hold what few lack.
TOGETHER = 25, 200
#: Buckets in which the pieces of one length are numbered.
BUCKETS = 64
SEPARATORS = re.compile("[\x1c-\x1f]")
#: Characters that have one form only, and whose lower case depends on nothing else.
LATIN = re.compile("[\x00-\u024F]*")
#: Words and parts of words whose ids a Python worker remembers, and how long they can be.
REMEMBERED = 1 << 19
SHORT = 32
#: Seconds without a task after which a Python worker forgets them.
IDLE = 2


class _Remembered(dict):
    """Results of ``make`` by text. Long texts are not kept, and at ``REMEMBERED`` texts it starts anew."""

    def __init__(self, make: Callable[[str], bytes]):
        self.make = make

    def __missing__(self, text: str) -> bytes:
        data = self.make(text)
        if len(text) <= SHORT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[text] = data
        return data


class WordTokenizer:
    """Token ids of texts for a tokenizer that never joins text across white space.

    Each distinct word is encoded once and its ids are kept as bytes, four for
    an id in little-endian order. For a tokenizer that lower-cases words, splits
    them by a pattern and merges bytes, only the merging is left to the library:
    that gives the same ids in a third of the time.
    """

    def __init__(self, path: str):
        self._library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            steps = json.load(file)
        normal = [s["type"] for s in (steps["normalizer"] or {}).get("normalizers", [])]
        before = (steps["pre_tokenizer"] or {}).get("pretokenizers", [])
        word = self._whole
        if normal == ["NFC", "Replace", "Lowercase"] and [s["type"] for s in before] == ["Split", "ByteLevel"]:
            self._split = regex.compile(before[0]["pattern"]["Regex"]).findall
            self._part = _Remembered(self._merged).__getitem__
            word = self._in_parts
        # These strings have ids of their own and are cut out before anything else.
        self._special = re.compile("|".join(re.escape(t["content"]) for t in steps["added_tokens"]) or "(?!)").search
        self._normal = self._library.normalizer.normalize_str if normal else str
        self._merge = self._library.model.tokenize
        # Bytes stand for themselves where they are printable, else for characters from U+0100 on.
        visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
        self._characters = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in visible)}
        self._word = _Remembered(word).__getitem__

    def _whole(self, text: str) -> bytes:
        return array("I", self._library.encode(text, add_special_tokens=False).ids).tobytes()

    def _in_parts(self, word: str) -> bytes:
        if self._special(word):
            return self._whole(word)
        lower = word.lower() if LATIN.fullmatch(word) else self._normal(word)
        return self._part(lower) if lower.isalpha() else b"".join(map(self._part, self._split(lower)))

    def _merged(self, part: str) -> bytes:
        if not (part.isascii() and part.isprintable()):
            part = part.encode().decode("latin-1").translate(self._characters)
        return array("I", [t.id for t in self._merge(part)]).tobytes()

    def ids(self, text: str | None) -> bytes:
        """The ids of a text; none for a null text."""
        # The separators x1c to x1f are white space for Python alone.
        if SEPARATORS.search(text := text or ""):
            return self._whole(text)
        return b"".join(map(self._word, text.split()))


@lru_cache(1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python worker, which keeps its words from task to task."""
    return WordTokenizer(path)


_waiting: list[threading.Timer] = []


def _forget() -> None:
    word_tokenizer.cache_clear()
    gc.collect()


@contextmanager
def tokenizer_in_use(path: str) -> Iterator[WordTokenizer]:
    """This worker's tokenizer. Its words take some 200 MB, which other steps need when packing is over."""
    while _waiting:
        _waiting.pop().cancel()
    try:
        yield word_tokenizer(path)
    finally:
        _waiting.append(threading.Timer(IDLE, _forget))
        _waiting[-1].daemon = True
        _waiting[-1].start()


def pieces(
    docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY, ids: bool = False
) -> DataFrame:
    """``key, piece, start, length, ids_crc32`` of every document, and its token ``ids`` if asked for.

    Documents end with id 0; those longer than ``capacity`` are cut there.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        with tokenizer_in_use(tokenizer) as words:
            for batch in batches:
                for first in range(0, len(batch), 256):
                    part = batch.slice(first, 256)
                    row, out, held = [], [], []
                    for i, data in enumerate(map(words.ids, part[1].to_pylist())):
                        data += bytes(4)
                        for start in range(0, len(data), 4 * capacity):
                            piece = data[start : start + 4 * capacity]
                            row.append(i)
                            out.append((start // 4 // capacity, start // 4, len(piece) // 4, zlib.crc32(piece)))
                            if ids:
                                held.append(np.frombuffer(piece, dtype="<i4"))
                    number, start, length, crc = np.array(out, dtype=np.int64).reshape(-1, 4).T
                    columns = [part[0].take(pa.array(row, pa.int64())), pa.array(number.astype(np.int32))]
                    columns += [pa.array(start), pa.array(length), pa.array(crc)]
                    if ids:
                        columns.append(pa.array(held, pa.list_(pa.int32())))
                    yield pa.RecordBatch.from_arrays(columns, names)

    kind = docs.schema[key].dataType.simpleString()
    names = ["key", "piece", "start", "length", "ids_crc32", *(["ids"] if ids else [])]
    schema = f"key {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * ids
    return docs.select(key, text).mapInArrow(run, schema).withColumnRenamed("key", key)


def best_filling(room: int, lengths: list[int], left: dict[int, int]) -> list[int]:
    """Lengths, largest first, that fill ``room`` with the least waste found.

    ``lengths`` are the available ones in ascending order, ``left`` their counts.
    """
    best: list[int] = []
    least = room
    below = [0, *accumulate(length * left[length] for length in lengths)]
    effort = EFFORT
    # A branch: the room still open, the pieces so far, and where larger ones end.
    stack = [(room, (), len(lengths))]
    while stack and least and effort:
        open_, taken, end = stack.pop()
        effort -= 1
        if open_ < least:
            least, best = open_, list(taken)
        at = bisect_right(lengths, open_, 0, end)
        if open_ - below[at] >= least:
            continue
        # Push the smaller first pieces first, so that the best fit is tried first.
        for i in range(max(0, at - 8), at):
            length = lengths[i]
            if taken.count(length) < left[length]:
                stack.append((open_ - length, (*taken, length), i + 1))
    return best


def _first_packing(histogram: dict[int, int], capacity: int) -> Iterator[tuple[int, list[int]]]:
    """A packing that takes the best filling for the largest piece left, as often as it can."""
    left = {k: n for k, n in histogram.items() if n}
    lengths = sorted(left)
    while lengths:
        largest = lengths[-1]
        left[largest] -= 1
        filling = [largest, *best_filling(capacity - largest, lengths, left)]
        left[largest] += 1
        times = min(left[k] // filling.count(k) for k in set(filling))
        for k in set(filling):
            left[k] -= times * filling.count(k)
            if not left[k]:
                del left[k]
                lengths.remove(k)
        yield times, filling


def _completions(
    largest: int, capacity: int, lengths: list[int], left: dict[int, int], waste: int, effort: Iterator[int]
) -> Iterator[list[int]]:
    """All ways to fill the sequence of ``largest`` up to at most ``waste``, larger pieces first, that no piece left could improve."""
    stack = [(capacity - largest, (largest,), len(lengths))]
    while stack and next(effort, None) is not None:
        open_, taken, end = stack.pop()
        fits = next((k for k in lengths if k <= open_ and taken.count(k) < left[k]), None)
        if fits is None and open_ <= waste:
            yield list(taken)
        for i in range(bisect_right(lengths, open_, 0, end)):
            if taken.count(lengths[i]) < left[lengths[i]]:
                stack.append((open_ - lengths[i], (*taken, lengths[i]), i + 1))


def _packing_within(histogram: dict[int, int], capacity: int, most: int) -> list[list[int]] | None:
    """A packing into at most ``most`` sequences, or None if there is none or the search did not find it."""
    left = dict(histogram)
    waste = most * capacity - sum(k * n for k, n in left.items())
    done: list[list[int]] = []
    open_branches: list[Iterator[list[int]]] = []
    wasted = [0]
    effort = iter(range(BRANCHES))
    for _ in range(PACKINGS):
        lengths = sorted(k for k, n in left.items() if n)
        if not lengths:
            return done
        # Go down: fill the sequence of the largest piece left.
        open_branches.append(_completions(lengths[-1], capacity, lengths, dict(left), waste - wasted[-1], effort))
        while (filling := next(open_branches[-1], None)) is None:
            # Go back: no filling here stays within the waste allowed.
            open_branches.pop()
            if not open_branches:
                return None
            wasted.pop()
            for k in done.pop():
                left[k] += 1
        done.append(filling)
        wasted.append(wasted[-1] + capacity - sum(filling))
        for k in filling:
            left[k] -= 1
    return None


def _emptiest(packing: Counter[tuple[int, ...]], fullest: int, room: int) -> Counter[tuple[int, ...]]:
    """Sequences with up to ``room`` pieces, the emptiest of each kind in turn, filled up to ``fullest`` at most."""
    kinds, some = sorted((f for f in packing if sum(f) <= fullest), key=sum), Counter()
    while kinds := [f for f in kinds if some[f] < packing[f] and len(f) <= room]:
        for filling in kinds:
            if len(filling) <= room:
                some[filling] += 1
                room -= len(filling)
    return +some


def fillings(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[int]]]:
    """``(times, lengths)``: how to pack ``histogram`` pieces of each length.

    While the packing takes more sequences than the pieces fill, some of the
    emptiest are packed anew into one fewer, and so are all others like them.
    """
    packing = Counter({tuple(filling): times for times, filling in _first_packing(histogram, capacity)})
    least = -(-sum(k * n for k, n in histogram.items()) // capacity)
    # Sequences without waste may help or only make the search longer.
    for together, fullest in product(TOGETHER, (capacity, capacity - 1)):
        while packing.total() > least:
            some = _emptiest(packing, fullest, together)
            lengths = Counter(k for filling in some.elements() for k in filling)
            better = _packing_within(lengths, capacity, some.total() - 1) if some else None
            if better is None:
                break
            times = min(packing[filling] // n for filling, n in some.items())
            for filling, n in some.items():
                packing[filling] -= times * n
            for filling in better:
                packing[tuple(filling)] += times
            packing = +packing
    return [(times, list(filling)) for filling, times in packing.items()]


def pack(cut: DataFrame, key: str = "doc_id", capacity: int = CAPACITY) -> DataFrame:
    """``cut``, the pieces of documents, with ``sequence_id`` and ``offset`` for each.

    ``cut`` is read more than once and should be a written table.
    """
    spark = cut.sparkSession
    bucket = F.pmod(F.xxhash64(key, "piece", "ids_crc32"), F.lit(BUCKETS)).cast("int")
    dealt = cut.withColumn("_bucket", bucket)
    counts = materialize(dealt.groupBy("length", "_bucket").agg(F.count("*").alias("_n")))
    histogram = {r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("_n")).collect()}

    # Runs of sequences with one filling; `first` numbers the pieces of a length.
    runs, used, sequences = [], dict.fromkeys(histogram, 0), 0
    for times, filling in fillings(histogram, capacity):
        offset = 0
        for length in filling:
            runs.append((length, used[length], times, sequences, offset))
            used[length] += times
            offset += length
        sequences += times
    places = spark.createDataFrame(runs, "length long, _first long, _times long, _sequence long, offset long")
    starts = places.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("_first", "_sequence", "offset"))).alias("_runs"))

    # Both lookups have at most capacity * BUCKETS rows.
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    within = Window.partitionBy("length", "_bucket").orderBy(key, "piece", "ids_crc32")
    numbered = dealt.withColumn("_rank", F.row_number().over(within)).join(F.broadcast(bases), ["length", "_bucket"])
    numbered = numbered.withColumn("_number", F.col("_base") + F.col("_rank") - 1).join(F.broadcast(starts), "length")
    run = F.element_at(F.filter("_runs", lambda r: r["_first"] <= F.col("_number")), -1)
    found = numbered.withColumn("_run", run)
    sequence = F.col("_run._sequence") + F.col("_number") - F.col("_run._first")
    return found.select(*cut.columns, sequence.alias("sequence_id"), F.col("_run.offset").alias("offset"))
