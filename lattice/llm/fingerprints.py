"""MinHash fingerprints of texts, and what they say about edited texts and neighbours.

A text's elements are the hashes of its overlapping byte windows, which also
serve very short texts. Many universal hash functions permute them, and a
fingerprint holds the least value under each, so the share of equal values
estimates the Jaccard similarity of two texts. Everything is vectorised numpy.

``near_pairs`` joins bands of several values in Spark and verifies the
similarity of what meets.

Null and empty texts have one, equal, fingerprint. Repeated rows get equal
fingerprints. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lattice.llm.shingles import mix

#: Bytes in a window, hash functions, and values in a band.
WIDTH, VALUES, BAND = 8, 64, 4
_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(0, 1 << 32, (VALUES, 1), dtype=np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, (VALUES, 1), dtype=np.uint32)


def elements(data: bytes) -> np.ndarray:
    """32-bit hashes of the windows of ``data``; shorter data is one window."""
    codes = np.frombuffer(data.ljust(WIDTH, b"\0"), dtype=np.uint8)
    windows = np.ndarray((len(codes) - WIDTH + 1,), dtype="<u8", buffer=codes, strides=(1,))
    return (mix(windows) >> np.uint64(32)).astype(np.uint32)


def least(data: bytes) -> np.ndarray:
    """The least value of the elements of ``data`` under each hash function."""
    found, best = elements(data), np.full(VALUES, 0xFFFFFFFF, dtype=np.uint32)
    for first in range(0, len(found), 4096):
        np.minimum(best, (found[first : first + 4096] * _FACTORS + _SHIFTS).min(axis=1), out=best)
    return best


def written(values: np.ndarray) -> str:
    """A fingerprint as text: 16 bits of each value."""
    return (values >> np.uint32(16) ^ values & np.uint32(0xFFFF)).astype(">u2").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    return float((a == b).mean())


def _bucket(at: Column, bounds: list[int]) -> Column:
    """How many of the ascending ``bounds`` are at most ``at``, by binary search."""
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    limits = F.array(*map(F.lit, bounds)).cast("array<bigint>")
    fits = lambda n, step: (n + step <= len(bounds)) & (F.get(limits, n + step - 1) <= at)
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda n, step: F.when(fits(n, step), n + step).otherwise(n))


def compare_neighbours(
    docs: DataFrame, key: str = "doc_id", text: str = "text", rows_per_range: int = 2000, most_ranges: int = 1 << 14
) -> DataFrame:
    """Fingerprints of every document, of its edited text, and their likeness.

    The edit replaces the last third of the characters by as many from the
    start of the next document, by descending integer ``key``; the first
    document follows the last one.

    Documents are dealt to ranges of keys. Each range also gets the first
    document of the next, so neighbours meet with a single shuffle. A range holds
    about ``rows_per_range`` documents, or more where that would take over
    ``most_ranges``; they are sorted and read as a stream.
    """
    lowest = -(1 << 63)
    rows = docs.select(F.coalesce(F.col(key), F.lit(lowest)).cast("bigint").alias("at"), F.col(key), text)
    n = min(max(1, rows.count() // rows_per_range), most_ranges)
    cuts = [i / n for i in range(1, n)]
    bounds = sorted({int(q) for q in rows.approxQuantile("at", cuts, 0.1 / n)}) if cuts else []
    dealt = rows.withColumn("range", _bucket(F.col("at"), bounds))
    tops = dict(dealt.groupBy("range").agg(F.max("at")).collect())
    # A range is followed by the next lower one with documents, and the lowest by the highest.
    used = sorted(tops)
    after = {r: used[(i + 1) % len(used)] for i, r in enumerate(used)}
    numbers = range(len(bounds) + 1)
    top = F.array(*[F.lit(tops.get(i)).cast("bigint") for i in numbers])
    gets = F.array(*[F.lit(after.get(i)).cast("int") for i in numbers])
    own = F.struct("range", F.lit(0).alias("tail"))
    copy = F.struct(F.get(gets, "range").alias("range"), F.lit(1).alias("tail"))
    places = F.when(F.get(top, "range") == F.col("at"), F.array(own, copy)).otherwise(F.array(own))
    sent = dealt.select("at", key, text, F.explode(places).alias("p")).select("p.*", "at", key, text)
    order = ["range", "tail", F.desc("at"), F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary"))]
    ranged = sent.repartition("range").sortWithinPartitions(*order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for whole in batches:
            for first in range(0, len(whole), 256):
                batch, out = whole.slice(first, 256), []
                for place, tail, name, t in zip(*(c.to_pylist() for c in batch.columns)):
                    body = t or ""
                    now = (place, tail, name, body, least(body.encode("utf-8", "surrogatepass")))
                    if last and last[0] == place and not last[1]:
                        out.append(described(last, now))
                    last = now
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*out)) or [[]] * 8, kinds)], names)

    def described(one: tuple, following: tuple) -> tuple:
        body, values = one[3:]
        cut = len(body) // 3
        edited = (body[: len(body) - cut] + following[3][:cut]).encode("utf-8", "surrogatepass")
        changed = least(edited)
        near = likeness(values, changed), likeness(values, following[4])
        return (one[2], len(body), hashlib.sha256(edited).hexdigest(), written(values), written(changed), *near)

    names = ["key", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    schema = "key long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return ranged.select("range", "tail", key, text).mapInArrow(run, schema).withColumnRenamed("key", key)


def near_pairs(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """``a, b, similarity`` of documents that share a band and at least ``percent`` per cent of their elements.

    Each document is compared with the first one of its bands, so the pairs of
    a band grow with its documents only; chains of pairs connect the others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [(t.as_py() or "").encode("utf-8", "surrogatepass") for t in batch[1]]
            columns = [batch[0], pa.array([written(least(d)) for d in data])]
            columns.append(pa.array([np.unique(elements(d)).astype(np.int64) for d in data], pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays(columns, ["key", "fingerprint", "elements"])

    sets = docs.select(key, text).mapInArrow(run, f"key {docs.schema[key].dataType.simpleString()}, fingerprint string, elements array<long>")
    size = 4 * BAND
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(VALUES // BAND - 1)),
        lambda i: F.struct(i.alias("i"), F.substring("fingerprint", i * size + 1, F.lit(size)).alias("v")),
    )
    banded = sets.select("key", F.explode(bands).alias("band"))
    firsts = banded.groupBy("band").agg(F.min("key").alias("a"))
    met = banded.join(firsts, "band").where("a < key").select("a", F.col("key").alias("b")).distinct()
    one, other = (sets.select(F.col("key").alias(c), F.col("elements").alias(f"_{c}")) for c in "ab")
    common = F.size(F.array_intersect("_a", "_b"))
    similarity = common / (F.size("_a") + F.size("_b") - common)
    return met.join(one, "a").join(other, "b").select("a", "b", similarity.alias("similarity")).where(F.col("similarity") >= percent / 100)
