"""Log-probabilities of texts under a log-bilinear neural language model.

The next word is predicted from the two before it: their vectors, weighted by
position, are added and compared with the vector of each candidate (Mnih and
Hinton, ICML 2007). Training is by noise-contrastive estimation in numpy. Every
task learns from its share of the documents, and the weights are averaged, so
all training documents take part, half of them in each of two rounds.

The model knows the most frequent words. All others form classes by their
ending, which tells much about grammar and language. Within a class a word has
its smoothed share of the corpus counts, and one share is left for all words
never seen. One matrix product gives the normalising sums
of all contexts, after which scoring a token is a lookup.

Words are runs of anything but ASCII white space, with A-Z in lower case. Each
text ends with an end token, so null and empty texts have one token. Repeated
rows get equal scores. An empty table gives an empty result.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lattice.operators.storage import materialize

END = b""
#: Words with vectors of their own, classes of other words, and words whose counts
#: every task holds. The latter are at most ``LONGEST`` bytes long, which bounds what is sent out.
CLASSES, ENDINGS, HELD, LONGEST = 900, 100, 1 << 17, 64
#: A task takes at least ``STEPS`` steps, however few texts it has.
SIZE, NOISE, BATCH, STEPS = 16, 64, 2048, 80


def tokens(text: str | None) -> list[bytes]:
    """The words of ``text`` and the end token."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def ending(word: bytes) -> int:
    """The class of a word without a vector of its own."""
    return zlib.crc32(word[-2:]) % ENDINGS


def count_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, n``: how often each token occurs in ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def counted() -> pa.RecordBatch:
            columns = [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        for batch in batches:
            for t in batch[0]:
                counts.update(tokens(t.as_py()))
                if len(counts) > 1 << 18:
                    yield counted()
                    counts.clear()
        yield counted()

    return docs.select(text).mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def common_words(counts: DataFrame, most: int) -> list[tuple[bytes, int]]:
    """About ``most`` of the most frequent words of ``word, n``, by falling count; the end token is always there.

    A histogram of the counts shows from which count on words belong to them, so no
    task has to send a list of its own. Of the words at that count a hash picks
    as many as there is room for.
    """
    counts = counts.withColumn("level", F.floor(16 * F.log2("n")))
    room, level, share = most, -1, 0.0
    for at, words in counts.groupBy("level").agg(F.count("*")).orderBy(F.desc("level")).collect():
        if words > room:
            level, share = at, room / words
            break
        room -= words
    drawn = F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < int(share * (1 << 20))
    chosen = (F.col("level") > level) | ((F.col("level") == level) & drawn) | (F.octet_length("word") == len(END))
    found = [(bytes(r.word), r.n) for r in counts.where(chosen).select("word", "n").collect()]
    return sorted(found, key=lambda w: (-w[1], w[0]))


class LogBilinear:
    """Vectors for ``n`` word classes and one more, numbered ``n``, that only starts texts."""

    def __init__(self, counts: np.ndarray, seed: int = 2):
        rng = np.random.default_rng(seed)
        self.n = len(counts)
        self.share = (counts + 0.5) / (counts + 0.5).sum()
        self.context = rng.normal(0, 0.1, (self.n + 1, SIZE))
        self.target = rng.normal(0, 0.1, (self.n + 1, SIZE))
        self.bias = np.append(np.log(self.share), 0.0)
        self.position = np.ones((2, SIZE))

    def rows(self) -> np.ndarray:
        """All weights as equal rows: one per class, and the position weights last."""
        own = np.hstack([self.context, self.target, self.bias[:, None]])
        return np.vstack([own, np.append(self.position.ravel(), 0.0)])

    def take_rows(self, rows: np.ndarray) -> None:
        self.context, self.target = rows[:-1, :SIZE].copy(), rows[:-1, SIZE:-1].copy()
        self.bias, self.position = rows[:-1, -1].copy(), rows[-1, :-1].reshape(2, SIZE).copy()

    def train(self, grams: np.ndarray, times: np.ndarray, rate: float) -> None:
        """Learn from ``grams`` (second to last word, last word, next word) seen ``times`` often."""
        rng = np.random.default_rng(len(grams))
        passes = math.ceil(STEPS * BATCH / max(len(grams), BATCH))
        order = np.concatenate([rng.permutation(len(grams)) for _ in range(passes)])
        weights = [w.astype(np.float32) for w in (self.context, self.target, self.bias, self.position)]
        self.context, self.target, self.bias, self.position = weights
        past = [np.full_like(w, 1e-6) for w in weights]
        log_noise = np.log(NOISE * self.share).astype(np.float32)
        for first in range(0, len(order), BATCH):
            step = np.float32(rate * (1 - first / len(order)))
            rows = order[first : first + BATCH]
            before = grams[rows, 1], grams[rows, 0]
            word, weight = grams[rows, 2], (times[rows] / times[rows].sum()).astype(np.float32)
            noise = rng.choice(self.n, NOISE, p=self.share)
            hidden = sum(self.position[i] * self.context[h] for i, h in enumerate(before))
            real = np.einsum("ij,ij->i", hidden, self.target[word]) + self.bias[word] - log_noise[word]
            fake = hidden @ self.target[noise].T + self.bias[noise] - log_noise[noise]
            up = weight / (1 + np.exp(np.clip(real, -30, 30)))
            down = -weight[:, None] / (1 + np.exp(-np.clip(fake, -30, 30)))
            back = up[:, None] * self.target[word] + down @ self.target[noise]
            grads = [np.zeros_like(w) for w in weights]
            for i, h in enumerate(before):
                np.add.at(grads[0], h, back * self.position[i])
                grads[3][i] = (back * self.context[h]).sum(axis=0)
            np.add.at(grads[1], word, up[:, None] * hidden)
            np.add.at(grads[1], noise, down.T @ hidden)
            grads[2] += np.bincount(word, up, self.n + 1) + np.bincount(noise, down.sum(axis=0), self.n + 1)
            for w, g, p in zip(weights, grads, past):
                p += g * g
                w += step * g / np.sqrt(p)

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Log-probability parts of (last word, next word) and (second to last word, next word), and of both contexts.

        The first is ``near``, ``far`` stacked; the second holds the logarithms of the normalising sums.
        """
        near = (self.context * self.position[0]) @ self.target[:-1].T + self.bias[:-1]
        far = (self.context * self.position[1]) @ self.target[:-1].T
        tops = near.max(axis=1, keepdims=True), far.max(axis=1, keepdims=True)
        total = np.log(np.exp(near - tops[0]) @ np.exp(far - tops[1]).T) + tops[0] + tops[1].T
        return np.stack([near, far]).astype(np.float32), total.astype(np.float32)


def _contexts(ids: np.ndarray, start: int) -> np.ndarray:
    """Rows of second to last, last and next class for every position."""
    padded = np.concatenate(([start, start], ids))
    return np.stack([padded[:-2], padded[1:-1], ids], axis=1)


def fit(docs: DataFrame, number: dict[bytes, int], counts: np.ndarray, text: str = "text", rounds: int = 2) -> LogBilinear:
    """A model of all ``docs``; ``number`` holds the words with a class of their own, ``counts`` all classes."""
    model = LogBilinear(counts)
    rate = 0.1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, seen = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        for batch in batches:
            parts = [keys]
            for t in batch[0]:
                ids = np.array([number[w] if w in number else len(number) + ending(w) for w in tokens(t.as_py())])
                parts.append(_contexts(ids, model.n) @ np.array([1 << 20, 1 << 10, 1]))
            old = len(keys)
            keys, place = np.unique(np.concatenate(parts), return_inverse=True)
            seen = np.bincount(place, np.concatenate([seen, np.ones(len(place) - old)]))
        if len(keys):
            model.train(np.stack([keys >> 20, keys >> 10 & 1023, keys & 1023], axis=1), seen, rate)
            rows = model.rows()
            columns = [pa.array(np.arange(len(rows))), pa.array(np.full(len(rows), seen.sum())), pa.array(list(rows))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "weight", "v"])

    for turn in range(rounds):
        share = docs.where(F.pmod(F.xxhash64(text), F.lit(rounds)) == turn).select(text)
        trained = share.mapInArrow(run, "row long, weight double, v array<double>")
        means = [F.sum(F.get("v", F.lit(i)) * F.col("weight")) / F.sum("weight") for i in range(2 * SIZE + 1)]
        rows = trained.groupBy("row").agg(F.array(*means)).orderBy("row").collect()
        if rows:
            model.take_rows(np.array([r[1] for r in rows]))
        rate *= 0.4
    return model


def score(docs: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of ``docs`` under counts and model of ``training``.

    Returns ``key, n_tokens, n_known, train_tokens, base_score, score``. Both
    scores are log10 probabilities of whole texts: ``base_score`` with
    add-one smoothed counts alone, ``score`` by the model.
    """
    counts = materialize(count_tokens(training, text))
    all_tokens, all_words = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
    common = common_words(counts.where(F.octet_length("word") <= LONGEST), HELD)
    held = {r[0]: i for i, r in enumerate(common)}
    held_counts = np.array([r[1] for r in common], dtype=np.int64)
    classes = min(CLASSES, len(common))
    number = {w: i for w, i in held.items() if i < classes}
    # Tokens and distinct words of each ending, without the words that have classes of their own.
    others = np.zeros((ENDINGS, 2), dtype=np.int64)
    endings = counts.groupBy((F.crc32(F.substring("word", -2, 2)) % ENDINGS).cast("int")).agg(F.sum("n"), F.count("*"))
    for at, n, words in endings.collect():
        others[at] = n, words
    for word, i in number.items():
        others[ending(word)] -= held_counts[i], 1
    model = fit(training, number, np.append(held_counts[:classes], others[:, 0]), text)
    parts, totals = model.tables()
    logs = np.append(np.log10(held_counts + 1), 0.0)
    base_unit = float(np.log10(all_tokens + all_words + 1))
    other_unit = np.log10(others.sum(axis=1) + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), 512):
                batch = whole.slice(first, 512)
                found, rare = [], []
                for t in batch[2]:
                    words = tokens(t.as_py())
                    at = np.array([held.get(w, -1) for w in words])
                    rare.append(list(Counter(words[i] for i in np.flatnonzero(at < 0)).items()))
                    ends = [ending(w) if i < 0 or i >= classes else 0 for w, i in zip(words, at.tolist())]
                    outside = (at < 0) | (at >= classes)
                    ids = np.where(outside, classes + np.array(ends), at)
                    far, near, word = _contexts(ids, model.n).T
                    likely = parts[0][near, word] + parts[1][far, word] - totals[near, far]
                    inner = (logs[at] - other_unit[ends])[outside].sum()
                    base = logs[at].sum() - len(at) * base_unit
                    found.append((len(at), (at >= 0).sum(), base, likely.sum(dtype=np.float64) / np.log(10) + inner))
                n, known, base, own = zip(*found)
                columns = [*batch.columns[:2], pa.array(n, pa.int64()), pa.array(known, pa.int64())]
                columns += [pa.array(base, pa.float64()), pa.array(own, pa.float64()), pa.array(rare, pa.map_(pa.binary(), pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["_row", "key", "n_tokens", "n_known", "base_score", "score", "rare"]
    kind = docs.schema[key].dataType.simpleString()
    schema = f"_row long, key {kind}, n_tokens long, n_known long, base_score double, score double, rare map<binary,long>"
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), key, text)
    scored = materialize(rows.mapInArrow(run, schema))

    # Rare words get their counts by a join; no single one is frequent.
    rare = scored.select("_row", F.explode("rare").alias("word", "times")).join(counts, "word")
    gained = F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("_gained")
    rare = rare.groupBy("_row").agg(gained, F.sum("times").alias("_known"))
    full = scored.drop("rare").join(rare, "_row", "left").fillna(0, ["_gained", "_known"])
    return full.select(
        F.col("key").alias(key),
        "n_tokens",
        (F.col("n_known") + F.col("_known")).alias("n_known"),
        F.lit(all_tokens).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + F.col("_gained")).alias("base_score"),
        (F.col("score") + F.col("_gained")).alias("score"),
    )
