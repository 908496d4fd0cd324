"""Language identification with a small convolutional network over bytes.

A window of text passes through filters over two, three and four neighbouring
bytes, the strongest response of each filter is kept, and a softmax layer turns
these into language probabilities. Training runs in numpy on a bounded sample
of labelled windows. A text is judged by all its windows, averaged by length.

Because the input is a byte, a filter is a table of responses. For prediction,
the tables of two neighbouring bytes are added up beforehand, so a position
costs two lookups for all filters at once.

Null texts and texts without a letter are ``und`` with score 0, as is every
text if no language was learned. Repeated rows get equal predictions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
UNKNOWN = "und"

_lower = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def has_letter(text: str) -> bool:
    """Whether ``text`` has a letter; signs for numbers, such as ½ or Ⅷ, are none."""
    return any(map(str.isalpha, text))


def windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased bytes of ``texts`` in rows of ``WINDOW``, zero padded, and the row count of each."""
    data = [t.encode("utf-8", "surrogatepass") for t in texts]
    rows = np.array([max(1, -(-len(d) // WINDOW)) for d in data], dtype=np.int64)
    joined = b"".join(d.ljust(n * WINDOW, b"\0") for d, n in zip(data, rows.tolist()))
    return _lower[np.frombuffer(joined, dtype=np.uint8)].reshape(-1, WINDOW), rows


class ByteNetwork:
    """Filters over bytes, maximum over positions, softmax over ``languages``."""

    def __init__(self, languages: list[str], seed: int = 5):
        rng = np.random.default_rng(seed)
        n = FILTERS * len(WIDTHS)
        self.languages = languages
        self.mask = np.repeat(np.arange(max(WIDTHS))[:, None] < np.array(WIDTHS), FILTERS, axis=1)[:, None, :]
        self.filters = (rng.normal(0, 0.3, (max(WIDTHS), 256, n)) * self.mask).astype(np.float32)
        self.dense = rng.normal(0, 0.1, (n + 1, len(languages))).astype(np.float32)

    @staticmethod
    def _padded(x: np.ndarray) -> np.ndarray:
        return np.pad(x, ((0, 0), (0, max(WIDTHS) - 1)))

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        z = np.maximum(pooled, 0) @ self.dense[:-1] + self.dense[-1]
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    def train(self, x: np.ndarray, y: np.ndarray, steps: int = 300, batch: int = 128, rate: float = 0.01) -> None:
        """Fit to windows ``x`` of languages ``y`` with Adam, in ``steps`` steps."""
        rng = np.random.default_rng(1)
        weights = [self.filters, self.dense]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(x), batch)
            data = self._padded(x[rows])
            response = sum(self.filters[j][data[:, j : j + WINDOW]] for j in range(max(WIDTHS)))
            at = response.argmax(axis=1)
            pooled = np.take_along_axis(response, at[:, None, :], axis=1)[:, 0]
            error = self._softmax(pooled)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            back = (error @ self.dense[:-1].T) * (pooled > 0)
            dense = np.vstack([np.maximum(pooled, 0).T @ error, error.sum(axis=0)])
            filters = np.zeros_like(self.filters)
            for j in range(max(WIDTHS)):
                seen = np.take_along_axis(data, at + j, axis=1)
                np.add.at(filters[j], (seen, np.arange(seen.shape[1])), back)
            for w, g, m, v in zip(weights, (filters * self.mask, dense), first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def predictor(self):
        """A function from windows to language probabilities."""
        a, b, c, d = self.filters
        ahead = (a[:, None] + b).reshape(65536, -1)
        behind = (c[:, None] + d).reshape(65536, -1)

        def predict(x: np.ndarray) -> np.ndarray:
            out = np.empty((len(x), len(self.languages)), dtype=np.float32)
            for first in range(0, len(x), 2048):
                data = self._padded(x[first : first + 2048]).T.astype(np.intp)
                pairs = data[:-1] * 256 + data[1:]
                most = ahead[pairs[0]] + behind[pairs[2]]
                for t in range(1, WINDOW):
                    response = ahead.take(pairs[t], axis=0)
                    response += behind.take(pairs[t + 2], axis=0)
                    np.maximum(most, response, out=most)
                out[first : first + 2048] = self._softmax(most)
            return out

        return predict


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 1200) -> ByteNetwork:
    """A network for the non-null languages of ``labelled``, from about ``per_language`` windows of each."""
    labelled = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return ByteNetwork([])
    share = F.create_map(*[F.lit(v) for k, n in counts.items() for v in (k, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    start = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.char_length("text") - WINDOW, F.lit(1))) + 1
    drawn = labelled.where(draw < share[F.col("lang")]).select("lang", F.substring("text", start, F.lit(WINDOW)))
    rows = drawn.distinct().collect()  # copies of a text are drawn together, and count once
    rows = sorted(tuple(r) for r in rows if has_letter(r[1]))
    network = ByteNetwork(languages)
    if rows:
        x, n = windows([r[1] for r in rows])
        x = x[np.cumsum(n) - n]
        network.train(x, np.array([languages.index(r[0]) for r in rows]))
    return network


def identify(docs: DataFrame, network: ByteNetwork, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, which replace columns of those names."""
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    names = [*kept, "lang_pred", "score"]
    at = kept.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = network.predictor() if network.languages else None
        for whole in batches:
            for first in range(0, len(whole), 512):
                batch = whole.slice(first, 512)
                texts = [t or "" for t in batch[at].to_pylist()]
                told = [bool(network.languages and has_letter(t)) for t in texts]
                language, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
                if any(told):
                    x, rows = windows([t for t, ok in zip(texts, told) if ok])
                    sums = np.add.reduceat(predict(x) * (x > 0).sum(axis=1, keepdims=True), np.cumsum(rows) - rows)
                    share = sums / sums.sum(axis=1, keepdims=True)
                    for i, p in zip(np.flatnonzero(told), share):
                        language[i], score[i] = network.languages[int(p.argmax())], float(p.max())
                yield pa.RecordBatch.from_arrays([*batch.select(kept).columns, pa.array(language), pa.array(score)], names)

    schema = docs.select(kept).schema.add("lang_pred", "string").add("score", "double")
    return docs.select(kept).mapInArrow(run, schema)


def accepted(min_score: float = 0.3) -> Column:
    """Whether the language of an identified document is known well enough to keep it."""
    return (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_score)
