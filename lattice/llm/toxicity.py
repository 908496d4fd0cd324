"""Toxicity scores from a learned lexicon, matched in spite of misspellings.

The lexicon holds words, and word beginnings, that labelled toxic texts show far
more often than others. Its trie is intersected with Levenshtein automata of
distance one into a single deterministic automaton, so one pass over a text
finds all its terms, misspelled ones included. Beginnings must match exactly.

A match whose context window shows it inside quotation marks counts for another
share than a plain one, as reported speech is rarely abuse; the share is the one
that explains the labels best. A logistic model turns the matches of a text into
a score. Only term counts and match features of the labelled sample are gathered,
never its texts.

Null and empty texts are scored like texts without matches. Repeated rows get
equal scores. Without labels of both kinds every score is 0.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lattice.operators.storage import materialize

#: Characters looked at before and after a match.
CONTEXT = 60
#: What a quoted match may count; the first is taken where the labels show no difference.
QUOTED = (0.3, 0.0, 0.1, 0.5, 0.7, 1.0)
OPENING, CLOSING = re.compile("[\"“„«][^\"”“»\n]*$"), re.compile("^[^\"“„«\n]*[\"”“»]")
WORD = re.compile(r"[^\W_](?:[\w!@$*'-]*[^\W_])?")
STEMS = (5, 6, 7)


def lexicon(sample: DataFrame, good: int, bad: int, terms: int = 80) -> dict[tuple[str, bool], float]:
    """Weights of at most ``terms`` words and as many word beginnings, keyed by text and whether it is a beginning.

    ``sample`` holds the ``text`` and ``toxic`` of ``good`` and ``bad`` documents.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            for text, label in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                words = {w.lower() for w in WORD.findall(text) if len(w) > 3}
                seen.update((w, False, label) for w in words)
                seen.update((w, True, label) for w in {w[:n] for w in words for n in STEMS if len(w) > n})
            rows = [{"term": t, "stem": stem, "toxic": label, "n": n} for (t, stem, label), n in seen.items()]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))

    kinds = [("term", pa.string()), ("stem", pa.bool_()), ("toxic", pa.int32()), ("n", pa.int64())]
    counts = sample.select("text", "toxic").mapInArrow(count, "term string, stem boolean, toxic int, n long")
    of = lambda label: F.sum(F.when(F.col("toxic") == label, F.col("n")).otherwise(0))
    seen = counts.groupBy("term", "stem").agg(of(1).alias("bad"), of(0).alias("good"))
    odds = (F.col("bad") + 0.5) / (bad + 1) / ((F.col("good") + 0.5) / (good + 1))
    telling = seen.withColumn("odds", odds).where((F.col("bad") >= max(4, bad / 200)) & (F.col("odds") >= 6))
    telling = materialize(telling.withColumn("weight", F.ln("odds")))
    best: dict[tuple[str, bool], float] = {}
    for stem in (False, True):
        ranked = telling.where(F.col("stem") == stem).orderBy(F.desc(F.col("bad") * F.col("weight")), "term")
        best |= {(r.term, stem): r.weight for r in ranked.limit(terms).collect()}
    return best


class Automaton:
    """The terms' trie intersected with Levenshtein automata, as one transition table.

    State 0 is dead and state 1 the start. ``term`` gives the accepted term of a
    state when a word ends there, or -1. Character class 0 ends words.
    """

    def __init__(self, terms: list[tuple[str, bool]]):
        children: list[dict[str, int]] = [{}]
        whole, stems = {}, {}
        for number, (term, stem) in enumerate(terms):
            at = 0
            for c in term + ("\0" if stem else ""):  # beginnings have branches of their own
                if c not in children[at]:
                    children[at][c] = len(children)
                    children.append({})
                at = children[at][c]
            (stems if stem else whole)[at] = number
        letters = sorted({c for term, _ in terms for c in term})
        self.classes = np.zeros(0x10000, dtype=np.uint8)
        word = [c for c in range(0x10000) if not 0xD800 <= c < 0xE000 and (chr(c).isalnum() or chr(c) in "!@$*'-")]
        self.classes[word] = 1
        for i, c in enumerate(letters, 2):
            self.classes[[ord(x) for x in {c, c.upper()} if len(x) == 1]] = i

        def step(state: frozenset, c: str) -> frozenset:
            out = set()
            for at, edits in state:
                if at < 0:  # a beginning was matched; the rest is free
                    out.add((at, edits))
                    continue
                if c in children[at]:
                    out.add((children[at][c], edits))
                if not edits:
                    out.add((at, 1))
                    for other, child in children[at].items():
                        if other != "\0":
                            out.add((child, 1))
                            if c in children[child]:
                                out.add((children[child][c], 1))
            for at, edits in list(out):
                if at >= 0 and not edits and "\0" in children[at]:
                    out.add((-1 - stems[children[at]["\0"]], 0))
            return frozenset(out)

        def accepted(state: frozenset) -> int:
            near = [whole[at] for at, _ in state if at in whole and len(terms[whole[at]][0]) > 4]
            near += [whole[at] for at, edits in state if at in whole and not edits]
            near += [whole[u] for at, e in state if at >= 0 and not e for u in children[at].values() if u in whole]
            near += [-1 - at for at, _ in state if at < 0]
            return min(near, default=-1)

        start = frozenset({(0, 0)})
        numbers, rows, queue, self.term = {frozenset(): 0, start: 1}, [[0] * (len(letters) + 2)], [start], [-1, -1]
        for state in queue:
            row = [0]
            for c in ["", *letters]:
                after = step(state, c)
                if after not in numbers:
                    numbers[after] = len(numbers)
                    queue.append(after)
                    self.term.append(accepted(after))
                row.append(numbers[after])
            rows.append(row)
        self.next = np.array(rows, dtype=np.int32)
        self.term = np.array(self.term)

    def matches(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Where words that match begin, and the terms they match."""
        codes = np.frombuffer((text + "\n").encode("utf-32-le", "surrogatepass"), dtype="<u4")
        kinds = self.classes[np.minimum(codes, 0xFFFF)]
        inside = kinds > 0
        at = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
        starts, state = at, np.ones(len(at), dtype=np.int32)
        where, terms = [], []
        while len(at):
            kind = kinds[at]
            term = np.where(kind == 0, self.term[state], -1)
            where.append(starts[term >= 0])
            terms.append(term[term >= 0])
            state = self.next[state, kind]
            alive = state > 0
            at, starts, state = at[alive] + 1, starts[alive], state[alive]
        return (np.concatenate(where), np.concatenate(terms)) if where else (at, at)


class ToxicityModel:
    """Lexicon, automaton and logistic weights; without a fit every score is 0."""

    def __init__(self, weights: dict[tuple[str, bool], float]):
        self.automaton = Automaton(list(weights))
        self.values = np.array([*weights.values(), 0.0])
        self.quoted, self.scale, self.model = QUOTED[0], None, None

    def fit(self, tried: list[np.ndarray], toxic: np.ndarray) -> None:
        """Learn from the features under each share of ``QUOTED``, and keep the share that fits best."""
        least = math.inf
        for share, x in zip(QUOTED, tried):
            scale = np.abs(x).max(axis=0) + 1e-9
            x, model = x / scale, np.zeros(x.shape[1])
            for _ in range(30):  # Newton's method for the regularised likelihood
                p = 1 / (1 + np.exp(-x @ model))
                slope = x.T @ (p - toxic) + 0.1 * model
                model -= np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + 0.1 * np.eye(len(slope)), slope)
            z = x @ model
            loss = (np.logaddexp(0, z) - toxic * z).sum() + 0.05 * model @ model
            if loss < least - 1e-6:
                least, self.quoted, self.scale, self.model = loss, share, scale, model

    def matches(self, text: str) -> list[tuple[int, bool]]:
        """The terms found in ``text``, and whether each stands in quotation marks."""
        found = []
        for at, term in zip(*(a.tolist() for a in self.automaton.matches(text))):
            quoted = OPENING.search(text[max(0, at - CONTEXT) : at]) and CLOSING.search(text[at : at + CONTEXT])
            found.append((term, bool(quoted)))
        return found

    def features(self, matches: list[tuple[int, bool]], length: int, share: float) -> list[float]:
        """What ``matches`` in a text of ``length`` say if quoted ones count for ``share``."""
        best: dict[int, float] = {}
        total = 0.0
        for term, quoted in matches:
            value = self.values[term] * (share if quoted else 1)
            best[term] = max(best.get(term, 0.0), value)
            total += value
        top = sorted(best.values(), reverse=True)
        density = total / (length / 100 + 5)
        return [1.0, sum(top), top[0] if top else 0.0, math.log1p(total), density, math.sqrt(density)]

    def score(self, text: str | None) -> float:
        """How likely ``text`` is labelled toxic."""
        if self.model is None:
            return 0.0
        body = text or ""
        z = float(np.array(self.features(self.matches(body), len(body), self.quoted)) / self.scale @ self.model)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def learn(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", per_label: int = 3000
) -> ToxicityModel:
    """A model from about ``per_label`` documents of each label; ``labels`` holds ``key`` and ``toxic``."""
    labels = labels.select(key, F.col("toxic").cast("int").alias("toxic")).where("toxic IN (0, 1)")
    counts = {r[0]: r[1] for r in labels.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, per_label / counts.get(1, 1)).otherwise(per_label / counts.get(0, 1))
    drawn = labels.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < share * (1 << 20))
    bodies = docs.select(key, F.col(text).alias("text")).dropna()
    sample = materialize(bodies.join(F.broadcast(drawn), key).select("text", "toxic"))
    seen = {r[0]: r[1] for r in sample.groupBy("toxic").count().collect()}
    if len(seen) < 2:
        return ToxicityModel({})
    model = ToxicityModel(lexicon(sample, seen[0], seen[1]))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(model.matches(t), len(t)) for t in batch[0].to_pylist()]
            values = [[v for share in QUOTED for v in model.features(m, n, share)] for m, n in found]
            yield pa.RecordBatch.from_arrays([batch[1], pa.array(values, pa.list_(pa.float64()))], ["toxic", "features"])

    rows = sorted(map(tuple, sample.mapInArrow(describe, "toxic int, features array<double>").collect()))
    features = np.array([r[1] for r in rows])
    model.fit(np.split(features, len(QUOTED), axis=1), np.array([r[0] for r in rows]))
    return model


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with ``score`` and ``predicted``, which replace columns of those names."""
    kept = [c for c in docs.columns if c not in (text, "score", "predicted")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([model.score(t.as_py()) for t in batch[text]], dtype=np.float64)
            columns = [*batch.select(kept).columns, pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "score", "predicted"])

    schema = docs.select(kept).schema.add("score", "double").add("predicted", "integer")
    return docs.select(*kept, text).mapInArrow(run, schema)
