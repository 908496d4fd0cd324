"""SentencePiece encoding and decoding in a stream.

With a unigram vocabulary a text is cut into the pieces with the highest total
score, by a Viterbi search. With a merge (BPE) vocabulary scores are ranks:
neighbouring pieces are merged, best rank first, until none fit together.

The search keeps only the stretch in which the cut is still open: no piece is
longer than the longest of the vocabulary, and as soon as all surviving paths
run through one boundary, the ids before it are final and leave the window. So
memory does not grow with the text. Merging fits this search, because a cut is
the merged one exactly if each two neighbours in it are what merging makes of
their joint text; so every boundary has one path. Characters outside the
vocabulary become byte pieces.

Null texts are encoded as empty ones, which have no ids. Repeated rows get equal
ids. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

SPACE = "▁"
#: Words whose ids a task remembers.
REMEMBERED = 1 << 18


class PieceCoder:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        kind = ModelProto.FromString(model.serialized_model_proto()).trainer_spec.model_type
        self.merging = kind == TrainerSpec.BPE
        self.trie: dict[str, tuple[float, int] | None] = {}
        self.byte_ids = [0] * 256
        self.pieces = [b""] * len(model)
        for i in range(len(model)):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.pieces[i] = bytes([int(piece[3:5], 16)])
            elif not model.is_control(i) and not model.is_unknown(i):
                self.pieces[i] = piece.encode()
                for n in range(1, len(piece)):
                    self.trie.setdefault(piece[:n], None)
                self.trie[piece] = (model.get_score(i), i)
        normal = [v for v in self.trie.values() if v]
        self.unknown = min(v[0] for v in normal) - 10
        self.longest = max(map(len, self.trie))
        # Words can be coded by themselves if no piece goes on after white space or a new line.
        apart = not any(SPACE in p.lstrip(SPACE) or ("\n" in p and len(p) > 1) for p in self.trie)
        self.words = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+" if apart else r"(?s).+")
        self.known: dict[str, bytes] = {}
        self.ranks = {p: -v[0] for p, v in self.trie.items() if v}
        self.fit = lru_cache(REMEMBERED)(lambda left, right: self.merged(left + right) == [p for p in (left, right) if p])

    def merged(self, text: str) -> list[str]:
        """``text`` cut by merging neighbours, best rank first and the leftmost of equals."""
        parts, rank, never = list(text), self.ranks.get, float("inf")
        costs = [rank(text[i : i + 2], never) for i in range(len(text) - 1)]
        costs.append(never)
        while (least := min(costs)) < never:
            i = costs.index(least)
            piece = parts[i] = parts[i] + parts.pop(i + 1)
            del costs[i]
            if i:
                costs[i - 1] = rank(parts[i - 1] + piece, never)
            if i + 1 < len(parts):
                costs[i] = rank(piece + parts[i + 1], never)
        return parts

    def stream(self, blocks: Iterable[str]) -> Iterator[int]:
        """The ids of a text that arrives in ``blocks``, each as soon as it is final."""
        window, base, at = "", 0, 0
        # By boundary: score, or the last piece when merging; where that piece begins; its id.
        best = {0: ("" if self.merging else 0.0, 0, -1)}
        reach = 0

        def commit(boundary: int) -> Iterator[int]:
            steps = []
            while boundary > base:
                _, before, piece = best[boundary]
                steps.append((before, boundary, piece))
                boundary = before
            for before, after, piece in reversed(steps):
                if piece >= 0:
                    yield piece
                else:
                    yield from (self.byte_ids[b] for b in window[before - base : after - base].encode("utf-8", "replace"))

        def search(until: int) -> Iterator[int]:
            nonlocal window, base, at, best, reach
            while at < until:
                score, begin = best[at][0], at - base
                single = False
                for n in range(1, self.longest + 1):
                    found = self.trie.get(window[begin : begin + n], 0) if begin + n <= len(window) else 0
                    if found == 0:
                        break
                    reach = max(reach, at + n)
                    if found:
                        single |= n == 1
                        if self.merging:
                            piece = window[begin : begin + n]
                            if self.fit(score, piece):
                                best[at + n] = (piece, at, found[1])
                        elif at + n not in best or score + found[0] > best[at + n][0]:
                            best[at + n] = (score + found[0], at, found[1])
                if self.merging:
                    if not single and self.fit(score, window[begin]):
                        best[at + 1] = (window[begin], at, -1)
                elif not single and (at + 1 not in best or score + self.unknown > best[at + 1][0]):
                    best[at + 1] = (score + self.unknown, at, -1)
                at += 1
                boundary = at if reach <= at else base
                if boundary == base and at - base >= 4 * self.longest and (at - base) % self.longest == 0:
                    open_ = {b for b in best if b >= at}
                    while len(open_) > 1:
                        last = max(open_)
                        open_ = open_ - {last} | {max(best[last][1], base)}
                    boundary = min(open_.pop(), at)
                if boundary > base:
                    yield from commit(boundary)
                    window, base = window[boundary - base :], boundary
                    best = {b: v for b, v in best.items() if b >= base}

        for block in blocks:
            window += block
            yield from search(base + len(window) - self.longest)
        yield from search(base + len(window))
        yield from commit(at)

    def closed(self, word: str) -> list[int]:
        """The ids of a short stretch that no piece leaves, so the window opens and closes with it."""
        if self.merging:
            ids = []
            for piece in self.merged(word):
                if found := self.trie.get(piece):
                    ids.append(found[1])
                else:
                    ids += [self.byte_ids[b] for b in piece.encode("utf-8", "replace")]
            return ids
        trie, n = self.trie, len(word)
        best, back, last = [0.0] + [float("-inf")] * n, [0] * (n + 1), [-1] * (n + 1)
        for begin in range(n):
            score = best[begin]
            if best[begin + 1] < score + self.unknown:
                best[begin + 1], back[begin + 1], last[begin + 1] = score + self.unknown, begin, -1
            for end in range(begin + 1, n + 1):
                found = trie.get(word[begin:end], 0)
                if found == 0:
                    break
                if found and score + found[0] > best[end]:
                    best[end], back[end], last[end] = score + found[0], begin, found[1]
        ids = []
        while n:
            if last[n] >= 0:
                ids.append(last[n])
            else:
                ids += [self.byte_ids[b] for b in reversed(word[back[n] : n].encode("utf-8", "replace"))]
            n = back[n]
        ids.reverse()
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of ``text``."""
        if not text:
            return np.empty(0, dtype=np.int32)
        words = self.words.findall(SPACE + text.replace(" ", SPACE))
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        for word in words:
            if word not in known:
                ids = self.closed(word) if len(word) <= 4 * self.longest else self.stream([word])
                known[word] = array("i", ids).tobytes()
        return np.frombuffer(b"".join([known[w] for w in words]), dtype=np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``."""
        pieces = self.pieces
        text = b"".join([pieces[i] for i in ids]).decode("utf-8", "replace")
        return text.replace(SPACE, " ")[1:]


def encode(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, ids, n_ids, exact`` of every document; ``exact`` tells whether the ids decode to the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PieceCoder(vocabulary)
        for whole in batches:
            for first in range(0, len(whole), 256):
                batch = whole.slice(first, 256)
                texts = batch[1].to_pylist()
                ids = [coder.encode(t) for t in texts]
                exact = [coder.decode(i.tolist()) == (t or "") for i, t in zip(ids, texts)]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                columns = [batch[0], lists, pa.array(np.diff(ends).astype(np.int64)), pa.array(exact)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "ids", "n_ids", "exact"])

    kind = docs.schema[key].dataType.simpleString()
    found = docs.select(key, text).mapInArrow(run, f"key {kind}, ids array<int>, n_ids long, exact boolean")
    return found.withColumnRenamed("key", key)
