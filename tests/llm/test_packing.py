import os
import random
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lattice.llm import packing
from lattice.llm.packing import WordTokenizer, fillings, pack, pieces
from lattice.operators.storage import materialize
from tests.llm.rows import ODD, prose, table


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_the_tokens_of_whole_texts(spark, vocabulary):
    rows = [(i, t) for i, (_, t) in enumerate(ODD)] + [(50 + i, prose(i, 700 * i)) for i in range(6)]
    encode = Tokenizer.from_file(vocabulary).encode
    found = defaultdict(list)
    for r in pieces(table(spark, rows), vocabulary, capacity=256, ids=True).collect():
        found[r.doc_id].append(r)
    for key, text in rows:
        cut = sorted(found[key], key=lambda r: r.piece)
        assert [i for r in cut for i in r.ids] == [*encode(text or "", add_special_tokens=False).ids, 0]
        assert [r.piece for r in cut] == list(range(len(cut)))
        assert [r.start for r in cut] == [256 * i for i in range(len(cut))]
        assert all(r.length == len(r.ids) == 256 for r in cut[:-1])
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, dtype="<u4").tobytes()) for r in cut)


def check(packed, capacity):
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_every_piece_gets_a_place_of_its_own(spark, vocabulary):
    rows = ODD + [(100 + i, prose(i, 3 + i * 7 % 190)) for i in range(300)]
    cut = materialize(pieces(table(spark, rows), vocabulary, capacity=256))
    packed = pack(cut, capacity=256).collect()
    assert sorted(repr(tuple(r)[:5]) for r in packed) == sorted(repr(tuple(r)) for r in cut.collect())
    used = check(packed, 256)
    assert used <= 1.01 * sum(r.length for r in packed) / 256 + 1
    assert pack(materialize(pieces(table(spark, []), vocabulary))).count() == 0


def test_packing_beats_or_equals_best_fit():
    # First pairs fit exactly; best fit by falling length needs one more sequence.
    for histogram, capacity, most in (({6: 2, 5: 2, 4: 1, 3: 2, 2: 2}, 15, 2 + 1), ({7: 1, 5: 1, 4: 1, 3: 2, 2: 1}, 12, 2)):
        packed = list(fillings(histogram, capacity))
        assert sum(times for times, _ in packed) <= most
        for length, n in histogram.items():
            assert sum(times * filling.count(length) for times, filling in packed) == n


def fewest(lengths, capacity):
    """The least number of sequences, by trying every place for every piece."""
    lengths, best = sorted(lengths, reverse=True), len(lengths)

    def place(i, filled):
        nonlocal best
        if len(filled) < best and i == len(lengths):
            best = len(filled)
        elif len(filled) < best:
            for j, used in enumerate(filled):
                if used + lengths[i] <= capacity:
                    place(i + 1, [*filled[:j], used + lengths[i], *filled[j + 1 :]])
            place(i + 1, [*filled, lengths[i]])

    place(0, [])
    return best


def test_few_pieces_are_packed_as_tightly_as_possible():
    draw = random.Random(1)
    cases = [[51, 66, 35, 57, 55, 42, 18, 62, 34, 23, 28, 18]]
    cases += [[draw.randrange(3, 80) for _ in range(draw.randrange(1, 11))] for _ in range(150)]
    for lengths in cases:
        packed = fillings(Counter(lengths), 100)
        assert Counter(k for times, filling in packed for k in filling * times) == Counter(lengths)
        assert all(sum(filling) <= 100 for _, filling in packed)
        assert sum(times for times, _ in packed) == fewest(lengths, 100)


def test_a_packing_is_improved_however_many_pieces_there_are():
    # The first packing takes over 3 per cent more sequences than needed.
    lengths = [51, 66, 35, 57, 55, 42, 18, 62, 34, 23, 28, 18]
    for times in (1, 30, 1000):
        packed = fillings({k: n * times for k, n in Counter(lengths).items()}, 100)
        held = Counter()
        for n, filling in packed:
            assert sum(filling) <= 100
            held.update({k: n * m for k, m in Counter(filling).items()})
        assert held == {k: n * times for k, n in Counter(lengths).items()}
        assert sum(n for n, _ in packed) <= 1.02 * fewest(lengths, 100) * times


def test_an_idle_worker_forgets_its_words(vocabulary, monkeypatch):
    monkeypatch.setattr(packing, "IDLE", 0.2)
    with packing.tokenizer_in_use(vocabulary) as first:
        pass
    with packing.tokenizer_in_use(vocabulary) as second:
        time.sleep(0.5)
        assert second is first
    time.sleep(1)
    assert packing.word_tokenizer.cache_info().currsize == 0


def test_word_ids_equal_those_of_the_tokenizer(vocabulary):
    encode, own = Tokenizer.from_file(vocabulary).encode, WordTokenizer(vocabulary)
    texts = ["ΣΑΣ ς Σ", "<|endoftext|>a B<|endoftext|>c", "é ́x", "İstanbul ǅ Å", "a\x00b\x7f c\x1cd", "ß½① ²Ⅷ", "don't I'LL we'd"]
    texts += ["日本語" * 3000, "x" * 5000, "​ a​b ﻿", "1234 12a3", "Ａ Ω क़ ﬃ", prose(1, 500).title(), ""]
    for text in texts * 2:
        assert np.frombuffer(own.ids(text), dtype="<u4").tolist() == encode(text, add_special_tokens=False).ids
