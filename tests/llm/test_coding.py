"""SentencePiece ids and MinHash fingerprints."""

import hashlib
import os

import pytest
from sentencepiece import SentencePieceProcessor, SentencePieceTrainer

from lattice.llm import fingerprints
from lattice.llm.pieces import SPACE, PieceCoder, encode
from tests.llm.rows import ODD, prose, table


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def unigrams(tmp_path_factory):
    """A small vocabulary whose scores are log-probabilities."""
    start = str(tmp_path_factory.mktemp("vocabulary") / "unigram")
    lines = iter([prose(seed, 60) for seed in range(100)])
    options = {"normalization_rule_name": "identity", "remove_extra_whitespaces": False, "byte_fallback": True}
    SentencePieceTrainer.train(sentence_iterator=lines, model_prefix=start, vocab_size=400, hard_vocab_limit=False, **options)
    return f"{start}.model"


def best_total(coder, text):
    """The highest score of any cut of ``text``, by plain dynamic programming."""
    best = [0.0] + [float("-inf")] * len(text)
    for end in range(1, len(text) + 1):
        best[end] = best[end - 1] + coder.unknown
        for begin in range(max(0, end - coder.longest), end):
            found = coder.trie.get(text[begin:end])
            if found:
                best[end] = max(best[end], best[begin] + found[0])
    return best[-1]


def test_whole_texts_come_back(spark, vocabulary):
    rows = [(i, t) for i, (_, t) in enumerate(ODD)] + [(50, prose(1, 3000)), (51, "  two  blanks "), (52, "漢字かな" * 500)]
    found = {r.doc_id: r for r in encode(table(spark, rows), vocabulary).collect()}
    coder = PieceCoder(vocabulary)
    for key, text in rows:
        assert found[key].exact and found[key].n_ids == len(found[key].ids)
        assert coder.decode(found[key].ids) == (text or "")
    assert encode(table(spark, []), vocabulary).count() == 0


def test_ids_are_those_of_the_library(vocabulary, unigrams):
    texts = ["the house and the garden", "  two   blanks\n\n     x", "x" * 300, "漢字かな é\x00\U0001f600 1234", "in" * 90 + "the" * 40]
    for path in (vocabulary, unigrams):
        coder, library = PieceCoder(path), SentencePieceProcessor(model_file=path)
        for text in texts + [prose(1, 500), prose(2, 200).replace(" ", "")]:
            whole = SPACE + text.replace(" ", SPACE)
            assert coder.encode(text).tolist() == library.encode(text)
            assert list(coder.stream(whole[i : i + 9] for i in range(0, len(whole), 9))) == library.encode(text)


def test_streamed_ids_have_the_best_score(unigrams):
    coder = PieceCoder(unigrams)
    scores = {v[1]: v[0] for v in coder.trie.values() if v}
    for seed in range(5):
        text = SPACE + prose(seed, 60).replace(" ", SPACE)
        blocks = [text[i : i + 7 + seed] for i in range(0, len(text), 7 + seed)]
        ids = list(coder.stream(blocks))
        assert sum(scores[i] for i in ids) == pytest.approx(best_total(coder, text))
        assert "".join(coder.pieces[i].decode() for i in ids) == text


def test_neighbours_and_edits(spark):
    rows = [(i, prose(i, 5 + i * 13 % 90)) for i in range(0, 600, 3)] + [(9001, None), (9002, ""), (9003, "é" * 50), (9004, "abc")]
    found = {r.doc_id: r for r in fingerprints.compare_neighbours(table(spark, rows), rows_per_range=20).collect()}
    order = sorted(rows, reverse=True)
    assert len(found) == len(rows)
    for (key, text), (_, following) in zip(order, order[1:] + order[:1]):
        text, cut = text or "", len(text or "") // 3
        edited = text[: len(text) - cut] + (following or "")[:cut]
        assert found[key].n_chars == len(text)
        assert found[key].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (found[key].fingerprint == found[key].edited_fingerprint) >= (edited == text)
    long = [r for r in found.values() if r.n_chars > 200]
    assert sum(r.near_edited for r in long) / len(long) > 0.35
    assert sum(r.near_next for r in long) / len(long) < 0.15


def test_neighbours_of_odd_tables(spark):
    assert fingerprints.compare_neighbours(table(spark, ODD)).count() == len(ODD)
    assert fingerprints.compare_neighbours(table(spark, [])).count() == 0
    one = fingerprints.compare_neighbours(table(spark, ODD[3:4])).first()
    assert one.near_next == 1


def test_near_pairs_are_verified(spark):
    text = prose(1, 200)
    rows = [(1, text), (2, text + " and a bit"), (3, prose(2, 200)), (4, text), (5, None), (6, "")]
    found = {(r.a, r.b): r.similarity for r in fingerprints.near_pairs(table(spark, rows)).collect()}
    assert set(found) == {(1, 2), (1, 4), (5, 6)} and found[1, 4] == 1 and 0.9 < found[1, 2] < 1
