import hashlib
import random
import re

import numpy as np
import pytest

from lattice.llm.repetition import find_runs, repetitions, run_report
from tests.llm.rows import ODD, prose, table


def brute_force(words):
    """All runs by their definition: for each period, smallest first, compare word by word."""
    runs = {}
    for q in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - q + 1):
            equal = i + q < len(words) and words[i] == words[i + q]
            if equal and start is None:
                start = i
            if not equal and start is not None:
                if i + q - start >= max(6, 4 * q):
                    runs.setdefault((start, i + q), q)
                start = None
    return sorted((a, b, q) for (a, b), q in runs.items())


def found(texts):
    words = [w for t in texts for w in [*t, None]]
    numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
    coded, ends = np.array([numbers[w] for w in words]), 0
    for i, w in enumerate(words):
        if w is None:
            ends += 1
            coded[i] = -ends
    return find_runs(coded, np.array([len(t) for t in texts]))


def expected(texts):
    out, at = [], 0
    for t in texts:
        out += [(a + at, b + at, q) for a, b, q in brute_force(t)]
        at += len(t) + 1
    return out


def repeated(draw, depth=3):
    """A text with runs inside runs, of all periods."""
    words = [draw.randrange(draw.choice([2, 5, 1000])) for _ in range(draw.randrange(1, 60))]
    for _ in range(depth):
        words += [draw.randrange(50)] * draw.randrange(0, 9)
        low = draw.randrange(len(words))
        block = words[low : low + draw.randrange(1, 120)]
        words += block * draw.randrange(1, 7) + block[: draw.randrange(len(block) + 1)]
        words += [draw.randrange(1000) for _ in range(draw.randrange(4))]
    return words[:3000]


@pytest.mark.parametrize("seed", range(60))
def test_runs_equal_brute_force(seed):
    draw = random.Random(seed)
    texts = [repeated(draw, draw.randrange(1, 5)) for _ in range(4)]
    assert found(texts) == expected(texts)


def test_words_of_one_kind_and_nested_runs():
    texts = [[1] * 700, ([1] * 100 + [2]) * 6, (([3] * 20 + [4]) * 5 + [5, 6]) * 5, [], [1], list(range(400)) * 4]
    assert found(texts) == expected(texts)


def test_very_long_text_takes_no_square_time():
    text = list(range(50_000)) * 4 + [7] * 200_000 + ([1] * 30_000 + [2]) * 5
    assert (0, 200_000, 50_000) in found([text])


def test_documents(spark):
    loop = "go round and " * 5
    rows = [*ODD, (20, f"start {loop}end"), (21, f"start x {loop}" * 1), (22, prose(1, 300))]
    got = repetitions(table(spark, rows))
    assert got.columns == ["doc_id", "runs", "collapsed"]
    by_id = {r.doc_id: r for r in got.collect()}
    assert got.count() == len(rows)
    assert [tuple(r) for r in by_id[20].runs] == [(1, 15, 3)]
    assert by_id[20].collapsed == "start go round and end"
    assert [tuple(r) for r in by_id[8].runs] == [(0, 20000, 1)] and by_id[8].collapsed == "long"
    for key, text in rows:
        if key in (1, 2, 3, 22):
            assert not by_id[key].runs
            assert by_id[key].collapsed == " ".join(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def test_report(spark):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = [(1, "a " * 8 + "x y " * 4 + "z"), (2, None)]
    got = {r.doc_id: tuple(r)[1:] for r in run_report(repetitions(table(spark, rows))).collect()}
    assert got[1] == (2, 0, 8, 1, 8000, digest("0,8,1\n8,8,2\n"), digest("a x y z"))
    assert got[2] == (0, None, None, None, None, digest(""), digest(""))
    assert run_report(repetitions(table(spark, []))).count() == 0
