"""Small document tables, made up for the tests."""

import random

#: Null, empty, blank and very long texts, repeated rows, a null key and odd characters.
ODD = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "one word"),
    (5, "same text here\nsame text here"),
    (5, "same text here\nsame text here"),
    (None, "no key at all but seven words"),
    (7, "x" * 30000),
    (8, "long " * 20000),
    (9, "ÄÖÜ ß \U0001f600 \x1c é \x00 end"),
]

WORDS = [a + b for a in "ba ke lo mi nu pa re so tu vi".split() for b in "lan der mos nik pol rat sen tis vor zem".split()]


def prose(seed: int, n: int) -> str:
    """``n`` words of nonsense."""
    draw = random.Random(seed)
    return " ".join(draw.choices(WORDS, k=n))


def table(spark, rows):
    """``rows`` with columns whose names working columns could have."""
    rows = [(*r, "a", 1, 2.0) for r in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, n_words int, score double")
