import re
from collections import Counter

from pyspark.sql import functions as F

from lattice.llm import quality
from lattice.llm.quality import RULES, judge, keep_good, order_rules
from tests.llm.rows import ODD, prose, table


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often, inside = Counter(grams), set()
    for i, gram in enumerate(grams):
        if often[gram] > 1:
            inside |= {i, i + 1, i + 2}
    symbols = len(re.findall("[#*$%&|<>]", text))
    base = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside), base


GOOD = [(100 + i, prose(i, 80)) for i in range(20)]
BAD = [
    (201, prose(1, 60) + " #" * 30),
    (202, (prose(2, 12) + "\n") * 6 + prose(3, 100)),
    (203, "12 345 6789 " + " ".join(str(7**i % 99991) for i in range(90))),
    (204, " ".join("ab"[i % 2] * 50 + str(i) for i in range(60))),
    (205, prose(4, 10) * 9),
]


def test_measures_equal_a_plain_count(spark):
    rows = ODD + GOOD + BAD
    found = judge(table(spark, rows)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"
    )
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(repr((k, *measures(t))) for k, t in rows)


def test_clean_documents_stay_with_all_columns(spark):
    docs = table(spark, ODD + GOOD + BAD)
    kept = keep_good(docs)
    assert kept.schema == docs.schema
    assert sorted(map(tuple, kept.collect())) == sorted((*r, "a", 1, 2.0) for r in GOOD)


def test_order_of_rules_changes_no_verdict(spark):
    docs = table(spark, GOOD + BAD)
    assert sorted(r.name for r in order_rules(docs)) == sorted(r.name for r in RULES)
    verdicts = [sorted((r.doc_id, r.kept) for r in judge(docs, rules).collect()) for rules in (RULES, RULES[::-1])]
    assert verdicts[0] == verdicts[1]
    assert keep_good(table(spark, [])).count() == 0


def test_a_measure_waits_for_its_rule(spark, monkeypatch):
    """A document that the first rule rejects never reaches the measure of the second."""
    fails = lambda docs, text: docs.withColumn("n_symbols", F.when(F.col(text).contains("#"), F.raise_error(F.lit("measured"))).otherwise(0).cast("bigint"))
    monkeypatch.setitem(quality.STEPS, "n_symbols", fails)
    monkeypatch.setattr(quality, "order_rules", lambda docs, rules, text: list(rules))
    docs = table(spark, [*GOOD, (1, "# few words")])
    assert keep_good(docs).count() == len(GOOD)
