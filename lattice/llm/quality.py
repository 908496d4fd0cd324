"""Rule-based document quality as a short-circuit cascade.

The text measures are column expressions. Rules that use them are ordered by a
trial on a small sample: a rule that rejects many documents for little time, its
measures included, runs first. A document that one rule rejects is not looked at
by the next, and ``keep_good`` takes a measure only of documents that reach a
rule which needs it. The order changes the work done, never which documents are kept.

Null and empty texts have no words and are rejected as short. Rows are judged
one by one, so repeated rows get equal verdicts and an empty table gives none.
"""

from __future__ import annotations

import re
import time
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lattice.llm.columns import set_apart, words_of
from lattice.operators.storage import materialize

SYMBOLS = "[#*$%&|<>]"

#: Names of the columns that ``with_measures`` adds.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A named SQL condition over a document's columns and measures, true for documents to reject."""

    name: str
    rejects: str


#: Limits lie far outside what ordinary prose shows.
RULES = (
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("copied_lines", "2 * n_dup_lines > n_lines"),
    Rule("word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
    Rule("few_letters", r"2 * regexp_count(text, '[\\p{L}\\p{M}]') < word_chars"),
)
#: Short documents and those that mostly repeat themselves.
BASE_RULES = (Rule("short", "n_words < 50"), Rule("repetition", "100 * n_repeat_words > 50 * n_words"))


def _covered(starts: Column, width: int) -> Column:
    """How many positions the windows of ``width`` at the ascending ``starts`` cover."""
    zero = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("end"))
    return F.aggregate(
        starts,
        zero,
        lambda acc, at: F.struct(
            (acc["n"] + at + width - F.greatest(at, acc["end"])).alias("n"), (at + width).alias("end")
        ),
        lambda acc: acc["n"],
    )


def _count_words(docs: DataFrame, text: str) -> DataFrame:
    counts = {
        "n_words": F.size("_words").cast("bigint"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("bigint"),
    }
    return docs.withColumn("_words", words_of(F.col(text))).withColumns(counts)


def _count_symbols(docs: DataFrame, text: str) -> DataFrame:
    found = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(SYMBOLS))
    return docs.withColumn("n_symbols", found.cast("bigint"))


def _count_lines(docs: DataFrame, text: str) -> DataFrame:
    """Lines with a word, and those of them that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = {
        "n_lines": F.size("_lines").cast("bigint"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
    }
    return docs.withColumn("_lines", lines).withColumns(counts).drop("_lines")


def _count_repeats(docs: DataFrame, text: str) -> DataFrame:
    """Words in three-word windows that occur twice or more in the text.

    Windows are compared by 64-bit hashes, and only texts with equal hashes are sorted.
    """
    n = F.size("_words")
    windows = F.when(
        n >= 3,
        F.transform(
            F.sequence(F.lit(0), n - 3),
            lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)),
        ),
    )
    repeats = F.size("_windows") > F.size(F.array_distinct("_windows"))
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    found = docs.withColumn("_windows", windows).withColumn("_placed", F.when(repeats, placed))
    again = F.filter(
        "_placed",
        lambda w, k: (w["h"] == F.get("_placed", k - 1)["h"]) | (w["h"] == F.get("_placed", k + 1)["h"]),
    )
    starts = F.sort_array(F.transform(again, lambda w: w["i"]))
    covered = F.coalesce(_covered(starts, 3), F.lit(0).cast("bigint"))
    return found.withColumn("n_repeat_words", covered).drop("_windows", "_placed")


#: The step that takes each measure. Repeats are counted in the words of the first step.
STEPS = {
    "n_words": _count_words,
    "word_chars": _count_words,
    "n_symbols": _count_symbols,
    "n_lines": _count_lines,
    "n_dup_lines": _count_lines,
    "n_repeat_words": _count_repeats,
}


def _measured(docs: DataFrame, text: str, wanted: Iterable[str]) -> DataFrame:
    """``docs``, whose own columns are set apart, with the ``wanted`` measures that it lacks."""
    for name in wanted:
        if name not in docs.columns:
            if STEPS[name] is _count_repeats and "_words" not in docs.columns:
                docs = _count_words(docs, text)
            docs = STEPS[name](docs, text)
    return docs


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns ``MEASURES`` to ``docs``, replacing columns of those names."""
    docs, own = set_apart(docs.drop(*(c for c in MEASURES if c != text)), text)
    return _measured(docs, text, MEASURES).select(*own, *MEASURES)


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", sample_rows: int = 2000) -> list[Rule]:
    """``rules`` by falling rejections per second, as seen on about ``sample_rows`` rows of ``docs``."""
    total = docs.count()
    if not total:
        return list(rules)
    # Of the measures, Spark takes only those that a trial's condition names.
    sample = with_measures(materialize(docs.select(text).sample(min(1.0, sample_rows / total), seed=7)), text)

    def trial(condition: str) -> tuple[float, int]:
        began = time.perf_counter()
        hits = sample.agg(F.count_if(F.expr(condition))).first()[0]
        return time.perf_counter() - began, hits

    idle, _ = trial("false")
    rate = {}
    for rule in rules:
        seconds, hits = trial(rule.rejects)
        rate[rule.name] = hits / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda r: -rate[r.name])


def rejected_by(rules: Sequence[Rule]) -> Column:
    """The first rule of ``rules`` that rejects the row, or null; later rules are then not evaluated."""
    return reduce(
        lambda rest, rule: F.when(F.expr(rule.rejects), F.lit(rule.name)).otherwise(rest),
        reversed(rules),
        F.lit(None).cast("string"),
    )


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """``docs`` with the measures, ``base_failed`` and ``kept``.

    Documents that are short or mostly repetition fail at once; the ordered
    ``rules`` decide on the others.
    """
    ordered = order_rules(docs, rules, text)
    measured = with_measures(docs, text).withColumn("base_failed", rejected_by(BASE_RULES).isNotNull())
    return measured.withColumn("kept", F.when(F.col("base_failed"), False).otherwise(rejected_by(ordered).isNull()))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """The documents that ``judge`` keeps, with their own columns only."""
    docs, own = set_apart(docs, text)
    for rule in order_rules(docs, (*BASE_RULES, *rules), text):
        docs = _measured(docs, text, [m for m in MEASURES if re.search(rf"\b{m}\b", rule.rejects)])
        # A row number in the condition keeps the optimiser from moving the filter
        # below the measures, where it would repeat their work for every word.
        passes = ~F.coalesce(F.expr(rule.rejects), F.lit(False)) & (F.col("_row") >= 0)
        docs = docs.withColumn("_row", F.monotonically_increasing_id()).where(passes).drop("_row")
    return docs.select(own)
