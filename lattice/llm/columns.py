"""Column expressions that several document operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs of anything but ASCII white space.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The words of ``text`` in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether ``key``, written as text, falls into one fold of a CRC-32 split; null keys never do."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))


def set_apart(docs: DataFrame, *named: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with neutral names for all columns but ``named``, and the columns that restore the names.

    Working columns can then be added without a clash.
    """
    names = [c if c in named else f"_own_{i}" for i, c in enumerate(docs.columns)]
    return docs.toDF(*names), [F.col(n).alias(c) for n, c in zip(names, docs.columns)]
