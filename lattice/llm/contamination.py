"""Benchmark passages inside documents, found by a prefix-filtered containment join.

An item is looked for by its windows of ten consecutive words; a shorter item is
one window. A window occurs in a document only if all its shingles of five words
do, so the rarest one is enough to find every place where it can occur:

1. count how often each shingle of the windows occurs in the documents, and order
   a window's shingles by that; a window with an absent shingle occurs nowhere;
2. join the documents' shingles with the rarest one of each window;
3. keep the places where the whole window lies inside the document, and compare
   all its words.

Words are runs of digits, letters a to z in either case, and characters beyond
ASCII. Null and empty texts have no words, and items without words occur nowhere.
Repeated documents give repeated results, repeated items count once. Items
without an id mark words but are not listed. Further columns are left out.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lattice.llm.sifting import sift
from lattice.operators.storage import materialize

WINDOW = 10
SHINGLE = 5
#: Windows up to this number are broadcast, at about 200 bytes each; more are joined by a shuffle.
FEW_WINDOWS = 200_000
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_words(text: Column) -> Column:
    """The words of ``text`` in order, with A-Z in lower case and other characters as they are."""
    is_ascii = F.octet_length(text) == F.char_length(text)
    lower = F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), BETWEEN_WORDS), "")


def _shingle(width: int) -> Column:
    """Hash of the ``width`` words from place ``at`` on."""
    return F.xxhash64(*[F.get("words", F.col("at") + j) for j in range(width)])


def _windows(items: DataFrame, item: str, text: str) -> DataFrame:
    """``item, window, size, words`` for each window of each item; ``window`` is its words as one string."""
    words = items.select(F.col(item).cast("string").alias("item"), lower_words(F.col(text)).alias("all"))
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("all") - WINDOW + 1, F.lit(1))))
    windows = words.where(F.size("all") > 0).select("item", "all", starts.alias("start"))
    windows = windows.select("item", F.slice("all", F.col("start"), WINDOW).alias("words")).distinct()
    return windows.select("item", F.array_join("words", " ").alias("window"), F.size("words").alias("size"), "words")


def _shingles(texts: DataFrame, widths: list[int]) -> DataFrame:
    """One row for each place ``at`` of ``words`` and each width, with the ``shingle`` that begins there."""
    last = F.size("words") - min(widths)
    placed = texts.withColumn("at", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))))
    shingles = [F.when(F.col("at") + n <= F.size("words"), _shingle(n)) for n in widths]
    return placed.withColumn("shingle", shingles[0] if len(shingles) == 1 else F.explode(F.array(*shingles)))


def _occurrences(shingles: DataFrame, rarest: DataFrame, few: int) -> DataFrame:
    """``row, start, end, window`` wherever a window of ``rarest`` occurs."""
    if rarest.limit(few + 1).count() <= few:
        met = shingles.withColumn("first", F.lit(0)).join(F.broadcast(rarest), "shingle")
    else:
        # Only the words that a window here could cover are shuffled.
        maybe, _ = sift(shingles, "shingle", rarest.select("shingle"))
        near = maybe.withColumn("first", F.greatest(F.col("at") - WINDOW + 1, F.lit(0)))
        near = near.withColumn("words", F.slice("words", F.col("first") + 1, 2 * WINDOW))
        met = near.join(rarest, "shingle")
    start = F.col("at") - F.col("offset")
    inside = met.withColumn("start", start).where((F.col("start") >= 0) & (F.col("start") + F.col("size") <= F.col("n")))
    own = F.array_join(F.slice("words", F.col("start") - F.col("first") + 1, F.col("size")), " ")
    return inside.where(own == F.col("window")).select("row", "start", (F.col("start") + F.col("size")).alias("end"), "window")


def find_items(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    few_windows: int = FEW_WINDOWS,
) -> DataFrame:
    """``key, n_words, n_hit, items`` for every document.

    ``n_hit`` counts the words inside any occurrence of a window, and ``items``
    lists the ids of the items with such a window as text, in string order.
    """
    windows = materialize(_windows(items, item, item_text))
    by_window = windows.dropDuplicates(["window"])
    own = lambda width: by_window.where(F.least("size", F.lit(SHINGLE)) == width).select("window", "size", "words")
    widths = [n for n in range(1, SHINGLE + 1) if not own(n).isEmpty()] or [SHINGLE]

    # Rows are told apart by id and text: ids can be missing, or shared by different texts.
    row = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("hash"))
    texts = docs.select(row.alias("row"), lower_words(F.col(text)).alias("words"))
    places = _shingles(texts.withColumn("n", F.size("words")), widths)

    wanted = _shingles(own(widths[0]), widths[:1])
    for n in widths[1:]:
        wanted = wanted.union(_shingles(own(n), [n]))
    wanted = materialize(wanted.select("window", "size", F.col("at").alias("offset"), "shingle"))
    maybe, _ = sift(places.select("shingle"), "shingle", wanted.select("shingle"))
    counts = maybe.groupBy("shingle").agg(F.count("*").alias("n_found"))
    ranked = wanted.join(counts, "shingle", "left").groupBy("window", "size").agg(
        F.min(F.struct(F.coalesce("n_found", F.lit(0)).alias("n_found"), "shingle", "offset")).alias("rarest")
    )
    rarest = materialize(ranked.where("rarest.n_found > 0").select("window", "size", "rarest.shingle", "rarest.offset"))
    found = materialize(_occurrences(places, rarest, few_windows))

    before = Window.partitionBy("row").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    hit = found.withColumn("new", F.greatest(F.col("end") - covered, F.lit(0))).groupBy("row")
    hit = hit.agg(F.sum("new").alias("n_hit"))
    named = found.select("row", "window").distinct().join(windows.select("window", "item"), "window")
    named = named.groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"))

    every = docs.select(row.alias("row"), F.size(lower_words(F.col(text))).cast("long").alias("n_words"))
    every = every.join(hit.join(named, "row", "left"), "row", "left")
    nothing = F.array().cast("array<string>")
    return every.select(
        F.col("row.key").alias(key),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", nothing).alias("items"),
    )
