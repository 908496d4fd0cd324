"""Report formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def biclique_line(items: Column | str = "items", baskets: Column | str = "baskets") -> Column:
    """Render a biclique as ``{1,3}{a,b,c}``: the item side, then the basket side.

    Both arrays are expected sorted already (items by value, baskets as strings).
    """
    items = F.col(items) if isinstance(items, str) else items
    baskets = F.col(baskets) if isinstance(baskets, str) else baskets
    return F.concat(
        F.lit("{"),
        F.array_join(F.transform(items, lambda x: x.cast("string")), ","),
        F.lit("}{"),
        F.array_join(baskets, ","),
        F.lit("}"),
    )
