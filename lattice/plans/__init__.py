"""Ready-made queries over the city/country and edge tables.

Every query is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs as ``<data_dir>/<table>.parquet`` and returns a lazy result.
Queries with a plain-SQL statement of their result ship it as
``<query>.sql`` next to the module; :func:`reference_sql` returns it.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql(name: str) -> str:
    """The SQL text stating what query ``name`` returns, over tables named as in Parquet."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
