"""Parquet table access by name under a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    Callers select the columns they need right away, so Catalyst prunes the
    Parquet scan to those columns and pushes their filters into it.
    """
    return spark.read.parquet(table_path(data_dir, name))
