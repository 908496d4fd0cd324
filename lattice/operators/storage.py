"""Materialisation of intermediate results that later stages reuse or loop over.

Level-wise mining reuses the deduplicated graph several times and loops over
levels; cutting the lineage there keeps plans short and lets a lost executor
be recovered from the written copy instead of a recomputation from the scan.
Only reliable checkpoints are used, written to the session's checkpoint folder
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str | None:
    """The session's shared checkpoint folder, or None when none is configured."""
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    return spark.conf.get("spark.checkpoint.dir", None) or None


def require_checkpoint_root(spark: SparkSession) -> str:
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError(
            "no checkpoint folder configured: set spark.checkpoint.dir (a folder on shared "
            "storage) or call SparkContext.setCheckpointDir"
        )
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the checkpoint root for this run's own tables."""
    root = require_checkpoint_root(spark).rstrip("/")
    return f"{root}/lattice-{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint folder and read it back.

    The written table cuts the lineage like a reliable checkpoint, but is
    columnar and compressed, and its files split into parallel reads. Without
    a checkpoint folder this is an error.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    df.write.parquet(path)
    # The schema is known: reading it back needs no footer inference.
    return spark.read.schema(df.schema).parquet(path)
