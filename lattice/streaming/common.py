"""Stream sources, idempotent per-batch publishing and change-log reads."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def stream_parquet(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files appearing under ``path``.

    ``path`` may be a folder that new files land in, or a single file (read as a
    one-file glob, since a stream source lists a folder). The schema is taken
    from the files present now.
    """
    schema = spark.read.parquet(path).schema
    source = path
    if path.endswith(".parquet"):
        # A glob matching exactly this file: the stream lists its parent folder.
        source = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def publish_batches(path: str, with_batch_id: bool = True) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer: each micro-batch's rows go to ``path/batch_id=N``.

    A re-run of the same batch id after a failure overwrites that batch's folder
    with the same rows, so publishing is idempotent.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def read_batches(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """All published batches under ``path`` (optionally only those before a batch id).

    A folder that does not exist yet has no rows; any other failure is raised.
    """
    schema = f"{schema}, batch_id int"
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df


def latest_version(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """The rows of the newest batch under ``path`` that has any."""
    versions = read_batches(spark, path, schema, before)
    newest = versions.agg(F.max("batch_id")).first()[0]
    return versions.where(F.col("batch_id") == F.lit(newest)).drop("batch_id")


def latest_rows(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Current rows of a change log: per key, the row of the latest batch."""
    values = [c for c in changes.columns if c not in (*keys, "batch_id")]
    packed = F.struct(*[F.col(c) for c in values])
    latest = changes.groupBy(*keys).agg(F.max_by(packed, F.col("batch_id")).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def run_available(queries: Sequence[StreamingQuery]) -> None:
    """Wait for queries started with ``availableNow`` to drain their input."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
