"""Text sinks: ``name TAB count`` reports and biclique reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lattice.functions.formatting import biclique_line

# Report line written when a biclique search finds nothing.
NO_BICLIQUES_MESSAGE = "No subgraphs for these values of s and t!!"


def sink_tsv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write every row as tab-joined fields, no header; fail if ``path`` exists.

    Nulls are written as empty fields so columns never shift. ``single_file``
    merges the (small, already aggregated) result into one part file.
    """
    line = F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    out = df.select(line.alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").text(path)


def sink_biclique_report(bicliques: DataFrame, path: str) -> None:
    """Write one ``{items}{baskets}`` line per biclique, or the no-result message.

    Each task writes its own part file, so the report is never funnelled
    through one task. Only the emptiness check returns a value to the driver.
    """
    lines = bicliques.select(biclique_line("items", "baskets").alias("value"))
    if bicliques.isEmpty():
        spark = bicliques.sparkSession
        lines = spark.createDataFrame([(NO_BICLIQUES_MESSAGE,)], "value string")
    lines.write.mode("errorifexists").text(path)
