"""lattice: relational summaries, frequent-itemset mining and bipartite-graph
analysis as Spark DataFrame jobs.

Subpackages:

* ``functions`` – column expressions (strict number parsing, delimited-field
  splitting, report formatting).
* ``sources``   – readers for Parquet tables, landed text lines and delimited
  files, plus the text sinks.
* ``operators`` – DataFrame -> DataFrame operators: relational filter/join/count,
  basket building, level-wise and two-pass itemset mining, biclique
  enumeration, approximate summaries, upserts and data checks.
* ``plans``     – ready-made queries and file jobs that bind the operators to
  the city/country and edge tables.
* ``streaming`` – Structured Streaming versions of the incremental queries.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
