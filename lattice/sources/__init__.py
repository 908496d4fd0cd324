"""Readers for Parquet tables, landed text lines and delimited files, and text sinks."""

from lattice.sources.tables import read_table
from lattice.sources.landed import (
    CITY_FIELDS,
    COUNTRY_FIELDS,
    city_lines,
    country_lines,
    edge_lines,
    edge_lines_csv,
)
from lattice.sources.sinks import sink_biclique_report, sink_tsv, NO_BICLIQUES_MESSAGE

__all__ = [
    "CITY_FIELDS",
    "COUNTRY_FIELDS",
    "NO_BICLIQUES_MESSAGE",
    "city_lines",
    "country_lines",
    "edge_lines",
    "edge_lines_csv",
    "read_table",
    "sink_biclique_report",
    "sink_tsv",
]
