"""Column expressions shared by the sources and operators."""

from lattice.functions.parsing import (
    csv_fields,
    parse_bigint,
    parse_int,
    plain_decimal,
    split_fields,
    strict_integer,
    unquote_csv,
)
from lattice.functions.formatting import biclique_line

__all__ = [
    "biclique_line",
    "csv_fields",
    "parse_bigint",
    "parse_int",
    "plain_decimal",
    "split_fields",
    "strict_integer",
    "unquote_csv",
]
