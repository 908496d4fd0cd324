"""Strict parsing of landed text fields, kept inside Spark's JVM expressions.

Landed lines are split and typed with built-in functions only, so parsing is
whole-stage code-generated and never leaves the JVM. Every parser returns
null for a value it does not accept; callers turn a null into a quarantine
reason instead of failing the job.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: optional sign and ASCII digits, blanks (space or tab) allowed
# around it.
INTEGER_PATTERN = r"^[ \t]*[+-]?[0-9]+[ \t]*$"

# A plain decimal field: optional sign, digits, optional point followed by digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# A plain decimal field whose fraction, if any, is all zeros (fits an integer type).
INTEGRAL_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.0+)?$"

# One field of a comma-separated line: a double-quoted run (doubled quotes escape a
# quote) that ends at a comma or the end of the line, or else anything up to the
# next comma.
# Possessive repeats keep the matcher from recursing on long fields.
CSV_FIELD_PATTERN = r'(?:^|,)("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_integer(c: Column | str) -> Column:
    """True when the text is an integer that fits BIGINT."""
    return parse_bigint(c).isNotNull()


def parse_bigint(c: Column | str) -> Column:
    """Text -> BIGINT, or null unless it is a sign-and-digits integer in range."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), F.trim(c, F.lit(" \t")).try_cast("bigint"))


def parse_int(c: Column | str) -> Column:
    """Text -> INT with the rules of :func:`parse_bigint`."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), F.trim(c, F.lit(" \t")).try_cast("int"))


def plain_decimal(c: Column | str, type_name: str) -> Column:
    """Text that is a plain decimal number -> ``type_name`` (null if it does not fit).

    Integer targets accept a decimal point only with a zero fraction.
    """
    c = _col(c)
    integral = type_name.lower() in ("int", "bigint", "smallint", "tinyint")
    if integral:
        digits = F.regexp_replace(c, r"\.0+$", "")
        return F.when(c.rlike(INTEGRAL_DECIMAL_PATTERN), digits.try_cast(type_name))
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast(type_name))


def split_fields(line: Column | str, sep: str) -> Column:
    """Split a raw line on every ``sep`` without quoting; trailing empties are kept."""
    return F.split(_col(line), re.escape(sep), -1)


def csv_fields(line: Column | str) -> Column:
    """Split a line into CSV fields, honouring double quotes (quotes still on).

    A blank line is one empty field, as in the plain split.
    """
    line = _col(line)
    return F.when(line == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all(line, F.lit(CSV_FIELD_PATTERN), 1)
    )


def unquote_csv(field: Column | str) -> Column:
    """Remove the surrounding quotes of a quoted CSV field and undouble inner quotes."""
    field = _col(field)
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    return F.when(
        quoted,
        F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')),
    ).otherwise(field)


def repair_double_encoding(text: Column | str) -> Column:
    """Undo one round of reading UTF-8 bytes as Latin-1; any other text stays as it is.

    The text is repaired if its characters are all below U+0100, one at least is
    beyond ASCII, and their code points are the bytes of valid UTF-8.
    """
    text = _col(text)
    suspect = text.rlike(r"^[\x00-\xFF]*[\x80-\xFF][\x00-\xFF]*$")
    decoded = F.encode(F.when(suspect, text), "ISO-8859-1").cast("string")
    return F.when(suspect & F.is_valid_utf8(decoded), decoded).otherwise(text)
