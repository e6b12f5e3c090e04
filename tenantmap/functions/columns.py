"""Column expressions shared by the operators. All are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_set(col: Column | str) -> Column:
    """Aggregate: the distinct non-null values of a group, sorted by code point.

    Spark compares strings by their UTF-8 bytes, which is code point order. An all-NULL
    group gives an empty array.
    """
    return F.array_sort(F.collect_set(col))


def canonical_json(col: Column | str) -> Column:
    """A JSON object as compact text with keys sorted at every depth.

    The variant round trip drops white space outside strings and stores object keys in
    sorted order, so key order and spacing of the input never change the result. Text
    that is not JSON gives NULL.
    """
    return F.to_json(F.try_parse_json(col))


def strip_wrapping_quotes(col: Column | str) -> Column:
    """Remove one pair of literal double quotes that wraps the whole text."""
    c = F.col(col) if isinstance(col, str) else col
    wrapped = (F.length(c) >= 2) & c.startswith('"') & c.endswith('"')
    return F.when(wrapped, c.substr(F.lit(2), F.length(c) - 2)).otherwise(c)


def empty_as_null(col: Column | str) -> Column:
    """Empty text becomes NULL, so that CSV round trips compare equal."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def joined_list(col: Column | str) -> Column:
    """An id list as comma-joined text; an empty or NULL list gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.size(c) > 0, F.array_join(c, ",")).otherwise(F.lit(None).cast("string"))


def path_base(col: Column | str = "path") -> Column:
    """An API path without its query string."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"\?.*$", "")


def csv_field(col: Column | str) -> Column:
    """One CSV field: quoted, with inner quotes doubled, when it holds a comma, quote,
    CR or LF; bare otherwise; NULL becomes the empty field."""
    c = F.col(col) if isinstance(col, str) else col
    needs_quotes = c.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(c)


def always_quoted(col: Column | str) -> Column:
    """A CSV field that is always enclosed in double quotes."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.lit('"'), F.replace(F.coalesce(c, F.lit("")), F.lit('"'), F.lit('""')), F.lit('"'))
