"""Field access on comma-separated lines without quoting or trimming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def field_count(value: Column, sep: str = ",") -> Column:
    """Number of fields when splitting at every ``sep``; '' has one field."""
    return F.length(value) - F.length(F.replace(value, F.lit(sep), F.lit(""))) + 1


def first_field(value: Column, sep: str = ",") -> Column:
    """Text before the first ``sep``, or the whole value when there is none. Never fails."""
    return F.substring_index(value, sep, 1)


def nth_field(value: Column, n: int, sep: str = ",") -> Column:
    """The ``n``-th field (1-based); meaningful where the line has at least ``n`` fields."""
    if n == 1:
        return F.substring_index(value, sep, 1)
    return F.substring_index(F.substring_index(value, sep, n), sep, -1)


def last_field(value: Column, sep: str = ",") -> Column:
    return F.substring_index(value, sep, -1)


def split_fields(value: Column, sep: str = ",") -> Column:
    """All fields as an array, empty fields kept (the separator is taken literally)."""
    escaped = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    return F.split(value, escaped, -1)
