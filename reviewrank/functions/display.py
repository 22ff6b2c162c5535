"""Column expressions that turn nested catalog values into flat display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def join_array(c: Column | str, sep: str = ",") -> Column:
    """Elements joined by ``sep``: a null element is empty text, an empty array is ``''``,
    a null array stays null."""
    return F.array_join(_col(c), sep, "")


def strip_newlines(c: Column | str) -> Column:
    """Remove every line feed; carriage returns and a literal backslash-n stay."""
    return F.replace(_col(c), F.lit("\n"), F.lit(""))


def nested_to_json(c: Column | str) -> Column:
    """Compact JSON text of a struct, array or map, keeping null fields; null stays null."""
    return F.to_json(_col(c), {"ignoreNullFields": "false"})
