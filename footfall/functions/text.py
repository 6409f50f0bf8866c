"""Helpers for normalising names and parsing numbers from free text."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_NUMBER = r"^\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*$"


def slug(name: Column) -> Column:
    """Normalise a name to lower case, replacing spaces and hyphens with underscores."""
    return F.translate(F.lower(name), " -", "__")


def add_prefix(prefix: str, name: Column) -> Column:
    """Prepend `prefix` to `name`. Returns null if `name` is null."""
    return F.concat(F.lit(prefix), name)


def is_non_empty(text: Column) -> Column:
    """Return true if the text is neither null nor empty."""
    return text.isNotNull() & (text != "")


def number(text: Column) -> Column:
    """Parse text as a double, returning null unless it is a finite decimal number.

    A plain cast would also accept 'NaN' and '12d', and overflow '1e999' to infinity. A single such
    value would corrupt a sum.
    """
    value = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_NUMBER) & (F.abs(value) < math.inf), value)


def quote_name(name: str) -> str:
    """Quote a data-derived column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"
