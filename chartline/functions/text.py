"""Conversions between arrays and the delimited strings stored in the flat table."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat_ws,
    split,
    substring_index,
    when,
)

SEPARATOR = ", "

_DECIMAL = r"\A *[+-]?\d+(?:\.\d*)? *\z"


def join_values(values: Column) -> Column:
    """Join an array's non-null values in order. A null or empty array returns an empty string."""
    return concat_ws(SEPARATOR, values.cast("array<string>"))


def join_values_or_null(values: Column) -> Column:
    """Join like join_values, but return null for a null array."""
    return array_join(values.cast("array<string>"), SEPARATOR)


def split_values(text: Column) -> Column:
    """Split a delimited string into an array. An empty string returns an empty array."""
    return when(text == "", array()).otherwise(split(text, SEPARATOR))


def first_token(text: Column, separator: str = SEPARATOR) -> Column:
    """Return the substring before the first separator, or the whole string if there is none."""
    return substring_index(text, separator, 1)


def lenient_int(text: Column) -> Column:
    """Parse the integer part of strings like '10', ' 10 ' or '10.9'.

    Return null for any other format or on overflow.
    """
    return when(text.rlike(_DECIMAL), substring_index(text, ".", 1).try_cast("int"))
