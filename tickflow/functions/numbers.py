"""Numeric validation and parsing for prices and volumes."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

# Matches a decimal number with an optional exponent, or NaN and Infinity as Spark writes them.
NUMBER_PATTERN = r"\A(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN|-?Infinity)\z"


def is_finite(value: Column | str, *others: Column | str) -> Column:
    """Check that all values are finite. NaN fails because Spark orders it above infinity; nulls propagate."""
    finite = F.abs(value) < math.inf
    return finite & is_finite(*others) if others else finite


def positive_or_null(col_name: str) -> Column:
    """Return the column's value if it is finite and positive, otherwise null."""
    return when(is_finite(col_name) & (col(col_name) > 0), col(col_name))


def parse_number(text: Column) -> Column:
    """Parse a double, or return null. Stricter than a cast, which also accepts ``1d``, ``inf`` and padding."""
    return when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
