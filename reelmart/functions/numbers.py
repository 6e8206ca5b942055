"""Numeric parsing and exact percentages, independent of Spark's ANSI mode."""

import math
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.errors import NumericConversionError
from reelmart.functions.text import has_text

# Stricter than Spark's cast, which also accepts NaN, Infinity, hexadecimal, 1d and tab padding.
_DECIMAL_TEXT = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_FAILURE_PREFIX = "unconvertible number in "


def is_number(text: Column | str) -> Column:
    """Check whether the text is a decimal number, allowing an exponent and surrounding spaces."""
    return F.rlike(text, F.lit(_DECIMAL_TEXT))


def to_double(text: Column | str) -> Column:
    """Parse text as a double, returning null if it is invalid or not finite."""
    value = F.trim(text).try_cast("double")
    return F.when(is_number(text) & (F.abs(value) < math.inf), value)


def to_integer(text: Column | str, data_type: str = "int") -> Column:
    """Parse text as an integer, rounding half away from zero; return null if it is invalid or overflows.

    Rounding uses a decimal cast to preserve full precision for 64-bit values. The magnitude is checked
    first because rescaling a decimal with an extreme exponent would stall the task.
    """
    trimmed = F.trim(text)
    magnitude = F.abs(trimmed.try_cast("double"))
    rounded = F.when(magnitude < 0.25, 0).when(
        magnitude < 1e19, trimmed.try_cast("decimal(38,0)")
    )
    return F.when(is_number(text), rounded).try_cast(data_type)


@cache
def to_number(column: str, data_type: str) -> Column:
    """Convert a string column to ``double``, ``int`` or ``bigint``, returning null where conversion fails."""
    return to_double(column) if data_type == "double" else to_integer(column, data_type)


def is_unconvertible(column: str, data_type: str) -> Column:
    """Check whether a string column has a non-blank value that :func:`to_number` cannot convert."""
    return has_text(column) & F.isnull(to_number(column, data_type))


@cache
def require_number(column: str, data_type: str) -> Column:
    """Convert like :func:`to_number`, but fail the Spark job on non-blank text that cannot be converted."""
    message = F.concat(F.lit(f"{_FAILURE_PREFIX}{column}: '"), column, F.lit("'"))
    return F.coalesce(
        to_number(column, data_type), F.when(has_text(column), F.raise_error(message))
    )


@contextmanager
def conversion_errors() -> Iterator[None]:
    """Re-raise Spark job failures caused by :func:`require_number` as :class:`NumericConversionError`."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        match = re.search(
            rf"\[USER_RAISED_EXCEPTION\] ({_FAILURE_PREFIX}\w+: '[^']*')", str(error)
        )
        if match is None:
            raise
        raise NumericConversionError(match[1]) from error


def null_if_out_of_range(value: Column, bounds: tuple[float, float]) -> Column:
    """Return the value if it is within the inclusive bounds, otherwise null."""
    return F.when(value.between(*bounds), value)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half up to one decimal, or null if ``total`` is 0.

    Integer arithmetic keeps ties exact: 23 of 80 is 28.8, where doubles would give 28.7.
    """
    tenths = F.call_function("div", part * 2000 + total, F.nullif(total * 2, F.lit(0)))
    return tenths / 10.0
