"""Reading measure text as numbers.

Source measures are text. A value counts as a number when, after removing
leading and trailing white space, it is a plain decimal: an optional sign,
digits, an optional point followed by digits, and an optional exponent.
Everything else (decimal commas, hex, ``N/A``, ``NaN``, ``Infinity``,
semicolon-joined records) becomes null, as do values too large for a double.

The expression is built from Spark built-ins, so it runs inside whole-stage
codegen and never raises, whatever the ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space around an optional sign, digits, optional fraction and
# optional exponent; group 1 is the number without the surrounding space.
NUMBER_PATTERN = r"(?U)^\s*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*$"

# Most measures are digits with an optional fraction. These are told from the rest at a
# quarter of the cost of taking the number out of its surroundings.
PLAIN_PATTERN = r"^[0-9]+(?:\.[0-9]+)?\z"

_INFINITY = float("inf")


def parse_decimal(value: Column | str) -> Column:
    """The decimal text of ``value`` as a double: null when not a number,
    but still infinite when the number overflows (see :func:`finite`)."""
    text = F.col(value) if isinstance(value, str) else value
    return F.when(text.rlike(PLAIN_PATTERN), text).otherwise(F.regexp_extract(text, NUMBER_PATTERN, 1)).try_cast("double")


def finite(value: Column | str) -> Column:
    """``value`` unless it is infinite (or NaN), else null."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(F.abs(v) < F.lit(_INFINITY), v)


def number(value: Column | str) -> Column:
    """Return ``value`` read as a finite double, or null.

    ``'1.0'`` gives 1.0, ``' 7'`` gives 7.0, ``'1e3'`` gives 1000.0, while
    ``'1,5'``, ``'0x1A'``, ``'NaN'`` and ``'1e400'`` give null.
    """
    return finite(parse_decimal(value))
