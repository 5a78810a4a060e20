"""Numeric parsing, totals and ratios."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    least,
    lit,
    nanvl,
    regexp_extract,
    rint,
    try_divide,
)

QUANTITY_TYPE = "decimal(25,3)"
MONEY_TYPE = "decimal(25,2)"

# A decimal number with optional sign, point and exponent. A plain cast would also accept `NaN` and `12f`.
_NUMBER_PATTERN = (
    r"(?U)\A\s*+([+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+)\s*+\z"
)


def parse_double(text: Column) -> Column:
    """Parse a string as a finite double, or null if it is invalid. Surrounding whitespace is ignored."""
    # Modulo infinity leaves finite values unchanged and turns an overflow into NaN, without parsing twice.
    return nanvl(_extract_number(text).try_cast("double") % float("inf"), lit(None))


def parse_decimal(text: Column, decimal_type: str) -> Column:
    """Parse a string as a decimal, rounding its exact digits with ties away from zero, or null if it is invalid."""
    return _extract_number(text).try_cast(decimal_type)


def _extract_number(text: Column) -> Column:
    return regexp_extract(text.cast("string"), _NUMBER_PATTERN, 1)


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str, result_type: str = QUANTITY_TYPE) -> Column:
    """Aggregate: sum the values, returning 0 instead of null for empty or all-null input."""
    return or_zero(F.sum(value)).cast(result_type)


def added(columns: Iterable[str]) -> Column:
    """Sum quantity columns row-wise, treating nulls as 0."""
    return reduce(operator.add, map(or_zero, columns), lit(0)).cast(QUANTITY_TYPE)


def clamp(
    value: Column, lower_bound: Column | int, upper_bound: Column | int
) -> Column:
    """Clamp a value to an inclusive range. Null maps to the lower bound."""
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))


def ratio(dividend: Column, divisor: Column) -> Column:
    """Return the unrounded quotient as a double, or null if the divisor is 0."""
    return try_divide(dividend.cast("double"), divisor.cast("double"))


def round_half_even(value: Column, places: int) -> Column:
    """Round half to even by scaling, applying `rint` and scaling back, to match spreadsheets generated with pandas."""
    return rint(value * 10**places) / 10**places


def rescale_zero_decimal_amount(stored_amount: Column) -> Column:
    """Return the actual amount in a zero-decimal currency, which the ERP stores divided by 100."""
    return (stored_amount * 100).cast(MONEY_TYPE)
