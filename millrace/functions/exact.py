"""Exact rational arithmetic, so that a chain of unit conversions is rounded only once.

Doubles can round ties incorrectly, and Spark reduces wide decimal products and all quotients to a scale of six.
Multiplying integer numerators and denominators is lossless. Inputs have at most three decimal places, like every
quantity in the ERP.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, floor, lit, rint, struct, when

from millrace.functions.numbers import ratio

# Conservative bound on the relative error of a product of a few doubles.
_DOUBLE_TOLERANCE = 1e-13


@dataclass(frozen=True, eq=False)
class Fraction:
    """A rational number as integer numerator and denominator columns, plus a double estimate accurate to a few ULPs.

    The value is null if `num` or `den` is null, or if `den` is 0.
    """

    num: Column
    den: Column
    estimate: Column

    @classmethod
    def of(cls, dividend: Column | int, divisor: Column | int = 1) -> Fraction:
        """Create the fraction `dividend / divisor`."""
        return cls(
            _to_thousandths(dividend),
            _to_thousandths(divisor),
            ratio(lit(dividend), lit(divisor)),
        )

    @classmethod
    def stored_in(cls, name: str) -> Fraction:
        """Read a fraction from a struct column created by `stored`."""
        return cls(col(f"{name}.num"), col(f"{name}.den"), col(f"{name}.estimate"))

    def stored(self) -> Column:
        """Pack the fraction into a struct column that can be joined, shuffled and written like any other."""
        return struct(
            self.num.alias("num"),
            self.den.alias("den"),
            self.estimate.alias("estimate"),
        )

    def __mul__(self, other: Fraction) -> Fraction:
        return Fraction(
            self.num * other.num, self.den * other.den, self.estimate * other.estimate
        )

    def nearest_double(self) -> Column:
        """Convert to a double without the floating-point error accumulated in `estimate`."""
        return ratio(self.num, self.den)

    def rounded(self) -> Column:
        """Round once to a decimal with three places, with ties away from zero (HALF_UP)."""
        return _round_fraction(self.num, self.den, self.estimate, 3)


def share(part: Column, whole: Column) -> Column:
    """Return the ratio of two counts or quantities rounded to four decimal places, or null if `whole` is 0."""
    return _round_fraction(part, whole, ratio(part, whole), 4)


def ratio_at_least(
    dividend: Column, divisor: Column, threshold: Column | Decimal
) -> Column:
    """Check `dividend / divisor >= threshold` by cross-multiplying. A zero divisor yields false."""
    scaled_threshold = divisor * threshold
    return ((divisor > 0) & (dividend >= scaled_threshold)) | (
        (divisor < 0) & (dividend <= scaled_threshold)
    )


def fraction_sum_term(num: Column, den: Column) -> Column:
    """Convert `num / den` to a term for `rounded_sum`, which adds fractions with different denominators.

    Long division yields `units`, the integer quotient in units of 10^-18, and `rest`, the remaining fraction of a unit.
    """
    units, remainder = lit(0), num
    for scale in (1, 10**9, 10**9):
        dividend = remainder * scale
        remainder = dividend % den
        units = units * scale + ((dividend - remainder) / den).cast("decimal(38,0)")
    return struct(units.alias("units"), ratio(remainder, den).alias("rest"))


def rounded_sum(terms: Column) -> Column:
    """Aggregate: sum a few `fraction_sum_term` values to 30 decimal places and round to three; 0 if there are none.

    Rounding the summed remainders restores exact ties in sums such as 1/3 + 1/3 + 5/6. Until the final rounding, the
    sum is then only truncated towards zero, which cannot move it across a tie.
    """
    units = F.sum(terms["units"])
    remainder = F.round(F.sum(terms["rest"]), 12)
    total = units + when(units >= 0, floor(remainder)).otherwise(ceil(remainder))
    return coalesce((total - total % 10**14) / 10**18, lit(0)).cast("decimal(25,3)")


def _round_fraction(num: Column, den: Column, estimate: Column, places: int) -> Column:
    """Round `num / den` to `places` decimal places, with ties away from zero.

    The estimate is used when both of its error bounds round to the same value, so most rows skip the slow decimal
    division. Other rows are truncated to one extra digit first, so that the division itself is exact.
    """
    result_type = f"decimal(25,{places})"
    low, high = (
        rint(estimate * (10**places * (1 + error)))
        for error in (-_DOUBLE_TOLERANCE, _DOUBLE_TOLERANCE)
    )
    truncated = (num - num % (den * Decimal(1).scaleb(-places - 1))) / den
    return when(low == high, (low / 10**places).cast(result_type)).when(
        low.isNotNull(), truncated.cast(result_type)
    )


def _to_thousandths(value: Column | int) -> Column:
    return lit(value * Decimal(1000)).cast("decimal(38,0)")
