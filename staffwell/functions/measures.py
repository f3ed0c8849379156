"""Ratios and rounding for published staffing measures.

Published (gold) measures are rounded half up from exact values: sums are
taken as decimals and a rounded ratio is computed with integer division, so a
tie such as 9 / 8 = 1.125 always rounds to 1.13 regardless of floating-point
representation. Unrounded analytic measures use plain double arithmetic with a
guard against a zero denominator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact decimal type for published values: sums of them fit into 38 digits.
EXACT = "decimal(28,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(value: Column | str) -> Column:
    """A double measure as an exact decimal; an error if it does not fit."""
    return _or_error(_col(value), _col(value).try_cast(EXACT))


def _or_error(value: Column, converted: Column) -> Column:
    """`converted`, but no value may turn into NULL and so drop out of a sum."""
    too_large = F.raise_error(F.concat(F.lit("measure too large for an exact sum: "), value.cast("string")))
    return F.when(value.isNull() | converted.isNotNull(), converted).otherwise(too_large)


MICROS = 1_000_000


def micros(value: Column | str) -> Column:
    """A double measure in whole millionths, rounded; an error if it does not fit into 64 bits."""
    value = _col(value)
    return _or_error(value, F.round(value * F.lit(float(MICROS))).try_cast("long"))


def sum_of_micros(value: Column | str) -> Column:
    """The sum of a double measure in whole millionths, exact for values with up to six decimals.

    Whole units and the millionths left over are summed apart in 64-bit integers,
    which is far cheaper than summing wide decimals. It is an error if they do not fit.
    """
    value = _col(value)
    whole = value.try_cast("long")
    rest = micros(value - whole)
    units = F.try_sum(_or_error(value, whole))
    total = units.cast("decimal(38,0)") * F.lit(MICROS) + F.sum(rest)
    too_large = F.raise_error(F.lit("measures too large for an exact sum"))
    return F.when(units.isNull() & (F.count(value) > 0), too_large).otherwise(total)


def micros_half_up(total: Column, places: int = 2) -> Column:
    """A sum of millionths rounded half up to `places`, as double."""
    return whole_ratio_half_up(total, F.lit(MICROS), places)


def round_half_up(value: Column | str, places: int = 2) -> Column:
    """Round an exact decimal half up (away from zero) and publish as double."""
    return F.round(_col(value), places).cast("double")


def mean_of_hundredths(value: Column | str) -> Column:
    """The mean of measures with two places. Equal means are equal doubles, in whatever order rows are added."""
    return (F.sum(exact(value)) * 100).cast("double") / (F.count(_col(value)) * 100)


def ratio_half_up(num: Column, den: Column, places: int = 2, scale: int = 1) -> Column:
    """`scale * num / den` rounded half up to `places`, exactly; 0.0 unless den > 0.

    Both arguments are exact decimals (or integers). The rounded quotient is
    ``sign(n) * ((2 * |n| * scale * 10^p + d) div (2 * d)) / 10^p`` using
    Spark's exact integral division, so nothing is rounded before the
    published digit.
    """
    unit = 10**places
    numerator = F.abs(num) * F.lit(2 * scale * unit) + den
    whole = F.call_function("div", numerator, den * F.lit(2))
    signed = F.when(num < 0, -whole).otherwise(whole)
    return F.when(den > 0, signed / F.lit(float(unit))).otherwise(F.lit(0.0))


def whole_ratio_half_up(num: Column, den: Column, places: int = 2, scale: int = 1) -> Column:
    """`ratio_half_up` for whole numbers (such as sums of millionths).

    Both are widened to 38-digit decimals first, so the scaled numerator can
    never overflow a 64-bit integer.
    """
    return ratio_half_up(num.cast("decimal(38,0)"), den.cast("decimal(38,0)"), places, scale)


def guarded_ratio(num: Column | str, den: Column | str, scale: float = 1.0) -> Column:
    """`scale * num / den` as double when den > 0, else 0.0 (no rounding)."""
    n, d = _col(num), _col(den)
    return F.when(d > 0, F.lit(scale) * n / d).otherwise(F.lit(0.0))


def ratio_or_null(num: Column | str, den: Column | str, scale: float = 1.0) -> Column:
    """`scale * num / den` as double when den > 0, else NULL."""
    n, d = _col(num), _col(den)
    return F.when(d > 0, F.lit(scale) * n / d)
