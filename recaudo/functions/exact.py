"""Exact rounding of ratios.

Ratios of money sums, counts and 4-decimal rates are rounded with integer
arithmetic on DECIMAL(38,0) values, so the answer never depends on row order,
partitioning or floating-point error.  ``num`` and ``den`` may be integer or
decimal columns with at most ``SCALE`` decimals.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 4
_INT = "decimal(38,0)"


def _as_int(c: Column) -> Column:
    # Lift to an integer count of 10^-SCALE units; exact for scales <= SCALE.
    return (c.cast("decimal(38,4)") * F.lit(10 ** SCALE)).cast(_INT)


def _idiv(a: Column, b: Column) -> Column:
    """Floor division of non-negative integer decimals, exact at any size."""
    return ((a - a % b) / b).cast(_INT)


def _slow_units(num: Column, den: Column, places: int, half_even: bool, factor: int) -> Column:
    """Exact rounding of non-negative values on DECIMAL(38,0); correct at any magnitude."""
    return _rounded(_as_int(num) * F.lit(factor * 10 ** places).cast(_INT), _as_int(den), _idiv, half_even).cast("long")


def _long_div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _rounded(a: Column, b: Column, divide: Callable[[Column, Column], Column], half_even: bool) -> Column:
    """``a / b`` as a whole number, halves up unless ``half_even``."""
    if not half_even:
        return divide(a * F.lit(2) + b, b * F.lit(2))
    q = divide(a, b)
    r2 = (a - q * b) * F.lit(2)
    return q + F.when((r2 > b) | ((r2 == b) & (q % F.lit(2) == F.lit(1))), F.lit(1)).otherwise(F.lit(0))


def _fast_units(num: Column, den: Column, places: int, half_even: bool, factor: int) -> Column:
    """The same rounding of non-negative doubles on 64-bit integers.

    A value with at most ``SCALE`` decimals and magnitude below 2e11 becomes
    an exact integer of 1e-4 units through a double (the double's relative
    error is far below half a unit there), and the products below stay under
    2^63 by the caller's magnitude guard.
    """
    a, b = (F.rint(c * F.lit(float(10 ** SCALE))).cast("long") for c in (num, den))
    return _rounded(a * F.lit(factor * 10 ** places), b, _long_div, half_even)


def rounded_units(num: Column, den: Column, places: int, half_even: bool = False,
                  factor: int = 1) -> Column:
    """``round(factor * num / den, places) * 10^places`` as an exact 64-bit integer.

    Halves go away from zero (SQL ROUND) unless ``half_even``.  NULL when
    either input is NULL or ``den`` is 0.  Row-sized values take a 64-bit
    integer path; only very large ones (group sums beyond tens of billions)
    fall back to DECIMAL(38,0) arithmetic, which Spark evaluates with
    ``BigDecimal``.

    Magnitudes are rounded and the sign comes last, so each value stands in the
    expression few times: Java never compiles a generated method of over 8,000
    bytes, and running one takes about ten times as long.
    """
    mult = factor * 10 ** places
    num_limit = min(2.0e11, 4.0e14 / mult)
    nd, dd = F.abs(num.cast("double")), F.abs(den.cast("double"))
    size = F.when((nd < F.lit(num_limit)) & (dd < F.lit(2.0e11)), _fast_units(nd, dd, places, half_even, factor)) \
        .otherwise(_slow_units(F.abs(num), F.abs(den), places, half_even, factor))
    sign = F.when((num < 0) != (den < 0), F.lit(-1)).otherwise(F.lit(1))
    return F.when(den != 0, F.when(num.isNotNull(), size * sign))


def round_ratio(num: Column, den: Column, places: int, half_even: bool = False,
                factor: int = 1) -> Column:
    """``round(factor * num / den, places)`` as a double, computed exactly."""
    units = rounded_units(num, den, places, half_even=half_even, factor=factor)
    return units.cast("double") / F.lit(float(10 ** places))


def round_decimal(x: Column, places: int, half_even: bool = False,
                  out_type: str | None = None) -> Column:
    """Round a decimal column to ``places`` decimals exactly, as a decimal.

    Works on the value's own scale, so no intermediate rounding happens.
    """
    a = F.abs(x * F.lit(10 ** places))
    whole = F.floor(a).cast(_INT)
    frac = a - whole
    half = F.lit(0.5).cast("decimal(2,1)")
    if half_even:
        bump = (F.when(frac > half, F.lit(1))
                .when((frac == half) & (whole % F.lit(2) == F.lit(1)), F.lit(1))
                .otherwise(F.lit(0)))
    else:
        bump = F.when(frac >= half, F.lit(1)).otherwise(F.lit(0))
    mag = whole + bump
    signed = F.when(x < 0, -mag).otherwise(mag)
    target = out_type or f"decimal(38,{places})"
    return (signed.cast(_INT) / F.lit(10 ** places)).cast(target)


def exact_probability(p: Column) -> Column:
    """A double probability as the decimal it was written as (12 places)."""
    return p.cast("decimal(18,12)")


def money_product(p: Column, amount: Column, out_type: str = "decimal(18,2)") -> Column:
    """``p * amount`` computed exactly and rounded to cents, halves to even."""
    exact = exact_probability(p) * amount.cast("decimal(18,2)")
    return round_decimal(exact, 2, half_even=True, out_type=out_type)
