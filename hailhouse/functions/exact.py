"""Exact fixed-point arithmetic for money and distance.

Source amounts are doubles. Each is rounded once, to an integer count of its smallest unit (cents,
thousandths of a mile). Integer sums are exact in any order, and Spark computes them faster than
decimal sums, so values are only converted to decimals for storage or display.
"""

from decimal import Decimal


def to_units(value: str, scale: int) -> str:
    """Convert a double to integer units of ``10 ** -scale``. NaN and infinity become null.

    The double is read at 15 significant digits to remove floating-point error, then rounded half
    away from zero: 1.0049999999999997 is 101 cents. Only values close to a rounding tie need to be
    formatted as strings. Exact for results below 10 ** 13.
    """
    scaled = f"(({value}) * {10**scale}D)"
    formatted = f"format_number({value}, '0.00000000000000E0')"
    return (
        f"CASE WHEN abs({scaled} - rint({scaled})) < 0.49D THEN try_cast(rint({scaled}) AS BIGINT) "
        f"ELSE try_cast(try_cast({formatted} AS DECIMAL(18, {scale})) * {10**scale} AS BIGINT) END"
    )


def fits_decimal(value: str, precision: int, scale: int) -> str:
    """Check whether the double, rounded as in ``to_units``, fits ``DECIMAL(precision, scale)``."""
    half = Decimal("0.5")
    integer_digits = precision - scale
    limit = 10**integer_digits - half.scaleb(-scale) - half.scaleb(integer_digits - 15)
    return f"(abs({value}) {'<=' if float(limit) < limit else '<'} {float(limit)!r}D)"


def from_units(units: str, scale: int, precision: int) -> str:
    """Convert integer units of ``10 ** -scale`` to ``DECIMAL(precision, scale)``."""
    unit = f"{Decimal(1).scaleb(-scale):f}"
    if precision - scale <= 12:
        # Decimal multiplication allocates a BigDecimal per value; an interval is scaled as a plain long.
        return f"CAST(INTERVAL '{unit}' SECOND * ({units}) AS DECIMAL({precision}, {scale}))"
    return f"CAST(CAST({units} AS DECIMAL({precision}, 0)) * {unit} AS DECIMAL({precision}, {scale}))"


def decimal_to_units(value: str, scale: int) -> str:
    """Invert ``from_units`` for decimals of up to 15 digits, which a double represents with enough precision."""
    return f"floor({value} * {10**scale}D + 0.5D)"


def rounded_ratio(numerator: str, denominator: str, scale: int, precision: int) -> str:
    """Divide two integers, rounding once. The result is null if the denominator is 0.

    Spark's ``avg`` of a decimal keeps four extra decimal places, so rounding it again can be off by one.
    """
    quotient = f"CAST({numerator} AS DECIMAL(20, 0)) / nullif(CAST({denominator} AS DECIMAL(20, 0)), 0)"
    return f"CAST({quotient} AS DECIMAL({precision}, {scale}))"
