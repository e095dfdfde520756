"""Exact money arithmetic on the original decimal values of amounts.

Amounts and totals are doubles to avoid overflow. Plain double arithmetic would make ranks, ties and half-cent
rounding depend on row order, so each result here is computed exactly and only then rounded to the nearest double.
Results that exceed double precision, such as cents beyond 9e13 dollars, are as accurate as floating point
allows.
"""

from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

#: Names of the components that :func:`split_money_components` splits an amount into.
MONEY_COMPONENTS = ("large", "cents", "rest")

# The widest decimal types that Spark can subtract and multiply by an int, respectively, without precision loss.
_SUM_DECIMAL_TYPE = "decimal(37, 18)"
_FACTOR_DECIMAL_TYPE = "decimal(27, 12)"
_EXACT_AMOUNT_LIMIT = 1e15


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def split_money_components(amount: str, times: str = "1") -> list[str]:
    """Return SQL that splits an amount times an integer into three components that sum without rounding error.

    The components are whole dollars, for values of a million or more that could absorb smaller amounts in a
    floating-point sum; the remaining cents; and the remainder in trillionths. All are integers stored as doubles,
    so a typical sale needs no decimal conversion.
    """
    amount = f"double({amount})"
    factor = "" if times == "1" else f" * ({times})"
    dollars = f"if(abs({amount}{factor}) < 1e6, 0, rint({amount}))"
    cents = f"rint(nanvl({amount} - {dollars}, 0) * 100)"
    decimal_remainder = f"CAST({amount} AS decimal(37, 21)) - bigint({dollars}) - bigint({cents}) * 0.01"
    remainder = f"""CASE WHEN {cents} / 100 = {amount} OR {dollars} = {amount} THEN 0
        WHEN abs({amount}) < 1e-12 THEN {amount} * 1e12 ELSE double(({decimal_remainder}) * 1000000000000BD) END"""
    return [component + factor for component in (dollars, cents, remainder)]


def combine_money_components(
    dollars: Column | str, cents: Column | str, remainder: Column | str
) -> Column:
    """Reconstruct an amount from the summed components of :func:`split_money_components`."""
    dollars = _to_column(dollars)
    cents = _to_column(cents)
    remainder = _to_column(remainder)
    whole_cents = dollars.try_cast("decimal(16, 0)") * 100 + cents.try_cast(
        "decimal(18, 0)"
    )
    total = (
        whole_cents + remainder.try_cast("decimal(25, 4)") * Decimal("1e-10")
    ) * Decimal("0.01")
    exact = F.when(
        (remainder != 0) & (cents != 0) | (dollars != 0), total.cast("double")
    )
    return F.coalesce(exact, dollars + cents / 100 + remainder / 1e12)


def money_sum(amount: str, times: str = "1", over: WindowSpec | None = None) -> Column:
    """Sum amounts over a group or window, each multiplied by an integer; null if there are no amounts.

    ``amount`` and ``times`` are SQL expressions.
    """
    sums = [
        F.expr(f"sum({component})")
        for component in split_money_components(amount, times)
    ]
    return combine_money_components(
        *(total if over is None else total.over(over) for total in sums)
    )


def money_difference(left: Column | str, right: Column | str) -> Column:
    """Compute ``left - right`` in decimal arithmetic, falling back to doubles for out-of-range values."""
    left, right = _to_column(left), _to_column(right)
    return F.coalesce(
        (left.try_cast(_SUM_DECIMAL_TYPE) - right.try_cast(_SUM_DECIMAL_TYPE)).cast(
            "double"
        ),
        left - right,
    )


def money_product(amount: str, times: str) -> Column:
    """Multiply an amount by an integer. Both arguments are SQL expressions."""
    return combine_money_components(*map(F.expr, split_money_components(amount, times)))


def safe_ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide without rounding. Return 0 if the divisor is 0 or null, otherwise null if the dividend is null."""
    dividend = _to_column(dividend)
    divisor = _to_column(divisor)
    return F.when(
        divisor != 0, dividend.cast("double") / divisor.cast("double")
    ).otherwise(0.0)


def rounded_ratio(
    dividend: Column | str, divisor: Column | str, decimals: int
) -> Column:
    """Return the :func:`safe_ratio` of non-negative numbers, rounded half up.

    Integer division avoids double rounding; a decimal quotient would already be rounded before ``round`` ran.
    """
    quotient = safe_ratio(dividend, divisor)
    dividend = _to_column(dividend).try_cast(_FACTOR_DECIMAL_TYPE)
    divisor = _to_column(divisor).try_cast(_FACTOR_DECIMAL_TYPE)
    scaled_quotient = F.call_function(
        "div", dividend * Decimal(2 * 10**decimals) + divisor, divisor * Decimal(2)
    )
    exact = F.when(
        (divisor != 0) & (quotient < _EXACT_AMOUNT_LIMIT / 10**decimals),
        scaled_quotient / 10**decimals,
    )
    return F.coalesce(exact, F.round(quotient, decimals))


def discounted_total(
    quantity: str, unit_price: str, discount_pct: str, raw_col_template: str = "{}"
) -> Column:
    """Compute ``quantity * unit_price * (1 - discount_pct / 100)``, rounded once, half up, to cents; null if infinite.

    The factors are numeric columns. ``raw_col_template`` is the name template for the columns holding their raw
    strings, which may have more precision than a double.
    """

    def to_decimal(name: str) -> str:
        text = f"if(abs({name}) BETWEEN 1e-20 AND 1e20, trim(string({raw_col_template.format(name)})), string({name}))"
        return f"try_cast({text} AS decimal(34, 18))"

    # A product that exceeds 38 digits keeps only six decimal places, so scale the price up to preserve precision.
    scaled_price = f"{to_decimal(unit_price)} * 10000000000000000BD"
    scaled_cents = f"try_multiply(try_multiply({scaled_price}, {quantity}), 100 - {to_decimal(discount_pct)})"
    half_cents = f"({scaled_cents} div 5000000000000000BD)"
    approx_total = f"round({quantity} * {unit_price} * (1 - {discount_pct} / 100), 2)"
    return F.expr(
        f"coalesce(round({half_cents} / 2) / 100, nanvl({approx_total} + 0 * {approx_total}, NULL))"
    )
