"""SQL expression builders for exact money totals and for ratios that return null on division by zero."""

from tillhouse.schema import MONEY_TOTAL


def to_money(amount: str) -> str:
    """Cast an amount to the money total type, replacing null with 0."""
    return f"CAST(coalesce({amount}, 0) AS {MONEY_TOTAL})"


def total(amount: str) -> str:
    """Sum an amount exactly, returning 0 if there are no non-null values."""
    return to_money(f"sum({amount})")


def total_or_null(amount: str) -> str:
    """Sum an amount exactly, returning null if there are no non-null values."""
    return f"CAST(sum({amount}) AS {MONEY_TOTAL})"


def ratio(numerator: str, denominator: str) -> str:
    """Divide as doubles without rounding, returning null if the denominator is 0."""
    return f"try_divide(double({numerator}), double({denominator}))"


def rounded_ratio(numerator: str, count: str, decimal_type: str) -> str:
    """Divide an amount or count by a count in decimal arithmetic, rounding half away from zero."""
    return f"CAST(try_divide(CAST({numerator} AS {MONEY_TOTAL}), {count}) AS {decimal_type})"


def fraction_sort_key(numerator: str, denominator: str) -> str:
    """Build an exact sort key for fractions of non-negative, integer-valued decimals below 10^24.

    Floating-point error can make different fractions compare equal, or equal ones differ. The key uses long
    division, 12 digits at a time, to 48 decimal places, which is enough to distinguish any two such fractions.
    """
    digits, remainder = [], numerator
    for _ in range(5):
        digits.append(f"({remainder}) DIV {denominator}")
        remainder = f"({remainder}) % {denominator} * 1000000000000"
    return f"IF({denominator} > 0, array({', '.join(digits)}), NULL)"
