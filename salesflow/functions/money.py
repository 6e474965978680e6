"""Money expressions.  Everything stays in decimal; doubles appear only in
ratios and estimates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesflow.functions.text import WHITE_SPACE
from salesflow.schemas import AMOUNT

# A decimal number as text: optional sign, digits with an optional fraction,
# optional exponent ('1e3').
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def line_total(quantity: Column, unit_price: Column) -> Column:
    """quantity x unit price, exact; NULL when either is NULL or it overflows."""
    return (quantity * unit_price).try_cast(AMOUNT)


def money_text(amount: Column) -> Column:
    """Plain text with exactly two decimals and no separators ('-3.00')."""
    return F.round(amount, 2).cast("decimal(38,2)").cast("string")


def display_money(amount: Column) -> Column:
    """Text with comma thousands separators and two decimals ('1,234.50')."""
    return F.format_number(amount, 2)


def parse_money_text(text: Column, precision: int = 18) -> Column:
    """Serving-table total text to decimal(precision, 2), rounded half up.

    Surrounding white space is ignored; anything that is not a decimal number
    (such as 'N/A'), and numbers too large for the type, give NULL.
    """
    t = F.trim(text, F.lit(WHITE_SPACE))
    exact = t.try_cast("decimal(38,18)")
    return F.when(t.rlike(DECIMAL_TEXT), F.round(exact, 2).try_cast(f"decimal({precision},2)"))
