"""Money arithmetic: exact decimals, never doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(19,4)"


def as_money(x: Column | str) -> Column:
    return (F.col(x) if isinstance(x, str) else x).cast(MONEY_TYPE)


def line_amount(qty: Column | str = "order_qty", price: Column | str = "unit_price") -> Column:
    """Quantity times unit price as money; NULL if either is NULL."""
    q = F.col(qty) if isinstance(qty, str) else qty
    p = F.col(price) if isinstance(price, str) else price
    return as_money(q * p)


def null_default(x: Column | str, value) -> Column:
    """Replace NULL with a value (the warehouse's ISNULL)."""
    return F.coalesce(F.col(x) if isinstance(x, str) else x, F.lit(value))


def blank_to_null(x: Column | str) -> Column:
    return F.nullif(F.col(x) if isinstance(x, str) else x, F.lit(""))
