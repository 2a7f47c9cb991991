"""Money expressions, exact in DECIMAL arithmetic."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(38,6)"

DISCOUNT_UNITS = ("percent", "fraction")


def gross_amount(quantity: Column | str = "quantity",
                 list_price: Column | str = "list_price") -> Column:
    """quantity x list_price, exact, as DECIMAL(38,6)."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(list_price) if isinstance(list_price, str) else list_price
    return (q.cast("decimal(10,0)") * p).cast(AMOUNT_TYPE)


def sales_amount(quantity: Column | str = "quantity",
                 list_price: Column | str = "list_price",
                 discount: Column | str = "discount",
                 discount_unit: str = "percent") -> Column:
    """Net line amount: quantity x price x (1 - discount), unrounded.

    With ``discount_unit="percent"`` a discount of 0.20 takes off 0.2 %;
    with ``"fraction"`` it takes off 20 %.  Every step is DECIMAL
    arithmetic (the percentage is scaled by the exact literal 0.01), so the
    DECIMAL(38,6) result is exact; a NULL operand gives NULL.
    """
    if discount_unit not in DISCOUNT_UNITS:
        raise ValueError(f"discount_unit must be one of {DISCOUNT_UNITS}")
    d = F.col(discount) if isinstance(discount, str) else discount
    if discount_unit == "percent":
        d = d * F.lit(Decimal("0.01"))
    return (gross_amount(quantity, list_price) * (F.lit(Decimal(1)) - d)).cast(AMOUNT_TYPE)
