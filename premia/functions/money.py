"""Decimal arithmetic of amounts.

Money is ``decimal(18,5)``.  Spark rounds decimals half-up, as the ledger requires.
Intermediate products are kept exact by choosing operand types whose product fits in
38 digits, and rounding is applied once, at the documented step.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from premia.schemas import MONEY, EXACT


def to_money(col: Column) -> Column:
    return col.cast(MONEY)


def r5(col: Column) -> Column:
    """Round half-up to 5 decimals and type as money."""
    return F.round(col, 5).cast(MONEY)


def exact_decimal(col: Column) -> Column:
    return col.cast(EXACT)


def dec(value: str) -> Column:
    """A decimal literal with exactly the digits written."""
    return F.lit(Decimal(value))
