"""Money column expressions: decimal text structs and processor cents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
STORED_MONEY_TYPE = "decimal(10,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_value(c: Column | str, type_: str = MONEY_TYPE) -> Column:
    """A money struct's `value` text as an exact decimal; null if not a number or no struct."""
    return _col(c).getField("value").try_cast(type_)


def cents(c: Column | str) -> Column:
    """Integer cents as currency units, exactly."""
    return (_col(c).cast("decimal(20,0)") / F.lit(100)).cast(MONEY_TYPE)


def net(total: Column, fee: Column) -> Column:
    """Amount minus fee, exactly."""
    return (total - fee).cast(MONEY_TYPE)


def sum_fee_amounts(fees: Column) -> Column:
    """Exact sum of the `amount` values of a fee array.

    0.00 for an empty array, null for a null array or when any amount is
    not a number. Every step is cast back so the decimal type stays fixed.
    """
    zero = F.lit(0).cast(MONEY_TYPE)
    return F.aggregate(
        fees,
        zero,
        lambda acc, fee: (acc + money_value(fee.getField("amount"))).cast(MONEY_TYPE),
    )
