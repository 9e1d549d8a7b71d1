"""Set operators: distinct customers, set difference, null-safe membership and unions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_customers(orders: DataFrame, column: str = "customerEmail") -> DataFrame:
    """Case-sensitive set of buyer emails; a null email is one value."""
    return orders.select(F.col(column).alias("customer_email")).distinct()


def except_customers(earlier: DataFrame, current: DataFrame) -> DataFrame:
    """Emails of `earlier` that are not in `current` (exact, null equal to null)."""
    return earlier.select("customer_email").subtract(current.select("customer_email"))


def orders_for_customers(orders: DataFrame, emails: DataFrame, column: str = "customerEmail") -> DataFrame:
    """Every order whose email equals one of `emails.customer_email` (null-safe); each order once.

    The key set is made distinct first, so a hot email on the order side
    meets exactly one key row and the semi join never multiplies rows.
    """
    keys = emails.select(F.col("customer_email").alias("_key")).distinct()
    return orders.join(keys, orders[column].eqNullSafe(keys["_key"]), "left_semi")


def exclude_customers(rows: DataFrame, emails: DataFrame, column: str = "customer_email") -> DataFrame:
    """Rows whose email is not one of `emails.customer_email` (null-safe anti join)."""
    keys = emails.select(F.col("customer_email").alias("_key")).distinct()
    return rows.join(keys, rows[column].eqNullSafe(keys["_key"]), "left_anti")


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Concatenate result sets by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), list(frames))


def unpivot_household(households: DataFrame, key: str = "order_no") -> DataFrame:
    """Primary, secondary and five child names of each household row as person rows.

    One generator emits all seven candidates per row (no union of seven
    scans); rows whose name is null or '' are dropped.
    """
    people = F.array(
        F.struct(F.lit("Primary Member").alias("role"), F.lit(0).alias("slot"), F.col("primary_name").alias("member_name")),
        F.struct(F.lit("Secondary Member").alias("role"), F.lit(0).alias("slot"), F.col("secondary_name").alias("member_name")),
        *[
            F.struct(F.lit("Child Member").alias("role"), F.lit(n).alias("slot"), F.col(f"child_{n}_name").alias("member_name"))
            for n in range(1, 6)
        ],
    )
    out = households.select(F.col(key), F.inline(people))
    return out.where(F.col("member_name").isNotNull() & (F.col("member_name") != F.lit("")))

