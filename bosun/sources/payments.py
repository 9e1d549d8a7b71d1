"""Payment sources: shop payment documents and the card processor's balance history."""

from __future__ import annotations

from pyspark.sql import DataFrame


def scan_commerce_transactions(landed: DataFrame) -> DataFrame:
    """Shop payment documents, each once.

    Landings repeat documents verbatim; identical rows collapse. Payments,
    fees and discounts keep their order because arrays are never exploded.
    """
    return landed.dropDuplicates()


def scan_balance_transactions(landed: DataFrame) -> DataFrame:
    """The processor's whole balance history, typed, every year (no filter)."""
    return landed
