"""Payment jobs: shop payment documents, processor balance history and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bosun.jobs import common
from bosun.plans import payments
from bosun.sources.tables import read_table


def scan_commerce_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Shop payment documents, each once."""
    return common.commerce(spark, root)


def scan_balance_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The whole processor balance history."""
    return common.balance(spark, root)


def normalize_commerce_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every shop payment document flattened to report fields."""
    return payments.normalize_commerce_transactions(common.commerce(spark, root)).drop("modifiedOn")


def commerce_transactions_report(spark: SparkSession, root: str) -> DataFrame:
    """Shop payment documents of the report year."""
    return payments.commerce_transactions_report(common.commerce(spark, root), common.ORDER_YEAR)


def sum_processing_fees(spark: SparkSession, root: str) -> DataFrame:
    """Fee sum of each document's first payment."""
    return payments.sum_processing_fees(common.commerce(spark, root))


def normalize_balance_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every processor movement in currency units with dates and buyer email."""
    return payments.normalize_balance_transactions(common.balance(spark, root))


def balance_transactions_report(spark: SparkSession, root: str) -> DataFrame:
    """Processor movements created in the report year."""
    return payments.balance_transactions_report(common.balance(spark, root), common.ORDER_YEAR)


def cents_to_net(spark: SparkSession, root: str) -> DataFrame:
    """Amount, fee and net of every processor movement in currency units."""
    return payments.cents_to_net(common.balance(spark, root))


def balance_dates(spark: SparkSession, root: str) -> DataFrame:
    """Processor epoch times as instants and report dates."""
    return payments.balance_dates(common.balance(spark, root))


def email_from_description(spark: SparkSession, root: str) -> DataFrame:
    """Buyer email of every processor movement, from its description."""
    return payments.email_from_description(common.balance(spark, root))


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Card payments matched to processor charges, with unmatched ids on either side."""
    return payments.payment_reconciliation(common.commerce(spark, root), common.balance(spark, root))


def refund_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every refund of the processor's history with its charge and shop order."""
    refunds = read_table(spark, root, "refunds")
    return payments.refund_ledger(common.balance(spark, root), refunds, common.commerce(spark, root), common.orders(spark, root))


def processor_monthly_statement(spark: SparkSession, root: str) -> DataFrame:
    """Charges, refunds, fees and payouts per month with opening and closing balance."""
    return payments.processor_monthly_statement(common.balance(spark, root))


def membership_payment_status(spark: SparkSession, root: str) -> DataFrame:
    """Whether each membership order of the report year was paid, declined, voided or refunded."""
    return payments.membership_payment_status(common.orders(spark, root), common.commerce(spark, root), refund_ledger(spark, root), common.ORDER_YEAR)
