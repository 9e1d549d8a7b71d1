"""Payment reports: shop payment documents, processor balance history, reconciliation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bosun import config, schemas
from bosun.functions import dates, money, text
from bosun.operators import filters
from bosun.operators import orders as order_ops


def _first_payment() -> Column:
    return F.get(F.col("payments"), F.lit(0))


def processing_fees(payment: Column) -> Column:
    """Exact sum of one payment's fees: 0.00 without fees, null without a payment."""
    fees = F.coalesce(payment.getField("processingFees"), F.array().cast(T.ArrayType(schemas.FEE)))
    return F.when(payment.isNull(), F.lit(None).cast(money.MONEY_TYPE)).otherwise(money.sum_fee_amounts(fees))


def sum_processing_fees(transactions: DataFrame) -> DataFrame:
    """Per payment document: the sum of its first payment's processing fees."""
    return transactions.select(F.col("salesOrderId").alias("order_id"), processing_fees(_first_payment()).alias("processing_fees"))


def normalize_commerce_transactions(transactions: DataFrame) -> DataFrame:
    """Flatten payment documents: totals, first discount, first payment and its fees, flags.

    Text from a missing payment is ''; numbers are null. Keeps `modifiedOn`
    for the year window.
    """
    p = _first_payment()
    return transactions.select(
        F.col("salesOrderId").alias("order_id"),
        F.col("customerEmail").alias("customer_email"),
        text.blank(dates.report_date(dates.iso_wall_clock(p.getField("paidOn")))).alias("paid_on"),
        money.money_value("total").alias("total"),
        money.money_value("totalTaxes").alias("tax"),
        processing_fees(p).alias("processing_fees"),
        money.money_value("totalNetPayment").alias("net_payment"),
        money.money_value(F.get(F.col("discounts"), F.lit(0)).getField("amount")).alias("discounts"),
        text.blank(p.getField("creditCardType")).alias("credit_card_type"),
        text.blank(p.getField("provider")).alias("provider"),
        text.blank(p.getField("externalTransactionId")).alias("charge_id"),
        F.when(F.col("voided"), F.lit("Yes")).otherwise(F.lit("No")).alias("voided"),
        text.blank(F.col("paymentGatewayError")).alias("payment_error"),
        F.col("modifiedOn"),
    )


COMMERCE_REPORT_COLUMNS = (
    "order_id",
    "customer_email",
    "paid_on",
    "total",
    "tax",
    "processing_fees",
    "net_payment",
    "discounts",
    "credit_card_type",
    "provider",
    "charge_id",
    "voided",
    "payment_error",
)


def commerce_transactions_report(transactions: DataFrame, year: int) -> DataFrame:
    """Shop payment documents modified (wall-clock) in the year, voided ones included."""
    lo, hi = dates.year_bounds(year)
    in_year = transactions.where(dates.in_window(dates.iso_wall_clock("modifiedOn"), lo, hi))
    return normalize_commerce_transactions(in_year).select(*COMMERCE_REPORT_COLUMNS)


def normalize_balance_transactions(movements: DataFrame, zone: str = "UTC") -> DataFrame:
    """Balance movements in currency units, with dates in `zone` and the buyer email.

    total = amount/100, fee = fee/100, net = total - fee, all exact decimals.
    """
    total = money.cents("amount")
    fee = money.cents("fee")
    created = dates.epoch_wall_clock("created", zone)
    return movements.select(
        "id",
        text.email_from_description("description").alias("customer_email"),
        text.blank(F.col("description")).alias("description"),
        dates.report_date(created).alias("paid_on"),
        dates.report_date(dates.epoch_wall_clock("available_on", zone)).alias("available_on"),
        total.alias("total"),
        fee.alias("processing_fees"),
        money.net(total, fee).alias("net_payment"),
        F.col("reporting_category").alias("category"),
        "type",
        F.col("source").alias("txn_id"),
        F.year(created).alias("year"),
    )


def balance_transactions_report(movements: DataFrame, year: int, zone: str = "UTC") -> DataFrame:
    """Balance movements of any type created in the year (in `zone`), in currency units.

    In UTC the year is pushed to the scan as an epoch range on `created`.
    """
    if zone.upper() in ("UTC", "Z", "+00:00"):
        lo = int(dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc).timestamp())
        hi = int(dt.datetime(year + 1, 1, 1, tzinfo=dt.timezone.utc).timestamp())
        movements = movements.where((F.col("created") >= lo) & (F.col("created") < hi))
    rows = normalize_balance_transactions(movements, zone).where(F.col("year") == year)
    return rows.select(
        F.col("id").alias("source_id"),
        "customer_email",
        "description",
        "paid_on",
        F.col("total"),
        "processing_fees",
        "net_payment",
        "category",
        "type",
        "txn_id",
    )


def cents_to_net(movements: DataFrame) -> DataFrame:
    """Amount, fee and net of each movement in currency units."""
    total = money.cents("amount")
    fee = money.cents("fee")
    return movements.select("id", total.alias("total"), fee.alias("fee"), money.net(total, fee).alias("net"))


def balance_dates(movements: DataFrame, zone: str = "UTC") -> DataFrame:
    """Epoch times as instants and as report date text in `zone`."""
    return movements.select(
        "id",
        F.timestamp_seconds("created").alias("created_at"),
        F.timestamp_seconds("available_on").alias("available_at"),
        dates.report_date(dates.epoch_wall_clock("created", zone)).alias("paid_on"),
        dates.report_date(dates.epoch_wall_clock("available_on", zone)).alias("available_text"),
    )


def email_from_description(movements: DataFrame) -> DataFrame:
    return movements.select("id", text.email_from_description("description").alias("email"))


def payment_reconciliation(transactions: DataFrame, movements: DataFrame, provider: str = config.CARD_PROVIDER) -> DataFrame:
    """Match shop card payments to processor charges by charge id.

    Shop side: every payment of `provider` (all payments, not only the
    first). Processor side: movements of type 'charge'. A full outer join on
    the charge id gives one row per id with its status; when several shop
    payments carry the same id, the one of the smallest `salesOrderId` is kept
    (a `min_by` before the join, so the join key is unique on both sides).
    Processor charges without an id stay as unmatched rows of their own.
    """
    pays = transactions.select(
        "salesOrderId",
        "voided",
        money.money_value("total").alias("shop_total"),
        F.posexplode("payments").alias("_pos", "_p"),
    ).where(F.col("_p.provider") == F.lit(provider))
    shop = (
        pays.select(
            F.col("_p.externalTransactionId").alias("charge_id"),
            F.struct(
                F.col("salesOrderId").alias("order_id"),
                F.col("shop_total"),
                processing_fees(F.col("_p")).alias("shop_fees"),
                F.col("voided"),
            ).alias("_shop"),
            F.col("salesOrderId"),
        )
        .where(F.col("charge_id").isNotNull())
        .groupBy("charge_id")
        .agg(F.min_by("_shop", F.struct("salesOrderId", "_shop")).alias("_shop"))
    )
    proc = movements.where(F.col("type") == "charge").select(
        F.col("source").alias("charge_id"),
        F.when(F.col("source").isNull(), F.col("id")).alias("_unnamed"),
        money.cents("amount").alias("processor_total"),
        money.cents("fee").alias("processor_fee"),
    )
    proc = proc.groupBy("charge_id", "_unnamed").agg(
        F.sum("processor_total").cast(money.MONEY_TYPE).alias("processor_total"),
        F.sum("processor_fee").cast(money.MONEY_TYPE).alias("processor_fee"),
    )
    joined = shop.join(proc, "charge_id", "full_outer")
    return joined.select(
        "charge_id",
        F.col("_shop.order_id").alias("order_id"),
        F.col("_shop.shop_total").alias("shop_total"),
        F.col("_shop.shop_fees").alias("shop_fees"),
        "processor_total",
        "processor_fee",
        F.col("_shop.voided").alias("voided"),
        F.when(F.col("_shop").isNotNull() & F.col("processor_total").isNotNull(), F.lit("matched"))
        .when(F.col("_shop").isNotNull(), F.lit("shop_only"))
        .otherwise(F.lit("processor_only"))
        .alias("status"),
    )


def refund_ledger(movements: DataFrame, refunds: DataFrame, transactions: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per refund movement, traced to its charge and shop order, whatever their years.

    Every join is to a key that is made unique first (earliest charge, smallest order id), so no refund is lost or
    repeated; what isn't found is null.
    """
    back = movements.where(F.col("type") == "refund").select(
        F.col("id").alias("movement_id"),
        F.col("source").alias("refund_id"),
        F.to_date(dates.epoch_wall_clock("created")).alias("refunded_on"),
        (-money.cents("amount")).cast(money.MONEY_TYPE).alias("refund_amount"),
    )
    charges = movements.where((F.col("type") == "charge") & F.col("source").isNotNull()).groupBy(F.col("source").alias("charge_id"))
    charges = charges.agg(F.min(F.struct("created", "id", "amount")).alias("c")).select(
        "charge_id",
        F.to_date(dates.epoch_wall_clock("c.created")).alias("charged_on"),
        money.cents("c.amount").alias("charged_amount"),
    )
    paid = transactions.select("salesOrderId", F.explode("payments.externalTransactionId").alias("charge_id")).where("charge_id is not null")
    paid = paid.groupBy("charge_id").agg(F.min("salesOrderId").alias("order_id"))
    bought = orders.select(F.col("id").alias("order_id"), F.col("orderNumber").alias("order_no"), F.col("customerEmail").alias("customer_email"))
    traced = back.join(refunds.select(F.col("id").alias("refund_id"), F.col("charge").alias("charge_id")), "refund_id", "left")
    traced = traced.join(charges, "charge_id", "left").join(paid, "charge_id", "left").join(bought, "order_id", "left")
    matched = F.when(F.col("order_id").isNotNull(), "order").when(F.col("charged_on").isNotNull(), "charge").otherwise("none")
    columns = ("movement_id", "refund_id", "refunded_on", "refund_amount", "charge_id", "charged_on", "charged_amount", "order_id", "order_no", "customer_email")
    return traced.select(*columns, matched.alias("matched"))


def processor_monthly_statement(movements: DataFrame, zone: str = "UTC") -> DataFrame:
    """The processor account per calendar month in `zone`, months without movements included.

    Movements are summed to one row per month first; only those few rows are ordered for the running balance.
    """
    month = F.trunc(F.to_date(dates.epoch_wall_clock("created", zone)), "month").alias("month")
    kinds = {"charges": "charge", "refunds": "refund", "payouts": "payout"}

    def total(amount: str, where: Column | None = None) -> Column:
        cents = F.col(amount) if where is None else F.when(where, F.col(amount))
        return (F.coalesce(F.sum(cents), F.lit(0)).cast("decimal(20,0)") / 100).cast(money.MONEY_TYPE)

    sums = [total("amount", F.col("type") == kind).alias(name) for name, kind in kinds.items()]
    other = total("amount", ~F.col("type").isin(*kinds.values())).alias("other")
    by_month = movements.groupBy(month).agg(*sums, other, total("fee").alias("fees"))
    months = by_month.agg(F.min("month").alias("a"), F.max("month").alias("b")).where("a is not null")
    months = months.select(F.explode(F.sequence("a", "b", F.expr("interval 1 month"))).alias("month"))
    whole = months.join(by_month, "month", "left").fillna(0, [*kinds, "other", "fees"])
    whole = whole.withColumn("net", F.expr("charges + refunds + payouts + other - fees").cast(money.MONEY_TYPE))
    closing = F.sum("net").over(Window.orderBy("month")).cast(money.MONEY_TYPE)
    whole = whole.withColumn("closing_balance", closing).withColumn("opening_balance", (F.col("closing_balance") - F.col("net")).cast(money.MONEY_TYPE))
    return whole.select("month", "opening_balance", *kinds, "other", "fees", "net", "closing_balance")


def membership_payment_status(orders: DataFrame, transactions: DataFrame, refunds: DataFrame, year: int) -> DataFrame:
    """Whether each membership order of `year` was paid: one row per order with its total and what was refunded in any year.

    `refunds` is a `refund_ledger`. An order's latest payment record counts. Status: 'unpaid' (no record or payment), 'voided', 'declined',
    'refunded' (in full) or 'paid'.
    """
    members = order_ops.parse_orders(filters.filter_modified_year(orders, year), config.MEMBERSHIP_SUFFIXES)
    record = F.struct("voided", "paymentGatewayError", (F.size("payments") > 0).alias("paid"))
    latest = transactions.groupBy(F.col("salesOrderId").alias("id")).agg(F.max_by(record, F.struct(dates.iso_instant("modifiedOn"), record)).alias("p"))
    back = refunds.where("order_id IS NOT NULL").groupBy(F.col("order_id").alias("id")).agg(F.sum("refund_amount").cast(money.MONEY_TYPE).alias("refunded"))
    joined = members.join(latest, "id", "left").join(back, "id", "left").withColumn("refunded", F.coalesce("refunded", F.lit(0).cast(money.MONEY_TYPE)))
    status = (
        F.when(F.col("p").isNull() | ~F.col("p.paid"), "unpaid")
        .when(F.col("p.voided"), "voided")
        .when(F.col("p.paymentGatewayError") != "", "declined")
        .when((F.col("refunded") > 0) & (F.col("refunded") >= F.col("price")), "refunded")
        .otherwise("paid")
    )
    return joined.select("order_no", "primary_email", F.col("price").alias("total"), "refunded", status.alias("status"))
