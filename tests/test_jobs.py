"""Whole-table checks of the publishing and ingest jobs against plain recomputations."""

from __future__ import annotations

import base64
import json
from decimal import Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from bosun import config
from bosun.__main__ import find_job, main
from bosun.jobs import common, ingest, payments, publish
from bosun.sources.orders import scan_orders
from bosun.sources.tables import read_table
from bosun.plans import membership
from tables import data_dir


def rows_of(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_scan_report_returns_the_published_year(spark):
    root = data_dir("sf0.01")
    got = publish.scan_report(spark, root)
    want = membership.memberships_report(common.orders(spark, root), common.ORDER_YEAR).withColumn("year", F.lit(common.ORDER_YEAR))
    cols = ["order_no", "primary_email", "secondary_email", "year"]
    assert rows_of(got, cols) == rows_of(want, cols)


def test_overwrite_report_keeps_earlier_year_and_replaces_the_last(spark):
    root = data_dir("sf0.01")
    y = common.ORDER_YEAR - 1
    landings = read_table(spark, root, "shop_orders")
    early = scan_orders(landings.where(f"fetchedAt < '{y}-12-15'"))
    earlier = membership.memberships_report(early, y - 1).withColumn("year", F.lit(y - 1))
    replaced = membership.memberships_report(scan_orders(landings), y).withColumn("year", F.lit(y))
    cols = ["order_no", "primary_email", "year"]
    assert rows_of(publish.overwrite_report(spark, root), cols) == sorted(rows_of(earlier, cols) + rows_of(replaced, cols))


def _fits(value, limit):
    return value is None or len(value) <= limit


def _overflows(money):
    if money is None or money.get("value") is None:
        return False
    try:
        v = Decimal(money["value"])
    except InvalidOperation:
        return False
    return abs(v.quantize(Decimal("0.01"))) >= Decimal("100000000")


def sequential_ingest(deliveries, stored_ids):
    """Plain Python replay of the all-or-nothing insertion, one delivery at a time."""
    stored = set(stored_ids)
    out = {}
    for d in sorted(deliveries, key=lambda d: (d["received_at"], d["event_id"])):
        text = d["body"]
        if d["isBase64Encoded"]:
            try:
                text = base64.b64decode(text, validate=True).decode()
            except Exception:
                text = None
        try:
            doc = json.loads(text) if text is not None else None
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            out[d["event_id"]] = (400, "bad_json", 0)
            continue
        lines = doc.get("lineItems") or []
        ids = [li.get("id") for li in lines]
        present = [i for i in ids if i is not None]
        billing = doc.get("billingAddress") or {}
        header = {
            "order_number": doc.get("orderNumber"),
            "channel": doc.get("channel"),
            "customer_email": doc.get("customerEmail"),
            "billing_first_name": billing.get("firstName"),
            "billing_last_name": billing.get("lastName"),
            "billing_address1": billing.get("address1"),
            "billing_address2": billing.get("address2"),
            "billing_city": billing.get("city"),
            "billing_state": billing.get("state"),
            "billing_country_code": billing.get("countryCode"),
            "billing_postal_code": billing.get("postalCode"),
            "billing_phone": billing.get("phone"),
            "fulfillment_status": doc.get("fulfillmentStatus"),
            "channel_name": doc.get("channelName"),
            "external_order_reference": doc.get("externalOrderReference"),
            "price_tax_interpretation": doc.get("priceTaxInterpretation"),
        }
        too_long = any(
            not _fits(v, config.LINE_TEXT_LIMITS[k])
            for li in lines
            for k, v in {
                **header,
                "id": li.get("id"),
                "line_item_id": li.get("id"),
                "variant_id": li.get("variantId"),
                "sku": li.get("sku"),
                "product_id": li.get("productId"),
                "product_name": li.get("productName"),
                "image_url": li.get("imageUrl"),
                "line_item_type": li.get("lineItemType"),
            }.items()
        )
        totals = ("subtotal", "shippingTotal", "discountTotal", "taxTotal", "refundedTotal", "grandTotal")
        overflow = any(_overflows(doc.get(t)) for t in totals) or any(_overflows(li.get("unitPricePaid")) for li in lines)
        missing = any(doc.get(k) is None for k in ("orderNumber", "createdOn", "modifiedOn")) or any(i is None for i in ids)
        if len(set(present)) != len(present) or stored & set(present):
            out[d["event_id"]] = (500, "duplicate_id", 0)
        elif missing:
            out[d["event_id"]] = (500, "missing_key", 0)
        elif too_long:
            out[d["event_id"]] = (500, "too_long", 0)
        elif overflow:
            out[d["event_id"]] = (500, "overflow", 0)
        else:
            stored |= set(present)
            out[d["event_id"]] = (200, None, len(ids))
    return out, stored


def test_order_ingest_jobs_equal_sequential_insertion(spark):
    root = data_dir("sf0.01")
    raw = common.order_webhooks(spark, root)
    deliveries = [r.asDict() for r in raw.distinct().collect()]
    stored_ids = [r.id for r in common.lines(spark, root).select("id").collect()]
    want, final_ids = sequential_ingest(deliveries, stored_ids)
    got = {r.event_id: (r.status, r.reason, r.lines_stored) for r in ingest.order_webhook_ingest(spark, root).collect()}
    assert got == want
    table = ingest.append_order_lines(spark, root)
    ids = [r.id for r in table.select("id").collect()]
    assert len(ids) == len(set(ids)) and set(ids) == final_ids


def test_command_line_runner_writes_a_new_folder_only(spark, tmp_path):
    out = str(tmp_path / "balance")
    main(["balance_transactions_report", data_dir("sf0.01"), out])
    assert spark.read.parquet(out).count() == payments.balance_transactions_report(spark, data_dir("sf0.01")).count()
    with pytest.raises(Exception):
        main(["balance_transactions_report", data_dir("sf0.01"), out])
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_report_export_has_one_header_and_every_row(spark):
    root = data_dir("sf0.01")
    lines = [r.line for r in publish.report_export(spark, root).collect()]
    report = membership.memberships_report(common.orders(spark, root), common.ORDER_YEAR)
    header = ",".join(f'"{c}"' for c in report.columns)
    assert lines.count(header) == 1
    assert len(lines) == report.count() + 1


def test_reconciliation_statuses_and_duplicate_charge_ids(spark):
    from bosun import schemas
    from bosun.plans import payments as pay

    def doc(order_id, charge, provider="CARDPAY", fees=("0.30",)):
        # A made-up shop payment document.
        def money(v):
            return {"value": v, "currency": "USD"}

        return {
            "salesOrderId": order_id, "customerEmail": "pat@example.com", "voided": False, "paymentGatewayError": None,
            "modifiedOn": "2026-02-01T00:00:00.000Z", "total": money("10.00"), "totalTaxes": money("0.00"),
            "totalNetPayment": money("9.70"), "discounts": [],
            "payments": [{"creditCardType": "VISA", "provider": provider, "paidOn": "2026-02-01T00:00:00.000Z",
                          "externalTransactionId": charge, "processingFees": [{"amount": money(f)} for f in fees]}],
        }

    shop = spark.createDataFrame([doc("o2", "ch_1"), doc("o1", "ch_1", fees=()), doc("o3", "ch_2"), doc("o4", "ch_9", provider="WALLETPAY")], schemas.COMMERCE_TRANSACTIONS)
    proc = spark.createDataFrame(
        [("t1", "Charge for pat@example.com", "charge", "charge", "ch_1", 0, 0, 1000, 30), ("t3", None, "charge", "charge", "ch_3", 0, 0, 500, 20)]
        + [(f"t{n}", None, "charge", "charge", None, 0, 0, n * 100, 0) for n in (4, 5)],
        schemas.BALANCE_TRANSACTIONS,
    )
    rows = pay.payment_reconciliation(shop, proc).collect()
    assert sorted((str(r.processor_total), r.status) for r in rows if r.charge_id is None) == [("4.00", "processor_only"), ("5.00", "processor_only")]
    got = {r.charge_id: (r.order_id, r.status, str(r.shop_fees) if r.shop_fees is not None else None) for r in rows if r.charge_id}
    assert got == {"ch_1": ("o1", "matched", "0.00"), "ch_2": ("o3", "shop_only", "0.30"), "ch_3": (None, "processor_only", None)}
