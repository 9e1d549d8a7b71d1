"""Explicit schemas of every input and stored table.

Landed feeds are always read with these schemas, never inferred, so a
malformed document becomes nulls (or a reject) instead of a schema change.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

MONEY = T.StructType([T.StructField("value", S), T.StructField("currency", S)])

FORM_ENTRY = T.StructType([T.StructField("label", S), T.StructField("value", S)])
FORM = T.ArrayType(FORM_ENTRY)

VARIANT_OPTION = T.StructType([T.StructField("optionName", S), T.StructField("value", S)])
VARIANTS = T.ArrayType(VARIANT_OPTION)

BILLING_ADDRESS = T.StructType(
    [
        T.StructField(name, S)
        for name in (
            "firstName",
            "lastName",
            "address1",
            "address2",
            "city",
            "state",
            "countryCode",
            "postalCode",
            "phone",
        )
    ]
)

LINE_ITEM = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("variantId", S),
        T.StructField("sku", S),
        T.StructField("productId", S),
        T.StructField("productName", S),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unitPricePaid", MONEY),
        T.StructField("variantOptions", VARIANTS),
        T.StructField("customizations", FORM),
        T.StructField("imageUrl", S),
        T.StructField("lineItemType", S),
    ]
)

# One order document, as the shop's order feed and order webhooks deliver it.
ORDER_DOCUMENT = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("orderNumber", S),
        T.StructField("createdOn", S),
        T.StructField("modifiedOn", S),
        T.StructField("channel", S),
        T.StructField("channelName", S),
        T.StructField("testmode", T.BooleanType()),
        T.StructField("customerEmail", S),
        T.StructField("billingAddress", BILLING_ADDRESS),
        T.StructField("fulfillmentStatus", S),
        T.StructField("fulfilledOn", S),
        T.StructField("externalOrderReference", S),
        T.StructField("priceTaxInterpretation", S),
        T.StructField("subtotal", MONEY),
        T.StructField("shippingTotal", MONEY),
        T.StructField("discountTotal", MONEY),
        T.StructField("taxTotal", MONEY),
        T.StructField("refundedTotal", MONEY),
        T.StructField("grandTotal", MONEY),
        T.StructField("lineItems", T.ArrayType(LINE_ITEM)),
    ]
)

# A landed page of the order feed: the order document plus its landing time.
SHOP_ORDERS = T.StructType(list(ORDER_DOCUMENT.fields) + [T.StructField("fetchedAt", T.TimestampType())])

DEC = T.DecimalType(10, 2)
NTZ = T.TimestampNTZType()

# The stored line table: 38 columns in their declared order.
ORDER_LINES = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("order_number", S),
        T.StructField("created_on", NTZ),
        T.StructField("modified_on", NTZ),
        T.StructField("channel", S),
        T.StructField("testmode", T.BooleanType()),
        T.StructField("customer_email", S),
        T.StructField("billing_first_name", S),
        T.StructField("billing_last_name", S),
        T.StructField("billing_address1", S),
        T.StructField("billing_address2", S),
        T.StructField("billing_city", S),
        T.StructField("billing_state", S),
        T.StructField("billing_country_code", S),
        T.StructField("billing_postal_code", S),
        T.StructField("billing_phone", S),
        T.StructField("fulfillment_status", S),
        T.StructField("line_item_id", S),
        T.StructField("variant_id", S),
        T.StructField("variant_options", S),
        T.StructField("sku", S),
        T.StructField("product_id", S),
        T.StructField("product_name", S),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price_paid", DEC),
        T.StructField("image_url", S),
        T.StructField("line_item_type", S),
        T.StructField("customizations", S),
        T.StructField("subtotal", DEC),
        T.StructField("shipping_total", DEC),
        T.StructField("discount_total", DEC),
        T.StructField("tax_total", DEC),
        T.StructField("refunded_total", DEC),
        T.StructField("grand_total", DEC),
        T.StructField("channel_name", S),
        T.StructField("external_order_reference", S),
        T.StructField("fulfilled_on", NTZ),
        T.StructField("price_tax_interpretation", S),
    ]
)

FEE = T.StructType([T.StructField("amount", MONEY)])

PAYMENT = T.StructType(
    [
        T.StructField("creditCardType", S),
        T.StructField("provider", S),
        T.StructField("paidOn", S),
        T.StructField("externalTransactionId", S),
        T.StructField("processingFees", T.ArrayType(FEE)),
    ]
)

# One shop payment document.
COMMERCE_TRANSACTIONS = T.StructType(
    [
        T.StructField("salesOrderId", S),
        T.StructField("customerEmail", S),
        T.StructField("voided", T.BooleanType()),
        T.StructField("paymentGatewayError", S),
        T.StructField("modifiedOn", S),
        T.StructField("total", MONEY),
        T.StructField("totalTaxes", MONEY),
        T.StructField("totalNetPayment", MONEY),
        T.StructField("discounts", T.ArrayType(FEE)),
        T.StructField("payments", T.ArrayType(PAYMENT)),
    ]
)

# One movement of the card processor's balance history (cents, epoch seconds).
BALANCE_TRANSACTIONS = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("description", S),
        T.StructField("reporting_category", S),
        T.StructField("type", S),
        T.StructField("source", S),
        T.StructField("created", T.LongType()),
        T.StructField("available_on", T.LongType()),
        T.StructField("amount", T.LongType()),
        T.StructField("fee", T.LongType()),
    ]
)

# A raw webhook delivery (orders: JSON body; bookings: form-encoded body).
WEBHOOK = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("isBase64Encoded", T.BooleanType()),
        T.StructField("body", S),
    ]
)

FORM_VALUE = T.StructType([T.StructField("name", S), T.StructField("value", S)])
BOOKING_FORM = T.StructType([T.StructField("values", T.ArrayType(FORM_VALUE))])

# One version of a booking, valid from `valid_from` on.
APPOINTMENTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("firstName", S),
        T.StructField("lastName", S),
        T.StructField("email", S),
        T.StructField("phone", S),
        T.StructField("type", S),
        T.StructField("datetime", S),
        T.StructField("date", S),
        T.StructField("time", S),
        T.StructField("endTime", S),
        T.StructField("price", S),
        T.StructField("amountPaid", S),
        T.StructField("paid", S),
        T.StructField("forms", T.ArrayType(BOOKING_FORM)),
        T.StructField("valid_from", T.TimestampType()),
    ]
)

REFUNDS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("charge", T.StringType()),
        T.StructField("amount", T.LongType()),
        T.StructField("created", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

CLASS_SESSIONS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("capacity", T.IntegerType()),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "refunds": REFUNDS,
    "class_sessions": CLASS_SESSIONS,
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "order_webhooks": WEBHOOK,
    "commerce_transactions": COMMERCE_TRANSACTIONS,
    "balance_transactions": BALANCE_TRANSACTIONS,
    "booking_webhooks": WEBHOOK,
    "appointments": APPOINTMENTS,
}
