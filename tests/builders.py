"""Small hand-built inputs for edge-case tests.

All people, addresses and emails here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from itertools import count

from bosun import schemas

_ids = count(1)

UTC = dt.timezone.utc


def money(value: str | None) -> dict | None:
    return None if value is None else {"value": value, "currency": "USD"}


def line(product: str, form: list[tuple[str, str | None]] | None = None, variants: list[tuple[str, str]] | None = None, **extra) -> dict:
    n = next(_ids)
    return {
        "id": extra.get("id", f"line{n:020d}"),
        "variantId": None,
        "sku": extra.get("sku", f"SKU{n}"),
        "productId": f"p{n}",
        "productName": product,
        "quantity": 1,
        "unitPricePaid": money(extra.get("price", "10.00")),
        "variantOptions": None if variants is None else [{"optionName": k, "value": v} for k, v in variants],
        "customizations": None if form is None else [{"label": k, "value": v} for k, v in form],
        "imageUrl": None,
        "lineItemType": "PHYSICAL",
    }


def order(
    number: str,
    lines: list[dict],
    modified: str = "2026-05-01T10:00:00.000Z",
    created: str | None = None,
    email: str | None = "pat@example.com",
    oid: str | None = None,
    fetched: dt.datetime | None = None,
    first: str | None = "Pat",
    last: str | None = "Doe",
    address2: str | None = None,
    grand_total: str = "100.00",
) -> dict:
    return {
        "id": oid or f"order{number:>019}",
        "orderNumber": number,
        "createdOn": created or modified,
        "modifiedOn": modified,
        "channel": "web",
        "channelName": "Online Store",
        "testmode": False,
        "customerEmail": email,
        "billingAddress": {
            "firstName": first,
            "lastName": last,
            "address1": "1 Main",
            "address2": address2,
            "city": "Town",
            "state": "MA",
            "countryCode": "US",
            "postalCode": "01000",
            "phone": "555-0100",
        },
        "fulfillmentStatus": "FULFILLED",
        "fulfilledOn": None,
        "externalOrderReference": None,
        "priceTaxInterpretation": "EXCLUSIVE",
        "subtotal": money(grand_total),
        "shippingTotal": money("0.00"),
        "discountTotal": money("0.00"),
        "taxTotal": money("0.00"),
        "refundedTotal": money("0.00"),
        "grandTotal": money(grand_total),
        "lineItems": lines,
        "fetchedAt": fetched or dt.datetime(2026, 6, 1, tzinfo=UTC),
    }


def orders_df(spark, rows: list[dict]):
    return spark.createDataFrame(rows, schemas.SHOP_ORDERS)


def appointment(aid: int, valid_from: dt.datetime, forms: list[list[tuple[str, str]]] | None = None, **kw) -> dict:
    return {
        "id": aid,
        "firstName": kw.get("first", "Sam"),
        "lastName": kw.get("last", "Reed"),
        "email": kw.get("email", "sam@example.com"),
        "phone": kw.get("phone", "555-0101"),
        "type": kw.get("type", "Kayak Rental"),
        "datetime": kw.get("datetime", "2026-06-06T14:00:00-0400"),
        "date": "June 6, 2026",
        "time": "2:00pm",
        "endTime": "4:00pm",
        "price": kw.get("price", "50.00"),
        "amountPaid": kw.get("paid_amount", "0.00"),
        "paid": "no",
        "forms": [{"values": [{"name": n, "value": v} for n, v in f]} for f in (forms or [])],
        "valid_from": valid_from,
    }


def webhook(event_id: int, received_at: dt.datetime, body: str, b64: bool = False) -> dict:
    return {"event_id": event_id, "received_at": received_at, "isBase64Encoded": b64, "body": body}


def at(day: int, hour: int = 12, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, minute, tzinfo=UTC)
