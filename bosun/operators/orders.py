"""Operators over order documents: header, line table rows and form extraction.

Every operator here is a projection of one order row: forms and lines are
read with higher-order functions inside that row, so none of them shuffles
and all of them keep the input's partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bosun import config
from bosun.functions import dates, forms, money, text


def _name(li: Column) -> Column:
    return li.getField("productName")


def project_order_header(orders: DataFrame) -> DataFrame:
    """Order number, billing name, email, one-line address, status, totals and modified year."""
    b = F.col("billingAddress")
    return orders.select(
        F.col("orderNumber").alias("order_no"),
        text.full_name(b.getField("firstName"), b.getField("lastName")).alias("name"),
        F.col("customerEmail").alias("email"),
        text.format_address(
            b.getField("address1"),
            b.getField("address2"),
            b.getField("city"),
            b.getField("state"),
            b.getField("postalCode"),
        ).alias("address"),
        F.col("fulfillmentStatus").alias("status"),
        money.money_value("grandTotal").alias("grand_total"),
        money.money_value("discountTotal").alias("discount"),
        dates.iso_year("modifiedOn").alias("year"),
    )


def billing_display(landings: DataFrame) -> DataFrame:
    """Billing full name and address text for every distinct landing of an order."""
    b = F.col("billingAddress")
    return landings.select(
        "id",
        F.col("modifiedOn").alias("modified_on"),
        text.full_name(b.getField("firstName"), b.getField("lastName")).alias("full_name"),
        text.format_address(
            b.getField("address1"),
            b.getField("address2"),
            b.getField("city"),
            b.getField("state"),
            b.getField("postalCode"),
        ).alias("address"),
    ).distinct()


def line_column_map(li: Column) -> dict[str, Column]:
    """The 38 columns of the stored line table for one line `li` of the current order row, in order."""
    b = F.col("billingAddress")
    dec = money.STORED_MONEY_TYPE
    return {
        "id": li.getField("id"),
        "order_number": F.col("orderNumber"),
        "created_on": dates.iso_wall_clock("createdOn"),
        "modified_on": dates.iso_wall_clock("modifiedOn"),
        "channel": F.col("channel"),
        "testmode": F.col("testmode"),
        "customer_email": F.col("customerEmail"),
        "billing_first_name": b.getField("firstName"),
        "billing_last_name": b.getField("lastName"),
        "billing_address1": b.getField("address1"),
        "billing_address2": b.getField("address2"),
        "billing_city": b.getField("city"),
        "billing_state": b.getField("state"),
        "billing_country_code": b.getField("countryCode"),
        "billing_postal_code": b.getField("postalCode"),
        "billing_phone": b.getField("phone"),
        "fulfillment_status": F.col("fulfillmentStatus"),
        "line_item_id": li.getField("id"),
        "variant_id": li.getField("variantId"),
        "variant_options": forms.variants_to_json(li.getField("variantOptions")),
        "sku": li.getField("sku"),
        "product_id": li.getField("productId"),
        "product_name": li.getField("productName"),
        "quantity": li.getField("quantity"),
        "unit_price_paid": money.money_value(li.getField("unitPricePaid"), dec),
        "image_url": li.getField("imageUrl"),
        "line_item_type": li.getField("lineItemType"),
        "customizations": forms.form_to_json(li.getField("customizations")),
        "subtotal": money.money_value("subtotal", dec),
        "shipping_total": money.money_value("shippingTotal", dec),
        "discount_total": money.money_value("discountTotal", dec),
        "tax_total": money.money_value("taxTotal", dec),
        "refunded_total": money.money_value("refundedTotal", dec),
        "grand_total": money.money_value("grandTotal", dec),
        "channel_name": F.col("channelName"),
        "external_order_reference": F.col("externalOrderReference"),
        "fulfilled_on": dates.iso_wall_clock("fulfilledOn"),
        "price_tax_interpretation": F.col("priceTaxInterpretation"),
    }


def order_line_columns(li: Column) -> list[Column]:
    """The 38 line-table columns of line `li`, aliased, in the table's order."""
    return [c.alias(name) for name, c in line_column_map(li).items()]


def flatten_order_lines(orders: DataFrame) -> DataFrame:
    """One 38-column line-table row per line item; orders without lines give none."""
    exploded = orders.select("*", F.explode("lineItems").alias("_line"))
    return exploded.select(*order_line_columns(F.col("_line")))


def any_line_flag(orders: DataFrame, product: str = config.MOORING_SERVICE) -> DataFrame:
    """Per order, 'Yes' if some line is exactly `product`, else 'No' (also with no lines)."""
    return orders.select(F.col("id").alias("order_id"), _service_flag(product).alias("mooring_services"))


def _service_flag(product: str) -> Column:
    return F.expr(f"if(coalesce(exists(lineItems, li -> li.productName = {forms.sql_literal(product)}), false), 'Yes', 'No')")


def order_money(orders: DataFrame) -> DataFrame:
    """Order money structs read as exact decimals (null when not a number)."""
    return orders.select(
        F.col("id").alias("order_id"),
        money.money_value("subtotal").alias("subtotal"),
        money.money_value("discountTotal").alias("discount_total"),
        money.money_value("taxTotal").alias("tax_total"),
        money.money_value("grandTotal").alias("grand_total"),
    )


def with_form_arrays(
    orders: DataFrame,
    membership_suffixes: Iterable[str] = config.MEMBERSHIP_SUFFIXES,
    mooring_names: Iterable[str] = config.MOORING_NAMES,
    include_moorings: bool = True,
) -> DataFrame:
    """Add the per-order arrays the form readers share.

    * `_mem_lines`, `_moor_lines`: membership lines (product suffix) and
      exact mooring lines, in order.
    * `_mem_entries`: entries of membership lines, in (line, entry) order,
      each with the value of the next entry of its own line.
    * `_moor_entries`: entries of mooring lines.
    * `_phone_entries`: membership 'Home Phone' answers (stripped) and
      mooring 'Phone' answers (as given), in line order.

    Computing them once lets every field read a small, already-filtered array.
    """
    is_mem = forms.sql_ends_with_any("li.productName", membership_suffixes)
    is_moor = forms.sql_one_of("li.productName", mooring_names) if include_moorings else "false"
    form = "coalesce(li.customizations, array())"
    home = f"transform(filter({form}, e -> {forms.sql_in('e.label', [config.HOME_PHONE_LABEL])}), e -> {forms.sql_strip('e.value')})"
    moor_phone = f"transform(filter({form}, e -> {forms.sql_in('e.label', [config.MOORING_PHONE_LABEL])}), e -> e.value)"
    phones = (
        f"flatten(transform(lineItems, li -> concat("
        f"if({is_mem}, {home}, cast(array() as array<string>)), "
        f"if({is_moor}, {moor_phone}, cast(array() as array<string>)))))"
    )
    staged = orders.select(
        "*",
        F.expr(f"filter(lineItems, li -> {is_mem})").alias("_mem_lines"),
        F.expr(f"filter(lineItems, li -> {is_moor})").alias("_moor_lines"),
        F.expr(phones).alias("_phone_entries"),
    )
    with_next = (
        "flatten(transform(_mem_lines, li -> transform(coalesce(li.customizations, array()), "
        "(e, i) -> named_struct('label', e.label, 'value', e.value, "
        "'next_value', get(coalesce(li.customizations, array()), i + 1).value))))"
    )
    return staged.select(
        "*",
        F.expr(with_next).alias("_mem_entries"),
        F.expr("flatten(transform(_moor_lines, li -> coalesce(li.customizations, array())))").alias("_moor_entries"),
    )


def _last(entries: str, label: str) -> str:
    return forms.sql_last_value(entries, [label])


def membership_columns() -> dict[str, Column]:
    """Membership-form fields over `_mem_entries`; absent answers are ''."""
    m = "_mem_entries"
    blank, strip = forms.sql_blank, forms.sql_strip
    sql = {
        "membership_type": blank("try_element_at(_mem_lines, -1).productName"),
        "renewal_type": blank(_last(m, config.RENEWAL_LABEL)),
        "home_phone_membership": blank(strip(_last(m, config.HOME_PHONE_LABEL))),
        "cell_phone": blank(strip(_last(m, config.CELL_PHONE_LABEL))),
        "address_override": (
            f"if({forms.sql_has_label(m, [config.PRIMARY_ADDRESS_LABEL])}, "
            f"{blank(_last(m, config.PRIMARY_ADDRESS_LABEL))}, cast(null as string))"
        ),
        "secondary_name": blank(_last(m, config.SECONDARY_NAME_LABEL)),
        "secondary_email": blank(_last(m, config.SECONDARY_EMAIL_LABEL)),
        "emergency_contact": blank(_last(m, config.EMERGENCY_NAME_LABEL)),
        "emergency_phone": blank(strip(_last(m, config.EMERGENCY_PHONE_LABEL))),
    }
    return {name: F.expr(s) for name, s in sql.items()}


def children_columns(labels: Iterable[str] = config.CHILD_LABELS) -> dict[str, Column]:
    """child_N_name and child_N_dob: the last entry labelled child N and the entry after it."""
    cols: dict[str, Column] = {}
    for n, label in enumerate(labels, start=1):
        entry = forms.sql_last_entry("_mem_entries", [label])
        cols[f"child_{n}_name"] = F.expr(forms.sql_blank(f"{entry}.value"))
        cols[f"child_{n}_dob"] = F.expr(forms.sql_blank(f"{entry}.next_value"))
    return cols


def photo_column(label: str = config.PHOTO_LABEL, consent: str = config.PHOTO_CONSENT) -> Column:
    """'Not Applicable' unless asked; then 'Yes' only for the exact consent sentence."""
    m = "_mem_entries"
    return F.expr(
        f"CASE WHEN NOT {forms.sql_has_label(m, [label])} THEN 'Not Applicable' "
        f"WHEN {forms.sql_last_value(m, [label])} = {forms.sql_literal(consent)} THEN 'Yes' ELSE 'No' END"
    )


def mooring_columns() -> dict[str, Column]:
    """Mooring fields: last mooring line wins; colour is the first option of the last line having options."""
    e = "_moor_entries"
    blank = forms.sql_blank
    color = "get(try_element_at(filter(_moor_lines, li -> size(coalesce(li.variantOptions, array())) > 0), -1).variantOptions, 0).value"
    sql = {
        "mooring_location": blank("try_element_at(_moor_lines, -1).productName"),
        "mooring_color": blank(color),
        "mooring_phone": blank(_last(e, config.MOORING_PHONE_LABEL)),
        "boat_type": blank(_last(e, config.BOAT_TYPE_LABEL)),
        "boat_color": blank(_last(e, config.BOAT_COLOR_LABEL)),
        "town_permit_no": blank(_last(e, config.PERMIT_LABEL)),
    }
    return {name: F.expr(s) for name, s in sql.items()}


def extract_membership_form(
    orders: DataFrame, membership_suffixes: Iterable[str] = config.MEMBERSHIP_SUFFIXES
) -> DataFrame:
    """Per order with a membership line: its form answers, last answer winning."""
    staged = with_form_arrays(filter_membership(orders, membership_suffixes), membership_suffixes, include_moorings=False)
    cols = membership_columns()
    return staged.select(
        F.col("orderNumber").alias("order_no"),
        cols["membership_type"].alias("membership_type"),
        cols["renewal_type"].alias("renewal_type"),
        cols["home_phone_membership"].alias("home_phone"),
        cols["cell_phone"].alias("cell_phone"),
        cols["address_override"].alias("address_override"),
        cols["secondary_name"].alias("secondary_name"),
        cols["secondary_email"].alias("secondary_email"),
        cols["emergency_contact"].alias("emergency_contact"),
        cols["emergency_phone"].alias("emergency_phone"),
    )


def filter_membership(orders: DataFrame, membership_suffixes: Iterable[str] = config.MEMBERSHIP_SUFFIXES) -> DataFrame:
    return orders.where(has_line_ending_with(membership_suffixes))


def extract_children(orders: DataFrame, membership_suffixes: Iterable[str] = config.MEMBERSHIP_SUFFIXES) -> DataFrame:
    """Up to five children per membership order; a birth date is the next entry of the same line."""
    staged = with_form_arrays(filter_membership(orders, membership_suffixes), membership_suffixes, include_moorings=False)
    cols = children_columns()
    return staged.select(F.col("orderNumber").alias("order_no"), *[c.alias(n) for n, c in cols.items()])


def photo_consent(orders: DataFrame, label: str = config.PHOTO_LABEL, consent: str = config.PHOTO_CONSENT) -> DataFrame:
    """Child photo consent per membership order: 'Not Applicable', 'Yes' or 'No'."""
    staged = with_form_arrays(filter_membership(orders), include_moorings=False)
    return staged.select(F.col("orderNumber").alias("order_no"), photo_column(label, consent).alias("child_photo_approved"))


def extract_mooring_form(orders: DataFrame, mooring_names: Iterable[str] = config.MOORING_NAMES) -> DataFrame:
    """Per order with an exact mooring product: location, colour, phone and boat details."""
    names = tuple(mooring_names)
    hit = F.exists("lineItems", lambda li: forms.is_one_of(_name(li), names))
    staged = with_form_arrays(orders.where(F.coalesce(hit, F.lit(False))), mooring_names=names)
    cols = mooring_columns()
    return staged.select(
        F.col("orderNumber").alias("order_no"),
        cols["mooring_location"].alias("mooring_location"),
        cols["mooring_color"].alias("mooring_color"),
        cols["mooring_phone"].alias("phone"),
        cols["boat_type"].alias("boat_type"),
        cols["boat_color"].alias("boat_color"),
        cols["town_permit_no"].alias("town_permit_no"),
    )


PARSED_ORDER_COLUMNS: tuple[str, ...] = (
    "order_no",
    "primary_name",
    "primary_email",
    "secondary_name",
    "secondary_email",
    "membership_type",
    "renewal_type",
    "fulfillment",
    "price",
    "discount",
    "home_address",
    "home_phone",
    "cell_phone",
    "emergency_contact",
    "emergency_phone",
    *[f"child_{n}_{k}" for n in range(1, 6) for k in ("name", "dob")],
    "child_photo_approved",
    "mooring_location",
    "mooring_color",
    "boat_type",
    "boat_color",
    "town_permit_no",
    "mooring_services",
    "year",
)


def parse_orders(
    orders: DataFrame,
    products: Iterable[str],
    membership_suffixes: Iterable[str] = config.MEMBERSHIP_SUFFIXES,
    mooring_names: Iterable[str] = config.MOORING_NAMES,
    include_moorings: bool = True,
    photo_label: str = config.PHOTO_LABEL,
    consent: str = config.PHOTO_CONSENT,
    service: str = config.MOORING_SERVICE,
    flags: dict[str, Iterable[str]] | None = None,
) -> DataFrame:
    """One wide row per order having a line whose product name ends with one of `products`.

    Header fields come from billing; membership fields, children and photo
    consent from membership lines; mooring fields from exact mooring lines
    (skipped entirely with `include_moorings=False`). The home phone is the
    last 'Home Phone' (membership) or 'Phone' (mooring) answer in line
    order, and the home address the last 'Primary Address' answer if any,
    else the billing address. Missing text is ''. Keeps `id` and the raw
    `customerEmail` and `modifiedOn` (as wall clock and as instant) for later joins.

    `flags` adds one boolean column per named product list (has a line
    ending with one of them), so several reports can share one parse.
    """
    qualifying = filter_orders_by_product_names(orders, products)
    staged = with_form_arrays(qualifying, membership_suffixes, mooring_names, include_moorings)
    b = F.col("billingAddress")
    header_address = text.format_address(
        b.getField("address1"), b.getField("address2"), b.getField("city"), b.getField("state"), b.getField("postalCode")
    )
    mem = membership_columns()
    kids = children_columns()
    moor = mooring_columns()
    phone = F.expr(forms.sql_blank("try_element_at(_phone_entries, -1)"))
    out = {
        "order_no": F.col("orderNumber"),
        "primary_name": text.full_name(b.getField("firstName"), b.getField("lastName")),
        "primary_email": text.blank(F.col("customerEmail")),
        "secondary_name": mem["secondary_name"],
        "secondary_email": mem["secondary_email"],
        "membership_type": mem["membership_type"],
        "renewal_type": mem["renewal_type"],
        "fulfillment": text.blank(F.col("fulfillmentStatus")),
        "price": money.money_value("grandTotal"),
        "discount": money.money_value("discountTotal"),
        "home_address": F.coalesce(mem["address_override"], header_address),
        "home_phone": phone,
        "cell_phone": mem["cell_phone"],
        "emergency_contact": mem["emergency_contact"],
        "emergency_phone": mem["emergency_phone"],
        **kids,
        "child_photo_approved": photo_column(photo_label, consent),
        "mooring_location": moor["mooring_location"],
        "mooring_color": moor["mooring_color"],
        "boat_type": moor["boat_type"],
        "boat_color": moor["boat_color"],
        "town_permit_no": moor["town_permit_no"],
        "mooring_services": _service_flag(service),
        "year": dates.iso_year("modifiedOn"),
    }
    flag_cols = [has_line_ending_with(names).alias(flag) for flag, names in (flags or {}).items()]
    return staged.select(
        *[c.alias(n) for n, c in out.items()],
        F.col("id"),
        F.col("customerEmail").alias("customer_email"),
        dates.iso_wall_clock("modifiedOn").alias("modified_on"),
        dates.iso_instant("modifiedOn").alias("modified_at"),
        *flag_cols,
    )


def has_line_ending_with(products: Iterable[str]) -> Column:
    """The order has a line whose product name ends with one of `products`."""
    return F.expr(f"coalesce(exists(lineItems, li -> {forms.sql_ends_with_any('li.productName', products)}), false)")


def filter_orders_by_product_names(orders: DataFrame, products: Iterable[str]) -> DataFrame:
    return orders.where(has_line_ending_with(products))
