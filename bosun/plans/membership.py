"""Yearly order reports: orders, memberships, moorings, history and non-renewals.

Each report is `scan_orders` -> year window -> `parse_orders` -> projection.
Parsing reads forms inside each order row, so the only shuffles are the
latest-version pick of `scan_orders` and, for moorings and non-renewals,
one join against a distinct set of emails.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bosun import config
from bosun.functions import dates, text
from bosun.operators import filters, orders as order_ops, sets
from bosun.sinks import reports as sink
from bosun.sinks.tables import PartitionedTable
from bosun.sources.reports import scan_report

WHO = (
    "order_no",
    "primary_name",
    "primary_email",
    "secondary_name",
    "secondary_email",
    "membership_type",
    "renewal_type",
)
CONTACT = ("home_address", "home_phone", "cell_phone", "emergency_contact", "emergency_phone")
CHILDREN = tuple(f"child_{n}_{k}" for n in range(1, 6) for k in ("name", "dob"))

ORDERS_REPORT_COLUMNS = (
    *WHO,
    "fulfillment",
    "price",
    "discount",
    *CONTACT,
    *CHILDREN,
    "child_photo_approved",
    "mooring_location",
    "mooring_color",
    "boat_type",
    "boat_color",
    "town_permit_no",
    "mooring_services",
)
MEMBERSHIPS_REPORT_COLUMNS = (*WHO, *CONTACT, *CHILDREN, "child_photo_approved")
HISTORY_COLUMNS = (*WHO, *CONTACT, *CHILDREN)


def parsed_for_year(orders: DataFrame, year: int, products: Iterable[str], include_moorings: bool = True) -> DataFrame:
    """`parse_orders` over the orders whose modified wall-clock time lies in the year."""
    return order_ops.parse_orders(filters.filter_modified_year(orders, year), products, include_moorings=include_moorings)


def orders_report(orders: DataFrame, year: int) -> DataFrame:
    """One row per order of the year that bought a membership or a mooring (32 columns)."""
    parsed = parsed_for_year(orders, year, config.ORDER_REPORT_PRODUCTS)
    return parsed.select(*ORDERS_REPORT_COLUMNS)


def memberships_report(orders: DataFrame, year: int) -> DataFrame:
    """One row per membership order of the year (23 columns); a customer may repeat."""
    parsed = parsed_for_year(orders, year, config.MEMBERSHIP_SUFFIXES)
    return parsed.select(*MEMBERSHIPS_REPORT_COLUMNS)


def memberships_report_all_years(orders: DataFrame) -> DataFrame:
    """`memberships_report` for every year at once, with its `year` (the modified year)."""
    parsed = order_ops.parse_orders(orders, config.MEMBERSHIP_SUFFIXES)
    return parsed.select(*MEMBERSHIPS_REPORT_COLUMNS, "year")


def service_only_customers(parsed: DataFrame) -> DataFrame:
    """Distinct emails that bought mooring services in an order without a mooring spot."""
    return (
        parsed.where((F.col("mooring_services") == "Yes") & (F.col("mooring_location") == ""))
        .where(F.col("customer_email").isNotNull())
        .select(F.col("customer_email").alias("_svc_email"))
        .distinct()
    )


def backfill_services(moorings: DataFrame, service_customers: DataFrame) -> DataFrame:
    """Mark a mooring order as serviced when its customer bought the service separately.

    `own_service` keeps the order's own flag; `services` is 'Yes' when the
    order has the service line or its exact email is a service-only buyer of
    the same year. Null emails never match. The right side is a distinct
    email set, so a customer with very many orders meets one row.
    """
    joined = moorings.join(service_customers, moorings["customer_email"] == service_customers["_svc_email"], "left")
    return joined.select(
        *[c for c in moorings.columns],
        F.col("mooring_services").alias("own_service"),
        F.when((F.col("mooring_services") == "Yes") | F.col("_svc_email").isNotNull(), F.lit("Yes"))
        .otherwise(F.lit("No"))
        .alias("services"),
    )


def moorings_with_services(orders: DataFrame, year: int, backfill: bool = True) -> DataFrame:
    """Parsed mooring orders of the year with `own_service` and `services` flags."""
    parsed = parsed_for_year(orders, year, config.MOORING_REPORT_PRODUCTS)
    moorings = filters.filter_non_blank(parsed, "mooring_location")
    if not backfill:
        return moorings.select("*", F.col("mooring_services").alias("own_service"), F.col("mooring_services").alias("services"))
    return backfill_services(moorings, service_only_customers(parsed))


def moorings_report(orders: DataFrame, year: int, backfill: bool = True) -> DataFrame:
    """One row per order of the year with an exact mooring product (10 columns)."""
    rows = moorings_with_services(orders, year, backfill)
    return rows.select(
        "order_no",
        F.col("primary_name").alias("name"),
        F.col("primary_email").alias("email"),
        F.col("home_phone").alias("phone"),
        F.col("mooring_location").alias("row"),
        F.col("mooring_color").alias("color_position"),
        "boat_type",
        "boat_color",
        "town_permit_no",
        "services",
    )


def orders_of_years(orders: DataFrame, years: Iterable[int]) -> DataFrame:
    """Orders whose modified wall-clock year is one of `years`, tagged with it.

    Years split the orders, so this single filtered scan equals the union of
    the per-year sets, without scanning the feed once per year.
    """
    years = sorted(set(years))
    year = dates.iso_year("modifiedOn")
    return orders.where(year.isin(*years)).withColumn("order_year", year)


def membership_history(orders: DataFrame, years: Iterable[int]) -> DataFrame:
    """Membership orders of each given year (22 columns plus `order_year`).

    Mooring lines are ignored entirely, so the home phone comes only from
    membership answers.
    """
    tagged = orders_of_years(orders, years)
    parsed = order_ops.parse_orders(tagged, config.MEMBERSHIP_SUFFIXES, include_moorings=False)
    return parsed.select(*HISTORY_COLUMNS, F.col("year").alias("order_year"), "customer_email")


def current_buyers(orders: DataFrame, year: int) -> DataFrame:
    """Distinct buyer emails of any order modified in the year."""
    return sets.distinct_customers(filters.filter_modified_year(orders, year))


def non_renewed_members(orders: DataFrame, year: int, earlier_years: Iterable[int]) -> DataFrame:
    """Earlier membership orders whose buyer placed no order of any kind in `year`.

    One null-safe anti join of the earlier membership orders against the
    distinct current buyers: exact, case-sensitive, null equal to null. A
    lapsed member appears once per earlier order.
    """
    history = membership_history(orders, earlier_years)
    lapsed = sets.exclude_customers(history, current_buyers(orders, year))
    return lapsed.select(*HISTORY_COLUMNS, "order_year")


def except_membership_customers(orders: DataFrame, year: int, earlier_years: Iterable[int]) -> DataFrame:
    """Distinct earlier membership buyers minus distinct buyers of any order of `year`."""
    earlier = sets.distinct_customers(filters.filter_orders_by_product(orders_of_years(orders, earlier_years), config.MEMBERSHIP_SUFFIXES))
    return sets.except_customers(earlier, current_buyers(orders, year))


def household_people(orders: DataFrame) -> DataFrame:
    """Members of every membership order of every year, one row per named person."""
    return sets.unpivot_household(memberships_report_all_years(orders))


def publish_non_renewals(orders: DataFrame, year: int, earlier_years: Iterable[int], out: str) -> DataFrame:
    """Publish the membership history of the earlier years and the non-renewed list of `year`.

    `out/membership_history` is partitioned by `order_year`: each partition
    is one earlier year's history and the table as a whole is all of them.
    `out/non_renewed/year=Y` holds the non-renewed list; it is returned as
    published.
    """
    history = membership_history(orders, earlier_years)
    history = history.drop("customer_email")
    PartitionedTable(orders.sparkSession, f"{out.rstrip('/')}/membership_history", history.drop("order_year").schema, "order_year").replace(history)
    lapsed = non_renewed_members(orders, year, earlier_years)
    path = f"{out.rstrip('/')}/non_renewed"
    sink.overwrite_report(lapsed.withColumn("year", F.lit(year)), path, year)
    return scan_report(orders.sparkSession, path, lapsed.withColumn("year", F.lit(year)).schema, year=year).drop("year")


def renewal_summary(orders: DataFrame, suffixes: Iterable[str] = config.MEMBERSHIP_SUFFIXES) -> DataFrame:
    """Per year: member emails, how many were members the year before, and how many renew the year after.

    A member is a distinct, non-null buyer email with a membership order
    modified (wall clock) in that year. Each (year, email) pair appears
    once before the joins, so a buyer with very many orders is one row.
    """
    members = (
        filters.filter_orders_by_product(orders, suffixes)
        .where(F.col("customerEmail").isNotNull())
        .select(dates.iso_year("modifiedOn").alias("year"), F.col("customerEmail").alias("email"))
        .distinct()
    )
    before = members.select((F.col("year") + 1).alias("year"), "email", F.lit(True).alias("_was_member"))
    after = members.select((F.col("year") - 1).alias("year"), "email", F.lit(True).alias("_renews"))
    flagged = members.join(before, ["year", "email"], "left").join(after, ["year", "email"], "left")
    return flagged.groupBy("year").agg(
        F.count(F.lit(1)).alias("members"),
        F.count("_was_member").alias("returning_members"),
        F.count("_renews").alias("renewed_next_year"),
    )


def lapsed_member_contacts(orders: DataFrame, year: int, earlier_years: Iterable[int]) -> DataFrame:
    """How to reach each member of `earlier_years` who bought nothing in `year`: one row per buyer email.

    Name, address and phone come from the buyer's latest order after the last membership order, if there is one without a
    membership; what it lacks, and the cell phone, come from the membership order.
    """
    parsed = order_ops.parse_orders(orders_of_years(orders, earlier_years), config.MEMBERSHIP_SUFFIXES, include_moorings=False)
    lapsed = sets.exclude_customers(parsed, current_buyers(orders, year))
    kept = F.struct("order_no", "year", "primary_name", "home_address", "home_phone", "cell_phone", "modified_at")
    members = lapsed.groupBy("primary_email").agg(F.max_by(kept, F.struct("modified_at", "id")).alias("m"))

    b = F.col("billingAddress")
    address = text.format_address(b["address1"], b["address2"], b["city"], b["state"], b["postalCode"])
    others = orders.where(~order_ops.has_line_ending_with(config.MEMBERSHIP_SUFFIXES)).select(
        text.blank("customerEmail").alias("primary_email"),
        F.struct(dates.iso_instant("modifiedOn").alias("at"), "id").alias("version"),
        F.struct(F.col("orderNumber").alias("order_no"), text.full_name(b["firstName"], b["lastName"]).alias("name"), address.alias("address"), text.strip_space(b["phone"]).alias("phone")).alias("c"),
    )
    later = others.join(members.select("primary_email", F.col("m.modified_at").alias("_since")), "primary_email").where(F.col("version.at") > F.col("_since"))
    contacts = later.groupBy("primary_email").agg(F.max_by("c", "version").alias("c"))

    def either(contact: str, member: str) -> Column:
        return F.when(text.strip_space(contact) != "", F.col(contact)).otherwise(F.col(member))

    return members.join(contacts, "primary_email", "left").select(
        "primary_email",
        F.col("m.order_no").alias("membership_order_no"),
        F.col("m.year").alias("membership_year"),
        F.col("c.order_no").alias("contact_order_no"),
        either("c.name", "m.primary_name").alias("name"),
        either("c.address", "m.home_address").alias("address"),
        either("c.phone", "m.home_phone").alias("phone"),
        F.col("m.cell_phone").alias("cell_phone"),
    )
