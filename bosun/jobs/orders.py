"""Order jobs: each takes (spark, root folder of the landed tables) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bosun import config
from bosun.functions import dates, forms
from bosun.jobs import common
from bosun.operators import entries, filters, orders as order_ops, sets
from bosun.plans import households, membership
from bosun.session import scratch_path
from bosun.sources import orders as order_sources


def _since(year: int) -> str:
    return f"{year:04d}-01-01"


def scan_orders(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of each landed order, typed."""
    return common.orders(spark, root)


def scan_order_tables(spark: SparkSession, root: str) -> DataFrame:
    """Stored line table with forms and variants read back from JSON."""
    return order_sources.scan_order_tables(common.lines(spark, root))


def orders_report(spark: SparkSession, root: str) -> DataFrame:
    """Orders of the report year that bought a membership or a mooring, one wide row each."""
    y = common.ORDER_YEAR
    return membership.orders_report(common.orders(spark, root, _since(y)), y)


def memberships_report(spark: SparkSession, root: str) -> DataFrame:
    """Membership orders of the report year with household, contacts, children and photo consent."""
    y = common.ORDER_YEAR
    return membership.memberships_report(common.orders(spark, root, _since(y)), y)


def moorings_report(spark: SparkSession, root: str) -> DataFrame:
    """Mooring orders of the report year with boat details and the service flag."""
    y = common.ORDER_YEAR
    return membership.moorings_report(common.orders(spark, root, _since(y)), y)


def backfill_services(spark: SparkSession, root: str) -> DataFrame:
    """Mooring orders of the report year: their own service line and the flag that also counts separate service orders."""
    y = common.ORDER_YEAR
    rows = membership.moorings_with_services(common.orders(spark, root, _since(y)), y)
    return rows.select("order_no", "own_service", "services")


def membership_history(spark: SparkSession, root: str) -> DataFrame:
    """Membership orders of the history years, mooring lines ignored, with their order year."""
    years = common.HISTORY_YEARS
    return membership.membership_history(common.orders(spark, root, _since(min(years))), years).drop("customer_email")


def non_renewed_members(spark: SparkSession, root: str) -> DataFrame:
    """Publish the earlier years' membership history and the non-renewed list; return the list."""
    y, earlier = common.ORDER_YEAR, common.EARLIER_YEARS
    orders = common.orders(spark, root, _since(min(earlier)))
    return membership.publish_non_renewals(orders, y, earlier, scratch_path(spark, "non-renewals"))


def distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct buyer emails of the report year (case-sensitive)."""
    y = common.ORDER_YEAR
    return sets.distinct_customers(filters.filter_modified_year(common.orders(spark, root, _since(y)), y))


def except_customers(spark: SparkSession, root: str) -> DataFrame:
    """Earlier-year membership buyers who bought nothing in the report year."""
    y, earlier = common.ORDER_YEAR, common.EARLIER_YEARS
    return membership.except_membership_customers(common.orders(spark, root, _since(min(earlier))), y, earlier)


def orders_for_customers(spark: SparkSession, root: str) -> DataFrame:
    """Every order of the customers who bought in the year before the report year."""
    y = common.ORDER_YEAR
    all_orders = common.orders(spark, root)
    emails = sets.distinct_customers(filters.filter_modified_year(all_orders, y - 1))
    found = sets.orders_for_customers(all_orders, emails)
    return found.select("id", F.col("orderNumber").alias("order_number"), F.col("customerEmail").alias("customer_email"))


def union_years(spark: SparkSession, root: str) -> DataFrame:
    """Orders of the earlier years, each tagged with its year."""
    years = common.EARLIER_YEARS
    tagged = membership.orders_of_years(common.orders(spark, root, _since(min(years))), years)
    return tagged.select("id", F.col("orderNumber").alias("order_number"), F.col("order_year").alias("year"))


def unpivot_household(spark: SparkSession, root: str) -> DataFrame:
    """Every named person (primary, secondary, children) of every membership order."""
    return membership.household_people(common.orders(spark, root))


def filter_modified_window(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose latest version was modified inside the configured window."""
    lo, hi = common.WINDOW
    rows = filters.filter_modified_window(common.orders(spark, root, lo), lo, hi)
    return rows.select("id", F.col("orderNumber").alias("order_number"), dates.iso_wall_clock("modifiedOn").alias("modified_on"))


def filter_orders_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Orders with a membership line, and how many of their lines match."""
    suffixes = config.MEMBERSHIP_SUFFIXES
    rows = filters.filter_orders_by_product(common.orders(spark, root), suffixes)
    matching = F.size(F.filter("lineItems", lambda li: forms.ends_with_any(li.getField("productName"), suffixes)))
    return rows.select("id", F.col("orderNumber").alias("order_number"), matching.cast("int").alias("matching_lines"))


def project_order_header(spark: SparkSession, root: str) -> DataFrame:
    """Header fields of every order: number, billing name and address, status, totals, year."""
    return order_ops.project_order_header(common.orders(spark, root))


def billing_display(spark: SparkSession, root: str) -> DataFrame:
    """Billing name and one-line address of every landing of every order."""
    return order_ops.billing_display(common.landings(spark, root))


def flatten_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every order as a row of the 38-column line table."""
    return order_ops.flatten_order_lines(common.orders(spark, root))


def extract_membership_form(spark: SparkSession, root: str) -> DataFrame:
    """Membership form answers of every order with a membership line."""
    return order_ops.extract_membership_form(common.orders(spark, root))


def extract_children(spark: SparkSession, root: str) -> DataFrame:
    """Children and birth dates of every order with a membership line."""
    return order_ops.extract_children(common.orders(spark, root))


def extract_mooring_form(spark: SparkSession, root: str) -> DataFrame:
    """Mooring location, colour, phone and boat details of every order with a mooring spot."""
    return order_ops.extract_mooring_form(common.orders(spark, root))


def photo_consent(spark: SparkSession, root: str) -> DataFrame:
    """Child photo consent of every order with a membership line."""
    return order_ops.photo_consent(common.orders(spark, root))


def parse_orders(spark: SparkSession, root: str) -> DataFrame:
    """The wide parse of every order with a membership or mooring line."""
    parsed = order_ops.parse_orders(common.orders(spark, root), config.ORDER_REPORT_PRODUCTS)
    return parsed.select(
        "order_no",
        "primary_name",
        "primary_email",
        "home_address",
        "home_phone",
        "membership_type",
        "child_photo_approved",
        "mooring_location",
        "mooring_services",
        "year",
    )


def any_line_flag(spark: SparkSession, root: str) -> DataFrame:
    """Whether each order bought mooring services."""
    return order_ops.any_line_flag(common.orders(spark, root))


def money_value(spark: SparkSession, root: str) -> DataFrame:
    """Money fields of every order as exact decimals."""
    return order_ops.order_money(common.orders(spark, root))


def last_value_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Per order and form label: the last answer across lines and how often it was asked."""
    return entries.last_value_by_label(common.orders(spark, root))


def form_json_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every line's form and variants as stored JSON text, and the form read back from it."""
    lines = common.orders(spark, root).select(F.explode("lineItems").alias("li"))
    as_json = lines.select(
        F.col("li.id").alias("line_id"),
        forms.form_to_json(F.col("li.customizations")).alias("customizations_json"),
        forms.variants_to_json(F.col("li.variantOptions")).alias("variants_json"),
    )
    return as_json.select("*", forms.form_from_json("customizations_json").alias("entries"))


def unnest_form_entries(spark: SparkSession, root: str) -> DataFrame:
    """Person entries of every order's forms with their line and entry positions."""
    rows = entries.unnest_form_entries(common.orders(spark, root), config.NESTED_PERSON_LABELS)
    return rows.select("order_id", F.col("line_pos").cast("int"), F.col("entry_pos").cast("int"), "label", "value")


def lookup_next_entry(spark: SparkSession, root: str) -> DataFrame:
    """Birth date of every child entry: the entry right after it in its form."""
    rows = entries.unnest_form_entries(common.orders(spark, root), config.NESTED_PERSON_LABELS)
    return rows.select(
        "order_id",
        F.col("line_pos").cast("int"),
        F.col("entry_pos").cast("int"),
        entries.lookup_next_entry(rows, config.NESTED_CHILD_LABELS).alias("date_of_birth"),
    )


def lookup_primary_name(spark: SparkSession, root: str) -> DataFrame:
    """Household primary name for every non-primary person entry."""
    rows = entries.unnest_form_entries(common.orders(spark, root), config.NESTED_PERSON_LABELS)
    return rows.select(
        "order_id",
        F.col("line_pos").cast("int"),
        F.col("entry_pos").cast("int"),
        entries.lookup_primary_name(config.PRIMARY_NAME_LABELS).alias("primary_member_name"),
    )


def renewal_summary(spark: SparkSession, root: str) -> DataFrame:
    """Members per year with how many returned from the year before and renew the year after."""
    return membership.renewal_summary(common.orders(spark, root))


def member_households(spark: SparkSession, root: str) -> DataFrame:
    """Every email named on membership orders with its household."""
    return households.member_households(common.orders(spark, root))


def mooring_renewals(spark: SparkSession, root: str) -> DataFrame:
    """What became of last year's moorings."""
    return households.mooring_renewals(common.orders(spark, root), common.ORDER_YEAR)


def lapsed_member_contacts(spark: SparkSession, root: str) -> DataFrame:
    """A contact for every member who did not renew."""
    return membership.lapsed_member_contacts(common.orders(spark, root), common.ORDER_YEAR, common.EARLIER_YEARS)
