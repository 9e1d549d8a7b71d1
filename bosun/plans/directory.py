"""Member directories and the mooring roster.

The flat directory and the roster read the stored line table; the nested
directory reads order documents. All three generate rows from each line's
own form (no joins between rows), so their only shuffles are the
nested directory's final `distinct` and the roster's service flag.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bosun import config, schemas
from bosun.functions import dates, forms
from bosun.operators import entries, filters

DIRECTORY_COLUMNS = (
    "id",
    "order_number",
    "created_on",
    "product_name",
    "renewal_type",
    "home_address",
    "home_phone",
    "cell_phone",
    "member_name",
    "primary_email",
    "emergency_contact",
    "emergency_phone",
    "child_photo",
    "customizations",
    "relationship",
    "primary_name",
)


def directory_people(
    lines: DataFrame,
    year: int,
    product_pattern: str = "%Membership%",
    attributes: Mapping[str, Iterable[str]] = config.DIRECTORY_ATTRIBUTES,
) -> DataFrame:
    """Person rows of membership lines of a year, before the name filter and search.

    Each attribute is a lateral lookup of the line's JSON form (k answers
    give k rows, multiplied across attributes); each resulting row then
    yields its primary member, secondary member and five children as
    people with a relationship, in one generator.
    """
    base = filters.filter_product_lines(filters.filter_calendar_year(lines, year), "ilike", [product_pattern])
    base = base.select("id", "order_number", "created_on", "product_name", "customizations", forms.form_from_json("customizations").alias("_form"))
    wide = entries.lateral_attributes(base, "_form", attributes)
    people = F.array(
        F.struct(F.lit("Primary Member").alias("relationship"), F.col("primary_name").alias("member_name")),
        F.struct(F.lit("Secondary Member").alias("relationship"), F.col("secondary_name").alias("member_name")),
        *[F.struct(F.lit("Child Member").alias("relationship"), F.col(f"child_{n}_name").alias("member_name")) for n in range(1, 6)],
    )
    return wide.select("*", F.inline(people))


def member_directory_search(lines: DataFrame, year: int, term: str | None = "") -> DataFrame:
    """Searchable people of one year's membership lines from the stored line table (16 columns)."""
    people = filters.filter_non_blank(directory_people(lines, year), "member_name")
    return filters.search_names(people, term).select(*DIRECTORY_COLUMNS)


def search_directory(lines: DataFrame, year: int, term: str | None) -> DataFrame:
    """Directory people whose name matches the term: id, relationship and name."""
    people = filters.filter_non_blank(directory_people(lines, year), "member_name")
    return filters.search_names(people, term).select("id", "relationship", "member_name")


NESTED_COLUMNS = (
    "created_on",
    "primary_email",
    "product_name",
    "relation",
    "member_name",
    "address",
    "photography",
    "home_phone",
    "cell_phone",
    "emergency_contact_name",
    "emergency_contact_phone",
    "date_of_birth",
    "confirm_membership_type",
    "primary_member_name",
)


def nested_people(orders: DataFrame, year: int, term: str | None = "", product_pattern: str = "%Member%") -> DataFrame:
    """Person entries of membership-like lines of orders created in the year, not yet deduplicated."""
    created = orders.where(dates.in_year(dates.iso_wall_clock("createdOn"), year))
    person = entries.unnest_form_entries(created, config.NESTED_PERSON_LABELS)
    person = person.where(F.col("_line.productName").like(product_pattern))
    person = filters.filter_non_blank(person, "value")
    person = filters.search_names(person, term, "value")
    rows = person.select(
        dates.iso_wall_clock("createdOn").alias("created_on"),
        F.col("customerEmail").alias("primary_email"),
        F.col("_line.productName").alias("product_name"),
        F.col("label").alias("relation"),
        F.col("value").alias("member_name"),
        entries.lookup_next_entry(person, config.NESTED_CHILD_LABELS).alias("date_of_birth"),
        entries.lookup_primary_name(config.PRIMARY_NAME_LABELS).alias("primary_member_name"),
        "_form",
    )
    rows = entries.lateral_attributes(rows, "_form", config.NESTED_ATTRIBUTES)
    return rows.select(*NESTED_COLUMNS)


def member_directory_nested(orders: DataFrame, year: int, term: str | None = "") -> DataFrame:
    """Deduplicated person list with birth dates from nested orders of one year (14 columns)."""
    return nested_people(orders, year, term).distinct()


def distinct_directory_rows(orders: DataFrame, year: int, term: str | None = "") -> DataFrame:
    """Distinct nested-directory rows with how many raw rows each stands for."""
    grouped = nested_people(orders, year, term).groupBy(*NESTED_COLUMNS).agg(F.count(F.lit(1)).alias("count"))
    return grouped.select("primary_email", "relation", "member_name", "address", "date_of_birth", "count")


def service_order_numbers(lines: DataFrame, pattern: str = "%mooring services%") -> DataFrame:
    """Distinct order numbers having a line whose product name matches `pattern` in any case."""
    return lines.where(F.col("product_name").ilike(pattern)).select(F.col("order_number").alias("_svc_order")).distinct()


def flag_sibling_line(rows: DataFrame, lines: DataFrame, flag: str = "has_service") -> DataFrame:
    """Add whether any stored line (any year) of the same order number is a mooring service.

    Written as a left join to the distinct service order numbers, so the
    lookup side is as small as the set of serviced orders and each row
    matches at most once.
    """
    svc = service_order_numbers(lines)
    joined = rows.join(svc, rows["order_number"] == svc["_svc_order"], "left")
    return joined.withColumn(flag, F.col("_svc_order").isNotNull()).drop("_svc_order")


def mooring_row(product_name: Column, row_option: Column) -> Column:
    """'Shoreline' for shoreline products or a missing Row option, else the Row option."""
    return F.coalesce(F.when(product_name.ilike("%Shoreline%"), F.lit("Shoreline")).otherwise(row_option), F.lit("Shoreline"))


ROSTER_COLUMNS = (
    "location",
    "primary_name",
    "primary_email",
    "type_of_boat",
    "color",
    "letter",
    "row",
    "town_boat_permit",
    "identify_boat",
    "address",
    "phone",
    "mooring_services",
)


def mooring_roster(lines: DataFrame, year: int, product_pattern: str = "%Moorings%") -> DataFrame:
    """One row per mooring line of the year (and per answer combination) with a service flag."""
    base = filters.filter_product_lines(filters.filter_calendar_year(lines, year), "ilike", [product_pattern])
    base = base.select(
        "id",
        "order_number",
        "product_name",
        forms.form_from_json("customizations").alias("_form"),
        forms.form_from_json("variant_options", schemas.VARIANTS).alias("_variants"),
    )
    wide = entries.lateral_attributes(base, "_form", config.ROSTER_FORM_ATTRIBUTES)
    wide = entries.lateral_attributes(wide, "_variants", config.ROSTER_VARIANT_ATTRIBUTES, key="optionName")
    wide = filters.filter_non_blank(wide, "primary_name")
    flagged = flag_sibling_line(wide, lines)
    return flagged.select(
        F.col("product_name").alias("location"),
        "primary_name",
        "primary_email",
        "type_of_boat",
        "color",
        "letter",
        mooring_row(F.col("product_name"), F.col("row_option")).alias("row"),
        "town_boat_permit",
        "identify_boat",
        "address",
        "phone",
        F.when(F.col("has_service"), F.lit("Yes")).otherwise(F.lit("No")).alias("mooring_services"),
    )


def mooring_rows(lines: DataFrame, product_pattern: str = "%Moorings%") -> DataFrame:
    """Row letter of every mooring line, one row per Row option (null option if none)."""
    base = lines.where(F.col("product_name").ilike(product_pattern)).select(
        "id", "product_name", forms.form_from_json("variant_options", schemas.VARIANTS).alias("_variants")
    )
    wide = entries.lateral_attributes(base, "_variants", {"row_option": ("Row",)}, key="optionName")
    return wide.select("id", mooring_row(F.col("product_name"), F.col("row_option")).alias("row"))


def lateral_phone_attributes(lines: DataFrame) -> DataFrame:
    """Each stored line with its home phone, cell phone and address answers (row per combination)."""
    base = lines.select("id", forms.form_from_json("customizations").alias("_form"))
    wide = entries.lateral_attributes(
        base,
        "_form",
        {"home_phone": ("Home Phone",), "cell_phone": ("Cell Phone",), "address": ("Primary Address", "Address")},
    )
    return wide.select("id", "home_phone", "cell_phone", "address")
