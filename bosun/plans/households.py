"""Households: people whose emails were named together on membership orders."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bosun import config
from bosun.functions import dates, forms, text
from bosun.operators import filters
from bosun.operators.components import components
from bosun.plans import membership

EMAIL_LABELS = ("Primary Email", "Secondary Member Email")


def plain_email(email: Column | str) -> Column:
    """An email as people compare them: in lower case, without white space around it."""
    return F.lower(text.strip_space(email))


def named_emails(suffixes: Iterable[str], labels: Iterable[str] = EMAIL_LABELS) -> Column:
    """All emails that a membership order names: the buyer's, and the answers in the forms of its membership lines."""
    suffixes, labels = tuple(suffixes), tuple(labels)
    lines = F.filter("lineItems", lambda li: forms.ends_with_any(li.getField("productName"), suffixes))
    answers = F.flatten(F.transform(lines, lambda li: forms.entries_with(forms.form_or_empty(li.getField("customizations")), labels)))
    return F.concat(F.array("customerEmail"), F.transform(answers, lambda e: e.getField("value")))


def member_households(orders: DataFrame, shared: Iterable[str] = config.SHARED_ACCOUNTS, suffixes: Iterable[str] = config.MEMBERSHIP_SUFFIXES) -> DataFrame:
    """email, household_id, emails and last_year of every email named on membership orders of any year.

    Emails that one order names are one household, and so are all that a chain of orders links. A household is called by its smallest email;
    `last_year` is the latest year in which an order named any of them. `shared` accounts, such as the club's counter, link nobody.
    """
    shared = [s.strip().lower() for s in shared]
    cleaned = F.transform(named_emails(suffixes), plain_email)
    usable = F.array_distinct(F.filter(cleaned, lambda e: e.isNotNull() & (e != "") & ~e.isin(shared)))
    named = filters.filter_orders_by_product(orders, suffixes).select(usable.alias("emails"), dates.iso_year("modifiedOn").alias("year"))
    # An email that very many orders name is one row from here on.
    people = named.select(F.explode("emails").alias("email"), F.get("emails", F.lit(0)).alias("first"), "year")
    people = people.groupBy("email", "first").agg(F.max("year").alias("year")).checkpoint()
    found = components(people.select(F.col("email").alias("a"), F.col("first").alias("b"))).withColumnRenamed("node", "email")
    each = people.groupBy("email").agg(F.max("year").alias("year")).join(found, "email", "left")
    each = each.select("email", F.coalesce("component", "email").alias("household_id"), "year").checkpoint()
    households = each.groupBy("household_id").agg(F.count("*").alias("emails"), F.max("year").alias("last_year"))
    return each.join(households, "household_id").select("email", "household_id", "emails", "last_year")


def mooring_renewals(orders: DataFrame, year: int, shared: Iterable[str] = config.SHARED_ACCOUNTS) -> DataFrame:
    """What became of every mooring of the year before: order_no, email, last_row, current_rows and status.

    A mooring is 'kept' if its holder's household has the same row in `year`, 'moved' if it has another one, else 'given_up'; 'unknown' if
    the order has no email or a shared one. `current_rows` lists the household's rows in `year`.
    """
    shared = [s.strip().lower() for s in shared]
    homes = member_households(orders, shared).select("email", "household_id").withColumnRenamed("email", "_email")

    def held(of: int) -> DataFrame:
        """The year's moorings with their household, null for emails that stand for none."""
        rows = membership.moorings_report(orders, of).select("order_no", "email", "row", plain_email("email").alias("_email"))
        joined = rows.join(homes, "_email", "left")
        known = (F.col("_email") != "") & ~F.col("_email").isin(shared)
        return joined.withColumn("household_id", F.when(known, F.coalesce("household_id", "_email")))

    now = held(year).where("household_id IS NOT NULL").groupBy("household_id").agg(F.sort_array(F.collect_set("row")).alias("rows"))
    before = held(year - 1).join(now, "household_id", "left")
    status = F.when(F.col("household_id").isNull(), "unknown").when(F.array_contains("rows", F.col("row")), "kept").when(F.col("rows").isNotNull(), "moved")
    return before.select("order_no", "email", F.col("row").alias("last_row"), F.coalesce(F.array_join("rows", ", "), F.lit("")).alias("current_rows"), status.otherwise("given_up").alias("status"))
