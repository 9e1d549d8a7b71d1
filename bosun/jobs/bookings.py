"""Booking jobs: decode, enrich, route, live state, rosters and ledgers (batch replay)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bosun.functions import dates, text
from bosun.jobs import common
from bosun.operators import bookings as ops
from bosun.plans import bookings as plan
from bosun.plans import membership
from bosun.session import scratch_path
from bosun.sinks.reports import read_wide_rosters, write_wide_rosters
from bosun.sources import webhooks
from bosun.sources.tables import read_table
from bosun.streaming import bookings as booking_stream


def _events(spark: SparkSession, root: str) -> plan.BookingEvents:
    return plan.booking_events(common.booking_webhooks(spark, root), common.appointments(spark, root))


def members(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (year, email) member pairs of the years that have bookings.

    The booking years are a handful of values, read first; the order feed
    is then scanned only from the earliest of them on, so years of order
    history without bookings are never parsed.
    """
    booking_years = common.appointments(spark, root).select(dates.iso_year("datetime").alias("y")).distinct()
    years = sorted(r.y for r in booking_years.collect() if r.y is not None)
    if not years:
        return spark.createDataFrame([], "year int, email string")
    orders = common.orders(spark, root, f"{years[0]:04d}-01-01")
    reports = membership.memberships_report_all_years(orders).where(F.col("year").isin(*years))
    return ops.member_emails(reports)


def decode_schedule_webhooks(spark: SparkSession, root: str) -> DataFrame:
    """Decode every booking notification; malformed ones go to a rejects table."""
    raw = common.booking_webhooks(spark, root)
    decoded = webhooks.decode_schedule_webhooks(raw)
    rejects = raw.join(decoded.where(~decoded["valid"]).select("event_id"), "event_id", "left_semi")
    rejects.write.mode("overwrite").parquet(scratch_path(spark, "booking-rejects"))
    return decoded


def enrich_events(spark: SparkSession, root: str) -> DataFrame:
    """Valid booking events with the appointment version in force when each arrived."""
    return ops.enriched_view(_events(spark, root).enriched)


def route_schedule_events(spark: SparkSession, root: str) -> DataFrame:
    """The route of every booking event (append, update, delete, ledger, ignored, rejected)."""
    return plan.routes(_events(spark, root))


def appointment_state(spark: SparkSession, root: str) -> DataFrame:
    """Live bookings after every event, one row per booking."""
    return plan.live_state(_events(spark, root)).drop("version")


def project_appointments(spark: SparkSession, root: str) -> DataFrame:
    """Every booking version as a report row."""
    return ops.project_appointments(common.appointments(spark, root))


def sanitize_class_names(spark: SparkSession, root: str) -> DataFrame:
    """Roster name of every booking type."""
    types = common.appointments(spark, root).select("type").distinct()
    return types.select("type", text.class_name("type").alias("class_name"))


def ledger_price_text(spark: SparkSession, root: str) -> DataFrame:
    """Ledger money text of every booking version."""
    return common.appointments(spark, root).select(
        "id",
        "valid_from",
        text.dollar_text("price").alias("list_price"),
        text.dollar_text("amountPaid").alias("amount_paid"),
    )


def verify_membership(spark: SparkSession, root: str) -> DataFrame:
    """Member status of every booking version for its own year."""
    versions = common.appointments(spark, root)
    rows = versions.select("id", "valid_from", "email", dates.iso_year("datetime").alias("year"))
    tagged = ops.verify_membership(rows, members(spark, root))
    return tagged.select("id", "valid_from", "year", "member_status")


def reservations_report(spark: SparkSession, root: str) -> DataFrame:
    """Live bookings without forms, with member status."""
    return plan.reservations_report(plan.live_state(_events(spark, root)), members(spark, root))


def lesson_roster_answers(spark: SparkSession, root: str) -> DataFrame:
    """Form answers of live bookings with forms, one row per question."""
    return plan.lesson_roster_answers(plan.live_state(_events(spark, root)))


def lesson_rosters(spark: SparkSession, root: str) -> DataFrame:
    """Publish one wide roster per year and class, and return all of them as published, with a column for every question."""
    out = scratch_path(spark, "rosters")
    written = write_wide_rosters(plan.lesson_rosters(plan.live_state(_events(spark, root))), out)
    return read_wide_rosters(spark, out, written)


def ledger(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows of completed orders and cancellations of bookings with forms."""
    return plan.ledger_rows(_events(spark, root), members(spark, root))


def _synced(spark: SparkSession, root: str) -> booking_stream.BookingTables:
    """The tables that the booking stream has written after all deliveries."""
    out = scratch_path(spark, "booking-sync")
    deliveries = common.booking_webhooks(spark, root)
    return booking_stream.replay_table(spark, deliveries, lambda: common.appointments(spark, root), lambda: members(spark, root), out)


def ledger_stream(spark: SparkSession, root: str) -> DataFrame:
    """Ledger events with their type, year and member status, as the booking stream appended them."""
    return plan.ledger_stream_rows(_synced(spark, root).ledger())


def class_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Class ledger rows: price text, paid flag and member status per event."""
    return plan.class_ledger(ledger(spark, root))


def combined_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows of all classes with the booking type as given."""
    return plan.combined_ledger(ledger(spark, root))


def locate_appointments(spark: SparkSession, root: str) -> DataFrame:
    """The published roster holding each live booking."""
    return plan.locate_appointments(plan.live_state(_events(spark, root)))


def delete_rows_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Live rows per published roster after applying deletes."""
    return plan.destination_counts(plan.live_state(_events(spark, root)))


def append_report_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows per class-ledger destination after appending every ledger event once."""
    return plan.ledger_destination_counts(ledger(spark, root))


def update_rows_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Rows published by scheduling after every change, cancellations not applied."""
    return plan.updated_rows(_events(spark, root))


def member_booking_activity(spark: SparkSession, root: str) -> DataFrame:
    """Live bookings and ledger rows per booking year and member status."""
    events = _events(spark, root)
    m = members(spark, root)
    return plan.member_booking_activity(plan.live_state(events), plan.ledger_rows(events, m), m)


def booking_webhook_sync(spark: SparkSession, root: str) -> DataFrame:
    """Replay the booking deliveries through the streaming sync and return each event's route."""
    return _synced(spark, root).routes()


def class_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Live bookings of each class and day against the planned seats."""
    return plan.class_capacity(plan.live_state(_events(spark, root)), read_table(spark, root, "class_sessions"))


def pivot_form_answers(spark: SparkSession, root: str) -> DataFrame:
    """Publish one wide roster per year and class, and return all bookings with the usual questions side by side."""
    out = scratch_path(spark, "rosters")
    state = plan.live_state(_events(spark, root)).checkpoint()
    write_wide_rosters(plan.lesson_rosters(state), out)
    return plan.pivot_form_answers(state)
