"""Booking reports: reservations, lesson rosters and ledgers from booking notifications.

The batch plan replays every delivery at once:

    booking_webhooks -> decode -> enrich (as-of the appointment versions)
        -> route -> live state (per-id maxima) -> reservations / rosters
        -> ledger rows (completed orders, cancellations with forms)

with member status joined from the yearly membership report. The
streaming plan (`bosun.streaming.bookings`) runs the same operators per
micro-batch and gives the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bosun import config
from bosun.functions import dates, text
from bosun.operators import bookings as ops
from bosun.sources import webhooks


@dataclass
class BookingEvents:
    """Decoded and enriched booking events of one replay."""

    decoded: DataFrame
    enriched: DataFrame
    versions: DataFrame


def booking_events(raw: DataFrame, versions: DataFrame) -> BookingEvents:
    decoded = webhooks.decode_schedule_webhooks(raw)
    return BookingEvents(decoded, ops.enrich_events(decoded, versions), versions)


def routes(events: BookingEvents) -> DataFrame:
    return ops.route_schedule_events(events.decoded, events.enriched)


def live_state(events: BookingEvents) -> DataFrame:
    """Live bookings, one row per id, with the version of their last change."""
    return ops.appointment_state(events.enriched)


def _version_columns(v: Column) -> list[Column]:
    return [
        text.full_name(v.getField("firstName"), v.getField("lastName")).alias("name"),
        v.getField("email").alias("email"),
        v.getField("phone").alias("phone"),
    ]


def _booking_year(v: Column) -> Column:
    return dates.iso_year(v.getField("datetime"))


def reservations_report(state: DataFrame, members: DataFrame) -> DataFrame:
    """Live bookings without forms, with member status, per booking year."""
    v = F.col("version")
    rows = state.where(~F.col("has_forms")).select(
        F.col("id").alias("order_id"),
        *_version_columns(v),
        v.getField("date").alias("date_requested"),
        v.getField("time").alias("time_in"),
        v.getField("endTime").alias("time_out"),
        v.getField("type").alias("type"),
        _booking_year(v).alias("year"),
    )
    tagged = ops.verify_membership(rows, members)
    return tagged.select("order_id", "name", "email", "phone", "date_requested", "time_in", "time_out", "type", "member_status", "year")


def _questions(v: Column) -> Column:
    """All questions of all forms of a version in order, with their occurrence number."""
    values_type = "array<struct<name:string,value:string>>"
    qs = F.flatten(
        F.transform(
            F.coalesce(v.getField("forms"), F.array().cast(f"array<struct<values:{values_type}>>")),
            lambda f: F.coalesce(f.getField("values"), F.array().cast(values_type)),
        )
    )
    return F.transform(
        qs,
        lambda q, i: F.struct(
            q.getField("name").alias("question"),
            F.size(F.filter(F.slice(qs, 1, i + 1), lambda p: p.getField("name").eqNullSafe(q.getField("name")))).alias("occurrence"),
            i.alias("position"),
            q.getField("value").alias("answer"),
        ),
    )


def lesson_roster_answers(state: DataFrame) -> DataFrame:
    """Form answers of live bookings with forms, one row per question, in long form."""
    v = F.col("version")
    rows = state.where(F.col("has_forms")).select(
        _booking_year(v).alias("year"),
        text.class_name(v.getField("type")).alias("class_name"),
        F.col("id").alias("order_id"),
        F.inline(_questions(v)),
    )
    return rows.select("year", "class_name", "order_id", "question", "occurrence", "position", "answer")


def lesson_rosters(state: DataFrame) -> DataFrame:
    """Per year and class, live bookings with forms and their answers in the order asked.

    `answers` lists (question, occurrence, answer) for every question of the
    booking's forms, so a question asked twice keeps both answers. A
    roster's wide columns are its distinct (question, occurrence) pairs;
    `bosun.sinks.reports.write_wide_rosters` writes one wide table per class.
    """
    v = F.col("version")
    return state.where(F.col("has_forms")).select(
        _booking_year(v).alias("year"),
        text.class_name(v.getField("type")).alias("class_name"),
        F.col("id").alias("order_id"),
        *_version_columns(v),
        v.getField("date").alias("date_requested"),
        _answers(v).alias("answers"),
    )


def _answers(v: Column) -> Column:
    return F.transform(
        _questions(v),
        lambda q: F.struct(q.getField("question"), q.getField("occurrence"), q.getField("answer")),
    )


def ledger_rows(events: BookingEvents, members: DataFrame) -> DataFrame:
    """One ledger row per completed order and per cancellation of a booking with forms.

    The class ledger and the combined ledger are two projections of this
    one table, so both are always written in the same step.
    """
    v = F.col("version")
    route = ops.route_column(F.col("action"), ops.has_forms(v.getField("forms")))
    e = events.enriched.where(F.col("found") & route.isin("ledger", "delete_and_ledger"))
    rows = e.select(
        "event_id",
        F.col("appointment_id").alias("order_id"),
        *_version_columns(v),
        v.getField("type").alias("type"),
        text.class_name(v.getField("type")).alias("class_name"),
        v.getField("date").alias("order_placed"),
        text.dollar_text(v.getField("price")).alias("list_price"),
        text.dollar_text(v.getField("amountPaid")).alias("amount_paid"),
        v.getField("paid").alias("paid"),
        _booking_year(v).alias("year"),
        "action",
    )
    return ops.verify_membership(rows, members)


CLASS_LEDGER_COLUMNS = (
    "event_id",
    "order_id",
    "name",
    "email",
    "phone",
    "order_placed",
    "list_price",
    "amount_paid",
    "paid",
    "member_status",
    "class_name",
    "year",
    "action",
)
COMBINED_LEDGER_COLUMNS = (
    "event_id",
    "order_id",
    "name",
    "email",
    "phone",
    "type",
    "order_placed",
    "list_price",
    "amount_paid",
    "paid",
    "member_status",
    "year",
    "action",
)


def class_ledger(ledger: DataFrame) -> DataFrame:
    return ledger.select(*CLASS_LEDGER_COLUMNS)


def combined_ledger(ledger: DataFrame) -> DataFrame:
    return ledger.select(*COMBINED_LEDGER_COLUMNS)


def ledger_stream_rows(ledger: DataFrame) -> DataFrame:
    return ledger.select("event_id", "order_id", "action", "type", "year", "member_status")


def destination(state: DataFrame) -> Column:
    v = F.col("version")
    return F.when(F.col("has_forms"), text.class_name(v.getField("type"))).otherwise(F.lit(config.RESERVATIONS))


def published_rosters(state: DataFrame, members: DataFrame) -> DataFrame:
    """Every live booking as a published roster row, with its year and destination.

    Reservations and class rosters share one table: rows of a class roster
    carry their form answers (`answers`), reservation rows their times and
    type.
    """
    v = F.col("version")
    rows = state.select(
        F.col("id").alias("order_id"),
        *_version_columns(v),
        v.getField("date").alias("date_requested"),
        v.getField("time").alias("time_in"),
        v.getField("endTime").alias("time_out"),
        v.getField("type").alias("type"),
        _booking_year(v).alias("year"),
        destination(state).alias("destination"),
        F.when(F.col("has_forms"), _answers(v)).alias("answers"),
    )
    return ops.verify_membership(rows, members)


def locate_appointments(state: DataFrame) -> DataFrame:
    """Which published roster holds each live booking: its year and destination."""
    return state.select("id", _booking_year(F.col("version")).alias("year"), destination(state).alias("destination"))


def destination_counts(state: DataFrame) -> DataFrame:
    """Live rows per (year, destination); destinations without live rows do not appear."""
    return locate_appointments(state).groupBy("year", "destination").agg(F.count(F.lit(1)).alias("row_count"))


def ledger_destination_counts(ledger: DataFrame) -> DataFrame:
    """Rows per class-ledger destination after appending every ledger event once."""
    return ledger.dropDuplicates(["event_id"]).groupBy("year", "class_name").agg(F.count(F.lit(1)).alias("row_count"))


def updated_rows(events: BookingEvents) -> DataFrame:
    """Rows published by 'scheduled' events after applying every change (cancels not applied)."""
    rows = ops.published_rows(events.enriched)
    v = F.col("version")
    return rows.select("id", v.getField("datetime").alias("datetime"), v.getField("date").alias("date"), v.getField("email").alias("email"))


def member_booking_activity(state: DataFrame, ledger: DataFrame, members: DataFrame) -> DataFrame:
    """Per (booking year, member status): live bookings and ledger entries."""
    v = F.col("version")
    live = ops.verify_membership(
        state.select(v.getField("email").alias("email"), _booking_year(v).alias("year")), members
    ).groupBy("year", "member_status").agg(F.count(F.lit(1)).alias("live_bookings"))
    led = ledger.groupBy("year", "member_status").agg(F.count(F.lit(1)).alias("ledger_rows"))
    joined = live.join(led, ["year", "member_status"], "full_outer")
    return joined.select(
        "year",
        "member_status",
        F.coalesce("live_bookings", F.lit(0)).alias("live_bookings"),
        F.coalesce("ledger_rows", F.lit(0)).alias("ledger_rows"),
    )


def class_capacity(state: DataFrame, sessions: DataFrame) -> DataFrame:
    """Live class bookings per type and day (in the booking's own offset) against the seats of that day's sessions."""
    v = F.col("version")
    day = F.to_date(dates.iso_wall_clock(v.getField("datetime"))).alias("date")
    booked = state.where("has_forms").groupBy(v.getField("type").alias("type"), day).agg(F.count("*").alias("live_bookings"))
    planned = sessions.groupBy("type", F.to_date(dates.iso_wall_clock("datetime")).alias("date")).agg(F.sum("capacity").alias("capacity"))
    both = booked.join(planned, ["type", "date"], "full_outer").withColumn("live_bookings", F.coalesce("live_bookings", F.lit(0).cast("bigint")))
    return both.select("type", "date", "live_bookings", "capacity", (F.col("capacity") - F.col("live_bookings")).alias("seats_left"))


def pivot_form_answers(state: DataFrame) -> DataFrame:
    """One row per live class booking with the answers to the club's usual questions side by side.

    A question asked twice gives its first answer; the second sailor has a column of their own.
    """
    v = F.col("version")
    rows = state.where("has_forms").select(
        F.col("id").alias("order_id"),
        *_version_columns(v),
        v.getField("date").alias("date"),
        _booking_year(v).alias("year"),
        text.class_name(v.getField("type")).alias("class_name"),
        _answers(v).alias("_answers"),
    )

    def answer(question: str, occurrence: int = 1) -> Column:
        same = F.filter("_answers", lambda a: (a.getField("question") == question) & (a.getField("occurrence") == occurrence))
        return F.get(same, 0).getField("answer")

    columns = {name: answer(question) for name, question in config.ROSTER_QUESTIONS.items()}
    first, *others = columns.items()
    second = answer(config.ROSTER_QUESTIONS["sailor_name"], 2).alias("second_sailor")
    return rows.select(*[c for c in rows.columns if c != "_answers"], first[1].alias(first[0]), second, *[c.alias(n) for n, c in others])
