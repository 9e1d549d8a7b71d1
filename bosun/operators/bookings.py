"""Booking operators: versions, as-of enrichment, routing and live state.

Booking events arrive out of order and apply by `(received_at, event_id)`.
Every operator here is written so that its result depends only on that
order, never on batching: the live state is a set of per-id maxima, which
any grouping or replay of the same events reproduces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bosun import config
from bosun.functions import dates, text

# Fields of an appointment version carried along with events.
VERSION_FIELDS = (
    "valid_from",
    "firstName",
    "lastName",
    "email",
    "phone",
    "type",
    "datetime",
    "date",
    "time",
    "endTime",
    "price",
    "amountPaid",
    "paid",
    "forms",
)


def has_forms(forms_col: Column | str = "forms") -> Column:
    f = F.col(forms_col) if isinstance(forms_col, str) else forms_col
    return F.coalesce(F.size(f) > 0, F.lit(False))


def project_appointments(versions: DataFrame) -> DataFrame:
    """Booking versions as report rows (name, contact, date, times, type, year, has_forms)."""
    return versions.select(
        "id",
        "valid_from",
        text.full_name("firstName", "lastName").alias("name"),
        "email",
        "phone",
        "date",
        F.col("time").alias("time_in"),
        F.col("endTime").alias("time_out"),
        "type",
        dates.iso_year("datetime").alias("year"),
        has_forms().alias("has_forms"),
    )


# Rows of one key that one task may carry forward in the as-of lookup; a key
# with more left rows is split into salted buckets.
ROWS_PER_TASK = 1_000_000


def asof_attach(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    left_time: str,
    right_key: str,
    right_time: str,
    payload: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Attach to each left row the right payload with the greatest `right_time <= left_time`.

    Both sides are unioned and sorted once per key; a running
    `last(..., ignorenulls)` carries the latest right payload to the left
    rows after it. Right rows sort before left rows at equal times, so a
    version valid from exactly the event's time applies. This is linear in
    the rows of each key, never the product of the two sides. The payload
    column is null when no right row precedes.

    A key with more than `rows_per_task` left rows is split: its left rows
    are spread over salted buckets by a hash of the row, and its right rows
    are copied into every bucket, so each bucket still sees every version
    of the key. The hot-key table has at most (left rows / rows_per_task)
    rows, so it is small by construction and is broadcast.
    """
    key_t = "_asof_key"
    hot = (
        left.groupBy(F.col(left_key).alias(key_t))
        .count()
        .where(F.col("count") > rows_per_task)
        .select(key_t, F.ceil(F.col("count") / rows_per_task).cast("bigint").alias("_asof_salts"))
    )
    l = left.select(
        "*",
        F.col(left_key).alias(key_t),
        F.col(left_time).alias("_asof_t"),
        F.lit(1).alias("_asof_side"),
        F.xxhash64(*[F.col(c) for c in left.columns]).alias("_asof_h"),
    )
    r = right.select(
        F.col(right_key).alias(key_t),
        F.col(right_time).alias("_asof_t"),
        F.lit(0).alias("_asof_side"),
        F.col(payload).alias("_asof_payload"),
    )
    # One join with the hot keys for both sides: a hot key's left rows take one salted bucket
    # each, its right rows are copied into every bucket. The hot-key table has at most
    # (left rows / rows_per_task) rows of two numbers each, a proven bound, so it is broadcast:
    # a shuffled join here would send a hot key's rows to one task before they are split.
    salted = l.unionByName(r, allowMissingColumns=True).join(F.broadcast(hot), key_t, "left")
    salts = F.col("_asof_salts")
    buckets = (
        F.when(salts.isNull(), F.array(F.lit(0).cast("bigint")))
        .when(F.col("_asof_side") == 1, F.array(F.pmod(F.col("_asof_h"), salts)))
        .otherwise(F.sequence(F.lit(0).cast("bigint"), salts - 1))
    )
    u = salted.withColumn("_asof_salt", F.explode(buckets))
    w = (
        Window.partitionBy(key_t, "_asof_salt")
        .orderBy("_asof_t", "_asof_side")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    attached = u.withColumn(payload, F.last("_asof_payload", ignorenulls=True).over(w))
    return attached.where(F.col("_asof_side") == 1).drop(key_t, "_asof_t", "_asof_side", "_asof_payload", "_asof_salts", "_asof_salt", "_asof_h")


def version_struct(versions: DataFrame) -> DataFrame:
    """Appointment versions as (id, valid_from, version struct)."""
    return versions.select("id", "valid_from", F.struct(*[F.col(c) for c in VERSION_FIELDS]).alias("version"))


def enrich_events(decoded: DataFrame, versions: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Valid decoded events with the appointment version in force when each arrived.

    `found` is false (and the version null) for an id with no version at
    or before `received_at`; such events stop here in later operators.
    """
    valid = decoded.where(F.col("valid")).drop("valid")
    attached = asof_attach(valid, version_struct(versions), "appointment_id", "received_at", "id", "valid_from", "version", rows_per_task)
    return attached.select(
        "event_id",
        "received_at",
        "action",
        "appointment_id",
        F.col("version").isNotNull().alias("found"),
        "version",
    )


def enriched_view(enriched: DataFrame) -> DataFrame:
    """The flat columns of an enriched event (version fields pulled out)."""
    v = F.col("version")
    return enriched.select(
        "event_id",
        "received_at",
        "action",
        "appointment_id",
        "found",
        v.getField("valid_from").alias("valid_from"),
        v.getField("type").alias("type"),
        v.getField("email").alias("email"),
        v.getField("datetime").alias("datetime"),
        F.when(F.col("found"), has_forms(v.getField("forms"))).alias("has_forms"),
    )


def route_column(action: Column, forms_flag: Column) -> Column:
    """Destination of one event by action and whether the booking has forms."""
    return (
        F.when(action == F.lit(config.ACTION_SCHEDULED), F.when(forms_flag, "roster_append").otherwise("reservation_append"))
        .when(action == F.lit(config.ACTION_CANCELED), F.when(forms_flag, "delete_and_ledger").otherwise("delete"))
        .when(action.isin(config.ACTION_RESCHEDULED, config.ACTION_CHANGED), F.lit("update"))
        .when(action == F.lit(config.ACTION_ORDER_COMPLETED), F.lit("ledger"))
        .otherwise(F.lit("ignored"))
    )


def route_schedule_events(decoded: DataFrame, enriched: DataFrame) -> DataFrame:
    """One row per distinct event with its route; undecodable or unknown events are 'rejected'."""
    e = enriched.select(
        "event_id",
        "found",
        F.when(F.col("found"), has_forms(F.col("version.forms"))).alias("_has_forms"),
    )
    joined = decoded.join(e, "event_id", "left")
    ok = F.col("valid") & F.coalesce(F.col("found"), F.lit(False))
    return joined.select(
        "event_id",
        "appointment_id",
        "action",
        F.when(ok, F.col("_has_forms")).alias("has_forms"),
        F.when(ok, route_column(F.col("action"), F.col("_has_forms"))).otherwise(F.lit("rejected")).alias("route"),
    )


def _event_key() -> Column:
    return F.struct(F.col("received_at"), F.col("event_id"))


def state_keys(found_events: DataFrame) -> DataFrame:
    """Per appointment id: the latest scheduled, canceled and value-setting events, and that version.

    Every field is a maximum (or the value at a maximum), so states of
    separate batches merge with `merge_states` in any order to the same
    result, and late events need no special handling.
    """
    action = F.col("action")
    key = _event_key()
    setting = action.isin(config.ACTION_SCHEDULED, config.ACTION_RESCHEDULED, config.ACTION_CHANGED)
    return found_events.groupBy("appointment_id").agg(
        F.max(F.when(action == config.ACTION_SCHEDULED, key)).alias("last_scheduled"),
        F.max(F.when(action == config.ACTION_CANCELED, key)).alias("last_canceled"),
        F.max(F.when(setting, key)).alias("last_change"),
        F.max_by(F.col("version"), F.when(setting, key)).alias("version"),
    )


def merge_states(states: DataFrame) -> DataFrame:
    """Combine per-batch states of the same ids (the union of their events' states)."""
    return states.groupBy("appointment_id").agg(
        F.max("last_scheduled").alias("last_scheduled"),
        F.max("last_canceled").alias("last_canceled"),
        F.max("last_change").alias("last_change"),
        F.max_by("version", "last_change").alias("version"),
    )


def is_live() -> Column:
    """Scheduled, and not canceled after the last scheduling."""
    s, c = F.col("last_scheduled"), F.col("last_canceled")
    return s.isNotNull() & (c.isNull() | (c < s))


def appointment_state(enriched: DataFrame) -> DataFrame:
    """Live bookings after all events, one row per id, with the version of their last change."""
    return state_rows(state_keys(enriched.where(F.col("found"))).where(is_live()))


def state_rows(states: DataFrame) -> DataFrame:
    """Flatten state rows into booking columns (the version stays available as `version`)."""
    v = F.col("version")
    return states.select(
        F.col("appointment_id").alias("id"),
        F.col("last_change.event_id").alias("last_event_id"),
        v.getField("valid_from").alias("valid_from"),
        v.getField("email").alias("email"),
        v.getField("type").alias("type"),
        v.getField("datetime").alias("datetime"),
        has_forms(v.getField("forms")).alias("has_forms"),
        "version",
    )


def published_rows(enriched: DataFrame) -> DataFrame:
    """Rows as published by 'scheduled' events and updated by later changes, ignoring cancels.

    An update never inserts: only ids with a 'scheduled' event have a row.
    Its values are those of the last scheduled, rescheduled or changed event.
    """
    keys = state_keys(enriched.where(F.col("found")))
    return state_rows(keys.where(F.col("last_scheduled").isNotNull()))


def member_emails(memberships: DataFrame) -> DataFrame:
    """Distinct (year, email) pairs of primary and secondary members; blanks are skipped."""
    people = memberships.select(
        "year",
        F.explode(F.array(F.col("primary_email"), F.col("secondary_email"))).alias("email"),
    )
    return people.where(F.col("email").isNotNull() & (F.col("email") != "")).distinct()


def verify_membership(bookings: DataFrame, members: DataFrame, email: str = "email", year: str = "year") -> DataFrame:
    """Add `member_status`: 'Member' when (year, email) is a member pair, else 'Non-Member'.

    Members are a distinct pair set, so the counter account's many bookings
    meet a single row; empty emails and years without a report never match.
    """
    m = members.select(F.col("year").alias("_m_year"), F.col("email").alias("_m_email"), F.lit(True).alias("_member"))
    joined = bookings.join(m, (bookings[year] == m["_m_year"]) & (bookings[email] == m["_m_email"]), "left")
    status = F.when(F.col("_member"), F.lit("Member")).otherwise(F.lit("Non-Member"))
    return joined.withColumn("member_status", status).drop("_m_year", "_m_email", "_member")
