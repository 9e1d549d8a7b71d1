"""Continuous booking sync: booking notifications into rosters and ledgers.

A file stream of raw deliveries is processed per micro-batch with the same
operators as the batch replay (`plans.bookings`). Appointments and members are
read afresh for every batch. Each batch writes, under its own `batch_id`
partition (so a replayed batch replaces its own output):

* `events/`  - the batch's decoded events with the appointment version in
  force; a replayed batch starts from them
* `routes/`  - one row per settled event with its route
* `rejects/` - deliveries that can't be decoded, and those whose booking isn't
  known yet; the latter are tried again with every batch
* `ledger/`  - one row per ledger event, below its destination
  (`year=`, `class_name=`); the class and combined ledgers are two
  projections of it, so both are appended in one write

and keeps these tables up to date:

* `state/`   - per booking id, the latest scheduled, canceled and value-setting
  event keys seen so far, with that version, in buckets of ids
* `seen/`    - the ids of all settled events, in buckets as well
* `rosters/` - the live bookings by year and destination (the class roster, or
  'Reservations' for bookings without forms), with their members' status of
  the last write

A batch reads and writes the buckets of its own bookings and events and the
rosters that it touches. Everything else keeps its files, so a batch costs
what it holds and not what is stored.

The state is a set of per-id maxima. Maxima do not depend on how events
were batched or on late arrivals, so the published state equals the batch
replay after any number of batches and restarts; a replayed batch merges
its events into the same previous state again and writes the same result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from bosun import schemas
from bosun.operators import bookings as ops
from bosun.operators.joins import broadcast_if_small
from bosun.plans import bookings as plan
from bosun.session import checkpoint_root
from bosun.sinks import reports as sink
from bosun.sinks.reports import partition_path, path_exists
from bosun.sinks.tables import KeyedTable
from bosun.sources import webhooks
from bosun.streaming.orders import read_deliveries

_KEY = T.StructType([T.StructField("received_at", T.TimestampType()), T.StructField("event_id", T.LongType())])
STATE_SCHEMA = T.StructType(
    [
        T.StructField("appointment_id", T.LongType()),
        T.StructField("last_scheduled", _KEY),
        T.StructField("last_canceled", _KEY),
        T.StructField("last_change", _KEY),
        T.StructField("version", T.StructType([schemas.APPOINTMENTS[c] for c in ops.VERSION_FIELDS])),
    ]
)
ROUTE_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("appointment_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("has_forms", T.BooleanType()),
        T.StructField("route", T.StringType()),
    ]
)
EVENT_SCHEMA = T.StructType(
    [
        *schemas.WEBHOOK.fields,
        T.StructField("valid", T.BooleanType()),
        T.StructField("action", T.StringType()),
        T.StructField("appointment_id", T.LongType()),
        T.StructField("found", T.BooleanType()),
        STATE_SCHEMA["version"],
    ]
)
SEEN_SCHEMA = T.StructType([T.StructField("event_id", T.LongType())])
PLACE_SCHEMA = T.StructType([T.StructField("year", T.IntegerType()), T.StructField("destination", T.StringType())])
LEDGER_SCHEMA = (
    "event_id bigint, order_id bigint, name string, email string, phone string, type string, class_name string, order_placed string, "
    "list_price string, amount_paid string, paid string, year int, action string, member_status string"
)


@dataclass
class BookingTables:
    """Output folders of the booking sync."""

    spark: SparkSession
    out: str
    buckets: int = 64

    @property
    def state(self) -> KeyedTable:
        return KeyedTable(self.spark, self.path("state"), STATE_SCHEMA, "appointment_id", self.buckets)

    @property
    def seen(self) -> KeyedTable:
        return KeyedTable(self.spark, self.path("seen"), SEEN_SCHEMA, "event_id", self.buckets)

    def path(self, name: str) -> str:
        return f"{self.out.rstrip('/')}/{name}"

    def read(self, name: str, schema: T.StructType, before: int | None = None) -> DataFrame:
        full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
        if not path_exists(self.spark, self.path(name)):
            return self.spark.createDataFrame([], full)
        df = self.spark.read.schema(full).option("basePath", self.path(name)).parquet(self.path(name))
        return df if before is None else df.where(F.col("batch_id") < before)

    def write(self, name: str, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(partition_path(self.path(name), batch_id=batch_id))

    def rejects(self, before: int | None = None) -> DataFrame:
        """Deliveries set aside: malformed ones, and those whose booking wasn't known when they were tried."""
        return self.read("rejects", schemas.WEBHOOK, before).drop("batch_id")

    def routes(self) -> DataFrame:
        """The route of every event; those still waiting for their booking are 'rejected' so far."""
        settled = self.read("routes", ROUTE_SCHEMA).drop("batch_id")
        waiting = webhooks.decode_schedule_webhooks(self.rejects()).join(settled, "event_id", "left_anti")
        rejected = waiting.select("event_id", "appointment_id", "action", F.lit(None).cast("boolean").alias("has_forms"), F.lit("rejected").alias("route"))
        return settled.unionByName(rejected)

    def finished(self, name: str, schema: T.StructType, batch_id: int) -> DataFrame | None:
        """What a batch has written to a table, if it was written to the end."""
        path = partition_path(self.path(name), batch_id=batch_id)
        return self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, f"{path}/_SUCCESS") else None

    def live_state(self) -> DataFrame:
        """Live bookings of the latest merged state, with their versions."""
        return ops.state_rows(self.state.read().where(ops.is_live()))

    def ledger(self) -> DataFrame:
        return self.read("ledger", T.StructType.fromDDL(LEDGER_SCHEMA)).drop("batch_id")

    def publish(self, changed: DataFrame, ids: DataFrame, touched: DataFrame, members: DataFrame) -> None:
        """Bring the rosters named in `touched` up to date: `changed` has the live ones of the bookings `ids`, others stay in them."""
        new = plan.published_rosters(changed, members)
        keys = ("year", "destination")
        places = touched.collect()  # as many as the batch has rosters
        rows = new
        if path_exists(self.spark, self.path("rosters")):
            named = [F.col(k).isin([p[k] for p in places if p[k] is not None]) | F.col(k).isNull() for k in keys]  # prunes the folders
            held = self.spark.read.schema(new.schema).parquet(self.path("rosters")).where(named[0] & named[1])
            on = [F.col(f"r.{k}").eqNullSafe(F.col(f"t.{k}")) for k in keys]
            held = held.alias("r").join(F.broadcast(touched).alias("t"), on, "left_semi")
            held = held.join(ids.withColumnRenamed("appointment_id", "order_id"), "order_id", "left_anti").drop("member_status")
            rows = ops.verify_membership(held, members).unionByName(new)
        rows = rows.checkpoint()
        sink.publish_partitioned(rows, self.path("rosters"), keys)
        # A roster that lost its last booking has no rows to replace its old ones with, so it is emptied by name.
        for gone in set(places) - set(rows.select(*keys).distinct().collect()):
            values = {k: "__HIVE_DEFAULT_PARTITION__" if v is None else v for k, v in gone.asDict().items()}
            rows.drop(*keys).limit(0).write.mode("overwrite").parquet(partition_path(self.path("rosters"), **values))


def batch_events(tables: BookingTables, raw: DataFrame, versions: DataFrame, batch_id: int) -> DataFrame:
    """Decode and enrich the batch's new deliveries and those still waiting, once, and keep the result."""
    if (done := tables.finished("events", EVENT_SCHEMA, batch_id)) is not None:
        return done
    tried = raw.select(*schemas.WEBHOOK.names).unionByName(tables.rejects(before=batch_id))
    fresh = webhooks.unseen_deliveries(tried, tables.seen.rows_of(tried)).checkpoint()
    decoded = webhooks.decode_schedule_webhooks(fresh).checkpoint()
    enriched = ops.enrich_events(decoded, versions_of(decoded, versions))
    events = fresh.join(decoded.drop("received_at"), "event_id").join(enriched.select("event_id", "found", "version"), "event_id", "left")
    tables.write("events", events.select(*EVENT_SCHEMA.names), batch_id)
    return tables.finished("events", EVENT_SCHEMA, batch_id)


def versions_of(decoded: DataFrame, versions: DataFrame) -> DataFrame:
    """The appointment versions of a batch's bookings: the history is scanned, but only these are shuffled."""
    ids = decoded.where("valid").select(F.col("appointment_id").alias("id")).distinct()
    return versions.join(broadcast_if_small(ids), "id", "left_semi")


def sync_batch(spark: SparkSession, raw: DataFrame, versions: DataFrame, members: DataFrame, out: str, batch_id: int, buckets: int = 64) -> BookingTables:
    """Apply one batch of raw booking deliveries (events already settled earlier are skipped)."""
    checkpoint_root(spark)
    tables = BookingTables(spark, out, buckets)
    rows = batch_events(tables, raw, versions, batch_id)
    enriched = rows.where("valid").select("event_id", "received_at", "action", "appointment_id", "found", "version")
    events = plan.BookingEvents(rows.select("event_id", "received_at", "valid", "action", "appointment_id"), enriched, versions)
    settled = plan.routes(events).where("route <> 'rejected' or appointment_id is null")
    tables.write("routes", settled, batch_id)
    settled = tables.finished("routes", ROUTE_SCHEMA, batch_id).select("event_id")
    tables.seen.change(settled, lambda held: held.union(settled).distinct())
    rejected = rows.where("not valid or not found").select(*schemas.WEBHOOK.names)
    tables.write("rejects", rejected.join(tables.rejects(before=batch_id).select("event_id"), "event_id", "left_anti"), batch_id)

    members = members.checkpoint()
    sink.append_report_rows(plan.ledger_rows(events, members), tables.path("ledger"), batch_id, ["year", "class_name"])

    found = enriched.where("found")
    ids = found.select("appointment_id").distinct().checkpoint()
    old = tables.state.rows_of(ids)
    new = ops.merge_states(old.unionByName(ops.state_keys(found))).checkpoint()
    if (touched := tables.finished("touched", PLACE_SCHEMA, batch_id)) is None:  # once the state has changed, the old places are lost
        places = [plan.locate_appointments(ops.state_rows(state.where(ops.is_live()))).drop("id") for state in (old, new)]
        tables.write("touched", places[0].union(places[1]).distinct(), batch_id)
        touched = tables.finished("touched", PLACE_SCHEMA, batch_id)
    tables.state.change(ids, lambda held: held.join(ids, "appointment_id", "left_anti").unionByName(new))
    tables.publish(ops.state_rows(new.where(ops.is_live())), ids, touched, members)
    return tables


def start_booking_sync(
    spark: SparkSession,
    landing: str,
    read_versions: Callable[[], DataFrame],
    read_members: Callable[[], DataFrame],
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    buckets: int = 64,
) -> StreamingQuery:
    """Start the booking sync stream over deliveries landing in `landing`.

    `buckets` is the number that new tables of ids are dealt into: more of them
    make a batch's share of a large table smaller.

    `read_versions` and `read_members` (year, email) are called for every
    micro-batch, so that bookings and members that land while the stream runs are
    seen. Let `read_members` read a published table where the stream runs all day.
    """
    checkpoint_root(spark)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        sync_batch(spark, batch, read_versions(), read_members(), out, batch_id, buckets)

    writer = read_deliveries(spark, landing, max_files_per_trigger).writeStream.foreachBatch(each_batch)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def replay_table(
    spark: SparkSession, deliveries: DataFrame, read_versions: Callable[[], DataFrame], read_members: Callable[[], DataFrame], out: str
) -> BookingTables:
    """Land a table of deliveries as files and run the sync stream over them to the end."""
    landing = f"{out.rstrip('/')}/landing"
    deliveries.write.mode("overwrite").parquet(landing)
    query = start_booking_sync(spark, landing, read_versions, read_members, f"{out.rstrip('/')}/tables", f"{out.rstrip('/')}/checkpoint", buckets=8)
    query.awaitTermination()
    return BookingTables(spark, f"{out.rstrip('/')}/tables")


def first_versions(versions: DataFrame) -> DataFrame:
    """Per booking id, the time its first version starts: one row per id."""
    return versions.groupBy(F.col("id").alias("appointment_id")).agg(F.min("valid_from").alias("_first_valid_from"))


def start_appointment_state_stream(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the last events of every booking in Spark's state store with a streaming aggregation.

    Decoded events are grouped by booking id into three maxima: the last
    scheduled, last canceled and last value-setting event. Repeated deliveries
    don't change a maximum, so none are remembered. In update mode every
    micro-batch emits the ids it touched, written under
    `out/state_updates/batch_id=N`; `current_state` adds the bookings' values.
    The state store lives in `checkpoint`, so a restarted query continues from it.
    """
    checkpoint_root(spark)
    key = F.struct(F.col("received_at"), F.col("event_id"))
    action = F.col("action")
    setting = action.isin("scheduled", "rescheduled", "changed")
    decoded = webhooks.decode_bookings(read_deliveries(spark, landing, max_files_per_trigger)).where("valid")
    state = decoded.groupBy("appointment_id").agg(
        F.max(F.when(action == "scheduled", key)).alias("last_scheduled"),
        F.max(F.when(action == "canceled", key)).alias("last_canceled"),
        F.max(F.when(setting, key)).alias("last_change"),
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        sink.append_report_rows(batch, f"{out.rstrip('/')}/state_updates", batch_id)

    writer = state.writeStream.outputMode("update").foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_state(spark: SparkSession, out: str, versions: DataFrame) -> DataFrame:
    """Live bookings from the state updates, with the values of the appointment version in force at their last change.

    Events before a booking's first version don't count. A maximum that lies before it means that no later
    event of its kind exists, so it is enough to drop such maxima here.
    """
    kinds = ("last_scheduled", "last_canceled", "last_change")
    latest = spark.read.parquet(f"{out.rstrip('/')}/state_updates").groupBy("appointment_id").agg(*[F.max(k).alias(k) for k in kinds])
    known = latest.join(first_versions(versions), "appointment_id")
    known = known.select("appointment_id", *[F.when(F.col(k)["received_at"] >= F.col("_first_valid_from"), F.col(k)).alias(k) for k in kinds])
    changed = known.where(ops.is_live()).withColumn("_change_at", F.col("last_change.received_at"))
    attached = ops.asof_attach(changed, ops.version_struct(versions), "appointment_id", "_change_at", "id", "valid_from", "version")
    return ops.state_rows(attached.drop("_change_at"))
