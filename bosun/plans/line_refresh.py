"""Keeping the stored line table up to date with the order feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bosun.functions import dates
from bosun.operators import ingest
from bosun.operators.orders import flatten_order_lines
from bosun.sinks.tables import KeyedTable


def changed_orders(stored: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders of the feed that the stored lines lack or hold in an older version.

    Columns: order_id, order_number, order (the document), change ('added' or 'replaced') and the reason to skip it, null
    if it can be stored. `stored` needs id, order_number and modified_on only.
    """
    latest = stored.groupBy("order_number").agg(F.max("modified_on").alias("stored_on"))
    whole = F.struct(*orders.columns)
    decoded = orders.select(F.col("id").alias("event_id"), F.lit(None).cast("timestamp").alias("received_at"), F.lit(True).alias("accepted"), F.col("orderNumber").alias("order_number"), whole.alias("order"))
    fed = ingest.deliveries(decoded).join(latest, "order_number", "left").withColumnRenamed("event_id", "order_id")
    newer = F.col("stored_on").isNull() | (dates.iso_wall_clock("order.modifiedOn") > F.col("stored_on"))
    change = F.when(F.col("stored_on").isNull(), "added").otherwise("replaced").alias("change")
    changed = fed.where(newer).select("order_id", "order_number", "order", "ids", "self_dup", "static_reason", change).checkpoint()

    own = changed.select("order_id", "order_number", F.explode("ids").alias("id"))
    in_feed = orders.select(F.col("id").alias("_order"), F.explode("lineItems.id").alias("id"))
    in_store = stored.select(F.col("order_number").alias("_number"), "id")
    taken = own.join(in_feed, "id").where("order_id <> _order").select("order_id")
    taken = taken.union(own.join(in_store, "id").where("NOT _number <=> order_number").select("order_id")).distinct()
    marked = changed.join(taken.withColumn("_taken", F.lit(True)), "order_id", "left")
    reason = F.when(F.col("self_dup") | F.col("_taken").isNotNull(), "duplicate_id").otherwise(F.col("static_reason"))
    return marked.select("order_id", "order_number", "order", "change", reason.alias("reason"))


def refresh_order_lines(table: KeyedTable, orders: DataFrame, skipped: str) -> DataFrame:
    """Replace the lines of edited orders in `table` (keyed by order_number), add those of missing ones, and keep the rest.

    An order that can't be stored whole keeps its old lines and is recorded at the path `skipped`, with the reason. Only the buckets
    of changed orders are written, and readers see the old table until all are. Returns the changed order numbers with what was done. A second
    run finds nothing to do.
    """
    changed = changed_orders(table.read().select("id", "order_number", "modified_on"), orders).checkpoint()
    changed.where("reason IS NOT NULL").select("order_id", "order_number", "reason").write.parquet(skipped)
    good = changed.where("reason IS NULL")
    done = good.groupBy("order_number").agg(F.max("change").alias("change")).checkpoint()
    lines = flatten_order_lines(good.select("order.*")).select(*table.schema.names)
    table.change(done, lambda held: held.join(done, "order_number", "left_anti").select(*table.schema.names).union(lines))
    return done
