"""Order webhook jobs: decoding deliveries and appending their lines to the line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bosun.jobs import common
from bosun.plans import ingest as ingest_plan
from bosun.session import scratch_path
from bosun.sources import webhooks
from bosun.streaming import orders as order_stream


def decode_order_webhooks(spark: SparkSession, root: str) -> DataFrame:
    """Decode every order delivery; deliveries that are not one JSON object go to a rejects table."""
    raw = common.order_webhooks(spark, root)
    decoded = webhooks.decode_order_webhooks(raw)
    rejects = raw.join(decoded.where(~decoded["accepted"]).select("event_id"), "event_id", "left_semi")
    rejects.write.mode("overwrite").parquet(scratch_path(spark, "order-rejects"))
    return decoded.select("event_id", "received_at", "accepted", "order_number", "customer_email", "line_count", "has_modified_on")


def _stored_lines(spark: SparkSession, root: str) -> DataFrame:
    return common.lines(spark, root)


def append_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Append every valid delivery's lines, all or nothing, and return the whole line table."""
    stored = _stored_lines(spark, root)
    out = scratch_path(spark, "order-ingest")
    result = ingest_plan.append_order_lines(spark, common.order_webhooks(spark, root), stored, out)
    table = stored.unionByName(result.appended())
    return table.select("id", "order_number", "created_on", "customer_email", "product_name", "sku", "grand_total")


def order_webhook_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Replay the order deliveries through the streaming ingest and return its outcomes."""
    out = scratch_path(spark, "order-stream")
    run = order_stream.replay_table(spark, common.order_webhooks(spark, root), _stored_lines(spark, root), out)
    return run.outcomes().select("event_id", "order_number", "status", "reason", "lines_stored")
