"""Continuous order ingest: a file stream of webhook deliveries into the line table.

Each micro-batch runs `plans.ingest.append_order_lines` with its batch id, so a
restarted query (same checkpoint) replays an unfinished batch into the
same output partitions: no line is lost or stored twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bosun import schemas
from bosun.plans.ingest import IngestTables, append_order_lines


def read_deliveries(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Webhook deliveries landing as Parquet files, read as a stream with the declared schema."""
    reader = spark.readStream.schema(schemas.WEBHOOK)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def start_order_ingest(
    spark: SparkSession,
    landing: str,
    stored: DataFrame,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    buckets: int = 64,
) -> StreamingQuery:
    """Start the ingest stream; results go below `out` (see `IngestTables`)."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        append_order_lines(spark, batch, stored, out, batch_id, buckets)

    writer = read_deliveries(spark, landing, max_files_per_trigger).writeStream.foreachBatch(each_batch)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


@dataclass
class ReplayRun(IngestTables):
    """Outputs of a finished replay."""


def replay_table(spark: SparkSession, deliveries: DataFrame, stored: DataFrame, out: str) -> ReplayRun:
    """Land a table of deliveries as files and run the ingest stream over them to the end."""
    landing = f"{out.rstrip('/')}/landing"
    deliveries.write.mode("overwrite").parquet(landing)
    query = start_order_ingest(spark, landing, stored, f"{out.rstrip('/')}/tables", f"{out.rstrip('/')}/checkpoint", buckets=8)
    query.awaitTermination()
    return ReplayRun(spark, f"{out.rstrip('/')}/tables")
