"""Watching whether every zone's prices arrive before their day begins."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def first_deliveries(records: DataFrame) -> DataFrame:
    """When the first and the last record of each zone and local day came in."""
    return records.groupBy("zone", "day").agg(
        F.min("received_at").alias("delivered_at"), F.max("received_at").alias("last_at")
    )


def late_deliveries(deliveries: DataFrame, zones: DataFrame) -> DataFrame:
    """Days that began without their prices: ``zone, day, due_at, delivered_at``.

    A day is due at its first midnight in the zone's time zone.  Checked are all
    zones on every day between the first and the last day delivered, if the
    zone was active and the day was due by the latest delivery.
    ``delivered_at`` is NULL while nothing has arrived.
    """
    span = deliveries.agg(F.min("day").alias("first"), F.max("day").alias("last"), F.max("last_at").alias("now")).first()
    first, last = F.lit(span["first"]).cast("date"), F.lit(span["last"]).cast("date")
    start, end = F.greatest("active_from", first), F.least("active_to", last)
    days = (
        zones.select("zone", "tz", start.alias("start"), end.alias("end"))
        .where(F.col("start") <= F.col("end"))
        .select("zone", "tz", F.explode(F.sequence("start", "end")).alias("day"))
        .withColumn("due_at", F.to_utc_timestamp(F.col("day").cast("timestamp"), F.col("tz")))
        .where(F.col("due_at") <= F.lit(span["now"]).cast("timestamp"))
        .distinct()
    )
    return days.join(deliveries, ["zone", "day"], "left").where(
        F.col("delivered_at").isNull() | (F.col("delivered_at") > F.col("due_at"))
    ).select("zone", "day", "due_at", "delivered_at")


def start_late_delivery_stream(
    raw: DataFrame, zones: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the alerts of ``late_deliveries`` at ``out_path`` current as raw records arrive.

    Spark keeps one state row per zone and day in the checkpoint.  Every
    trigger replaces the alerts, so a record that arrives late in the stream
    but was received in time takes its alert back, and a restart repeats none.
    """

    def publish(deliveries: DataFrame, epoch_id: int) -> None:
        deliveries = deliveries.persist()
        try:
            late_deliveries(deliveries, zones).write.mode("overwrite").parquet(out_path)
        finally:
            deliveries.unpersist()

    writer = (
        first_deliveries(raw).writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .queryName(f"late_deliveries-{uuid.uuid4().hex[:8]}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
