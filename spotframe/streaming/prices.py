"""Continuous jobs over arriving raw price records."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType, TimestampType

from spotframe.functions import month_of
from spotframe.functions.joins import salted_join
from spotframe.operators.clean import clean_prices, cleaning_rejects, with_validity
from spotframe.operators.merge import append_rows, unmatched_rows
from spotframe.operators.rolling import flag_anomalies
from spotframe.sources.store import (
    RANK, RANK_TYPE, conform_prices, finish_merge, merge_ranked, ranked_schema, replace_months,
)
from spotframe.sources.tables import path_exists, spread_input


def raw_rank() -> F.Column:
    """Rank of a raw record: latest delivery, then larger batch, then earlier position."""
    return F.struct(
        F.col("received_at").alias("r1"),
        F.col("batch_id").cast("long").alias("r2"),
        (-F.col("seq")).cast("int").alias("r3"),
    ).cast(RANK_TYPE)


def start(stream: DataFrame, fn, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    """Run ``fn`` on every micro-batch, with progress kept in ``checkpoint``."""
    writer = (
        stream.writeStream.foreachBatch(fn)
        .option("checkpointLocation", checkpoint)
        .queryName(f"{name}-{uuid.uuid4().hex[:8]}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def write_epoch(df: DataFrame, folder: str, epoch_id: int) -> None:
    """Write a micro-batch's rows to its own folder; a replayed batch overwrites it."""
    df.write.mode("overwrite").parquet(os.path.join(folder, f"epoch={epoch_id}"))


def ranked_winners(batch: DataFrame) -> DataFrame:
    """Cleaned winners of a micro-batch in the table schema, with their rank."""
    winners = clean_prices(batch).withColumn(RANK, raw_rank())
    return conform_prices(winners, keep=(RANK,))


def start_upsert_stream(
    spark: SparkSession,
    raw: DataFrame,
    store_path: str,
    checkpoint: str,
    quarantine_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Clean each arrival of raw records and merge it into the stored table.

    Invalid records go to ``quarantine_path`` with their reason.  A record
    replaces the stored row of its key only if it ranks above the record that
    last won it, so an older delivery arriving late changes nothing.  The
    table must be seeded with ``seed_ranked_store`` first.
    """

    def merge(batch: DataFrame, epoch_id: int) -> None:
        batch = spread_input(batch, ("batch_id", "seq")).persist()
        try:
            write_epoch(cleaning_rejects(batch), quarantine_path, epoch_id)
            merge_ranked(spark, store_path, ranked_winners(batch))
        finally:
            batch.unpersist()

    return start(raw, merge, checkpoint, available_now, "upsert_raw")


def start_latest_price_stream(
    raw: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the latest valid record per zone as records arrive.

    A stateful streaming aggregate: per zone, the maximum of (time_start,
    rank) over every valid record so far, which is the winning record at the
    zone's largest time_start.  Spark keeps one state row per zone in the
    checkpoint; each trigger rewrites the small result table.
    """
    checked = with_validity(raw).where(F.col("_reason").isNull())
    best = checked.groupBy("zone").agg(
        F.max(
            F.struct(
                F.col("_ts").alias("time_start"),
                raw_rank().alias("rank"),
                F.col("NOK_per_kWh").cast("double").alias("NOK_per_kWh"),
                F.col("EUR_per_kWh").cast("double").alias("EUR_per_kWh"),
                F.col("received_at").alias("received_at"),
            )
        ).alias("_b")
    )

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.select(
            "zone",
            F.col("_b.time_start").alias("time_start"),
            F.col("_b.NOK_per_kWh").alias("NOK_per_kWh"),
            F.col("_b.EUR_per_kWh").alias("EUR_per_kWh"),
            F.col("_b.received_at").alias("received_at"),
        ).write.mode("overwrite").parquet(out_path)

    writer = (
        best.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .queryName(f"latest_prices-{uuid.uuid4().hex[:8]}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# Rows that a rolling frame spans: a price reaches its own row and the next FRAME - 1.
FRAME = 168

FLAGS_SCHEMA = StructType(
    [
        StructField("zone", StringType()),
        StructField("time_start", TimestampType()),
        StructField("NOK_per_kWh", DoubleType()),
        StructField("z", DoubleType()),
        StructField("is_anomaly", BooleanType()),
        StructField("month", StringType()),
    ]
)


def read_flags(spark: SparkSession, path: str) -> DataFrame:
    """The flags kept at ``path``; none before the first record has arrived."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], FLAGS_SCHEMA)
    return spark.read.schema(FLAGS_SCHEMA).parquet(path)


def _next_rows(rows: DataFrame, order: F.Column) -> DataFrame:
    """The first ``FRAME - 1`` rows of each zone.

    Spark limits the rows inside each partition before the shuffle, so no
    task gathers a zone's history.
    """
    rank = F.row_number().over(Window.partitionBy("zone").orderBy(order))
    return rows.withColumn("_r", rank).where(F.col("_r") < FRAME).drop("_r")


def refresh_flags(spark: SparkSession, series_path: str, flags_path: str, changed: DataFrame) -> None:
    """Recompute the anomaly flags that the changed records can reach.

    ``changed`` holds the merged records of a micro-batch.  In each of their
    zones, the rows from the first to the last change and the ``FRAME - 1``
    rows after them get new flags, computed with as many rows before them as
    context.  Only the months of these rows are rewritten.
    """
    if not path_exists(spark, series_path):
        return
    finish_merge(spark, flags_path, FLAGS_SCHEMA)
    spans = changed.groupBy("zone").agg(F.min("time_start").alias("_first"), F.max("time_start").alias("_last"))
    series = spark.read.schema(ranked_schema()).parquet(series_path).select(
        "zone", "time_start", F.col("nok_per_kwh").alias("NOK_per_kWh")
    )
    rows = salted_join(series, spans, ["zone"])
    time = F.col("time_start")
    near = (
        rows.where(time.between(F.col("_first"), F.col("_last")))
        .unionByName(_next_rows(rows.where(time < F.col("_first")), time.desc()))
        .unionByName(_next_rows(rows.where(time > F.col("_last")), time.asc()))
    )
    fresh = (
        flag_anomalies(near, "NOK_per_kWh")
        .where(time >= F.col("_first"))
        .select("zone", "time_start", "NOK_per_kWh", "z", "is_anomaly")
        .persist()
    )
    try:
        # Bounded by the time span of the changes; computed in Spark, so in UTC.
        months = [row[0] for row in fresh.select(month_of("time_start")).distinct().collect()]
        if months:
            old = read_flags(spark, flags_path).where(F.col("month").isin(months)).drop("month")
            replace_months(append_rows(unmatched_rows(old, fresh), fresh), flags_path, FLAGS_SCHEMA)
    finally:
        fresh.unpersist()


def start_anomaly_stream(
    spark: SparkSession,
    raw: DataFrame,
    series_path: str,
    flags_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep rolling anomaly flags current over the cleaned, revision-aware series.

    Each micro-batch is cleaned and merged into the series table (the best
    record per zone and instant so far), then the flags within reach of its
    changes are recomputed.
    """

    def update(batch: DataFrame, epoch_id: int) -> None:
        winners = ranked_winners(spread_input(batch, ("batch_id", "seq"))).persist()
        try:
            merge_ranked(spark, series_path, winners)
            refresh_flags(spark, series_path, flags_path, winners.select("zone", "time_start"))
        finally:
            winners.unpersist()

    return start(raw, update, checkpoint, available_now, "anomaly_flags")
