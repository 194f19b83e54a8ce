"""A stored table of daily mean prices, kept up to date with every merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from spotframe.functions import month_of, nan_to_null, utc_date
from spotframe.operators.merge import append_rows, unmatched_rows
from spotframe.schema import KEY, MONTH
from spotframe.session import scratch_dir
from spotframe.sources.store import conform_prices, finish_merge, read_store, replace_months, upsert_prices

#: ``time_start`` is the first instant of the day, which makes the table one of months and keys like the prices.
MEANS_SCHEMA = StructType(
    [
        StructField("zone", StringType()),
        StructField("time_start", TimestampType()),
        StructField("n", LongType()),
        StructField("avg_price", DoubleType()),
        StructField(MONTH, StringType()),
    ]
)


def means_by_day(prices: DataFrame) -> DataFrame:
    """Number and mean of the known prices per zone and UTC date; dates without a known price have 0 and NULL."""
    price = nan_to_null("nok_per_kwh")
    return prices.groupBy("zone", F.date_trunc("day", "time_start").alias("time_start")).agg(
        F.count(price).alias("n"), F.avg(price).alias("avg_price")
    )


def write_means(prices: DataFrame, path: str) -> None:
    """Store the means of all zones and dates."""
    means_by_day(prices).withColumn(MONTH, month_of("time_start")).write.mode("overwrite").partitionBy(MONTH).parquet(path)


def read_means(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MEANS_SCHEMA).parquet(path)


def changed_days(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Zones and days on which merging ``batch`` adds a row or changes a price."""
    price = nan_to_null("nok_per_kwh")
    before = stored.select(*KEY, price.alias("before"), F.lit(True).alias("found"))
    merged = batch.select(*KEY, price.alias("after")).join(before, list(KEY), "left")
    changed = merged.where(F.col("found").isNull() | ~F.col("after").eqNullSafe(F.col("before")))
    return changed.select("zone", F.date_trunc("day", "time_start").alias("time_start")).distinct()


def upsert_with_means(spark: SparkSession, prices_path: str, means_path: str, batch: DataFrame) -> DataFrame:
    """Merge a cleaned batch into the price table and refresh the means of the days it changes.

    Returns these days: ``zone, date, old_n, new_n, old_avg, new_avg``.  Only
    months that the batch touches are read, and only changed days get new
    means.  The means are written first.  If a run stops in between, the same
    merge finds and reports the same days again.
    """
    batch = conform_prices(batch).persist()
    try:
        months = [row[0] for row in batch.select(month_of("time_start")).distinct().collect()]
        stored = read_store(spark, prices_path, with_month=True).where(F.col(MONTH).isin(months)).drop(MONTH)
        days = changed_days(stored, batch)
        merged = append_rows(unmatched_rows(stored, batch), batch)
        dated = lambda rows: rows.withColumn("_day", F.date_trunc("day", "time_start"))
        of_days = lambda rows: dated(rows).join(
            days.withColumnRenamed("time_start", "_day"), ["zone", "_day"], "left_semi"
        ).drop("_day")
        old = means_by_day(of_days(stored)).select(*KEY, F.col("n").alias("old_n"), F.col("avg_price").alias("old_avg"))
        new = means_by_day(of_days(merged)).select(*KEY, F.col("n").alias("new_n"), F.col("avg_price").alias("new_avg"))
        report_path = scratch_dir(spark, "changed-means")
        new.join(old, list(KEY), "left").write.parquet(report_path)
        report = spark.read.parquet(report_path)

        finish_merge(spark, means_path, MEANS_SCHEMA)
        fresh = report.select(*KEY, F.col("new_n").alias("n"), F.col("new_avg").alias("avg_price"))
        kept = read_means(spark, means_path).where(F.col(MONTH).isin(months)).drop(MONTH)
        if not report.isEmpty():
            replace_months(append_rows(unmatched_rows(kept, fresh), fresh), means_path, MEANS_SCHEMA)
        upsert_prices(spark, prices_path, batch)
    finally:
        batch.unpersist()
    return report.select(
        "zone", utc_date("time_start").alias("date"), F.coalesce("old_n", F.lit(0)).cast("long").alias("old_n"), "new_n",
        "old_avg", "new_avg",
    )
