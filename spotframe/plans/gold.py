"""The gold layer: every table behind the dashboard, written together after a load."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotframe.functions import nan_to_null
from spotframe.operators import analytics, backtest

#: Each table's name and how it comes from the stored prices and the zones.
GOLD_TABLES: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "latest_and_average": lambda prices, zones: analytics.latest_and_average(prices),
    "daily_average": lambda prices, zones: analytics.daily_average(prices, zones),
    "zone_spread": lambda prices, zones: analytics.zone_spread(prices),
    "hourly_profile": lambda prices, zones: analytics.hourly_profile(prices, zones),
    "price_box_stats": lambda prices, zones: analytics.price_box_stats(prices),
    "weekly_heatmap": lambda prices, zones: analytics.weekly_heatmap(prices),
    "describe_prices": lambda prices, zones: analytics.describe_prices(prices),
    "backtest_report": lambda prices, zones: backtest.backtest_summary(prices),
    "recent_forecasts": lambda prices, zones: backtest.recent_forecasts(backtest.backtest_rows(prices, last_hours=336), 336),
    "residual_histogram": lambda prices, zones: backtest.residual_histogram(
        backtest.residuals_from_pairs(backtest.scored_pairs(prices))
    ),
    "zone_summary": lambda prices, zones: analytics.zone_summary(prices),
}


def describe_table(table: DataFrame, name: str) -> DataFrame:
    """One row: the table's name, its rows, and the sum of its fractional columns.

    Values are added as decimals, so the order of rows does not change the sum.
    """
    columns = [name for name, kind in table.dtypes if kind == "double"]
    totals = [F.coalesce(F.sum(nan_to_null(F.col(f"`{c}`")).cast("decimal(38,12)")), F.lit(0)).cast("double") for c in columns]
    return table.agg(
        F.lit(name).alias("dataset"), F.count(F.lit(1)).alias("n_rows"),
        reduce(lambda a, b: a + b, totals, F.lit(0.0)).alias("control_total"),
    )


def build_gold(spark: SparkSession, prices: DataFrame, zones: DataFrame, folder: str) -> DataFrame:
    """Write each table of ``GOLD_TABLES`` below ``folder``, replacing earlier ones; report what was written.

    Every table is written whole before the next, so a stopped run leaves old
    and new tables side by side and a rerun completes them.  The report reads
    the written tables: ``dataset, n_rows, control_total``.
    """
    reports = []
    for name, build in GOLD_TABLES.items():
        path = os.path.join(folder, name)
        build(prices, zones).write.mode("overwrite").parquet(path)
        reports.append(describe_table(spark.read.parquet(path), name))
    return reduce(DataFrame.unionByName, reports)
