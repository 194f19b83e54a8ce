"""Price quartiles of any range of months from stored monthly sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spotframe.functions import nan_to_null

#: Size of a sketch.  Ranks are then right to about 0.2 percent, also after merging.
SKETCH_SIZE = 1600
QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}


def month_sketches(prices: DataFrame) -> DataFrame:
    """One sketch of all prices per zone and UTC month: ``zone, month, n_prices, sketch``."""
    price = nan_to_null("nok_per_kwh")
    return prices.where(price.isNotNull()).groupBy(
        "zone", F.trunc(F.to_date("time_start"), "month").alias("month")
    ).agg(F.count(F.lit(1)).alias("n_prices"), F.kll_sketch_agg_double(price, F.lit(SKETCH_SIZE)).alias("sketch"))


def store_month_sketches(prices: DataFrame, path: str) -> None:
    """Write the sketches of all months that ``prices`` holds; other stored months stay.

    ``prices`` must hold these months whole.
    """
    month_sketches(prices).repartition("month").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("month").parquet(path)


def read_month_sketches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("zone string, n_prices long, sketch binary, month date").parquet(path)


def month_range_quantiles(sketches: DataFrame) -> DataFrame:
    """Quartiles per zone for every range from one of its months to another.

    Returns ``zone, first_month, last_month, n_prices, p25, median, p75``.  For
    each first month, a running window adds one month's sketch after another,
    so a range costs one merge however long it is.
    """
    first = sketches.select("zone", F.col("month").alias("first_month"))
    pairs = first.join(sketches, "zone").where(F.col("month") >= F.col("first_month"))
    running = Window.partitionBy("zone", "first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    merged = pairs.select(
        "zone", "first_month", F.col("month").alias("last_month"), F.sum("n_prices").over(running).alias("n_prices"),
        F.kll_merge_agg_double("sketch").over(running).alias("sketch"),
    )
    found = F.kll_sketch_get_quantile_double("sketch", F.array(*map(F.lit, QUARTILES.values())))
    return merged.withColumn("found", found).select(
        "zone", "first_month", "last_month", "n_prices", *[F.col("found")[i].alias(name) for i, name in enumerate(QUARTILES)]
    )
