"""Per-zone price analytics: summaries, daily and hourly means, distributions.

Every operator here is a grouped aggregate that Spark computes partially on
the map side, so a zone holding a large share of the rows is reduced inside
each input partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from spotframe.functions import normalize_zones, utc_date, weekday_name
from spotframe.functions.joins import salted_join
from spotframe.operators.select import add_zone_label, select_prices
from spotframe.schema import DEFAULT_ZONES

PRICE = "nok_per_kwh"
QUARTILES = (0.25, 0.5, 0.75)
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
# Rank accuracy of the approximate quantile sketch: rank error at most n / 10000.
APPROX_ACCURACY = 10_000


def zone_summary(prices: DataFrame) -> DataFrame:
    """Per zone: row count, first and last UTC date, mean prices to 4 decimals.

    ``rows`` counts every row, NULL prices included; the means skip NULLs and
    round halves away from zero.  Ordered by zone.
    """
    return (
        prices.groupBy("zone")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min(utc_date("time_start")).alias("first_obs"),
            F.max(utc_date("time_start")).alias("last_obs"),
            F.round(F.avg("nok_per_kwh"), 4).alias("avg_nok_per_kwh"),
            F.round(F.avg("eur_per_kwh"), 4).alias("avg_eur_per_kwh"),
        )
        .orderBy("zone")
    )


def coverage_window(prices: DataFrame, zones=None, days: int = 90) -> DataFrame:
    """The stored date span and the default analysis window, as one row.

    ``default_end`` is the earliest last date among selected zones with rows
    (all zones when none are given), or the overall last date when none has
    rows; ``default_start`` is ``days`` before it but not before the first date.
    All NULL for an empty table.
    """
    codes = normalize_zones(zones)
    per_zone = prices.groupBy("zone").agg(
        F.min(utc_date("time_start")).alias("first_obs"),
        F.max(utc_date("time_start")).alias("last_obs"),
    )
    selected = F.col("zone").isin(codes) if codes else F.lit(True)
    w = per_zone.agg(
        F.min("first_obs").alias("db_min"),
        F.max("last_obs").alias("db_max"),
        F.min(F.when(selected, F.col("last_obs"))).alias("_sel_end"),
    )
    end = F.coalesce(F.col("_sel_end"), F.col("db_max"))
    return w.select(
        "db_min",
        "db_max",
        F.greatest(F.col("db_min"), F.date_sub(end, days)).alias("default_start"),
        end.alias("default_end"),
    )


def _zone_list(spark: SparkSession, codes: list[str]) -> DataFrame:
    return spark.createDataFrame([(c,) for c in codes], StructType([StructField("zone", StringType())]))


def latest_and_average(prices: DataFrame, zones=None, start=None, end=None) -> DataFrame:
    """Per selected zone: latest time and price, mean price and row count.

    The latest price is the one on the latest row even when it is NULL.
    Selected zones without rows appear with NULL figures and ``n_rows`` 0.
    Without a zone list every zone of the table is selected.
    """
    codes = normalize_zones(zones)
    sel = select_prices(prices, codes, start, end)
    figures = sel.groupBy("zone").agg(
        F.max("time_start").alias("latest_time"),
        F.max_by(F.col(PRICE), F.col("time_start")).alias("latest_nok_per_kwh"),
        F.avg(PRICE).alias("avg_nok_per_kwh"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    names = _zone_list(prices.sparkSession, codes) if codes else prices.select("zone").distinct()
    return names.join(figures, "zone", "left").select(
        "zone",
        "latest_time",
        "latest_nok_per_kwh",
        "avg_nok_per_kwh",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
    )


def daily_means(prices: DataFrame) -> DataFrame:
    """Mean of non-NULL prices per zone and UTC date (NULL when all are NULL)."""
    return prices.groupBy(utc_date("time_start").alias("date"), "zone").agg(F.avg(PRICE).alias("avg_nok_per_kwh"))


def daily_average(prices: DataFrame, zones_dim: DataFrame, zones=None, start=None, end=None) -> DataFrame:
    """Daily mean price per zone with the zone's display label."""
    means = daily_means(select_prices(prices, zones, start, end))
    return add_zone_label(means, zones_dim).select("date", "zone", "zone_label", "avg_nok_per_kwh")


def daily_zone_matrix(prices: DataFrame, zones=DEFAULT_ZONES, start=None, end=None) -> DataFrame:
    """Daily mean price with one column per selected zone, in the given order.

    The pivot values are the parameter list, so the columns are fixed even
    when a zone has no rows, and Spark needs no extra job to find them.
    """
    codes = normalize_zones(zones) or list(DEFAULT_ZONES)
    sel = select_prices(prices, codes, start, end)
    return sel.groupBy(utc_date("time_start").alias("date")).pivot("zone", codes).agg(F.avg(PRICE))


def zone_spread(prices: DataFrame, zones=None, start=None, end=None) -> DataFrame:
    """Per date: highest minus lowest daily mean among the selected zones.

    Zones without a mean that day are skipped, so a date with one zone gives
    0.  Fewer than two selected zones (or, without a list, fewer than two
    zones in the table) give no rows.
    """
    codes = normalize_zones(zones)
    if codes and len(codes) < 2:
        return prices.sparkSession.createDataFrame([], "date date, spread double, n_zones bigint")
    means = daily_means(select_prices(prices, codes, start, end)).where(F.col("avg_nok_per_kwh").isNotNull())
    out = means.groupBy("date").agg(
        (F.max("avg_nok_per_kwh") - F.min("avg_nok_per_kwh")).alias("spread"),
        F.count(F.lit(1)).alias("n_zones"),
    )
    if not codes:
        n_table_zones = prices.agg(F.count_distinct("zone")).scalar()
        out = out.where(n_table_zones >= 2)
    return out


def hourly_profile(prices: DataFrame, zones_dim: DataFrame, zones=None, start=None, end=None) -> DataFrame:
    """Mean price per zone and UTC hour of day, with the zone's label."""
    sel = select_prices(prices, zones, start, end)
    prof = sel.groupBy("zone", F.hour("time_start").cast("int").alias("hour")).agg(
        F.avg(PRICE).alias("avg_nok_per_kwh")
    )
    return add_zone_label(prof, zones_dim).select("zone", "zone_label", "hour", "avg_nok_per_kwh")


def weekly_heatmap(prices: DataFrame, zones=None, start=None, end=None) -> DataFrame:
    """Mean price per zone and UTC weekday, with one column per UTC hour '0'-'23'.

    Weekdays without rows are left out; rows come Monday first.  The 24 hour
    columns exist for every input.
    """
    sel = select_prices(prices, zones, start, end).select(
        "zone", weekday_name("time_start").alias("day_of_week"), F.hour("time_start").alias("hour"), PRICE
    )
    wide = sel.groupBy("zone", "day_of_week").pivot("hour", list(range(24))).agg(F.avg(PRICE))
    order = F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col("day_of_week"))
    return wide.orderBy("zone", order).select("zone", "day_of_week", *[str(h) for h in range(24)])


# Width of the price ranges in which exact quartiles are looked up.
PRICE_RANGE = 0.01


def zone_quartiles(prices: DataFrame, approx: bool = False) -> DataFrame:
    """The three quartiles of the non-NULL prices per zone, as the array ``_q``.

    Exact ones are linearly interpolated.  Equal prices are counted first, and
    ranks then add up within price ranges, so no task holds a zone's prices.
    With ``approx`` they come from a bounded-memory sketch.
    """
    known = prices.where(F.col(PRICE).isNotNull())
    if approx:
        qs = F.array(*[F.lit(q) for q in QUARTILES])
        return known.groupBy("zone").agg(F.percentile_approx(PRICE, qs, APPROX_ACCURACY).alias("_q"))
    counts = known.groupBy("zone", PRICE).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("range", F.floor(F.col(PRICE) / PRICE_RANGE))
    in_zone = Window.partitionBy("zone")
    ranges = counts.groupBy("zone", "range").agg(F.sum("n").alias("_n")).select(
        "zone",
        "range",
        (F.sum("_n").over(in_zone.orderBy("range")) - F.col("_n")).alias("before"),
        F.sum("_n").over(in_zone).alias("total"),
    )
    ranked = counts.join(ranges, ["zone", "range"]).withColumn(
        "end", F.col("before") + F.sum("n").over(Window.partitionBy("zone", "range").orderBy(PRICE))
    )

    def price_at(rank: Column) -> Column:
        """The price whose run of equal values holds the rank, counted from 0."""
        return F.max(F.when((rank < F.col("end")) & (rank >= F.col("end") - F.col("n")), F.col(PRICE)))

    def quartile(q: float) -> Column:
        place = q * (F.col("total") - 1)
        low, high = price_at(F.floor(place)), price_at(F.ceil(place))
        part = F.max(place - F.floor(place))
        return F.when(low == high, low).otherwise((1 - part) * low + part * high)

    return ranked.groupBy("zone").agg(F.array(*map(quartile, QUARTILES)).alias("_q"))


def describe_prices(prices: DataFrame, zones=None, start=None, end=None, approx: bool = False) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of NOK prices per zone.

    Exact statistics are rounded to 4 decimals, halves to even.  With
    ``approx`` the quartiles come from a bounded-memory sketch (rank error at
    most n / 10000) and nothing is rounded.
    """
    sel = select_prices(prices, zones, start, end)
    stats = sel.groupBy("zone").agg(
        F.count(PRICE).alias("Count"),
        F.avg(PRICE).alias("Mean"),
        F.stddev_samp(PRICE).alias("Std"),
        F.min(PRICE).alias("Min"),
        F.max(PRICE).alias("Max"),
    ).join(zone_quartiles(sel, approx), "zone", "left")
    figures = {
        "Mean": F.col("Mean"),
        "Std": F.col("Std"),
        "Min": F.col("Min"),
        "P25": F.col("_q")[0],
        "Median": F.col("_q")[1],
        "P75": F.col("_q")[2],
        "Max": F.col("Max"),
    }
    return stats.select(
        "zone",
        "Count",
        *[(v if approx else round_half_even(v, 4)).cast("double").alias(k) for k, v in figures.items()],
    )


def round_half_even(c, places: int):
    """Round to ``places`` decimals, halves to even, on the scaled binary value.

    Scaling first (``x * 10^places``) and rounding to an integer matches how
    array libraries round doubles; rounding the shortest decimal text instead
    would treat values such as -0.01275 (stored just above the half) as ties.
    """
    scale = float(10**places)
    return F.bround(c * scale, 0) / scale


def price_box_stats(prices: DataFrame, zones=None, start=None, end=None, approx: bool = False) -> DataFrame:
    """Quartiles, 1.5 x IQR whiskers and outlier count of NOK prices per zone.

    Two passes: quartiles per zone, then the per-zone fences are joined back
    to the prices to find the most extreme prices inside them and count those
    outside.  The fence table has one row per zone and is joined with a salt.
    """
    sel = select_prices(prices, zones, start, end).where(F.col(PRICE).isNotNull()).select("zone", PRICE)
    quart = zone_quartiles(sel, approx).select(
        "zone",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    fences = quart.withColumns({"_lo": F.col("q1") - 1.5 * iqr, "_hi": F.col("q3") + 1.5 * iqr})
    p = F.col(PRICE)
    whiskers = salted_join(sel, fences, ["zone"]).groupBy("zone", "q1", "median", "q3").agg(
        F.min(F.when(p >= F.col("_lo"), p)).alias("lower_whisker"),
        F.max(F.when(p <= F.col("_hi"), p)).alias("upper_whisker"),
        F.count_if((p < F.col("_lo")) | (p > F.col("_hi"))).alias("n_outliers"),
    )
    return whiskers.select("zone", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers")


def local_day_average(prices: DataFrame, zones_dim: DataFrame, zones=None, start=None, end=None) -> DataFrame:
    """Mean price per zone and local calendar day, in the zone's own time zone.

    Payloads are requested per local day of a zone, so this is the daily mean
    a reader of one payload sees.  The zone's IANA time zone comes from the
    zones dimension; a zone absent there is read in UTC.  The date filter
    selects UTC days of time_start, as everywhere else.
    """
    sel = select_prices(prices, zones, start, end)
    tz = zones_dim.select("zone", "tz")
    local = salted_join(sel, tz, ["zone"], "left").withColumn("tz", F.coalesce(F.col("tz"), F.lit("UTC")))
    return local.groupBy(
        "zone", F.to_date(F.from_utc_timestamp("time_start", F.col("tz"))).alias("local_date"), "tz"
    ).agg(F.count(F.lit(1)).alias("n_rows"), F.avg(PRICE).alias("avg_nok_per_kwh"))


def hourly_prices(prices: DataFrame, zones=None, start=None, end=None) -> DataFrame:
    """One price per zone and UTC hour: the mean of the rows starting in that hour.

    Zones that switched to quarter-hour prices have four rows per hour; this
    gives them the same hourly shape as the others, so hourly analyses and
    backtests compare like with like.  ``n_rows`` counts the rows of the hour
    and the means skip NULL prices.
    """
    sel = select_prices(prices, zones, start, end)
    return sel.groupBy("zone", F.date_trunc("hour", "time_start").alias("time_start")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("nok_per_kwh").alias("nok_per_kwh"),
        F.avg("eur_per_kwh").alias("eur_per_kwh"),
    )
