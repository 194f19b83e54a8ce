"""Checking the stored table against the zones dimension and other sources, and planning its repair."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotframe.functions import add_hours, check_date_range, nan_to_null, request_url
from spotframe.functions.joins import salted_join
from spotframe.operators.payloads import with_body_check
from spotframe.operators.requests import DEFAULT_BASE_URL


def _local_day() -> Column:
    """The calendar date of ``time_start`` in the zone's own time zone ``tz``."""
    return F.to_date(F.from_utc_timestamp("time_start", F.col("tz")))


def inactive_prices(stored: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """Stored rows of unlisted zones, or outside their zone's active days.

    Adds ``local_day`` (NULL for an unlisted zone) and ``reason``:
    ``unknown_zone``, ``before_start`` or ``after_end``.  The first and last
    active days count as active; a zone without a last day never ends.
    """
    listed = zones_dim.select("zone", "tz", "active_from", "active_to", F.lit(True).alias("_listed"))
    day = F.col("local_day")
    reason = (
        F.when(F.col("_listed").isNull(), F.lit("unknown_zone"))
        .when(day < F.col("active_from"), F.lit("before_start"))
        .when(day > F.col("active_to"), F.lit("after_end"))
    )
    checked = salted_join(stored, listed, ["zone"], "left").withColumn("local_day", _local_day())
    return (
        checked.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*stored.columns, "local_day", "reason")
    )


def backfill_plan(
    prices: DataFrame, zones_dim: DataFrame, log: DataFrame, start, end, base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """Published local days in ``[start, end]`` with hours missing from ``prices``, and how to get them.

    A zone's local day has 23 to 25 hours.  An hour is present when any row
    starts within it, whatever its price.  ``action`` is ``replay`` when the
    log holds a usable payload with records for that zone and day, otherwise
    ``fetch``.  Present hours are counted per day, so no row per expected hour
    is generated.
    """
    first, last = check_date_range(start, end)
    if first is None or last is None:
        raise ValueError("backfill_plan needs both a start and an end date")
    first, last = (F.lit(d.isoformat()).cast("date") for d in (first, last))
    published = zones_dim.select(
        "zone", "tz", F.greatest(first, "active_from").alias("_from"), F.least(last, "active_to").alias("_to")
    ).where("_from <= _to")
    midnight = lambda day: F.to_utc_timestamp(day.cast("timestamp"), F.col("tz"))
    days = published.select("zone", "tz", F.explode(F.sequence("_from", "_to")).alias("day")).select(
        "zone",
        "day",
        F.timestamp_diff("HOUR", midnight(F.col("day")), midnight(F.date_add("day", 1))).cast("int").alias("expected_hours"),
    )
    hours = prices.select("zone", F.date_trunc("hour", "time_start").alias("time_start")).distinct()
    present = (
        salted_join(hours, zones_dim.select("zone", "tz"), ["zone"])
        .groupBy("zone", _local_day().alias("day"))
        .agg(F.count(F.lit(1)).cast("int").alias("_present"))
    )
    archived = (
        with_body_check(log)
        .where(F.col("_usable") & (F.col("_n_records") > 0))
        .select("zone", "day", F.lit("replay").alias("_archived"))
        .distinct()
    )
    missing = F.col("expected_hours") - F.coalesce("_present", F.lit(0))
    return (
        days.join(present, ["zone", "day"], "left")
        .withColumn("missing_hours", missing)
        .where(F.col("missing_hours") > 0)
        .join(archived, ["zone", "day"], "left")
        .select(
            "zone",
            "day",
            "expected_hours",
            "missing_hours",
            F.coalesce("_archived", F.lit("fetch")).alias("action"),
            request_url(base_url, "day", "zone").alias("url"),
        )
    )


def disagreeing_prices(sources: dict[str, DataFrame]) -> DataFrame:
    """Intervals for which several sources hold a price and these differ.

    Each source has ``zone``, ``time_start``, ``time_end`` and ``nok_per_kwh``;
    intervals are the same if the first three are.  Returns them with one
    price column per source and ``max_diff``, the largest difference.  NULL and
    NaN prices count as none.  The sources are stacked and grouped once.
    """
    interval = ["zone", "time_start", "time_end"]
    price = nan_to_null("nok_per_kwh")
    stacked = [
        rows.select(*interval, price.alias("price"), F.lit(name).alias("source")).where(F.col("price").isNotNull())
        for name, rows in sources.items()
    ]
    return reduce(DataFrame.unionByName, stacked).groupBy(*interval).agg(
        *[F.max(F.when(F.col("source") == name, F.col("price"))).alias(name) for name in sources],
        (F.max("price") - F.min("price")).alias("max_diff"),
    ).where(F.col("max_diff") > 0)


#: A day fits a series if this many prices can be compared and at most one in ten of them differs.
COMPARED_PRICES = 12


def misfiled_days(imported: DataFrame, known: DataFrame) -> DataFrame:
    """Find imported days filed under a wrong zone or an hour off.

    The prices of each imported zone and UTC date are compared with the known
    prices of all zones at the same time, an hour before and an hour after.
    Returns ``zone, date, verdict, true_zone, shift_hours``: ``right`` if the day
    fits its own zone, ``misfiled`` if it fits another place (the one with the
    most equal prices counts), else ``unknown``.

    Equal prices at equal times are joined first, so that only the few places
    that share nearly a whole day are compared in full.
    """
    price = nan_to_null("nok_per_kwh")
    day = F.to_date("time_start").alias("date")
    rows = imported.select("zone", day, "time_start", price.alias("price")).where(F.col("price").isNotNull())
    shifted = rows.withColumn("shift", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1)))).select(
        "zone", "date", "shift", "price", add_hours("time_start", "shift").alias("at")
    )
    places = known.select(F.col("zone").alias("place"), F.col("time_start").alias("at"), price.alias("known_price")).where(
        F.col("known_price").isNotNull()
    )
    equal = shifted.join(places.withColumnRenamed("known_price", "price"), ["at", "price"]).groupBy(
        "zone", "date", "place", "shift"
    ).agg(F.count(F.lit(1)).alias("n_equal")).where(F.col("n_equal") * 10 >= COMPARED_PRICES * 9)
    compared = shifted.join(equal, ["zone", "date", "shift"]).join(places, ["place", "at"]).groupBy(
        "zone", "date", "place", "shift", "n_equal"
    ).agg(F.count(F.lit(1)).alias("n"))
    fits = compared.where((F.col("n") >= COMPARED_PRICES) & ((F.col("n") - F.col("n_equal")) * 10 <= F.col("n")))
    own, unmoved = F.col("place") == F.col("zone"), F.col("shift") == 0
    order = F.struct(~(own & unmoved), -F.col("n_equal"), ~own, ~unmoved, "place", "shift")
    best = fits.groupBy("zone", "date").agg(F.min_by(F.struct("place", "shift"), order).alias("best"))
    right = (F.col("best.place") == F.col("zone")) & (F.col("best.shift") == 0)
    return imported.select("zone", day).distinct().join(best, ["zone", "date"], "left").select(
        "zone", "date", F.when(right, "right").when(F.col("best").isNotNull(), "misfiled").otherwise("unknown").alias("verdict"),
        F.col("best.place").alias("true_zone"), F.col("best.shift").alias("shift_hours"),
    )
