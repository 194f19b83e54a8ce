"""Regular hourly grids over each zone's stored prices, and the gaps in them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotframe.functions import add_hours, hours_between
from spotframe.functions.joins import salted_join

# Grid hours generated per task-sized chunk before the chunks are spread out.
GRID_CHUNK_HOURS = 24 * 7
# Grid hours per block when looking for the next present hour (about a month).
GAP_BLOCK_HOURS = 24 * 31

_MICROS_PER_HOUR = 3_600_000_000


def series_bounds(prices: DataFrame) -> DataFrame:
    """Per zone: first time ``t0``, last time ``t1`` and ``n_hours`` on the grid."""
    return (
        prices.groupBy("zone")
        .agg(F.min("time_start").alias("t0"), F.max("time_start").alias("t1"))
        .withColumn("n_hours", hours_between("t0", "t1") + 1)
    )


def on_grid(prices: DataFrame, bounds: DataFrame, value: str = "nok_per_kwh") -> DataFrame:
    """Rows at a whole number of hours after their zone's ``t0``, with that number as ``k``.

    Quarter-hour rows at 15, 30 and 45 minutes past are dropped.  The bounds
    table has one row per zone and is joined with a salt, so a long zone is
    spread over many tasks even when the table is too large to broadcast.
    """
    offset = F.unix_micros("time_start") - F.unix_micros("t0")
    return (
        salted_join(prices.select("zone", "time_start", value), bounds.select("zone", "t0", "n_hours"), ["zone"])
        .where(offset % F.lit(_MICROS_PER_HOUR) == 0)
        .withColumn("k", (offset / F.lit(_MICROS_PER_HOUR)).cast("long"))
    )


def explode_range(df: DataFrame, start: Column, count: Column, keys: list[str], name: str = "k") -> DataFrame:
    """One row per integer in ``[start, start + count)`` for every input row.

    Generates chunks first and spreads them over tasks by key and chunk, then
    fills the chunks, so a long range never grows inside a single task.
    """
    spark = df.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    n_chunks = F.ceil(count / F.lit(GRID_CHUNK_HOURS)).cast("long")
    chunks = (
        df.withColumns({"_start": start.cast("long"), "_count": count.cast("long")})
        .where(F.col("_count") > 0)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), n_chunks - 1)))
        .repartition(parts, *keys, "_chunk")
    )
    lo = F.col("_start") + F.col("_chunk") * GRID_CHUNK_HOURS
    hi = F.least(lo + GRID_CHUNK_HOURS, F.col("_start") + F.col("_count")) - 1
    return chunks.withColumn(name, F.explode(F.sequence(lo, hi))).drop("_start", "_count", "_chunk")


def hourly_grid(prices: DataFrame, value: str = "nok_per_kwh") -> DataFrame:
    """Each zone's prices on the hourly grid from its first to its last time.

    One row per zone and grid hour ``k`` (0 to N-1) with ``time_start`` and the
    price of the row starting exactly then, or NULL for a missing hour or a
    NULL price.
    """
    bounds = series_bounds(prices)
    grid = explode_range(bounds.select("zone", "t0", "n_hours"), F.lit(0), F.col("n_hours"), ["zone"])
    grid = grid.withColumn("time_start", add_hours("t0", "k")).select("zone", "k", "time_start")
    vals = prices.select("zone", "time_start", value)
    return grid.join(vals, ["zone", "time_start"], "left").select("zone", "k", "time_start", value)


def coverage_gaps(prices: DataFrame) -> DataFrame:
    """Runs of consecutive missing grid hours per zone.

    A grid hour is missing when no row starts exactly then (a row with a NULL
    price is present).  Between two consecutive present hours ``a < b`` the
    hours ``a+1 .. b-1`` form one run.  The next present hour is found with a
    window inside month-sized blocks of the grid, plus the first present hour
    of the next non-empty block, so no window holds a whole zone.
    """
    bounds = series_bounds(prices)
    present = on_grid(prices, bounds).select("zone", "t0", "n_hours", "k").distinct()
    present = present.withColumn("_blk", F.floor(F.col("k") / GAP_BLOCK_HOURS))
    firsts = present.groupBy("zone", "_blk").agg(F.min("k").alias("_first"))
    firsts = firsts.withColumn(
        "_next_blk_first", F.lead("_first").over(Window.partitionBy("zone").orderBy("_blk"))
    ).select("zone", "_blk", "_next_blk_first")
    nxt_in_blk = F.lead("k").over(Window.partitionBy("zone", "_blk").orderBy("k"))
    nxt = F.coalesce(nxt_in_blk, F.col("_next_blk_first"), F.col("n_hours"))
    runs = present.join(firsts, ["zone", "_blk"]).withColumn("_next", nxt).where(F.col("_next") - F.col("k") > 1)
    return runs.select(
        "zone",
        add_hours("t0", F.col("k") + 1).alias("gap_start"),
        add_hours("t0", F.col("_next") - 1).alias("gap_end"),
        (F.col("_next") - F.col("k") - 1).cast("long").alias("n_hours"),
    )
