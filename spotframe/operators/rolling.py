"""Row-count rolling windows per zone, and anomaly flags built on them.

A plain ``Window.partitionBy("zone")`` sends every row of a zone to one task,
which does not hold when one zone carries a large share of the rows.  Here
each row first gets its position within its zone (from per-day counts, so the
only per-zone window runs over days, not rows), then the frame is evaluated
inside fixed-size blocks of positions.  Each block also receives the last
``frame - 1`` rows of the block before it, so every frame is complete and
every task's input is bounded by the block size.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType, TimestampType

from spotframe.schema import find_column

# Rows per window block; each block task holds at most this many rows plus the halo.
DEFAULT_BLOCK_ROWS = 200_000


def with_position(df: DataFrame, key: str = "zone", order: str = "time_start") -> DataFrame:
    """Add ``_pos``: the 0-based position of each row within its key, by ``order``.

    ``order`` must be unique within a key.  Positions come from counts per
    (key, UTC day) plus a running sum over days, then a row number inside
    each day, so no window ever spans a whole key's rows.
    """
    day = F.date_trunc("day", F.col(order))
    keyed = df.withColumn("_day", day)
    counts = keyed.groupBy(key, "_day").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, "_day", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    in_day = Window.partitionBy(key, "_day").orderBy(order)
    return (
        keyed.join(offsets, [key, "_day"])
        .withColumn("_pos", F.col("_off") + F.row_number().over(in_day) - 1)
        .drop("_day", "_off")
    )


def _blocks(df: DataFrame, frame: int, key: str, order: str, block_rows: int) -> DataFrame:
    """Rows with ``_pos``, their home block ``_home`` and block ``_blk``; tails are copied forward."""
    if block_rows < frame:
        raise ValueError("block_rows must be at least the frame length")
    halo = frame - 1
    pos = with_position(df, key, order)
    block = F.floor(F.col("_pos") / block_rows)
    in_tail = (F.col("_pos") % block_rows) >= (block_rows - halo)
    return pos.withColumn("_home", block).withColumn(
        "_blk", F.explode(F.when(in_tail, F.array(block, block + 1)).otherwise(F.array(block)))
    )


def _window_engine(spread: DataFrame, value: str, frame: int, key: str) -> DataFrame:
    w = Window.partitionBy(key, "_blk").orderBy("_pos").rowsBetween(-(frame - 1), 0)
    v = F.col(value)
    return spread.withColumns(
        {
            "n_valid": F.count(v).over(w).cast("int"),
            "rolling_mean": F.avg(v).over(w),
            "rolling_std": F.stddev_samp(v).over(w),
        }
    )


def _pandas_engine(spread: DataFrame, value: str, frame: int, key: str) -> DataFrame:
    # Timestamps travel as epoch microseconds: pandas' nanosecond datetimes
    # stop at the year 2262 and the values are only passed through.
    stamps = [f.name for f in spread.schema.fields if isinstance(f.dataType, TimestampType)]
    spread = spread.withColumns({c: F.unix_micros(c) for c in stamps})
    out_schema = StructType(
        spread.schema.fields
        + [
            StructField("n_valid", IntegerType()),
            StructField("rolling_mean", DoubleType()),
            StructField("rolling_std", DoubleType()),
        ]
    )

    def roll(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_pos", kind="stable").reset_index(drop=True)
        x = pd.to_numeric(pdf[value], errors="coerce").astype("float64")
        r = x.rolling(frame, min_periods=1)
        n = r.count().astype("int32")
        mean = r.mean()
        std = r.std(ddof=1)
        pdf["n_valid"] = n
        pdf["rolling_mean"] = mean.where(n > 0)
        pdf["rolling_std"] = std.where(n > 1)
        return pdf

    rolled = spread.groupBy(key, "_blk").applyInPandas(roll, out_schema)
    return rolled.withColumns({c: F.timestamp_micros(c) for c in stamps})


def rolling_aggregates(
    df: DataFrame,
    value: str,
    frame: int = 168,
    key: str = "zone",
    order: str = "time_start",
    block_rows: int = DEFAULT_BLOCK_ROWS,
    engine: str = "pandas",
) -> DataFrame:
    """Add ``n_valid``, ``rolling_mean`` and ``rolling_std`` over the last ``frame`` rows.

    The frame is the row and the ``frame - 1`` rows before it in the same key,
    counted in rows (it reaches across time gaps).  ``n_valid`` counts
    non-NULL values; mean and sample std use only those.

    Spark partitions and shuffles the rows into bounded (key, block) groups
    either way.  ``engine="pandas"`` then rolls each group with pandas'
    running sums, O(1) per row, and an exact zero deviation for constant
    frames.  ``engine="window"`` uses Spark's row frame, which re-aggregates
    all ``frame`` rows for every output row.
    """
    spread = _blocks(df, frame, key, order, block_rows)
    if engine == "pandas":
        rolled = _pandas_engine(spread, value, frame, key)
    elif engine == "window":
        rolled = _window_engine(spread, value, frame, key)
    else:
        raise ValueError(f"unknown rolling engine {engine!r}")
    return rolled.where(F.col("_blk") == F.col("_home")).drop("_pos", "_home", "_blk")


def rolling_stats(
    prices: DataFrame,
    price_col: str = "nok_per_kwh",
    frame: int = 168,
    min_periods: int = 24,
    engine: str = "pandas",
) -> DataFrame:
    """Rolling mean and sample std per zone; both NULL with fewer than ``min_periods`` values."""
    out = rolling_aggregates(prices, price_col, frame, engine=engine)
    enough = F.col("n_valid") >= min_periods
    return out.withColumns(
        {
            "rolling_mean": F.when(enough, F.col("rolling_mean")),
            "rolling_std": F.when(enough, F.col("rolling_std")),
        }
    )


def flag_anomalies(
    prices: DataFrame,
    price_col: str = "nok_per_kwh",
    frame: int = 168,
    min_periods: int = 24,
    threshold: float = 3.0,
    engine: str = "pandas",
) -> DataFrame:
    """Add ``z`` and ``is_anomaly``: |price - rolling mean| / rolling std above ``threshold``.

    The price column is matched ignoring case.  ``z`` is NULL when the price
    is NULL, fewer than ``min_periods`` values are in the frame, or the std
    is 0; the flag is never NULL.  Without the price column every row is
    unflagged.  Zones never influence each other.
    """
    col = find_column(prices, price_col)
    if col is None:
        return prices.withColumns({"z": F.lit(None).cast("double"), "is_anomaly": F.lit(False)})
    out = rolling_stats(prices, col, frame, min_periods, engine)
    z = F.when(
        F.col(col).isNotNull() & (F.col("rolling_std") != 0),
        F.try_divide(F.abs(F.col(col) - F.col("rolling_mean")), F.col("rolling_std")),
    )
    return out.withColumn("z", z).withColumn("is_anomaly", F.coalesce(F.col("z") > threshold, F.lit(False)))
