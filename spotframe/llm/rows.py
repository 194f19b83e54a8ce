"""Row selection shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotframe.session import checkpoint_root


def held_out(key: Column) -> Column:
    """Whether a row belongs to the fifth of all keys that no model learns from.

    Rows without a key are held out too.
    """
    return F.coalesce(F.crc32(key.cast("string")) % 5 == 0, F.lit(True))


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows chosen by a hash of ``key``; every row when there are fewer.

    The choice depends on the keys alone, so a retried task draws the same rows.
    """
    total = df.select(key).count()
    if total <= max_rows:
        return df
    parts = 1_000_000
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(parts)) < int(parts * max_rows / total))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder once and read it from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
