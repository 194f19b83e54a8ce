"""What a merge into the stored table would do, per zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotframe.schema import KEY

_VALUES = ("time_end", "nok_per_kwh", "eur_per_kwh", "exr")


def unmatched_rows(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored rows whose ``(zone, time_start)`` key is not in the batch (an anti-join)."""
    return stored.join(batch.select(*KEY), list(KEY), "left_anti")


def append_rows(survivors: DataFrame, batch: DataFrame) -> DataFrame:
    """Union of surviving stored rows and batch rows, matched by column name."""
    return survivors.unionByName(batch)


def merge_changes(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Per zone: batch keys inserted, keys replaced, replaced keys whose values change, rows kept.

    ``batch`` is in the table schema.  Values compare NULL equal to NULL.
    One full outer join on the key, then one grouped count.
    """
    s = stored.select(*KEY, *[F.col(c).alias(f"s_{c}") for c in _VALUES], F.lit(True).alias("_in_s"))
    b = batch.select(*KEY, *[F.col(c).alias(f"b_{c}") for c in _VALUES], F.lit(True).alias("_in_b"))
    j = s.join(b, list(KEY), "full_outer")
    in_s = F.coalesce(F.col("_in_s"), F.lit(False))
    in_b = F.coalesce(F.col("_in_b"), F.lit(False))
    same = F.lit(True)
    for c in _VALUES:
        same = same & F.col(f"s_{c}").eqNullSafe(F.col(f"b_{c}"))
    return j.groupBy("zone").agg(
        F.count_if(in_b & ~in_s).alias("n_inserted"),
        F.count_if(in_b & in_s).alias("n_replaced"),
        F.count_if(in_b & in_s & ~same).alias("n_changed"),
        F.count_if(in_s & ~in_b).alias("n_kept"),
    )
