"""Keyed reductions written as aggregates, so Spark combines them map-side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row with the largest ``order`` tuple.

    Written as ``max_by`` over a struct, which Spark aggregates partially on
    the map side.  A key that holds a large share of the rows (a zone polled
    many times a day) is reduced inside each input partition before the
    shuffle, so no task ever holds all of its copies.  Ties on the whole order
    tuple must only occur between identical rows.
    """
    values = [c for c in df.columns if c not in keys]
    winner = F.max_by(F.struct(*[F.col(c) for c in values]), F.struct(*order)).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in values])
