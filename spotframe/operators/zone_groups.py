"""Groups of zones whose prices follow the same shape over the day."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotframe.functions import nan_to_null

HOURS = [f"h{hour:02d}" for hour in range(24)]


def day_profiles(prices: DataFrame) -> DataFrame:
    """Per zone, its mean price in each UTC hour divided by the mean of all 24, as columns ``HOURS``.

    Left out are zones without a price in some hour and those whose mean is not above 0.
    """
    price = nan_to_null("nok_per_kwh")
    means = prices.groupBy("zone").agg(
        *[F.avg(F.when(F.hour("time_start") == hour, price)).alias(name) for hour, name in enumerate(HOURS)]
    )
    level = sum(F.col(name) for name in HOURS) / 24
    return means.where(level > 0).select("zone", *[(F.col(name) / level).alias(name) for name in HOURS])


def group_profiles(profiles: DataFrame, k: int, starts: int) -> DataFrame:
    """Add ``label``: the best of several runs of k-means, or one label per profile if there are at most ``k``."""
    few = profiles.select(*HOURS).distinct().limit(k + 1).collect()
    if len(few) <= k:
        label = F.coalesce(
            *[F.when(F.struct(*HOURS) == F.struct(*map(F.lit, row)), F.lit(i)) for i, row in enumerate(few)], F.lit(0)
        )
        return profiles.withColumn("label", label)
    vectors = VectorAssembler(inputCols=HOURS, outputCol="profile").transform(profiles).persist()
    try:
        runs = [KMeans(k=k, featuresCol="profile", predictionCol="label", seed=seed).fit(vectors) for seed in range(starts)]
        best = min(runs, key=lambda run: run.summary.trainingCost)
        return best.transform(vectors).drop("profile")
    finally:
        vectors.unpersist()


def zone_groups(prices: DataFrame, k: int = 3, starts: int = 8) -> DataFrame:
    """Divide all zones into ``k`` groups by ``day_profiles``: ``zone, group_id, distance``.

    ``distance`` is from the zone's profile to the mean of its group's.  Both
    are NULL for a zone without a profile.
    """
    labelled = group_profiles(day_profiles(prices), k, starts)
    used = sorted(row["label"] for row in labelled.select("label").distinct().collect())
    number = F.array_position(F.array(*map(F.lit, used)), F.col("label")).cast("int") if used else F.lit(None).cast("int")
    grouped = labelled.select("zone", number.alias("group_id"), *HOURS)
    centres = grouped.groupBy("group_id").agg(*[F.avg(name).alias(f"centre_{name}") for name in HOURS])
    away = F.sqrt(sum((F.col(name) - F.col(f"centre_{name}")) ** 2 for name in HOURS))
    placed = grouped.join(F.broadcast(centres), "group_id").select("zone", "group_id", away.alias("distance"))
    return prices.select("zone").distinct().join(placed, "zone", "left")
