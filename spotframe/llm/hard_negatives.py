"""Hard negatives for training embeddings: unlike rows that score almost like the like ones."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotframe.llm.cover_tree import CoverTree, augment, norms, product_bounds, spread_centres
from spotframe.llm.rows import bounded_sample, cut_lineage


@dataclass
class Regions:
    """Spread centres of all rows with the radius that covers each one's rows.

    ``known`` and ``known_labels`` are a bounded sample of the rows.  What it holds
    in a window is a lower limit for what the best rows score.
    """

    norm: float
    centres: np.ndarray
    radii: np.ndarray
    known: np.ndarray
    known_ids: np.ndarray
    known_labels: np.ndarray

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        points = augment(vectors, self.norm)
        far = np.stack([norms(points - centre) for centre in self.centres])
        return far.argmin(axis=0), far.min(axis=0)


def labelled_vectors(table: DataFrame, key: str, vector: str, label: str, scale: int) -> DataFrame:
    """Rows ``(vec_id, label, vector)`` that can be compared, with ``floor(scale * x)`` for each value ``x``.

    Left out: rows without key or label, null vectors, those holding null, NaN
    or infinite values, and those whose length is not the most common one.
    """
    value = F.col("vector")
    rows = table.select(
        F.col(key).alias("vec_id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector")
    ).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull()
        & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    common = rows.groupBy(F.size(value).alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size(value) == (common["size"] if common else 0))
    return rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))


def fit_regions(rows: DataFrame, number: int, sample_values: int) -> Regions | None:
    """Spread ``number`` centres over a sample of about ``sample_values`` numbers; None without rows."""
    size = rows.select(F.size("vector").alias("size"), F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).alias("norm"))
    widest = size.agg(F.max("size").alias("size"), F.max("norm").alias("norm")).first()
    if widest["size"] is None:
        return None
    sample = bounded_sample(rows, "vec_id", max(sample_values // max(widest["size"], 1), number)).orderBy("vec_id").toPandas()
    if sample.empty:
        sample = rows.orderBy("vec_id").limit(1).toPandas()
    known = np.stack(sample["vector"])
    norm = float(widest["norm"]) * (1 + 1e-12)
    points = augment(known, norm)
    centres = points[spread_centres(points, number)[0]]
    return Regions(norm, centres, np.zeros(len(centres)), known, sample["vec_id"].to_numpy(), sample["label"].to_numpy())


def best_in_windows(
    rows: DataFrame, regions: Regions, asked: DataFrame, same_label: bool, k: int, slices: list[int], anchor_rows: int
) -> DataFrame:
    """The ``k`` best rows of every window of every anchor: ``anchor_id, place, vec_id, score``.

    ``asked`` has ``anchor_id``, ``label``, ``vector`` and the arrays ``low``
    and ``high``, one entry per window; ``place`` counts the windows from 0.
    Anchors are sent only to regions that may hold one of their best rows.
    """
    spark = rows.sparkSession
    shared = spark.sparkContext.broadcast(regions)

    def permitted(labels: np.ndarray, ids: np.ndarray, label: int, anchor: int) -> np.ndarray:
        return ((labels == label) == same_label) & (ids != anchor)

    @F.pandas_udf("floor array<double>, regions array<int>")
    def reach(anchor: pd.Series, label: pd.Series, vector: pd.Series, low: pd.Series, high: pd.Series) -> pd.DataFrame:
        known, out = shared.value, []
        for name, kind, query, least, most in zip(anchor, label, vector, low, high):
            scores = (known.known @ query)[permitted(known.known_labels, known.known_ids, kind, name)]
            floor = []
            for a, b in zip(least, most):
                inside = scores[(scores >= a) & (scores <= b)]
                floor.append(np.partition(inside, -k)[-k] if len(inside) >= k else -np.inf)
            lowest, highest = product_bounds(query, known.norm, known.centres, known.radii)
            useful = (highest[:, None] >= np.maximum(least, floor)) & (lowest[:, None] <= most)
            out.append((floor, np.flatnonzero(useful.any(axis=1)).astype("int32")))
        return pd.DataFrame(out, columns=["floor", "regions"])

    def search(entries: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(entries) and len(anchors):
            tree = CoverTree(np.stack(entries["vector"]), shared.value.norm)
            ids, labels = (entries[name].to_numpy()[tree.order] for name in ("vec_id", "label"))
            for row in anchors.itertuples():
                allowed = permitted(labels, ids, row.label, row.anchor_id)
                best = tree.search(row.vector, allowed, ids, np.array(row.low), np.array(row.high), np.array(row.floor), k)
                found += [
                    pd.DataFrame({"anchor_id": row.anchor_id, "place": place, "vec_id": names, "score": scores})
                    for place, (names, scores) in enumerate(best) if len(names)
                ]
        columns = ["anchor_id", "place", "vec_id", "score"]
        return pd.concat(found)[columns] if found else pd.DataFrame(columns=columns)

    parts = max(-(-asked.count() // anchor_rows), 1)
    per_region = F.array(*map(F.lit, slices))
    sent = asked.withColumn("reach", reach("anchor_id", "label", "vector", "low", "high")).select(
        "anchor_id", "label", "vector", "low", "high", "reach.floor", F.explode("reach.regions").alias("region"),
        F.pmod(F.xxhash64("anchor_id"), F.lit(parts)).alias("part"),
    ).withColumn("slice", F.explode(F.sequence(F.lit(0), per_region[F.col("region")] - 1)))
    dealt = rows.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    place = ["region", "slice", "part"]
    best = dealt.groupBy(*place).cogroup(sent.groupBy(*place)).applyInPandas(
        search, "anchor_id long, place int, vec_id long, score double"
    )
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    table: DataFrame, anchors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    n_positives: int = 5, n_negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256, n_regions: int = 64,
    slice_values: int = 1 << 22, sample_values: int = 1 << 18, anchor_rows: int = 8192,
) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the hardest rows of other labels.

    Scores are inner products.  An anchor's positives are its ``n_positives``
    best other rows of its label.  A positive's negatives are the
    ``n_negatives`` best rows of other labels that score ``low`` to ``high``
    percent of it.  Equal scores go to the smaller key.  Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A value ``x`` counts as the whole number ``floor(scale * x)``, so scores are
    exact up to 2^53 and do not depend on how rows are dealt.  Null keys,
    labels and vectors, values that are null or not finite, and vectors of
    another than the most common length take no part; zero vectors do.  A row
    is never compared with one of its own key.  If several anchor rows share a
    key, one counts.  An anchor without positives, or a positive
    without rows in its window, gives no rows.

    Rows are dealt to regions by their nearest centre and cut into slices of
    at most about ``slice_values`` numbers.  Each task grows a cover tree over
    one slice and searches it for up to about ``anchor_rows`` anchors.
    """
    spark = table.sparkSession
    rows = cut_lineage(labelled_vectors(table, key, vector, label, scale))
    regions = fit_regions(rows, n_regions, sample_values)
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if regions is None:
        return spark.createDataFrame([], result)
    shared = spark.sparkContext.broadcast(regions)

    @F.pandas_udf("region int, far double")
    def nearest(vectors: pd.Series) -> pd.DataFrame:
        if not len(vectors):
            return pd.DataFrame({"region": [], "far": []})
        region, far = shared.value.nearest(np.stack(vectors))
        return pd.DataFrame({"region": region, "far": far})

    rows = cut_lineage(rows.select("*", nearest("vector").alias("place")).select("vec_id", "label", "vector", "place.*"))
    slices = [1] * len(regions.centres)
    per_slice = max(slice_values // max(regions.known.shape[1], 1), 1)
    for row in rows.groupBy("region").agg(F.count("*").alias("n"), F.max("far").alias("radius")).collect():
        slices[row["region"]] = -(-row["n"] // per_slice)
        regions.radii[row["region"]] = row["radius"]
    rows = rows.drop("far").withColumn("slice", F.pmod(F.xxhash64("vec_id"), F.array(*map(F.lit, slices))[F.col("region")]).cast("int"))

    wanted = anchors.select(F.col(key).alias("vec_id")).distinct()
    asked = rows.join(wanted, "vec_id", "left_semi").groupBy(F.col("vec_id").alias("anchor_id")).agg(
        F.min(F.struct("label", "vector")).alias("row")
    ).select("anchor_id", "row.*")
    asked = cut_lineage(asked)
    everything = asked.withColumns({"low": F.array(F.lit(float("-inf"))), "high": F.array(F.lit(float("inf")))})
    positives = best_in_windows(rows, regions, everything, True, n_positives, slices, anchor_rows)
    positives = cut_lineage(positives.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").cast("long").alias("positive_score"), "rank"))

    ordered = F.array_sort(F.collect_list(F.struct("rank", "positive_score")))["positive_score"]
    windows = positives.groupBy("anchor_id").agg(ordered.alias("scores")).select(
        "anchor_id",
        F.transform("scores", lambda s: F.ceil(s * low / F.lit(100)).cast("double")).alias("low"),
        F.transform("scores", lambda s: F.floor(s * high / F.lit(100)).cast("double")).alias("high"),
    )
    negatives = best_in_windows(rows, regions, asked.join(windows, "anchor_id"), False, n_negatives, slices, anchor_rows)
    negatives = negatives.select(
        "anchor_id", (F.col("place") + 1).alias("positive_rank"), "rank", F.col("vec_id").alias("negative_id"),
        F.col("score").cast("long").alias("negative_score"),
    )
    return negatives.join(positives.withColumnRenamed("rank", "positive_rank"), ["anchor_id", "positive_rank"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
