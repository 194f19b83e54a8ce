"""Approximate nearest neighbours with an inverted multi-index."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotframe.llm.rows import bounded_sample, cut_lineage


@dataclass
class MultiIndex:
    """Centroids of the vectors' first and second halves; a cell is one of each."""

    first: np.ndarray
    second: np.ndarray

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of every vector's halves to their centroids."""
        cut = self.first.shape[1]
        return _squared(vectors[:, :cut], self.first), _squared(vectors[:, cut:], self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = self.halves(vectors)
        return first.argmin(axis=1) * len(self.second) + second.argmin(axis=1)

    def reach(self, first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> float:
        """How far to go from one query: the summed distance at which ``wanted`` entries are met.

        Centroid pairs come off a heap in order of their summed distance.
        """
        by_first, by_second = first.argsort(), second.argsort()
        heap, seen, met = [(first[by_first[0]] + second[by_second[0]], 0, 0)], {(0, 0)}, 0
        while heap:
            total, i, j = heapq.heappop(heap)
            met += sizes[by_first[i] * len(second) + by_second[j]]
            if met >= wanted:
                return total
            for nxt in ((i + 1, j), (i, j + 1)):
                if nxt not in seen and nxt[0] < len(first) and nxt[1] < len(second):
                    seen.add(nxt)
                    heapq.heappush(heap, (first[by_first[nxt[0]]] + second[by_second[nxt[1]]], *nxt))
        return np.inf


def _squared(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points**2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres**2).sum(axis=1)


def _centres(points: np.ndarray, number: int, rounds: int = 12) -> np.ndarray:
    """Lloyd's algorithm from evenly chosen distinct points."""
    distinct = np.unique(points, axis=0)
    centres = distinct[np.linspace(0, len(distinct) - 1, min(number, len(distinct)), dtype=int)]
    for _ in range(rounds):
        nearest = _squared(points, centres).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.stack([np.bincount(nearest, column, len(centres)) for column in points.T], axis=1)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def usable_vectors(table: DataFrame, key: str, vector: str, size: int | None = None) -> DataFrame:
    """Rows ``(vec_id, vector)`` that can be compared, with vectors as doubles.

    Left out: null and zero vectors, those holding null, NaN or infinite
    values, those whose length is not ``size`` (by default the table's most
    common one), and rows without a key.
    """
    value = F.col("vector")
    rows = table.select(F.col(key).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull()
        & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(value, lambda x: x != 0)
    )
    if size is None:
        common = rows.groupBy(F.size(value).alias("size")).count().orderBy(F.desc("count"), "size").first()
        size = common["size"] if common else 0
    return rows.where(F.size(value) == size)


def fit_index(vectors: DataFrame, max_rows: int = 20_000, max_centroids: int = 512) -> tuple[MultiIndex, np.ndarray] | None:
    """Learn both sets of centroids from at most about ``max_rows`` vectors; None without vectors.

    The number of centroids grows with the table, from 64 to ``max_centroids``
    for each half, so cells become finer as rows become more.  The vectors
    learned from are returned too.
    """
    centroids = min(max(int(vectors.count() ** 0.45), 64), max_centroids)
    sample = bounded_sample(vectors, "vec_id", max_rows).orderBy("vec_id").toPandas()
    if sample.empty:
        return None
    points = np.stack(sample["vector"])
    cut = points.shape[1] // 2
    return MultiIndex(_centres(points[:, :cut], centroids), _centres(points[:, cut:], centroids)), points


def needed_share(index: MultiIndex, points: np.ndarray, k: int, recall: float, probes: int = 400) -> float:
    """The share of all rows that a query has to meet to find ``recall`` of its ``k`` nearest.

    Measured on up to ``probes`` of the ``points`` against all of them.  In a
    table larger than ``points`` the nearest rows lie closer, so less is enough.
    """
    first, second = index.halves(points)
    own_first, own_second = first.argmin(axis=1), second.argmin(axis=1)
    met = []
    for probe in np.linspace(0, len(points) - 1, min(probes, len(points)), dtype=int):
        far = ((points - points[probe]) ** 2).sum(axis=1)
        far[probe] = np.inf
        turn = first[probe][own_first] + second[probe][own_second]
        for near in far.argsort()[: min(k, len(points) - 1)]:
            met.append((turn <= turn[near]).mean())
    return float(np.quantile(met, recall)) if met else 1.0


def nearest_neighbours(
    table: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 10,
    recall: float = 0.94, share: float | None = None, slice_rows: int = 50_000, query_rows: int = 8192,
) -> DataFrame:
    """The ``k`` nearest rows of ``table`` found for each row of ``queries``, by Euclidean distance.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the exact
    distance).  Ties go to the smaller id; a row is never its own neighbour.
    Of several queries with one id, one counts; rows of the table each count.
    Every usable row is indexed.  A query meets the cells of the multi-index
    in order of their summed centroid distance until they hold ``share`` of
    all rows, and all rows of these cells are ranked by exact distance.  By
    default the share is measured on the vectors that the index learned from,
    so that about ``recall`` of the true neighbours are found.

    Rows and queries are dealt into slices of bounded size, and each task
    searches one slice of rows for one slice of queries.
    """
    spark = table.sparkSession
    rows = cut_lineage(usable_vectors(table, key, vector))
    result = "query_id long, vec_id long, score double"
    fitted = fit_index(rows)
    if fitted is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if share is None:
        share = needed_share(*fitted, k, recall)
    model = spark.sparkContext.broadcast(fitted[0])
    size = model.value.first.shape[1] + model.value.second.shape[1]
    asked = cut_lineage(usable_vectors(queries, key, vector, size).groupBy("vec_id").agg(F.min("vector").alias("vector")))

    @F.pandas_udf("int")
    def cell(vectors: pd.Series) -> pd.Series:
        return pd.Series(model.value.cells(np.stack(vectors)) if len(vectors) else [], dtype="int32")

    indexed = cut_lineage(rows.withColumn("cell", cell("vector")))
    sizes = np.zeros(len(model.value.first) * len(model.value.second), dtype=np.int64)
    for row in indexed.groupBy("cell").count().collect():
        sizes[row["cell"]] = row["count"]
    wanted = max(int(np.ceil(share * sizes.sum())), k + 1)

    @F.pandas_udf("double")
    def reach(vectors: pd.Series) -> pd.Series:
        index = model.value
        first, second = index.halves(np.stack(vectors))
        return pd.Series([index.reach(a, b, sizes, wanted) for a, b in zip(first, second)], dtype="float64")

    def search(entries: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if entries.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        index, cells, ids = model.value, entries["cell"].to_numpy(), entries["vec_id"].to_numpy()
        vectors, points = np.stack(entries["vector"]), np.stack(asked["vector"])
        first, second = index.halves(points)
        # Matrix products round differently in batches of another size, and the last cell must not fall out.
        limits = asked["reach"].to_numpy() + 1e-9 * (asked["reach"].to_numpy() + (points**2).sum(axis=1))
        found = []
        for n, (query, limit) in enumerate(zip(asked["vec_id"], limits)):
            visited = (first[n][:, None] + second[n]).ravel() <= limit
            near = np.flatnonzero(visited[cells] & (ids != query))
            far = np.sqrt(((vectors[near] - points[n]) ** 2).sum(axis=1))
            if len(near) > k:
                close = far <= np.partition(far, k - 1)[k - 1]
                near, far = near[close], far[close]
            best = np.lexsort((ids[near], far))[:k]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near[best]], "score": far[best]}))
        return pd.concat(found)

    row_slices = -(-int(sizes.sum()) // slice_rows)
    queries_asked = max(asked.count(), 1)
    query_slices = -(-queries_asked // query_rows)
    dealt_rows = indexed.withColumn("x", F.pmod(F.xxhash64("vec_id"), F.lit(row_slices))).withColumn(
        "y", F.explode(F.expr(f"sequence(0L, {query_slices - 1}L)"))
    )
    # Queries are few bytes but much work, so their tasks are counted in rows.
    spread = asked.repartition(-(-queries_asked // 128), "vec_id")
    dealt_queries = spread.withColumn("reach", reach("vector")).withColumn(
        "y", F.pmod(F.xxhash64("vec_id"), F.lit(query_slices))
    ).withColumn("x", F.explode(F.expr(f"sequence(0L, {row_slices - 1}L)")))
    found = dealt_rows.groupBy("x", "y").cogroup(dealt_queries.groupBy("x", "y")).applyInPandas(search, result)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
