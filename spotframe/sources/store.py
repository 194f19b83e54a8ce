"""The stored price table: Parquet partitioned by the UTC month of time_start.

One row per ``(zone, time_start)``.  Merges replace whole rows by key and
rewrite only the month partitions a batch touches.  The new months are first
written whole to a pending folder inside the table, so the next merge can
finish one that was stopped at any point.  Tables have a single writer, and
readers may see some months of a running merge before others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from spotframe.functions import month_of, nan_to_null
from spotframe.operators.merge import append_rows, unmatched_rows
from spotframe.schema import KEY, MONTH, STORE_COLUMNS, STORE_SCHEMA
from spotframe.sources.tables import path_exists, write_parallelism

STORE_FILE_SCHEMA = StructType(STORE_SCHEMA.fields + [StructField(MONTH, StringType())])


# Each table measure and the raw field it may arrive as.
_MEASURES = (("nok_per_kwh", "NOK_per_kWh"), ("eur_per_kwh", "EUR_per_kWh"), ("exr", "EXR"))


def check_batch_columns(batch: DataFrame) -> DataFrame:
    """Fail with the sorted missing names if a batch cannot be conformed.

    A measure may come under its table name or its raw field name.
    """
    present = set(batch.columns)
    missing = [c for c in ("zone", "time_start", "time_end") if c not in present]
    missing += [name for name, raw in _MEASURES if name not in present and raw not in present]
    if missing:
        raise ValueError(f"Missing columns: {sorted(missing)}")
    return batch


def conform_prices(batch: DataFrame, source: str = "spot_api", keep: tuple[str, ...] = ()) -> DataFrame:
    """Map cleaned records to the table schema.

    Lower-cases the three measures, sets ``source``, stamps ``ingested_at``
    with the run time and drops every other column except those in ``keep``.
    """
    check_batch_columns(batch)

    def pick(*names: str):
        return next(F.col(n) for n in names if n in batch.columns)

    return batch.select(
        F.col("zone").cast("string").alias("zone"),
        F.col("time_start").cast("timestamp").alias("time_start"),
        F.col("time_end").cast("timestamp").alias("time_end"),
        nan_to_null(pick("nok_per_kwh", "NOK_per_kWh")).cast("double").alias("nok_per_kwh"),
        nan_to_null(pick("eur_per_kwh", "EUR_per_kWh")).cast("double").alias("eur_per_kwh"),
        nan_to_null(pick("exr", "EXR")).cast("double").alias("exr"),
        F.lit(source).cast("string").alias("source"),
        F.current_timestamp().alias("ingested_at"),
        *keep,
    )


def read_store(spark: SparkSession, path: str, with_month: bool = False) -> DataFrame:
    """All stored rows; an absent table reads as empty with the table schema."""
    if not path_exists(spark, path):
        df = spark.createDataFrame([], STORE_FILE_SCHEMA)
    else:
        df = spark.read.schema(STORE_FILE_SCHEMA).parquet(path)
    return df if with_month else df.select(*STORE_COLUMNS)


def _partitioned(df: DataFrame) -> DataFrame:
    # Cluster rows by month so each task writes few partition folders, and sort
    # each file by key so readers can skip row groups on zone and time.
    return (
        df.select(*STORE_COLUMNS)
        .withColumn(MONTH, month_of("time_start"))
        .repartition(write_parallelism(df.sparkSession), MONTH, "zone")
        .sortWithinPartitions(MONTH, *KEY)
    )


def replace_months(rows: DataFrame, path: str, schema: StructType) -> None:
    """Replace the months that ``rows`` hold in the table at ``path``.

    ``schema`` is the table's, with its month.  A stop before the pending copy
    is complete leaves the table as it was; after that, ``finish_merge``
    completes the replacement.  The copy is one file per task, not one per
    task and month.
    """
    (
        rows.withColumn(MONTH, month_of("time_start"))
        .repartition(write_parallelism(rows.sparkSession), MONTH, "zone")
        .write.mode("overwrite")
        .parquet(_pending(path))
    )
    finish_merge(rows.sparkSession, path, schema)


def finish_merge(spark: SparkSession, path: str, schema: StructType) -> None:
    """Put the months of a complete pending copy in place; without one, do nothing.

    Every merge calls this before it reads the table.
    """
    pending = _pending(path)
    if not path_exists(spark, f"{pending}/_SUCCESS"):
        return
    (
        spark.read.schema(schema).parquet(pending)
        .sortWithinPartitions(MONTH, *KEY)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(MONTH)
        .parquet(path)
    )
    # An empty copy without the mark of a complete one.
    (
        spark.range(0)
        .write.mode("overwrite")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        .parquet(pending)
    )


def _pending(path: str) -> str:
    # Spark's readers skip folders whose name starts with an underscore.
    return f"{path.rstrip('/')}/_pending"


def write_store(df: DataFrame, path: str) -> None:
    """Replace the whole table with ``df`` (already in the table schema)."""
    (_partitioned(df).write.mode("overwrite").partitionBy(MONTH).parquet(path))


def check_batch(batch: DataFrame) -> tuple[int, list[str]]:
    """Check a batch before it is written; return its row count and months.

    Rejects NULL zone, time_start or time_end and repeated keys.  One job
    computes every check, the count and the touched months together; the
    month list is bounded by the batch's time span, not its size.
    """
    per_key = batch.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("time_end").isNull()).alias("null_end"),
    )
    stats = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.coalesce(F.max("n"), F.lit(0)).alias("max_per_key"),
        F.count_if(F.col("zone").isNull() | F.col("time_start").isNull()).alias("null_keys"),
        F.coalesce(F.sum("null_end"), F.lit(0)).alias("null_end"),
        F.collect_set(month_of("time_start")).alias("months"),
    ).first()
    if stats["null_keys"] or stats["null_end"]:
        raise ValueError("Batch has NULL zone, time_start or time_end; the table is unchanged")
    if stats["max_per_key"] > 1:
        raise ValueError("Batch repeats a (zone, time_start) key; the table is unchanged")
    return int(stats["rows"]), sorted(m for m in stats["months"] if m is not None)


def validate_batch(batch: DataFrame) -> int:
    """Check a batch before it is written; return its row count."""
    return check_batch(batch)[0]


def upsert_prices(spark: SparkSession, path: str, batch: DataFrame, source: str = "spot_api") -> int:
    """Merge a cleaned batch into the table by ``(zone, time_start)``.

    Every batch row replaces the stored row with its key or is inserted; rows
    whose key is not in the batch are kept unchanged.  Only the month
    partitions the batch touches are read and rewritten.  Returns the number
    of batch rows (inserts and replacements together).  The batch is checked
    first; a bad batch raises and leaves the table as it was.
    """
    finish_merge(spark, path, STORE_FILE_SCHEMA)
    batch = conform_prices(batch, source).persist()
    try:
        n, months = check_batch(batch)
        if n == 0:
            if not path_exists(spark, path):
                write_store(batch, path)
            return 0
        stored = read_store(spark, path, with_month=True).where(F.col(MONTH).isin(months))
        merged = append_rows(unmatched_rows(stored.drop(MONTH), batch), batch)
        replace_months(merged, path, STORE_FILE_SCHEMA)
        return n
    finally:
        batch.unpersist()


def replace_store(spark: SparkSession, path: str, batch: DataFrame, source: str = "spot_api") -> int:
    """Replace the whole table with a cleaned batch; return its row count."""
    batch = conform_prices(batch, source).persist()
    try:
        n = validate_batch(batch)
        write_store(batch, path)
        return n
    finally:
        batch.unpersist()


# Rank of the record that last won a key, kept beside the table columns by the
# continuous merges: (received or fetched time, batch or request id, -position).
RANK = "_rank"
RANK_TYPE = "struct<r1:timestamp,r2:bigint,r3:int>"
RANK_STRUCT = StructType(
    [StructField("r1", TimestampType()), StructField("r2", LongType()), StructField("r3", IntegerType())]
)


def ranked_schema() -> StructType:
    fields = STORE_SCHEMA.fields + [StructField(RANK, RANK_STRUCT), StructField(MONTH, StringType())]
    return StructType(fields)


def seed_ranked_store(stored: DataFrame, path: str) -> None:
    """Write a table for continuous merges; its existing rows lose to any new record."""
    seeded = stored.select(*STORE_COLUMNS).withColumn(RANK, F.lit(None).cast(RANK_TYPE))
    (
        seeded.withColumn(MONTH, month_of("time_start"))
        .repartition(write_parallelism(seeded.sparkSession), MONTH, "zone")
        .sortWithinPartitions(MONTH, *KEY)
        .write.mode("overwrite")
        .partitionBy(MONTH)
        .parquet(path)
    )


def merge_ranked(spark: SparkSession, path: str, winners: DataFrame) -> None:
    """Merge records carrying ``_rank`` into a ranked table.

    For each key the record with the largest rank wins, whichever arrives
    first; rows without a rank (the table as it was seeded) lose to any
    ranked record.  Only the months the records touch are read and
    rewritten.  Merging the same records again changes no values.
    """
    if winners.is_cached:
        _merge_ranked(spark, path, winners)
        return
    winners = winners.persist()
    try:
        _merge_ranked(spark, path, winners)
    finally:
        winners.unpersist()


def _merge_ranked(spark: SparkSession, path: str, winners: DataFrame) -> None:
    months = [r[0] for r in winners.select(month_of("time_start")).distinct().collect()]
    if not months:
        return
    schema = ranked_schema()
    finish_merge(spark, path, schema)
    if path_exists(spark, path):
        stored = spark.read.schema(schema).parquet(path).where(F.col(MONTH).isin(months)).drop(MONTH)
    else:
        stored = spark.createDataFrame([], schema).drop(MONTH)
    incoming = winners.select(*STORE_COLUMNS, RANK)
    both = stored.unionByName(incoming)
    order = F.struct(F.col(RANK).isNotNull(), F.col(RANK))
    values = [c for c in both.columns if c not in KEY]
    best = both.groupBy(*KEY).agg(F.max_by(F.struct(*values), order).alias("_w"))
    merged = best.select(*KEY, *[F.col(f"_w.{c}").alias(c) for c in values])
    replace_months(merged, path, schema)
