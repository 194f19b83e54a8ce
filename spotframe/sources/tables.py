"""Reading the input tables of a price data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from spotframe.operators.select import select_prices
from spotframe.schema import PUBLIC_COLUMNS, PUBLIC_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


#: Session setting: how many tasks to spread raw records and fetched payloads over before parsing.
INPUT_TASKS = "spark.spotframe.inputTasks"


def spread_input(df: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Spread rows over the tasks that ``spark.spotframe.inputTasks`` names; unset, leave them as read.

    Set it for inputs in a few unsplittable files, whose rows would otherwise
    all be parsed in a few tasks.  Rows are hash-partitioned on ``by``, so a
    retried task gets the same rows.
    """
    tasks = df.sparkSession.conf.get(INPUT_TASKS, None)
    return df.repartition(int(tasks), *by) if tasks else df


def write_parallelism(spark: SparkSession) -> int:
    """Tasks for writes partitioned by folder columns: ``spark.sql.shuffle.partitions``.

    An explicit count keeps adaptive execution from merging a small write
    into a single task that creates every folder.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-supported file system."""
    return _exists(spark, path)


def scan_prices(spark: SparkSession, path: str, zones=None, start=None, end=None) -> DataFrame:
    """The stored price table's seven public columns, for the given zones and UTC dates.

    ``path`` is a Parquet file or a month-partitioned store folder.  On a
    store, ``start`` and ``end`` also leave out the folders of other months,
    which a later filter on the result cannot do.  A table that was never
    written reads as empty with the same columns and types.  Only the public
    columns reach the Parquet reader.
    """
    if not _exists(spark, path):
        return spark.createDataFrame([], PUBLIC_SCHEMA)
    return select_prices(spark.read.parquet(path), zones, start, end).select(*PUBLIC_COLUMNS)
