"""File stream sources over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from spotframe.sources.tables import path_exists


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` as they appear in ``folder``.

    A table may be a single ``<name>.parquet`` file among other tables, or a
    folder of part files named ``<name>.parquet`` or ``<name>``; new files are picked up as they
    land.  The schema is read once from the files present.
    """
    single = os.path.join(folder, f"{name}.parquet")
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, single):
        schema = spark.read.parquet(single).schema
        return reader.schema(schema).option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    path = single if path_exists(spark, single) else os.path.join(folder, name)
    schema = spark.read.parquet(path).schema
    return reader.schema(schema).parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()
