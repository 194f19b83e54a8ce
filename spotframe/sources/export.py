"""Exporting a price selection as a CSV or Parquet folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotframe.functions import check_date_range, normalize_zones
from spotframe.schema import PUBLIC_COLUMNS, PUBLIC_SCHEMA

FORMATS = ("csv", "parquet")
# Timestamps in CSV carry an explicit UTC offset, e.g. 2025-01-01 00:00:00+00:00.
# Writing and reading agree on these, so every text and instant comes back unchanged.
CSV_OPTIONS = {
    "header": True,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "escape": '"',
    "multiLine": True,
}


def check_format(fmt: str) -> str:
    """The format name in lower case; anything but csv or parquet is rejected."""
    name = (fmt or "").strip().lower()
    if name not in FORMATS:
        raise ValueError(f"Unsupported export format {fmt!r}; use csv or parquet")
    return name


def default_export_name(zones=None, start=None, end=None) -> str:
    """``spot_prices_{zones joined by -}_{start or all}_{end or all}``."""
    s, e = check_date_range(start, end)
    codes = normalize_zones(zones)
    return f"spot_prices_{'-'.join(codes)}_{s.isoformat() if s else 'all'}_{e.isoformat() if e else 'all'}"


def export_prices(
    selection: DataFrame, fmt: str = "csv", out: str | None = None, base_dir: str | None = None,
    zones=None, start=None, end=None, overwrite: bool = False,
) -> str:
    """Write the seven public columns of a selection; return the folder written.

    Without ``out`` the folder is ``base_dir/<default name>``.  CSV gets a
    header line, empty fields for NULL and timestamps with their offset.
    An empty selection still writes a header-only export.  An existing
    folder is an error unless ``overwrite`` is set.
    """
    name = check_format(fmt)
    if out is None:
        if base_dir is None:
            raise ValueError("export needs an output folder or a base folder")
        out = os.path.join(base_dir, default_export_name(zones, start, end))
    rows = selection.select(*PUBLIC_COLUMNS)
    mode = "overwrite" if overwrite else "errorifexists"
    if name == "csv":
        (
            rows.write.mode(mode)
            .options(**CSV_OPTIONS)
            .csv(out)
        )
    else:
        rows.write.mode(mode).parquet(out)
    return out


def read_export(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Read an export back with the public column types."""
    name = check_format(fmt)
    if name == "csv":
        # Quoted empty fields are empty texts and bare ones NULL; a mark keeps them apart.
        mark = "\0"
        rows = spark.read.schema(PUBLIC_SCHEMA).options(**CSV_OPTIONS, emptyValue=mark).csv(path)
        texts = [name for name, kind in rows.dtypes if kind == "string"]
        return rows.withColumns({t: F.when(F.col(t) == mark, "").otherwise(F.col(t)) for t in texts})
    return spark.read.schema(PUBLIC_SCHEMA).parquet(path)
