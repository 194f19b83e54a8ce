"""Texts that nearly look right: damaged JSON, unusual file names, awkward CSV fields."""

import datetime as dt
from spotframe.schema import PUBLIC_SCHEMA
from spotframe.sources.export import export_prices, read_export


def test_csv_export_reads_back_unchanged(spark, tmp_path):
    time = dt.datetime(2025, 1, 1, 0, 0, 0, 123456)
    texts = [" outer spaces ", 'quo"te, comma', "back\\slash\\", "line\nbreak", "", None]
    rows = [("NO1", time, time, 0.1, None, 11.5, text) for text in texts]
    table = spark.createDataFrame(rows, PUBLIC_SCHEMA)
    back = read_export(spark, export_prices(table, "csv", str(tmp_path / "out")))
    assert sorted(back.collect(), key=str) == sorted(table.collect(), key=str)
