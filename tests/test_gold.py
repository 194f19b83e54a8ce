"""The gold layer equals the queries it is built from, also after a rerun."""

import math

from spotframe.plans import gold, jobs
from spotframe.sources.tables import read_table
from tests.fixtures import STORED_DDL


def test_gold_tables_hold_what_the_jobs_return(spark, small_tables_dir, tmp_path):
    prices, zones = (read_table(spark, small_tables_dir, name) for name in ("spot_prices", "zones"))
    first = gold.build_gold(spark, prices, zones, str(tmp_path)).collect()
    again = gold.build_gold(spark, prices, zones, str(tmp_path)).collect()
    assert first == again and len(first) == 11
    for row in first:
        got = getattr(jobs, f"{row['dataset']}_job")(spark, small_tables_dir).toPandas()
        total = got.select_dtypes("float64").sum().sum()
        assert row["n_rows"] == len(got) == spark.read.parquet(str(tmp_path / row["dataset"])).count()
        assert math.isclose(row["control_total"], total, rel_tol=1e-9, abs_tol=1e-6), row


def test_an_empty_table_gives_eleven_empty_rows(spark, small_tables_dir, tmp_path):
    none = spark.createDataFrame([], STORED_DDL)
    rows = gold.build_gold(spark, none, read_table(spark, small_tables_dir, "zones"), str(tmp_path)).collect()
    assert len(rows) == 11 and {(r["n_rows"], r["control_total"]) for r in rows} == {(0, 0.0)}
