"""spotframe: Spark jobs for keyed hourly electricity price series.

The library loads raw price payloads, cleans and deduplicates them, merges
them into a month-partitioned Parquet price table, and computes price
analytics, anomaly flags and seasonal-naive forecast backtests.  Every
operator takes and returns DataFrames and handles all zones in one plan.
"""

__version__ = "0.1.0"
