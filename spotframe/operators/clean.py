"""Cleaning raw price records into one valid record per zone and interval start."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from spotframe.functions import keep_latest, nan_to_null, parse_instant
from spotframe.schema import RAW_FIELDS, require_columns

# Winner order among valid records of one key in raw deliveries: the latest
# delivery, then the larger batch id, then the earlier position in the payload.
RAW_ORDER = (("received_at", "desc"), ("batch_id", "desc"), ("seq", "asc"))
# The same order for responses replayed from the fetch log.
FETCH_ORDER = (("fetched_at", "desc"), ("request_id", "desc"), ("seq", "asc"))
# Within one load run every day is fetched once and in parallel, so the later
# requested day wins, as when days are loaded one after another.
RUN_ORDER = (("day", "desc"), ("fetched_at", "desc"), ("request_id", "desc"), ("seq", "asc"))


def _instant(df: DataFrame, name: str) -> Column:
    if isinstance(df.schema[name].dataType, TimestampType):
        return F.col(name)
    return parse_instant(F.col(name))


def _missing_price() -> Column:
    nok, eur = nan_to_null("NOK_per_kWh"), nan_to_null("EUR_per_kWh")
    return nok.isNull() | eur.isNull()


def with_validity(raw: DataFrame) -> DataFrame:
    """Parse both times to UTC instants and add ``_reason`` (NULL for a valid record).

    Reasons, first applicable: ``missing_price`` (NOK or EUR NULL or NaN),
    ``bad_time`` (a time NULL, empty or not ISO-8601 with an offset or Z),
    ``bad_interval`` (start not before end).  A missing EXR is never a reason.
    """
    require_columns(raw, RAW_FIELDS)
    ts, te = _instant(raw, "time_start"), _instant(raw, "time_end")
    parsed = raw.withColumns({"_ts": ts, "_te": te})
    reason = (
        F.when(_missing_price(), F.lit("missing_price"))
        .when(F.col("_ts").isNull() | F.col("_te").isNull(), F.lit("bad_time"))
        .when(F.col("_ts") >= F.col("_te"), F.lit("bad_interval"))
    )
    return parsed.withColumn("_reason", reason)


def _order_columns(df: DataFrame, order: Sequence[tuple[str, str]]) -> list[Column]:
    cols = []
    for name, direction in order:
        if name not in df.columns:
            continue
        # Larger is better; an ascending order key is negated.
        cols.append(-F.col(name) if direction == "asc" else F.col(name))
    return cols


def winner_order(records: DataFrame) -> list[Column]:
    """What makes one of several raw records of a price the one that counts; larger is better."""
    return _order_columns(records, RAW_ORDER)


def valid_records(raw: DataFrame) -> DataFrame:
    """Every valid raw record, with times as UTC instants and a NaN EXR as NULL."""
    return (
        with_validity(raw)
        .where(F.col("_reason").isNull())
        .withColumns(
            {
                "time_start": F.col("_ts"),
                "time_end": F.col("_te"),
                "NOK_per_kWh": F.col("NOK_per_kWh").cast("double"),
                "EUR_per_kWh": F.col("EUR_per_kWh").cast("double"),
                "EXR": nan_to_null(F.col("EXR").cast("double")),
            }
        )
        .drop("_ts", "_te", "_reason")
    )


def clean_prices(raw: DataFrame, order: Sequence[tuple[str, str]] = RAW_ORDER) -> DataFrame:
    """Valid raw records, one per ``(zone, time_start)`` instant.

    Times become UTC instants; NaN prices count as missing and a NaN EXR
    becomes NULL.  Among valid records of a key the winner is the largest by
    ``order`` (columns absent from the frame are skipped).  Every other column
    passes through with the winner's values.  Cleaning the output again
    changes nothing.
    """
    valid = valid_records(raw)
    keys = ["zone", "time_start"] if "zone" in valid.columns else ["time_start"]
    winners = keep_latest(valid, keys, _order_columns(valid, order))
    return winners.select(*[c for c in valid.columns])


def price_history(raw: DataFrame) -> DataFrame:
    """Every version of each price, with the period in which it was the latest known.

    A version begins with the first record of a ``(zone, time_start)`` and with
    each later one whose end, prices or rate differ from the record before.
    ``known_to`` is the start of the next version, NULL for the current one.
    Of records received at the same instant, the one that ``clean_prices``
    would keep counts.
    """
    values = ["time_end", "NOK_per_kWh", "EUR_per_kWh", "EXR"]
    valid = valid_records(raw).select("zone", "time_start", "received_at", *values, "batch_id", "seq")
    received = keep_latest(valid, ["zone", "time_start", "received_at"], _order_columns(valid, RAW_ORDER[1:]))
    per_price = Window.partitionBy("zone", "time_start").orderBy("received_at")
    versions = (
        received.withColumn("_now", F.struct(*values))
        .withColumn("_before", F.lag("_now").over(per_price))
        .where(~F.col("_now").eqNullSafe(F.col("_before")))
    )
    return versions.select(
        "zone",
        "time_start",
        *values,
        F.col("received_at").alias("known_from"),
        F.lead("received_at").over(per_price).alias("known_to"),
    )


def cleaning_rejects(raw: DataFrame) -> DataFrame:
    """Invalid raw records with the reason cleaning drops them.

    Exact repeats of a delivery (same ``batch_id`` and ``seq``) count once;
    only invalid rows are shuffled to remove them.
    """
    checked = with_validity(raw).where(F.col("_reason").isNotNull())
    return checked.select(
        "batch_id",
        F.col("seq").cast("int").alias("seq"),
        "zone",
        "day",
        F.col("time_start").alias("time_start_text"),
        F.col("_reason").alias("reason"),
    ).dropDuplicates(["batch_id", "seq"])
