"""Independent SQL statements of what the jobs compute, for checking them.

Each constant is a DuckDB query over the input tables registered as views
under their own names (``zones``, ``spot_prices``, ``raw_prices``,
``fetch_log``).  They restate each job's definition with plain joins and
window functions, without the distributed tricks the jobs use, so comparing
the two catches mistakes in either.  Jobs whose output holds the run time
(merges stamping ``ingested_at``) have no statement here.
"""

from __future__ import annotations

# ISO-8601 instant with an offset or Z.
_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$"
_HOUR_US = "3600000000"


def _utc(col: str) -> str:
    return f"({col} AT TIME ZONE 'UTC')"


_PUBLIC = "zone, time_start, time_end, nok_per_kwh, eur_per_kwh, exr, source"

SCAN_PRICES_SQL = f"SELECT {_PUBLIC} FROM spot_prices"

QUERY_PRICES_SQL = f"SELECT {_PUBLIC} FROM spot_prices ORDER BY zone, time_start"

RAW_PRICE_VIEW_SQL = """
SELECT zone AS "Zone", time_start AS "Time (UTC)", nok_per_kwh AS "NOK/kWh", eur_per_kwh AS "EUR/kWh",
       exr AS "EXR", source AS "Source"
FROM spot_prices ORDER BY time_start DESC, zone
"""

PREVIEW_PRICES_SQL = f"""
SELECT zone, strftime({_utc('time_start')}, '%Y-%m-%d %H:%M') AS time_start,
       printf('%.4f', nok_per_kwh) AS nok_per_kwh, printf('%.4f', eur_per_kwh) AS eur_per_kwh,
       (SELECT count(*) FROM spot_prices) AS total_rows
FROM spot_prices ORDER BY zone, time_start LIMIT 48
"""

_CALENDAR = f"""
SELECT p.zone, p.time_start, p.time_end, p.nok_per_kwh, p.eur_per_kwh, p.exr, p.source,
       CAST(hour({_utc('p.time_start')}) AS INTEGER) AS hour,
       dayname({_utc('p.time_start')}) AS day_of_week,
       CAST({_utc('p.time_start')} AS DATE) AS date,
       z.label AS zone_label
FROM spot_prices p LEFT JOIN zones z ON z.zone = p.zone
"""

DASHBOARD_PRICES_SQL = _CALENDAR

DEFAULT_WINDOW_PRICES_SQL = f"""
WITH s AS (
  SELECT zone, min(CAST({_utc('time_start')} AS DATE)) AS first_obs, max(CAST({_utc('time_start')} AS DATE)) AS last_obs
  FROM spot_prices GROUP BY zone),
w AS (
  SELECT min(first_obs) AS db_min, max(last_obs) AS db_max,
         coalesce(min(last_obs) FILTER (WHERE zone IN ('NO1','NO2','NO3','NO4','NO5')), max(last_obs)) AS d_end
  FROM s),
c AS ({_CALENDAR})
SELECT c.* FROM c, w
WHERE c.zone IN ('NO1','NO2','NO3','NO4','NO5')
  AND c.date BETWEEN greatest(w.db_min, CAST(w.d_end - INTERVAL 90 DAY AS DATE)) AND w.d_end
"""

EXPORT_CSV_SQL = SCAN_PRICES_SQL
EXPORT_PARQUET_SQL = SCAN_PRICES_SQL

ZONE_SUMMARY_SQL = f"""
SELECT zone, count(*) AS rows,
       min(CAST({_utc('time_start')} AS DATE)) AS first_obs, max(CAST({_utc('time_start')} AS DATE)) AS last_obs,
       round(avg(nok_per_kwh), 4) AS avg_nok_per_kwh, round(avg(eur_per_kwh), 4) AS avg_eur_per_kwh
FROM spot_prices GROUP BY zone ORDER BY zone
"""

COVERAGE_WINDOW_SQL = f"""
WITH s AS (
  SELECT zone, min(CAST({_utc('time_start')} AS DATE)) AS first_obs, max(CAST({_utc('time_start')} AS DATE)) AS last_obs
  FROM spot_prices GROUP BY zone)
SELECT min(first_obs) AS db_min, max(last_obs) AS db_max,
       greatest(min(first_obs), CAST(min(last_obs) - INTERVAL 90 DAY AS DATE)) AS default_start,
       min(last_obs) AS default_end
FROM s
"""

LATEST_AND_AVERAGE_SQL = """
SELECT zone, max(time_start) AS latest_time, arg_max_null(nok_per_kwh, time_start) AS latest_nok_per_kwh,
       avg(nok_per_kwh) AS avg_nok_per_kwh, count(*) AS n_rows
FROM spot_prices GROUP BY zone
"""

DAILY_AVERAGE_SQL = f"""
SELECT d.date, d.zone, z.label AS zone_label, d.avg_nok_per_kwh
FROM (SELECT CAST({_utc('time_start')} AS DATE) AS date, zone, avg(nok_per_kwh) AS avg_nok_per_kwh
      FROM spot_prices GROUP BY ALL) d
LEFT JOIN zones z ON z.zone = d.zone
"""

DAILY_ZONE_MATRIX_SQL = f"""
SELECT CAST({_utc('time_start')} AS DATE) AS date,
       avg(nok_per_kwh) FILTER (WHERE zone = 'NO1') AS NO1,
       avg(nok_per_kwh) FILTER (WHERE zone = 'NO2') AS NO2,
       avg(nok_per_kwh) FILTER (WHERE zone = 'NO3') AS NO3,
       avg(nok_per_kwh) FILTER (WHERE zone = 'NO4') AS NO4,
       avg(nok_per_kwh) FILTER (WHERE zone = 'NO5') AS NO5
FROM spot_prices WHERE zone IN ('NO1','NO2','NO3','NO4','NO5') GROUP BY 1
"""

ZONE_SPREAD_SQL = f"""
WITH d AS (
  SELECT CAST({_utc('time_start')} AS DATE) AS date, zone, avg(nok_per_kwh) AS m
  FROM spot_prices GROUP BY ALL HAVING avg(nok_per_kwh) IS NOT NULL)
SELECT date, max(m) - min(m) AS spread, count(*) AS n_zones FROM d
WHERE (SELECT count(DISTINCT zone) FROM spot_prices) >= 2
GROUP BY date
"""

LOCAL_DAY_AVERAGE_SQL = """
SELECT p.zone, CAST(p.time_start AT TIME ZONE coalesce(z.tz, 'UTC') AS DATE) AS local_date,
       coalesce(z.tz, 'UTC') AS tz, count(*) AS n_rows, avg(p.nok_per_kwh) AS avg_nok_per_kwh
FROM spot_prices p LEFT JOIN zones z ON z.zone = p.zone
GROUP BY ALL
"""

HOURLY_FROM_QUARTER_HOURS_SQL = """
SELECT zone, date_trunc('hour', time_start AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS time_start, count(*) AS n_rows,
       avg(nok_per_kwh) AS nok_per_kwh, avg(eur_per_kwh) AS eur_per_kwh
FROM spot_prices GROUP BY ALL
"""

HOURLY_PROFILE_SQL = f"""
SELECT h.zone, z.label AS zone_label, h.hour, h.avg_nok_per_kwh
FROM (SELECT zone, CAST(hour({_utc('time_start')}) AS INTEGER) AS hour, avg(nok_per_kwh) AS avg_nok_per_kwh
      FROM spot_prices GROUP BY ALL) h
LEFT JOIN zones z ON z.zone = h.zone
"""

WEEKLY_HEATMAP_SQL = (
    f"SELECT zone, dayname({_utc('time_start')}) AS day_of_week, "
    + ", ".join(
        f"avg(nok_per_kwh) FILTER (WHERE hour({_utc('time_start')}) = {h}) AS \"{h}\"" for h in range(24)
    )
    + " FROM spot_prices GROUP BY ALL"
)

DESCRIBE_PRICES_SQL = """
SELECT zone, count(nok_per_kwh) AS "Count",
       round_even((avg(nok_per_kwh)) * 10000, 0) / 10000 AS "Mean", round_even((stddev_samp(nok_per_kwh)) * 10000, 0) / 10000 AS "Std",
       round_even((min(nok_per_kwh)) * 10000, 0) / 10000 AS "Min",
       round_even((quantile_cont(nok_per_kwh, 0.25)) * 10000, 0) / 10000 AS "P25",
       round_even((quantile_cont(nok_per_kwh, 0.5)) * 10000, 0) / 10000 AS "Median",
       round_even((quantile_cont(nok_per_kwh, 0.75)) * 10000, 0) / 10000 AS "P75",
       round_even((max(nok_per_kwh)) * 10000, 0) / 10000 AS "Max"
FROM spot_prices GROUP BY zone
"""

PRICE_BOX_STATS_SQL = """
WITH p AS (SELECT zone, nok_per_kwh AS v FROM spot_prices WHERE nok_per_kwh IS NOT NULL),
q AS (SELECT zone, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
      FROM p GROUP BY zone),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.zone, f.q1, f.median, f.q3,
       min(p.v) FILTER (WHERE p.v >= f.lo) AS lower_whisker,
       max(p.v) FILTER (WHERE p.v <= f.hi) AS upper_whisker,
       count(*) FILTER (WHERE p.v < f.lo OR p.v > f.hi) AS n_outliers
FROM f JOIN p USING (zone) GROUP BY f.zone, f.q1, f.median, f.q3, f.lo, f.hi
"""

_ROLLING = """
SELECT zone, time_start, nok_per_kwh,
       count(nok_per_kwh) OVER w AS n_valid, avg(nok_per_kwh) OVER w AS m, stddev_samp(nok_per_kwh) OVER w AS s
FROM spot_prices
WINDOW w AS (PARTITION BY zone ORDER BY time_start ROWS BETWEEN 167 PRECEDING AND CURRENT ROW)
"""

ROLLING_STATS_SQL = f"""
SELECT zone, time_start, nok_per_kwh, CAST(n_valid AS INTEGER) AS n_valid,
       CASE WHEN n_valid >= 24 THEN m END AS rolling_mean, CASE WHEN n_valid >= 24 THEN s END AS rolling_std
FROM ({_ROLLING})
"""

FLAG_ANOMALIES_SQL = f"""
WITH r AS ({_ROLLING}),
z AS (SELECT *, CASE WHEN nok_per_kwh IS NOT NULL AND n_valid >= 24 AND s <> 0 THEN abs(nok_per_kwh - m) / s END AS z
      FROM r)
SELECT zone, time_start, nok_per_kwh, z, coalesce(z > 3, false) AS is_anomaly FROM z
"""

# Per zone: first time t0 and the number of grid hours up to the last time.
_BOUNDS = f"""
b AS (SELECT zone, min(time_start) AS t0,
             (epoch_us(max(time_start)) - epoch_us(min(time_start))) // {_HOUR_US} + 1 AS n_hours
      FROM spot_prices GROUP BY zone),
pk AS (SELECT p.zone, (epoch_us(p.time_start) - epoch_us(b.t0)) // {_HOUR_US} AS k, p.nok_per_kwh AS v
       FROM spot_prices p JOIN b USING (zone)
       WHERE (epoch_us(p.time_start) - epoch_us(b.t0)) % {_HOUR_US} = 0)
"""

HOURLY_GRID_SQL = f"""
WITH {_BOUNDS},
g AS (SELECT zone, t0, unnest(range(n_hours)) AS k FROM b)
SELECT g.zone, g.k, g.t0 + to_hours(g.k) AS time_start, pk.v AS nok_per_kwh
FROM g LEFT JOIN pk ON pk.zone = g.zone AND pk.k = g.k
"""

COVERAGE_GAPS_SQL = f"""
WITH {_BOUNDS},
g AS (SELECT zone, t0, unnest(range(n_hours)) AS k FROM b),
m AS (SELECT g.zone, g.t0, g.k FROM g LEFT JOIN pk ON pk.zone = g.zone AND pk.k = g.k WHERE pk.k IS NULL),
r AS (SELECT *, k - row_number() OVER (PARTITION BY zone ORDER BY k) AS grp FROM m)
SELECT zone, min(t0 + to_hours(k)) AS gap_start, max(t0 + to_hours(k)) AS gap_end, count(*) AS n_hours
FROM r GROUP BY zone, grp
"""


def _backtest(lags: str) -> str:
    """Backtest rows for the lags in a VALUES list, with plain self-joins."""
    return f"""
{_BOUNDS},
l AS (SELECT * FROM (VALUES {lags}) t(lag)),
f AS (SELECT b.zone, b.t0, l.lag,
             CASE WHEN b.n_hours >= l.lag + 24 THEN (b.n_hours - l.lag) // 24 ELSE 0 END AS n_folds
      FROM b CROSS JOIN l),
g AS (SELECT zone, t0, lag, n_folds, unnest(range(lag, lag + 24 * n_folds)) AS k FROM f),
bt AS (SELECT g.zone, g.lag, g.k, g.n_folds, CAST((g.k - g.lag) // 24 AS INTEGER) AS fold,
              g.t0 + to_hours(g.k) AS time_start, y.v AS y, yh.v AS yhat
       FROM g LEFT JOIN pk y ON y.zone = g.zone AND y.k = g.k
              LEFT JOIN pk yh ON yh.zone = g.zone AND yh.k = g.k - g.lag)
"""


_BT = _backtest("(168)")

WALK_FORWARD_SQL = f"WITH {_BT} SELECT zone, time_start, fold, y, yhat FROM bt"

BACKTEST_REPORT_SQL = f"""
WITH {_BT}
SELECT zone, count(*) // 24 AS n_days, count(*) AS n_hours, count(y - yhat) AS n_scored,
       avg(abs(y - yhat)) AS mae, sqrt(avg((y - yhat) * (y - yhat))) AS rmse,
       min(CAST({_utc('time_start')} AS DATE)) AS first_date, max(CAST({_utc('time_start')} AS DATE)) AS last_date
FROM bt GROUP BY zone
"""

FORECAST_RESIDUALS_SQL = f"WITH {_BT} SELECT zone, time_start, y, yhat, y - yhat AS residual FROM bt"

RESIDUAL_HISTOGRAM_SQL = f"""
WITH {_BT},
e AS (SELECT zone, y - yhat AS r FROM bt WHERE y - yhat IS NOT NULL),
rg AS (SELECT zone, min(r) AS lo0, max(r) AS hi0, count(*) AS n FROM e GROUP BY zone),
bins AS (SELECT zone, lo0, hi0, (hi0 - lo0) / 60 AS w,
                unnest(CASE WHEN hi0 = lo0 THEN [0] ELSE range(60) END) AS bin FROM rg),
c AS (SELECT e.zone, CASE WHEN rg.hi0 = rg.lo0 THEN 0
                          ELSE least(floor((e.r - rg.lo0) / ((rg.hi0 - rg.lo0) / 60)), 59) END AS bin, count(*) AS n
      FROM e JOIN rg USING (zone) GROUP BY ALL)
SELECT bins.zone, CAST(bins.bin AS INTEGER) AS bin, bins.lo0 + bins.bin * bins.w AS lo,
       CASE WHEN bins.hi0 = bins.lo0 THEN bins.hi0 ELSE bins.lo0 + (bins.bin + 1) * bins.w END AS hi,
       coalesce(c.n, 0) AS n
FROM bins LEFT JOIN c ON c.zone = bins.zone AND c.bin = bins.bin
"""

RECENT_FORECASTS_SQL = f"""
WITH {_BT},
r AS (SELECT *, row_number() OVER (PARTITION BY zone ORDER BY time_start DESC) AS rn FROM bt)
SELECT zone, time_start AS "Time", y AS "Actual", yhat AS "Forecast" FROM r WHERE rn <= 336
"""

BACKTEST_FOLD_ERRORS_SQL = f"""
WITH {_BT}
SELECT zone, fold, min(time_start) AS fold_start, count(y - yhat) AS n_scored,
       avg(abs(y - yhat)) AS mae, sqrt(avg((y - yhat) * (y - yhat))) AS rmse
FROM bt GROUP BY zone, fold
"""

BACKTEST_HOURLY_ERRORS_SQL = f"""
WITH {_BT}
SELECT zone, CAST(hour({_utc('time_start')}) AS INTEGER) AS hour, count(*) AS n_hours,
       count(y - yhat) AS n_scored, avg(abs(y - yhat)) AS mae
FROM bt GROUP BY ALL
"""

BACKTEST_LAG_GRID_SQL = f"""
WITH {_backtest("(24), (48), (72), (96), (120), (144), (168)")},
e AS (SELECT zone, lag, count(*) AS n_hours, count(y - yhat) AS n_scored,
             avg(abs(y - yhat)) AS mae, sqrt(avg((y - yhat) * (y - yhat))) AS rmse
      FROM bt GROUP BY zone, lag)
SELECT zone, CAST(lag AS INTEGER) AS lag, n_hours, n_scored, mae, rmse,
       (row_number() OVER (PARTITION BY zone ORDER BY mae ASC NULLS LAST, lag) = 1 AND mae IS NOT NULL) AS is_best
FROM e
"""

_CLEAN_CHECKS = f"""
r AS (SELECT *,
        CASE WHEN regexp_full_match(time_start, '{_ISO}') THEN TRY_CAST(time_start AS TIMESTAMPTZ) END AS ts,
        CASE WHEN regexp_full_match(time_end, '{_ISO}') THEN TRY_CAST(time_end AS TIMESTAMPTZ) END AS te
      FROM raw_prices),
c AS (SELECT *,
        CASE WHEN NOK_per_kWh IS NULL OR isnan(NOK_per_kWh) OR EUR_per_kWh IS NULL OR isnan(EUR_per_kWh)
               THEN 'missing_price'
             WHEN ts IS NULL OR te IS NULL THEN 'bad_time'
             WHEN ts >= te THEN 'bad_interval' END AS reason
      FROM r)
"""

CLEAN_PRICES_SQL = f"""
WITH {_CLEAN_CHECKS},
w AS (SELECT *, row_number() OVER (PARTITION BY zone, ts ORDER BY received_at DESC, batch_id DESC, seq ASC) AS rn
      FROM c WHERE reason IS NULL)
SELECT zone, ts AS time_start, te AS time_end, NOK_per_kWh, EUR_per_kWh,
       CASE WHEN isnan(EXR) THEN NULL ELSE EXR END AS EXR, batch_id, CAST(seq AS INTEGER) AS seq
FROM w WHERE rn = 1
"""

POINT_IN_TIME_BACKTEST_SQL = f"""
WITH {_CLEAN_CHECKS},
v AS (SELECT zone, ts, received_at, (received_at, batch_id, -seq) AS rank, NOK_per_kWh AS price FROM c WHERE reason IS NULL),
latest AS (SELECT zone, ts, arg_max(price, rank) AS price FROM v GROUP BY ALL),
b AS (SELECT zone, min(ts) AS t0, (epoch_us(max(ts)) - epoch_us(min(ts))) // {_HOUR_US} + 1 AS n_hours FROM v GROUP BY zone),
g AS (SELECT zone, t0, unnest(range(168, 168 + 24 * greatest((n_hours - 168) // 24, 0))) AS k FROM b),
h AS (SELECT zone, t0 + to_hours(k) AS time_start, t0 + to_hours(k - 168) AS known_hour,
             t0 + to_hours(k - k % 24) AS forecast_at FROM g),
known AS (SELECT h.zone, h.time_start, arg_max(v.price, v.rank) AS price
          FROM h JOIN v ON v.zone = h.zone AND v.ts = h.known_hour AND v.received_at <= h.forecast_at GROUP BY ALL)
SELECT h.zone, h.time_start, h.forecast_at, y.price AS y, known.price AS yhat, final.price AS yhat_hindsight
FROM h LEFT JOIN latest y ON y.zone = h.zone AND y.ts = h.time_start
       LEFT JOIN latest final ON final.zone = h.zone AND final.ts = h.known_hour
       LEFT JOIN known ON known.zone = h.zone AND known.time_start = h.time_start
"""

CLEANING_REJECTS_SQL = f"""
WITH {_CLEAN_CHECKS}
SELECT DISTINCT batch_id, CAST(seq AS INTEGER) AS seq, zone, day, time_start AS time_start_text, reason
FROM c WHERE reason IS NOT NULL
"""

UPSERT_CHANGES_SQL = f"""
WITH {_CLEAN_CHECKS},
w AS (SELECT *, row_number() OVER (PARTITION BY zone, ts ORDER BY received_at DESC, batch_id DESC, seq ASC) AS rn
      FROM c WHERE reason IS NULL),
bt AS (SELECT zone, ts AS time_start, te AS time_end, NOK_per_kWh AS nok, EUR_per_kWh AS eur,
              CASE WHEN isnan(EXR) THEN NULL ELSE EXR END AS exr FROM w WHERE rn = 1),
j AS (SELECT coalesce(s.zone, bt.zone) AS zone, s.zone IS NOT NULL AS in_s, bt.zone IS NOT NULL AS in_b,
             (s.time_end IS NOT DISTINCT FROM bt.time_end AND s.nok_per_kwh IS NOT DISTINCT FROM bt.nok
              AND s.eur_per_kwh IS NOT DISTINCT FROM bt.eur AND s.exr IS NOT DISTINCT FROM bt.exr) AS same
      FROM spot_prices s FULL OUTER JOIN bt ON s.zone = bt.zone AND s.time_start = bt.time_start)
SELECT zone, count(*) FILTER (WHERE in_b AND NOT in_s) AS n_inserted,
       count(*) FILTER (WHERE in_b AND in_s) AS n_replaced,
       count(*) FILTER (WHERE in_b AND in_s AND NOT same) AS n_changed,
       count(*) FILTER (WHERE in_s AND NOT in_b) AS n_kept
FROM j GROUP BY zone
"""

_FIELDS = "['NOK_per_kWh', 'EUR_per_kWh', 'EXR', 'time_start', 'time_end']"

# Elements of every status-200 JSON-array body, and the requests whose bodies are usable.
_ELEMENTS = f"""
l AS (SELECT DISTINCT ON (request_id) * FROM fetch_log),
a AS (SELECT * FROM l WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body)
        AND json_type(body) = 'ARRAY'),
e AS (SELECT request_id, zone, day, fetched_at, i AS seq, json_extract(body, '$[' || i || ']') AS el
      FROM (SELECT *, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i FROM a)),
bad AS (SELECT DISTINCT request_id FROM e
        WHERE el IS NULL OR json_type(el) <> 'OBJECT' OR NOT list_has_all(json_keys(el), {_FIELDS}))
"""

PARSE_PAYLOADS_SQL = f"""
WITH {_ELEMENTS}
SELECT request_id, CAST(seq AS INTEGER) AS seq, zone, day, fetched_at,
       TRY_CAST(json_extract_string(el, '$.NOK_per_kWh') AS DOUBLE) AS NOK_per_kWh,
       TRY_CAST(json_extract_string(el, '$.EUR_per_kWh') AS DOUBLE) AS EUR_per_kWh,
       TRY_CAST(json_extract_string(el, '$.EXR') AS DOUBLE) AS EXR,
       json_extract_string(el, '$.time_start') AS time_start,
       json_extract_string(el, '$.time_end') AS time_end
FROM e WHERE request_id NOT IN (SELECT request_id FROM bad)
"""

INGEST_REPORT_SQL = f"""
WITH {_ELEMENTS}
SELECT request_id, zone, day,
       CASE WHEN error IS NOT NULL OR http_status IS DISTINCT FROM 200 THEN 'request' ELSE 'payload' END AS kind
FROM l
WHERE error IS NOT NULL OR http_status IS DISTINCT FROM 200 OR body IS NULL
   OR NOT json_valid(body) OR json_type(body) <> 'ARRAY' OR request_id IN (SELECT request_id FROM bad)
"""

INGEST_TOTALS_SQL = f"""
WITH {_ELEMENTS},
fails AS ({INGEST_REPORT_SQL.replace('WITH ' + _ELEMENTS, '')}),
rec AS (
  SELECT zone, CASE WHEN regexp_full_match(json_extract_string(el, '$.time_start'), '{_ISO}')
                    THEN TRY_CAST(json_extract_string(el, '$.time_start') AS TIMESTAMPTZ) END AS ts,
         CASE WHEN regexp_full_match(json_extract_string(el, '$.time_end'), '{_ISO}')
              THEN TRY_CAST(json_extract_string(el, '$.time_end') AS TIMESTAMPTZ) END AS te,
         TRY_CAST(json_extract_string(el, '$.NOK_per_kWh') AS DOUBLE) AS nok,
         TRY_CAST(json_extract_string(el, '$.EUR_per_kWh') AS DOUBLE) AS eur
  FROM e WHERE request_id NOT IN (SELECT request_id FROM bad))
SELECT (SELECT count(*) FROM l) AS n_requests,
       (SELECT count(*) FROM fails) AS n_failed,
       (SELECT count(*) FROM a WHERE json_array_length(body) = 0) AS n_empty,
       (SELECT count(*) FROM (SELECT DISTINCT zone, ts FROM rec
                              WHERE nok IS NOT NULL AND eur IS NOT NULL AND ts < te)) AS rows_written
"""

WRITE_BRONZE_SQL = """
SELECT zone, day, arg_max(request_id, (fetched_at, request_id)) AS request_id,
       max(fetched_at) AS fetched_at, arg_max(body, (fetched_at, request_id)) AS payload
FROM fetch_log WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
GROUP BY zone, day
"""

_BASE = "https://prices.example.net/api/v1/prices"

REQUEST_MANIFEST_SQL = f"""
WITH d AS (SELECT unnest(range(min(day), max(day) + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS day FROM fetch_log)
SELECT d.day, z.zone, '{_BASE}/' || strftime(d.day, '%Y') || '/' || strftime(d.day, '%m-%d') || '_' || z.zone || '.json' AS url
FROM d CROSS JOIN (SELECT DISTINCT zone FROM zones) z
"""

PENDING_REQUESTS_SQL = f"""
WITH m AS ({REQUEST_MANIFEST_SQL}),
done AS (SELECT DISTINCT zone, day FROM fetch_log
         WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'),
tries AS (SELECT zone, day,
                 arg_max(coalesce(error, CASE WHEN http_status IS NULL THEN 'no response'
                                             WHEN http_status <> 200 THEN 'HTTP ' || http_status
                                             ELSE 'unusable response body' END),
                         (fetched_at, request_id)) AS last_error
          FROM fetch_log GROUP BY zone, day)
SELECT m.zone, m.day, m.url, t.last_error
FROM m LEFT JOIN tries t USING (zone, day)
WHERE NOT EXISTS (SELECT 1 FROM done WHERE done.zone = m.zone AND done.day = m.day)
"""

_LOCAL_DAY = "CAST(timezone(z.tz, p.time_start) AS DATE)"

ZONE_ACTIVITY_CHECK_SQL = f"""
WITH p AS (SELECT 'spot_prices' AS stored_in, zone, time_start, source FROM spot_prices
           UNION ALL SELECT 'imported_prices', zone, time_start, source FROM imported_prices),
d AS (SELECT p.*, {_LOCAL_DAY} AS local_day, z.zone AS listed, z.active_from, z.active_to
      FROM p LEFT JOIN zones z ON z.zone = p.zone)
SELECT stored_in, zone, time_start, local_day, source,
       CASE WHEN listed IS NULL THEN 'unknown_zone' WHEN local_day < active_from THEN 'before_start'
            ELSE 'after_end' END AS reason
FROM d WHERE listed IS NULL OR local_day < active_from OR local_day > active_to
"""

# Every hour of every published day, kept where no stored row starts within it.
BACKFILL_PLAN_SQL = f"""
WITH {_ELEMENTS},
r AS (SELECT (SELECT min(CAST({_utc('time_start')} AS DATE)) FROM spot_prices) AS lo,
             (SELECT max(day) FROM fetch_log) AS hi),
h AS (SELECT zone, tz, active_from, active_to, lo, hi,
             unnest(generate_series(CAST(lo AS TIMESTAMP) - INTERVAL 1 DAY, CAST(hi AS TIMESTAMP) + INTERVAL 2 DAY,
                                    INTERVAL 1 HOUR)) AS utc_hour
      FROM zones CROSS JOIN r),
hd AS (SELECT *, CAST(timezone(tz, timezone('UTC', utc_hour)) AS DATE) AS day FROM h),
s AS (SELECT DISTINCT zone, date_trunc('hour', {_utc('time_start')}) AS utc_hour FROM spot_prices),
m AS (SELECT hd.zone, hd.day, count(*) AS expected, count(*) - count(s.zone) AS missing
      FROM hd LEFT JOIN s ON s.zone = hd.zone AND s.utc_hour = hd.utc_hour
      WHERE day BETWEEN lo AND hi AND day >= active_from AND (active_to IS NULL OR day <= active_to)
      GROUP BY hd.zone, hd.day),
kept AS (SELECT DISTINCT zone, day FROM e WHERE request_id NOT IN (SELECT request_id FROM bad))
SELECT m.zone, m.day, CAST(expected AS INTEGER) AS expected_hours, CAST(missing AS INTEGER) AS missing_hours,
       CASE WHEN kept.zone IS NULL THEN 'fetch' ELSE 'replay' END AS action,
       '{_BASE}/' || strftime(m.day, '%Y') || '/' || strftime(m.day, '%m-%d') || '_' || m.zone || '.json' AS url
FROM m LEFT JOIN kept ON kept.zone = m.zone AND kept.day = m.day WHERE missing > 0
"""

PRICE_HISTORY_SQL = f"""
WITH {_CLEAN_CHECKS},
w AS (SELECT zone, ts, te, NOK_per_kWh AS nok, EUR_per_kWh AS eur, CASE WHEN isnan(EXR) THEN NULL ELSE EXR END AS exr,
             received_at,
             row_number() OVER (PARTITION BY zone, ts, received_at ORDER BY batch_id DESC, seq ASC) AS rn
      FROM c WHERE reason IS NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY zone, ts ORDER BY received_at) AS n FROM w WHERE rn = 1),
v AS (SELECT a.* FROM k a LEFT JOIN k b ON b.zone = a.zone AND b.ts = a.ts AND b.n = a.n - 1
      WHERE b.n IS NULL OR a.te <> b.te OR a.nok <> b.nok OR a.eur <> b.eur OR a.exr IS DISTINCT FROM b.exr)
SELECT zone, ts AS time_start, te AS time_end, nok AS NOK_per_kWh, eur AS EUR_per_kWh, exr AS EXR,
       received_at AS known_from, lead(received_at) OVER (PARTITION BY zone, ts ORDER BY received_at) AS known_to
FROM v
"""

# The same backtest over one mean price per hour.
BACKTEST_HOURLY_MEANS_SQL = (
    f"WITH hourly AS ({HOURLY_FROM_QUARTER_HOURS_SQL}),"
    + BACKTEST_REPORT_SQL.replace("WITH", "", 1).replace("spot_prices", "hourly")
)

# Query name -> statement.
LATE_DELIVERY_ALERTS_SQL = """
WITH d AS (SELECT zone, day, min(received_at) AS delivered_at FROM raw_prices GROUP BY ALL),
s AS (SELECT min(day) AS lo, max(day) AS hi, max(received_at) AS now FROM raw_prices),
c AS (SELECT DISTINCT zone, tz, now, CAST(unnest(generate_series(
        CAST(greatest(active_from, lo) AS TIMESTAMP), CAST(least(coalesce(active_to, hi), hi) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
      FROM zones, s),
due AS (SELECT zone, day, now, timezone(tz, CAST(day AS TIMESTAMP)) AS due_at FROM c)
SELECT due.zone, due.day, due.due_at, d.delivered_at
FROM due LEFT JOIN d ON d.zone = due.zone AND d.day = due.day
WHERE due.due_at <= due.now AND (d.delivered_at IS NULL OR d.delivered_at > due.due_at)
"""

_WINNERS = f"""
{_CLEAN_CHECKS},
w AS (SELECT zone, ts AS time_start, te AS time_end, NOK_per_kWh AS price,
             row_number() OVER (PARTITION BY zone, ts ORDER BY received_at DESC, batch_id DESC, seq ASC) AS rn
      FROM c WHERE reason IS NULL)
"""

REFRESH_DAILY_MEANS_SQL = f"""
WITH {_WINNERS},
s AS (SELECT zone, time_start, CASE WHEN NOT isnan(nok_per_kwh) THEN nok_per_kwh END AS price FROM spot_prices),
j AS (SELECT coalesce(s.zone, w.zone) AS zone, coalesce(s.time_start, w.time_start) AS t, s.zone IS NOT NULL AS in_s,
             s.price AS old_price, CASE WHEN w.zone IS NULL THEN s.price ELSE w.price END AS new_price
      FROM s FULL OUTER JOIN (SELECT * FROM w WHERE rn = 1) w ON w.zone = s.zone AND w.time_start = s.time_start)
SELECT zone, CAST({_utc('t')} AS DATE) AS date, count(old_price) AS old_n, count(new_price) AS new_n,
       avg(old_price) AS old_avg, avg(new_price) AS new_avg
FROM j GROUP BY ALL HAVING bool_or(NOT in_s OR old_price IS DISTINCT FROM new_price)
"""

RECONCILE_SOURCES_SQL = f"""
WITH {_WINNERS},
{_ELEMENTS},
p AS (SELECT zone, fetched_at, request_id, seq,
             TRY_CAST(json_extract_string(el, '$.NOK_per_kWh') AS DOUBLE) AS nok,
             TRY_CAST(json_extract_string(el, '$.EUR_per_kWh') AS DOUBLE) AS eur,
             CASE WHEN regexp_full_match(json_extract_string(el, '$.time_start'), '{_ISO}')
                  THEN TRY_CAST(json_extract_string(el, '$.time_start') AS TIMESTAMPTZ) END AS ts,
             CASE WHEN regexp_full_match(json_extract_string(el, '$.time_end'), '{_ISO}')
                  THEN TRY_CAST(json_extract_string(el, '$.time_end') AS TIMESTAMPTZ) END AS te
      FROM e WHERE request_id NOT IN (SELECT request_id FROM bad)),
archive AS (SELECT *, row_number() OVER (PARTITION BY zone, ts ORDER BY fetched_at DESC, request_id DESC, seq) AS rn
            FROM p WHERE nok IS NOT NULL AND NOT isnan(nok) AND eur IS NOT NULL AND NOT isnan(eur) AND ts < te),
every AS (
  SELECT 'stored' AS source, zone, time_start, time_end, nok_per_kwh AS price FROM spot_prices
  UNION ALL SELECT 'imported', zone, time_start, time_end, nok_per_kwh FROM imported_prices
  UNION ALL SELECT 'delivered', zone, time_start, time_end, price FROM w WHERE rn = 1
  UNION ALL SELECT 'archived', zone, ts, te, nok FROM archive WHERE rn = 1)
SELECT zone, time_start, time_end,
       max(price) FILTER (WHERE source = 'stored') AS stored, max(price) FILTER (WHERE source = 'imported') AS imported,
       max(price) FILTER (WHERE source = 'delivered') AS delivered, max(price) FILTER (WHERE source = 'archived') AS archived,
       max(price) - min(price) AS max_diff
FROM every WHERE price IS NOT NULL AND NOT isnan(price)
GROUP BY zone, time_start, time_end HAVING count(DISTINCT price) > 1
"""

FORECAST_BANDS_SQL = f"""
WITH {_BT},
v AS (SELECT zone, time_start, fold, CASE WHEN NOT isnan(y) THEN y END AS y, CASE WHEN NOT isnan(yhat) THEN yhat END AS yhat FROM bt),
folds AS (SELECT DISTINCT zone, fold FROM v),
q AS (SELECT folds.zone, folds.fold, count(v.y - v.yhat) AS n, quantile_cont(v.y - v.yhat, 0.05) AS lo, quantile_cont(v.y - v.yhat, 0.95) AS hi
      FROM folds LEFT JOIN v ON v.zone = folds.zone AND v.fold < folds.fold GROUP BY ALL)
SELECT v.zone, v.time_start, v.fold, v.y, v.yhat, q.n AS n_errors, v.yhat + q.lo AS lower, v.yhat + q.hi AS upper
FROM v JOIN q ON q.zone = v.zone AND q.fold = v.fold
"""

MISFILED_IMPORTS_SQL = f"""
WITH {_WINNERS},
batch AS (SELECT zone, time_start, price FROM w WHERE rn = 1),
known AS (SELECT * FROM batch UNION ALL
          SELECT zone, time_start, nok_per_kwh FROM spot_prices s
          WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.zone = s.zone AND b.time_start = s.time_start)),
i AS (SELECT zone, CAST({_utc('time_start')} AS DATE) AS date, time_start, nok_per_kwh AS price FROM imported_prices),
p AS (SELECT i.zone, i.date, k.zone AS place, s.shift, count(*) AS n, count(*) FILTER (WHERE k.price = i.price) AS same
      FROM i CROSS JOIN (VALUES (-1), (0), (1)) s(shift) JOIN known k ON k.time_start = i.time_start + to_hours(s.shift)
      WHERE i.price IS NOT NULL AND NOT isnan(i.price) AND k.price IS NOT NULL AND NOT isnan(k.price) GROUP BY ALL),
fits AS (SELECT *, row_number() OVER (PARTITION BY zone, date ORDER BY place = zone AND shift = 0 DESC, same DESC,
                                   place = zone DESC, shift = 0 DESC, place, shift) AS rn
      FROM p WHERE n >= 12 AND (n - same) * 10 <= n)
SELECT d.zone, d.date,
       CASE WHEN r.place = d.zone AND r.shift = 0 THEN 'right' WHEN r.place IS NOT NULL THEN 'misfiled' ELSE 'unknown' END AS verdict,
       r.place AS true_zone, r.shift AS shift_hours
FROM (SELECT DISTINCT zone, date FROM i) d LEFT JOIN fits r ON r.zone = d.zone AND r.date = d.date AND r.rn = 1
"""

STATEMENTS = {
    "forecast_bands": FORECAST_BANDS_SQL,
    "misfiled_imports": MISFILED_IMPORTS_SQL,
    "late_delivery_alerts": LATE_DELIVERY_ALERTS_SQL,
    "refresh_daily_means": REFRESH_DAILY_MEANS_SQL,
    "reconcile_sources": RECONCILE_SOURCES_SQL,
    "zone_activity_check": ZONE_ACTIVITY_CHECK_SQL,
    "backfill_plan": BACKFILL_PLAN_SQL,
    "price_history": PRICE_HISTORY_SQL,
    "backtest_hourly_means": BACKTEST_HOURLY_MEANS_SQL,
    "scan_prices": SCAN_PRICES_SQL,
    "query_prices": QUERY_PRICES_SQL,
    "raw_price_view": RAW_PRICE_VIEW_SQL,
    "preview_prices": PREVIEW_PRICES_SQL,
    "dashboard_prices": DASHBOARD_PRICES_SQL,
    "default_window_prices": DEFAULT_WINDOW_PRICES_SQL,
    "export_csv": EXPORT_CSV_SQL,
    "export_parquet": EXPORT_PARQUET_SQL,
    "zone_summary": ZONE_SUMMARY_SQL,
    "coverage_window": COVERAGE_WINDOW_SQL,
    "latest_and_average": LATEST_AND_AVERAGE_SQL,
    "daily_average": DAILY_AVERAGE_SQL,
    "daily_zone_matrix": DAILY_ZONE_MATRIX_SQL,
    "zone_spread": ZONE_SPREAD_SQL,
    "hourly_profile": HOURLY_PROFILE_SQL,
    "hourly_from_quarter_hours": HOURLY_FROM_QUARTER_HOURS_SQL,
    "local_day_average": LOCAL_DAY_AVERAGE_SQL,
    "weekly_heatmap": WEEKLY_HEATMAP_SQL,
    "describe_prices": DESCRIBE_PRICES_SQL,
    "price_box_stats": PRICE_BOX_STATS_SQL,
    "rolling_stats": ROLLING_STATS_SQL,
    "flag_anomalies": FLAG_ANOMALIES_SQL,
    "hourly_grid": HOURLY_GRID_SQL,
    "coverage_gaps": COVERAGE_GAPS_SQL,
    "walk_forward": WALK_FORWARD_SQL,
    "backtest_report": BACKTEST_REPORT_SQL,
    "forecast_residuals": FORECAST_RESIDUALS_SQL,
    "residual_histogram": RESIDUAL_HISTOGRAM_SQL,
    "recent_forecasts": RECENT_FORECASTS_SQL,
    "backtest_fold_errors": BACKTEST_FOLD_ERRORS_SQL,
    "backtest_hourly_errors": BACKTEST_HOURLY_ERRORS_SQL,
    "backtest_lag_grid": BACKTEST_LAG_GRID_SQL,
    "point_in_time_backtest": POINT_IN_TIME_BACKTEST_SQL,
    "clean_prices": CLEAN_PRICES_SQL,
    "cleaning_rejects": CLEANING_REJECTS_SQL,
    "upsert_changes": UPSERT_CHANGES_SQL,
    "parse_payloads": PARSE_PAYLOADS_SQL,
    "ingest_report": INGEST_REPORT_SQL,
    "ingest_totals": INGEST_TOTALS_SQL,
    "write_bronze": WRITE_BRONZE_SQL,
    "request_manifest": REQUEST_MANIFEST_SQL,
    "pending_requests": PENDING_REQUESTS_SQL,
}
