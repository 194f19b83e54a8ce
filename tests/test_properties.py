"""Property tests: cleaning equals a brute-force reading of its rules on random deliveries."""

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from spotframe.operators.clean import clean_prices
from tests.fixtures import RAW_DDL

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$")
T0 = dt.datetime(2024, 10, 26, 22, tzinfo=dt.timezone.utc)


def _text(hours: int, offset: int, form: str):
    t = T0 + dt.timedelta(hours=hours)
    if form == "offset":
        return t.astimezone(dt.timezone(dt.timedelta(hours=offset))).isoformat()
    if form == "z":
        return t.strftime("%Y-%m-%dT%H:%M:%SZ")
    if form == "naive":
        return t.strftime("%Y-%m-%dT%H:%M:%S")
    return {"empty": "", "na": "n/a", "null": None}[form]


forms = st.sampled_from(["offset", "offset", "offset", "z", "naive", "empty", "na", "null"])
prices = st.one_of(st.none(), st.just(float("nan")), st.floats(-1, 5, allow_nan=False))

record = st.fixed_dictionaries(
    {
        "batch": st.integers(0, 3),
        "zone": st.sampled_from(["NO1", "NO2"]),
        "h": st.integers(0, 5),
        "len": st.integers(-1, 2),
        "offset": st.sampled_from([0, 1, 2]),
        "form": forms,
        "nok": prices,
        "eur": prices,
        "exr": prices,
    }
)


def _rows(records):
    rows, seqs = [], {}
    for r in records:
        seq = seqs.get(r["batch"], 0)
        seqs[r["batch"]] = seq + 1
        received = T0 + dt.timedelta(minutes=r["batch"] % 2)
        start = _text(r["h"], r["offset"], r["form"])
        end = _text(r["h"] + r["len"], r["offset"], "offset")
        rows.append((r["batch"], seq, r["zone"], T0.date(), received, start, end, r["nok"], r["eur"], r["exr"]))
    return rows


def _instant(text):
    if text is None or not ISO.match(text):
        return None
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(dt.timezone.utc)


def _missing(v):
    return v is None or math.isnan(v)


def brute_force(rows):
    best = {}
    for batch, seq, zone, _, received, start, end, nok, eur, exr in rows:
        ts, te = _instant(start), _instant(end)
        if _missing(nok) or _missing(eur) or ts is None or te is None or ts >= te:
            continue
        rank = (received, batch, -seq)
        key = (zone, ts)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, (zone, ts, te, nok, eur, None if _missing(exr) else exr, batch, seq))
    return sorted(v[1] for v in best.values())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records=st.lists(record, max_size=30), parts=st.integers(1, 4), repeat=st.booleans())
def test_clean_matches_brute_force(spark, records, parts, repeat):
    rows = _rows(records)
    if repeat:
        rows = rows + rows[: len(rows) // 2]
    df = spark.createDataFrame(rows, RAW_DDL).repartition(parts)
    got = clean_prices(df).select(
        "zone", "time_start", "time_end", "NOK_per_kWh", "EUR_per_kWh", "EXR", "batch_id", "seq"
    )
    out = sorted(
        (z, ts.replace(tzinfo=dt.timezone.utc), te.replace(tzinfo=dt.timezone.utc), n, e, x, b, s)
        for z, ts, te, n, e, x, b, s in got.collect()
    )
    assert out == brute_force(rows)
