"""The whole load: fetch through a transport, log, archive, clean, upsert and report."""

import json

from spotframe.operators import select
from spotframe.sources.fetch import fetch_payloads
from tests.fixtures import stored


def _payload(day: int, hours, price):
    # Price records made up for the test, at offset +01:00.
    recs = []
    for h in hours:
        start = f"2025-01-{day:02d}T{h:02d}:00:00+01:00"
        end = f"2025-01-{day:02d}T{h + 1:02d}:00:00+01:00" if h < 23 else f"2025-01-{day + 1:02d}T00:00:00+01:00"
        recs.append({"NOK_per_kWh": price, "EUR_per_kWh": price / 11, "EXR": None, "time_start": start, "time_end": end})
    return json.dumps(recs)


def _transport(url, timeout):
    # A made-up price service: day 1 and 2 answer, day 2 repeats day 1's last hour
    # (as its own first record) with another price, NO2 always fails.
    if "_NO2" in url:
        raise TimeoutError("no answer")
    if "01-01_" in url:
        return 200, _payload(1, range(24), 1.0)
    if "01-02_" in url:
        recs = json.loads(_payload(2, range(23), 2.0))
        recs.insert(0, json.loads(_payload(1, [23], 9.0))[0])
        return 200, json.dumps(recs)
    if "01-03_" in url:
        return 200, "<html>maintenance</html>"
    return 404, ""


class _Body(str):
    held = 0

    def __del__(self):
        _Body.held -= 1


def _held_responses(url, timeout):
    # A made-up price service that answers with the number of its responses still in memory.
    _Body.held += 1
    return 200, _Body(_Body.held)


def test_fetching_holds_few_responses_at_a_time(spark):
    requests = spark.range(3000).selectExpr("DATE'2025-01-01' AS day", "'NO1' AS zone", "string(id) AS url")
    fetched = fetch_payloads(requests, _held_responses, max_parallel=1).selectExpr("count(DISTINCT url) n", "max(int(body)) held")
    n, held = fetched.first()
    assert n == 3000 and held < 500


def test_raw_price_view(spark):
    df = stored(spark, {"NO1": [(0, 1.0), (2, 2.0)], "NO2": [(2, 3.0)]})
    view = select.raw_price_view(df).collect()
    assert list(view[0].asDict()) == ["Zone", "Time (UTC)", "NOK/kWh", "EUR/kWh", "EXR", "Source"]
    assert [(r["Zone"], r["NOK/kWh"]) for r in view] == [("NO1", 2.0), ("NO2", 3.0), ("NO1", 1.0)]
