"""Location-based jobs on a landing folder built here: a stale or invalid file is
refused and the warehouse stays as it was. The cars and rates are made up for the test."""

from __future__ import annotations

import os
from datetime import datetime, timezone
from decimal import Decimal

import pytest

from snaphist.plans import jobs
from snaphist.plans.history import LoadRejected
from snaphist.schemas import RATE_DOCUMENTS

HEADER = "id,mark,model,engine_volume,year_of_manufacture,currency,price,collected_at\n"


def land(folder, t, lines, mtime):
    name = f"cars-{t.strftime('%Y-%m-%d %H:%M:%S.%f')}.csv"
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(HEADER + "".join(line + f",{t.strftime('%Y-%m-%d %H:%M:%S.%f')}\n" for line in lines))
    ts = mtime.replace(tzinfo=timezone.utc).timestamp()
    os.utime(path, (ts, ts))
    return name


def test_nightly_load_from_landing_folder(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    rates = str(tmp_path / "rates")
    body = '<ValCurs Date="29.01.2024" name="t"><Valute ID="1"><NumCode>840</NumCode><CharCode>USD</CharCode><Nominal>1</Nominal><Name>D</Name><Value>90</Value><VunitRate>90</VunitRate></Valute></ValCurs>'
    spark.createDataFrame([(1, datetime(2024, 1, 29).date(), datetime(2024, 1, 29, 12), body)], RATE_DOCUMENTS).write.parquet(rates)
    wh = str(tmp_path / "wh")
    t1, t2, t3 = datetime(2024, 1, 29, 23, 0, 0, 1), datetime(2024, 1, 30, 23, 0, 0, 2), datetime(2024, 1, 31, 23, 0, 0, 3)
    land(str(landing), t1, ['1,"O\'Cirro, ""Ltd""",Модель,2.0,2021,USD, 100.00', "2,B,M,1.0,2020,USD,200"], datetime(2024, 1, 29, 23, 5))
    r = jobs.nightly_load(spark, str(landing), rates, wh)
    assert r["counts"] == {"new": 2}
    dim = {x["car_sk"]: x["mark"] for x in jobs.open_warehouse(spark, wh).read()[0].collect()}
    assert dim[1] == "O'Cirro, \"Ltd\""
    # A file landing late with an older name is stale.
    land(str(landing), datetime(2024, 1, 28, 23), ["1,A,M,2.0,2021,USD,100"], datetime(2024, 1, 30, 23, 5))
    with pytest.raises(LoadRejected, match="stale"):
        jobs.nightly_load(spark, str(landing), rates, wh)
    # An invalid newest file (repeated id) is refused.
    land(str(landing), t2, ["1,A,M,2.0,2021,USD,100", "1,A,M,2.0,2021,USD,101"], datetime(2024, 1, 31, 23, 5))
    with pytest.raises(LoadRejected, match="invalid"):
        jobs.nightly_load(spark, str(landing), rates, wh)
    land(str(landing), t3, ["2,B,M,1.0,2020,USD,250"], datetime(2024, 2, 1, 23, 5))
    r = jobs.nightly_load(spark, str(landing), rates, wh)
    assert r["counts"] == {"changed": 1, "removed": 1}
    hist = jobs.open_warehouse(spark, wh).read()[1]
    assert hist.count() == 3 and hist.where("is_current").count() == 1
    assert jobs.monthly_report(spark, wh).count() == 2


def _rates(spark, folder, docs):
    rows = []
    for i, (day, usd) in enumerate(docs, start=1):
        body = (
            f'<ValCurs Date="{day.strftime("%d.%m.%Y")}" name="t"><Valute ID="1"><NumCode>840</NumCode><CharCode>USD</CharCode>'
            f"<Nominal>1</Nominal><Name>D</Name><Value>{usd}</Value><VunitRate>{usd}</VunitRate></Valute></ValCurs>"
        )
        rows.append((i, day, datetime(day.year, day.month, day.day, 12), body))
    spark.createDataFrame(rows, RATE_DOCUMENTS).write.parquet(folder)


def test_run_date_pricing_dating_and_empty_snapshots(spark, tmp_path):
    from datetime import date

    landing = tmp_path / "landing"
    landing.mkdir()
    rates = str(tmp_path / "rates")
    _rates(spark, rates, [(date(2024, 1, 31), "90"), (date(2024, 2, 1), "95")])
    t = datetime(2024, 1, 31, 23, 0, 0, 5)
    land(str(landing), t, ["1,A,M,2.0,2021,USD,100"], datetime(2024, 1, 31, 23, 5))
    wh = str(tmp_path / "wh")
    # Dated by load time: the month-end snapshot loaded at 00:00 is reported in February.
    jobs.nightly_load(spark, str(landing), rates, wh, load_ts=datetime(2024, 2, 1, 0, 0))
    assert [r["month"].month for r in jobs.monthly_report(spark, wh).collect()] == [2]
    # The same file priced again at a later run date with a moved rate opens a new version.
    r = jobs.nightly_load(spark, str(landing), rates, wh, rate_day=date(2024, 2, 1), load_ts=datetime(2024, 2, 1, 1, 0))
    assert r["counts"] == {"changed": 1}
    hist = sorted(jobs.open_warehouse(spark, wh).read()[1].collect(), key=lambda v: v["effective_from"])
    assert [v["ex_rate"] for v in hist] == [Decimal("90"), Decimal("95")]
    assert hist[0]["effective_to"] == hist[1]["effective_from"]
    # A header-only snapshot is refused, unless empty snapshots are allowed: then it
    # closes every open version.
    land(str(landing), datetime(2024, 2, 1, 23, 0, 0, 6), [], datetime(2024, 2, 1, 23, 5))
    with pytest.raises(LoadRejected, match="no rows"):
        jobs.nightly_load(spark, str(landing), rates, wh)
    r = jobs.nightly_load(spark, str(landing), rates, wh, allow_empty=True)
    assert r["counts"] == {"removed": 1}
    assert jobs.open_warehouse(spark, wh).read()[1].where("is_current").count() == 0
