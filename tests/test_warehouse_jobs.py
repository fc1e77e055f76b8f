"""The daily cycle, the rate archive, compaction and import. Cars, rates and changes are made up
here, apart from the cycle over the smallest tables."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

from snaphist.plans.cycle import daily_market_cycle
from snaphist.schemas import  RATE_DOCUMENTS
from snaphist.sinks.rates import RateArchive
from snaphist.sources.documents import read_fetched_documents
from tests import bruteforce as B


def test_daily_cycle_equals_plain_python(spark, small):
    data = {t: [r.asDict() for r in spark.read.parquet(f"{small}/{t}.parquet").collect()] for t in ("car_listings", "listing_changes", "rate_documents", "price_history")}
    archive, cars = B.archive(data["rate_documents"]), {r["id"]: r for r in data["car_listings"]}
    changes = {r["change_id"]: r for r in data["listing_changes"]}
    history, new_id = data["price_history"], 10**15
    for day in sorted({r["change_date"] for r in changes.values()}):
        today = [changes[k] for k in sorted(changes) if changes[k]["change_date"] == day]
        for r in today:
            if r["op"] == "delete":
                cars.pop(r["car_id"], None)
        for r in today:
            if r["op"] == "update" and r["car_id"] in cars:
                cars[r["car_id"]] = {**cars[r["car_id"]], "price": r["price"]}
        for r in today:
            if r["op"] == "insert":
                new_id += 1
                cars[new_id] = {**r, "id": new_id}
        t = datetime.combine(day, datetime.min.time()) + timedelta(hours=23)
        rates = archive[max(d for d in archive if d <= B.business_day(day))]
        batch = {k: (r["price"], r["currency"], rates[r["currency"]], r["price"] * rates[r["currency"]]) for k, r in cars.items()}
        history = B.apply_snapshots(history, {f"cars-{t:%Y-%m-%d %H:%M:%S.%f}.csv": (t, True, batch, {})})
    known = {r["car_sk"] for r in data["price_history"]} | {r["id"] for r in data["car_listings"]}
    # The ids of inserted cars are open.
    keys = lambda rows: Counter((r["car_sk"] if r["car_sk"] in known else None, *B.version_key(r)[1:]) for r in rows)
    got = [r.asDict() for r in daily_market_cycle(spark, small).collect()]
    assert keys(got) == keys(history)
    assert len({r["sk"] for r in got}) == len(got)


def document(day: str, rate: str) -> str:
    return f"<ValCurs Date='{day}'><Valute><NumCode>840</NumCode><CharCode>USD</CharCode><Nominal>1</Nominal><Name>Доллар</Name><Value>{rate}</Value><VunitRate>{rate}</VunitRate></Valute></ValCurs>"


def test_rate_archive_takes_each_file_once(spark, tmp_path):
    folder, archive = tmp_path / "fetched", RateArchive(spark, str(tmp_path / "archive"))
    folder.mkdir()
    files = {"20240102T120000000000-2": document("02.01.2024", "91"), "20240102T110000000000-3": document("02.01.2024", "90,5"), "20240103T110000000000-4": "<ValCurs"}
    for name, body in files.items():
        (folder / f"{name}.xml").write_text(f'<?xml version="1.0" encoding="windows-1251"?>{body}', encoding="utf-8")
    stored = [(1, date(2024, 1, 1), datetime(2024, 1, 1, 12), document("01.01.2024", "89"))]
    assert archive.add(spark.createDataFrame(stored, RATE_DOCUMENTS)) == 1
    assert archive.add(read_fetched_documents(spark, str(folder))) == 3
    (folder / "20240104T110000000000-5.xml").write_text(document("01.01.2024", "70"), encoding="utf-8")
    assert archive.add(read_fetched_documents(spark, str(folder))) == 1
    assert archive.add(read_fetched_documents(spark, str(folder))) == 0
    assert {(r["rate_date"].day, r["ex_rate"].normalize(), r["doc_id"]) for r in archive.rates().collect()} == {(1, Decimal(89), 1), (2, Decimal("90.5"), 3)}
    assert {r["doc_id"]: r["reason"] is not None for r in archive.handled().collect()} == {1: False, 2: False, 3: False, 4: True, 5: False}


def invented_history():
    rng, rows, cars = random.Random(1), [], []
    for car in range(30):
        t = datetime(2023, 1, 1, 23, 0, 0, car)
        for _ in range(rng.randint(1, 4)):
            end = t + timedelta(days=rng.randint(0, 5))
            price, rate = Decimal(rng.randrange(10**9)) / 100, Decimal(rng.randrange(10**12)) / 10**10
            rows.append((len(rows) + 1, car, price, "USD", price * rate, rate, t, end, False, f'a "{car}",\n ü.csv', t))
            t = end
        rows[-1] = (*rows[-1][:7], None, True, *rows[-1][9:])
        cars.append((car, ' O\'Mark, "x" ', "" if car % 2 else "line\nbreak ", "2.0", 2020, t))
    return rows, cars
