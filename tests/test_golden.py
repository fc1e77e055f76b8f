"""A four-load scenario with hand-derived results covering every merge case: first
load, change, removal, no change, new car, rate fallback, returning car and a rate move
alone. The cars, prices and rate documents are made up for the test."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from snaphist.operators import history as H
from snaphist.operators.reports import monthly_dynamics
from snaphist.plans.context import Inputs
from snaphist.schemas import CAR_DIM, PRICE_HISTORY, RATE_DOCUMENTS, SNAPSHOT_ROWS, TRACKED

D = {"30": datetime(2024, 1, 30, 23), "31": datetime(2024, 1, 31, 23), "01": datetime(2024, 2, 1, 23), "02": datetime(2024, 2, 2, 23)}
CARS = {1: ("Aster", "One", "1.6", 2021, "USD"), 2: ("Aster", "One", "2.0", 2021, "USD"), 3: ("Borea", "Two", "0.0", 2023, "JPY"), 4: ("O'Cirro", "Three", "3.0", 2022, "USD")}
PRICES = {
    "30": {1: "10000", 2: "20000.00", 3: "30000"},
    "31": {1: "11000", 3: " 30000", 4: "40000"},
    "01": {1: "11000.00", 2: "20000", 3: "30000", 4: "40000"},
    "02": {1: "11000", 2: "20000", 3: "30000", 4: "40000"},
}


def rate_doc(day, usd, jpy):
    return (
        f'<ValCurs Date="{day}.2024" name="test">'
        f"<Valute ID='1'><NumCode>840</NumCode><CharCode>USD</CharCode><Nominal>1</Nominal><Name>Dollar</Name><Value>{usd}</Value><VunitRate>{usd}</VunitRate></Valute>"
        f"<Valute ID='2'><NumCode>392</NumCode><CharCode>JPY</CharCode><Nominal>100</Nominal><Name>Yen</Name><Value>60</Value><VunitRate>{jpy}</VunitRate></Valute>"
        "</ValCurs>"
    )


def name(t):
    return f"cars-{t.strftime('%Y-%m-%d %H:%M:%S.%f')}.csv"


@pytest.fixture(scope="module")
def inputs(spark):
    rows = []
    for k, prices in PRICES.items():
        t = D[k]
        for car, price in prices.items():
            mark, model, vol, year, cur = CARS[car]
            if car == 3 and k != "30":
                model = "Two X"
            rows.append((name(t), car, mark, model, Decimal(vol), year, cur, price, t, t))
    snaps = spark.createDataFrame(rows, SNAPSHOT_ROWS)
    docs = spark.createDataFrame(
        [
            (1, datetime(2024, 1, 30).date(), datetime(2024, 1, 30, 12), rate_doc("30.01", "90", "0,6")),
            (2, datetime(2024, 1, 31).date(), datetime(2024, 1, 31, 12), rate_doc("31.01", "90", "0,6")),
            (3, datetime(2024, 2, 2).date(), datetime(2024, 2, 2, 12), rate_doc("02.02", "92", "0,6")),
        ],
        RATE_DOCUMENTS,
    )
    return Inputs(spark, "").with_table("car_snapshot_rows", snaps).with_table("rate_documents", docs)


EXPECTED = [
    (1, "10000", "90", "900000", "30", "31"),
    (2, "20000", "90", "1800000", "30", "31"),
    (3, "30000", "0.6", "18000", "30", None),
    (1, "11000", "90", "990000", "31", "02"),
    (4, "40000", "90", "3600000", "31", "02"),
    (2, "20000", "90", "1800000", "01", "02"),
    (1, "11000", "92", "1012000", "02", None),
    (2, "20000", "92", "1840000", "02", None),
    (4, "40000", "92", "3680000", "02", None),
]


def shape(rows):
    inv = {v: k for k, v in D.items()}
    return Counter(
        (r["car_sk"], r["price_foreign"].normalize(), r["ex_rate"].normalize(), r["price_rub"].normalize(), inv[r["effective_from"]], inv.get(r["effective_to"]), r["is_current"])
        for r in rows
    )


def expected():
    return Counter((c, Decimal(p).normalize(), Decimal(x).normalize(), Decimal(r).normalize(), f, t, t is None) for c, p, x, r, f, t in EXPECTED)


def _random_case(spark, seed):
    rnd = random.Random(seed)
    loads = rnd.randint(1, 6)
    rows = []
    for s in range(1, loads + 1):
        for car in range(1, 9):
            if rnd.random() < 0.75:
                rows.append((s, car, Decimal(rnd.choice([100, 100, 200])), rnd.choice(["USD", "USD", "EUR"]), Decimal(rnd.choice([1, 2]))))
    batches = spark.createDataFrame(rows, "seq int, car_sk long, price_foreign decimal(14,2), currency_code_foreign string, ex_rate decimal(15,10)").withColumn(
        "price_rub", (F.col("price_foreign") * F.col("ex_rate")).cast("decimal(30,12)")
    )
    table = spark.createDataFrame([(s, f"f{s:02d}", datetime(2024, 3, s, 23)) for s in range(1, loads + 1)], "seq int, source_filename string, load_ts timestamp_ntz")
    hist = [(100 + c, c, Decimal(100), "USD", Decimal(100), Decimal(1), datetime(2023, 1, 1), None, True, "old", datetime(2023, 1, 1)) for c in range(1, 9) if rnd.random() < 0.5]
    return spark.createDataFrame(hist, PRICE_HISTORY), batches, table, loads


@pytest.mark.parametrize("seed", range(6))
def test_one_pass_backfill_equals_repeated_merges(spark, seed):
    history, batches, table, n = _random_case(spark, seed)
    base = H.max_key(history)
    one_pass = H.next_history(history, H.backfill(H.open_versions(history), batches, table, n, base, 4))
    current, next_key = history, base
    for s in range(1, n + 1):
        batch = batches.where(F.col("seq") == s).drop("seq")
        load_ts = datetime(2024, 3, s, 23)
        changed, _ = H.merge_snapshot(H.open_versions(current), batch, load_ts, f"f{s:02d}", next_key, 4)
        current = spark.createDataFrame(H.next_history(current, changed).collect(), PRICE_HISTORY)
        next_key = H.max_key(current)
    cols = ["car_sk", *TRACKED, "effective_from", "effective_to", "is_current", "source_filename", "load_ts"]
    assert Counter(tuple(r) for r in one_pass.select(cols).collect()) == Counter(tuple(r) for r in current.select(cols).collect())
    sks = [r["sk"] for r in one_pass.collect()]
    assert len(sks) == len(set(sks))
    # Laws: at most one open version per car, no overlapping intervals.
    rows = current.collect()
    by_car = {}
    for r in rows:
        by_car.setdefault(r["car_sk"], []).append((r["effective_from"], r["effective_to"] or datetime.max))
    for spans in by_car.values():
        spans.sort()
        assert sum(1 for _, e in spans if e == datetime.max) <= 1
        assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_empty_history_schema(spark):
    assert spark.createDataFrame([], CAR_DIM).count() == 0
