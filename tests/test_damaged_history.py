"""Histories in which one car has several open versions: a load leaves at most one open.
The versions are made up for the test."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from snaphist.operators import history as H
from snaphist.operators.checks import overlaps
from snaphist.schemas import PRICE_HISTORY

OLD, LOAD = datetime(2024, 1, 1, 23), datetime(2024, 2, 1, 23)
FILE = "cars-2024-02-01 23:00:00.000000.csv"


def version(sk, car, price, start=OLD, end=None):
    return (sk, car, Decimal(price), "USD", Decimal(90), Decimal(price) * 90, start, end, end is None, "old", start)


def table(spark, rows):
    names = ["sk", "car_sk", "price_foreign", "currency_code_foreign", "ex_rate", "price_rub", "effective_from", "effective_to", "is_current", "source_filename", "load_ts"]
    return spark.createDataFrame([tuple(dict(zip(names, r, strict=True))[c] for c in PRICE_HISTORY.fieldNames()) for r in rows], PRICE_HISTORY)


def test_one_version_per_car_stays_open(spark):
    # Car 1: two equal versions; 2: one of two equals; 3: none does; 4: gone.
    hist = table(spark, [version(1, 1, 10), version(2, 1, 10), version(3, 2, 5), version(4, 2, 20), version(5, 3, 1), version(6, 3, 2), version(7, 4, 1), version(8, 4, 1)])
    batch = table(spark, [version(0, 1, 10), version(0, 2, 20), version(0, 3, 30)]).select("car_sk", *H.TRACKED)
    merged, _ = H.merge_snapshot(hist, batch, LOAD, FILE, 8, 4)
    loads = spark.createDataFrame([(1, FILE, LOAD)], "seq int, source_filename string, load_ts timestamp_ntz")
    filled = H.backfill(hist, batch.selectExpr("1 as seq", "*"), loads, 1, 8, 4)
    for result in (merged, filled):
        got = result.collect()
        assert {(r["car_sk"], r["sk"]) for r in got if r["effective_to"] is None} == {(1, 1), (2, 4), (3, 9)}
        assert {r["sk"]: r["effective_to"] for r in got if r["effective_to"]} == dict.fromkeys([2, 3, 5, 6, 7, 8], LOAD)


def test_empty_interval_overlaps_nothing(spark):
    middle = datetime(2024, 1, 15)
    assert overlaps(table(spark, [version(1, 1, 1, OLD, LOAD), version(2, 1, 1, middle, middle)])).count() == 0
