"""Loads look at their rows often: text is parsed once, and large tables are kept small."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from snaphist.functions.numbers import lenient_money
from snaphist.operators import history as H
from snaphist.operators import snapshots as S
from snaphist.plans import context, history
from snaphist.schemas import PRICE_HISTORY

CARS = "id long, mark string, model string, engine_volume decimal(4,1), year_of_manufacture int, currency string, price string, collected_at timestamp_ntz, name string"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def cars(spark, names, n=8):
    """Made-up snapshots of ``n`` cars each."""
    rows = [(k, "Korvel", "A", None, 2020, "USD", "100.00", datetime(2024, 1, 30), name) for k in range(n) for name in names]
    return spark.createDataFrame(rows, CARS)


def test_faults_are_counted_by_file_where_rows_lie(spark):
    rows = [("a", 1, "USD", 1), ("a", 1, "XXX", None), ("a", 1, "YYY", None), ("a", 2, "XXX", None), ("b", 1, "USD", 1), ("b", None, "USD", 1), ("b", None, "USD", 1)]
    priced = spark.createDataFrame(rows, "source_filename string, id long, currency string, ex_rate int").selectExpr("*", "1.0 price_value", "id is null missing_required")
    files = spark.createDataFrame([("a", None), ("b", None)], "source_filename string, rate_date date")
    found = S.validate_snapshots(priced, F.broadcast(files))
    got = {r["source_filename"]: (r["rows"], r["null_fields"], r["bad_prices"], r["duplicate_ids"], r["missing_rate_codes"], r["accepted"]) for r in found.collect()}
    assert got == {"a": (4, 0, 0, 1, ["XXX", "YYY"], False), "b": (3, 2, 0, 0, [], False)}
    assert not [line for line in plan(found).splitlines() if "ObjectHashAggregate" in line and " id#" in line]


def test_rates_are_looked_up_by_file_and_currency(spark):
    """Made-up rows: one file has a currency without a rate, one a row without a currency."""
    rows = [("a", 1, "USD", "1"), ("a", 2, "USD", "x"), ("a", 3, "XXX", "1"), ("b", 1, "USD", "1"), ("b", 2, None, "1")]
    parsed = spark.createDataFrame(rows, "source_filename string, id long, currency string, price string").select("*", lenient_money(F.col("price")).alias("price_value"), F.col("currency").isNull().alias("missing_required"))
    files = F.broadcast(spark.createDataFrame([(name, date(2024, 1, 30)) for name in "ab"], "source_filename string, rate_date date"))
    rates = F.broadcast(spark.createDataFrame([(date(2024, 1, 30), "USD", 90)], "rate_date date, currency string, ex_rate int"))
    found = S.validate_snapshots(parsed, files, parsed, rates)
    got = {r["source_filename"]: (r["rows"], r["null_fields"], r["bad_prices"], r["duplicate_ids"], r["missing_rate_codes"], r["accepted"]) for r in found.collect()}
    assert got == {"a": (3, 0, 1, 0, ["XXX"], False), "b": (2, 1, 0, 0, [], False)}


def test_versions_are_kept_in_columns(spark):
    """Made-up loads: a car stays, leaves for a load, returns and is repriced."""
    rows = [(1, 7, 10), (2, 7, 10), (4, 7, 10), (5, 7, 11), (3, 8, 5)]
    batches = spark.createDataFrame(rows, "seq int, car_sk long, p int").selectExpr("seq", "car_sk", "cast(p as decimal(14,2)) price_foreign", "'USD' currency_code_foreign", "cast(p as decimal(30,12)) price_rub", "cast(1 as decimal(15,10)) ex_rate")
    found = H.version_table(spark.createDataFrame([], PRICE_HISTORY), batches, 5)
    assert sorted((r["car_sk"], r["start_seq"], r["end_seq"], r["kind"]) for r in found.collect()) == [(7, 1, 2, "new"), (7, 4, 4, "new"), (7, 5, 5, "changed"), (8, 3, 3, "new")]
    assert "FileScan parquet" in plan(found)


def test_only_odd_rouble_prices_are_carried_along(spark):
    """Made-up versions: the rouble price of car 2 is not its price times the rate."""
    at, ten, rate = datetime(2024, 1, 1), Decimal(10), Decimal(90)
    held = [(car, car, ten, "USD", Decimal(rub), rate, at, None, True, "f0", at) for car, rub in ((1, 900), (2, 901))]
    batches = spark.createDataFrame([(1, 1), (1, 2)], "seq int, car_sk long").selectExpr("*", "cast(10 as decimal(14,2)) price_foreign", "'USD' currency_code_foreign", "cast(90 as decimal(15,10)) ex_rate")
    history_ = spark.createDataFrame(held, PRICE_HISTORY)
    runs = H.version_runs(history_, batches, 1)
    assert {(r["car_sk"], r["seq"]): (r["kind"], r["price_rub"]) for r in runs.collect()} == {(1, 0): (None, 900), (1, 1): ("unchanged", 900), (2, 0): (None, 901), (2, 1): ("changed", 900)}
    odd = batches.withColumn("price_rub", F.lit(901).cast("decimal(30,12)"))
    versions = H.version_table(history_, odd, 1).select("car_sk", "start_seq", "v.price_rub").collect()
    assert sorted(map(tuple, versions)) == [(1, 0, 900), (1, 1, 901), (2, 0, 901)]


def test_files_are_listed_once(spark, small, monkeypatch):
    listed, list_files = [], context.R.snapshot_files
    monkeypatch.setattr(context.R, "snapshot_files", lambda rows: listed.append(1) or list_files(rows))
    inp = context.Inputs(spark, small)
    assert inp.landed.count() == inp.files.count() and len(listed) == 1


def test_prices_with_white_space_of_any_kind(spark):
    texts = ["12", "12.5\n", " 12.50", "12 ", "1 2", "", "-", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(lenient_money(F.col("t"))).collect()
    assert [None if r[0] is None else float(r[0]) for r in got] == [12, 12.5, 12.5, 12, None, None, None, None]


def test_keys_are_numbered_by_file_number(spark, small):
    assert "row_number() windowspecdefinition(seq" in plan(history.surrogate_keys(spark, small))
