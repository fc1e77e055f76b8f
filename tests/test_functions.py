"""Column functions on small rows built here, including odd ones."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from snaphist.functions.dates import business_date, document_date, folder_name, iso_weekday, month_start, name_time, request_text, snapshot_name
from snaphist.functions.numbers import comma_decimal, lenient_money


def test_business_date_rolls_weekends_back_to_friday(spark):
    days = [date(2024, 1, 22) + timedelta(days=i) for i in range(14)] + [None]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = {r["d"]: (r["w"], r["b"]) for r in df.select("d", iso_weekday(F.col("d")).alias("w"), business_date(F.col("d")).alias("b")).collect()}
    assert got[date(2024, 1, 27)] == (6, date(2024, 1, 26))
    assert got[date(2024, 1, 28)] == (7, date(2024, 1, 26))
    assert got[date(2024, 1, 29)] == (1, date(2024, 1, 29))
    assert got[None] == (None, None)
    for d, (w, b) in got.items():
        if d is None:
            continue
        assert b.weekday() < 5 and 0 <= (d - b).days <= 2
        assert w == d.isoweekday()


def test_lenient_money_accepts_only_plain_numbers(spark):
    cases = {
        "12345": Decimal("12345.00"),
        "12345.00": Decimal("12345.00"),
        " 12345.00": Decimal("12345.00"),
        "12345.5\t": Decimal("12345.50"),
        "n/a": None,
        "-": None,
        "": None,
        None: None,
        "1,5": None,
        "12.345": None,
        "-5": None,
        "99999999999999": None,  # does not fit decimal(14,2)
    }
    df = spark.createDataFrame([(k,) for k in cases], "p string")
    got = {r["p"]: r["v"] for r in df.select("p", lenient_money(F.col("p")).alias("v")).collect()}
    assert got == cases


def test_comma_decimal_is_exact(spark):
    cases = {"0,00000001": Decimal("0.00000001"), "110,4195": Decimal("110.4195"), "35": Decimal("35"), " 2,5 ": Decimal("2.5"), "н/д": None, "": None, None: None, "1.5": None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", comma_decimal(F.col("t")).alias("v")).collect()}
    assert {k: (v.normalize() if v is not None else None) for k, v in got.items()} == {k: (v.normalize() if v is not None else None) for k, v in cases.items()}


def test_dates_and_names(spark):
    t = datetime(2024, 1, 31, 23, 0, 0, 123456)
    df = spark.createDataFrame([(t, date(2024, 3, 5), "05.03.2024")], "t timestamp_ntz, d date, s string")
    r = df.select(
        snapshot_name(F.col("t")).alias("name"),
        name_time(snapshot_name(F.col("t"))).alias("back"),
        name_time(F.lit("cars-2024-01-31.csv")).alias("bad"),
        folder_name(F.col("t")).alias("folder"),
        month_start(F.col("t")).alias("m"),
        request_text(F.col("d")).alias("req"),
        document_date(F.col("s")).alias("doc"),
        document_date(F.lit("31.02.2024")).alias("nodate"),
    ).first()
    assert r["name"] == "cars-2024-01-31 23:00:00.123456.csv"
    assert r["back"] == t and r["bad"] is None
    assert r["folder"] == "cars-20240131T230000123456"
    assert r["m"] == datetime(2024, 1, 1)
    assert r["req"] == "05/03/2024" and r["doc"] == date(2024, 3, 5) and r["nodate"] is None
