"""Integrity checks find every planted violation in a small made-up warehouse."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from decimal import Decimal

from snaphist.operators.checks import history_violations
from snaphist.schemas import CAR_DIM, PRICE_HISTORY


def v(sk, car, start, end, current=None, price="1"):
    p = Decimal(price)
    return (sk, car, p, "USD", p, Decimal(1), datetime(2024, 1, start), datetime(2024, 1, end) if end else None, (end is None) if current is None else current, "f", datetime(2024, 1, start))


def test_violations(spark):
    hist = spark.createDataFrame(
        [
            v(1, 1, 1, 5), v(2, 1, 5, None),  # sound
            v(3, 2, 1, 10), v(4, 2, 5, 8), v(5, 2, 7, None),  # overlaps: (3,4), (3,5), (4,5)
            v(6, 3, 1, None), v(7, 3, 2, None),  # two open, overlap
            v(8, 4, 5, 5),  # bad interval
            v(9, 5, 1, None, current=False),  # open mismatch
            v(10, 9, 1, None),  # orphan
            v(10, 6, 1, None),  # repeated sk
        ],
        PRICE_HISTORY,
    )
    dim = spark.createDataFrame([(c, "M", "X", "1.0", 2020, datetime(2024, 1, 1)) for c in (1, 2, 3, 4, 5, 6)] + [(6, "M", None, "1.0", 2020, datetime(2024, 1, 1))], CAR_DIM)
    got = history_violations(hist, dim).collect()
    kinds = Counter(r["kind"] for r in got)
    assert kinds["overlap"] == 4
    assert all(r["rows"] == 2 for r in got if r["kind"] == "overlap")
    assert {(r["ref"], r["sk"]) for r in got if r["kind"] == "overlap"} == {("2", 3), ("2", 4), ("3", 6)}
    assert kinds["two_open"] == 1 and kinds["bad_interval"] == 1 and kinds["open_mismatch"] == 1
    assert {r["sk"] for r in got if r["kind"] == "orphan"} == {10}
    assert {r["ref"] for r in got if r["kind"] == "duplicate_key"} == {"10", "6"}
    assert {r["ref"] for r in got if r["kind"] == "null"} == {"model"}


def test_constraint_check_equals_sql_on_broken_tables(spark, tmp_path):
    import duckdb

    from snaphist.plans.checks import CONSTRAINT_CHECK_SQL, constraint_check
    from snaphist.schemas import CAR_CATALOG, CAR_LISTINGS

    listings = spark.createDataFrame(
        [(1, "A", None, Decimal("1.0"), 2020, "USD", Decimal("1")), (1, "A", "M", None, 2020, "USD", Decimal("2")), (2, "B", "M", Decimal("1.0"), 2020, "USD", Decimal("3"))],
        CAR_LISTINGS,
    )
    dim = spark.createDataFrame([(1, "M", "X", "1.0", 2020, datetime(2024, 1, 1)), (1, "M", "X", "1.0", 2020, datetime(2024, 1, 1))], CAR_DIM)
    catalog = spark.createDataFrame([(5, "A", "M", Decimal("1.0"), None)], CAR_CATALOG)
    hist = spark.createDataFrame([v(1, 1, 1, None), v(1, 1, 2, None)], PRICE_HISTORY)
    for name, df in (("car_listings", listings), ("car_dim", dim), ("car_catalog", catalog), ("price_history", hist)):
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    con = duckdb.connect()
    for name in ("car_listings", "car_dim", "car_catalog", "price_history"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tmp_path}/{name}.parquet/*.parquet')")
    want = sorted(map(tuple, con.execute(CONSTRAINT_CHECK_SQL).fetchall()), key=repr)
    got = sorted((tuple(r) for r in constraint_check(spark, str(tmp_path)).collect()), key=repr)
    assert got == want and len(got) == 6
