"""More queries checked against plain-Python versions on the smallest tables."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from snaphist.plans import history, reports
from tests import bruteforce as B


@pytest.fixture(scope="module")
def docs(spark, small):
    return [r.asDict() for r in spark.read.parquet(f"{small}/rate_documents.parquet").collect()]


def test_stale_guard_replays_arrival_order(spark, small, docs):
    rows = [r.asDict() for r in spark.read.parquet(f"{small}/car_snapshot_rows.parquet").collect()]
    versions = [r.asDict() for r in spark.read.parquet(f"{small}/price_history.parquet").collect()]
    files, landed = B.priced_files(rows, docs), {r["source_filename"]: r["landed_at"] for r in rows}
    want = {}
    for i, name in enumerate(sorted(files, key=lambda n: (landed[n], n)), start=1):
        guard = max(v["source_filename"] for v in versions)
        want[name] = (i, name < guard, guard)
        if name >= guard:
            versions = B.apply_snapshots(versions, {name: files[name]})
    got = {r["source_filename"]: (r["arrival"], r["stale"], r["guard_name"]) for r in history.stale_snapshot_guard(spark, small).collect()}
    assert got == want


def test_rollup_equals_single_levels(spark, small):
    roll = reports.price_dynamics_rollup(spark, small).collect()
    for level, fn, keys in (
        ("mark", reports.price_dynamics_by_mark, ("mark",)),
        ("model", reports.price_dynamics_by_model, ("mark", "model")),
        ("year", reports.price_dynamics_by_year, ("year_of_manufacture",)),
    ):
        want = {tuple(r[k] for k in (*keys, "month", "versions", "avg_price", "min_price", "max_price", "price_range")) for r in fn(spark, small).collect()}
        got = {tuple(r[k] for k in (*keys, "month", "versions", "avg_price", "min_price", "max_price", "price_range")) for r in roll if r["level"] == level}
        assert got == want
    totals = [r for r in roll if r["level"] == "all"]
    assert sum(r["versions"] for r in totals) == reports.star_join(spark, small).count()


def test_top_movers_and_time_weighted(spark, small):
    report = reports.monthly_price_dynamics(spark, small).collect()
    by_month = defaultdict(list)
    for r in report:
        by_month[r["month"]].append(r)
    want = {}
    for m, rs in by_month.items():
        for rank, r in enumerate(sorted(rs, key=lambda r: (-r["price_range"], r["car_sk"]))[:10], start=1):
            want[(m, rank)] = r["car_sk"]
    got = {(r["month"], r["rank"]): r["car_sk"] for r in reports.top_price_movers(spark, small).collect()}
    assert got == want

    until = datetime(2024, 1, 1)
    cov, pw = defaultdict(int), defaultdict(float)
    for v in spark.read.parquet(f"{small}/price_history.parquet").collect():
        s, e = v["effective_from"], v["effective_to"] or until
        m = s.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
        while m < e:
            nxt = (m.replace(day=28) + timedelta(days=4)).replace(day=1)
            a, b = max(s, m), min(e, nxt)
            if b > a:
                us = (b - a) // timedelta(microseconds=1)
                cov[(v["car_sk"], m)] += us
                pw[(v["car_sk"], m)] += float(v["price_rub"]) * us
            m = nxt
    got = {(r["car_sk"], r["month"]): (r["covered_seconds"], r["weighted_price"]) for r in reports.time_weighted_monthly_price(spark, small).collect()}
    assert got.keys() == cov.keys()
    for k, us in cov.items():
        assert got[k][0] == int(Decimal(us / 1_000_000).to_integral_value(rounding="ROUND_HALF_UP")) or abs(got[k][0] - us / 1e6) <= 0.5
        assert math.isclose(got[k][1], pw[k] / us, rel_tol=1e-12)
