"""Operational-table changes checked against a plain-Python day-by-day replay."""

from __future__ import annotations

import pytest

from snaphist.plans import listings as P


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return str(data_dir / request.param)


def replay(table, changes):
    cars = {r["id"]: r.asDict() for r in table}
    seen, by_day = set(), {}
    for c in sorted(changes, key=lambda c: c["change_id"]):
        if c["change_id"] in seen:
            continue
        seen.add(c["change_id"])
        by_day.setdefault(c["change_date"], []).append(c)
    inserted = []
    for day in sorted(by_day):
        ch = by_day[day]
        for c in ch:
            if c["op"] == "delete":
                cars.pop(c["car_id"], None)
        last = {}
        for c in ch:
            if c["op"] == "update" and c["car_id"] in cars:
                if c["car_id"] not in last or c["change_id"] > last[c["car_id"]]["change_id"]:
                    last[c["car_id"]] = c
        for car, c in last.items():
            cars[car]["price"] = c["price"]
        for c in ch:
            if c["op"] == "insert":
                inserted.append(tuple(c[k] for k in ("mark", "model", "engine_volume", "year_of_manufacture", "currency", "price")))
    kept = [tuple(r[k] for k in ("mark", "model", "engine_volume", "year_of_manufacture", "currency", "price")) for r in cars.values()]
    return sorted(kept + inserted, key=repr), {r for r in cars}


def test_apply_daily_changes_equals_replay(spark, folder):
    table = spark.read.parquet(f"{folder}/car_listings.parquet").collect()
    changes = spark.read.parquet(f"{folder}/listing_changes.parquet").collect()
    want, kept_ids = replay(table, changes)
    got_rows = P.apply_daily_changes(spark, folder).collect()
    got = sorted((tuple(r[k] for k in ("mark", "model", "engine_volume", "year_of_manufacture", "currency", "price")) for r in got_rows), key=repr)
    assert got == want
    ids = [r["id"] for r in got_rows]
    assert len(ids) == len(set(ids))
    old_max = max(r["id"] for r in table)
    assert all(i in kept_ids or i > old_max for i in ids)


def test_sample_is_exact_and_reproducible(spark, folder):
    a = P.sample_exact(spark, folder, n=10, seed=7).collect()
    b = P.sample_exact(spark, folder, n=10, seed=7).collect()
    c = P.sample_exact(spark, folder, n=10, seed=8).collect()
    assert len(a) == 10 and len({r["model_id"] for r in a}) == 10
    assert sorted(a) == sorted(b)
    assert sorted(a) != sorted(c)
    total = spark.read.parquet(f"{folder}/car_catalog.parquet").count()
    assert P.sample_exact(spark, folder, n=total + 5, seed=1).count() == total
