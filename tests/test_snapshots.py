"""Snapshot queries checked against plain-Python versions on the smallest tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from snaphist.plans import snapshots as P
from tests import bruteforce as B


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return str(data_dir / request.param)


@pytest.fixture(scope="module")
def rows(spark, folder):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/car_snapshot_rows.parquet").collect()]


def per_file(rows):
    files = defaultdict(dict)
    for r in rows:
        p = B.money(r["price"])
        cur = files[r["source_filename"]].get(r["id"])
        cand = (p is None, p, r["currency"] is None, r["currency"])
        if cur is None or cand < cur:
            files[r["source_filename"]][r["id"]] = cand
    return files


def test_snapshot_diff(spark, folder, rows):
    files = per_file(rows)
    names = sorted(files)
    want = set()
    for prev, cur in zip(names, names[1:]):
        a, b = files[prev], files[cur]
        for i in b.keys() - a.keys():
            want.add((cur, i, "added", None, b[i][1]))
        for i in a.keys() - b.keys():
            want.add((cur, i, "removed", a[i][1], None))
        for i in a.keys() & b.keys():
            if (a[i][1], a[i][3]) != (b[i][1], b[i][3]):
                want.add((cur, i, "repriced", a[i][1], b[i][1]))
    got = {tuple(r) for r in P.snapshot_diff(spark, folder).collect()}
    assert got == want


def test_car_lifecycle(spark, folder, rows):
    names = sorted({r["source_filename"] for r in rows})
    seq = {n: i for i, n in enumerate(names)}
    t = {r["source_filename"]: r["collected_at"] for r in rows}
    seen = defaultdict(dict)
    for r in rows:
        p = B.money(r["price"])
        old = seen[r["id"]].get(r["source_filename"], "absent")
        seen[r["id"]][r["source_filename"]] = p if old == "absent" else (min(x for x in (old, p) if x is not None) if (old, p) != (None, None) else None)
    want = {}
    for car, fs in seen.items():
        order = sorted(fs, key=seq.get)
        returns = sum(1 for a, b in zip(order, order[1:]) if seq[b] - seq[a] > 1)
        prices = [fs[f] for f in order if fs[f] is not None]
        changes = sum(1 for a, b in zip(prices, prices[1:]) if a != b)
        want[car] = (t[order[0]], t[order[-1]], len(order), returns, changes)
    got = {r["id"]: (r["first_seen"], r["last_seen"], r["files_present"], r["returns"], r["price_changes"]) for r in P.car_lifecycle(spark, folder).collect()}
    assert got == want


def test_validation_counts(spark, folder, rows):
    got = {r["source_filename"]: r for r in P.snapshot_validation(spark, folder).collect()}
    by_file = defaultdict(list)
    for r in rows:
        by_file[r["source_filename"]].append(r)
    for name, rs in by_file.items():
        g = got[name]
        assert g["rows"] == len(rs)
        assert g["null_fields"] == sum(1 for r in rs if any(r[c] is None for c in ("id", "mark", "model", "engine_volume", "year_of_manufacture", "currency")))
        assert g["bad_prices"] == sum(1 for r in rs if B.money(r["price"]) is None)
        counts = Counter(r["id"] for r in rs if r["id"] is not None)
        assert g["duplicate_ids"] == sum(1 for c in counts.values() if c > 1)
        assert g["accepted"] == (g["null_fields"] == g["bad_prices"] == g["duplicate_ids"] == 0 and not g["missing_rate_codes"])


def test_approximate_figures_within_tolerance(spark, folder, rows):
    exact = defaultdict(set)
    for r in rows:
        if r["mark"] is not None:
            exact[(r["mark"], r["collected_at"].replace(day=1, hour=0, minute=0, second=0, microsecond=0))].add(r["id"])
    got = {(r["mark"], r["month"]): r["cars"] for r in P.approx_distinct_cars_monthly(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for k, ids in exact.items():
        n = len(ids)
        assert (got[k] == n) if n <= 100 else abs(got[k] - n) <= 0.05 * n
    total = len(rows)
    marks = Counter(r["mark"] for r in rows if r["mark"] is not None)
    hot = {r["mark"]: r["share"] for r in P.approx_hot_marks(spark, folder).collect()}
    for m, c in marks.items():
        if c / total >= 0.05:
            assert abs(hot[m] - c / total) <= 0.005
        if c / total < 0.04:
            assert m not in hot
