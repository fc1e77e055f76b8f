"""The backfill, rebuild and nightly load checked against a plain-Python replay of the
same snapshots on the smallest tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from snaphist.plans import history as P
from tests import bruteforce as B


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module")
def replay(spark, small):
    rows = _rows(spark.read.parquet(f"{small}/car_snapshot_rows.parquet"))
    docs = _rows(spark.read.parquet(f"{small}/rate_documents.parquet"))
    hist = _rows(spark.read.parquet(f"{small}/price_history.parquet"))
    dim = _rows(spark.read.parquet(f"{small}/car_dim.parquet"))
    files = B.priced_files(rows, docs)
    return {"files": files, "hist": hist, "dim": dim}


def test_backfill_equals_replay(spark, small, replay):
    got = _rows(P.history_backfill(spark, small))
    want = B.apply_snapshots(replay["hist"], replay["files"])
    assert Counter(B.version_key(v) for v in got) == Counter(B.version_key(v) for v in want)
    sks = [v["sk"] for v in got]
    assert len(sks) == len(set(sks))
    old_max = max(v["sk"] for v in replay["hist"])
    new = sorted((v for v in got if v["sk"] > old_max), key=lambda v: v["sk"])
    assert len(new) == len(got) - len(replay["hist"])
    names = [v["source_filename"] for v in new]
    assert names == sorted(names), "new keys increase with load order"


def test_rebuild_equals_replay_from_empty(spark, small, replay):
    got = _rows(P.history_rebuild(spark, small))
    want = B.apply_snapshots([], replay["files"])
    assert Counter(B.version_key(v) for v in got) == Counter(B.version_key(v) for v in want)


def test_dimension_upsert_keeps_first_seen(spark, small, replay):
    got = {r["car_sk"]: (r["mark"], r["model"], r["engine_volume"], r["year_of_manufacture"], r["last_modified"]) for r in _rows(P.dimension_upsert(spark, small))}
    assert got == B.dimension(replay["dim"], replay["files"])


def test_reconcile_is_empty(spark, small):
    assert P.open_versions_reconcile(spark, small).count() == 0


def test_load_counts_add_up(spark, small, replay):
    counts = _rows(P.load_counts(spark, small))
    by_file = {}
    for r in counts:
        by_file.setdefault(r["source_filename"], {})[r["change_type"]] = r["cars"]
    accepted = {n for n, f in replay["files"].items() if f[1]}
    assert set(by_file) == accepted
    for name, c in by_file.items():
        assert c.get("new", 0) + c.get("changed", 0) + c.get("unchanged", 0) == len(replay["files"][name][2])
        assert all(v > 0 for v in c.values())


def test_nightly_load_of_newest_file(spark, small, replay):
    got = _rows(P.warehouse_load(spark, small))
    files = replay["files"]
    newest = max(
        spark.read.parquet(f"{small}/car_snapshot_rows.parquet")
        .groupBy("source_filename").agg(F.min("landed_at").alias("l")).collect(),
        key=lambda r: (r["l"], [-ord(c) for c in r["source_filename"]]),
    )["source_filename"]
    want = B.apply_snapshots(replay["hist"], {newest: files[newest]})
    assert Counter(B.version_key(v) for v in got) == Counter(B.version_key(v) for v in want)


def test_backfilled_report_equals_report_over_replay(spark, small, replay):
    from decimal import ROUND_HALF_UP, Decimal

    from snaphist.plans.reports import backfilled_price_dynamics

    versions = B.apply_snapshots(replay["hist"], replay["files"])
    dim = B.dimension(replay["dim"], replay["files"])
    groups = {}
    for v in versions:
        if v["car_sk"] in dim:
            m = v["effective_from"].replace(day=1, hour=0, minute=0, second=0, microsecond=0)
            groups.setdefault((v["car_sk"], m), []).append(v["price_rub"])
    want = {
        k: ((sum(p) / len(p)).quantize(Decimal("1e-16"), rounding=ROUND_HALF_UP), min(p), max(p))
        for k, p in groups.items()
    }
    got = {(r["car_sk"], r["month"]): (r["avg_price"], r["min_price"], r["max_price"]) for r in backfilled_price_dynamics(spark, small).collect()}
    assert got == want
