"""The single steps of a load, and figures drawn from them, against plain Python on the smallest
tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from snaphist.plans import history, snapshots
from tests import bruteforce as B


@pytest.fixture(scope="module")
def data(spark, small):
    found = {t: [r.asDict() for r in spark.read.parquet(f"{small}/{t}.parquet").collect()] for t in ("car_snapshot_rows", "rate_documents", "price_history")}
    found["files"] = B.priced_files(found["car_snapshot_rows"], found["rate_documents"])
    found["open"] = {v["car_sk"]: v for v in found["price_history"] if v["effective_to"] is None}
    return found


def tracked(v):
    return v["price_foreign"], v["currency_code_foreign"], v["ex_rate"], v["price_rub"]


def test_first_snapshot_beside_the_open_versions(spark, small, data):
    t, _, batch, _ = data["files"][min(data["files"])]
    changed = {c: v for c, v in data["open"].items() if c in batch and tracked(v) != batch[c]}
    assert {r["sk"]: (r["car_sk"], tracked(r)) for r in history.changed_keys(spark, small).collect()} == {v["sk"]: (c, batch[c]) for c, v in changed.items()}
    closed = [{**v, "effective_to": t, "is_current": False} for v in changed.values()]
    assert Counter((r["sk"], B.version_key(r.asDict())) for r in history.close_changed(spark, small).collect()) == Counter((v["sk"], B.version_key(v)) for v in closed)
    known = {v["car_sk"] for v in data["price_history"]}
    kind = lambda c: "changed" if c in data["open"] else "returning" if c in known else "new"
    want = {c: (v, kind(c)) for c, v in batch.items() if c not in data["open"] or c in changed}
    assert {r["car_sk"]: (tracked(r), r["change_type"]) for r in history.new_versions(spark, small).collect()} == want


def test_cars_missing_from_the_last_snapshot(spark, small, data):
    last = max(r["source_filename"] for r in data["car_snapshot_rows"])
    rows = [r for r in data["car_snapshot_rows"] if r["source_filename"] == last]
    gone = [{**v, "effective_to": rows[0]["collected_at"], "is_current": False} for c, v in data["open"].items() if c not in {r["id"] for r in rows}]
    assert {(r["sk"], r["car_sk"]) for r in history.removed_keys(spark, small).collect()} == {(v["sk"], v["car_sk"]) for v in gone}
    assert Counter(B.version_key(r.asDict()) for r in history.close_removed(spark, small).collect()) == Counter(map(B.version_key, gone))


def test_surrogate_keys_rise_with_the_file(spark, small, data):
    got = sorted(history.surrogate_keys(spark, small).collect(), key=lambda r: r["sk"])
    assert {(r["source_filename"], r["id"]) for r in got} == {(r["source_filename"], r["id"]) for r in data["car_snapshot_rows"]}
    assert len({r["sk"] for r in got}) == len(got) == len({(r["source_filename"], r["id"]) for r in got})
    assert got[0]["sk"] > max(v["sk"] for v in data["price_history"])
    assert [r["source_filename"] for r in got] == sorted(r["source_filename"] for r in got)


def test_versions_that_only_a_rate_opened(spark, small, data):
    versions = B.apply_snapshots(data["price_history"], data["files"])
    ended, want = {(v["car_sk"], v["effective_to"]): v for v in versions if v["effective_to"]}, defaultdict(lambda: [0, 0])
    for v in versions:
        old = ended.get((v["car_sk"], v["effective_from"]))
        if old and v["source_filename"] in data["files"]:
            month = want[v["effective_from"].replace(day=1, hour=0, minute=0, second=0, microsecond=0)]
            month[0] += 1
            month[1] += tracked(old)[:2] == tracked(v)[:2]
    assert {r["month"]: [r["replaced"], r["rate_only"]] for r in history.rate_only_versions(spark, small).collect()} == want


def test_currency_exposure_adds_up_accepted_cars(spark, small, data):
    want = defaultdict(lambda: (0, 0, 0))
    for name, (_, accepted, batch, _) in data["files"].items():
        for price, currency, _, rub in batch.values() if accepted else ():
            n, foreign, total = want[name, currency]
            want[name, currency] = (n + 1, foreign + price, total + rub)
    assert {(r["source_filename"], r["currency"]): (r["cars"], r["foreign_total"], r["rub_total"]) for r in snapshots.currency_exposure(spark, small).collect()} == want
