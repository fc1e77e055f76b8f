"""Repairs of a history against a plain-Python replay of the same loads."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from snaphist.plans import snapshots
from snaphist.plans.context import Inputs
from snaphist.schemas import RATE_DOCUMENTS
from tests import bruteforce as B

T = [datetime(2024, 1, day, 23) for day in range(1, 9)]
BODY = '<ValCurs Date="01.01.2024"><Valute><NumCode>840</NumCode><CharCode>USD</CharCode><Nominal>1</Nominal><Name>D</Name><Value>90</Value><VunitRate>90</VunitRate></Valute></ValCurs>'
#: Prices by day and car. Day 3 (index 2) repeats day 2, so loading it opens no version.
PRICES = [{1: 10, 2: 20}, {1: 11, 2: 20}, {1: 11, 2: 20}, {1: 11, 3: 30}, {1: 12, 2: 21, 3: 30}, {2: 21}, {1: 12, 2: 21, 4: 5}, {1: 12, 2: 22, 4: 5}]
#: Days in the order in which their files land: some come after later ones.
LANDING = [0, 2, 1, 4, 3, 7, 5, 6]


def name(t):
    return f"cars-{t:%Y-%m-%d %H:%M:%S.%f}.csv"


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """(rows in landing order, one list per file; path of the rate documents), made up here."""
    rates = str(tmp_path_factory.mktemp("rates") / "documents")
    spark.createDataFrame([(1, T[0].date(), T[0], BODY)], RATE_DOCUMENTS).write.parquet(rates)
    files = []
    for k, day in enumerate(LANDING):
        files.append([(name(T[day]), car, "M", "X", Decimal("2.0"), 2020, "USD", str(price), T[day], datetime(2024, 2, 1, k)) for car, price in PRICES[day].items()])
    return files, rates


def replay(days):
    files = {name(T[d]): (T[d], True, {car: (Decimal(p), "USD", Decimal(90), Decimal(90 * p)) for car, p in PRICES[d].items()}, {}) for d in days}
    history = []
    for d in days:  # in the order given, not by name
        history = B.apply_snapshots(history, {name(T[d]): files[name(T[d])]})
    return history


def keys(rows):
    return Counter(B.version_key(v if isinstance(v, dict) else v.asDict()) for v in rows)


def expected_loads():
    """Days loaded one by one: refused are those older than the newest file that opened a version."""
    loaded, guard = [], ""
    for day in LANDING:
        if name(T[day]) >= guard:
            loaded.append(day)
            guard = max(v["source_filename"] for v in replay(loaded))
    return loaded


def tables(spark, small):
    return {t: [r.asDict() for r in spark.read.parquet(f"{small}/{t}.parquet").collect()] for t in ("car_snapshot_rows", "rate_documents", "price_history")}


def faults_of(rows, docs):
    """Each row's faults, in the order of ``rows``."""
    archive = B.archive(docs)
    ids = Counter((r["source_filename"], r["id"]) for r in rows)
    out = []
    for r in rows:
        rates = archive[max(d for d in archive if d <= B.business_day(r["collected_at"].date()))]
        found = {
            "null_field": any(r[c] is None for c in ("mark", "model", "engine_volume", "year_of_manufacture", "currency")),
            "bad_price": B.money(r["price"]) is None,
            "missing_rate": r["currency"] is not None and r["currency"] not in rates,
            "duplicate_id": ids[r["source_filename"], r["id"]] > 1,
        }
        out.append(tuple(sorted(k for k, v in found.items() if v)))
    return out


def test_quarantine_names_the_faults_of_rows_and_files(spark, small):
    data = tables(spark, small)
    rows, by_file = data["car_snapshot_rows"], {}
    faults = faults_of(rows, data["rate_documents"])
    for r, found in zip(rows, faults, strict=True):
        by_file.setdefault(r["source_filename"], set()).update(found)
    columns = snapshots.QUARANTINED
    want = Counter((*(r[c] for c in columns), tuple(sorted(by_file[r["source_filename"]])), found) for r, found in zip(rows, faults, strict=True) if by_file[r["source_filename"]])
    got = Counter((*(r[c] for c in columns), tuple(r["file_reasons"]), tuple(r["row_reasons"])) for r in snapshots.quarantine_report(spark, small).collect())
    assert got == want and want
