"""Rate documents: parsing, whole-document validation, last-entry-wins, the dated
archive and the as-of fallback. The documents below are made up for the test."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from snaphist.operators import rates as R
from snaphist.schemas import RATE_DOCUMENTS


def doc(d, entries, root="ValCurs", decl=True):
    head = '<?xml version="1.0" encoding="windows-1251"?>\n' if decl else ""
    body = "".join(
        f"<Valute ID='X{i}'><NumCode>{n}</NumCode><CharCode>{c}</CharCode><Nominal>{nom}</Nominal><Name>Валюта {c}</Name><Value>{v}</Value>"
        + (f"<VunitRate>{u}</VunitRate>" if u is not None else "")
        + "</Valute>"
        for i, (n, c, nom, v, u) in enumerate(entries)
    )
    return f'{head}<{root} Date="{d}" name="test">{body}</{root}>'


USD = ("840", "USD", "1", "90,0000", "90")
EUR = ("978", "EUR", "1", "98,5", "98,5")
JPY = ("392", "JPY", "100", "60,0000", "0,6")
AUD = ("036", "AUD", "1", "60,1", "60,1")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (1, date(2024, 1, 29), datetime(2024, 1, 29, 23), doc("29.01.2024", [USD, EUR, JPY, AUD])),
        (2, date(2024, 1, 30), datetime(2024, 1, 30, 23), doc("30.01.2024", [USD, EUR, ("978", "EUR", "1", "99", "99,25")])),
        (3, date(2024, 1, 31), datetime(2024, 1, 31, 23), doc("31.01.2024", [USD, EUR])[:-40]),  # truncated
        (4, date(2024, 2, 1), datetime(2024, 2, 1, 23), doc("01.02.2024", [])),
        (5, date(2024, 2, 2), datetime(2024, 2, 2, 23), doc("02.02.2024", [USD, ("978", "EUR", "1", "98", None)])),
        (6, date(2024, 2, 5), datetime(2024, 2, 5, 23), doc("05.02.2024", [USD, ("978", "EUR", "1", "98", "н/д")])),
        (7, date(2024, 2, 6), datetime(2024, 2, 6, 23), doc("06.02.2024", [USD], root="Other")),
        (8, date(2024, 2, 7), datetime(2024, 2, 7, 23), doc("2024-02-07", [USD])),
        (9, date(2024, 2, 8), datetime(2024, 2, 8, 23), doc("08.02.2024", [USD, ("000", "", "1", "1", "1")])),
        # fetched twice: the first good fetch wins, the later one with another rate is ignored
        (10, date(2024, 2, 9), datetime(2024, 2, 9, 23), doc("09.02.2024", [USD, JPY])),
        (11, date(2024, 2, 9), datetime(2024, 2, 10, 1), doc("09.02.2024", [("840", "USD", "1", "91", "91"), JPY])),
    ]
    return spark.createDataFrame(rows, RATE_DOCUMENTS)


def test_validation_reasons(docs):
    v = {r["doc_id"]: (r["good"], r["reason"], r["n_entries"]) for r in R.validate_documents(R.parse_documents(docs)).collect()}
    assert v[1] == (True, None, 4)
    assert v[2] == (True, None, 3)
    assert v[3][:2] == (False, "malformed")
    assert v[4] == (False, "empty", 0)
    assert v[5][:2] == (False, "bad_rate")
    assert v[6][:2] == (False, "bad_rate")
    assert v[7][:2] == (False, "malformed")
    assert v[8][:2] == (False, "malformed")
    assert v[9][:2] == (False, "missing_code")


def test_entries_keep_codes_and_names(docs):
    e = R.document_entries(R.parse_documents(docs)).where("doc_id = 1").orderBy("pos").collect()
    assert [r["char_code"] for r in e] == ["USD", "EUR", "JPY", "AUD"]
    assert e[3]["num_code"] == "036" and e[2]["nominal"] == 100
    assert e[0]["name"] == "Валюта USD"
    assert e[2]["unit_rate"] == Decimal("0.6") and e[2]["value"] == Decimal("60")


def test_archive_keeps_first_good_document_and_last_entry(docs):
    a = {(r["rate_date"], r["currency"]): (r["ex_rate"], r["doc_id"]) for r in R.build_rate_archive(docs).collect()}
    assert a[(date(2024, 1, 30), "EUR")] == (Decimal("99.25"), 2)
    assert a[(date(2024, 2, 9), "USD")] == (Decimal("90"), 10)
    assert {d for d, _ in a} == {date(2024, 1, 29), date(2024, 1, 30), date(2024, 2, 9)}


def test_fallback_uses_last_good_whole_document(spark, docs):
    archive = R.build_rate_archive(docs)
    files = spark.createDataFrame(
        [("a", datetime(2024, 2, 3, 23)), ("b", datetime(2024, 1, 30, 23)), ("c", datetime(2024, 2, 11, 23))],
        "source_filename string, collected_at timestamp_ntz",
    )
    got = {r["source_filename"]: (r["wanted_date"], r["rate_date"], r["age_days"]) for r in R.choose_rate_dates(files, archive).collect()}
    assert got["a"] == (date(2024, 2, 2), date(2024, 1, 30), 3)
    assert got["b"] == (date(2024, 1, 30), date(2024, 1, 30), 0)
    assert got["c"] == (date(2024, 2, 9), date(2024, 2, 9), 0)
    with pytest.raises(Exception, match="older than allowed"):
        R.choose_rate_dates(files, archive, max_age_days=2).collect()
    early = spark.createDataFrame([("z", datetime(2024, 1, 1, 23))], "source_filename string, collected_at timestamp_ntz")
    with pytest.raises(Exception, match="no good rate document"):
        R.choose_rate_dates(early, archive).collect()


def test_lookup_and_exact_conversion(spark, docs):
    archive = R.build_rate_archive(docs)
    rows = spark.createDataFrame(
        [("a", 1, "JPY", " 30000.00"), ("a", 2, "XTS", "5"), ("a", 3, None, "5"), ("a", 4, "USD", "n/a")],
        "source_filename string, id long, currency string, price string",
    )
    fr = spark.createDataFrame([("a", date(2024, 1, 29))], "source_filename string, rate_date date")
    got = {r["id"]: (r["ex_rate"], r["rub"]) for r in R.convert(R.attach_rates(rows, fr, archive)).collect()}
    assert got[1] == (Decimal("0.6000000000"), Decimal("18000.000000000000"))
    assert got[2] == (None, None) and got[3] == (None, None)
    assert got[4][0] == Decimal("90.0000000000") and got[4][1] is None


def test_usd_rule_of_first_version(spark, docs):
    archive = R.build_rate_archive(docs)
    got = {r["rate_date"]: r["usd_rate"] for r in R.usd_rates(docs, archive).collect()}
    assert got[date(2024, 1, 29)] == Decimal("90.0000000000")
