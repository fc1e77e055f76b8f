"""Fetched documents saved as files decode the same from windows-1251 bytes and from
UTF-8 bytes under a windows-1251 declaration. The document is made up for the test."""

from __future__ import annotations

from decimal import Decimal

from snaphist.operators import rates as R
from snaphist.sources.documents import read_fetched_documents

DOC = (
    '<?xml version="1.0" encoding="windows-1251"?>\n<ValCurs Date="30.01.2024" name="test">'
    "<Valute ID='1'><NumCode>840</NumCode><CharCode>USD</CharCode><Nominal>1</Nominal>"
    "<Name>Доллар США</Name><Value>90,0</Value><VunitRate>90,5</VunitRate></Valute></ValCurs>"
)


def test_both_encodings_give_the_same_entries(spark, tmp_path):
    (tmp_path / "rates-2024-01-30-a.xml").write_bytes(DOC.encode("cp1251"))
    (tmp_path / "rates-2024-01-30-b.xml").write_bytes(DOC.encode("utf-8"))
    docs = read_fetched_documents(spark, str(tmp_path))
    entries = R.document_entries(R.parse_documents(docs)).collect()
    assert len(entries) == 2
    assert {(e["char_code"], e["name"], e["unit_rate"]) for e in entries} == {("USD", "Доллар США", Decimal("90.5"))}
    assert {str(r["request_date"]) for r in docs.collect()} == {"2024-01-30"}
