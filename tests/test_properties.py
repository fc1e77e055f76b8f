"""Property tests: the lenient money and decimal-comma parsers agree with Python's
Decimal on random text."""

from __future__ import annotations

import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snaphist.functions.numbers import comma_decimal, lenient_money

MONEY_TEXT = st.one_of(
    st.from_regex(r"\A\s{0,2}[0-9]{1,13}(\.[0-9]{0,3})?\s{0,2}\Z", fullmatch=True),
    st.text(alphabet="0123456789.,- na/", max_size=12),
    st.none(),
)


# Unicode White_Space characters, the white space the parsers remove.
WHITE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def money(text):
    if text is None:
        return None
    t = text.strip(WHITE)
    if not re.fullmatch(r"[0-9]+(\.[0-9]{0,2})?", t):
        return None
    v = Decimal(t)
    return v if v < Decimal(10) ** 12 else None


def comma(text):
    if text is None:
        return None
    t = text.strip(WHITE)
    if not re.fullmatch(r"-?[0-9]+(,[0-9]+)?", t):
        return None
    v = Decimal(t.replace(",", "."))
    return v if abs(v) < Decimal(10) ** 5 and -v.as_tuple().exponent <= 10 else "skip"


@settings(max_examples=5, deadline=None)
@given(st.lists(MONEY_TEXT, min_size=1, max_size=60))
def test_lenient_money_matches_decimal(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["v"] for r in df.select(lenient_money(F.col("t")).alias("v")).collect()]
    for t, g in zip(texts, got):
        want = money(t)
        assert (g is None and want is None) or (g is not None and want is not None and g == want)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.from_regex(r"\A-?[0-9]{1,4}(,[0-9]{1,10})?\Z", fullmatch=True) | st.text(max_size=6), min_size=1, max_size=60))
def test_comma_decimal_matches_decimal(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["v"] for r in df.select(comma_decimal(F.col("t")).alias("v")).collect()]
    for t, g in zip(texts, got):
        want = comma(t)
        if want == "skip":
            continue
        assert (g is None and want is None) or (g is not None and want is not None and g == want)
