"""A plain-Python restatement of the snapshot-to-history rules, used to check the Spark
jobs on small tables. It reads rows as dictionaries and applies one snapshot at a time,
exactly as the nightly load would, so it shares no code with the library."""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from datetime import date, timedelta
from decimal import Decimal

MONEY = re.compile(r"^[0-9]+(\.[0-9]{0,2})?$")
COMMA = re.compile(r"^-?[0-9]+(,[0-9]+)?$")
DATE = re.compile(r"^(\d{2})\.(\d{2})\.(\d{4})$")


def money(text):
    if text is None:
        return None
    t = text.strip()
    if not MONEY.match(t):
        return None
    v = Decimal(t)
    return v.quantize(Decimal("0.01")) if abs(v) < Decimal(10) ** 12 else None


def parse_doc(body):
    """(rate_date, {code: rate}) for a good document, else None."""
    text = re.sub(r"^\s*<\?xml[^>]*\?>", "", body)
    try:
        root = ET.fromstring(text)
    except ET.ParseError:
        return None
    if root.tag != "ValCurs":
        return None
    m = DATE.match(root.get("Date") or "")
    if not m:
        return None
    try:
        d = date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
    except ValueError:
        return None
    entries = root.findall("Valute")
    if not entries:
        return None
    rates = {}
    for e in entries:
        code = (e.findtext("CharCode") or "").strip()
        unit = (e.findtext("VunitRate") or "").strip()
        if not code or not COMMA.match(unit):
            return None
        rates[code] = Decimal(unit.replace(",", "."))
    return d, rates


def archive(docs):
    """{rate_date: {code: rate}} from the first good document of each date."""
    best = {}
    for doc in docs:
        parsed = parse_doc(doc["body"])
        if parsed is None:
            continue
        d, rates = parsed
        key = (doc["fetched_at"], doc["doc_id"])
        if d not in best or key < best[d][0]:
            best[d] = (key, rates)
    return {d: v[1] for d, v in best.items()}


def business_day(d: date) -> date:
    return d - timedelta(days=max(d.weekday() - 4, 0))


def priced_files(rows, docs):
    """{file: (collected_at, accepted, {id: tracked values}, attributes by id)}."""
    arch = archive(docs)
    dates = sorted(arch)
    files = {}
    for r in rows:
        files.setdefault(r["source_filename"], []).append(r)
    out = {}
    for name, rs in files.items():
        t = rs[0]["collected_at"]
        wanted = business_day(t.date())
        rate_date = max(d for d in dates if d <= wanted)
        rates = arch[rate_date]
        ids = [r["id"] for r in rs]
        ok = len(ids) == len(set(ids))
        batch, attrs = {}, {}
        for r in rs:
            if any(r[c] is None for c in ("id", "mark", "model", "engine_volume", "year_of_manufacture", "currency")):
                ok = False
                continue
            p = money(r["price"])
            rate = rates.get(r["currency"])
            if p is None or rate is None:
                ok = False
                continue
            batch[r["id"]] = (p, r["currency"], rate, p * rate)
            attrs[r["id"]] = (r["mark"], r["model"], str(r["engine_volume"]), r["year_of_manufacture"], t)
        out[name] = (t, ok, batch, attrs)
    return out


def apply_snapshots(history, files):
    """Apply accepted snapshots in name order; returns the final list of versions."""
    versions = [dict(v) for v in history]
    open_by_car = {}
    for v in versions:
        if v["effective_to"] is None:
            open_by_car.setdefault(v["car_sk"], []).append(v)
    for name in sorted(files):
        t, ok, batch, _ = files[name]
        if not ok:
            continue
        for car, vs in list(open_by_car.items()):
            keep = []
            for v in vs:
                new = batch.get(car)
                same = new is not None and (v["price_foreign"], v["currency_code_foreign"], v["ex_rate"], v["price_rub"]) == new
                if same:
                    keep.append(v)
                else:
                    v["effective_to"] = t
                    v["is_current"] = False
            if keep:
                open_by_car[car] = keep
            else:
                del open_by_car[car]
        for car, new in batch.items():
            if car in open_by_car:
                continue
            v = {
                "car_sk": car,
                "price_foreign": new[0],
                "currency_code_foreign": new[1],
                "ex_rate": new[2],
                "price_rub": new[3],
                "effective_from": t,
                "effective_to": None,
                "is_current": True,
                "source_filename": name,
                "load_ts": t,
            }
            versions.append(v)
            open_by_car[car] = [v]
    return versions


def version_key(v):
    """A version without its surrogate key, with decimals normalised."""
    def norm(x):
        return x.normalize() if isinstance(x, Decimal) else x

    return (
        v["car_sk"],
        norm(v["price_foreign"]),
        v["currency_code_foreign"],
        norm(v["ex_rate"]),
        norm(v["price_rub"]),
        v["effective_from"],
        v["effective_to"],
        v["is_current"],
        v["source_filename"],
        v["load_ts"],
    )


def dimension(dim_rows, files):
    dim = {r["car_sk"]: (r["mark"], r["model"], r["engine_volume"], r["year_of_manufacture"], r["last_modified"]) for r in dim_rows}
    for name in sorted(files):
        _, ok, _, attrs = files[name]
        if not ok:
            continue
        for car, a in attrs.items():
            dim.setdefault(car, a)
    return dim

