"""The central bank rate feed: parse XML documents, validate whole documents, keep one
rate per currency and business day, and attach rates to snapshot rows.

A document is a ``ValCurs`` element with a ``Date`` attribute (``dd.MM.yyyy``) and one
``Valute`` child per currency. ``VunitRate`` is roubles per one unit; ``Value`` is per
``Nominal`` units. Numbers use a decimal comma.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaphist.functions.dates import business_date, document_date
from snaphist.functions.numbers import comma_decimal, is_comma_number, lenient_money
from snaphist.operators.common import broadcast_if_small, fail_when
from snaphist.schemas import RATE
from snaphist.sources.tables import spread

# Fixed read schema of a document. Every leaf is text so that codes keep leading zeros
# and bad numbers can be reported instead of silently becoming null.
DOCUMENT_SCHEMA = (
    "_Date string, _name string, "
    "Valute array<struct<_ID: string, NumCode: string, CharCode: string, Nominal: string, "
    "Name: string, Value: string, VunitRate: string>>, "
    "_corrupt_record string"
)
_XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}
# The root element must be ValCurs (after an optional declaration and comments).
_ROOT_PATTERN = r"^\s*(<\?xml[^>]*\?>\s*)?(<!--(?s:.)*?-->\s*)*<ValCurs[\s/>]"


def parse_documents(docs: DataFrame, body: str = "body") -> DataFrame:
    """Parse each document once with ``from_xml`` and a fixed schema.

    Adds ``well_formed`` (parses, root is ValCurs), ``date_text``, ``doc_date`` and
    ``entries`` (the direct ``Valute`` children; empty when none or malformed). Nested
    ``Valute`` elements deeper in the tree are not entries. Parsing is the costly step,
    so the documents are spread over all cores first.
    """
    parsed = spread(docs).withColumn("_doc", F.from_xml(F.col(body), DOCUMENT_SCHEMA, _XML_OPTIONS))
    well_formed = (
        F.col("_doc").isNotNull()
        & F.col("_doc._corrupt_record").isNull()
        & F.coalesce(F.regexp_like(F.col(body), F.lit(_ROOT_PATTERN)), F.lit(False))
    )
    return (
        parsed.withColumn("well_formed", well_formed)
        .withColumn("date_text", F.when(F.col("well_formed"), F.col("_doc._Date")))
        .withColumn("doc_date", document_date(F.col("date_text")))
        .withColumn(
            "entries",
            F.when(F.col("well_formed"), F.coalesce(F.col("_doc.Valute"), F.array())).otherwise(F.array()),
        )
        .drop("_doc", body)
    )


def validate_documents(parsed: DataFrame) -> DataFrame:
    """Classify each parsed document; ``reason`` is the first rule that fails.

    ``malformed`` (not XML with root ValCurs and a dd.MM.yyyy Date), ``empty`` (no
    Valute), ``missing_code`` (a Valute without CharCode), ``bad_rate`` (a VunitRate
    that is absent or not a decimal-comma number). One bad entry spoils the document.
    """
    entries = F.col("entries")
    missing_code = F.exists(entries, lambda e: F.coalesce(F.trim(e["CharCode"]), F.lit("")) == "")
    bad_rate = F.exists(entries, lambda e: ~is_comma_number(e["VunitRate"]))
    reason = (
        F.when(~F.col("well_formed") | F.col("doc_date").isNull(), F.lit("malformed"))
        .when(F.size(entries) == 0, F.lit("empty"))
        .when(missing_code, F.lit("missing_code"))
        .when(bad_rate, F.lit("bad_rate"))
    )
    return (
        parsed.withColumn("reason", reason)
        .withColumn("good", F.col("reason").isNull())
        .withColumn("n_entries", F.when(F.col("reason") == "malformed", F.lit(0)).otherwise(F.size(entries)).cast("int"))
    )


def document_entries(parsed: DataFrame) -> DataFrame:
    """One row per direct Valute child of each well-formed document, with its position."""
    rows = parsed.where("well_formed").select(
        "doc_id", "doc_date", F.posexplode("entries").alias("pos", "e")
    )
    return rows.select(
        "doc_id",
        F.col("pos").cast("int").alias("pos"),
        "doc_date",
        F.col("e.NumCode").alias("num_code"),
        F.col("e.CharCode").alias("char_code"),
        F.col("e.Nominal").try_cast("int").alias("nominal"),
        F.col("e.Name").alias("name"),
        F.col("e.Value").alias("value_text"),
        F.col("e.VunitRate").alias("unit_text"),
        comma_decimal(F.col("e.Value")).alias("value"),
        comma_decimal(F.col("e.VunitRate")).alias("unit_rate"),
    )


def last_entry_per_code(entries: Column) -> Column:
    """Keep, inside one document's entry array, only the last entry of each CharCode.

    Works within the row, so deduplication needs no shuffle.
    """
    return F.filter(
        entries,
        lambda e, i: ~F.exists(
            F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))),
            lambda later: later["CharCode"] == e["CharCode"],
        ),
    )


def dedupe_rates(validated: DataFrame) -> DataFrame:
    """One rate per (good document, currency code), the last entry winning."""
    good = validated.where("good").select("doc_id", F.explode(last_entry_per_code(F.col("entries"))).alias("e"))
    return good.select(
        "doc_id", F.col("e.CharCode").alias("currency"), comma_decimal(F.col("e.VunitRate")).alias("ex_rate")
    )


def build_rate_archive(docs: DataFrame, last: bool = False) -> DataFrame:
    """The dated rate table: for each rate date (the document's own Date) the first good
    document by ``fetched_at`` then ``doc_id``, or the ``last`` one, one row per currency code.

    Bad documents never replace good ones because only good ones compete. The window
    runs over documents (one per fetch), never over snapshot rows.
    """
    validated = validate_documents(parse_documents(docs)).where("good")
    order = [F.desc(c) if last else F.asc(c) for c in ("fetched_at", "doc_id")]
    first = Window.partitionBy("doc_date").orderBy(*order)
    winners = validated.withColumn("_rank", F.row_number().over(first)).where("_rank = 1")
    rows = winners.select(
        F.col("doc_date").alias("rate_date"), "doc_id", F.explode(last_entry_per_code(F.col("entries"))).alias("e")
    )
    return rows.select(
        "rate_date",
        F.col("e.CharCode").alias("currency"),
        comma_decimal(F.col("e.VunitRate")).alias("ex_rate"),
        "doc_id",
    )


def snapshot_files(rows: DataFrame) -> DataFrame:
    """One row per snapshot file: its collection and landing times and row count.

    Partial aggregation runs before the shuffle, so the hot file costs nothing extra.
    """
    return rows.groupBy("source_filename").agg(
        F.min("collected_at").alias("collected_at"),
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
    )


def choose_rate_dates(files: DataFrame, archive: DataFrame, max_age_days: int | None = None, rate_day=None) -> DataFrame:
    """As-of choice of the rate document for each file.

    ``wanted_date`` is the business day of the collection date; ``rate_date`` the
    greatest archived rate date on or before it, so a missing or bad document falls
    back to the last good whole document. The job fails if there is none, or if the
    fallback is older than ``max_age_days``. ``rate_day`` prices every file at that
    day's business-day rate instead (to reproduce pricing at the run date).

    The archive's distinct dates (one per calendar day) are broadcast after a size check
    and joined on ``rate_date <= wanted_date``; the result has one row per file.
    """
    dates = broadcast_if_small(archive.select("rate_date").distinct())
    day = F.lit(rate_day).cast("date") if rate_day is not None else F.to_date("collected_at")
    wanted = files.select("source_filename", business_date(day).alias("wanted_date"))
    chosen = (
        wanted.join(dates, dates["rate_date"] <= wanted["wanted_date"], "left")
        .groupBy("source_filename", "wanted_date")
        .agg(F.max("rate_date").alias("rate_date"))
    )
    rate_date = fail_when(
        F.col("rate_date").isNull(),
        F.concat(F.lit("no good rate document on or before "), F.col("wanted_date").cast("string")),
        F.col("rate_date"),
    )
    age = F.datediff("wanted_date", "rate_date")
    if max_age_days is not None:
        age = fail_when(
            age > F.lit(max_age_days),
            F.concat(F.lit("fallback rates older than allowed for "), F.col("source_filename")),
            age,
        )
    return chosen.select("source_filename", "wanted_date", rate_date.alias("rate_date"), age.cast("int").alias("age_days"))


def attach_rates(rows: DataFrame, file_rates: DataFrame, archive: DataFrame, checked: bool = False) -> DataFrame:
    """Attach ``rate_date`` and ``ex_rate`` to every snapshot row; rows whose currency has
    no rate keep a null rate. Both small sides are broadcast, so the big side is never
    shuffled. With ``checked`` the caller has already bounded (and hinted) both sides."""
    fr = file_rates.select("source_filename", "rate_date")
    rates = archive.select("rate_date", "currency", "ex_rate")
    if not checked:
        fr, rates = broadcast_if_small(fr), broadcast_if_small(rates)
    return rows.join(fr, "source_filename", "left").join(rates, ["rate_date", "currency"], "left")


def convert(rows_with_rates: DataFrame) -> DataFrame:
    """Add ``price_value`` (lenient parse) and ``rub`` = price x rate, exact and unrounded.

    ``decimal(14,2) * decimal(15,10)`` is exactly ``decimal(30,12)``.
    """
    return rows_with_rates.withColumn("price_value", lenient_money(F.col("price"))).withColumn(
        "rub", F.col("price_value") * F.col("ex_rate")
    )


def usd_rates(docs: DataFrame, archive: DataFrame, code: str = "USD") -> DataFrame:
    """Per winning rate document, ``Value / Nominal`` of its last ``code`` entry, rounded
    half up to 10 decimals. This is the single-currency rule of the first version."""
    winners = archive.select("rate_date", "doc_id").distinct()
    entries = document_entries(parse_documents(docs)).where(F.col("char_code") == code)
    last = entries.groupBy("doc_id").agg(F.max_by(F.struct("value", "nominal"), "pos").alias("e"))
    rate = F.round(F.col("e.value") / F.col("e.nominal").cast("decimal(10,0)"), 10).cast(RATE)
    return winners.join(last, "doc_id", "left").select("rate_date", "doc_id", rate.alias("usd_rate"))
