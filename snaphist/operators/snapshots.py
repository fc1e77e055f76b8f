"""Operators over landed snapshot rows: validation and quarantine, file order, diffs
between consecutive snapshots, car lifecycles and file-name checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaphist.functions.dates import name_time, snapshot_name
from snaphist.functions.numbers import lenient_money
from snaphist.operators.common import broadcast_if_small
from snaphist.operators.rates import attach_rates

REQUIRED = ("id", "mark", "model", "engine_volume", "year_of_manufacture", "currency")


def validate_snapshots(priced: DataFrame, file_rates: DataFrame, rows: DataFrame | None = None, rates: DataFrame | None = None) -> DataFrame:
    """One row per file with the counts that decide whether it may be loaded.

    ``priced`` carries ``price_value`` and ``ex_rate`` (see ``rates.convert``);
    ``file_rates`` (one row per file) should come with a broadcast hint. A file is
    accepted when no row misses a required value, every price parses, no id repeats and
    every currency has a rate on the file's rate date.

    Faults are counted by file where the rows lie. Only keys are shuffled, to find repeated
    ids; ``rows`` may hand over the same rows without prices for that. With the dated ``rates``
    (broadcast too) ``priced`` needs no ``ex_rate``: they are looked up once for each currency of
    a file instead of for every row.
    """
    if "missing_required" in priced.columns:
        any_null = F.col("missing_required")
    else:
        any_null = F.lit(False)
        for c in REQUIRED:
            any_null = any_null | F.col(c).isNull()
    missing = F.when(F.col("currency").isNotNull() & F.col("ex_rate").isNull(), F.col("currency")).alias("code")
    per_code = priced.groupBy("source_filename", missing if rates is None else "currency").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(any_null).alias("nulls"),
        F.count_if(F.col("price_value").isNull()).alias("bad"),
    )
    if rates is not None:
        per_code = attach_rates(per_code, file_rates, rates, checked=True).withColumn("code", missing)
    per_file = per_code.groupBy("source_filename").agg(
        F.sum("n").alias("rows"),
        F.sum("nulls").alias("null_fields"),
        F.sum("bad").alias("bad_prices"),
        F.array_sort(F.collect_set("code")).alias("missing_rate_codes"),
    )
    keys = (priced if rows is None else rows).where(F.col("id").isNotNull()).groupBy("source_filename", "id").count()
    repeated = keys.where("count > 1").groupBy("source_filename").agg(F.count(F.lit(1)).alias("repeated"))
    out = per_file.join(repeated, "source_filename", "left").withColumn("duplicate_ids", F.coalesce("repeated", F.lit(0)))
    out = out.join(file_rates.select("source_filename", "rate_date"), "source_filename")
    accepted = (
        (F.col("null_fields") == 0)
        & (F.col("bad_prices") == 0)
        & (F.col("duplicate_ids") == 0)
        & (F.size("missing_rate_codes") == 0)
    )
    return out.select(
        "source_filename",
        F.col("rows").cast("long").alias("rows"),
        F.col("null_fields").cast("long").alias("null_fields"),
        F.col("bad_prices").cast("long").alias("bad_prices"),
        F.col("duplicate_ids").cast("long").alias("duplicate_ids"),
        "missing_rate_codes",
        "rate_date",
        accepted.alias("accepted"),
    )


def rejection_reason(validation: DataFrame) -> DataFrame:
    """The validation table plus a readable ``reason`` for rejected files."""
    parts = F.array_compact(
        F.array(
            F.when(F.col("null_fields") > 0, F.lit("null_fields")),
            F.when(F.col("bad_prices") > 0, F.lit("bad_prices")),
            F.when(F.col("duplicate_ids") > 0, F.lit("duplicate_ids")),
            F.when(F.size("missing_rate_codes") > 0, F.concat(F.lit("missing_rates:"), F.array_join("missing_rate_codes", ","))),
        )
    )
    return validation.withColumn("reason", F.when(~F.col("accepted"), F.array_join(parts, ";")))


ROW_FAULTS = ("null_field", "bad_price", "missing_rate", "duplicate_id")


def row_faults(priced: DataFrame) -> DataFrame:
    """Add ``row_reasons`` to converted snapshot rows: the sorted faults of each row itself. Every
    row of a repeated id is at fault, exact copies too. Only keys are shuffled to find those."""
    ids = priced.groupBy(F.col("source_filename").alias("_file"), F.col("id").alias("_id")).count()
    repeated = broadcast_if_small(ids.where("count > 1").select("_file", "_id"))
    same = F.col("source_filename").eqNullSafe(F.col("_file")) & F.col("id").eqNullSafe(F.col("_id"))
    repeats = F.col("_file").isNotNull()
    missing = F.col("currency").isNotNull() & F.col("ex_rate").isNull()
    found = (F.col("missing_required"), F.col("price_value").isNull(), missing, repeats)
    reasons = F.array(*(F.when(cond, F.lit(name)) for name, cond in zip(ROW_FAULTS, found, strict=True)))
    found_in = priced.join(repeated, same, "left")
    return found_in.withColumn("row_reasons", F.sort_array(F.array_compact(reasons))).drop("_file", "_id")


def file_faults(validation: DataFrame) -> DataFrame:
    """The rejected files, each with the sorted faults found in any of its rows."""
    found = (F.col("null_fields") > 0, F.col("bad_prices") > 0, F.size("missing_rate_codes") > 0, F.col("duplicate_ids") > 0)
    reasons = F.array(*(F.when(cond, F.lit(name)) for name, cond in zip(ROW_FAULTS, found, strict=True)))
    return validation.where(~F.col("accepted")).select("source_filename", F.sort_array(F.array_compact(reasons)).alias("file_reasons"))


def number_files(files: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Number files 1..n in ``order`` (default: by name). One row per file, so the single
    ordered window runs over a table bounded by the number of files, not rows."""
    cols = order or ["source_filename"]
    return files.withColumn("seq", F.row_number().over(Window.orderBy(*cols)).cast("int"))


def dedupe_file_rows(rows: DataFrame) -> DataFrame:
    """One row per (file, id): the smallest parsed price, nulls last (with its currency)."""
    pick = F.min_by(
        F.struct("price_value", "currency"),
        F.struct(F.col("price_value").isNull(), F.col("price_value"), F.col("currency").isNull(), F.col("currency")),
    )
    return (
        rows.withColumn("price_value", lenient_money(F.col("price")))
        .groupBy("source_filename", "id")
        .agg(pick.alias("p"))
        .select("source_filename", "id", "p.price_value", "p.currency")
    )


def snapshot_diff(rows: DataFrame, numbered: DataFrame) -> DataFrame:
    """Cars added, removed and repriced between each file and its predecessor by name.

    A window per car over the file sequence finds its previous and next appearance; a
    removal is reported against the file that follows the car's last appearance.
    """
    n = numbered.agg(F.max("seq")).first()[0] or 0
    seqs = broadcast_if_small(numbered.select("source_filename", "seq"))
    per = dedupe_file_rows(rows.where(F.col("id").isNotNull())).join(seqs, "source_filename")
    w = Window.partitionBy("id").orderBy("seq")
    per = per.select(
        "*",
        F.lag("seq").over(w).alias("prev_seq"),
        F.lag("price_value").over(w).alias("prev_price"),
        F.lag("currency").over(w).alias("prev_currency"),
        F.lead("seq").over(w).alias("next_seq"),
    )
    consecutive = F.col("prev_seq") == F.col("seq") - 1
    none = F.lit(None).cast("decimal(14,2)")

    def event(cond, seq, change, prev_price, price):
        return F.when(cond, F.struct(seq.alias("seq"), F.lit(change).alias("change"), prev_price.alias("prev_price"), price.alias("price")))

    # Each (file, car) row yields up to two events in one pass: its own (added or
    # repriced) and the removal at the next file when the car is missing there.
    events = F.array_compact(
        F.array(
            event((F.col("seq") > 1) & (F.col("prev_seq").isNull() | ~consecutive), F.col("seq"), "added", none, F.col("price_value")),
            event(
                consecutive
                & (~F.col("price_value").eqNullSafe(F.col("prev_price")) | ~F.col("currency").eqNullSafe(F.col("prev_currency"))),
                F.col("seq"),
                "repriced",
                F.col("prev_price"),
                F.col("price_value"),
            ),
            event(
                (F.col("seq") < n) & (F.col("next_seq").isNull() | (F.col("next_seq") != F.col("seq") + 1)),
                F.col("seq") + 1,
                "removed",
                F.col("price_value"),
                none,
            ),
        )
    )
    out = per.select("id", F.explode(events).alias("e")).select("e.seq", "id", "e.change", "e.prev_price", "e.price")
    names = seqs.select("seq", "source_filename")
    return out.join(names, "seq").select("source_filename", "id", "change", "prev_price", "price")


def car_lifecycle(rows: DataFrame, numbered: DataFrame) -> DataFrame:
    """Per car: first and last appearance, files present, returns after an absence, and
    price changes between consecutive parsed prices (null prices ignored)."""
    seqs = broadcast_if_small(numbered.select("source_filename", "seq", "collected_at"))
    per = (
        rows.where(F.col("id").isNotNull())
        .withColumn("price_value", lenient_money(F.col("price")))
        .groupBy("source_filename", "id")
        .agg(F.min("price_value").alias("price_value"))
        .join(seqs, "source_filename")
    )
    w = Window.partitionBy("id").orderBy("seq")
    gap = F.coalesce((F.col("seq") - F.lag("seq").over(w)) > 1, F.lit(False))
    priced = Window.partitionBy("id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    prev_price = F.last("price_value", ignorenulls=True).over(priced)
    moved = F.col("price_value").isNotNull() & prev_price.isNotNull() & (F.col("price_value") != prev_price)
    marked = per.select("id", "seq", "collected_at", gap.alias("gap"), moved.alias("moved"))
    return marked.groupBy("id").agg(
        F.min_by("collected_at", "seq").alias("first_seen"),
        F.max_by("collected_at", "seq").alias("last_seen"),
        F.count(F.lit(1)).cast("int").alias("files_present"),
        F.count_if("gap").cast("int").alias("returns"),
        F.count_if("moved").cast("int").alias("price_changes"),
    )


def name_check(rows: DataFrame) -> DataFrame:
    """Does each file name encode its collection time?"""
    pairs = rows.select("source_filename", "collected_at").distinct()
    return pairs.select(
        "source_filename",
        "collected_at",
        name_time(F.col("source_filename")).alias("name_time"),
        snapshot_name(F.col("collected_at")).alias("expected_name"),
    ).withColumn("matches", F.coalesce(F.col("name_time") == F.col("collected_at"), F.lit(False)))


def currency_exposure(priced: DataFrame, accepted_files: DataFrame) -> DataFrame:
    """Per accepted file and currency: cars, foreign total and rouble total, exact."""
    acc = broadcast_if_small(accepted_files.select("source_filename"))
    return (
        priced.join(acc, "source_filename", "left_semi")
        .groupBy("source_filename", "currency")
        .agg(
            F.count(F.lit(1)).alias("cars"),
            F.sum("price_value").alias("foreign_total"),
            F.sum("rub").cast("decimal(38,12)").alias("rub_total"),
        )
    )

