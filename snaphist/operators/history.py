"""Type 2 price history: merge a full snapshot, backfill many snapshots in one pass,
assign surrogate keys and grow the car dimension.

Merge rules for a full snapshot loaded at time T:

* a car in the snapshot without an open version gets a new version (a returning car
  leaves a gap in its history);
* an open version whose tracked values (foreign price, currency, rouble price, rate)
  equal the snapshot's is left alone, keeping its ``source_filename``;
* an open version whose tracked values differ is closed at T and a new one opens at T;
* an open version of a car absent from the snapshot is closed at T;
* of several open versions of one car (a damaged history), the one with the smallest key
  that equals the snapshot stays and the others are closed, so one is left open.

Intervals are half-open ``[effective_from, effective_to)``; an open version has a null
``effective_to`` and ``is_current`` true. Closing leaves ``load_ts`` alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaphist.operators.common import BROADCAST_MAX_ROWS, any_differs, broadcast_if_small, materialize, stored
from snaphist.schemas import DIM_COLUMNS, HISTORY_COLUMNS, RUB, TRACKED, TS

# ---------------------------------------------------------------- surrogate keys


def assign_surrogate_keys(
    df: DataFrame,
    order_col: str,
    tiebreak: list[str],
    base: int | Column,
    buckets: int = 64,
    key: str = "sk",
    max_orders: int | None = None,
) -> DataFrame:
    """Give every row a unique key above ``base`` that increases with ``order_col``.

    Rows are spread over ``buckets`` hash buckets of the tie-break columns. The row count
    of each (order value, bucket) pair gives that pair an offset (a running sum over a
    table of at most ``distinct orders x buckets`` rows), and rows are numbered within
    their pair. No step numbers all rows in one task, and a hot order value is still
    split ``buckets`` ways. When the caller knows how many order values there are
    (``max_orders``), the offset table's size is bounded without counting it.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in tiebreak]), F.lit(buckets)).cast("int")
    tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy(order_col, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(order_col, "_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select(order_col, "_bucket", (F.sum("_n").over(running) - F.col("_n")).alias("_offset"))
    if max_orders is not None and max_orders * buckets <= BROADCAST_MAX_ROWS:
        small = F.broadcast(offsets)
    else:
        small = broadcast_if_small(offsets)
    numbered = tagged.join(small, [order_col, "_bucket"])
    within = Window.partitionBy(order_col, "_bucket").orderBy(*tiebreak)
    base_col = base if isinstance(base, Column) else F.lit(base)
    return numbered.withColumn(key, base_col + F.col("_offset") + F.row_number().over(within).cast("long")).drop(
        "_bucket", "_offset"
    )


def place_in_part(order: Column | str, most: int) -> Column:
    """Numbers the rows of each value of ``order`` (0 to ``most``) from 1 on within a partition, where
    they lie. With the offsets of ``place_offsets`` this gives keys without moving rows."""

    @F.arrow_udf("long")
    def place(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen = np.zeros(most + 1, np.int64)
        for batch in batches:
            values = batch.to_numpy(zero_copy_only=False).astype(np.int64)
            counts, by_value = np.bincount(values, minlength=most + 1), np.argsort(values, kind="stable")
            places = np.empty(len(values), np.int64)
            places[by_value] = np.arange(1, len(values) + 1) + np.repeat(seen - np.cumsum(counts) + counts, counts)
            seen += counts
            yield pa.array(places)

    return place(order)


def place_offsets(df: DataFrame, order_col: str, part_col: str) -> DataFrame:
    """How many rows come before those of each (order value, partition) pair, as ``_offset``."""
    counts = df.groupBy(order_col, part_col).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(order_col, part_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.select(order_col, part_col, (F.sum("_n").over(running) - F.col("_n")).alias("_offset"))


def max_key(df: DataFrame, key: str = "sk") -> int:
    """The largest existing key (0 for an empty table); one scalar reaches the driver."""
    row = df.agg(F.max(key).alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


# ---------------------------------------------------------------- dimension


def first_seen_attributes(rows: DataFrame, order_col: str, time_col: str) -> DataFrame:
    """Per car, the attributes of its row in the earliest load (by ``order_col``).

    A partial aggregate per task runs before the shuffle on the car key.
    """
    attrs = F.struct(
        F.col("mark"),
        F.col("model"),
        F.col("engine_volume").cast("string").alias("engine_volume"),
        F.col("year_of_manufacture"),
        F.col(time_col).alias("last_modified"),
    )
    return (
        rows.groupBy(F.col("id").alias("car_sk"))
        .agg(F.min_by(attrs, F.col(order_col)).alias("a"))
        .select("car_sk", "a.*")
    )


def new_dimension_rows(first_seen: DataFrame, dim: DataFrame) -> DataFrame:
    """Cars not yet in the dimension."""
    return first_seen.join(dim.select("car_sk"), "car_sk", "left_anti")


# ---------------------------------------------------------------- one snapshot


def open_versions(history: DataFrame) -> DataFrame:
    """Versions still valid (no end)."""
    return history.where(F.col("effective_to").isNull())


def compare_with_open(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Full outer join of open versions and a batch on ``car_sk``.

    ``batch`` has ``car_sk`` and the tracked columns. The result has one row per open
    version or unmatched batch car, with the old row in ``o`` and the batch values in
    ``b``, and ``kind``: ``new`` (no open version), ``changed``, ``unchanged`` or
    ``removed`` (open version, car absent). ``leads`` is true on one row per car: the
    version that stays, if one equals the batch.
    """
    o = open_versions(history).select("car_sk", F.struct(*HISTORY_COLUMNS).alias("o"))
    b = batch.select("car_sk", F.struct(*TRACKED).alias("b"))
    j = o.join(b, "car_sk", "full_outer")
    differs = any_differs([F.col(f"o.{c}") for c in TRACKED], [F.col(f"b.{c}") for c in TRACKED])
    kind = (
        F.when(F.col("o").isNull(), F.lit("new"))
        .when(F.col("b").isNull(), F.lit("removed"))
        .when(differs, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    # The join has dealt the rows by car already, so ranking them adds no shuffle.
    rank = F.row_number().over(Window.partitionBy("car_sk").orderBy(F.col("kind") != "unchanged", "o.sk"))
    return j.withColumn("kind", kind).withColumn("leads", rank == 1)


def opens_version(compared: DataFrame) -> DataFrame:
    """The rows of ``compare_with_open`` whose car needs a new version, one per car."""
    return compared.where((F.col("kind") == "new") | ((F.col("kind") == "changed") & F.col("leads")))


def close_rows(compared: DataFrame, kinds: tuple[str, ...], load_ts) -> DataFrame:
    """Old rows of the given kinds, closed at ``load_ts``; every other column kept."""
    t = F.lit(load_ts).cast(TS)
    return (
        compared.where(F.col("kind").isin(*kinds))
        .select("o.*")
        .withColumn("effective_to", t)
        .withColumn("is_current", F.lit(False))
        .select(*HISTORY_COLUMNS)
    )


def opened_rows(compared: DataFrame, load_ts, source_filename: str, base_sk: int, buckets: int = 64) -> DataFrame:
    """New versions for new and changed cars, keyed above ``base_sk``."""
    t = F.lit(load_ts).cast(TS)
    rows = opens_version(compared).select(
        "car_sk",
        "b.*",
        t.alias("effective_from"),
        F.lit(None).cast(TS).alias("effective_to"),
        F.lit(True).alias("is_current"),
        F.lit(source_filename).alias("source_filename"),
        t.alias("load_ts"),
        F.lit(1).alias("_load"),
    )
    keyed = assign_surrogate_keys(rows, "_load", ["car_sk"], base_sk, buckets, max_orders=1)
    return keyed.select(*HISTORY_COLUMNS)


def merge_snapshot(
    open_versions_: DataFrame, batch: DataFrame, load_ts, source_filename: str, base_sk: int, buckets: int = 64
) -> tuple[DataFrame, DataFrame]:
    """Merge one full snapshot into the open versions.

    Returns (changed versions, per-car kinds): the versions this load closes plus the
    complete next set of open versions. Closed history is never read or rewritten; only
    open versions meet the batch, in one shuffle of each side on ``car_sk``.
    """
    compared = materialize(compare_with_open(open_versions_, batch))
    stays = (F.col("kind") == "unchanged") & F.col("leads")
    kept = compared.where(stays).select("o.*").select(*HISTORY_COLUMNS)
    closed_now = close_rows(compared.where(~stays), ("changed", "removed", "unchanged"), load_ts)
    opened = opened_rows(compared, load_ts, source_filename, base_sk, buckets)
    return closed_now.unionByName(kept).unionByName(opened), compared


def next_history(history: DataFrame, changed: DataFrame) -> DataFrame:
    """The whole history after a load: earlier closed versions plus the load's output."""
    return history.where(F.col("effective_to").isNotNull()).select(*HISTORY_COLUMNS).unionByName(changed.select(*HISTORY_COLUMNS))


# ---------------------------------------------------------------- many snapshots


def by_load(rows: DataFrame) -> WindowSpec:
    """The rows of each car in order of load, for ``version_runs``."""
    return Window.partitionBy("car_sk").orderBy(*(c for c in ("seq", "_continued") if c in rows.columns), F.col("sk").desc())


# What stands for the tracked values while rows are dealt and compared.
COMPARED = ("price_foreign", "currency_code_foreign", "ex_rate", "own_rub")


def rub_value() -> Column:
    """The rouble price that price and rate give, exactly."""
    return (F.col("price_foreign") * F.col("ex_rate")).cast(RUB)


def own_rub(rows: DataFrame) -> Column:
    """A row's rouble price where it is not simply price times rate; else null.

    Nearly every row's is, and a number that long costs more to deal, sort and compare than
    all other values of the row. ``rows`` may leave ``price_rub`` out if that holds for all."""
    own = F.struct(F.col("price_rub").cast(RUB).alias("price_rub"))
    if "price_rub" not in rows.columns:
        return F.lit(None).cast(T.StructType().add("price_rub", RUB, True)).alias("own_rub")
    return F.when(~F.col("price_rub").eqNullSafe(rub_value()), own).alias("own_rub")


def whole_rub() -> Column:
    """The rouble price again, from ``own_rub`` or from price and rate."""
    return F.when(F.col("own_rub").isNotNull(), F.col("own_rub.price_rub")).otherwise(rub_value())


def version_runs(history: DataFrame, batches: DataFrame, n_loads: int) -> DataFrame:
    """Mark version starts over the sequence of accepted loads, one car at a time.

    ``batches`` has ``seq`` (1..n, load order), ``car_sk`` and the tracked columns (``price_rub``
    only if it may differ from price times rate). The open versions of ``history`` enter as ``seq`` 0. Rows are partitioned by car, so a
    window sees at most one row per load: a version starts at the first row, after a
    gap (absence from a load) or when a tracked value changes (``starts``). ``prev_seq`` and
    ``next_seq`` are the loads that show the car before and after.

    Also adds per-row events: ``kind`` (new, changed, unchanged; null for ``seq`` 0, or
    ``surplus`` for all but the last of several open versions) and ``removed_at`` (the load
    at which the car went missing, if it did).
    """
    origin = F.struct("effective_from", "source_filename", "load_ts").alias("origin")
    current = open_versions(history).select("car_sk", F.lit(0).alias("seq"), *COMPARED[:3], own_rub(history), "sk", origin)
    none = [F.lit(None).cast(current.schema[c].dataType).alias(c) for c in ("sk", "origin")]
    rows = current.unionByName(batches.select("car_sk", "seq", *COMPARED[:3], own_rub(batches), *none))
    if not current.groupBy("car_sk").count().where("count > 1").isEmpty():
        # Of several open versions, the one that the first load continues has to come last.
        first_load = F.max(F.when(F.col("seq") == 1, F.struct(*COMPARED))).over(Window.partitionBy("car_sk"))
        rows = rows.withColumn("_continued", (F.col("seq") == 0) & F.struct(*COMPARED).eqNullSafe(first_load))
    w = by_load(rows)
    prev_seq = F.lag("seq").over(w)
    next_seq = F.lead("seq").over(w)
    changed = any_differs([F.col(c) for c in COMPARED], [F.lag(c).over(w) for c in COMPARED])
    present_before = prev_seq.isNotNull() & (prev_seq == F.col("seq") - 1)
    start = (F.col("seq") == 0) | ~present_before | changed
    kind = (
        F.when(F.col("seq") == 0, F.when(next_seq == 0, F.lit("surplus")))
        .when(~present_before, F.lit("new"))
        .when(changed, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    removed_at = F.when(
        (F.col("seq") < n_loads) & (next_seq.isNull() | (next_seq > F.col("seq") + 1)), F.col("seq") + 1
    )
    return rows.select(
        "*",
        "origin.*",
        whole_rub().alias("price_rub"),
        start.alias("starts"),
        prev_seq.alias("prev_seq"),
        next_seq.alias("next_seq"),
        kind.alias("kind"),
        removed_at.alias("removed_at"),
        F.lag("price_foreign").over(w).alias("prev_price_foreign"),
        F.lag("currency_code_foreign").over(w).alias("prev_currency"),
    )


def carry_unknown(history: DataFrame, batches: DataFrame) -> DataFrame:
    """Give cars that a snapshot shows at an unknown price (``known`` false) the values they had.

    Such a car keeps the version that is open then, so its values of the load before stand
    again; without an open version the row is left out. ``batches`` has ``seq`` 1..n, the
    tracked columns and ``known``.
    """
    values = F.struct(*TRACKED)
    rows = open_versions(history).select("car_sk", F.lit(0).alias("seq"), values.alias("v"))
    rows = rows.unionByName(batches.select("car_sk", "seq", F.when(F.col("known"), values).alias("v")))
    # Loads without a gap between them share the difference of number and rank.
    run = F.col("seq") - F.dense_rank().over(Window.partitionBy("car_sk").orderBy("seq"))
    held = Window.partitionBy("car_sk", "run").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    filled = rows.withColumn("run", run).withColumn("v", F.last("v", ignorenulls=True).over(held))
    return filled.where("seq > 0 and v is not null").select("car_sk", "seq", "v.*")


def version_table(history: DataFrame, batches: DataFrame, n_loads: int) -> DataFrame:
    """The versions that open versions and ``n_loads`` full snapshots give: car, first and
    last load (``start_seq`` 0: open before), what began it (``kind``) and its values ``v``.
    ``place`` numbers the versions that begin with a load within each ``part`` of the table.

    A version ends at the row before the next one starts, or at the car's last row, so only
    those rows are looked at again; they lie in order by car already. The table is computed
    once, for the history, its keys and the counts.
    """
    runs = version_runs(history, batches, n_loads).where("starts or next_seq is null")
    ended = F.when(F.col("starts"), F.col("prev_seq")).otherwise(F.col("seq"))
    versions = runs.withColumn("end_seq", F.coalesce(F.lead(ended).over(by_load(runs)), "seq")).where("starts").select(
        "car_sk", F.col("seq").alias("start_seq"), "end_seq", "kind", *COMPARED, "sk", "origin"
    )
    kept = stored(versions.withColumns({"part": F.spark_partition_id(), "place": place_in_part("start_seq", n_loads)}))
    values = F.struct(*COMPARED[:3], whole_rub().alias("price_rub"), "sk", "origin.effective_from", "origin.source_filename", "origin.load_ts")
    return kept.select("car_sk", "start_seq", "end_seq", "kind", values.alias("v"), "part", "place")


def load_totals(versions: DataFrame, n_loads: int) -> list[dict[str, int]]:
    """New, changed, unchanged and removed cars of each load, from ``version_table``.

    Only counts by load reach the driver. A version that ends without one that begins at the
    next load is a car removed there.
    """
    begun = F.struct(F.col("start_seq").alias("seq"), F.col("kind").alias("what"))
    ended = F.struct(F.col("end_seq").alias("seq"), F.lit("ended").alias("what"))
    events = versions.where("kind is null or kind <> 'surplus'").select(F.explode(F.array(begun, ended)).alias("e"))
    n = {(r["seq"], r["what"]): r["count"] for r in events.groupBy("e.seq", "e.what").count().collect()}
    on_sale, totals = n.get((0, None), 0), []
    for seq in range(1, n_loads + 1):
        new, changed = n.get((seq, "new"), 0), n.get((seq, "changed"), 0)
        removed = n.get((seq - 1, "ended"), 0) - changed
        totals.append({"new": new, "changed": changed, "unchanged": on_sale - changed - removed, "removed": removed})
        on_sale += new - removed
    return totals


def backfill(
    history: DataFrame,
    batches: DataFrame,
    loads: DataFrame,
    n_loads: int,
    base_sk: int,
    buckets: int = 64,
    versions: DataFrame | None = None,
) -> DataFrame:
    """Apply ``n_loads`` accepted full snapshots to the history in one job.

    Returns the changed versions: every version closed by these loads plus the complete
    next set of open versions (closed history is untouched; see ``next_history``).
    ``loads`` (one row per load: ``seq``, ``source_filename``, ``load_ts``) is small and
    broadcast. Equal to merging the snapshots one at a time with ``merge_snapshot``, but
    the data is shuffled once, by car, instead of once per load; versions get their keys where
    they lie, so ``buckets`` has no effect any more. ``versions`` may hand over the
    ``version_table`` of the same loads.
    """
    if versions is None:
        versions = version_table(history, batches, n_loads)
    # One row per accepted load: bounded by the number of snapshot files.
    small = F.broadcast(loads.select("seq", "source_filename", "load_ts"))
    ends = small.select(F.col("seq").alias("_end_next"), F.col("load_ts").alias("_closed_at"))
    versions = versions.withColumn("_end_next", F.col("end_seq") + 1).join(ends, "_end_next", "left")
    effective_to = F.when(F.col("end_seq") < n_loads, F.col("_closed_at"))

    kept = versions.where("start_seq = 0").select(
        F.col("v.sk").alias("sk"),
        "car_sk",
        *[F.col(f"v.{c}").alias(c) for c in TRACKED],
        F.col("v.effective_from").alias("effective_from"),
        effective_to.alias("effective_to"),
        effective_to.isNull().alias("is_current"),
        F.col("v.source_filename").alias("source_filename"),
        F.col("v.load_ts").alias("load_ts"),
    )
    starts = small.select(
        F.col("seq").alias("start_seq"), F.col("source_filename").alias("_file"), F.col("load_ts").alias("_opened_at")
    )
    begun = versions.where("start_seq > 0")
    offsets = broadcast_if_small(place_offsets(begun, "start_seq", "part"))
    new = (
        begun.join(starts, "start_seq")
        .join(offsets, ["start_seq", "part"])
        .select(
            (F.lit(base_sk) + F.col("_offset") + F.col("place")).alias("sk"),
            "car_sk",
            *[F.col(f"v.{c}").alias(c) for c in TRACKED],
            F.col("_opened_at").alias("effective_from"),
            effective_to.alias("effective_to"),
            effective_to.isNull().alias("is_current"),
            F.col("_file").alias("source_filename"),
            F.col("_opened_at").alias("load_ts"),
        )
    )
    return kept.select(*HISTORY_COLUMNS).unionByName(new.select(*HISTORY_COLUMNS))


def load_events(runs: DataFrame) -> DataFrame:
    """Per accepted load and car: ``new``, ``changed``, ``unchanged`` or ``removed``.

    Each row yields its own event and, when the car is missing from the next load, the
    removal there; one pass over the window's output, no second branch."""
    own = F.when(F.col("seq") > 0, F.struct(F.col("seq").alias("seq"), F.col("kind").alias("kind")))
    gone = F.when(F.col("removed_at").isNotNull(), F.struct(F.col("removed_at").alias("seq"), F.lit("removed").alias("kind")))
    return runs.select("car_sk", F.explode(F.array_compact(F.array(own, gone))).alias("e")).select("e.seq", "car_sk", "e.kind")
