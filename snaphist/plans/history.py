"""History jobs: validate and convert snapshots, then backfill, rebuild or merge the
type 2 price history and the car dimension; plus the per-step queries of a merge."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaphist.functions.dates import month_start
from snaphist.operators import history as H
from snaphist.operators.common import broadcast_if_small
from snaphist.operators.snapshots import number_files, rejection_reason
from snaphist.plans.context import Inputs
from snaphist.plans.schemas import LOADS_SCHEMA
from snaphist.schemas import DIM_COLUMNS, HISTORY_COLUMNS, TRACKED
from snaphist.session import new_work_dir
from snaphist.sinks.warehouse import Warehouse


# Per file, the cars the dimension does not hold yet, in DuckDB.
NEW_DIMENSION_KEYS_SQL = """
SELECT DISTINCT s.source_filename, s.id
FROM car_snapshot_rows s
WHERE s.id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM car_dim d WHERE d.car_sk = s.id)
"""

# Open versions of cars absent from the last snapshot by name, in DuckDB.
REMOVED_KEYS_SQL = """
SELECT f.sk, f.car_sk
FROM price_history f
WHERE f.effective_to IS NULL
  AND NOT EXISTS (
    SELECT 1 FROM car_snapshot_rows s
    WHERE s.id = f.car_sk
      AND s.source_filename = (SELECT max(source_filename) FROM car_snapshot_rows))
"""


def key_buckets(spark: SparkSession) -> int:
    """Hash buckets for surrogate keys: as many as shuffle partitions."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions", "64")), 1)


@dataclass
class Loads:
    """The accepted snapshots in load order (``seq`` 1..n) and their rows."""

    table: DataFrame  # seq, source_filename, load_ts
    n: int
    batches: DataFrame  # seq, car_sk, tracked values, load_ts
    raw: DataFrame  # seq, unconverted rows of the accepted snapshots, load_ts
    files: dict[str, datetime]  # names in load order, with their load times

    @property
    def cars(self) -> DataFrame:
        """The batches without rouble prices, which here are price times rate."""
        return self.batches.drop("price_rub")

    @property
    def names(self) -> list[str]:
        return list(self.files)


def accepted_loads(inp: Inputs, names: list[str] | None = None) -> Loads:
    """The accepted snapshots, loaded at their collection time: all of them in name order,
    or those in ``names``, in that order."""
    spark = inp.spark
    times = {r[0]: r[1] for r in inp.accepted_files().select("source_filename", "collected_at").collect()}
    names = sorted(times) if names is None else names
    table = spark.createDataFrame([(i, name, times[name]) for i, name in enumerate(names, start=1)], LOADS_SCHEMA)
    # One row per accepted file: its size is known.
    rows = inp.priced().join(F.broadcast(table), "source_filename")
    batches = rows.select(
        "seq",
        F.col("id").alias("car_sk"),
        F.col("price_value").alias("price_foreign"),
        F.col("currency").alias("currency_code_foreign"),
        F.col("rub").alias("price_rub"),
        "ex_rate",
        "load_ts",
    )
    raw = inp.snapshot_rows.join(F.broadcast(table), "source_filename")
    return Loads(table, len(names), batches, raw, {name: times[name] for name in names})


def backfill_tables(inp: Inputs, dim: DataFrame, open_: DataFrame, max_sk: int, loads: Loads | None = None) -> tuple[DataFrame, DataFrame]:
    """(cars to add to the dimension, changed versions) after applying every accepted
    snapshot to the open versions ``open_``; new keys start above ``max_sk``."""
    loads = loads or accepted_loads(inp)
    changed = H.backfill(open_, loads.cars, loads.table, loads.n, max_sk)
    return new_cars(loads, dim), changed


def new_cars(loads: Loads, dim: DataFrame) -> DataFrame:
    """Dimension rows for the cars of the accepted snapshots that the dimension lacks.

    The first load of each unknown car is found by key and load number alone; attributes are
    only read from the rows of those loads. No prices are needed for it."""
    return first_seen(loads.raw, dim)


# Rows of the table of first loads that may be broadcast: a car number and a load number each.
MAX_FIRST_LOADS = 4_000_000


def first_seen(rows: DataFrame, dim: DataFrame) -> DataFrame:
    """Dimension rows for the cars of ``rows`` (with ``seq`` and ``load_ts``) that ``dim`` lacks."""
    unseen = rows.select("id", "seq").join(dim.select(F.col("car_sk").alias("id")), "id", "left_anti")
    first = broadcast_if_small(unseen.groupBy("id").agg(F.min("seq").alias("_first")), MAX_FIRST_LOADS)
    return H.first_seen_attributes(rows.join(first, "id").where("seq = _first"), "seq", "load_ts")


def rejected_snapshots(inp: Inputs) -> DataFrame:
    """The snapshots validation refused, with a readable reason each."""
    return rejection_reason(inp.validation).where(~F.col("accepted"))


@dataclass(frozen=True)
class Arrival:
    """A landed snapshot as the load finds it: valid or not, and compared with the greatest
    file name that the history holds at that moment (``guard``)."""

    source_filename: str
    accepted: bool
    guard: str | None

    @property
    def stale(self) -> bool:
        return self.guard is not None and self.source_filename < self.guard

    @property
    def loaded(self) -> bool:
        return self.accepted and not self.stale


def arrivals(files: list[tuple[str, bool]], guard: str | None, opened: dict[str, bool]) -> list[Arrival]:
    """The files (name, accepted) in arrival order, each with its guard.

    Only a loaded file that opened a version puts its name into the history and so raises the
    guard; a file that ``opened`` does not know is taken to open some.
    """
    out = []
    for name, accepted in files:
        out.append(Arrival(name, accepted, guard))
        if out[-1].loaded and opened.get(name, True):
            guard = name
    return out


@dataclass
class Arrived:
    """What loading the landed files one by one, in arrival order, comes to."""

    files: list[Arrival]
    loads: Loads
    versions: DataFrame
    totals: list[dict[str, int]]  # by load

    def log(self, max_sk: int) -> list[dict]:
        """One entry for each loaded file, for the warehouse's commit log."""
        return load_log(self.loads.files, self.totals, max_sk)


def load_log(files: dict[str, datetime], totals: list[dict[str, int]], max_sk: int) -> list[dict]:
    """Commit-log entries of loads; surrogate keys are numbered without gaps in load order."""
    entries = []
    for (name, t), counts in zip(files.items(), totals, strict=True):
        max_sk += counts["new"] + counts["changed"]
        entries.append({"source_filename": name, "load_ts": t, **counts, "max_sk": max_sk})
    return entries


def load_in_arrival_order(inp: Inputs, open_: DataFrame, guard: str | None, max_sk: int) -> Arrived:
    """Apply every landed file that is valid and not stale when it arrives (by landing time,
    then name) to the open versions, as if each were loaded on its own.

    One pass over the cars handles all files. Whether a file is stale depends on whether the
    files before it opened versions, which only that pass tells. Files nearly always do (a
    moved rate is enough), so the pass assumes it and is repeated in the rare other case.
    """
    rows = inp.files.join(inp.validation.select("source_filename", "accepted"), "source_filename").select("landed_at", "source_filename", "accepted").collect()
    files = [(r[1], r[2]) for r in sorted(rows)]
    opened: dict[str, bool] = {}
    while True:
        expected = arrivals(files, guard, opened)
        loads = accepted_loads(inp, [a.source_filename for a in expected if a.loaded])
        versions = H.version_table(open_, loads.cars, loads.n)
        totals = H.load_totals(versions, loads.n)
        found = {name: t["new"] + t["changed"] > 0 for name, t in zip(loads.names, totals, strict=True)}
        right = [a == b for a, b in zip(expected, arrivals(files, guard, found), strict=True)]
        if all(right):
            return Arrived(expected, loads, versions, totals)
        sure = {a.source_filename for a in expected[: right.index(False)]}
        opened = {name: value for name, value in found.items() if name in sure}


def run_backfill(inp: Inputs, warehouse: Warehouse) -> int:
    """Catch up a backlog of snapshots onto the warehouse as one new load, recording the
    rejected snapshots with their reasons in the load folder."""
    dim, _ = warehouse.read()
    open_, max_sk = warehouse.read_open(), warehouse.summary()["max_sk"]
    loads = accepted_loads(inp)
    versions = H.version_table(open_, loads.cars, loads.n)
    changed = H.backfill(open_, loads.cars, loads.table, loads.n, max_sk, versions=versions)
    files = load_log(loads.files, H.load_totals(versions, loads.n), max_sk)
    return warehouse.commit(new_cars(loads, dim), changed, {"job": "backfill", "files": files}, {"rejected_snapshots": rejected_snapshots(inp)})


def seeded_warehouse(inp: Inputs, label: str, empty: bool = False) -> Warehouse:
    """A new warehouse that starts from the existing history and dimension, or empty."""
    spark, root = inp.spark, new_work_dir(inp.spark, label)
    if empty:
        return Warehouse(spark, root)
    return Warehouse(spark, root, inp.table("car_dim"), inp.table("price_history"))


def history_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Apply every accepted snapshot, in name order, to the existing warehouse."""
    inp = Inputs(spark, root)
    wh = seeded_warehouse(inp, "backfill")
    run_backfill(inp, wh)
    return wh.read()[1]


def history_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the whole history from the snapshots alone, from an empty warehouse."""
    inp = Inputs(spark, root)
    wh = seeded_warehouse(inp, "rebuild", empty=True)
    run_backfill(inp, wh)
    return wh.read()[1]


def dimension_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The dimension after inserting every unseen car of the accepted snapshots."""
    inp = Inputs(spark, root)
    dim = inp.table("car_dim")
    return dim.select(*DIM_COLUMNS).unionByName(new_cars(accepted_loads(inp), dim).select(*DIM_COLUMNS))


def _runs(inp: Inputs) -> tuple[Loads, DataFrame]:
    loads = accepted_loads(inp)
    return loads, H.version_runs(inp.table("price_history"), loads.cars, loads.n)


def load_counts(spark: SparkSession, root: str) -> DataFrame:
    """New, changed, unchanged and removed cars of every accepted snapshot."""
    inp = Inputs(spark, root)
    loads, runs = _runs(inp)
    counts = H.load_events(runs).groupBy("seq", "kind").agg(F.count(F.lit(1)).alias("cars"))
    return counts.join(broadcast_if_small(loads.table), "seq").select(
        "source_filename", F.col("kind").alias("change_type"), "cars"
    )


def rate_only_versions(spark: SparkSession, root: str) -> DataFrame:
    """Per month, how many replacing versions come only from an exchange-rate move."""
    inp = Inputs(spark, root)
    loads, runs = _runs(inp)
    opened_at = loads.table.select("seq", F.col("load_ts").alias("opened_at"))
    replaced = runs.where(F.col("kind") == "changed").join(broadcast_if_small(opened_at), "seq")
    rate_only = F.col("price_foreign").eqNullSafe(F.col("prev_price_foreign")) & F.col(
        "currency_code_foreign"
    ).eqNullSafe(F.col("prev_currency"))
    out = replaced.groupBy(month_start(F.col("opened_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("replaced"), F.count_if(rate_only).alias("rate_only")
    )
    return out.withColumn("share", F.col("rate_only").cast("double") / F.col("replaced").cast("double"))


def open_versions_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Open versions after the backfill that disagree with the last accepted snapshot."""
    inp = Inputs(spark, root)
    loads = accepted_loads(inp)
    hist = inp.table("price_history")
    _, changed = backfill_tables(inp, inp.table("car_dim"), H.open_versions(hist), H.max_key(hist), loads)
    open_ = changed.where(F.col("effective_to").isNull()).select("car_sk", F.struct(*TRACKED).alias("o"))
    last = loads.batches.where(F.col("seq") == loads.n).select("car_sk", F.struct(*TRACKED).alias("b"))
    j = open_.join(last, "car_sk", "full_outer")
    differs = F.lit(False)
    for c in TRACKED:
        differs = differs | ~F.col(f"o.{c}").eqNullSafe(F.col(f"b.{c}"))
    status = (
        F.when(F.col("o").isNull(), F.lit("missing_version"))
        .when(F.col("b").isNull(), F.lit("extra_version"))
        .when(differs, F.lit("value_mismatch"))
    )
    return j.select("car_sk", status.alias("status")).where(F.col("status").isNotNull()).distinct()


# ---------------------------------------------------------------- one snapshot


@dataclass
class Batch:
    source_filename: str
    load_ts: object
    rows: DataFrame  # car_sk + tracked values + attributes


def snapshot_batch(inp: Inputs, source_filename: str | None = None, newest_by_name: bool = False, require_valid: bool = True) -> Batch:
    """One snapshot as a merge batch; by default the smallest name. Fails if the snapshot
    was rejected by validation (when ``require_valid``)."""
    files = inp.landed
    if source_filename is None:
        order = F.col("source_filename").desc() if newest_by_name else F.col("source_filename")
        source_filename = files.orderBy(order).select("source_filename").first()[0]
    landed = files.where(F.col("source_filename") == source_filename).select("collected_at").first()
    if landed is None:
        raise ValueError(f"no snapshot named {source_filename!r}")
    if require_valid and not inp.validate([source_filename]).first()["accepted"]:
        raise ValueError(f"snapshot {source_filename!r} was rejected by validation")
    t = landed[0]
    one_file = inp.snapshot_rows.where(F.col("source_filename") == source_filename)
    rows = inp.priced(one_file, ("mark", "model", "engine_volume", "year_of_manufacture")).select(
        F.col("id").alias("car_sk"),
        F.col("price_value").alias("price_foreign"),
        F.col("currency").alias("currency_code_foreign"),
        F.col("rub").alias("price_rub"),
        "ex_rate",
        "id",
        "mark",
        "model",
        "engine_volume",
        "year_of_manufacture",
    )
    return Batch(source_filename, t, rows)


def _first_batch(spark: SparkSession, root: str) -> tuple[Inputs, Batch]:
    """The first snapshot as the merge sees it; fails if validation rejects it."""
    inp = Inputs(spark, root)
    return inp, snapshot_batch(inp)


def scd2_merge(spark: SparkSession, root: str, source_filename: str | None = None) -> DataFrame:
    """The next history after merging one full snapshot (default: the first by name)."""
    inp = Inputs(spark, root)
    batch = snapshot_batch(inp, source_filename)
    hist = inp.table("price_history")
    changed, _ = H.merge_snapshot(H.open_versions(hist), batch.rows, batch.load_ts, batch.source_filename, H.max_key(hist), key_buckets(spark))
    return H.next_history(hist, changed)


def changed_keys(spark: SparkSession, root: str) -> DataFrame:
    """Open versions whose tracked values differ from the first snapshot's."""
    inp, batch = _first_batch(spark, root)
    cmp = H.compare_with_open(inp.table("price_history"), batch.rows)
    return cmp.where(F.col("kind") == "changed").select(F.col("o.sk").alias("sk"), "car_sk", *[F.col(f"b.{c}").alias(c) for c in TRACKED])


def close_changed(spark: SparkSession, root: str) -> DataFrame:
    """The changed open versions, closed at the first snapshot's collection time."""
    inp, batch = _first_batch(spark, root)
    cmp = H.compare_with_open(inp.table("price_history"), batch.rows)
    return H.close_rows(cmp, ("changed",), batch.load_ts)


def _last_snapshot(inp: Inputs) -> tuple[str, object, DataFrame]:
    last = inp.landed.orderBy(F.col("source_filename").desc()).select("source_filename", "collected_at").first()
    ids = inp.snapshot_rows.where(F.col("source_filename") == last[0]).select(F.col("id").alias("car_sk"))
    return last[0], last[1], ids


def removed_keys(spark: SparkSession, root: str) -> DataFrame:
    """Open versions of cars absent from the last snapshot."""
    inp = Inputs(spark, root)
    _, _, ids = _last_snapshot(inp)
    return H.open_versions(inp.table("price_history")).join(ids, "car_sk", "left_anti").select("sk", "car_sk")


def close_removed(spark: SparkSession, root: str) -> DataFrame:
    """Open versions of cars absent from the last snapshot, closed at its collection time."""
    inp = Inputs(spark, root)
    _, t, ids = _last_snapshot(inp)
    gone = H.open_versions(inp.table("price_history")).join(ids, "car_sk", "left_anti")
    return (
        gone.withColumn("effective_to", F.lit(t).cast("timestamp_ntz"))
        .withColumn("is_current", F.lit(False))
        .select(*HISTORY_COLUMNS)
    )


def new_versions(spark: SparkSession, root: str) -> DataFrame:
    """Cars of the first snapshot that need a new version, and why."""
    inp, batch = _first_batch(spark, root)
    hist = inp.table("price_history")
    cmp = H.opens_version(H.compare_with_open(hist, batch.rows))
    known = hist.select("car_sk").distinct().withColumn("_known", F.lit(True))
    out = cmp.join(known, "car_sk", "left")
    change_type = (
        F.when(F.col("kind") == "changed", F.lit("changed"))
        .when(F.col("_known"), F.lit("returning"))
        .otherwise(F.lit("new"))
    )
    return out.select("car_sk", *[F.col(f"b.{c}").alias(c) for c in TRACKED], change_type.alias("change_type"))


def opened_by_first_snapshot(inp: Inputs) -> DataFrame:
    """The versions the first snapshot's merge opens (keys above the existing ones)."""
    batch = snapshot_batch(inp)
    hist = inp.table("price_history")
    cmp = H.compare_with_open(hist, batch.rows)
    return H.opened_rows(cmp, batch.load_ts, batch.source_filename, H.max_key(hist), key_buckets(inp.spark))


def new_dimension_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot file, the cars the dimension does not hold yet."""
    inp = Inputs(spark, root)
    ids = inp.snapshot_rows.where(F.col("id").isNotNull()).select("source_filename", "id")
    dim = inp.table("car_dim").select(F.col("car_sk").alias("id"))
    return ids.join(dim, "id", "left_anti").distinct().select("source_filename", "id")


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys for every (file, car) pair above the history's keys, increasing with file.

    The files are numbered by name first: pairs of two numbers take a fraction of the memory
    that names do while they are sorted and counted."""
    inp = Inputs(spark, root)
    files = broadcast_if_small(number_files(inp.snapshot_rows.select("source_filename").distinct()))
    pairs = inp.snapshot_rows.select("source_filename", "id").join(files, "source_filename").select("seq", "id").distinct()
    keyed = H.assign_surrogate_keys(pairs, "seq", ["id"], H.max_key(inp.table("price_history")), key_buckets(spark))
    return keyed.join(files, "seq").select("source_filename", "id", "sk")


# ---------------------------------------------------------------- checked nightly load


class LoadRejected(RuntimeError):
    """The snapshot may not be loaded; the warehouse is left untouched."""


def stale_guard_name(hist: DataFrame) -> str | None:
    """The greatest file name a history holds: later loads must not sort before it."""
    return hist.agg(F.max("source_filename")).first()[0]


def load_snapshot(inp: Inputs, warehouse: Warehouse, source_filename: str, load_ts=None, allow_empty: bool = False) -> dict:
    """Load one full snapshot onto the warehouse as one all-or-nothing load.

    Order: stale guard, validation of this file (nulls, prices, repeated ids, missing
    rates), then dimension insert and merge, written as one new load. Returns the counts
    of new, changed, unchanged and removed cars. Reloading the same file changes
    nothing and writes nothing.

    Versions are dated by the snapshot's collection time unless ``load_ts`` is given
    (run-time dating; a reload at a later time and moved rates then opens new
    versions). A snapshot without rows is refused unless ``allow_empty``, in which case
    it closes every open version.
    """
    summary = warehouse.summary()
    guard = summary["guard"]
    if guard is not None and source_filename < guard:
        raise LoadRejected(f"stale snapshot {source_filename!r}: history already holds {guard!r}")
    vrow = inp.validate([source_filename]).first()
    if vrow is None:
        if not allow_empty:
            raise LoadRejected(f"snapshot {source_filename!r} has no rows")
        batch = empty_batch(inp, source_filename, load_ts)
    elif not vrow["accepted"]:
        raise LoadRejected(f"invalid snapshot {source_filename!r}: {vrow.asDict()}")
    else:
        batch = snapshot_batch(inp, source_filename, require_valid=False)
    if load_ts is not None:
        batch = Batch(batch.source_filename, load_ts, batch.rows)
    dim, _ = warehouse.read()
    open_ = warehouse.read_open()
    changed, compared = H.merge_snapshot(
        open_, batch.rows, batch.load_ts, batch.source_filename, summary["max_sk"], key_buckets(inp.spark)
    )
    first = H.first_seen_attributes(
        batch.rows.withColumn("load_ts", F.lit(batch.load_ts).cast("timestamp_ntz")).withColumn("seq", F.lit(1)),
        "seq",
        "load_ts",
    )
    # Cars, not versions: surplus open versions of a damaged history are closed on the way.
    seen = {r["kind"]: r for r in compared.groupBy("kind").agg(F.count_if("leads").alias("cars"), F.count_if(~F.col("leads")).alias("surplus")).collect()}
    counts = {kind: r["cars"] for kind, r in seen.items() if r["cars"]}
    if set(counts) <= {"unchanged"} and not any(r["surplus"] for r in seen.values()):
        return {"source_filename": source_filename, "counts": counts, "load_no": None}
    totals = {kind: counts.get(kind, 0) for kind in ("new", "changed", "unchanged", "removed")}
    info = {"job": "load", "files": load_log({source_filename: batch.load_ts}, [totals], summary["max_sk"])}
    load_no = warehouse.commit(H.new_dimension_rows(first, dim), changed, info)
    return {"source_filename": source_filename, "counts": counts, "load_no": load_no}


def empty_batch(inp: Inputs, source_filename: str, load_ts=None) -> Batch:
    """A snapshot without rows, timed by ``load_ts`` or by the time its name encodes."""
    t = load_ts
    if t is None:
        stamp = source_filename[len("cars-"):-len(".csv")]
        t = datetime.strptime(stamp, "%Y-%m-%d %H:%M:%S.%f")
    schema = "car_sk bigint, price_foreign decimal(14,2), currency_code_foreign string, price_rub decimal(30,12), ex_rate decimal(15,10), id bigint, mark string, model string, engine_volume decimal(4,1), year_of_manufacture int"
    return Batch(source_filename, t, inp.spark.createDataFrame([], schema))


def newest_landed(inp: Inputs) -> str:
    """The snapshot with the greatest landing time; the smaller name on a tie."""
    row = inp.landed.orderBy(F.col("landed_at").desc(), F.col("source_filename")).select("source_filename").first()
    if row is None:
        raise LoadRejected("no snapshot has landed")
    return row[0]


def warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """Nightly load of the newest landed snapshot onto the existing warehouse."""
    inp = Inputs(spark, root)
    wh = seeded_warehouse(inp, "nightly")
    load_snapshot(inp, wh, newest_landed(inp))
    return wh.read()[1]


def stale_snapshot_guard(spark: SparkSession, root: str) -> DataFrame:
    """For each file in arrival order, whether it is older than what the history holds when
    it arrives, with the files before it loaded."""
    inp = Inputs(spark, root)
    hist = inp.table("price_history")
    arrived = load_in_arrival_order(inp, H.open_versions(hist), stale_guard_name(hist), 0)
    rows = [(a.source_filename, k, a.stale, a.guard) for k, a in enumerate(arrived.files, start=1)]
    return spark.createDataFrame(rows, "source_filename string, arrival int, stale boolean, guard_name string")
