"""Entry points that take storage locations: the nightly load of the newest landed
snapshot, the backlog backfill, and the monthly report. These are what a scheduler
runs; each reads landed CSV files, the fetched rate documents and the warehouse folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaphist.operators.reports import monthly_dynamics
from snaphist.plans.context import Inputs
from snaphist.plans.history import load_snapshot, run_backfill
from snaphist.schemas import CAR_DIM, PRICE_HISTORY, RATE_DOCUMENTS
from snaphist.sinks.rates import RateArchive
from snaphist.sinks.warehouse import Warehouse
from snaphist.sources.documents import read_fetched_documents
from snaphist.sources.files import newest_landed_file, read_snapshot_files


def open_warehouse(spark: SparkSession, root: str, seed: str | None = None) -> Warehouse:
    """The warehouse under ``root``; ``seed`` optionally names a folder holding the
    ``car_dim`` and ``price_history`` tables it started from."""
    if seed is None:
        return Warehouse(spark, root)
    dim = spark.read.schema(CAR_DIM).parquet(f"{seed}/car_dim.parquet")
    hist = spark.read.schema(PRICE_HISTORY).parquet(f"{seed}/price_history.parquet")
    return Warehouse(spark, root, dim, hist)


def load_with_archive(inp: Inputs, documents: DataFrame, archive: RateArchive, warehouse: Warehouse, name: str) -> dict:
    """Add newly fetched rate documents to the stored archive, then load the snapshot ``name``
    priced from that archive alone. Without a good new document the last archived rates apply."""
    archive.add(documents)
    return load_snapshot(inp.with_archive(archive.rates()), warehouse, name)


def landed_inputs(spark: SparkSession, landing: str, rates: str | None, names: list[str] | None = None, rate_day=None) -> Inputs:
    """Inputs over a landing folder of snapshot CSVs and a Parquet folder of fetched rate
    documents. With ``names`` only those files are read (by path, so a growing landing
    folder is never scanned whole)."""
    if names is None:
        rows = read_snapshot_files(spark, landing, multiline=True)
    else:
        paths = [f"{landing.rstrip('/')}/{n}" for n in names]
        rows = read_snapshot_files(spark, paths[0], multiline=True) if len(paths) == 1 else read_snapshot_files(spark, landing, multiline=True).where(F.col("source_filename").isin(names))
    inp = Inputs(spark, "", rate_day=rate_day).with_table("car_snapshot_rows", rows)
    return inp if rates is None else inp.with_table("rate_documents", spark.read.schema(RATE_DOCUMENTS).parquet(rates))


def nightly_load(
    spark: SparkSession,
    landing: str,
    rates: str,
    warehouse: str,
    seed: str | None = None,
    rate_day=None,
    load_ts=None,
    allow_empty: bool = False,
) -> dict:
    """Load the newest landed snapshot (by modification time) as one all-or-nothing load.

    Stale or invalid snapshots raise ``LoadRejected`` and leave the warehouse as it
    was. Returns the new, changed, unchanged and removed counts. By default prices use
    the rate of the snapshot's own business day and versions are dated by its
    collection time; ``rate_day`` and ``load_ts`` give run-date pricing and dating
    instead, and ``allow_empty`` lets a header-only snapshot close every open version.
    """
    name = newest_landed_file(spark, landing)
    inp = landed_inputs(spark, landing, rates, [name], rate_day)
    return load_snapshot(inp, open_warehouse(spark, warehouse, seed), name, load_ts, allow_empty)


def nightly_load_from_files(spark: SparkSession, landing: str, fetched: str, archive: str, warehouse: str, seed: str | None = None) -> dict:
    """The nightly load from files alone: ``fetched`` is a folder of rate documents, one XML file
    each, and ``archive`` the stored rates, which new documents are added to first."""
    name = newest_landed_file(spark, landing)
    inp = landed_inputs(spark, landing, None, [name])
    return load_with_archive(inp, read_fetched_documents(spark, fetched), RateArchive(spark, archive), open_warehouse(spark, warehouse, seed), name)


def backfill(spark: SparkSession, landing: str, rates: str, warehouse: str, seed: str | None = None) -> int:
    """Apply every valid landed snapshot, in name order, as one load; rejected snapshots
    are listed with their reasons in the load folder. Returns the load number."""
    return run_backfill(landed_inputs(spark, landing, rates), open_warehouse(spark, warehouse, seed))


def monthly_report(spark: SparkSession, warehouse: str, seed: str | None = None) -> DataFrame:
    """The monthly price dynamics report over the warehouse's current load."""
    dim, hist = open_warehouse(spark, warehouse, seed).read()
    return monthly_dynamics(hist, dim)
