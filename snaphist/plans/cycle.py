"""The daily market cycle: change the table of cars on sale, export it as that day's snapshot,
and load the exported file into the warehouse."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaphist.operators.listings import apply_changes
from snaphist.plans.context import Inputs
from snaphist.plans.history import LoadRejected, key_buckets, load_snapshot, seeded_warehouse
from snaphist.schemas import CAR_LISTINGS
from snaphist.session import new_work_dir
from snaphist.sinks.files import snapshot_file_name, stamp, write_snapshot
from snaphist.sinks.tables import ReplaceableTable
from snaphist.sinks.warehouse import Warehouse
from snaphist.sources.files import read_snapshot_files

EVENING = time(23)


def run_day(inp: Inputs, cars: ReplaceableTable, changes: DataFrame, day: date, landing: str, warehouse: Warehouse, lowest_id: int) -> str | None:
    """One day's cycle; returns why the load was refused, if it was.

    A refused snapshot leaves the warehouse as it was; the table of cars keeps its changes.
    New cars get ids above ``lowest_id``.
    """
    spark, t = inp.spark, datetime.combine(day, EVENING)
    current = cars.read()
    highest = max(lowest_id, current.agg(F.max("id")).first()[0] or 0)
    cars.replace(apply_changes(current, changes.where(F.col("change_date") == day), highest, key_buckets(spark)))
    name = snapshot_file_name(t)
    exported = write_snapshot(stamp(cars.read(), t), landing, name)
    snapshot = inp.with_table("car_snapshot_rows", read_snapshot_files(spark, exported, multiline=True))
    try:
        load_snapshot(snapshot, warehouse, name, allow_empty=True)
    except LoadRejected as refusal:
        return str(refusal)
    return None


def run_market_days(inp: Inputs, cars: ReplaceableTable, changes: DataFrame, landing: str, warehouse: Warehouse, refused: str) -> None:
    """Run the cycle for every day of the change feed, in order.

    Each day starts from the tables and files that the day before left on disk. Refused days
    are appended to the folder ``refused`` with the reason.
    """
    inp.rates_small  # rates are parsed once for all days
    named = changes.agg(F.max("car_id")).first()[0] or 0
    known = warehouse.read()[0].agg(F.max("car_sk")).first()[0] or 0
    versioned = warehouse.read()[1].agg(F.max("car_sk")).first()[0] or 0
    for day in [r[0] for r in changes.select("change_date").distinct().orderBy("change_date").collect()]:
        reason = run_day(inp, cars, changes, day, landing, warehouse, max(named, known, versioned))
        if reason:
            inp.spark.createDataFrame([(day, reason)], "change_date date, reason string").write.mode("append").parquet(refused)


def daily_market_cycle(spark: SparkSession, root: str) -> DataFrame:
    """The price history after every day of the change feed went through the cycle."""
    inp, work = Inputs(spark, root), new_work_dir(spark, "cycle")
    cars = ReplaceableTable(spark, f"{work}/cars", CAR_LISTINGS, inp.table("car_listings"))
    warehouse = seeded_warehouse(inp, "cycle-warehouse")
    run_market_days(inp, cars, inp.table("listing_changes"), f"{work}/landing", warehouse, f"{work}/refused")
    return warehouse.read()[1]
