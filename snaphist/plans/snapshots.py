"""Queries over landed snapshots: validation with quarantine, diffs, lifecycles, name
checks, currency exposure and approximate planning figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaphist.operators import approx as A
from snaphist.operators import snapshots as S
from snaphist.operators.common import broadcast_if_small
from snaphist.plans.context import Inputs
from snaphist.session import new_work_dir

SNAPSHOT_NAME_CHECK_SQL = """
SELECT DISTINCT source_filename, collected_at,
       CASE WHEN regexp_matches(source_filename, '^cars-\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}\\.\\d{6}\\.csv$')
            THEN strptime(regexp_extract(source_filename, '^cars-(.*)\\.csv$', 1), '%Y-%m-%d %H:%M:%S.%f') END AS name_time,
       'cars-' || strftime(collected_at, '%Y-%m-%d %H:%M:%S.%f') || '.csv' AS expected_name,
       coalesce(name_time = collected_at, false) AS matches
FROM car_snapshot_rows
"""


# All rows of the file that landed last (smaller name on a tie), in DuckDB.
LATEST_SNAPSHOT_SQL = """
SELECT * FROM car_snapshot_rows
WHERE source_filename = (
  SELECT source_filename FROM car_snapshot_rows
  GROUP BY source_filename ORDER BY min(landed_at) DESC, source_filename LIMIT 1)
"""


QUARANTINED = ("source_filename", "id", "mark", "model", "engine_volume", "year_of_manufacture", "currency", "price", "collected_at")


def quarantine(inp: Inputs, folder: str) -> None:
    """Write all rows of every rejected snapshot to ``folder``, as they landed, with the faults of
    the file and of the row itself."""
    rejected = broadcast_if_small(S.file_faults(inp.validation))
    rows = inp.snapshot_rows.join(rejected.select("source_filename"), "source_filename", "left_semi")
    faults = S.row_faults(inp.priced(rows, ("mark", "model", "engine_volume", "year_of_manufacture", "collected_at")))
    faults.join(rejected, "source_filename").select(*QUARANTINED, "file_reasons", "row_reasons").write.mode("errorifexists").parquet(folder)


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine as written: rows of rejected snapshots and what is wrong with them."""
    folder = new_work_dir(spark, "quarantine")
    quarantine(Inputs(spark, root), folder)
    return spark.read.parquet(folder)


def snapshot_validation(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot file: counts of bad rows, repeated ids, missing rate codes, and
    whether it may be loaded; rejected files' rows go to a quarantine folder."""
    inp = Inputs(spark, root)
    quarantine(inp, new_work_dir(spark, "quarantine"))
    return inp.validation


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Cars added, removed and repriced between each file and the one before it."""
    inp = Inputs(spark, root)
    return S.snapshot_diff(inp.snapshot_rows, S.number_files(inp.landed))


def car_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Each car's first and last appearance, presence, returns and price changes."""
    inp = Inputs(spark, root)
    return S.car_lifecycle(inp.snapshot_rows, S.number_files(inp.landed))


def snapshot_name_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each file name encodes its collection time, so name order is time order."""
    return S.name_check(Inputs(spark, root).snapshot_rows)


def currency_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Daily rouble value of the cars on offer per currency, from accepted snapshots."""
    inp = Inputs(spark, root)
    return S.currency_exposure(inp.priced(), inp.validation.where("accepted"))


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the newest landed file (greatest landing time, smaller name on a tie)."""
    inp = Inputs(spark, root)
    newest = inp.landed.orderBy(F.col("landed_at").desc(), F.col("source_filename")).select("source_filename").first()
    if newest is None:
        raise ValueError("no snapshot has landed")
    return inp.snapshot_rows.where(F.col("source_filename") == newest[0])


def approx_distinct_cars_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct cars per mark and month, from one sketch pass."""
    return A.distinct_cars_monthly(Inputs(spark, root).snapshot_rows)


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate rouble price quartiles and 90th percentile per mark and month."""
    inp = Inputs(spark, root)
    acc = broadcast_if_small(inp.validation.where("accepted").select("source_filename"))
    return A.price_quantiles(inp.priced(extra=("mark", "collected_at")).join(acc, "source_filename", "left_semi"))


def approx_hot_marks(spark: SparkSession, root: str) -> DataFrame:
    """Marks holding at least 5% of the snapshot rows, to plan for skew."""
    return A.hot_marks(Inputs(spark, root).snapshot_rows)
