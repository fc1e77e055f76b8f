"""Queries on the operational car table: deletes, updates, the daily change feed and
seeded sampling of the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaphist.operators import listings as L
from snaphist.plans.context import Inputs
from snaphist.plans.history import key_buckets
from snaphist.schemas import CAR_LISTINGS
from snaphist.session import new_work_dir
from snaphist.sinks.tables import ReplaceableTable

DELETE_BY_KEY_SQL = """
SELECT * FROM car_listings l
WHERE NOT EXISTS (SELECT 1 FROM listing_changes c WHERE c.op = 'delete' AND c.car_id = l.id)
"""

UPDATE_BY_KEY_SQL = """
SELECT l.id, l.mark, l.model, l.engine_volume, l.year_of_manufacture, l.currency,
       CASE WHEN u.car_id IS NULL THEN l.price ELSE u.price END AS price
FROM car_listings l
LEFT JOIN (SELECT car_id, arg_max_null(price, change_id) AS price
           FROM listing_changes WHERE op = 'update' GROUP BY car_id) u ON u.car_id = l.id
"""


def delete_by_key(spark: SparkSession, root: str) -> DataFrame:
    """The table without every car named by a delete of the feed."""
    inp = Inputs(spark, root)
    keys = inp.table("listing_changes").where(F.col("op") == "delete").select(F.col("car_id").alias("id"))
    return L.delete_keys(inp.table("car_listings"), keys)


def update_by_key(spark: SparkSession, root: str) -> DataFrame:
    """The table with each car's latest updated price."""
    inp = Inputs(spark, root)
    return L.update_prices(inp.table("car_listings"), L.latest_updates(inp.table("listing_changes")))


def apply_change_feed(table: ReplaceableTable, changes: DataFrame, buckets: int = 64) -> int:
    """Apply a change feed to the operational table and replace its content with the new
    state in one step; returns the new version."""
    current = table.read()
    return table.replace(L.apply_changes(current, changes, L.id_ceiling(current, changes), buckets))


def apply_daily_changes(spark: SparkSession, root: str) -> DataFrame:
    """The operational table after applying the whole change feed day by day, written as
    the table's new content and read back."""
    inp = Inputs(spark, root)
    table = ReplaceableTable(spark, new_work_dir(spark, "listings"), CAR_LISTINGS, inp.table("car_listings"))
    apply_change_feed(table, inp.table("listing_changes"), key_buckets(spark))
    return table.read()


def sample_exact(spark: SparkSession, root: str, n: int = 10, seed: int = 42) -> DataFrame:
    """Exactly ``n`` catalogue models, reproducible from ``seed``."""
    return L.sample_exact(Inputs(spark, root).table("car_catalog"), n, seed, "model_id")
