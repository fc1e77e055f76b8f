"""Operations on the operational table of cars on sale: delete and update by key from
change tables, apply a day-by-day change feed, and draw an exact seeded sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaphist.schemas import LISTING_COLUMNS


def delete_keys(table: DataFrame, keys: DataFrame, key: str = "id") -> DataFrame:
    """Every row whose key is not listed; repeated or unknown keys are harmless."""
    return table.join(keys.select(F.col(key)).where(F.col(key).isNotNull()), key, "left_anti")


def latest_updates(changes: DataFrame) -> DataFrame:
    """Per car, the price of its update with the greatest ``change_id`` (taken as given,
    even when that update carries no price)."""
    upd = changes.where(F.col("op") == "update").where(F.col("car_id").isNotNull())
    return upd.groupBy(F.col("car_id").alias("id")).agg(
        F.max_by("price", "change_id").alias("_new_price"), F.lit(True).alias("_updated")
    )


def update_prices(table: DataFrame, updates: DataFrame) -> DataFrame:
    """Set new prices by key; updates of absent keys add nothing."""
    return (
        table.join(updates, "id", "left")
        .withColumn("price", F.when(F.col("_updated"), F.col("_new_price")).otherwise(F.col("price")))
        .select(*LISTING_COLUMNS)
    )


def distinct_changes(changes: DataFrame) -> DataFrame:
    """A change delivered twice (same ``change_id``) counts once."""
    return changes.dropDuplicates(["change_id"])


def apply_changes(table: DataFrame, changes: DataFrame, base_id: int, buckets: int = 64) -> DataFrame:
    """Apply the change feed day by day: each day's deletes, then updates, then inserts.

    Inserted cars get fresh ids above ``base_id``, which the caller takes above every id
    of the table and of the feed, so no later change can name them. For a car of the
    table the day loop therefore reduces to its own events: it survives only if no day
    deletes it (a delete is final, and an update on the delete's day comes after it),
    and its price is that of its last update by (day, change_id). One aggregate per car
    replaces the loop over days.
    """
    from snaphist.operators.history import assign_surrogate_keys

    ch = distinct_changes(changes)
    events = ch.where(F.col("op").isin("delete", "update") & F.col("car_id").isNotNull())
    per_car = events.groupBy(F.col("car_id").alias("id")).agg(
        F.count_if(F.col("op") == "delete").alias("_deletes"),
        F.max_by(
            F.when(F.col("op") == "update", F.col("price")),
            F.when(F.col("op") == "update", F.struct("change_date", "change_id")),
        ).alias("_new_price"),
        F.count_if(F.col("op") == "update").alias("_updates"),
    )
    kept = (
        table.join(per_car, "id", "left")
        .where(F.coalesce(F.col("_deletes"), F.lit(0)) == 0)
        .withColumn("price", F.when(F.col("_updates") > 0, F.col("_new_price")).otherwise(F.col("price")))
        .select(*LISTING_COLUMNS)
    )
    inserts = ch.where(F.col("op") == "insert")
    keyed = assign_surrogate_keys(inserts, "change_date", ["change_id"], base_id, buckets, key="new_id")
    born = keyed.select(F.col("new_id").alias("id"), *[c for c in LISTING_COLUMNS if c != "id"])
    return kept.unionByName(born)


def id_ceiling(table: DataFrame, changes: DataFrame) -> int:
    """The greatest id of the table or named by the feed (one scalar to the driver)."""
    a = table.agg(F.max("id")).first()[0] or 0
    b = changes.agg(F.max("car_id")).first()[0] or 0
    return int(max(a, b))


def sample_exact(df: DataFrame, n: int, seed: int, key: str) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, reproducible from ``seed``.

    Each row gets a pseudo-random rank from a hash of the seed and its key; the ``n``
    smallest ranks are a uniform draw without replacement. Planned as a top-k (each task
    keeps its ``n`` best before the final merge), never a full sort.
    """
    rank = F.xxhash64(F.lit(seed), F.col(key))
    return df.withColumn("_r", rank).orderBy("_r", key).limit(n).drop("_r")
