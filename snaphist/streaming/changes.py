"""Apply the operational table's change feed as it arrives, one complete day at a time.

A day is complete once a change of a later day has arrived (changes arrive in
``change_id`` order), or when the caller flushes at the end of the feed. The table, the
changes of days not yet complete and the ids of applied changes are committed together
with the micro-batch id, so a replayed batch or a redelivered change has no effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaphist.operators.listings import apply_changes, distinct_changes
from snaphist.schemas import CAR_LISTINGS, LISTING_CHANGES
from snaphist.sinks.state import StateStore
from snaphist.streaming.loads import ANY_AGE

_APPLIED = T.StructType([T.StructField("change_id", T.LongType())])
_CEILING = T.StructType([T.StructField("ceiling", T.LongType())])


def change_state(spark: SparkSession, root: str) -> StateStore:
    """The change feed's state: the table, days still waiting, applied change ids, next id."""
    return StateStore(
        spark,
        root,
        {"cars": CAR_LISTINGS, "pending": LISTING_CHANGES, "applied": _APPLIED, "ceiling": _CEILING},
        grows=("applied",),
    )


def seed(state: StateStore, table: DataFrame) -> None:
    """Start the state from the current operational table."""
    if state.last_batch() < 0 and state._latest() is None:
        spark = table.sparkSession
        ceiling = table.agg(F.max("id")).first()[0] or 0
        state.commit(
            {
                "cars": table,
                "pending": spark.createDataFrame([], LISTING_CHANGES),
                "applied": spark.createDataFrame([], _APPLIED),
                "ceiling": spark.createDataFrame([(int(ceiling),)], _CEILING),
            },
            -1,
        )


def apply_batch(state: StateStore, changes: DataFrame, batch_id: int, flush: bool = False, buckets: int = 64) -> None:
    """Add a micro-batch of changes and apply every day that is now complete.

    Changes already applied are known by their ids, so a replayed batch changes nothing.
    """
    spark = changes.sparkSession
    applied = state.read("applied")
    pending = (
        distinct_changes(state.read("pending").unionByName(changes.select(*LISTING_CHANGES.fieldNames())))
        .join(applied, "change_id", "left_anti")
        .cache()
    )
    last_day = pending.agg(F.max("change_date")).first()[0]
    if last_day is None:
        return
    ready = pending if flush else pending.where(F.col("change_date") < F.lit(last_day))
    waiting = pending.join(ready.select("change_id"), "change_id", "left_anti")
    cars = state.read("cars")
    ceiling = state.read("ceiling").first()[0]
    feed_max = ready.agg(F.max("car_id")).first()[0] or 0
    base = int(max(ceiling, feed_max))
    new_cars = apply_changes(cars, ready, base, buckets)
    issued = ready.where(F.col("op") == "insert").count()
    state.commit(
        {
            "cars": new_cars,
            "pending": waiting,
            "applied": ready.select("change_id"),
            "ceiling": spark.createDataFrame([(base + int(issued),)], _CEILING),
        },
        batch_id,
    )
    pending.unpersist()


def change_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """The change feed folder as a stream of change rows."""
    reader = spark.readStream.option("maxFileAge", ANY_AGE).schema(LISTING_CHANGES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def run_change_feed(spark: SparkSession, folder: str, state: StateStore, checkpoint: str, max_files: int | None = None, buckets: int = 64) -> None:
    """Apply what has arrived and stop; days still incomplete wait in the state."""
    (
        change_stream(spark, folder, max_files)
        .writeStream.foreachBatch(lambda df, bid: apply_batch(state, df, bid, False, buckets))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def flush(state: StateStore, buckets: int = 64) -> None:
    """Apply the waiting days once the feed is known to be complete."""
    spark = state.spark
    apply_batch(state, spark.createDataFrame([], LISTING_CHANGES), state.last_batch(), True, buckets)
