"""Data checks that replace database constraints: required columns, unique keys,
foreign keys and the invariants of a type 2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One row per required column holding nulls: (table, 'null', column, null, count).

    One aggregate over the table (a single partial + final ``count_if`` per column),
    unpivoted into rows."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = agg.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("count")) for c in columns])).alias("s")
    )
    return stacked.select(
        F.lit(table).alias("table_name"),
        F.lit("null").alias("kind"),
        "s.column_name",
        F.lit(None).cast("string").alias("ref"),
        F.col("s.count").cast("long").alias("count"),
    ).where(F.col("count") > 0)


def duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """One row per key value occurring more than once."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit("duplicate").alias("kind"),
            F.lit(key).alias("column_name"),
            F.col(key).cast("string").alias("ref"),
            F.col("count").cast("long").alias("count"),
        )
    )


def orphans(history: DataFrame, dim: DataFrame) -> DataFrame:
    """History rows whose car is missing from the dimension."""
    return history.join(dim.select("car_sk"), "car_sk", "left_anti")


def history_violations(history: DataFrame, dim: DataFrame) -> DataFrame:
    """Every violation of the warehouse's constraints and history invariants.

    ``overlap`` pairs come from neighbouring versions: versions of a car are sorted by
    start, and a version overlaps a later one exactly when it ends after the later one
    starts. A running maximum of earlier ends finds every earlier version still open at
    each start without emitting all pairs of a car's versions; each overlapping pair is
    then produced by a range join limited to the versions flagged this way.
    """
    spark = history.sparkSession
    hist_cols = [c for c in history.columns if c != "effective_to"]
    nulls = [
        null_counts(history, "price_history", hist_cols),
        null_counts(dim, "car_dim", dim.columns),
    ]
    out = []
    for n in nulls:
        out.append(n.select(F.lit("null").alias("kind"), F.col("column_name").alias("ref"), F.lit(None).cast("long").alias("sk"), F.col("count").alias("rows")))
    for df, table, key in ((history, "price_history", "sk"), (dim, "car_dim", "car_sk")):
        d = duplicate_keys(df, table, key)
        out.append(d.select(F.lit("duplicate_key").alias("kind"), "ref", F.lit(None).cast("long").alias("sk"), F.col("count").alias("rows")))
    orph = orphans(history, dim)
    out.append(orph.select(F.lit("orphan").alias("kind"), F.col("car_sk").cast("string").alias("ref"), "sk", F.lit(1).cast("long").alias("rows")))
    mismatch = history.where(F.col("is_current") != F.col("effective_to").isNull())
    out.append(mismatch.select(F.lit("open_mismatch").alias("kind"), F.lit(None).cast("string").alias("ref"), "sk", F.lit(1).cast("long").alias("rows")))
    bad = history.where(F.col("effective_to").isNotNull() & (F.col("effective_to") <= F.col("effective_from")))
    out.append(bad.select(F.lit("bad_interval").alias("kind"), F.lit(None).cast("string").alias("ref"), "sk", F.lit(1).cast("long").alias("rows")))
    two_open = history.where(F.col("effective_to").isNull()).groupBy("car_sk").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    out.append(two_open.select(F.lit("two_open").alias("kind"), F.col("car_sk").cast("string").alias("ref"), F.lit(None).cast("long").alias("sk"), F.col("n").cast("long").alias("rows")))
    out.append(overlaps(history))
    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o)
    return res


def overlaps(history: DataFrame) -> DataFrame:
    """One row per overlapping pair of versions of a car, ``sk`` = the earlier start;
    ``rows`` counts the two versions of the pair."""
    far = F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")
    v = history.select("car_sk", "sk", "effective_from", F.coalesce("effective_to", far).alias("end"))
    w = Window.partitionBy("car_sk").orderBy("effective_from", "sk").rowsBetween(Window.unboundedPreceding, -1)
    # A version is "hit" when some earlier-starting version of the car ends after it starts.
    hit = v.withColumn("_prev_end", F.max("end").over(w)).where(F.col("_prev_end") > F.col("effective_from"))
    later = hit.select("car_sk", F.col("sk").alias("later_sk"), F.col("effective_from").alias("later_from"), F.col("end").alias("later_end"))
    earlier = v.alias("e")
    pairs = later.join(earlier, "car_sk").where(
        ((F.col("e.effective_from") < F.col("later_from")) | ((F.col("e.effective_from") == F.col("later_from")) & (F.col("e.sk") < F.col("later_sk"))))
        & (F.col("e.end") > F.col("later_from"))
        & (F.col("later_end") > F.col("later_from"))
    )
    return pairs.select(
        F.lit("overlap").alias("kind"),
        F.col("car_sk").cast("string").alias("ref"),
        F.col("e.sk").alias("sk"),
        F.lit(2).cast("long").alias("rows"),
    )
