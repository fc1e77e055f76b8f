"""Approximate aggregates for planning: distinct cars, price quantiles and hot marks.

All three are mergeable sketches (HyperLogLog, a quantile summary) or plain counts
combined map-side, so they cost one pass and a small shuffle however skewed the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaphist.functions.dates import month_start


def distinct_cars_monthly(rows: DataFrame, precision: int = 14) -> DataFrame:
    """Estimated distinct cars per mark and month of collection.

    A HyperLogLog sketch of ``2 ** precision`` registers: under 1% standard error. It lists
    the values of small groups themselves, so those are exact.
    """
    return (
        rows.where(F.col("mark").isNotNull())
        .groupBy("mark", month_start(F.col("collected_at")).alias("month"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("id", precision)).alias("cars"))
    )


def price_quantiles(priced: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 25th, 50th, 75th and 90th percentiles of rouble prices per mark and
    month; rank error at most ``1/accuracy`` of the group's rows."""
    q = F.percentile_approx(F.col("rub").cast("double"), [0.25, 0.5, 0.75, 0.9], accuracy)
    out = priced.groupBy("mark", month_start(F.col("collected_at")).alias("month")).agg(q.alias("q"))
    return out.select(
        "mark", "month", *[F.col("q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75", "p90"))]
    )


def hot_marks(rows: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Marks holding at least ``min_share`` of all rows, with their share.

    Per-mark counts combine map-side; the total is a window over the per-mark table,
    whose size is the number of marks."""
    counts = rows.groupBy("mark").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    shares = counts.select("mark", (F.col("n") / total).cast("double").alias("share"))
    return shares.where(F.col("mark").isNotNull() & (F.col("share") >= min_share))
