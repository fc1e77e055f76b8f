"""Reports over the type 2 history: the star join, monthly price dynamics per car and
per mark, model or year, slices and orderings, top movers, time-weighted prices,
price-change events and point-in-time views.

All measures are computed from versions (never from other rows' averages) with
aggregates that combine map-side, so a hot mark or month is pre-aggregated per task
before any shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaphist.functions.dates import month_start
from snaphist.schemas import TS

DYNAMICS = ("avg_price", "min_price", "max_price", "price_range")


def star_join(history: DataFrame, dim: DataFrame) -> DataFrame:
    """Every version with its car's attributes; versions of unknown cars drop out.

    The dimension side is left to AQE: it is broadcast at run time when its measured
    size is under the broadcast threshold, and sort-merge joined otherwise.
    """
    return history.join(dim, "car_sk", "inner").select(
        "sk",
        "car_sk",
        "mark",
        "model",
        "engine_volume",
        "year_of_manufacture",
        "price_rub",
        "effective_from",
        "effective_to",
        month_start(F.col("effective_from")).alias("month"),
    )


def _measures(with_count: bool) -> list[Column]:
    out = [F.count(F.lit(1)).alias("versions")] if with_count else []
    return out + [
        F.avg("price_rub").alias("avg_price"),
        F.min("price_rub").alias("min_price"),
        F.max("price_rub").alias("max_price"),
    ]


def _with_range(df: DataFrame) -> DataFrame:
    return df.withColumn("price_range", F.col("max_price") - F.col("min_price"))


def monthly_dynamics(history: DataFrame, dim: DataFrame) -> DataFrame:
    """Average, minimum, maximum and range of rouble prices per car and month of version
    start. ``avg_price`` is ``decimal(34,16)``, rounded half up, unweighted by duration."""
    joined = star_join(history, dim)
    agg = joined.groupBy("car_sk", "mark", "model", "year_of_manufacture", "month").agg(*_measures(False))
    return _with_range(agg).select(
        "car_sk", "mark", "model", "year_of_manufacture", "month", *DYNAMICS
    )


LEVELS = {
    "mark": ("mark",),
    "model": ("mark", "model"),
    "year": ("year_of_manufacture",),
    "all": (),
}


def dynamics_by(history: DataFrame, dim: DataFrame, level: str) -> DataFrame:
    """Monthly dynamics over all versions of the cars of each mark, model or year."""
    keys = LEVELS[level]
    joined = star_join(history, dim)
    agg = joined.groupBy(*keys, "month").agg(*_measures(True))
    return _with_range(agg).select(*keys, "month", "versions", *DYNAMICS)


def dynamics_rollup(history: DataFrame, dim: DataFrame) -> DataFrame:
    """The mark, model and year breakdowns plus a monthly total in one pass.

    One grouping-sets aggregate (a single Expand, map-side combined) instead of four
    scans; ``grouping_id`` tells the level of each row.
    """
    joined = star_join(history, dim).select("mark", "model", "year_of_manufacture", "month", "price_rub")
    sets = [["mark", "month"], ["mark", "model", "month"], ["year_of_manufacture", "month"], ["month"]]
    agg = joined.groupingSets(sets, "mark", "model", "year_of_manufacture", "month").agg(
        *_measures(True), F.grouping_id().alias("_gid")
    )
    # grouping_id bits, most significant first: mark, model, year, month (1 = not grouped).
    level = (
        F.when(F.col("_gid") == 0b0110, F.lit("mark"))
        .when(F.col("_gid") == 0b0010, F.lit("model"))
        .when(F.col("_gid") == 0b1100, F.lit("year"))
        .when(F.col("_gid") == 0b1110, F.lit("all"))
    )
    return _with_range(agg).select(
        level.alias("level"), "mark", "model", "year_of_manufacture", "month", "versions", *DYNAMICS
    )


def report_slice(report: DataFrame, mark=None, model=None, year_of_manufacture=None) -> DataFrame:
    """Rows whose attributes equal every given value exactly; ``None`` means no filter.
    The filters sit on grouping columns, so Catalyst pushes them below the aggregate and
    into the dimension scan."""
    out = report
    for col, value in (("mark", mark), ("model", model), ("year_of_manufacture", year_of_manufacture)):
        if value is not None:
            out = out.where(F.col(col) == F.lit(value))
    return out


def report_order(report: DataFrame) -> DataFrame:
    """The published report order: by car, then month, without the car key."""
    return report.orderBy("car_sk", "month").drop("car_sk")


def top_movers(report: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the ``k`` cars with the widest price range (smaller ``car_sk`` first on
    ties). Catalyst keeps only the top ``k`` of each month per task before the shuffle
    (window group limit), so a month's full car list never meets in one task."""
    w = Window.partitionBy("month").orderBy(F.col("price_range").desc(), F.col("car_sk").asc())
    return (
        report.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("month", F.col("rank").cast("int").alias("rank"), "car_sk", "mark", "model", "price_range")
    )


def time_weighted_monthly(history: DataFrame, until: datetime) -> DataFrame:
    """Average rouble price per car and calendar month, weighted by how long each version
    was valid inside the month. Open versions end at ``until``; gaps count nothing.

    Each version is cut into the months it spans (a short ``sequence``), so the work
    stays per row until the final (car, month) aggregate.
    """
    end = F.coalesce(F.col("effective_to"), F.lit(until).cast(TS))
    v = history.select("car_sk", "price_rub", F.col("effective_from").alias("s"), end.alias("e")).where(
        F.col("e") > F.col("s")
    )
    months = F.sequence(
        month_start(F.col("s")), month_start(F.col("e") - F.expr("INTERVAL 1 MICROSECOND")), F.expr("INTERVAL 1 MONTH")
    )
    cut = v.select("car_sk", "price_rub", "s", "e", F.explode(months).alias("month"))
    lo = F.greatest(F.col("s"), F.col("month"))
    hi = F.least(F.col("e"), F.col("month") + F.expr("INTERVAL 1 MONTH"))
    micros = F.unix_micros(hi.cast("timestamp")) - F.unix_micros(lo.cast("timestamp"))
    cut = cut.select("car_sk", "month", "price_rub", micros.alias("us")).where(F.col("us") > 0)
    agg = cut.groupBy("car_sk", "month").agg(
        F.sum("us").alias("us"), F.sum(F.col("price_rub").cast("double") * F.col("us").cast("double")).alias("pw")
    )
    return agg.select(
        "car_sk",
        F.col("month").cast(TS).alias("month"),
        F.round(F.col("us") / F.lit(1_000_000)).cast("long").alias("covered_seconds"),
        (F.col("pw") / F.col("us").cast("double")).alias("weighted_price"),
    )


def price_change_events(history: DataFrame) -> DataFrame:
    """Every change of a car's foreign price or currency between consecutive versions,
    with the previous values; rate-only versions give no row."""
    w = Window.partitionBy("car_sk").orderBy("effective_from", "sk")
    prev = history.select(
        "car_sk",
        "effective_from",
        "price_foreign",
        "currency_code_foreign",
        F.lag("price_foreign").over(w).alias("prev_price"),
        F.lag("currency_code_foreign").over(w).alias("prev_currency"),
        F.lag("effective_to").over(w).alias("prev_to"),
        F.row_number().over(w).alias("_n"),
    )
    changed = (F.col("_n") > 1) & (
        ~F.col("price_foreign").eqNullSafe(F.col("prev_price"))
        | ~F.col("currency_code_foreign").eqNullSafe(F.col("prev_currency"))
    )
    same_currency = F.col("currency_code_foreign").eqNullSafe(F.col("prev_currency"))
    pct = F.when(same_currency, F.col("price_foreign").cast("double") / F.col("prev_price").cast("double") - 1.0)
    return prev.where(changed).select(
        "car_sk",
        "effective_from",
        "prev_price",
        "price_foreign",
        "prev_currency",
        "currency_code_foreign",
        pct.alias("pct_change"),
        (~F.col("prev_to").eqNullSafe(F.col("effective_from"))).alias("gap"),
    )


def as_of(history: DataFrame, dim: DataFrame, at: datetime) -> DataFrame:
    """The price list as it stood at ``at``: versions valid at that instant."""
    t = F.lit(at).cast(TS)
    valid = history.where((F.col("effective_from") <= t) & (F.col("effective_to").isNull() | (F.col("effective_to") > t)))
    return valid.join(dim, "car_sk", "left").select(
        "car_sk", "sk", "mark", "model", "price_foreign", "currency_code_foreign", "price_rub"
    )


def current_versions(history: DataFrame, dim: DataFrame) -> DataFrame:
    """Open versions with their car's attributes (null for cars missing from the dimension)."""
    return (
        history.where(F.col("effective_to").isNull())
        .join(dim, "car_sk", "left")
        .select(
            "sk",
            "car_sk",
            "mark",
            "model",
            "year_of_manufacture",
            "price_foreign",
            "currency_code_foreign",
            "price_rub",
            "effective_from",
        )
    )
