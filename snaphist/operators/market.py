"""Reports on how the market moves: price levels of the same cars, causes of rouble price
moves, time on sale, prices against peers, and outdated dimension attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaphist.functions.dates import month_start

MOVE = "decimal(38,12)"
ATTRIBUTES = ("mark", "model", "engine_volume", "year_of_manufacture")


def next_month(t: Column, months: int = 1) -> Column:
    return (t + F.make_interval(months=F.lit(months))).cast("timestamp_ntz")


def price_index(history: DataFrame, dim: DataFrame) -> DataFrame:
    """Per mark and month, the price level of cars that were on sale at two month ends in a row.

    Each month multiplies the index (100 in the mark's first month) by the geometric mean of
    those cars' price ratios, so cars that come and go don't move it. Only versions valid at
    some month's end are spread over months, and marks are summed before the shuffle.
    """
    last = history.agg(month_start(F.max("effective_from"))).first()[0]
    last = F.lit(last).cast("timestamp_ntz")
    until = F.least(last, F.coalesce(next_month(month_start(F.col("effective_to")), -1), last))
    held = history.withColumns({"first": month_start(F.col("effective_from")), "until": until}).where("first <= until")
    months = F.explode(F.sequence("first", "until", F.make_interval(months=F.lit(1)))).alias("month")
    ends = held.select("car_sk", "effective_from", "sk", "price_rub", months).groupBy("car_sk", "month").agg(F.max_by("price_rub", F.struct("effective_from", "sk")).alias("price")).where("price > 0")
    by_car = Window.partitionBy("car_sk").orderBy("month")
    before = F.when(F.lag("month").over(by_car) == next_month(F.col("month"), -1), F.lag("price").over(by_car))
    moved = ends.withColumn("step", F.ln(F.col("price").cast("double") / before.cast("double")))
    by_mark = moved.join(dim.select("car_sk", "mark"), "car_sk").groupBy("mark", "month").agg(F.count("step").alias("cars"), F.coalesce(F.avg("step"), F.lit(0.0)).alias("step"))
    every = by_mark.groupBy("mark").agg(F.min("month").alias("start")).select("mark", F.explode(F.sequence("start", last, F.make_interval(months=F.lit(1)))).alias("month"))
    so_far = Window.partitionBy("mark").orderBy("month")
    level = 100 * F.exp(F.sum(F.coalesce("step", F.lit(0.0))).over(so_far))
    return every.join(by_mark, ["mark", "month"], "left").select("mark", "month", F.coalesce("cars", F.lit(0)).cast("long").alias("cars"), level.alias("price_index"))


def move_attribution(history: DataFrame, dim: DataFrame) -> DataFrame:
    """Per mark and month, how much of the rouble price moves came from exchange rates, from new
    prices, and from a change of currency. The parts add up exactly."""
    by_car = Window.partitionBy("car_sk").orderBy("effective_from", "sk")
    was = {c: F.lag(c).over(by_car) for c in ("sk", "price_foreign", "currency_code_foreign", "ex_rate", "price_rub")}
    moves = history.select("*", *(v.alias(f"old_{c}") for c, v in was.items())).where("old_sk is not null")
    total = (F.col("price_rub") - F.col("old_price_rub")).cast(MOVE)
    rate = (F.col("old_price_foreign") * (F.col("ex_rate") - F.col("old_ex_rate"))).cast(MOVE)
    same = F.col("currency_code_foreign").eqNullSafe(F.col("old_currency_code_foreign"))
    # Long decimals are slow, so only what the other parts follow from is summed by row.
    parts = {"same": F.when(same, total), "rate": F.when(same, rate), "other": F.when(~same, total)}
    found = moves.select("car_sk", month_start(F.col("effective_from")).alias("month"), *(v.alias(k) for k, v in parts.items())).join(dim.select("car_sk", "mark"), "car_sk")
    sums = found.groupBy("mark", "month").agg(F.count("*").alias("moves"), *(F.coalesce(F.sum(k), F.lit(0)).cast("decimal(37,12)").alias(k) for k in parts))
    columns = {"rub_move": F.col("same") + F.col("other"), "rate_move": F.col("rate"), "price_move": F.col("same") - F.col("rate"), "currency_move": F.col("other")}
    return sums.select("mark", "month", "moves", *(v.cast(MOVE).alias(k) for k, v in columns.items()))


def time_on_market(history: DataFrame, dim: DataFrame) -> DataFrame:
    """Per mark, the share of cars still on sale after so many days.

    Cars that have not left count as long as they have been seen (the Kaplan-Meier estimate),
    so recent cars don't make sales look quick.
    """
    end = history.agg(F.greatest(F.max("effective_from"), F.max("effective_to"))).first()[0]
    cars = history.groupBy("car_sk").agg(F.min("effective_from").alias("since"), F.max("effective_to").alias("left_at"), F.count_if(F.col("effective_to").isNull()).alias("open"))
    until = F.when(F.col("open") > 0, F.lit(end).cast("timestamp_ntz")).otherwise(F.col("left_at"))
    days = F.greatest(F.datediff(until.cast("date"), F.col("since").cast("date")), F.lit(0)).alias("days")
    counts = cars.select("car_sk", days, (F.col("open") == 0).alias("left")).join(dim.select("car_sk", "mark"), "car_sk").groupBy("mark", "days").agg(F.count("*").alias("cars"), F.count_if("left").alias("left_market"))
    longer, so_far = Window.partitionBy("mark").orderBy(F.desc("days")), Window.partitionBy("mark").orderBy("days")
    at_risk = counts.withColumn("at_risk", F.sum("cars").over(longer)).where("left_market > 0")
    stay = F.product(1 - F.col("left_market") / F.col("at_risk")).over(so_far)
    return at_risk.select("mark", "days", "at_risk", "left_market", stay.alias("still_on_sale"))


def against_peers(history: DataFrame, dim: DataFrame) -> DataFrame:
    """Every car on sale beside the median rouble price of its mark, model and year."""
    peers = ["mark", "model", "year_of_manufacture"]
    on_sale = history.where("effective_to is null").join(dim.select("car_sk", *peers), "car_sk")
    usual = on_sale.groupBy(*peers).agg(F.count("*").alias("peers"), F.median(F.col("price_rub").cast("double")).alias("peer_median"))
    ratio = F.try_divide(F.col("price_rub").cast("double"), F.col("peer_median"))
    return on_sale.join(usual, peers).select("car_sk", "effective_from", *peers, "price_rub", "peers", "peer_median", ratio.alias("price_ratio"))


def attribute_drift(rows: DataFrame, dim: DataFrame) -> DataFrame:
    """Cars whose latest attributes differ from those that the dimension recorded first.

    ``rows`` are those of the accepted snapshots with their load order ``seq``; a car that the
    dimension lacks is recorded as its first row shows it. ``since`` is when the latest value
    appeared, skipping snapshots without the car. One shuffle by car finds all of it.
    """
    text = {c: F.col(c).cast("string") for c in ATTRIBUTES}
    by_car = Window.partitionBy("car_sk").orderBy("seq")
    seen = rows.select(F.col("id").alias("car_sk"), "seq", "collected_at", *(v.alias(c) for c, v in text.items()))
    begins = {f"{c}_begins": (F.lag("seq").over(by_car).isNull() | ~F.col(c).eqNullSafe(F.lag(c).over(by_car))) for c in ATTRIBUTES}
    latest = seen.withColumns(begins).groupBy("car_sk").agg(
        *(F.max_by(c, "seq").alias(f"latest_{c}") for c in ATTRIBUTES),
        *(F.min_by(c, "seq").alias(f"first_{c}") for c in ATTRIBUTES),
        *(F.max_by("collected_at", F.when(F.col(f"{c}_begins"), F.col("seq"))).alias(f"since_{c}") for c in ATTRIBUTES),
    )
    known = dim.select("car_sk", F.struct(*(v.alias(c) for c, v in text.items())).alias("known"))
    both = latest.join(known, "car_sk", "left")
    stored = {c: F.when(F.col("known").isNull(), F.col(f"first_{c}")).otherwise(F.col(f"known.{c}")) for c in ATTRIBUTES}
    each = F.array(*(F.struct(F.lit(c).alias("attribute"), stored[c].alias("stored"), F.col(f"latest_{c}").alias("latest"), F.col(f"since_{c}").alias("since")) for c in ATTRIBUTES))
    return both.select("car_sk", F.explode(each).alias("a")).select("car_sk", "a.*").where(~F.col("stored").eqNullSafe(F.col("latest")))
