"""Market reports over the history and dimension as they stand once every accepted snapshot
has been applied. Nothing is published; only intermediate versions are written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snaphist.operators import market as M
from snaphist.operators.history import max_key, next_history, open_versions
from snaphist.plans.context import Inputs
from snaphist.plans.history import accepted_loads, backfill_tables


def caught_up(inp: Inputs) -> tuple[DataFrame, DataFrame]:
    """(history, dimension) after applying all accepted snapshots."""
    hist, dim = inp.table("price_history"), inp.table("car_dim")
    added, changed = backfill_tables(inp, dim, open_versions(hist), max_key(hist), accepted_loads(inp))
    return next_history(hist, changed), dim.unionByName(added.select(*dim.columns))


def mark_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Each mark's price level by month, followed on the same cars."""
    return M.price_index(*caught_up(Inputs(spark, root)))


def price_move_attribution(spark: SparkSession, root: str) -> DataFrame:
    """What moved rouble prices per mark and month: rates, repricing or another currency."""
    return M.move_attribution(*caught_up(Inputs(spark, root)))


def time_on_market(spark: SparkSession, root: str) -> DataFrame:
    """How long cars of each mark stay on sale."""
    return M.time_on_market(*caught_up(Inputs(spark, root)))


def price_against_peers(spark: SparkSession, root: str) -> DataFrame:
    """Cars on sale beside the usual price of the same model, to spot bargains and typos."""
    return M.against_peers(*caught_up(Inputs(spark, root)))


def dimension_drift(spark: SparkSession, root: str) -> DataFrame:
    """Cars that the dimension still names by outdated attributes."""
    inp = Inputs(spark, root)
    return M.attribute_drift(accepted_loads(inp).raw, inp.table("car_dim"))
