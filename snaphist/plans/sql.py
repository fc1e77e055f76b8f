"""The warehouse in Spark SQL: tables created if absent, and the monthly report as a
view, so analysts keep querying it with SQL (for example
``SELECT * FROM car_price_dynamics WHERE mark = 'Korvel'``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snaphist.operators.reports import monthly_dynamics, report_order
from snaphist.plans.context import Inputs
from snaphist.schemas import TABLES
from snaphist.sinks.warehouse import Warehouse

def columns_of(table: str) -> str:
    """Column definitions of a warehouse table, from its schema."""
    return ", ".join(f"{c.name} {c.dataType.simpleString()}" for c in TABLES[table].fields)


def create_tables(spark: SparkSession, location: str, database: str | None = None) -> None:
    """Create the dimension and history as Parquet tables at ``location`` if absent."""
    prefix = f"{database}." if database else ""
    root = location.rstrip("/")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {prefix}car_dim ({columns_of("car_dim")}) USING parquet LOCATION '{root}/car_dim'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {prefix}price_history ({columns_of("price_history")}) USING parquet LOCATION '{root}/price_history'"
    )


def register_views(spark: SparkSession, dim: DataFrame, history: DataFrame) -> None:
    """Expose the dimension, the history and the report view to SQL in this session."""
    dim.createOrReplaceTempView("car_dim")
    history.createOrReplaceTempView("price_history")
    report_order(monthly_dynamics(history, dim)).createOrReplaceTempView("car_price_dynamics")


def register_warehouse(spark: SparkSession, warehouse: Warehouse) -> None:
    """Register the newest load of a warehouse for SQL queries."""
    dim, hist = warehouse.read()
    register_views(spark, dim, hist)


def car_price_dynamics_view(spark: SparkSession, root: str) -> DataFrame:
    """The monthly report read through the SQL view over the given tables."""
    inp = Inputs(spark, root)
    register_views(spark, inp.table("car_dim"), inp.table("price_history"))
    return spark.table("car_price_dynamics")
