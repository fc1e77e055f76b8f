"""Take over a warehouse from another database's text export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaphist.schemas import CAR_DIM, PRICE_HISTORY
from snaphist.sinks.warehouse import Warehouse
from snaphist.sources.files import READ_OPTIONS, _fs_options


def read_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """A table exported as comma-separated text with a header, typed by ``schema``.

    An open end reads ``infinity`` and booleans ``t`` or ``f``, as the database prints them.
    Quoted text may hold anything, line breaks too. A value that doesn't fit its type fails
    the import.
    """
    text = ", ".join(f"`{name}` string" for name in schema.fieldNames())
    rows = spark.read.options(**_fs_options(path)).options(**READ_OPTIONS).option("enforceSchema", "false").option("multiLine", "true").schema(text).csv(path)
    return rows.select(*(F.when(F.col(f.name) != "infinity", F.col(f.name)).cast(f.dataType).alias(f.name) if f.dataType.typeName() == "timestamp_ntz" else F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields))


def import_warehouse(warehouse: Warehouse, history: str, dimension: str) -> int:
    """Write the exported history and dimension as the first load of a new warehouse.

    Rouble prices are computed anew from price and rate: the export rounds them, and a rounded
    price would count as a change at the next load. All else stays as exported.
    """
    spark = warehouse.spark
    versions = read_export(spark, history, PRICE_HISTORY).withColumn("price_rub", F.col("price_foreign") * F.col("ex_rate"))
    return warehouse.commit(read_export(spark, dimension, CAR_DIM), versions, {"job": "import", "compacted": True})
