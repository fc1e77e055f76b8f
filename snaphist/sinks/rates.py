"""The stored rate archive: one dated rate table that grows with every fetched document.

Each addition writes the new rates and a record of the documents it handled to a fresh folder
and is published by one log row. Readers take the logged folders only, so an addition that
fails half-way leaves no trace, and a document is parsed once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaphist.operators import rates as R
from snaphist.operators.common import broadcast_if_small, materialize
from snaphist.schemas import RATES
from snaphist.sinks.log import read_log

_LOG = T.StructType([T.StructField("path", T.StringType())])
HANDLED = "doc_id long, request_date date, fetched_at timestamp_ntz, reason string"


class RateArchive:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, name: str, schema) -> DataFrame:
        log = read_log(self.spark, _LOG, f"{self.root}/_log")
        paths = [] if log is None else sorted(r["path"] for r in log.collect())
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{p}/{name}" for p in paths])

    def rates(self) -> DataFrame:
        """One row per rate date and currency."""
        return self._read("rates", RATES)

    def handled(self) -> DataFrame:
        """Every document seen so far, bad ones with the ``reason``."""
        return self._read("handled", HANDLED)

    def add(self, documents: DataFrame) -> int:
        """Add the good ones of the documents not handled before; returns how many were new.

        A rate date already held keeps its rates. Of new documents with one rate date the
        first fetched wins. Bad documents are recorded and change nothing.
        """
        new = materialize(documents.join(broadcast_if_small(self.handled().select("doc_id")), "doc_id", "left_anti"))
        count = new.count()
        if count:
            path = f"{self.root}/{uuid.uuid4().hex}"
            held = broadcast_if_small(self.rates().select("rate_date").distinct())
            fresh = R.build_rate_archive(new).join(held, "rate_date", "left_anti")
            fresh.select(*RATES.fieldNames()).coalesce(1).write.parquet(f"{path}/rates")
            seen = R.validate_documents(R.parse_documents(new)).select("doc_id", "request_date", "fetched_at", F.when(~F.col("good"), F.col("reason")).alias("reason"))
            seen.coalesce(1).write.parquet(f"{path}/handled")
            self.spark.createDataFrame([(path,)], _LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/_log")
        return count
