"""Several tables committed together as one version, tagged with the micro-batch that
wrote them.

Streaming jobs keep their state (a table plus bookkeeping) here. A version's tables
are written to a fresh folder and then published by one appended log row carrying the
batch id, so a replayed micro-batch can see that it was already applied and a crash
between the writes leaves the previous version in force.

Tables that only grow can be named in ``grows``: a version then holds just the rows that
it added, and reading puts those of all versions together.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaphist.sinks.log import read_log

_LOG = T.StructType(
    [
        T.StructField("version", T.IntegerType()),
        T.StructField("path", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("written_at", T.TimestampNTZType()),
    ]
)


class StateStore:
    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType], grows: tuple[str, ...] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas
        self.grows = grows

    def _latest(self):
        log = read_log(self.spark, _LOG, f"{self.root}/_log")
        return None if log is None else log.orderBy(F.col("version").desc()).first()

    def last_batch(self) -> int:
        latest = self._latest()
        return -1 if latest is None or latest["batch_id"] is None else int(latest["batch_id"])

    def read(self, name: str) -> DataFrame:
        latest = self._latest()
        if latest is None:
            return self.spark.createDataFrame([], self.schemas[name])
        versions = read_log(self.spark, _LOG, f"{self.root}/_log").collect() if name in self.grows else [latest]
        return self.spark.read.schema(self.schemas[name]).parquet(*(f"{v['path']}/{name}" for v in versions))

    def commit(self, tables: dict[str, DataFrame], batch_id: int) -> None:
        """Publish the tables as the next version; of one that grows, give only the new rows."""
        latest = self._latest()
        version = (latest["version"] if latest else 0) + 1
        path = f"{self.root}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        for name, df in tables.items():
            df.select(*self.schemas[name].fieldNames()).write.mode("errorifexists").parquet(f"{path}/{name}")
        row = (version, path, int(batch_id), datetime.now().replace(tzinfo=None))
        self.spark.createDataFrame([row], _LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/_log")
