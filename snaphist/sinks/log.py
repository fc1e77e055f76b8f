"""Reading the commit logs of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def read_log(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame | None:
    """The log at ``path``, or None where nothing has been committed yet.

    Only a missing path counts as that: any other fault is raised, since it would
    otherwise make a stored table look empty.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
