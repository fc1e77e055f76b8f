"""Small helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of rows we ever broadcast. The sides broadcast here are bounded by the
# calendar (one row per day, file or currency), not by the data volume; the check keeps
# a mistaken input from being shipped to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after counting the side; beyond ``max_rows`` it stays a
    normal (shuffled) join input and AQE picks the strategy.

    The side is cached first so that counting it does not make it be computed twice.
    """
    cached = df.cache()
    if cached.count() <= max_rows:
        return F.broadcast(cached)
    return cached


def any_differs(left: Iterable[Column], right: Iterable[Column]) -> Column:
    """Null-safe "some pair differs": null vs value differs, null vs null is equal."""
    terms = [~a.eqNullSafe(b) for a, b in zip(left, right, strict=True)]
    out = terms[0]
    for t in terms[1:]:
        out = out | t
    return out


def fail_when(cond: Column, message: Column | str, value: Column) -> Column:
    """``value``, but the job fails with ``message`` on any row where ``cond`` holds."""
    msg = F.lit(message) if isinstance(message, str) else message
    return F.when(cond, F.raise_error(msg)).otherwise(value)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and cut its lineage.

    For an intermediate result that several branches of one job read with different
    column sets (so Spark cannot reuse one shuffle for all of them): it is computed
    once, and a lost executor re-reads it instead of recomputing it.
    """
    from snaphist.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet to the shared folder and read it from there.

    For large intermediate tables: the files are a fraction of a checkpoint's, and each
    later step reads only the columns it needs.
    """
    from snaphist.session import new_work_dir

    path = new_work_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
