"""Reading the corpus tables and running Arrow functions over their texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def remainder(key: Column | str, by: int) -> Column:
    """crc32 of a key's text modulo ``by``: a fixed split of rows into folds."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(key.cast("string")) % by


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or with underscores after it where ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


#: Bytes that a function gets to see at a time; it may need many times that while it works.
PART_BYTES = 3_000_000


def parts(batch: pa.RecordBatch | pa.Array) -> Iterator:
    """Cut a batch or column into runs of rows of about PART_BYTES."""
    step = max(1, len(batch) * PART_BYTES // max(batch.nbytes, PART_BYTES))
    for lo in range(0, len(batch), step):
        yield batch.slice(lo, step)


def per_batch(df: DataFrame, schema: str, fn: Callable[[pa.RecordBatch], dict]) -> DataFrame:
    """Apply ``fn`` to all rows, a part of an Arrow batch at a time.

    It returns the output columns by name. Both what goes in and what comes out is cut
    small, so that memory stays bounded however long the texts are.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in parts(whole):
                made = fn(batch)
                table = pa.table([pa.array(made[f.name], f.type) if not isinstance(made[f.name], pa.Array | pa.ChunkedArray) else made[f.name].cast(f.type) for f in arrow], schema=arrow)
                yield from table.to_batches(max_chunksize=50_000)
                del made, table, batch
                pa.default_memory_pool().release_unused()
            del whole  # before the next one is read

    return df.mapInArrow(run, schema)
