"""Read fetched rate documents stored as files, one XML document per file.

The feed declares windows-1251, but saved documents may hold either windows-1251 bytes
or UTF-8 bytes (text saved after decoding) under that same declaration. Bytes that are
valid UTF-8 are read as UTF-8, anything else in the declared charset; codes, rates and
names come out the same either way. Spark decodes windows-1251 only with JDK charsets
enabled (``spark.sql.legacy.javaCharsets``), which this reader switches on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaphist.sources.files import _fs_options, decoded_name

FEED_CHARSET = "windows-1251"


def read_fetched_documents(spark: SparkSession, folder: str, glob: str = "*.xml", charset: str = FEED_CHARSET) -> DataFrame:
    """One row per document file: ``doc_id``, ``request_date`` (a yyyy-MM-dd date in the file
    name, if any), ``fetched_at`` and ``body`` (decoded text), ready for the rate operators.

    A path may carry the time of the fetch and its number, as in
    ``20240131T120000000000-17.xml``; otherwise the modification time and a hash of the path
    stand for them."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    files = spark.read.options(**_fs_options(folder)).format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(folder)
    as_utf8 = F.decode(F.col("content"), "UTF-8")
    body = F.when(F.is_valid_utf8(F.col("content").cast("string")), as_utf8).otherwise(F.decode(F.col("content"), charset))
    name = decoded_name(F.regexp_extract(F.col("path"), r"([^/]+)$", 1))
    day = F.regexp_extract(name, r"(\d{4}-\d{2}-\d{2})", 1)
    fetched = lambda group: F.regexp_extract(F.col("path"), r"(\d{8}T\d{12})-(\d+)", group)
    return files.select(
        F.coalesce(F.when(fetched(2) != "", fetched(2)).cast("long"), F.xxhash64("path")).alias("doc_id"),
        F.when(day != "", F.try_to_date(day, "yyyy-MM-dd")).alias("request_date"),
        F.coalesce(F.to_timestamp_ntz(F.when(fetched(1) != "", fetched(1)), F.lit("yyyyMMdd'T'HHmmssSSSSSS")), F.col("modificationTime").cast("timestamp_ntz")).alias("fetched_at"),
        body.alias("body"),
    )
