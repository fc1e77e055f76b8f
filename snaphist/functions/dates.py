"""Date and time column functions: business days, feed date formats, month buckets and
snapshot file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format of the date asked for in a rate request, and of the Date attribute of a document.
REQUEST_DATE_FORMAT = "dd/MM/yyyy"
DOCUMENT_DATE_FORMAT = "dd.MM.yyyy"
# Snapshot files are named cars-<collection time>.csv, so that name order is time order.
SNAPSHOT_NAME_PREFIX = "cars-"
SNAPSHOT_NAME_SUFFIX = ".csv"
SNAPSHOT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Export folders carry the same time without colons or spaces.
FOLDER_TIME_FORMAT = "yyyyMMdd'T'HHmmssSSSSSS"


def business_date(d: Column) -> Column:
    """The business day whose rate applies: Saturday and Sunday roll back to Friday.

    ``weekday`` numbers Monday 0 to Sunday 6, so the roll-back is ``max(weekday - 4, 0)``
    days. There is no holiday calendar.
    """
    return F.date_sub(d, F.greatest(F.weekday(d) - F.lit(4), F.lit(0)))


def iso_weekday(d: Column) -> Column:
    """ISO day number, Monday 1 to Sunday 7."""
    return F.weekday(d) + F.lit(1)


def request_text(d: Column) -> Column:
    """A date as the rate feed expects it in a request, zero-padded ``dd/MM/yyyy``."""
    return F.date_format(d, REQUEST_DATE_FORMAT)


def document_date(text: Column) -> Column:
    """A document's ``dd.MM.yyyy`` Date attribute as a date; null when it does not parse."""
    return F.try_to_date(text, DOCUMENT_DATE_FORMAT)


def month_start(ts: Column) -> Column:
    """The first instant of the timestamp's month, still without a time zone."""
    return F.date_trunc("month", ts).cast("timestamp_ntz")


def snapshot_name(ts: Column) -> Column:
    """``cars-yyyy-MM-dd HH:mm:ss.SSSSSS.csv`` for a collection time."""
    return F.concat(
        F.lit(SNAPSHOT_NAME_PREFIX), F.date_format(ts, SNAPSHOT_TIME_FORMAT), F.lit(SNAPSHOT_NAME_SUFFIX)
    )


_NAME_PATTERN = r"^cars-(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6})\.csv$"


def name_time(name: Column) -> Column:
    """The collection time a snapshot name encodes; null for a name of another form."""
    stamp = F.regexp_extract(name, _NAME_PATTERN, 1)
    return F.when(stamp != "", F.try_to_timestamp(stamp, F.lit(SNAPSHOT_TIME_FORMAT))).cast("timestamp_ntz")


def folder_name(ts: Column) -> Column:
    """Export folder name for a snapshot, ``cars-yyyyMMddTHHmmssSSSSSS``, safe on any file system."""
    return F.concat(F.lit(SNAPSHOT_NAME_PREFIX), F.date_format(ts, FOLDER_TIME_FORMAT))
