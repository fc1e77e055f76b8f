"""Explicit schemas of every table the jobs read or write.

Reading with a fixed schema keeps types stable across files and refuses drift early.
Timestamps carry no time zone; money and rates are exact decimals.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(14, 2)
RATE = T.DecimalType(15, 10)
RUB = T.DecimalType(30, 12)
VOLUME = T.DecimalType(4, 1)
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CAR_COLUMNS = ("id", "mark", "model", "engine_volume", "year_of_manufacture", "currency", "price")

SNAPSHOT_ROWS = _struct(
    ("source_filename", T.StringType()),
    ("id", T.LongType()),
    ("mark", T.StringType()),
    ("model", T.StringType()),
    ("engine_volume", VOLUME),
    ("year_of_manufacture", T.IntegerType()),
    ("currency", T.StringType()),
    ("price", T.StringType()),
    ("collected_at", TS),
    ("landed_at", TS),
)

# A landed snapshot file: the car table's columns plus the collection time, price as text.
SNAPSHOT_FILE = _struct(
    ("id", T.LongType()),
    ("mark", T.StringType()),
    ("model", T.StringType()),
    ("engine_volume", VOLUME),
    ("year_of_manufacture", T.IntegerType()),
    ("currency", T.StringType()),
    ("price", T.StringType()),
    ("collected_at", TS),
)

RATE_DOCUMENTS = _struct(
    ("doc_id", T.LongType()),
    ("request_date", T.DateType()),
    ("fetched_at", TS),
    ("body", T.StringType()),
)

CAR_CATALOG = _struct(
    ("model_id", T.LongType()),
    ("mark", T.StringType()),
    ("model", T.StringType()),
    ("engine_volume", VOLUME),
    ("year", T.IntegerType()),
)

CAR_LISTINGS = _struct(
    ("id", T.LongType()),
    ("mark", T.StringType()),
    ("model", T.StringType()),
    ("engine_volume", VOLUME),
    ("year_of_manufacture", T.IntegerType()),
    ("currency", T.StringType()),
    ("price", MONEY),
)

LISTING_CHANGES = _struct(
    ("change_id", T.LongType()),
    ("change_date", T.DateType()),
    ("op", T.StringType()),
    ("car_id", T.LongType()),
    ("mark", T.StringType()),
    ("model", T.StringType()),
    ("engine_volume", VOLUME),
    ("year_of_manufacture", T.IntegerType()),
    ("currency", T.StringType()),
    ("price", MONEY),
)

CAR_DIM = _struct(
    ("car_sk", T.LongType()),
    ("mark", T.StringType()),
    ("model", T.StringType()),
    ("engine_volume", T.StringType()),
    ("year_of_manufacture", T.IntegerType()),
    ("last_modified", TS),
)

PRICE_HISTORY = _struct(
    ("sk", T.LongType()),
    ("car_sk", T.LongType()),
    ("price_foreign", MONEY),
    ("currency_code_foreign", T.StringType()),
    ("price_rub", RUB),
    ("ex_rate", RATE),
    ("effective_from", TS),
    ("effective_to", TS),
    ("is_current", T.BooleanType()),
    ("source_filename", T.StringType()),
    ("load_ts", TS),
)

RATES = _struct(
    ("rate_date", T.DateType()),
    ("currency", T.StringType()),
    ("ex_rate", RATE),
    ("doc_id", T.LongType()),
)

TABLES: dict[str, T.StructType] = {
    "car_snapshot_rows": SNAPSHOT_ROWS,
    "rate_documents": RATE_DOCUMENTS,
    "car_catalog": CAR_CATALOG,
    "car_listings": CAR_LISTINGS,
    "listing_changes": LISTING_CHANGES,
    "car_dim": CAR_DIM,
    "price_history": PRICE_HISTORY,
}

HISTORY_COLUMNS = tuple(f.name for f in PRICE_HISTORY.fields)
DIM_COLUMNS = tuple(f.name for f in CAR_DIM.fields)
LISTING_COLUMNS = tuple(f.name for f in CAR_LISTINGS.fields)
# The values whose change opens a new price version.
TRACKED = ("price_foreign", "currency_code_foreign", "price_rub", "ex_rate")
