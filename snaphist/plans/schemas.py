"""Output schemas of the small tables the plans build on the driver."""

from pyspark.sql import types as T

VALIDATION_SCHEMA = T.StructType(
    [
        T.StructField("source_filename", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("null_fields", T.LongType()),
        T.StructField("bad_prices", T.LongType()),
        T.StructField("duplicate_ids", T.LongType()),
        T.StructField("missing_rate_codes", T.ArrayType(T.StringType())),
        T.StructField("rate_date", T.DateType()),
        T.StructField("accepted", T.BooleanType()),
    ]
)

LOADS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.IntegerType()),
        T.StructField("source_filename", T.StringType()),
        T.StructField("load_ts", T.TimestampNTZType()),
    ]
)
