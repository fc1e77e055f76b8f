"""Inputs shared by the jobs: the tables under one folder, the dated rate archive, the
snapshot file catalogue with each file's rate date, and converted snapshot rows.

The file catalogue has one row per landed snapshot file. It is brought to the driver
once (file names and check results only, never rows), so that every later join against
it is a broadcast of a small, already computed table and failures such as a missing
rate document surface before any write.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaphist.functions.numbers import lenient_money
from snaphist.operators import rates as R
from snaphist.operators.common import BROADCAST_MAX_ROWS, broadcast_if_small
from snaphist.operators.snapshots import validate_snapshots
from snaphist.operators.snapshots import REQUIRED
from snaphist.sources.tables import read_table

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("source_filename", T.StringType()),
        T.StructField("collected_at", T.TimestampNTZType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("rows", T.LongType()),
        T.StructField("wanted_date", T.DateType()),
        T.StructField("rate_date", T.DateType()),
        T.StructField("age_days", T.IntegerType()),
    ]
)


class Inputs:
    """Lazy access to one folder of tables and the values derived from them."""

    def __init__(self, spark: SparkSession, root: str, max_age_days: int | None = None, rate_day=None):
        self.spark = spark
        self.root = root
        self.max_age_days = max_age_days
        # Price every file at this day's rate instead of its own business day.
        self.rate_day = rate_day
        self._overrides: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        return read_table(self.spark, self.root, name)

    def with_table(self, name: str, df: DataFrame) -> "Inputs":
        """A copy reading ``df`` in place of the named table."""
        other = Inputs(self.spark, self.root, self.max_age_days, self.rate_day)
        other._overrides = {**self._overrides, name: df}
        if name != "rate_documents":  # what is known of the rates still holds
            other.__dict__ |= {k: v for k, v in self.__dict__.items() if k in ("archive", "rates_small")}
        return other

    def with_archive(self, rates: DataFrame) -> "Inputs":
        """A copy that prices snapshots from a stored dated rate table."""
        other = Inputs(self.spark, self.root, self.max_age_days, self.rate_day)
        other._overrides, other.archive = self._overrides, rates.cache()
        return other

    @property
    def snapshot_rows(self) -> DataFrame:
        return self.table("car_snapshot_rows")

    @cached_property
    def archive(self) -> DataFrame:
        """The dated rate table (first good document per rate date), kept in memory: it
        is bounded by the calendar and every conversion reads it."""
        return R.build_rate_archive(self.table("rate_documents")).cache()

    @cached_property
    def landed(self) -> DataFrame:
        """One row per snapshot file, without its rates; computed once."""
        files = R.snapshot_files(self.snapshot_rows)
        return self.spark.createDataFrame(files.collect(), files.schema)

    @cached_property
    def files(self) -> DataFrame:
        """One row per snapshot file with its rate date; computed once."""
        files = self.landed
        chosen = R.choose_rate_dates(files, self.archive, self.max_age_days, self.rate_day)
        rows = files.join(chosen, "source_filename").select(*CATALOG_SCHEMA.fieldNames()).collect()
        self.n_files = len(rows)
        return self.spark.createDataFrame(rows, CATALOG_SCHEMA)

    @cached_property
    def files_small(self) -> DataFrame:
        """The file catalogue as a broadcast side: its size is known from the collect."""
        files = self.files
        return F.broadcast(files) if self.n_files <= BROADCAST_MAX_ROWS else files

    @cached_property
    def rates_small(self) -> DataFrame:
        """The dated rates as a broadcast side, after a size check."""
        return broadcast_if_small(self.archive.select("rate_date", "currency", "ex_rate"))

    def narrow(self, rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
        """The columns that pricing and validation need: file, id, currency, price text, a flag
        for missing required values, and ``extra``."""
        missing = F.lit(False)
        for c in REQUIRED:
            missing = missing | F.col(c).isNull()
        return rows.select("source_filename", "id", "currency", "price", *extra, missing.alias("missing_required"))

    def priced(self, rows: DataFrame | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
        """Snapshot rows with ``rate_date``, ``ex_rate``, ``price_value`` and ``rub``; of their
        other columns only those of ``narrow`` travel on."""
        narrow = self.narrow(self.snapshot_rows if rows is None else rows, extra)
        return R.convert(R.attach_rates(narrow, self.files_small, self.rates_small, checked=True))

    def validate(self, names: list[str] | None = None) -> DataFrame:
        """Per-file validation (of all files, or only of ``names``, whose filter reaches
        the scan), computed once and kept as a small local table."""
        from snaphist.plans.schemas import VALIDATION_SCHEMA

        rows = self.snapshot_rows
        if names is not None:
            rows = rows.where(F.col("source_filename").isin(list(names)))
        parsed = self.narrow(rows).withColumn("price_value", lenient_money(F.col("price")))
        v = validate_snapshots(parsed, self.files_small, rows, self.rates_small).collect()
        return self.spark.createDataFrame(v, VALIDATION_SCHEMA)

    @cached_property
    def validation(self) -> DataFrame:
        return self.validate()

    def accepted_files(self) -> DataFrame:
        return self.validation.where("accepted").join(self.files, ["source_filename", "rate_date"])
