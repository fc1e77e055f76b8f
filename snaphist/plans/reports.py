"""Report queries over the warehouse's price history and car dimension."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from snaphist.operators import reports as Q
from snaphist.plans.context import Inputs

# Exact mean of price_rub rounded half up to 16 decimals, in DuckDB: the sum is taken as
# an integer count of 1e-12 units, the quotient is rounded in integers and the decimal
# point is put back as text, so no step passes through a binary float.
EXACT_AVG_SQL = (
    "CAST(CAST(((sum(CAST(f.price_rub * 1000000000000 AS HUGEINT)) * 20000 + count(*)) // (2 * count(*)))"
    " // 10000000000000000 AS VARCHAR) || '.' || lpad(CAST(((sum(CAST(f.price_rub * 1000000000000 AS HUGEINT))"
    " * 20000 + count(*)) // (2 * count(*))) % 10000000000000000 AS VARCHAR), 16, '0') AS DECIMAL(34,16))"
)

# The monthly price dynamics report per car, as DuckDB SQL over the same tables: a
# statement of the result to check the Spark plan against. The average is rounded half up to 16
# decimals from the exact sum, as decimal(34,16) requires.
MONTHLY_PRICE_DYNAMICS_SQL = """
SELECT f.car_sk, d.mark, d.model, d.year_of_manufacture,
       date_trunc('month', f.effective_from)::TIMESTAMP AS month,
       {avg} AS avg_price,
       min(f.price_rub) AS min_price, max(f.price_rub) AS max_price,
       max(f.price_rub) - min(f.price_rub) AS price_range
FROM price_history f JOIN car_dim d ON d.car_sk = f.car_sk
GROUP BY f.car_sk, d.mark, d.model, d.year_of_manufacture, date_trunc('month', f.effective_from)
""".replace("{avg}", EXACT_AVG_SQL)

# Per-level dynamics as DuckDB SQL; {keys} is the level's grouping columns.
DYNAMICS_BY_LEVEL_SQL = """
SELECT {keys}, date_trunc('month', f.effective_from)::TIMESTAMP AS month, count(*) AS versions,
       {avg} AS avg_price,
       min(f.price_rub) AS min_price, max(f.price_rub) AS max_price,
       max(f.price_rub) - min(f.price_rub) AS price_range
FROM price_history f JOIN car_dim d ON d.car_sk = f.car_sk
GROUP BY {keys}, date_trunc('month', f.effective_from)
""".replace("{avg}", EXACT_AVG_SQL)

STAR_JOIN_SQL = """
SELECT f.sk, f.car_sk, d.mark, d.model, d.engine_volume, d.year_of_manufacture, f.price_rub,
       f.effective_from, f.effective_to, date_trunc('month', f.effective_from)::TIMESTAMP AS month
FROM price_history f JOIN car_dim d ON d.car_sk = f.car_sk
"""

CURRENT_VERSIONS_SQL = """
SELECT f.sk, f.car_sk, d.mark, d.model, d.year_of_manufacture, f.price_foreign,
       f.currency_code_foreign, f.price_rub, f.effective_from
FROM price_history f LEFT JOIN car_dim d ON d.car_sk = f.car_sk
WHERE f.effective_to IS NULL
"""

HISTORY_AS_OF_SQL = """
SELECT f.car_sk, f.sk, d.mark, d.model, f.price_foreign, f.currency_code_foreign, f.price_rub
FROM price_history f LEFT JOIN car_dim d ON d.car_sk = f.car_sk
WHERE f.effective_from <= TIMESTAMP '2023-06-30 12:00:00'
  AND (f.effective_to IS NULL OR f.effective_to > TIMESTAMP '2023-06-30 12:00:00')
"""

PRICE_CHANGE_EVENTS_SQL = """
WITH v AS (
  SELECT car_sk, sk, effective_from, price_foreign, currency_code_foreign,
         lag(price_foreign) OVER w AS prev_price,
         lag(currency_code_foreign) OVER w AS prev_currency,
         lag(effective_to) OVER w AS prev_to,
         row_number() OVER w AS n
  FROM price_history WINDOW w AS (PARTITION BY car_sk ORDER BY effective_from, sk))
SELECT car_sk, effective_from, prev_price, price_foreign, prev_currency, currency_code_foreign,
       CASE WHEN currency_code_foreign IS NOT DISTINCT FROM prev_currency
            THEN price_foreign::DOUBLE / prev_price::DOUBLE - 1 END AS pct_change,
       prev_to IS DISTINCT FROM effective_from AS gap
FROM v
WHERE n > 1 AND (price_foreign IS DISTINCT FROM prev_price
                 OR currency_code_foreign IS DISTINCT FROM prev_currency)
"""

# The report sliced to one mark, in DuckDB.
REPORT_SLICE_SQL = "SELECT * FROM (" + MONTHLY_PRICE_DYNAMICS_SQL + ") WHERE mark = 'Korvel'"

# The report in its published order, without the car key, in DuckDB.
REPORT_ORDER_SQL = (
    "SELECT mark, model, year_of_manufacture, month, avg_price, min_price, max_price, price_range FROM ("
    + MONTHLY_PRICE_DYNAMICS_SQL
    + ") ORDER BY car_sk, month"
)

# Per month the ten widest price ranges, smaller car key first on ties, in DuckDB.
TOP_PRICE_MOVERS_SQL = (
    "SELECT month, rank, car_sk, mark, model, price_range FROM ("
    "SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY price_range DESC, car_sk) AS INTEGER) AS rank FROM ("
    + MONTHLY_PRICE_DYNAMICS_SQL
    + ")) WHERE rank <= 10"
)

DEFAULT_AS_OF = datetime(2023, 6, 30, 12, 0)
DEFAULT_UNTIL = datetime(2024, 1, 1, 0, 0)


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    inp = Inputs(spark, root)
    return inp.table("price_history"), inp.table("car_dim")


def monthly_price_dynamics(spark: SparkSession, root: str) -> DataFrame:
    """Average, minimum, maximum and range of rouble prices per car and month, ordered
    by car, then month."""
    hist, dim = _tables(spark, root)
    return Q.monthly_dynamics(hist, dim).orderBy("car_sk", "month")


def price_dynamics_by_mark(spark: SparkSession, root: str) -> DataFrame:
    """Monthly price dynamics over all versions of each mark's cars."""
    hist, dim = _tables(spark, root)
    return Q.dynamics_by(hist, dim, "mark")


def price_dynamics_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Monthly price dynamics over all versions of each mark and model."""
    hist, dim = _tables(spark, root)
    return Q.dynamics_by(hist, dim, "model")


def price_dynamics_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Monthly price dynamics over all versions of each year of manufacture."""
    hist, dim = _tables(spark, root)
    return Q.dynamics_by(hist, dim, "year")


def price_dynamics_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Mark, model and year breakdowns plus the monthly total, in one pass."""
    hist, dim = _tables(spark, root)
    return Q.dynamics_rollup(hist, dim)


def report_slice(spark: SparkSession, root: str, mark: str | None = "Korvel", model: str | None = None, year_of_manufacture: int | None = None) -> DataFrame:
    """The monthly report filtered by mark, model and year (default: mark Korvel)."""
    return Q.report_slice(monthly_price_dynamics(spark, root), mark, model, year_of_manufacture)


def report_order(spark: SparkSession, root: str) -> DataFrame:
    """The monthly report in its published order: by car, then month, without the car key."""
    return Q.report_order(monthly_price_dynamics(spark, root))


def star_join(spark: SparkSession, root: str) -> DataFrame:
    """Every version (open or closed) with its car's attributes and month of start."""
    hist, dim = _tables(spark, root)
    return Q.star_join(hist, dim)


def top_price_movers(spark: SparkSession, root: str) -> DataFrame:
    """Per month, the ten cars with the widest rouble price range."""
    return Q.top_movers(monthly_price_dynamics(spark, root), 10)


def time_weighted_monthly_price(spark: SparkSession, root: str, until: datetime = DEFAULT_UNTIL) -> DataFrame:
    """Per car and month, the rouble price weighted by how long each version was valid."""
    hist, _ = _tables(spark, root)
    return Q.time_weighted_monthly(hist, until)


def price_change_events(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a car's foreign price or currency, with the previous value."""
    hist, _ = _tables(spark, root)
    return Q.price_change_events(hist)


def history_as_of(spark: SparkSession, root: str, at: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The price list as it stood at a past instant."""
    hist, dim = _tables(spark, root)
    return Q.as_of(hist, dim, at)


def current_versions(spark: SparkSession, root: str) -> DataFrame:
    """What is on sale now and at what rouble price."""
    hist, dim = _tables(spark, root)
    return Q.current_versions(hist, dim)


def backfilled_price_dynamics(spark: SparkSession, root: str) -> DataFrame:
    """The monthly report over the warehouse as it stands after catching up every
    accepted snapshot: rate documents parsed and validated, snapshots validated and
    converted, history and dimension grown in one pass, then reported. Nothing is
    published; only a checkpoint of intermediate versions is written."""
    from snaphist.operators.history import max_key, next_history, open_versions
    from snaphist.plans.history import accepted_loads, backfill_tables

    inp = Inputs(spark, root)
    hist, dim = inp.table("price_history"), inp.table("car_dim")
    dim_added, changed = backfill_tables(inp, dim, open_versions(hist), max_key(hist), accepted_loads(inp))
    full_dim = dim.unionByName(dim_added.select(*dim.columns))
    return Q.monthly_dynamics(next_history(hist, changed), full_dim).orderBy("car_sk", "month")
