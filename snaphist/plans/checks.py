"""Constraint and integrity checks over the source and warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snaphist.operators import checks as C
from snaphist.plans.context import Inputs

FOREIGN_KEY_CHECK_SQL = """
SELECT f.sk, f.car_sk, f.effective_from
FROM price_history f
WHERE NOT EXISTS (SELECT 1 FROM car_dim d WHERE d.car_sk = f.car_sk)
"""

# Required columns and primary key of each checked table.
CONSTRAINTS = {
    "car_listings": ("id", None),
    "car_dim": ("car_sk", None),
    "car_catalog": ("model_id", None),
    "price_history": ("sk", ("effective_to",)),
}


def _constraint_check_sql() -> str:
    from snaphist.schemas import TABLES

    nulls, dups = [], []
    for table, (key, optional) in CONSTRAINTS.items():
        for c in TABLES[table].fieldNames():
            if c in (optional or ()):
                continue
            nulls.append(
                f"SELECT '{table}' AS table_name, 'null' AS kind, '{c}' AS column_name, "
                f"CAST(NULL AS VARCHAR) AS ref, count(*) - count({c}) AS count FROM {table}"
            )
        dups.append(
            f"SELECT '{table}', 'duplicate', '{key}', CAST({key} AS VARCHAR), count(*) FROM {table} "
            f"GROUP BY {key} HAVING count(*) > 1"
        )
    return "SELECT * FROM (" + " UNION ALL ".join(nulls) + ") WHERE count > 0 UNION ALL " + " UNION ALL ".join(dups)


# Null required columns and repeated keys of the four tables, in DuckDB: one SELECT per
# required column and one per key, built from the same table and column lists.
CONSTRAINT_CHECK_SQL = _constraint_check_sql()


def constraint_check(spark: SparkSession, root: str) -> DataFrame:
    """Null required columns and repeated primary keys of the four tables."""
    inp = Inputs(spark, root)
    parts = []
    for table, (key, optional) in CONSTRAINTS.items():
        df = inp.table(table)
        required = [c for c in df.columns if c not in (optional or ())]
        parts.append(C.null_counts(df, table, required))
        parts.append(C.duplicate_keys(df, table, key))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def foreign_key_check(spark: SparkSession, root: str) -> DataFrame:
    """History rows naming a car the dimension lacks."""
    inp = Inputs(spark, root)
    return C.orphans(inp.table("price_history"), inp.table("car_dim")).select("sk", "car_sk", "effective_from")


def warehouse_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Every violation of the warehouse's constraints and history invariants."""
    inp = Inputs(spark, root)
    return C.history_violations(inp.table("price_history"), inp.table("car_dim"))
