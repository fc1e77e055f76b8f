"""The SQL view equals the DataFrame report, in the same order, and tables are created
if absent."""

from __future__ import annotations

from snaphist.plans import reports, sql


def test_view_equals_report_in_order(spark, small):
    view = [tuple(r) for r in sql.car_price_dynamics_view(spark, small).collect()]
    ordered = [tuple(r) for r in reports.report_order(spark, small).collect()]
    assert view == ordered
    sliced = spark.sql("SELECT * FROM car_price_dynamics WHERE mark = 'Korvel'").count()
    assert sliced == reports.report_slice(spark, small, mark="Korvel").count()


def test_create_tables_if_absent(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS snaphist_test")
    sql.create_tables(spark, str(tmp_path), "snaphist_test")
    sql.create_tables(spark, str(tmp_path), "snaphist_test")
    assert spark.table("snaphist_test.price_history").count() == 0
    assert "effective_to" in spark.table("snaphist_test.price_history").columns
