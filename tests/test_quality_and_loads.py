"""Loads, rule checks and profiles on the small tables, checked against plain
DuckDB counts and against their own laws (reruns insert nothing)."""

import duckdb
import pytest
from pyspark.sql import functions as F

from marketlens.plans import  profiling
from tests.oracle import duckdb_rows


def test_duplicate_report_law(spark, odd):
    rows = profiling.duplicate_report(spark, odd).collect()
    for r in rows:
        _, got = duckdb_rows(odd, f"SELECT count(*) FROM (SELECT DISTINCT * FROM {r['table_name']})")
        assert r["total_rows"] - r["repeated_rows"] == got[0][0]


def test_column_profile_matches_duckdb(spark, odd):
    prof = {(r["table_name"], r["column_name"]): r for r in profiling.column_profile(spark, odd).collect()}
    _, got = duckdb_rows(odd, "SELECT count(*), count(customer_city), count(DISTINCT customer_city) FROM customers")
    r = prof[("customers", "customer_city")]
    assert (r["total_rows"], r["total_rows"] - r["null_count"], r["distinct_count"]) == got[0]


def test_value_frequencies_cumulative_reaches_100(spark, sf0001):
    vf = profiling.value_frequencies(spark, sf0001)
    last = vf.groupBy("column_name").agg(F.max("cumulative_pct").alias("c"), F.max("rank").alias("r"), F.count("*").alias("n"))
    for r in last.collect():
        assert r["c"] == pytest.approx(100.0) and r["r"] == r["n"]
