"""Quality checks: reference SQL on the tables, and hand-built rows with injected faults."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Row

from tests.oracle import assert_same_rows
from tiffin import jobs
from tiffin.operators import quality, reference_sql

QUERIES = ["staging_quality_checks", "fct_orders_quality_checks", "duplicate_key_values", "orders_unknown_customer",
           "orphan_order_items",
           "unaccepted_order_status", "null_key_rows", "late_rows_per_file"]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, data_root, scale, name):
    tables = os.path.join(data_root, scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    assert_same_rows(getattr(jobs, name)(spark, tables), tables, reference_sql(name))


def test_injected_faults_are_counted(spark):
    keys = spark.createDataFrame([Row(k=1), Row(k=1), Row(k=1), Row(k=None), Row(k=None)], "k bigint")
    child = spark.createDataFrame([(1,), (9,), (9,), (None,)], "c bigint")
    parent = spark.createDataFrame([(1,)], "p bigint")
    statuses = spark.createDataFrame([("Lost",), ("Lost",), (None,), ("Delivered",)], "s string")
    report = quality.quality_report([
        quality.Check("unique", "t", "k", keys),
        quality.Check("not_null", "t", "k", keys),
        quality.Check("relationship", "c", "c", child, parent, "p"),
        quality.Check("accepted_values", "s", "s", statuses, values=("Delivered", "Cancelled", "Refunded")),
    ])
    got = {r["check_name"]: (r["failures"], r["should_error"]) for r in report.collect()}
    assert got == {"unique": (1, True), "not_null": (2, True), "relationship": (2, True),
                   "accepted_values": (1, True)}


def test_raise_on_failures_stops_the_run(spark):
    keys = spark.createDataFrame([(1,), (1,)], "k bigint")
    report = quality.quality_report([quality.Check("unique", "t", "k", keys)])
    with pytest.raises(quality.QualityCheckFailed):
        quality.raise_on_failures(report, "staging")
    clean = quality.quality_report([quality.Check("unique", "t", "k", spark.createDataFrame([(1,), (2,)], "k bigint"))])
    quality.raise_on_failures(clean, "staging")


def test_duplicate_keys_are_grouped_by_their_own_type(spark, monkeypatch):
    grouped, unique = [], quality.check_unique
    monkeypatch.setattr(quality, "check_unique", lambda df, col: grouped.append(dict(df.dtypes)[col]) or unique(df, col))
    tables = [("users", spark.createDataFrame([(7,), (7,), (8,), (None,), (None,)], "user_id long"), "user_id"),
              ("restaurants", spark.createDataFrame([("07",), ("7",), ("7",)], "id string"), "id")]
    rows = quality.duplicate_key_values(tables)
    assert sorted(map(tuple, rows.collect())) == [("restaurants", "7", 2), ("users", "7", 2)]
    assert grouped == ["bigint", "string"] and rows.columns == ["table_name", "key_value", "occurrences"]
