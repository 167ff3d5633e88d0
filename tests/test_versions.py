"""Order versions and incremental loads against brute-force Python over the same rows."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest

from tiffin import jobs
from tiffin.operators import incremental, versions, warehouse

FLOOR = dt.datetime(1900, 1, 1)


def _orders_pdf(spark, tables):
    return spark.read.parquet(os.path.join(tables, "food_orders.parquet")).toPandas()


def _ts(v):
    return None if v is None or pd.isna(v) else v


def _sequential_merge(pdf: pd.DataFrame) -> dict:
    """Load files one by one: first whole, then rows later than the fact's latest timestamp, upsert by key."""
    fact: dict = {}
    for n, (_, batch) in enumerate(sorted(pdf.groupby("source_file"), key=lambda kv: kv[0])):
        rows = batch.to_dict("records")
        if n > 0:
            stamps = [_ts(r["order_timestamp"]) for r in fact.values() if _ts(r["order_timestamp"]) is not None]
            mark = max(stamps) if stamps else FLOOR
            rows = [r for r in rows if _ts(r["order_timestamp"]) is not None and _ts(r["order_timestamp"]) > mark]
        best: dict = {}
        for r in rows:
            k = r["order_id"]
            t = _ts(r["order_timestamp"])
            cur = best.get(k)
            if cur is None or (t is not None and (_ts(cur["order_timestamp"]) is None or t > _ts(cur["order_timestamp"]))):
                best[k] = r
        fact.update(best)
    return fact


def _ambiguous_keys(pdf: pd.DataFrame) -> set:
    """Order ids where two distinct rows share file and timestamp, so which one wins is open."""
    d = pdf.drop_duplicates()
    g = d.groupby(["order_id", "source_file", d["order_timestamp"].astype(str)]).size()
    return {k[0] for k in g[g > 1].index}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_replay_equals_sequential_merge(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    pdf = _orders_pdf(spark, tables)
    expected = _sequential_merge(pdf)
    open_keys = _ambiguous_keys(pdf)
    got = {r["order_id"]: r for r in jobs.fct_orders_incremental_merge(spark, tables).collect()}
    assert set(got) == set(expected)
    for k, e in expected.items():
        if k in open_keys:
            continue
        g = got[k]
        assert g["order_status"] == e["order_status"] and _ts(g["order_timestamp"]) == _ts(e["order_timestamp"])
        assert g["is_delivered"] == (e["order_status"] == "Delivered")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_latest_versions_and_status_changes(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    pdf = _orders_pdf(spark, tables).drop_duplicates()
    open_keys = _ambiguous_keys(pdf)
    expect_latest, expect_changes = {}, {}
    for k, grp in pdf.groupby("order_id"):
        ordered = sorted(grp.to_dict("records"),
                         key=lambda r: (_ts(r["order_timestamp"]) is not None, _ts(r["order_timestamp"]) or FLOOR,
                                        r["source_file"]))
        expect_latest[k] = ordered[-1]
        statuses = {r["order_status"] if isinstance(r["order_status"], str) else None for r in ordered}
        if len(statuses) >= 2:
            expect_changes[k] = (ordered[0]["order_status"], ordered[-1]["order_status"], len(ordered))
    latest = {r["order_id"]: r for r in jobs.latest_order_versions(spark, tables).collect()}
    assert set(latest) == set(expect_latest)
    for k, e in expect_latest.items():
        if k not in open_keys:
            assert latest[k]["source_file"] == e["source_file"]
            assert latest[k]["order_status"] == (e["order_status"] if isinstance(e["order_status"], str) else None)
    changes = {r["order_id"]: r for r in jobs.order_status_changes(spark, tables).collect()}
    assert set(changes) == set(expect_changes)
    for k, (first, last, n) in expect_changes.items():
        assert changes[k]["versions"] == n
        if k not in open_keys:
            assert changes[k]["latest_status"] == (last if isinstance(last, str) else None)


def test_stored_incremental_runs_match_replay(spark, sf0001, tmp_path):
    raw = spark.read.parquet(os.path.join(sf0001, "food_orders.parquet"))
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())[:25]
    subset = raw.filter(raw.source_file.isin(files))
    path = str(tmp_path / "fct")
    for f in files:
        batch = warehouse.fct_orders(subset.filter(subset.source_file == f).drop("source_file"))
        incremental.incremental_merge_into_table(spark, path, batch, "order_id", "order_timestamp", "order_date")
    stored = incremental.read_fact(spark, path, warehouse.FCT_ORDER_COLUMNS)
    replay = warehouse.fct_orders(versions.replay_high_water_merge(subset))
    key = ["order_id", "order_timestamp", "order_status"]
    assert sorted(stored.select(key).collect()) == sorted(replay.select(key).collect())
    before = sorted(stored.collect())
    last = warehouse.fct_orders(subset.filter(subset.source_file == files[-1]).drop("source_file"))
    assert incremental.incremental_merge_into_table(spark, path, last, "order_id", "order_timestamp",
                                                    "order_date") == 0
    assert sorted(incremental.read_fact(spark, path, warehouse.FCT_ORDER_COLUMNS).collect()) == before


def test_high_water_mark_filter_is_strict_and_drops_nulls(spark):
    target = spark.createDataFrame([(1, dt.datetime(2024, 5, 1, 12, 0))], "id bigint, ts timestamp_ntz")
    source = spark.createDataFrame(
        [(2, dt.datetime(2024, 5, 1, 11, 59)), (3, dt.datetime(2024, 5, 1, 12, 0)),
         (4, dt.datetime(2024, 5, 1, 12, 1)), (5, None)], "id bigint, ts timestamp_ntz")
    assert [r.id for r in incremental.newer_than_target(source, target, "ts").collect()] == [4]
    assert incremental.newer_than_target(source, None, "ts").count() == 4
    plan = incremental.newer_than_target(
        spark.read.parquet(_write(source)), target, "ts")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ts), GreaterThan(ts," in plan


def _write(df):
    import tempfile
    path = tempfile.mkdtemp(prefix="tiffin-hwm-") + "/t"
    df.write.parquet(path)
    return path


def test_merge_moves_key_keeps_partition_and_null_overwrites(spark, tmp_path):
    path = str(tmp_path / "fact")
    t = spark.createDataFrame([(1, dt.date(2024, 1, 31), 5), (2, dt.date(2024, 1, 5), 4)],
                              "order_id bigint, order_date date, customer_rating bigint")
    incremental.upsert_into_table(spark, path, t, "order_id", "order_date")
    d = spark.createDataFrame([(1, dt.date(2024, 2, 1), None, "X")],
                              "order_id bigint, order_date date, customer_rating bigint, promo_code string")
    incremental.upsert_into_table(spark, path, d, "order_id", "order_date")
    rows = {r.order_id: r for r in incremental.read_fact(spark, path, ("order_id", "order_date")).collect()}
    assert rows[1].order_date == dt.date(2024, 2, 1) and rows[1].customer_rating is None and rows[1].promo_code == "X"
    assert rows[2].customer_rating == 4 and rows[2].promo_code is None
    assert spark.read.parquet(path).filter("order_id = 1").select("fact_month").first()[0] == "2024-01"


def test_small_delta_finds_partitions_without_shuffling_the_key_index(spark, tmp_path):
    path = str(tmp_path / "fact")
    t = spark.createDataFrame([(k, dt.date(2024, 1 + k % 3, 5), k) for k in range(1, 61)],
                              "order_id bigint, order_date date, v bigint")
    incremental.upsert_into_table(spark, path, t, "order_id", "order_date")
    stored = spark.read.parquet(path)
    delta = spark.createDataFrame([(5, dt.date(2024, 9, 1), 0), (99, dt.date(2024, 9, 1), 0)],
                                  "order_id bigint, order_date date, v bigint")
    small = incremental.stored_partitions_of(stored, delta, "order_id", delta_keys=2)
    plan = small._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "Exchange hashpartitioning(_k" not in plan, plan
    big = incremental.stored_partitions_of(stored, delta, "order_id", delta_keys=None)
    assert sorted(tuple(r) for r in small.collect()) == sorted(tuple(r) for r in big.collect()) == [(5, "2024-03")]
    incremental.upsert_into_table(spark, path, delta, "order_id", "order_date", delta_keys=2)
    after = {r.order_id: (r.fact_month, r.v) for r in spark.read.parquet(path).collect()}
    assert after[5] == ("2024-03", 0) and after[99] == ("2024-09", 0) and len(after) == 61
