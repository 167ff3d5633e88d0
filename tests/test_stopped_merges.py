"""A merge stopped at any step gives the right fact after a rerun, and merges keep what the stored fact knows."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from collections import Counter

import pytest

from tiffin.operators import incremental
from tiffin.sources import replace_table


class Stopped(Exception):
    """Raised in place of the machine going away."""


def _orders(spark, rows):
    made = [(i, f"{day} {hour:02d}:00:00", day, amount) for i, day, hour, amount in rows]
    return spark.createDataFrame(made, "order_id bigint, placed string, day string, amount bigint").selectExpr(
        "order_id", "cast(placed as timestamp_ntz) placed", "cast(day as date) day", "amount")


def _merge(spark, path, rows, **options):
    return incremental.incremental_merge_into_table(spark, path, rows, "order_id", "placed", "day", **options)


def _stored(spark, path):
    return sorted((r.order_id, r.amount) for r in incremental.read_fact(spark, path).collect())


FIRST = [(1, "2024-01-05", 9, 10), (2, "2024-01-06", 9, 20), (3, "2024-02-01", 9, 30)]
LATER = [(1, "2024-03-01", 9, 11), (3, "2024-03-01", 10, 31), (4, "2024-03-02", 9, 40)]


@pytest.mark.parametrize("step", ["rows staged", "named", "half swapped", "swapped"])
def test_a_merge_stopped_at_any_step_is_finished_by_the_next(spark, scratch_dir, monkeypatch, step):
    path = os.path.join(scratch_dir, "fact")
    _merge(spark, path, _orders(spark, FIRST))
    real_note, real_remove = incremental.write_note, incremental.remove_own_path

    def note(session, target, text):
        if step != "rows staged":
            real_note(session, target, text)
        if step == "half swapped":   # what a stop between two partitions leaves behind
            shutil.rmtree(os.path.join(path, "fact_month=2024-01"))
        if step != "swapped":
            raise Stopped

    def remove(session, target):
        raise Stopped

    monkeypatch.setattr(incremental, "write_note", note if step != "swapped" else real_note)
    monkeypatch.setattr(incremental, "remove_own_path", remove)
    with pytest.raises(Stopped):
        _merge(spark, path, _orders(spark, FIRST + LATER))
    monkeypatch.setattr(incremental, "write_note", real_note)
    monkeypatch.setattr(incremental, "remove_own_path", real_remove)
    _merge(spark, path, _orders(spark, FIRST + LATER))
    assert _stored(spark, path) == [(1, 11), (2, 20), (3, 31), (4, 40)]
    assert _merge(spark, path, _orders(spark, FIRST + LATER)) == 0


def test_a_first_build_that_was_stopped_starts_again(spark, scratch_dir, monkeypatch):
    path = os.path.join(scratch_dir, "fact")

    def remove(session, target):
        shutil.rmtree(os.path.join(path, "fact_month=2024-01"))
        raise Stopped

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "remove_own_path", remove)
        with pytest.raises(Stopped):
            _merge(spark, path, _orders(spark, FIRST))
    assert _merge(spark, path, _orders(spark, FIRST)) == 3
    assert _stored(spark, path) == [(1, 10), (2, 20), (3, 30)]


def test_versions_stored_whole_are_all_replaced_by_a_later_one(spark, scratch_dir):
    path = os.path.join(scratch_dir, "fact")
    versions = [*FIRST, (1, "2024-02-02", 9, 12)]
    assert _merge(spark, path, _orders(spark, versions), first_whole=True) == 4
    assert _stored(spark, path) == [(1, 10), (1, 12), (2, 20), (3, 30)]
    _merge(spark, path, _orders(spark, versions + LATER), first_whole=True)
    assert _stored(spark, path) == [(1, 11), (2, 20), (3, 31), (4, 40)]


def test_out_of_order_batches_keep_columns_that_only_the_fact_has(spark, scratch_dir):
    path = os.path.join(scratch_dir, "fact")
    first = _orders(spark, FIRST).selectExpr("*", "concat('code', order_id) AS promo")
    incremental.upsert_into_table(spark, path, first, "order_id", "day", newer_by=["placed"])
    incremental.upsert_into_table(spark, path, _orders(spark, LATER), "order_id", "day", newer_by=["placed"])
    got = {r.order_id: (r.amount, r.promo) for r in incremental.read_fact(spark, path).collect()}
    assert got == {1: (11, "code1"), 2: (20, "code2"), 3: (31, "code3"), 4: (40, None)}


def test_a_replaced_table_may_read_itself_and_stays_beside_the_new_one(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    replace_table(spark.range(3), path)
    assert sorted(r.id for r in replace_table(spark.read.parquet(path).selectExpr("id + 1 AS id"), path).collect()) == [
        1, 2, 3]
    assert sum(".replaced-" in name for name in os.listdir(scratch_dir)) == 1


def test_a_merge_leaves_rows_of_other_keys_as_they_are(spark, scratch_dir):
    path, schema = f"{scratch_dir}/fact", "order_id long, day date, placed long"
    march, april = dt.date(2025, 3, 5), dt.date(2025, 4, 5)
    first = [(1, march, 1), (1, march, 2), (2, march, 5), (3, march, 5), (None, march, 1)]
    incremental.build_whole(spark, path, spark.createDataFrame(first, schema), "order_id", "day")
    later = [(2, april, 4), (3, april, 6), (4, march, 1)]
    incremental.upsert_into_table(spark, path, spark.createDataFrame(later, schema), "order_id", "day", newer_by=["placed"])
    stored = incremental.read_fact(spark, path).collect()
    assert Counter(map(tuple, stored)) == Counter([(1, march, 1), (1, march, 2), (2, march, 5), (3, april, 6), (4, march, 1),
                                                   (None, march, 1)])


def test_a_first_build_looks_up_only_keys_of_several_months(spark, scratch_dir, monkeypatch):
    looked_up, small = [], incremental.small_join_side
    monkeypatch.setattr(incremental, "small_join_side", lambda df, *rest: looked_up.extend(df.collect()) or small(df, *rest))
    march, april = dt.date(2025, 3, 5), dt.date(2025, 4, 5)
    rows = [(1, march), (1, march.replace(day=9)), (2, april), (2, march), (3, None), (3, april), (4, None), (None, april)]
    incremental.build_whole(spark, f"{scratch_dir}/fact", spark.createDataFrame(rows, "order_id long, day date"), "order_id", "day")
    assert {r["_k"] for r in looked_up} == {2, 3, 4}
    stored = spark.read.parquet(f"{scratch_dir}/fact").selectExpr("order_id", "cast(fact_month AS string)").distinct().collect()
    assert {r[0]: str(r[1])[:7] for r in stored if r[0] != 4} == {1: "2025-03", 2: "2025-03", 3: "2025-04", None: "2025-04"}
    assert len(stored) == 5
