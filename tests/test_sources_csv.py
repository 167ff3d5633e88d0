"""CSV loads: column types that all values fit, and quoted line breaks."""

from __future__ import annotations

import os

from tiffin.sources import csv as csv_source


def _write(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_a_misfit_turns_only_its_own_column_into_text(spark, scratch_dir, caplog):
    csv_dir = os.path.join(scratch_dir, "landing")
    src = os.path.join(csv_dir, "users.csv")
    _write(src, "part-0.csv", "user_id,age,since,code,share\n1,30,2024-01-05,7,0.5\n2,,2024-02-01,8,1.25\n")
    _write(src, "part-1.csv", "user_id,age,since,code,share\n3,unknown,2024-03-01,007,2.0\n")
    _write(src, "_SUCCESS", "")
    target = os.path.join(scratch_dir, "raw")
    counts = csv_source.load_raw_tables(spark, csv_dir, target, tables=("users", "food"))
    assert [tuple(r) for r in counts.collect()] == [("users", 3)]
    assert "food" in caplog.text
    stored = spark.read.parquet(os.path.join(target, "users"))
    assert [f.dataType.simpleString() for f in stored.schema.fields] == ["bigint", "string", "date", "string", "double"]
    as_text = sorted(tuple(r) for r in stored.selectExpr(*[f"cast({c} as string)" for c in stored.columns]).collect())
    assert as_text == [("1", "30", "2024-01-05", "7", "0.5"), ("2", None, "2024-02-01", "8", "1.25"),
                       ("3", "unknown", "2024-03-01", "007", "2.0")]


def test_free_text_table_keeps_quoted_newlines(spark, scratch_dir):
    csv_dir = os.path.join(scratch_dir, "landing")
    # Made-up review text with a quoted line break and doubled quotes.
    _write(csv_dir, "reviews.csv", 'review_id,comment\n1,"Cold food,\nlate ""again"""\n2,Great\n')
    target = os.path.join(scratch_dir, "raw")
    counts = csv_source.load_raw_tables(spark, csv_dir, target, tables=("reviews",))
    assert [tuple(r) for r in counts.collect()] == [("reviews", 2)]
    rows = dict(tuple(r) for r in spark.read.parquet(os.path.join(target, "reviews")).collect())
    assert rows == {1: 'Cold food,\nlate "again"', 2: "Great"}


def test_times_in_iso_form_are_loaded_as_times(spark, scratch_dir):
    csv_dir, target = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "raw")
    _write(csv_dir, "food_orders.csv", "order_id,placed,seen\n1,2024-01-01T13:47:12.000,2024-01-01T13:47:12.120\n"
                                       "2,2024-01-02 00:00:00,2024-01-02T00:00\n")
    csv_source.load_raw_tables(spark, csv_dir, target, tables=("food_orders",))
    stored = spark.read.parquet(os.path.join(target, "food_orders"))
    assert [f.dataType.simpleString() for f in stored.schema.fields] == ["bigint", "timestamp_ntz", "string"]
    assert sorted(r[0] for r in stored.selectExpr("cast(placed as string)").collect()) == [
        "2024-01-01 13:47:12", "2024-01-02 00:00:00"]


def test_first_rows_leave_few_types_to_test(spark, monkeypatch):
    tested = []
    fit = csv_source._kinds_that_fit
    monkeypatch.setattr(csv_source, "_kinds_that_fit", lambda rows, kinds: tested.append(kinds) or fit(rows, kinds))
    rows = spark.range(0, 3000, numPartitions=1).selectExpr(
        "cast(id as string) AS number", "if(id < 2999, cast(id as string), 'x') AS late_misfit", "concat('t', id) AS words",
        "cast(NULL as string) AS empty", "if(id < 2000, NULL, '0.5') AS late_value")
    assert csv_source.fitting_types(rows) == {"number": "bigint", "late_misfit": "string", "words": "string", "empty": "string",
                                              "late_value": "double"}
    assert tested[-1] == {"number": ("bigint",), "late_misfit": ("bigint",), "empty": csv_source.COLUMN_TYPES,
                          "late_value": csv_source.COLUMN_TYPES}
