"""Order versions: raw order files re-send orders with new statuses, late or at the same time.

All per-order logic is a grouping with ``max_by`` / ``min_by`` over a version key
rather than a window, so it aggregates partially on the map side: an order id
repeated in a third of the rows still reaches the reducer as one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.operators.warehouse import fact_order_items
from tiffin.sources.store import small_join_side, spread_by_key


def version_key(ts_col: str = "order_timestamp", file_col: str = "source_file"):
    """Ordering of versions: by timestamp (NULL oldest), then by landing file name."""
    return F.struct(F.col(ts_col), F.col(file_col))


def latest_order_versions(orders: DataFrame, key: str = "order_id", ts_col: str = "order_timestamp",
                          file_col: str = "source_file") -> DataFrame:
    """The latest version of each non-NULL order id, with its raw columns unchanged.

    Latest means the largest timestamp (NULL oldest), then the later landing file.
    Late rows and re-sent rows at the same time are all considered.
    """
    cols = orders.columns
    return (orders.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.max_by(F.struct(*cols), version_key(ts_col, file_col)).alias("_v"))
            .select("_v.*"))


def order_status_changes(orders: DataFrame) -> DataFrame:
    """Orders whose distinct versions hold two or more statuses (NULL counts as a status).

    Gives the status of the earliest and the latest version and the number of distinct rows.
    """
    versions = orders.filter(F.col("order_id").isNotNull()).dropDuplicates()
    key = version_key()
    per_order = versions.groupBy("order_id").agg(
        F.min_by("order_status", key).alias("first_status"),
        F.max_by("order_status", key).alias("latest_status"),
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct(F.struct("order_status")).alias("_statuses"),
    )
    return per_order.filter(F.col("_statuses") >= 2).select("order_id", "first_status", "latest_status", "versions")


def file_marks(rows: DataFrame, ts_col: str = "order_timestamp", file_col: str = "source_file") -> DataFrame:
    """Per landing file: its rows, NULL timestamps, latest timestamp, and the mark before it.

    The mark before a file is the latest non-NULL timestamp of all earlier files (by
    name), which is exactly the high-water mark an in-order incremental load sees.
    The window runs over one row per file, so its single partition stays small.
    """
    files = rows.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(ts_col).isNull()).alias("null_timestamp"),
        F.max(ts_col).alias("_file_max"),
    )
    ordered = Window.orderBy(file_col)
    return files.select(
        "*",
        F.max("_file_max").over(ordered.rowsBetween(Window.unboundedPreceding, -1)).alias("_mark"),
        (F.row_number().over(ordered) == 1).alias("_first_file"),
    )


def late_rows_per_file(orders: DataFrame) -> DataFrame:
    """Per landing file, rows at or behind the high-water mark that an in-order incremental load skips.

    The rows are joined once to their file's mark (one row per file) and counted in a
    single aggregation, so the table is read once for the marks and once for the counts.
    """
    marks = small_join_side(file_marks(orders).select("source_file", "_mark"), "file-marks")
    ts = F.col("order_timestamp")
    behind = F.col("_mark").isNotNull() & (ts.isNull() | (ts <= F.col("_mark")))
    counted = (orders.select("source_file", "order_timestamp")
               .join(marks, "source_file")
               .groupBy("source_file")
               .agg(F.count(F.lit(1)).alias("rows"), F.count_if(behind).alias("behind_mark"),
                    F.count_if(ts.isNull()).alias("null_timestamp")))
    return (counted.select("source_file", F.col("rows").cast("bigint").alias("rows"),
                           F.col("behind_mark").cast("bigint").alias("behind_mark"),
                           F.col("null_timestamp").cast("bigint").alias("null_timestamp"))
            .orderBy("source_file"))


def replay_high_water_merge(rows: DataFrame, key: str = "order_id", ts_col: str = "order_timestamp",
                            file_col: str = "source_file", floor: str = "1900-01-01 00:00:00",
                            marks: DataFrame | None = None) -> DataFrame:
    """The table an in-order, file-by-file high-water-mark merge ends with, computed in one job.

    Loading files in name order into an initially empty table, taking the first file
    whole and later rows only when strictly later than the table's latest timestamp,
    and upserting by ``key``: the mark before a file equals the latest timestamp of all
    earlier files (a taken row always raises the mark to its own time, a skipped row is
    at or below it). So the taken rows are known per file from :func:`file_marks`, and
    the final row per key is the taken row of the latest file, latest timestamp first.
    Returns the raw columns of the winning rows. ``marks`` may be given precomputed
    (``file_col``, ``_mark``, ``_first_file``) when a cheaper input yields the same
    per-file latest timestamps, as :func:`line_file_marks` does for order lines.
    """
    cols = rows.columns
    floor_lit = F.lit(floor).cast(rows.schema[ts_col].dataType)
    if marks is None:
        marks = file_marks(rows, ts_col, file_col)
    marks = small_join_side(marks.select(file_col, "_mark", "_first_file"), "file-marks")
    taken = rows.join(marks, file_col).filter(
        F.col("_first_file") | (F.col(ts_col) > F.coalesce(F.col("_mark"), floor_lit)))
    return (taken.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.max_by(F.struct(*cols), F.struct(F.col(file_col), F.col(ts_col))).alias("_v"))
            .select("_v.*"))


def latest_version_status(orders: DataFrame) -> DataFrame:
    """Per order id: the latest version's status and whether that latest version is unique.

    Distinct rows are grouped per (order, timestamp, file) first, so a tie on the
    latest key between two distinct rows is detected without a window.
    """
    distinct = orders.filter(F.col("order_id").isNotNull()).dropDuplicates()
    per_key = distinct.groupBy("order_id", "order_timestamp", "source_file").agg(
        F.count(F.lit(1)).alias("_n"), F.first("order_status").alias("_status"))
    latest = per_key.groupBy("order_id").agg(
        F.max_by(F.struct("_n", "_status"), version_key()).alias("_v"))
    return latest.select("order_id", F.col("_v._status").alias("latest_status"),
                         (F.col("_v._n") == 1).alias("unambiguous"))


def incremental_missed_updates(orders: DataFrame) -> DataFrame:
    """Orders whose high-water-mark merged status differs from their latest raw version.

    Only orders whose latest version is unambiguous are compared. ``in_fact`` tells
    whether the merge kept the order at all.
    """
    merged = replay_high_water_merge(orders).select(
        "order_id", F.col("order_status").alias("merged_status"), F.lit(True).alias("in_fact"))
    latest = latest_version_status(orders).filter("unambiguous")
    joined = latest.join(merged, "order_id", "left")
    return joined.filter(
        F.col("in_fact").isNull() | ~F.col("merged_status").eqNullSafe(F.col("latest_status"))
    ).select("order_id", "merged_status", "latest_status", F.coalesce(F.col("in_fact"), F.lit(False)).alias("in_fact"))


def lines_with_landing_file(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Order-line fact rows (each line stamped with every stored version of its order) plus ``_line_file``.

    The line's own landing file is carried through the line fact's join, so an
    incremental load can replay line files in name order.
    """
    return fact_order_items(spread_by_key(items, "order_id"), orders, line_file_col="_line_file")


def line_file_marks(items: DataFrame, orders: DataFrame) -> DataFrame:
    """``file_marks`` of the line fact's rows per line file, from far fewer rows than the stamped lines.

    A line file's latest order time is the latest time of the orders its lines belong
    to, so distinct (line file, order) pairs joined to each order's latest time give
    the same per-file maxima as every stamped line: the shuffle carries about one row
    per order instead of one per line and order version. Files whose lines have no
    order are absent, as they are from the stamped lines.
    """
    pairs = items.select(F.col("source_file").alias("_line_file"), "order_id").distinct()
    latest = orders.groupBy("order_id").agg(F.max("order_timestamp").alias("order_ts"))
    return file_marks(spread_by_key(pairs, "order_id").join(latest, "order_id"), "order_ts", "_line_file")


def late_order_lines(items: DataFrame, orders: DataFrame, floor: str = "1900-01-01 00:00:00") -> DataFrame:
    """Order lines that loading line files in name order with the high-water-mark merge never takes.

    The line fact's incremental load takes a line only when its order's time is strictly
    later than the latest order time already in the fact (the first file is taken
    whole), so a line landing after newer orders were loaded is skipped for good, as is
    a line whose order has no time. Every such line is reported once with its order,
    the first line file holding it, the mark before that file and its order's latest
    time. Lines without an order are not reported here: the line fact drops them
    anyway (see ``orphan_order_items``).

    Marks come from one row per file (``line_file_marks``); the per-line flags combine
    on the map side, so a hot order or line costs one row per task.
    """
    stamped = lines_with_landing_file(items, orders).select("order_item_id", "order_id", "order_ts", "_line_file")
    marks = small_join_side(line_file_marks(items, orders).select("_line_file", "_mark", "_first_file"), "file-marks")
    floor_lit = F.lit(floor).cast(stamped.schema["order_ts"].dataType)
    rows = stamped.filter(F.col("order_item_id").isNotNull()).join(marks, "_line_file")
    taken = F.col("_first_file") | F.coalesce(F.col("order_ts") > F.coalesce(F.col("_mark"), floor_lit), F.lit(False))
    per_line = rows.groupBy("order_item_id").agg(
        F.max(taken).alias("_taken"),
        F.min(F.struct("_line_file", "_mark", "order_id")).alias("_first"),
        F.max("order_ts").alias("order_ts"),
    )
    return per_line.filter(~F.col("_taken")).select(
        "order_item_id",
        F.col("_first.order_id").alias("order_id"),
        F.col("_first._line_file").alias("source_file"),
        F.col("_first._mark").alias("high_water_mark"),
        "order_ts",
    )
