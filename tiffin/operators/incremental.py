"""Incremental maintenance of keyed fact tables stored as partitioned Parquet.

A stored fact is a Parquet folder partitioned by ``fact_month``: the month of a
key's row when the key was first inserted. A key never moves between partitions,
so an upsert rewrites only the partitions of the keys it touches (new keys land
in recent months) and can never leave an emptied partition behind.

Merging is single-writer and not atomic across partitions: the merged rows of
the touched partitions are written to a fresh staging folder first and then
swapped in with a dynamic partition overwrite. A small file beside the fact, ``<path>.merge``,
names the staged rows while they are being swapped in. The next merge finds that file if this
one is stopped, at whatever step, and swaps the same rows in again before it starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.sources.store import (new_table_path, read_note, read_stored, remove_own_path, small_join_side,
                                  write_note)

PARTITION_COL = "fact_month"
FLOOR = "1900-01-01 00:00:00"


def high_water_mark(target: DataFrame | None, ts_col: str, floor: str = FLOOR):
    """Latest ``ts_col`` in the target, ``floor`` when it holds only NULLs, None when there is no target.

    One aggregated value comes back to the driver so the later filter is a literal
    that reaches the Parquet scan as a pushed filter.
    """
    if target is None:
        return None
    mark = target.agg(F.max(ts_col).alias("m")).first()["m"]
    return mark if mark is not None else floor


def newer_than_target(source: DataFrame, target: DataFrame | None, ts_col: str, floor: str = FLOOR) -> DataFrame:
    """Rows of ``source`` strictly later than the target's high-water mark; all rows on a first build.

    Rows with a NULL timestamp are never taken once the target exists.
    """
    mark = high_water_mark(target, ts_col, floor)
    if mark is None:
        return source
    return source.filter(F.col(ts_col) > F.lit(mark).cast(source.schema[ts_col].dataType))


def latest_per_key(df: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """One row per non-NULL ``key``: the row with the largest ``order_cols`` (identical rows count once)."""
    cols = df.columns
    return (df.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(F.max_by(F.struct(*cols), F.struct(*[F.col(c) for c in order_cols])).alias("_v"))
            .select("_v.*"))


def with_stored_columns(delta: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """``delta`` with the columns that only ``target`` has, holding the values stored for each key."""
    missing = [c for c in target.columns if c not in delta.columns]
    if not missing:
        return delta
    stored = target.groupBy(key).agg(*[F.max(c).alias(c) for c in missing])
    return delta.join(stored, key, "left")


def merge_by_key(target: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """Upsert ``delta`` into ``target`` by ``key``: delta rows replace matches, new keys are inserted.

    Nothing is deleted. Columns only in the delta are added (NULL on untouched rows);
    columns only in the target are kept with their values. A NULL in the delta overwrites.
    """
    delta = with_stored_columns(delta, target, key)
    kept = target.join(delta.select(key), key, "left_anti")
    return kept.unionByName(delta, allowMissingColumns=True)


def read_fact(spark: SparkSession, path: str, first_columns: tuple[str, ...] = ()) -> DataFrame | None:
    """Read a stored fact with merged schemas; ``first_columns`` first, added columns after, no partition column."""
    df = read_stored(spark, path, merge_schema=True)
    if df is None:
        return None
    rest = [c for c in df.columns if c not in first_columns and c != PARTITION_COL]
    return df.select(*[c for c in first_columns if c in df.columns], *rest)


#: Largest number of delta keys broadcast to look up their stored partitions.
MAX_BROADCAST_KEYS = 1_000_000


def stored_partitions_of(stored: DataFrame, delta: DataFrame, key: str, delta_keys: int | None = None,
                         max_broadcast_keys: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """``_k, _part``: the stored partition of every delta key already in the fact.

    When the delta is known to hold at most ``max_broadcast_keys`` keys, its keys are
    broadcast and the fact's key column streams past them in a semi join, so the key
    index is read but never shuffled; the result has at most one row per delta key.
    Otherwise (a large or uncounted delta) the index and the delta keys are joined by
    a shuffle.
    """
    index = stored.select(F.col(key).alias("_k"), F.col(PARTITION_COL).alias("_part"))
    keys = delta.select(F.col(key).alias("_k"))
    if delta_keys is not None and delta_keys <= max_broadcast_keys:
        return index.join(F.broadcast(keys), "_k", "left_semi")
    return index.join(keys.distinct(), "_k", "left_semi")


#: Stands in the file beside a fact while its first rows are written.
_FIRST_BUILD = "first build"


def _swap_in(spark: SparkSession, path: str, staging: str) -> None:
    """Replace the partitions of the fact that the staged rows belong to; doing it twice changes nothing."""
    note = f"{path.rstrip('/')}.merge"
    write_note(spark, note, staging)
    (spark.read.parquet(staging).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION_COL).parquet(path))
    remove_own_path(spark, note)


def _first_build(spark: SparkSession, path: str, rows: DataFrame) -> None:
    note = f"{path.rstrip('/')}.merge"
    write_note(spark, note, _FIRST_BUILD)
    rows.write.mode("overwrite").partitionBy(PARTITION_COL).parquet(path)
    remove_own_path(spark, note)


def stored_fact(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored fact as a merge may use it, None if there is none yet.

    Finishes a merge that was stopped while its rows were swapped in. A first build that was
    stopped counts as no fact.
    """
    unfinished = read_note(spark, f"{path.rstrip('/')}.merge")
    if unfinished == _FIRST_BUILD:
        return None
    if unfinished:
        _swap_in(spark, path, unfinished)
    return read_stored(spark, path, merge_schema=True)


def build_whole(spark: SparkSession, path: str, rows: DataFrame, key: str, month_col: str) -> None:
    """Store the first rows of a fact, all of them, also those that repeat a key.

    All rows of a key share the partition of its earliest month, so that later merges find them together.
    """
    day = F.col(month_col)
    months = (rows.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("_k"))
              .agg(F.min(day).alias("_first"), F.max(day).alias("_last"), F.count_if(day.isNull()).alias("_undated"))
              .filter((F.trunc("_first", "month") < F.trunc("_last", "month")) | (F.col("_undated") > 0))
              .select("_k", "_first"))
    # Few keys have rows in several months. The rows of all others are placed by their own date.
    months = small_join_side(months, "first-months", MAX_BROADCAST_KEYS)
    month = F.date_format(F.coalesce("_first", month_col), "yyyy-MM")
    placed = rows.join(months, rows[key] == months["_k"], "left").withColumn(PARTITION_COL, month)
    _first_build(spark, path, placed.drop("_k", "_first"))


def upsert_into_table(spark: SparkSession, path: str, delta: DataFrame, key: str, month_col: str,
                      newer_by: list[str] | None = None, delta_keys: int | None = None) -> None:
    """Upsert ``delta`` (one row per key) into the stored fact at ``path``.

    ``month_col`` (a date column) places new keys in their ``fact_month`` partition.
    With ``newer_by``, a stored row is replaced only by a delta row whose ``newer_by``
    columns order after its own (for streams whose batches arrive out of order);
    otherwise every delta row wins. ``delta_keys``, the number of delta rows when the
    caller has counted them, lets a small delta find its keys' partitions without
    shuffling the fact's key index (see :func:`stored_partitions_of`).
    """
    stored = stored_fact(spark, path)
    if stored is None:
        _first_build(spark, path, delta.withColumn(PARTITION_COL, F.date_format(F.col(month_col), "yyyy-MM")))
        return
    index = small_join_side(stored_partitions_of(stored, delta, key, delta_keys).distinct(), "merge-keys",
                            MAX_BROADCAST_KEYS)
    placed = (delta.join(index, delta[key] == index["_k"], "left")
              .withColumn(PARTITION_COL, F.coalesce(F.col("_part"),
                                                    F.date_format(F.col(month_col), "yyyy-MM"))))
    # One value per touched month comes back, so that the scan reads these partitions only.
    touched = [row[PARTITION_COL] for row in placed.select(PARTITION_COL).distinct().collect()]
    current = stored.filter(F.col(PARTITION_COL).isin(touched))
    # Only keys on both sides are compared; all other rows stay as they are and aren't shuffled.
    kept = current.join(index, current[key] == index["_k"], "left_anti")
    met = current.join(index, current[key] == index["_k"], "left_semi")
    if newer_by:
        known, new = (placed.filter(f"{key} IS NOT NULL AND _k IS {state}").drop("_k", "_part") for state in ("NOT NULL", "NULL"))
        both = met.unionByName(with_stored_columns(known, met, key), allowMissingColumns=True)
        order = F.struct(*[F.col(c) for c in newer_by])
        latest = latest_per_key(both.withColumn("_order", order), key, ["_order"]).drop("_order")
        merged = kept.unionByName(latest, allowMissingColumns=True).unionByName(new, allowMissingColumns=True)
    else:
        merged = kept.unionByName(with_stored_columns(placed.drop("_k", "_part"), met, key), allowMissingColumns=True)
    staging = new_table_path(spark, "merge-staging")
    merged.write.mode("overwrite").parquet(staging)
    _swap_in(spark, path, staging)
    remove_own_path(spark, staging)


def incremental_merge_into_table(spark: SparkSession, path: str, source: DataFrame, key: str, ts_col: str,
                                 month_col: str, first_whole: bool = False) -> int:
    """One incremental run: take source rows later than the stored fact's mark and upsert them by key.

    Within the run, identical rows count once and the latest timestamp wins per key. With
    ``first_whole``, the run that creates the fact stores every source row instead.
    Returns the number of keys (or first rows) stored; rerunning the same source stores none.
    """
    stored = stored_fact(spark, path)
    if stored is None and first_whole:
        build_whole(spark, path, source, key, month_col)
        return spark.read.parquet(path).count()
    taken = newer_than_target(source, stored, ts_col)
    delta = latest_per_key(taken, key, [ts_col]).persist()
    try:
        n = delta.count()
        if n:
            upsert_into_table(spark, path, delta, key, month_col, delta_keys=n)
    finally:
        delta.unpersist()
    return n
