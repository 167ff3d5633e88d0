"""Intermediate tables and small join sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.sources.store import new_table_path

#: Largest table, in rows, that is sent whole to every executor. Rows here are a few
#: dozen bytes, so this stays well under a hundred megabytes.
BROADCAST_ROWS = 500_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost executor
    costs only the tasks it was running.
    """
    path = new_table_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for a broadcast join when it has at most ``rows`` rows; beyond that, Spark shuffles both sides.

    ``df`` is counted, so pass a stored table.
    """
    return F.broadcast(df) if df.count() <= rows else df
