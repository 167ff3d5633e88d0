"""Header CSV loads: full reloads with types that all values fit, and typed loads with an all-text fallback.

CSV parse errors are lazy: a bare count parses no fields. Both loaders therefore
write the parsed rows to Parquet before reporting, so every field is parsed once
and counts come from the stored table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tiffin.sources.store import data_files, new_table_path, path_exists, replace_table, write_new
from tiffin.sources.tables import RAW_TABLES

logger = logging.getLogger(__name__)

#: Tables whose free text may hold quoted newlines; their files are read whole
#: (``multiLine``), which makes one file one task, so only they pay for it.
FREE_TEXT_TABLES = ("reviews",)
#: Column types that are tried, in this order, before a column stays text.
COLUMN_TYPES = ("bigint", "double", "date", "timestamp_ntz")
#: Rows that are looked at first to rule out types.
_FIRST_ROWS = 1000
_ISO_TIME = r"^(\d{4}-\d\d-\d\d)T(\d\d:\d\d:\d\d)"
_TIME_LENGTH = len("2024-01-01 00:00:00")
_ZERO_FRACTION = r"^(.{19})(?:\.0+|(\.\d*[1-9])0+)$"


def csv_reader(spark: SparkSession, multi_line: bool = False):
    """A CSV reader for files with a header, doubled quotes inside quoted fields, and exact text."""
    return (spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))


def read_csv_as_text(spark: SparkSession, src: str, multi_line: bool = False) -> DataFrame:
    """Every field of the CSV files at ``src`` as its exact text, named by the first file's header."""
    first = next((path for path, _ in data_files(spark, src)), src)
    header = csv_reader(spark, multi_line).csv(first).columns
    text_schema = StructType([StructField(c, StringType()) for c in header])
    return csv_reader(spark, multi_line).schema(text_schema).csv(src)


def _kinds_that_fit(rows: DataFrame, kinds: dict[str, tuple[str, ...]]) -> dict[str, tuple[str, ...]]:
    """Which of the given ``kinds`` per column all of its values read back from; those of a column without values stay."""
    tests = []
    for i, (c, tried) in enumerate(kinds.items()):
        value = F.col(f"`{c}`")
        plain_time = F.when(F.length(value) < _TIME_LENGTH, value).otherwise(
            F.regexp_replace(F.regexp_replace(value, _ISO_TIME, "$1 $2"), _ZERO_FRACTION, "$1$2"))
        tests += [F.bool_and(value.try_cast(kind).cast("string").eqNullSafe(
                      plain_time if kind == "timestamp_ntz" else value)).alias(f"{kind}_{i}") for kind in tried]
    found = rows.agg(*tests).first() if tests else {}
    return {c: tuple(k for k in tried if found[f"{k}_{i}"] is not False) for i, (c, tried) in enumerate(kinds.items())}


def fitting_types(rows: DataFrame) -> dict[str, str]:
    """The first type per text column from which every one of its values reads back as the same text.

    All values are tested in one aggregation, so a misfit anywhere keeps its own column as
    text and no other. Columns without values stay text. A timestamp may also be written with
    a ``T`` before its time and with zeros at the end of its fraction.

    The first rows rule out most types beforehand, so that few tests per value are left.
    """
    kinds = _kinds_that_fit(rows.limit(_FIRST_ROWS), dict.fromkeys(rows.columns, COLUMN_TYPES))
    kinds = _kinds_that_fit(rows, {c: left for c, left in kinds.items() if left})
    # Only a column without values fits every type.
    return {c: "string" if kinds.get(c, ()) in ((), COLUMN_TYPES) else kinds[c][0] for c in rows.columns}


def load_raw_tables(spark: SparkSession, csv_dir: str, target_dir: str, tables=RAW_TABLES,
                    free_text_tables=FREE_TEXT_TABLES) -> DataFrame:
    """Reload each raw table whole from ``<csv_dir>/<table>.csv`` into ``<target_dir>/<table>``.

    Each table is parsed once, as text; its columns then get the types that all their
    values fit (see :func:`fitting_types`). A table whose file is missing is skipped with a
    warning. Returns one row per loaded table: ``table_name, row_count`` counted from the
    stored rows.
    """
    counts = []
    for name in tables:
        src = f"{csv_dir.rstrip('/')}/{name}.csv"
        if not path_exists(spark, src):
            logger.warning("no file for table %s at %s; skipped", name, src)
            continue
        text = write_new(read_csv_as_text(spark, src, name in free_text_tables), "csv-text")
        types = fitting_types(text)
        typed = text.select(*[F.col(f"`{c}`").cast(types[c]).alias(c) for c in text.columns])
        counts.append((name, replace_table(typed, f"{target_dir.rstrip('/')}/{name}").count()))
    schema = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])
    return spark.createDataFrame(counts, schema)


def read_csv_with_fallback(spark: SparkSession, path: str, schema: StructType,
                           target_path: str | None = None, multi_line: bool = False) -> DataFrame:
    """Load a header CSV with a declared schema; if any value does not fit, load every column as text.

    The typed attempt parses in ``FAILFAST`` mode while writing to ``target_path`` (a
    fresh folder by default), so a single bad value anywhere fails it; the fallback
    overwrites whatever the failed attempt left there and keeps every row with the
    exact field text, named by the file's header.
    """
    target_path = target_path or new_table_path(spark, "csv-load")
    try:
        csv_reader(spark, multi_line).schema(schema).option("mode", "FAILFAST").csv(path) \
            .write.mode("overwrite").parquet(target_path)
        return spark.read.parquet(target_path)
    except Exception as exc:
        if "MALFORMED" not in str(exc).upper():
            raise
    read_csv_as_text(spark, path, multi_line).write.mode("overwrite").parquet(target_path)
    return spark.read.parquet(target_path)
