"""Dashboard feeds as JSON.

Feeds are written as JSON Lines from the executors (one object per line, every
column present, NULL written as ``null``, dates as ``YYYY-MM-DD``), so no writer
funnels a feed through one task. ``read_feed`` reads JSON Lines or a single JSON
array file and lower-cases the column names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


def write_feed(df: DataFrame, path: str) -> int:
    """Write one feed as JSON Lines keeping NULL fields; returns the number of objects written."""
    df.write.mode("overwrite").option("ignoreNullFields", False).option("dateFormat", "yyyy-MM-dd").json(path)
    return df.sparkSession.read.text(path).count()


def export_feeds(spark: SparkSession, feeds: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each feed to ``<out_dir>/<name>``; one row per feed with the objects written."""
    written = [(name, write_feed(df, f"{out_dir.rstrip('/')}/{name}")) for name, df in feeds.items()]
    schema = StructType([StructField("feed", StringType()), StructField("rows_written", LongType())])
    return spark.createDataFrame(written, schema)


def read_feed(spark: SparkSession, path: str, array_file: bool = False, schema: StructType | None = None) -> DataFrame:
    """Read a JSON feed with lower-cased column names, optionally cast to ``schema`` by name."""
    df = spark.read.option("multiLine", array_file).json(path)
    df = df.toDF(*[c.lower() for c in df.columns])
    if schema is None:
        return df
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in schema.fields])
