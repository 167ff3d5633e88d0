"""The daily warehouse build.

:func:`load_landing_files` takes the files that came since the last run into the raw
tables. :func:`daily_build` then runs the steps in order: staging views, staging checks,
dimensions, incremental fact merges, fact checks, marts, review enrichment, the review mart,
and the dashboard feeds. Each step's tables are written under ``warehouse_dir``.
:func:`run_daily` does both and returns one row per table.

The first run stores all rows of both facts; later runs merge the rows that are newer than
the stored ones, so a rerun on the same raw rows changes nothing.

Checks behave as in a declarative build: with ``on_check_failure="stop"`` a failed
check raises and later steps do not run; ``"warn"`` records the failure in the
report and goes on.
"""

from __future__ import annotations

import logging
from collections import Counter
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tiffin.operators import enrichment, incremental, marts, quality, warehouse
from tiffin.sources import feeds, ingest
from tiffin.sources.csv import FREE_TEXT_TABLES
from tiffin.sources.store import path_exists, read_stored
from tiffin.sources.tables import LANDING_COLUMNS, RAW_TABLES

logger = logging.getLogger(__name__)

#: Tables whose malformed landing lines are skipped; for the others they stop the run.
SKIP_MALFORMED = ("restaurants", "users", "food", "menu")
#: Tables of the warehouse that :func:`run_daily` reports, and the folder of each.
REPORTED_TABLES = {
    "dim_customer": "dim_customer", "dim_restaurants": "dim_restaurants", "dim_food": "dim_food",
    "dim_date": "dim_date", "fct_orders": "fct_orders", "fact_order_items": "fact_order_items",
    "monthly_city_revenue": "mart_monthly_city_revenue", "delivery_sla": "mart_delivery_sla",
    "restaurant_performance": "mart_restaurant_performance",
}

REPORT_SCHEMA = StructType([
    StructField("step", StringType()),
    StructField("target", StringType()),
    StructField("rows", LongType()),
    StructField("status", StringType()),
])


@dataclass
class _Report:
    rows: list = field(default_factory=list)
    failed_checks: Counter = field(default_factory=Counter)

    def add(self, step: str, target: str, rows: int | None, status: str = "ok") -> None:
        self.rows.append((step, target, rows, status))


def _checks(report: _Report, step: str, checks: list[quality.Check], on_check_failure: str) -> None:
    rows = quality.quality_report(checks).collect()
    failed = [r for r in rows if r["should_error"]]
    report.failed_checks.update(r["table_name"] for r in failed)
    status = "failed" if failed else "ok"
    if failed and on_check_failure == "warn":
        status = "warn"
    report.add(step, f"{len(rows)} checks", sum(r["failures"] for r in rows), status)
    if failed:
        detail = ", ".join(f"{r['check_name']}({r['table_name']}.{r['column_name']})" for r in failed)
        if on_check_failure == "stop":
            raise quality.QualityCheckFailed(f"{step} failed: {detail}")
        logger.warning("%s failed: %s", step, detail)


def _replace(report: _Report, step: str, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    stored = df.sparkSession.read.parquet(path)
    report.add(step, path, stored.count())
    return stored


def load_landing_files(spark: SparkSession, landing_dir: str, raw_dir: str) -> dict[str, DataFrame]:
    """Load the new header CSV files of each folder ``<landing_dir>/<table>``, each file once.

    Returns the raw tables, which are kept under ``raw_dir`` together with the record of loaded
    files. A table without a folder is reported with a warning and keeps the rows it has.
    """
    tables = {}
    for name in RAW_TABLES:
        schema = spark.createDataFrame([], LANDING_COLUMNS[name]).schema
        source, target = f"{landing_dir.rstrip('/')}/{name}", f"{raw_dir.rstrip('/')}/{name}"
        if path_exists(spark, source):
            ingest.ingest_new_files(spark, source, target, f"{target}-progress", schema,
                                    on_error="continue" if name in SKIP_MALFORMED else "abort",
                                    multi_line=name in FREE_TEXT_TABLES)
        else:
            logger.warning("no landing files for table %s at %s", name, source)
        tables[name] = read_stored(spark, target, schema).select(*schema.names)
    return tables


def run_daily(spark: SparkSession, landing_dir: str, warehouse_dir: str, on_check_failure: str = "stop",
              **options) -> DataFrame:
    """Load new landing files, run the daily build on the raw tables and report each table.

    Returns ``table_name, row_count, failed_checks``: one row per raw table, dimension, fact and
    mart, without the review tables that the build makes. Labels are kept in
    ``<warehouse_dir>/review_enriched``; ``options`` go to :func:`daily_build`.
    """
    wh = warehouse_dir.rstrip("/")
    raw = load_landing_files(spark, landing_dir, f"{wh}/raw")
    report = _build(spark, raw, wh, f"{wh}/review_enriched", on_check_failure, **options)
    stored = raw | {name: spark.read.parquet(f"{wh}/{folder}") for name, folder in REPORTED_TABLES.items()}
    return spark.createDataFrame([(name, df.count(), report.failed_checks[name]) for name, df in stored.items()],
                                 "table_name string, row_count bigint, failed_checks bigint")


def daily_build(spark: SparkSession, raw: dict[str, DataFrame], warehouse_dir: str, label_path: str,
                on_check_failure: str = "stop", **options) -> DataFrame:
    """Run the daily build over ``raw`` tables and return one report row per step.

    ``raw`` maps raw table names (``food_orders``, ``order_items``, ``restaurants``,
    ``users``, ``food``, ``menu``, ``reviews``) to DataFrames, for example the tables
    kept by :func:`tiffin.sources.ingest.ingest_new_files`. Labels are appended to
    ``label_path``. ``options``: ``enrich_limit``, the most reviews to label in this run, and
    ``classifier`` with its name ``model``, in place of the word lists.
    """
    report = _build(spark, raw, warehouse_dir, label_path, on_check_failure, **options)
    return spark.createDataFrame(report.rows, REPORT_SCHEMA)


def _build(spark: SparkSession, raw: dict[str, DataFrame], warehouse_dir: str, label_path: str,
           on_check_failure: str, enrich_limit: int | None = None, classifier=None,
           model: str = "lexicon-v1") -> _Report:
    if on_check_failure not in ("stop", "warn"):
        raise ValueError("on_check_failure must be 'stop' or 'warn'")
    wh = warehouse_dir.rstrip("/")
    report = _Report()

    staged = warehouse.staging_views(raw)
    report.add("staging_views", ",".join(sorted(staged)), len(staged))
    _checks(report, "staging_checks", quality.staging_checks(staged), on_check_failure)

    customers = _replace(report, "dim_customer", warehouse.dim_customer(staged["users"]), f"{wh}/dim_customer")
    _replace(report, "dim_restaurants", warehouse.dim_restaurants(staged["restaurants"]), f"{wh}/dim_restaurants")
    _replace(report, "dim_food", warehouse.dim_food(staged["food"]), f"{wh}/dim_food")
    _replace(report, "dim_date", warehouse.dim_date(spark), f"{wh}/dim_date")

    fct_path = f"{wh}/fct_orders"
    merged = incremental.incremental_merge_into_table(
        spark, fct_path, warehouse.fct_orders(staged["food_orders"]), "order_id", "order_timestamp", "order_date",
        first_whole=True)
    report.add("fct_orders", fct_path, merged, "merged")
    items_path = f"{wh}/fact_order_items"
    merged_items = incremental.incremental_merge_into_table(
        spark, items_path, warehouse.fact_order_items(staged["order_items"], staged["food_orders"]),
        "order_item_id", "order_ts", "order_date", first_whole=True)
    report.add("fact_order_items", items_path, merged_items, "merged")

    fct = incremental.read_fact(spark, fct_path, warehouse.FCT_ORDER_COLUMNS)
    _checks(report, "fact_checks", quality.fact_checks(fct, customers), on_check_failure)

    revenue = _replace(report, "mart_monthly_city_revenue", marts.monthly_city_revenue(fct),
                       f"{wh}/mart_monthly_city_revenue")
    sla = _replace(report, "mart_delivery_sla", marts.delivery_sla(fct), f"{wh}/mart_delivery_sla")
    listing = staged["restaurants"]
    perf = _replace(report, "mart_restaurant_performance", marts.restaurant_performance(fct, listing),
                    f"{wh}/mart_restaurant_performance")

    appended, failed = enrichment.enrich_reviews(spark, staged["reviews"], label_path, model=model,
                                                 classifier=classifier, limit=enrich_limit,
                                                 failed_path=f"{label_path}_failed")
    report.add("enrich_reviews", label_path, appended.count(), f"{failed.count()} failed")
    _replace(report, "mart_review_insights",
             marts.review_insights(spark.read.parquet(label_path), staged["reviews"], listing),
             f"{wh}/mart_review_insights")

    exported = feeds.export_feeds(spark, {
        "city_revenue": revenue.orderBy("month", "city"),
        "delivery_sla": sla.orderBy("city", "order_hour"),
        "restaurant_performance": marts.top_restaurants(perf),
        "summary_stats": marts.summary_stats(staged["reviews"], staged["restaurants"], staged["food_orders"],
                                             staged["users"]),
    }, f"{wh}/feeds")
    for row in exported.collect():
        report.add("export_feed", row["feed"], row["rows_written"])
    return report
