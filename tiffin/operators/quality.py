"""Data-quality checks.

Each ``check_*`` returns the offending rows, as a declarative test would select
them. ``quality_report`` turns a list of checks into one row per check with its
failure count. Unique and not-null checks on the same column share one grouping
pass: grouping by the key yields both the duplicated values and the NULL count,
and the grouping pre-aggregates on the map side, so a value repeated in a third
of the rows is still one row per task.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """One row per non-NULL value of ``col`` that occurs more than once, with its count."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """The rows whose ``col`` is NULL."""
    return df.filter(F.col(col).isNull())


def check_relationship(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Rows of ``child`` whose non-NULL ``col`` matches no ``parent_col`` value (a left anti join)."""
    keys = parent.select(F.col(parent_col).alias("_parent_key")).filter(F.col("_parent_key").isNotNull())
    return child.filter(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_parent_key"), "left_anti")


def check_accepted_values(df: DataFrame, col: str, values) -> DataFrame:
    """One row per distinct non-NULL value outside ``values`` (exact text), with its row count."""
    c = F.col(col)
    return (df.filter(c.isNotNull() & ~c.isin(list(values))).groupBy(col)
            .agg(F.count(F.lit(1)).alias("rows")))


@dataclass(frozen=True)
class Check:
    """One assertion: ``kind`` is unique, not_null, relationship or accepted_values."""

    kind: str
    table_name: str
    column_name: str
    df: DataFrame = field(compare=False)
    parent: DataFrame | None = field(default=None, compare=False)
    parent_col: str | None = None
    values: tuple = ()


def _key_failures(df: DataFrame, col: str, null_cols: tuple[str, ...] = ()) -> DataFrame:
    """Unique and not-null failure counts of ``col``, plus NULL rows of ``null_cols``, from one grouping.

    The NULL rows of the other columns are counted per key group and summed, so the
    table is scanned and shuffled once for all its key and presence checks.
    """
    g = df.groupBy(col).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null{i}") for i, c in enumerate(null_cols)],
    )
    return g.agg(
        F.count_if(F.col(col).isNotNull() & (F.col("_n") > 1)).alias("unique"),
        F.coalesce(F.sum(F.when(F.col(col).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("not_null"),
        *[F.coalesce(F.sum(f"_null{i}"), F.lit(0)).cast("bigint").alias(f"not_null{i}")
          for i in range(len(null_cols))],
    )


def _null_counts(df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """NULL rows of each of ``cols`` in one aggregation pass, as columns ``not_null0``, ``not_null1``, ..."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(f"not_null{i}") for i, c in enumerate(cols)])


def _failures(check: Check) -> DataFrame:
    if check.kind == "relationship":
        return check_relationship(check.df, check.column_name, check.parent, check.parent_col).agg(
            F.count(F.lit(1)).alias("failures"))
    if check.kind == "accepted_values":
        return check_accepted_values(check.df, check.column_name, check.values).agg(
            F.count(F.lit(1)).alias("failures"))
    raise ValueError(f"unknown check kind {check.kind!r}")


def _rows(frame: DataFrame, wanted: list[tuple[str, str, str]]) -> DataFrame:
    """Unpivot a one-row frame of counts into (check_name, column_name, failures) rows.

    ``wanted`` lists (check kind, checked column, count column). Each frame is read
    once, so the optimizer cannot prune it differently per report row and scan the
    table again.
    """
    rows = F.array(*[F.struct(F.lit(kind).alias("check_name"), F.lit(col).alias("column_name"),
                              F.col(src).cast("bigint").alias("failures")) for kind, col, src in wanted])
    return frame.select(F.inline(rows))


def quality_report(checks: list[Check]) -> DataFrame:
    """One row per check: check_name, table_name, column_name, failures, should_warn, should_error.

    ``failures`` counts distinct duplicated values (unique), NULL rows (not_null),
    orphan rows (relationship) or distinct unaccepted values (accepted_values).
    Unique and not-null checks of one table share a single pass over it: the first
    unique column's grouping also counts the NULLs of the table's other checked
    columns, and a table with only not-null checks gets one aggregation. Rows come
    table by table, then the other checks in their given order.
    """
    tables: dict[str, DataFrame] = {}
    wanted: dict[str, dict[tuple[str, str], None]] = {}
    for c in checks:
        if c.kind in ("unique", "not_null"):
            tables.setdefault(c.table_name, c.df)
            wanted.setdefault(c.table_name, {})[(c.kind, c.column_name)] = None
    parts = []
    for table, df in tables.items():
        pairs = list(wanted[table])
        keys = list(dict.fromkeys(col for kind, col in pairs if kind == "unique"))
        nulls = tuple(col for kind, col in pairs if kind == "not_null" and col not in keys)
        for i, key in enumerate(keys):
            extra = nulls if i == 0 else ()
            rows = [(kind, key, kind) for kind in ("unique", "not_null") if (kind, key) in wanted[table]]
            rows += [("not_null", c, f"not_null{j}") for j, c in enumerate(extra)]
            parts.append((table, _rows(_key_failures(df, key, extra), rows)))
        if nulls and not keys:
            rows = [("not_null", c, f"not_null{j}") for j, c in enumerate(nulls)]
            parts.append((table, _rows(_null_counts(df, nulls), rows)))
    for c in checks:
        if c.kind not in ("unique", "not_null"):
            failures = _failures(c).select(F.lit(c.kind).alias("check_name"), F.lit(c.column_name).alias("column_name"),
                                           F.col("failures").cast("bigint").alias("failures"))
            parts.append((c.table_name, failures))
    framed = [df.select("check_name", F.lit(table).alias("table_name"), "column_name", "failures")
              for table, df in parts]
    out = framed[0]
    for p in framed[1:]:
        out = out.unionAll(p)
    return out.withColumn("should_warn", F.col("failures") > 0).withColumn("should_error", F.col("failures") > 0)


class QualityCheckFailed(RuntimeError):
    """Raised when a stage's checks fail and downstream models must not run."""


def raise_on_failures(report: DataFrame, stage: str) -> DataFrame:
    """Stop the run when any check of ``report`` failed; return the collected report otherwise.

    The report has one row per check, so collecting it is bounded by the number of checks.
    """
    rows = report.collect()
    failed = [r for r in rows if r["should_error"]]
    if failed:
        detail = ", ".join(f"{r['check_name']}({r['table_name']}.{r['column_name']})={r['failures']}" for r in failed)
        raise QualityCheckFailed(f"{stage} checks failed: {detail}")
    return report


def staging_checks(raw: dict[str, DataFrame]) -> list[Check]:
    """The twelve staging assertions on raw keys."""
    keyed = [("food_orders", "order_id"), ("order_items", "order_item_id"), ("restaurants", "id"),
             ("users", "user_id"), ("reviews", "review_id")]
    checks = []
    for table, col in keyed:
        checks.append(Check("unique", table, col, raw[table]))
        checks.append(Check("not_null", table, col, raw[table]))
    checks.append(Check("not_null", "food_orders", "user_id", raw["food_orders"]))
    checks.append(Check("not_null", "food_orders", "r_id", raw["food_orders"]))
    return checks


def fact_checks(fct: DataFrame, customers: DataFrame, statuses=("Delivered", "Cancelled", "Refunded")) -> list[Check]:
    """The four order-fact assertions: unique and present ids, known customers, accepted statuses."""
    return [
        Check("unique", "fct_orders", "order_id", fct),
        Check("not_null", "fct_orders", "order_id", fct),
        Check("relationship", "fct_orders", "customer_id", fct, customers, "customer_id"),
        Check("accepted_values", "fct_orders", "order_status", fct, values=tuple(statuses)),
    ]


def duplicate_key_values(tables: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Every non-NULL key value occurring in two or more rows of its table, as decimal text with its count."""
    parts = [
        check_unique(df, col).select(F.lit(name).alias("table_name"), F.col(col).cast("string").alias("key_value"), "occurrences")
        for name, df, col in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out


def null_key_rows(tables: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """NULL row count per checked column; one aggregation pass per table."""
    parts = []
    for name, df, cols in tables:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(counts.selectExpr(f"stack({len(cols)}, {stacked}) as (column_name, null_rows)")
                     .select(F.lit(name).alias("table_name"), "column_name",
                             F.col("null_rows").cast("bigint").alias("null_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out


def order_line_reconciliation(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose latest version disagrees with its own lines or whose amounts do not add up.

    Per order id, the latest version (largest timestamp, NULL oldest, then the later
    landing file; two distinct rows tied on both are ordered by their values so the
    pick is repeatable) is compared with its distinct lines: ``items_count`` with the number of lines, ``sales_qty`` with their
    units and ``subtotal`` with their summed line amounts (an order without lines has
    0 of each). ``amounts_add_up`` tells whether ``subtotal - discount + delivery_fee +
    gst`` equals ``sales_amount`` (NULL when a part is NULL). An order is reported when
    any comparison fails; a NULL on one side counts as a difference, and an order whose
    amounts cannot be checked is reported too.

    Lines are aggregated per order before the join, and the latest version is one row
    per order, so the join is one row to one row per order whatever an order's size.
    """
    values = ["items_count", "sales_qty", "subtotal", "discount", "delivery_fee", "gst", "sales_amount"]
    latest = (orders.filter(F.col("order_id").isNotNull()).groupBy("order_id")
              .agg(F.max(F.struct("order_timestamp", "source_file", *values)).alias("_v"))
              .select("order_id", *[F.col(f"_v.{c}").alias(c) for c in values]))
    lines = (items.filter(F.col("order_id").isNotNull())
             .select("order_item_id", "order_id", "quantity", "line_amount").dropDuplicates())
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("quantity").alias("_units"),
        F.sum("line_amount").alias("_amount"),
    )
    joined = latest.join(per_order, "order_id", "left")
    has_lines = F.col("_lines").isNotNull()
    line_count = F.coalesce(F.col("_lines"), F.lit(0)).cast("bigint")
    line_units = F.when(has_lines, F.col("_units")).otherwise(F.lit(0)).cast("bigint")
    line_amount = F.when(has_lines, F.col("_amount")).otherwise(F.lit(0)).cast("bigint")
    adds_up = (F.col("subtotal") - F.col("discount") + F.col("delivery_fee") + F.col("gst")) == F.col("sales_amount")
    compared = joined.select(
        "order_id", "items_count", line_count.alias("line_count"), "sales_qty", line_units.alias("line_units"),
        "subtotal", line_amount.alias("line_amount"), adds_up.alias("amounts_add_up"))
    differs = (~F.col("items_count").eqNullSafe(F.col("line_count"))
               | ~F.col("sales_qty").eqNullSafe(F.col("line_units"))
               | ~F.col("subtotal").eqNullSafe(F.col("line_amount"))
               | ~F.coalesce(F.col("amounts_add_up"), F.lit(False)))
    return compared.filter(differs)
