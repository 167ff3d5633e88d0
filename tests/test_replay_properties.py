"""Property tests: set-based jobs against plain Python loops on random small inputs.

Random landing sets (NULL keys, NULL timestamps, ties at the mark, a key repeated
inside a file, a file holding only old rows) are replayed with
``replay_high_water_merge`` and with a loop that loads files in name order: the
first file whole, later rows only when strictly later than the latest timestamp
already loaded, upserting by key. The lines that loop never takes are compared with
``late_order_lines``, and random order days with brute-force repeat-customer and
cohort counts, first-90-day values and the order-to-lines reconciliation.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tiffin.operators import analytics, versions

BASE = dt.datetime(2024, 1, 1)
SCHEMA = "order_id bigint, order_timestamp timestamp_ntz, source_file string, payload string"

rows_strategy = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 4)),
        st.one_of(st.none(), st.integers(0, 6)),
        st.sampled_from(["f1.csv", "f2.csv", "f3.csv", "f4.csv"]),
    ),
    min_size=1, max_size=14,
)


def _sequential(rows):
    fact: dict = {}
    files = sorted({f for _, _, f in rows})
    for n, f in enumerate(files):
        batch = [(k, t) for k, t, g in rows if g == f]
        if n > 0:
            stamps = [t for t in fact.values() if t is not None]
            mark = max(stamps) if stamps else -1
            batch = [(k, t) for k, t in batch if t is not None and t > mark]
        best: dict = {}
        for k, t in batch:
            if k not in best or (t is not None and (best[k] is None or t > best[k])):
                best[k] = t
        for k, t in best.items():
            fact[k] = t
    return {k: t for k, t in fact.items() if k is not None}


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_replay_equals_file_by_file_load(spark, rows):
    # One payload per (key, time, file), so rows tied on all three are copies.
    data = [(k, None if t is None else BASE + dt.timedelta(hours=t), f, f"{k}|{t}|{f}") for k, t, f in rows]
    df = spark.createDataFrame(data, SCHEMA)
    got = {r.order_id: (None if r.order_timestamp is None else int((r.order_timestamp - BASE).total_seconds() // 3600))
           for r in versions.replay_high_water_merge(df).collect()}
    assert got == _sequential(rows)


def _taken_keys(rows):
    """Keys the file-by-file loop ever takes, and the mark it had before each file."""
    fact: dict = {}
    taken: set = set()
    marks: dict = {}
    for n, f in enumerate(sorted({f for _, _, f in rows})):
        stamps = [t for t in fact.values() if t is not None]
        marks[f] = max(stamps) if stamps else None
        batch = [(k, t) for k, t, g in rows if g == f]
        if n > 0:
            batch = [(k, t) for k, t in batch if t is not None and t > (-1 if marks[f] is None else marks[f])]
        best: dict = {}
        for k, t in batch:
            if k not in best or (t is not None and (best[k] is None or t > best[k])):
                best[k] = t
        fact.update(best)
        taken.update(best)
    return taken, marks


line_rows = st.lists(
    st.tuples(
        st.integers(1, 6),                                   # line id
        st.sampled_from(["l1.csv", "l2.csv", "l3.csv"]),     # line file
    ),
    min_size=1, max_size=10,
)
order_times = st.dictionaries(st.integers(1, 6), st.lists(st.one_of(st.none(), st.integers(0, 6)), min_size=1,
                                                           max_size=2))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=line_rows, times=order_times)
def test_late_order_lines_equal_lines_never_taken(spark, lines, times):
    # Line i belongs to order 100 + i; an order may have several versions (times) or none (an orphan line).
    items = spark.createDataFrame(
        [(i, 100 + i, 1, "a", 1, 1, 1, f) for i, f in lines],
        "order_item_id bigint, order_id bigint, r_id bigint, f_id string, price bigint, quantity bigint, "
        "line_amount bigint, source_file string")
    orders = spark.createDataFrame(
        [(100 + i, None if t is None else BASE + dt.timedelta(hours=t), dt.date(2024, 1, 1), "X")
         for i, ts in times.items() for t in ts],
        "order_id bigint, order_timestamp timestamp_ntz, order_date date, restaurant_city string")
    stamped = [(i, t, f) for i, f in lines for t in times.get(i, [])]
    taken, marks = _taken_keys(stamped)
    expected = {}
    for i in {i for i, _, _ in stamped} - taken:
        first = min(f for j, _, f in stamped if j == i)
        known = [t for j, t, _ in stamped if j == i and t is not None]
        expected[i] = (first, marks[first], max(known) if known else None)
    hours = (lambda v: None if v is None else int((v - BASE).total_seconds() // 3600))
    got = {r.order_item_id: (r.source_file, hours(r.high_water_mark), hours(r.order_ts))
           for r in versions.late_order_lines(items, orders).collect()}
    assert got == expected


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(days=st.lists(st.tuples(st.integers(1, 3), st.integers(0, 70), st.sampled_from(["X", "Y"])),
                     min_size=1, max_size=12))
def test_repeat_customers_equal_brute_force(spark, days):
    start = dt.date(2024, 1, 25)
    rows = [(n, BASE, start + dt.timedelta(days=d), u, c, "f1") for n, (u, d, c) in enumerate(days)]
    orders = spark.createDataFrame(
        rows, "order_id bigint, order_timestamp timestamp_ntz, order_date date, user_id bigint, "
              "restaurant_city string, source_file string")
    groups: dict = {}
    for _, _, day, user, city, _ in rows:
        again = any(u == user and 0 < (d - day).days <= 30 for _, _, d, u, _, _ in rows)
        key = (day.replace(day=1), city)
        groups.setdefault(key, {}).setdefault(user, False)
        groups[key][user] = groups[key][user] or again
    expected = {k: (len(v), sum(v.values())) for k, v in groups.items()}
    got = {(r.month, r.city): (r.customers, r.repeat_customers)
           for r in analytics.repeat_customer_rate(orders).collect()}
    assert got == expected


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(days=st.lists(st.tuples(st.integers(1, 4), st.integers(0, 150)), min_size=1, max_size=12))
def test_cohort_retention_equals_brute_force(spark, days):
    start = dt.date(2024, 1, 1)
    rows = [(n, BASE, start + dt.timedelta(days=d), u, "X", "f1") for n, (u, d) in enumerate(days)]
    orders = spark.createDataFrame(
        rows, "order_id bigint, order_timestamp timestamp_ntz, order_date date, user_id bigint, "
              "restaurant_city string, source_file string")
    months: dict = {}
    for _, _, day, user, _, _ in rows:
        months.setdefault(user, set()).add(day.replace(day=1))
    cells: dict = {}
    for user, active in months.items():
        first = min(active)
        for m in active:
            since = (m.year - first.year) * 12 + m.month - first.month
            cells.setdefault((first, since), set()).add(user)
    sizes = {first: len(users) for (first, since), users in cells.items() if since == 0}
    expected = {k: (sizes[k[0]], len(v)) for k, v in cells.items()}
    got = {(r.cohort_month, r.months_since): (r.cohort_size, r.active_customers)
           for r in analytics.customer_cohort_retention(orders).collect()}
    assert got == expected


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(days=st.lists(st.tuples(st.integers(1, 4), st.integers(0, 200), st.booleans(), st.integers(0, 50)),
                     min_size=1, max_size=12))
def test_first_90_days_value_equals_brute_force(spark, days):
    start = dt.date(2024, 1, 1)
    rows = [(n, BASE, "f1", u, start + dt.timedelta(days=d), "Delivered" if ok else "Cancelled", amount)
            for n, (u, d, ok, amount) in enumerate(days)]
    orders = spark.createDataFrame(
        rows, "order_id bigint, order_timestamp timestamp_ntz, source_file string, user_id bigint, order_date date, "
              "order_status string, sales_amount bigint")
    firsts = {}
    for _, _, _, user, day, _, _ in rows:
        firsts[user] = min(firsts.get(user, day), day)
    value = {u: sum(a for _, _, _, v, d, s, a in rows if v == u and s == "Delivered" and (d - f).days < 90)
             for u, f in firsts.items()}
    expected: dict = {}
    for u, f in firsts.items():
        n, g = expected.get(f.replace(day=1), (0, 0))
        expected[f.replace(day=1)] = (n + 1, g + value[u])
    got = {r.first_order_month: (r.customers, r.gmv)
           for r in analytics.customer_first_90_days_value(orders).collect()}
    assert got == expected


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(versions_=st.lists(st.tuples(st.integers(1, 4), st.integers(0, 3), st.integers(0, 3), st.integers(0, 60)),
                          min_size=1, max_size=8),
       lines=st.lists(st.tuples(st.integers(1, 9), st.integers(1, 5), st.integers(1, 3), st.integers(0, 30)),
                      max_size=10))
def test_order_line_reconciliation_equals_brute_force(spark, versions_, lines):
    from tiffin.operators import quality
    # Versions: (order, hour, items_count, subtotal); amounts always add up. Lines: (line id, order, units, amount).
    orders = spark.createDataFrame(
        [(o, BASE + dt.timedelta(hours=h), "f1", n, n, s, 0, 0, 0, s) for o, h, n, s in versions_],
        "order_id bigint, order_timestamp timestamp_ntz, source_file string, items_count bigint, sales_qty bigint, "
        "subtotal bigint, discount bigint, delivery_fee bigint, gst bigint, sales_amount bigint")
    line_rows = {(i, o, u, a) for i, o, u, a in lines}          # identical line rows are copies
    items = spark.createDataFrame(sorted(line_rows),
                                  "order_item_id bigint, order_id bigint, quantity bigint, line_amount bigint")
    latest = {}
    for o, h, n, s in versions_:
        key = (h, "f1", n, n, s, 0, 0, 0, s)
        if o not in latest or key > latest[o]:
            latest[o] = key
    expected = {}
    for o, (_, _, n, q, s, _, _, _, _) in latest.items():
        mine = [(u, a) for _, lo, u, a in line_rows if lo == o]
        got_lines = (len(mine), sum(u for u, _ in mine), sum(a for _, a in mine))
        if (n, q, s) != got_lines:
            expected[o] = (n, got_lines[0], q, got_lines[1], s, got_lines[2], True)
    got = {r.order_id: tuple(r)[1:] for r in quality.order_line_reconciliation(orders, items).collect()}
    assert got == expected
