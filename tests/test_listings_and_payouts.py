"""Restaurants listed twice and weekly payouts: as SQL over the tables says, and on a few made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests.oracle import assert_same_rows
from tiffin import jobs
from tiffin.operators import reference_sql
from tiffin.operators.listings import duplicate_listings
from tiffin.operators.payouts import restaurant_payouts


@pytest.mark.parametrize("job", ["duplicate_restaurant_listings", "restaurant_payouts"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_equal_sql(spark, data_root, job, folder):
    tables = f"{data_root}/{folder}"
    assert_same_rows(getattr(jobs, job)(spark, tables), tables, reference_sql(job))


def _groups(spark, rows):
    listed = spark.createDataFrame(rows, "id string, name string, city string")
    return {tuple(r) for r in duplicate_listings(listed).collect()}


def test_misspelt_names_are_grouped_over_several_steps(spark):
    rows = [("7", "Blue Wok", "Mill Lane,Quillon"), ("5", "BLUE WOKK", "Mill Lane, quillon "), ("9", "bleu wokk", "Mill Lane,Quillon"),
            ("3", "Blue Wok", "Dock Road,Quillon"), ("4", "Blue Wok", "Quillon"), ("2", "Blue Wok", "Quillon"),
            ("10", None, "Mill Lane,Quillon"), ("11", " ", "Mill Lane,Quillon"), ("12", "", "Mill Lane,Quillon"),
            ("20", "A", "x,y"), ("21", "B", "x,y"), ("22", "ABC", "x,y"), ("x", "A", "x,y"),
            ("30", "Roti", "x,y"), ("30", "Roty", "x,y"), ("30", "Dosa", "x,y"), ("31", "Dosas", "x,y"), ("32", "Rotys", "x,y")]
    assert _groups(spark, rows) == {(5, 5, 3), (7, 5, 3), (9, 5, 3), (20, 20, 2), (21, 20, 2),
                                    (30, 30, 3), (31, 30, 3), (32, 30, 3)}
    assert _groups(spark, rows[:1]) == set()


def test_short_random_names_are_grouped_as_by_comparing_all(spark):
    pick = random.Random(5)
    names = sorted({"".join(pick.choices("abcdé", k=pick.randint(1, 7))) for _ in range(150)})

    def near(a, b):
        if len(a) == len(b):
            odd = [i for i in range(len(a)) if a[i] != b[i]]
            return len(odd) < 2 or (len(odd) == 2 and odd[1] == odd[0] + 1 and a[odd[0]] + a[odd[1]] == b[odd[1]] + b[odd[0]])
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    group = list(range(len(names)))
    for i, a in enumerate(names):
        for j in range(i):
            if near(a, names[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    expected = {(i, g, group.count(g)) for i, g in enumerate(group) if group.count(g) > 1}
    assert _groups(spark, [(str(i), n, "x,y") for i, n in enumerate(names)]) == expected


def test_payouts_correct_orders_that_changed_later(spark):
    def row(order, file_day, hour, status, amount, restaurant):
        return (order, dt.datetime(2025, 1, 6, hour), f"orders_{file_day}.csv", status, amount, dt.date(2025, 1, 6), 1,
                restaurant, "Agra")

    rows = [row(1, 20250106, 1, "Delivered", 100, 5), row(1, 20250114, 2, "Refunded", 100, 5),  # taken back a week later
            row(2, 20250107, 1, "Delivered", 40, 5), row(2, 20250115, 2, "Delivered", 40, 6),  # moved to restaurant 6
            row(3, 20250112, 1, "Cancelled", 70, 5), row(4, 20250113, 1, "Delivered", 30, 5),
            row(4, 20250120, 1, "Delivered", 30, 5), row(5, 20250113, 1, "Delivered", None, 7),
            row(6, 20250113, 1, "Delivered", 9, None), (7, None, "other.csv", "Delivered", 9, None, 1, 5, None)]
    orders = spark.createDataFrame(
        rows + rows[:2], "order_id long, order_timestamp timestamp_ntz, source_file string, order_status string, "
                         "sales_amount long, order_date date, user_id long, r_id long, restaurant_city string")
    first, second = dt.date(2025, 1, 6), dt.date(2025, 1, 13)
    assert {tuple(r) for r in restaurant_payouts(orders).collect()} == {
        (5, first, 140, 0, 140), (5, second, 30, -140, -110), (6, second, 0, 40, 40)}
