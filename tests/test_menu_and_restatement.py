"""Menu prices, month-end restatement, customer scores, forecasts and suggestions on hand-made rows and in SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import assert_same_rows
from tiffin import jobs
from tiffin.operators import customer_scores, menu, predictions, reference_sql, restatement
from tiffin.sources import read_raw, replace_table
from tiffin.sources.store import data_files, table_path

ORDERS = ("order_id long, order_timestamp timestamp_ntz, order_date date, user_id long, r_id long, "
          "restaurant_city string, order_status string, sales_amount long, source_file string")
PRICES = "entry_id long, r_id long, f_id string, price long, effective_from date"
ITEMS = "order_item_id long, order_id long, r_id long, f_id string, price long, quantity long"


def _order(order_id, day, *, user=1, restaurant=1, city="Agra", status="Delivered", amount=100, landed=None, hour=12):
    landed = landed or day
    return (order_id, dt.datetime.combine(day, dt.time(hour)), day, user, restaurant, city, status, amount,
            f"orders_{landed:%Y%m%d}.csv")


@pytest.mark.parametrize("name", ["menu_price_history", "overcharged_order_lines", "dishes_ordered_together",
                                  "month_close_restatement", "customer_rfm_scores"])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_same_rows_as_sql(spark, data_root, name, folder):
    tables = f"{data_root}/{folder}"
    assert_same_rows(getattr(jobs, name)(spark, tables), tables, reference_sql(name))


def test_price_periods(spark):
    day = [dt.date(2025, 1, d) for d in range(1, 8)]
    rows = [(1, 1, "d", 50, day[0]), (2, 1, "d", 50, day[1]), (9, 1, "d", 60, day[2]), (3, 1, "d", 70, day[2]),
            (4, 1, "d", None, day[3]), (5, 1, "d", None, day[4]), (6, 1, "d", 50, day[5])]
    got = menu.menu_price_history(spark.createDataFrame(rows, PRICES)).orderBy("valid_from").collect()
    assert [tuple(r)[2:] for r in got] == [
        (50, day[0], day[2], None, 2), (60, day[2], day[3], 50, 1), (None, day[3], day[5], 60, 2),
        (50, day[5], None, None, 1)]


def test_refunds_follow_the_price_of_the_day(spark):
    first, second, third = (dt.date(2025, 1, d) for d in (1, 10, 20))
    prices = spark.createDataFrame([(1, 1, "d", 50, first), (2, 1, "d", 80, second), (3, 1, "d", None, third)], PRICES)
    orders = spark.createDataFrame([_order(1, dt.date(2025, 1, 5)), _order(2, second), _order(3, third),
                                    _order(1, dt.date(2025, 1, 15))], ORDERS)
    lines = [(1, 1, 1, "d", 70, 2), (1, 1, 1, "d", 70, 2), (2, 2, 1, "d", 70, 1), (3, 3, 1, "d", 90, 1),
             (4, 4, 1, "d", 90, 1), (5, 1, 1, None, 90, 1)]
    got = menu.overcharged_order_lines(spark.createDataFrame(lines, ITEMS), orders, prices).collect()
    assert [(r.order_item_id, r.menu_price, r.overcharge) for r in got] == [(1, 50, 40)]


def test_late_files_restate_a_closed_month(spark):
    january, february = dt.date(2025, 1, 20), dt.date(2025, 2, 3)
    rows = [_order(1, january), _order(1, january, status="Refunded", landed=february, hour=13),
            _order(2, january, amount=40), _order(3, january, landed=february, amount=7), _order(4, february)]
    got = restatement.month_close_restatement(spark.createDataFrame(rows, ORDERS)).collect()
    assert [tuple(r) for r in got] == [(dt.date(2025, 1, 1), 2, 140, 3, 47, 100 * (47 - 140) / 140),
                                       (dt.date(2025, 2, 1), 1, 100, 1, 100, 0.0)]


def test_equal_values_score_alike(spark):
    rows = [_order(i, dt.date(2025, 1, 1), user=i, amount=a) for i, a in enumerate([10, 20, 20, 40], 1)]
    customers = customer_scores.delivered_orders_per_customer(spark.createDataFrame(rows, ORDERS))
    got = customer_scores.customer_rfm_scores(customers).orderBy("user_id").collect()
    assert [r.monetary_score for r in got] == [1, 2, 2, 4]
    assert {(r.recency_score, r.frequency_score) for r in got} == {(1, 1)}


def test_forecast_beats_repeating_the_last_week(spark, data_root):
    daily = predictions.city_daily_orders(read_raw(spark, f"{data_root}/sf0.01", "food_orders")).cache()
    forecast = predictions.city_demand_forecast(daily).toPandas()
    assert len(forecast) == 56 * forecast.city.nunique()
    assert forecast.forecast.notna().all() and (forecast.forecast >= 0).all()
    known = daily.groupBy("day").sum("orders").toPandas().set_index("day")["sum(orders)"]
    days = forecast.dropna(subset=["actual"]).groupby("day")[["forecast", "actual"]].sum()
    start = min(days.index)
    repeated = [known.get(start - dt.timedelta(7 - i % 7), 0) for i in range(28)]
    assert (days.forecast - days.actual).abs().mean() <= abs(days.actual - repeated).mean()


def test_suggestions_are_new_to_the_customer(spark):
    early, late = dt.date(2025, 1, 1), dt.date(2025, 3, 1)
    rows = [_order(1, early, user=1, restaurant=1), _order(2, early, user=2, restaurant=1),
            _order(3, early, user=2, restaurant=2), _order(4, early, user=3, restaurant=3),
            _order(5, early, user=3, restaurant=2), _order(6, late, user=1, restaurant=3)]
    got = predictions.restaurant_recommendations(spark.createDataFrame(rows, ORDERS)).orderBy("user_id", "position")
    assert [tuple(r) for r in got.collect()] == [(1, 1, 2, False), (1, 2, 3, True), (2, 1, 3, False), (3, 1, 1, False)]


def test_empty_orders_give_empty_plans(spark):
    none = spark.createDataFrame([], ORDERS)
    assert predictions.city_demand_forecast(predictions.city_daily_orders(none)).isEmpty()
    assert predictions.restaurant_recommendations(none).isEmpty()


def test_replacing_a_table_leaves_one_copy_and_survives_failure(spark, data_root):
    tables = f"{data_root}/sf0.001"
    path = table_path(spark, tables, "dim_food")
    rows = jobs.dim_food(spark, tables).count()
    assert jobs.dim_food(spark, tables).count() == rows == spark.read.parquet(path).count()
    before = data_files(spark, path)
    with pytest.raises(Exception, match="made to fail"):
        replace_table(spark.range(3).selectExpr("raise_error('made to fail') AS f_id"), path)
    assert data_files(spark, path) == before
