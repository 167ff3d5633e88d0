"""Runnable jobs over a folder of raw tables.

Each job takes a ``SparkSession`` and the folder holding the raw Parquet tables
(``<folder>/<table>.parquet``) and returns a lazy DataFrame. Jobs whose step is
to replace a warehouse table write it under the session's storage folder
(``tiffin.sources.store``) and return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.operators import (customer_scores, delivery_summaries, listings, marts, menu, payouts, predictions, restatement,
                              revenue_breaks, review_words, riders, warehouse)
from tiffin.sources import new_table_path, read_raw, replace_table, table_path, write_new
from tiffin.sources.store import read_stored


def _fct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.fct_orders(read_raw(spark, tables_dir, "food_orders"))


# ---------------------------------------------------------------- dimensions and facts

def dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the customer dimension table and return it."""
    df = warehouse.dim_customer(read_raw(spark, tables_dir, "users"))
    return replace_table(df, table_path(spark, tables_dir, "dim_customer"))


def dim_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the restaurant dimension table and return it."""
    df = warehouse.dim_restaurants(read_raw(spark, tables_dir, "restaurants"))
    return replace_table(df, table_path(spark, tables_dir, "dim_restaurants"))


def clean_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed restaurant listing with numeric id, city, rating, rating count and cost."""
    return warehouse.clean_restaurants(read_raw(spark, tables_dir, "restaurants"))


def dim_food(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the food dimension table and return it."""
    df = warehouse.dim_food(read_raw(spark, tables_dir, "food"))
    return replace_table(df, table_path(spark, tables_dir, "dim_food"))


def fct_orders_full_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the order fact from every raw order row and return the stored fact."""
    return replace_table(_fct(spark, tables_dir), table_path(spark, tables_dir, "fct_orders"))


def fact_order_items_full_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the order-line fact (lines joined to their orders) and return the stored fact."""
    df = warehouse.fact_order_items(read_raw(spark, tables_dir, "order_items"),
                                    read_raw(spark, tables_dir, "food_orders"))
    return replace_table(df, table_path(spark, tables_dir, "fact_order_items"))


def staging_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the seven staging views and return the orders staging view."""
    from tiffin.sources import read_raw_tables
    staged = warehouse.staging_views(read_raw_tables(spark, tables_dir))
    return staged["food_orders"]


# ---------------------------------------------------------------- marts

def monthly_city_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the revenue mart: monthly revenue of the 15 cities with the largest GMV."""
    df = marts.monthly_city_revenue(_fct(spark, tables_dir))
    return replace_table(df, table_path(spark, tables_dir, "mart_monthly_city_revenue")).orderBy("month", "city")


def delivery_sla(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the delivery mart: exact hourly delivery percentiles of the 15 busiest cities."""
    df = marts.delivery_sla(_fct(spark, tables_dir))
    return replace_table(df, table_path(spark, tables_dir, "mart_delivery_sla")).orderBy("city", "order_hour")


def delivery_sla_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate hourly delivery percentiles for every city."""
    return marts.delivery_sla_approx(_fct(spark, tables_dir))


def restaurant_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the restaurant mart: orders, revenue and averages per restaurant with its listing."""
    df = marts.restaurant_performance(_fct(spark, tables_dir), read_raw(spark, tables_dir, "restaurants"))
    return replace_table(df, table_path(spark, tables_dir, "mart_restaurant_performance"))


def top_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 restaurant rows with the highest delivered revenue."""
    perf = marts.restaurant_performance(_fct(spark, tables_dir), read_raw(spark, tables_dir, "restaurants"))
    return marts.top_restaurants(perf)


def summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw row counts of reviews, restaurants, orders and users."""
    return marts.summary_stats(read_raw(spark, tables_dir, "reviews"), read_raw(spark, tables_dir, "restaurants"),
                               read_raw(spark, tables_dir, "food_orders"), read_raw(spark, tables_dir, "users"))


def review_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the review mart: label counts and means per listing city, topic and sentiment."""
    df = marts.review_insights(read_raw(spark, tables_dir, "review_enriched"), read_raw(spark, tables_dir, "reviews"),
                               read_raw(spark, tables_dir, "restaurants"))
    return replace_table(df, table_path(spark, tables_dir, "mart_review_insights"))


# ---------------------------------------------------------------- menu, customers and planning

def menu_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods in which each dish of each restaurant kept one price."""
    return menu.menu_price_history(read_raw(spark, tables_dir, "menu_prices"))


def overcharged_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines charged above the menu price of their day, with the amount to refund."""
    return menu.overcharged_order_lines(read_raw(spark, tables_dir, "order_items"),
                                        read_raw(spark, tables_dir, "food_orders"),
                                        read_raw(spark, tables_dir, "menu_prices"))


def dishes_ordered_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of dishes that several orders hold together, and how much more often than chance."""
    return menu.dishes_ordered_together(read_raw(spark, tables_dir, "order_items"),
                                        read_raw(spark, tables_dir, "food_orders"))


def month_close_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, orders and GMV as known at month end against the final figures."""
    return restatement.month_close_restatement(read_raw(spark, tables_dir, "food_orders"))


def orders_open_at_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and hour, the most orders under way at the same moment, to see how many riders were needed."""
    return riders.orders_open_at_once(read_raw(spark, tables_dir, "food_orders"))


def city_revenue_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks in which a city's share of all revenue moved to a lasting new level."""
    weekly = revenue_breaks.weekly_city_revenue(read_raw(spark, tables_dir, "food_orders"))
    return revenue_breaks.city_revenue_breaks(write_new(weekly, "weekly-city-revenue"))


def customer_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every customer by how recently, how often and for how much they ordered."""
    customers = customer_scores.delivered_orders_per_customer(read_raw(spark, tables_dir, "food_orders"))
    return customer_scores.customer_rfm_scores(write_new(customers, "delivered-orders-per-customer"))


def city_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected orders per city for the next 28 days, and a test on the last 28 known days."""
    daily = predictions.city_daily_orders(read_raw(spark, tables_dir, "food_orders"))
    return predictions.city_demand_forecast(write_new(daily, "city-daily-orders"))


def restaurant_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten restaurants for each customer that they haven't ordered from yet."""
    return predictions.restaurant_recommendations(read_raw(spark, tables_dir, "food_orders"))


# ---------------------------------------------------------------- data quality

def staging_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve staging assertions on raw keys, one row per assertion with its failure count."""
    from tiffin.operators import quality
    from tiffin.sources import read_raw_tables
    raw = read_raw_tables(spark, tables_dir, ("food_orders", "order_items", "restaurants", "users", "reviews"))
    return quality.quality_report(quality.staging_checks(raw))


def fct_orders_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four order-fact assertions over the full-build fact and the customer dimension."""
    from tiffin.operators import quality
    customers = warehouse.dim_customer(read_raw(spark, tables_dir, "users"))
    return quality.quality_report(quality.fact_checks(_fct(spark, tables_dir), customers))


def duplicate_key_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values occurring more than once in the raw keyed tables."""
    from tiffin.operators import quality
    keyed = [("food_orders", "order_id"), ("order_items", "order_item_id"), ("restaurants", "id"),
             ("users", "user_id"), ("reviews", "review_id")]
    return quality.duplicate_key_values([(t, read_raw(spark, tables_dir, t), c) for t, c in keyed])


def orders_unknown_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows naming a customer id that the customer table does not hold."""
    from tiffin.operators import quality
    orders = read_raw(spark, tables_dir, "food_orders").select("order_id", "user_id", "order_status")
    return quality.check_relationship(orders, "user_id", read_raw(spark, tables_dir, "users"), "user_id")


def unaccepted_order_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct order statuses outside Delivered, Cancelled and Refunded, with row counts."""
    from tiffin.operators import quality
    return quality.check_accepted_values(read_raw(spark, tables_dir, "food_orders"), "order_status",
                                         warehouse.ACCEPTED_ORDER_STATUSES)


def null_key_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL row counts of the columns the staging checks require."""
    from tiffin.operators import quality
    spec = [("food_orders", ["order_id", "user_id", "r_id"]), ("order_items", ["order_item_id"]),
            ("restaurants", ["id"]), ("users", ["user_id"]), ("reviews", ["review_id"])]
    return quality.null_key_rows([(t, read_raw(spark, tables_dir, t), cols) for t, cols in spec])


# ---------------------------------------------------------------- order versions and incremental loads

def latest_order_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of every order, late and same-time re-sent rows considered."""
    from tiffin.operators import versions
    return versions.latest_order_versions(read_raw(spark, tables_dir, "food_orders"))


def order_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose status changed across re-sent versions."""
    from tiffin.operators import versions
    return versions.order_status_changes(read_raw(spark, tables_dir, "food_orders"))


def late_rows_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file, rows an in-order high-water-mark load would skip."""
    from tiffin.operators import versions
    return versions.late_rows_per_file(read_raw(spark, tables_dir, "food_orders"))


def fct_orders_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order fact after loading every landing file in name order with the high-water-mark merge.

    Computed in one set-based job (see ``versions.replay_high_water_merge``) and stored
    as the partitioned fact that later incremental runs continue from.
    """
    from tiffin.operators import incremental, versions
    merged = warehouse.fct_orders(versions.replay_high_water_merge(read_raw(spark, tables_dir, "food_orders")))
    path = new_table_path(spark, "fct_orders_incremental")
    incremental.upsert_into_table(spark, path, merged, "order_id", "order_date")
    return incremental.read_fact(spark, path, warehouse.FCT_ORDER_COLUMNS)


def fact_order_items_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order-line fact after loading line files in name order, taking lines whose order is later than the mark.

    Each line file's lines are stamped with their order (as the full build does);
    lines later than the fact's latest order time are upserted by order_item_id.
    """
    from tiffin.operators import versions
    items = read_raw(spark, tables_dir, "order_items")
    orders = read_raw(spark, tables_dir, "food_orders")
    stamped = versions.lines_with_landing_file(items, orders)
    merged = versions.replay_high_water_merge(stamped, key="order_item_id", ts_col="order_ts", file_col="_line_file",
                                              marks=versions.line_file_marks(items, orders))
    return replace_table(merged.drop("_line_file"), table_path(spark, tables_dir, "fact_order_items_incremental"))


def incremental_missed_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose high-water-mark merged status differs from their latest raw version."""
    from tiffin.operators import versions
    return versions.incremental_missed_updates(read_raw(spark, tables_dir, "food_orders"))


def merge_with_added_column(spark: SparkSession, target: DataFrame, delta: DataFrame) -> DataFrame:
    """Store ``target`` as the order fact, upsert ``delta`` (which may carry new columns) and return the fact."""
    from tiffin.operators import incremental
    path = new_table_path(spark, "fct_orders_evolving")
    incremental.upsert_into_table(spark, path, target, "order_id", "order_date")
    incremental.upsert_into_table(spark, path, delta, "order_id", "order_date")
    return incremental.read_fact(spark, path, warehouse.FCT_ORDER_COLUMNS)


# ---------------------------------------------------------------- dashboard metrics

def _revenue_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.monthly_city_revenue(_fct(spark, tables_dir))


def _sla_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.delivery_sla(_fct(spark, tables_dir))


def filter_selection(spark: SparkSession, tables_dir: str, cities=None, month_from=None, month_to=None) -> DataFrame:
    """Revenue-feed rows of the selected cities (default all) and optional inclusive month range."""
    from tiffin.operators import dashboard
    return dashboard.filter_selection(_revenue_feed(spark, tables_dir), cities, month_from, month_to)


def city_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue-feed cities ranked by total GMV."""
    from tiffin.operators import dashboard
    return dashboard.city_ranking(_revenue_feed(spark, tables_dir))


def filter_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The months and city count the dashboard filters offer."""
    from tiffin.operators import dashboard
    return dashboard.filter_domain(_revenue_feed(spark, tables_dir))


def period_kpis(spark: SparkSession, tables_dir: str, cities=None, month_from=None, month_to=None) -> DataFrame:
    """Monthly KPIs re-aggregated over the selected cities."""
    from tiffin.operators import dashboard
    return dashboard.period_kpis(_revenue_feed(spark, tables_dir), cities, month_from, month_to)


def period_over_period(spark: SparkSession, tables_dir: str, cities=None, month_from=None,
                       month_to=None) -> DataFrame:
    """Latest month against the previous month present, per KPI."""
    from tiffin.operators import dashboard
    kpis = dashboard.period_kpis(_revenue_feed(spark, tables_dir), cities, month_from, month_to)
    return dashboard.period_over_period(kpis)


def revenue_series(spark: SparkSession, tables_dir: str, cities=None, month_from=None, month_to=None) -> DataFrame:
    """Dense GMV grid for up to six selected cities."""
    from tiffin.operators import dashboard
    return dashboard.revenue_series(_revenue_feed(spark, tables_dir), cities, month_from, month_to)


def city_delivery_speed(spark: SparkSession, tables_dir: str, cities=None) -> DataFrame:
    """Delivery-weighted mean of hourly median minutes per selected city."""
    from tiffin.operators import dashboard
    return dashboard.city_delivery_speed(_sla_feed(spark, tables_dir), cities)


def orders_by_hour(spark: SparkSession, tables_dir: str, cities=None) -> DataFrame:
    """Delivered orders of the selected cities in 24 hourly bins."""
    from tiffin.operators import dashboard
    return dashboard.orders_by_hour(_sla_feed(spark, tables_dir), cities)


def restaurant_share(spark: SparkSession, tables_dir: str, cities=None) -> DataFrame:
    """Shares of shown revenue among the top 20 restaurants whose listing city is selected.

    By default the selection is every city of the revenue feed.
    """
    from tiffin.operators import dashboard
    fct = _fct(spark, tables_dir)
    top = marts.top_restaurants(marts.restaurant_performance(fct, read_raw(spark, tables_dir, "restaurants")))
    return dashboard.restaurant_share(top, marts.monthly_city_revenue(fct), cities)


# ---------------------------------------------------------------- review labels

def pending_reviews(spark: SparkSession, tables_dir: str, limit: int | None = 5) -> DataFrame:
    """Unlabelled reviews, smallest id first, at most ``limit`` (default 5; None for all)."""
    from tiffin.operators import enrichment
    return enrichment.pending_reviews(read_raw(spark, tables_dir, "reviews"),
                                      read_raw(spark, tables_dir, "review_enriched"), limit)


def classify_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment, score, topic and key issue for every review with a comment, from the offline lexicon."""
    from tiffin.operators import enrichment
    return enrichment.classify_reviews(read_raw(spark, tables_dir, "reviews"))


def parse_model_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode stored model replies into label fields, flagging unusable ones."""
    from tiffin.operators import enrichment
    replies = read_raw(spark, tables_dir, "model_replies").select("review_id", "model", "reply")
    return enrichment.parse_replies(replies)


def enrich_reviews(spark: SparkSession, tables_dir: str, label_path: str | None = None) -> DataFrame:
    """Label every pending review, append the accepted labels, and return them.

    Labels go to the table at ``label_path``, so a second run appends only reviews that failed
    before. Without a path, they go to a fresh copy of the stored labels. Reviews that failed are
    listed in the table ``<label_path>_failed``.
    """
    from tiffin.operators import enrichment
    if label_path is None:
        label_path = new_table_path(spark, "review_enriched")
        read_raw(spark, tables_dir, "review_enriched").write.parquet(label_path)
    appended, _ = enrichment.enrich_reviews(spark, read_raw(spark, tables_dir, "reviews"), label_path,
                                            failed_path=f"{label_path}_failed")
    return appended


def latest_review_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent label row per review id."""
    from tiffin.operators import enrichment
    return enrichment.latest_review_labels(read_raw(spark, tables_dir, "review_enriched"))


def label_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews labelled more than once with different sentiment labels."""
    from tiffin.operators import enrichment
    return enrichment.label_disagreements(read_raw(spark, tables_dir, "review_enriched"))


def label_value_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored labels checked against the classifier's promised values."""
    from tiffin.operators import enrichment
    return enrichment.label_value_checks(read_raw(spark, tables_dir, "review_enriched"),
                                         read_raw(spark, tables_dir, "reviews"))


def train_review_label_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit naive Bayes label models on stored labels and predict every pending review with a comment."""
    from tiffin.operators import enrichment, label_model
    reviews = read_raw(spark, tables_dir, "reviews")
    enriched = read_raw(spark, tables_dir, "review_enriched")
    model = label_model.ReviewLabelModel.fit(label_model.training_examples(reviews, enriched))
    pending = enrichment.pending_reviews(reviews, enriched, limit=None)
    return model.predict(pending.filter(~enrichment.is_blank(F.col("comment"))))


# ---------------------------------------------------------------- further analytics

def distinct_customers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers and exact orders per month and city."""
    from tiffin.operators import analytics
    return analytics.distinct_customers_approx(read_raw(spark, tables_dir, "food_orders"))


def revenue_by_age_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, delivered GMV and customers per age segment."""
    from tiffin.operators import analytics
    return analytics.revenue_by_age_segment(read_raw(spark, tables_dir, "food_orders"),
                                            read_raw(spark, tables_dir, "users"))


def revenue_by_day_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly orders and delivered GMV on weekends and weekdays, by the 2024-2026 calendar."""
    from tiffin.operators import analytics
    return analytics.revenue_by_day_type(read_raw(spark, tables_dir, "food_orders"), warehouse.dim_date(spark))


def dish_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, units and line revenue per dish."""
    from tiffin.operators import analytics
    return analytics.dish_sales(read_raw(spark, tables_dir, "order_items"), read_raw(spark, tables_dir, "food_orders"),
                                read_raw(spark, tables_dir, "food"))


# ---------------------------------------------------------------- feeds

def dashboard_feeds(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The four dashboard feeds: city revenue, delivery SLA, top restaurants and summary counts."""
    fct = _fct(spark, tables_dir)
    restaurants = read_raw(spark, tables_dir, "restaurants")
    return {
        "city_revenue": marts.monthly_city_revenue(fct),
        "delivery_sla": marts.delivery_sla(fct),
        "restaurant_performance": marts.top_restaurants(marts.restaurant_performance(fct, restaurants)),
        "summary_stats": marts.summary_stats(read_raw(spark, tables_dir, "reviews"), restaurants,
                                             read_raw(spark, tables_dir, "food_orders"),
                                             read_raw(spark, tables_dir, "users")),
    }


def export_dashboard_feeds(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the four feeds as JSON Lines under ``out_dir`` (a fresh storage folder by default)."""
    from tiffin.sources.feeds import export_feeds
    return export_feeds(spark, dashboard_feeds(spark, tables_dir), out_dir or new_table_path(spark, "feeds"))


def menu_price_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Menu price against the average paid line price per restaurant and dish."""
    from tiffin.operators import analytics
    return analytics.menu_price_drift(read_raw(spark, tables_dir, "order_items"), read_raw(spark, tables_dir, "menu"))


def orphan_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines whose order never arrived (an anti join on order_id), which the line fact drops."""
    from tiffin.operators import quality
    items = read_raw(spark, tables_dir, "order_items").select("order_item_id", "order_id", "r_id", "source_file")
    return quality.check_relationship(items, "order_id", read_raw(spark, tables_dir, "food_orders"), "order_id")


def repeat_customer_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and city, the share of customers who order again within 30 days."""
    from tiffin.operators import analytics
    return analytics.repeat_customer_rate(read_raw(spark, tables_dir, "food_orders"))


def restaurant_rating_vs_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reviewed restaurant, the listing rating against mean review stars and mean label sentiment."""
    from tiffin.operators import analytics
    return analytics.restaurant_rating_vs_reviews(read_raw(spark, tables_dir, "restaurants"),
                                                  read_raw(spark, tables_dir, "reviews"),
                                                  read_raw(spark, tables_dir, "review_enriched"))


def late_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines that the file-by-file high-water-mark load of the line fact never takes."""
    from tiffin.operators import versions
    return versions.late_order_lines(read_raw(spark, tables_dir, "order_items"),
                                     read_raw(spark, tables_dir, "food_orders"))


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly first-order cohorts and the share of each cohort ordering in every later month."""
    from tiffin.operators import analytics
    return analytics.customer_cohort_retention(read_raw(spark, tables_dir, "food_orders"))


def city_top_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five restaurants with the highest delivered revenue in each city."""
    return marts.city_top_restaurants(_fct(spark, tables_dir), read_raw(spark, tables_dir, "restaurants"))


def order_line_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose counts or amounts disagree with their own order lines."""
    from tiffin.operators import quality
    return quality.order_line_reconciliation(read_raw(spark, tables_dir, "food_orders"),
                                             read_raw(spark, tables_dir, "order_items"))


def restaurant_sla_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per restaurant, delivered orders slower than the p90 of their city and hour."""
    return marts.restaurant_sla_breaches(_fct(spark, tables_dir))


def payment_method_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly orders, cancel rate, GMV and order share per payment method."""
    return marts.payment_method_mix(_fct(spark, tables_dir))


def hourly_demand_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per city, day of week and hour of day."""
    return marts.hourly_demand_heatmap(_fct(spark, tables_dir))


def customer_first_90_days_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered GMV per customer in the 90 days from their first order, by first-order month."""
    from tiffin.operators import analytics
    return analytics.customer_first_90_days_value(read_raw(spark, tables_dir, "food_orders"))


def duplicate_restaurant_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurants listed under several ids, grouped so that they can be merged."""
    return listings.duplicate_listings(read_raw(spark, tables_dir, "restaurants"))


def delivery_time_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add newly landed orders to the stored daily summaries, and return each city's delivery times over the last 28 days."""
    path = table_path(spark, tables_dir, "delivery_summaries")
    summaries = delivery_summaries.summarise_deliveries(read_raw(spark, tables_dir, "food_orders"), read_stored(spark, path))
    return delivery_summaries.delivery_time_trend(replace_table(summaries, path))


def restaurant_payouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each restaurant is paid per week, with corrections of earlier payments."""
    return payouts.restaurant_payouts(read_raw(spark, tables_dir, "food_orders"))


def learned_review_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment of every commented review, by word weights learned from the stars of the other reviews."""
    return review_words.learned_sentiment(read_raw(spark, tables_dir, "reviews"))
