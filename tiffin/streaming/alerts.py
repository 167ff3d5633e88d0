"""One alert per restaurant and day as soon as its third cancelled order arrives."""

from __future__ import annotations

import calendar
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tiffin.operators.restatement import landing_day

#: Cancelled orders that raise an alert, and days after the order date up to which one may land and still count.
ALERT_AT, MAX_DAYS_LATE = 3, 7
#: States that the restaurants of a day are dealt out to.
STATES_PER_DAY = 16
ALERT_SCHEMA = "r_id long, order_date date, alert_file string"
_DAY_MS = 86_400_000


def _third_orders(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep the first three cancelled orders of each restaurant on one day, and report the file that brought the third."""
    if state.hasTimedOut:
        state.remove()
        return
    first: dict[int, dict[int, str]] = defaultdict(dict)
    for restaurant, order, file in zip(*state.get) if state.exists else ():
        first[restaurant][order] = file
    alerted = {restaurant for restaurant, orders in first.items() if len(orders) == ALERT_AT}
    for frame in frames:
        frame = frame[frame["order_id"].notna() & ~frame["r_id"].isin(alerted)]
        for restaurant, order, file in zip(frame["r_id"].tolist(), frame["order_id"].tolist(), frame["source_file"]):
            orders = first[restaurant]
            orders[int(order)] = min(file, orders.get(int(order), file))
            if len(orders) > ALERT_AT:
                del orders[max(orders, key=lambda seen: (orders[seen], seen))]
    kept = [(restaurant, order, file) for restaurant, orders in first.items() for order, file in orders.items()]
    state.update(tuple(map(list, zip(*kept))) if kept else ([], [], []))
    closed = calendar.timegm(key[0].timetuple()) * 1000 + (MAX_DAYS_LATE + 1) * _DAY_MS
    state.setTimeoutTimestamp(max(closed, state.getCurrentWatermarkMs() + 1))
    third = {restaurant: max(orders.values()) for restaurant, orders in first.items()
             if len(orders) == ALERT_AT and restaurant not in alerted}
    if third:
        yield pd.DataFrame({"r_id": list(third), "order_date": key[0], "alert_file": list(third.values())})


def cancellation_alerts(orders_stream: DataFrame) -> DataFrame:
    """(r_id, order_date, alert_file) for each restaurant and day with three cancelled orders.

    Landing files must arrive in name order. An order counts once, however often it is sent, and only if it lands
    at most ``MAX_DAYS_LATE`` days after its date. The state of a day holds at most three orders per restaurant
    and is dropped once files are so late that no order of that day can count any more.

    Most restaurants have no more than one cancelled order a day, so many of them share one state per day.
    """
    landed = landing_day("source_file")
    counted = orders_stream.filter((F.col("order_status") == "Cancelled") & F.col("r_id").isNotNull()
                                   & (landed <= F.date_add("order_date", MAX_DAYS_LATE)))
    # One day of delay, so that the parts of one landing file may come in different batches.
    return (counted.select("r_id", "order_date", "order_id", "source_file", landed.cast("timestamp").alias("landed"),
                           F.pmod(F.hash("r_id"), F.lit(STATES_PER_DAY)).alias("part"))
            .withWatermark("landed", "1 day").groupBy("order_date", "part")
            .applyInPandasWithState(_third_orders, ALERT_SCHEMA,
                                    "restaurants array<long>, orders array<long>, files array<string>", "append",
                                    GroupStateTimeout.EventTimeTimeout))


def start_cancellation_alerts(orders_stream: DataFrame, table_path: str, checkpoint_path: str,
                              available_now: bool = True) -> StreamingQuery:
    """Append alerts to the table at ``table_path``; a query that is stopped and restarted neither loses nor repeats one."""
    writer = (cancellation_alerts(orders_stream).writeStream.format("parquet").outputMode("append")
              .option("path", table_path).option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
