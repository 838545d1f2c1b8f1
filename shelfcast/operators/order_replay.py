"""The reorder policy day by day: over past sales, to see how it would have served, and over the forecast, to date orders.

A series' demand travels as one array with an entry per day, and one pass over it plays the days in turn. The arrays are
as long as the horizon, so a series is one small row however many series there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.inventory import historical_inventory_policy
from shelfcast.operators.panel import join_series
from shelfcast.sources.tables import SERIES_KEY


def daily_demand(rows: DataFrame, units: Column, first_day: Column, days: int) -> DataFrame:
    """Per series an array ``demand`` of ``days`` whole numbers from ``first_day`` on; 0 on days without a row.

    ``rows`` has at most one row per series and date. Missing and negative units count as 0.
    """
    day = F.datediff("date", first_day)
    known = rows.filter(day.between(0, days - 1)).groupBy(*SERIES_KEY).agg(F.sort_array(F.collect_list(F.struct(
        day.alias("day"), F.greatest(units.cast("long"), F.lit(0)).alias("units")))).alias("known"))
    zero = F.lit(0).cast("long")

    def with_gap(entry: Column, at: Column) -> Column:
        following = F.coalesce(F.get("known", at + 1)["day"], F.lit(days))
        return F.concat(F.array(entry["units"]), F.array_repeat(zero, following - entry["day"] - 1))

    before = F.array_repeat(zero, F.get("known", F.lit(0))["day"])
    return known.select(*SERIES_KEY, F.concat(before, F.flatten(F.transform("known", with_gap))).alias("demand"))


def play(demand: Column, stock: Column, reorder_point: Column, quantity: Column, lead_days: int = 7) -> Column:
    """What happens when ``quantity`` is ordered on each day that ends with too little in stock and on order.

    Every day, orders of ``lead_days`` earlier arrive, demand is served as far as stock goes, and an order is placed if
    stock and open orders are at most ``reorder_point``. All arguments are whole numbers of one unit. The result holds the
    ``lost`` demand, the days with losses ``short``, the sum ``held`` of stock at each day's end, and the ``orders``
    with their day (from 0) and the stock left then.

    As every order has the same size, the open ones are remembered as bits of ``open``: the lowest is yesterday's.
    """
    if not 1 <= lead_days <= 62:
        raise ValueError("lead_days must be from 1 to 62")
    oldest = 1 << (lead_days - 1)
    zero = F.lit(0).cast("long")
    start = F.struct(
        F.lit(0).alias("day"), stock.cast("long").alias("stock"), zero.alias("open"), zero.alias("lost"), zero.alias("short"),
        zero.alias("held"), F.array().cast("array<struct<day:int,stock:bigint>>").alias("orders"))

    def next_day(s: Column, wanted: Column) -> Column:
        have = s["stock"] + F.when(s["open"] >= oldest, quantity).otherwise(zero)
        left = have - F.least(have, wanted)
        still_open = s["open"] % oldest
        places = F.coalesce(left + quantity * F.bit_count(still_open) <= reorder_point, F.lit(False))
        order = F.array(F.struct(s["day"].alias("day"), left.alias("stock")))
        return F.struct(
            (s["day"] + 1).alias("day"), left.alias("stock"), (still_open * 2 + places.cast("long")).alias("open"),
            (s["lost"] + wanted - F.least(have, wanted)).alias("lost"),
            (s["short"] + (wanted > have).cast("long")).alias("short"), (s["held"] + left).alias("held"),
            F.when(places, F.concat(s["orders"], order)).otherwise(s["orders"]).alias("orders"))

    return F.aggregate(demand, start, next_day)


def replay_reorder_policy(master: DataFrame, prices: DataFrame, days: int = 364, lead_days: int = 7) -> DataFrame:
    """Service and stock that the reorder policy would have given over the last ``days`` days of the panel.

    Reorder points and quantities are those of ``historical_inventory_policy`` on the day before the replay, so it knows
    nothing of the sales to come. Series start with both together in stock. Series without a policy are left out.
    """
    first = F.date_sub(F.lit(master.agg(F.max("date")).first()[0]).cast("date"), days - 1)
    policy = historical_inventory_policy(master.filter(F.col("date") < first), prices).select(
        *SERIES_KEY, F.col("reorder_point_rop").alias("reorder_point"), F.col("economic_order_quantity_eoq").alias("order_qty"))
    point, quantity = F.col("reorder_point"), F.col("order_qty")
    sold = daily_demand(master, F.col("sales"), first, days)
    idle = F.array_repeat(F.lit(0).cast("long"), days)
    played = join_series(policy.filter(point.isNotNull() & (quantity > 0)), sold, "left").withColumn(
        "demand", F.coalesce("demand", idle)).withColumn("result", play(F.col("demand"), point + quantity, point, quantity, lead_days))
    total = F.aggregate("demand", F.lit(0).cast("long"), lambda a, b: a + b)
    return played.select(
        *SERIES_KEY, "reorder_point", "order_qty", total.alias("demand_units"), F.col("result.lost").alias("lost_units"),
        F.col("result.short").alias("stockout_days"), F.size("result.orders").cast("long").alias("orders_placed"),
        (F.col("result.held") / days).alias("average_stock")).withColumn(
        "fill_rate", F.expr("if(demand_units > 0, (demand_units - lost_units) / demand_units, null)"))


def plan_order_dates(policy: DataFrame, forecast: DataFrame, first_day: str = "2024-01-27", days: int = 28,
                     lead_days: int = 7) -> DataFrame:
    """The orders that each series needs over the coming days: when to place them, how many units, at what cost.

    ``policy`` is the result of ``inventory.inventory_policy`` and ``forecast`` that of ``reconcile.reconcile_proportional``.
    Stock and demand are counted in hundredths of a unit, as forecasts have two decimals. Nothing is on order at first.
    """
    first = F.lit(first_day).cast("date")
    demand = daily_demand(forecast, F.round(F.col("reconciled_sales") * 100), first, days)

    def hundredths(column: str) -> Column:
        return F.round(F.col(column) * 100).cast("long")

    orders = play(F.col("demand"), F.greatest(hundredths("current_stock"), F.lit(0)), hundredths("reorder_point"),
                  hundredths("eoq_reorder_qty"), lead_days)["orders"]
    placed = join_series(policy, demand).select(*SERIES_KEY, "eoq_reorder_qty", "sell_price", F.explode(orders).alias("order"))
    date = F.date_add(first, F.col("order.day"))
    return placed.select(
        *SERIES_KEY, date.alias("order_date"), F.date_add(date, lead_days).alias("arrival_date"),
        F.col("eoq_reorder_qty").cast("long").alias("order_units"), (F.col("order.stock") / 100).alias("stock_at_order"),
        (F.col("eoq_reorder_qty") * F.col("sell_price")).alias("order_cost_dollars"))
