"""Replays of the reorder policy against a plain loop over days, with made-up series."""

import datetime as dt
import random

from pyspark.sql import functions as F

from shelfcast.operators import order_replay
from shelfcast.operators.inventory import historical_inventory_policy

FIRST = dt.date(2024, 1, 27)
POLICY = ("store_id string, item_id string, current_stock double, reorder_point double, eoq_reorder_qty double, "
          "sell_price double")


def played(demand, stock, point, quantity, lead=7):
    """(lost, short days, stock at each day's end, [(day, stock)] of the orders)."""
    arrivals, lost, short, held, orders = {}, 0, 0, [], []
    for day, wanted in enumerate(demand):
        stock += arrivals.pop(day, 0)
        sold = min(stock, wanted)
        stock -= sold
        lost, short = lost + wanted - sold, short + (sold < wanted)
        held.append(stock)
        if stock + sum(arrivals.values()) <= point:
            arrivals[day + lead] = quantity
            orders.append((day, stock))
    return lost, short, held, orders


def test_order_dates(spark):
    rng = random.Random(3)
    policy = [("s", "steady", 10.0, 8.0, 12.0, 1.5), ("s", "full", 900.0, 8.0, 12.0, 1.0), ("s", "below", -4.0, 3.0, 1.0, None),
              *[("t", f"i{k}", float(rng.randrange(30)), float(rng.randrange(20)), float(rng.randrange(1, 15)), 2.0) for k in range(30)]]
    demand = {(s, i): [2.0] * 28 if i == "steady" else [rng.choice([None, 0.0, 0.29, 1.15, 4.1]) for _ in range(28)]
              for s, i, *_ in policy}
    rows = [(*k, FIRST + dt.timedelta(days=n), x) for k, own in demand.items() for n, x in enumerate(own) if x is not None]
    rows += [("s", "full", FIRST + dt.timedelta(days=n), 1000.0) for n in (-1, 28)]
    found = order_replay.plan_order_dates(spark.createDataFrame(policy, POLICY), spark.createDataFrame(
        rows, "store_id string, item_id string, date date, reconciled_sales double")).collect()
    expected = set()
    for store, item, stock, point, quantity, price in policy:
        wanted = [round(100 * (x or 0)) for x in demand[store, item]]
        for day, left in played(wanted, 100 * max(stock, 0), 100 * point, 100 * quantity)[3]:
            at = FIRST + dt.timedelta(days=day)
            expected.add((store, item, at, at + dt.timedelta(days=7), quantity, left / 100, price and quantity * price))
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert sorted((r["order_date"] - FIRST).days + 1 for r in found if r["item_id"] == "steady") == [1, 9, 17, 25]


def test_replay_of_past_sales(spark):
    rng, days = random.Random(4), 40
    last = dt.date(2024, 1, 26)
    sales = {f"i{k}": [rng.choice([None, -1, 0, 0, 2, 5, 30 * (k % 3)]) for _ in range(100)] for k in range(12)}
    sales["ended"] = [3, 4] * 20 + [None] * 60
    sales["new"] = [None] * 70 + [2] * 30
    sales["one day"] = [None] * 50 + [2] + [None] * 49
    rows = [("s", i, last - dt.timedelta(days=99 - n), x, 2.0) for i, own in sales.items() for n, x in enumerate(own) if x is not None]
    master = spark.createDataFrame(rows, "store_id string, item_id string, date date, sales int, sell_price double")
    prices = spark.createDataFrame([("s", i, 1, 2.0) for i in sales], "store_id string, item_id string, wm_yr_wk int, sell_price double")
    found = {r["item_id"]: r for r in order_replay.replay_reorder_policy(master, prices, days).collect()}
    before = master.filter(F.col("date") <= last - dt.timedelta(days=days))
    policy = {r["item_id"]: (r["reorder_point_rop"], r["economic_order_quantity_eoq"])
              for r in historical_inventory_policy(before, prices).collect()}
    assert set(found) == {i for i, (point, quantity) in policy.items() if point is not None and quantity}
    assert "ended" in found and "new" not in found and "one day" not in found
    for item, row in found.items():
        point, quantity = policy[item]
        wanted = [max(x or 0, 0) for x in sales[item][-days:]]
        lost, short, held, orders = played(wanted, point + quantity, point, quantity)
        total = sum(wanted)
        assert tuple(row)[2:] == (point, quantity, total, lost, short, len(orders), sum(held) / days,
                                  (total - lost) / total if total else None)
