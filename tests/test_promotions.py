"""Markdowns, past promotions and stock counts against worked examples, over made-up rows."""

import datetime as dt

import pytest

from shelfcast.config import STATUS_WARNING
from shelfcast.operators import promotions

SALES = "store_id string, item_id string, wm_yr_wk int, sales int"
HISTORY = "store_id string, item_id string, wm_yr_wk int, sell_price double, rolling_max_52wk_price double, price_discount_pct double"


def test_markdown_is_the_smallest_that_clears_in_time(spark):
    policy = spark.createDataFrame([
        ("s", "a", 130, 15.0, 5.0, 1.0, 2.0, STATUS_WARNING), ("s", "slow", 130, 15.0, 5.0, 0.0, None, STATUS_WARNING),
        ("s", "odd", 110, 15.0, 5.0, 1.0, 2.0, STATUS_WARNING), ("s", "fine", 130, 15.0, 5.0, 1.0, 2.0, "Balanced")],
        "store_id string, item_id string, current_stock int, reorder_point double, eoq_reorder_qty double, pred_mean_demand double, "
        "sell_price double, status string")
    categories = spark.createDataFrame([("s", "a", "x"), ("s", "slow", "x"), ("s", "odd", "y")], "store_id string, item_id string, cat_id string")
    elasticity = spark.createDataFrame([("x", -1.0), ("y", 2.0)], "cat_id string, avg_arc_price_elasticity double")
    found = {r["item_id"]: tuple(r)[2:] for r in promotions.plan_markdowns(policy, categories, elasticity).collect()}
    assert found == {"a": (110, 20, pytest.approx(88.0), 44.0), "slow": (110, 25, None, None), "odd": (90, 15, 90.0, 27.0)}


def test_promotions_against_the_weeks_around_them(spark):
    units = [10, 10, 25, 6, 8]
    sales = [("s", "i", k, n) for k, n in enumerate(units)] + [("s", "new", 1, 5), ("s", "new", 3, 7), ("s", "free", 1, 5)]
    prices = [("s", "i", k, 8.0 if k == 2 else 10.0, 10.0, 20.0 if k == 2 else 0.0) for k in range(5)] + [
        ("s", "new", 1, 5.0, 10.0, 50.0), ("s", "new", 3, 5.0, 10.0, 50.0), ("s", "free", 1, 0.0, 10.0, 100.0)]
    found = promotions.review_promotions(spark.createDataFrame(sales, SALES), spark.createDataFrame(prices, HISTORY)).collect()
    assert sorted(map(tuple, found)) == [("s", "i", 2, 2, 1, 25, 10.0, 15.0, 100.0, -3.0),
                                         ("s", "new", 1, 3, 2, 12, None, None, None, None)]
