"""Results that must not depend on limits, on exchange reuse or on which rows happen to exist."""

import datetime as dt
import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfcast.operators import forecast_eval, inventory, panel, reconcile, segmentation
from shelfcast.plans.workspace import RetailWorkspace
from shelfcast.sources import tables

DAY = dt.date(2024, 1, 1)


def test_running_share_without_exchange_reuse(spark):
    items = spark.range(1_000_000).select(F.col("id").cast("string").alias("item_id"), (F.col("id") % 1000).alias("cents"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranked = segmentation.running_share(items, "cents", "item_id")
        out = ranked.agg(F.count_distinct("item_rank").alias("ranks"), F.max("item_rank").alias("last"),
                         F.max("running").alias("sum"), F.count_if(F.col("running") > F.col("total")).alias("over"),
                         F.count_if((F.col("item_rank") <= 1000) != (F.col("cents") == 999)).alias("misplaced")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(out) == (1_000_000, 1_000_000, 499_500_000, 0, 0)


def test_sweep_takes_any_number_of_scenarios(spark):
    summary = spark.createDataFrame([("S", "i", 2.0, 1.0, 3.0), ("S", "j", 1.0, 0.0, 4.0)],
                                    "store_id string, item_id string, pred_mean_demand double, pred_std_demand double, "
                                    "sell_price double")
    stock = spark.createDataFrame([("S", "i", 5), ("S", "j", 500)], "store_id string, item_id string, current_stock long")
    scenarios = spark.range(10_001).select(
        F.col("id").cast("int").alias("scenario_id"), (F.lit(7.0) + F.col("id")).alias("lead_time_days"),
        F.lit(0.0).alias("lead_time_std_days"), F.lit(0.0).alias("service_z"), F.lit(0.2).alias("holding_rate"),
        F.lit(10.0).alias("order_cost"))
    swept = inventory.policy_scenario_sweep(summary, stock, scenarios)
    assert swept.count() == 20_002
    last = swept.filter("scenario_id = 10000 and item_id = 'i'").first()
    assert last["reorder_point"] >= 2 * 10_007 and last["status"].startswith("CRITICAL")


def test_wrmsse_counts_forecasts_without_a_sales_record(spark):
    days = [(DAY + dt.timedelta(k), 1 + k % 2) for k in range(5)]  # the sixth day has no record
    columns = "store_id string, item_id string, state_id string, cat_id string, dept_id string, date date, sales int, daily_revenue double"
    panel = spark.createDataFrame([("S", "i", "X", "C", "D", d, n, float(n)) for d, n in days], columns)
    forecast = spark.createDataFrame([("S", "i", DAY + dt.timedelta(k), p) for k, p in ((4, 1.0), (5, 3.0))],
                                     "store_id string, item_id string, date date, predicted_sales double")
    found = {r[0]: r[1] for r in forecast_eval.wrmsse(panel, forecast, str(DAY + dt.timedelta(4)), 28).collect()}
    # the scale is 1; errors are 0 on the fifth day and 3 on the sixth
    assert set(found) >= {"total", "series", "all"} and all(abs(v - math.sqrt(9 / 2)) < 1e-9 for v in found.values())


def test_series_stay_where_they_are_when_prices_are_large(spark, data_dir):
    """From the unpivot on, neither the price join nor a series window moves the daily rows, and the join doesn't sort them."""
    folder = f"{data_dir}/sf0.001"
    spark.catalog.clearCache()  # else the plan may read a panel that another test has cached
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        master = panel.master_panel(
            panel.daily_sales_fact(tables.read_sales_wide(spark, folder), None),
            panel.clean_calendar(tables.read_table(spark, folder, "calendar")),
            tables.read_table(spark, folder, "sell_prices"))
        series = Window.partitionBy("store_id", "item_id").orderBy("date")
        priced = master.select("*", F.lag("sell_price").over(series).alias("last_price"))
        plan = priced._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in settings:
            spark.conf.unset(key)
    above = plan[:plan.index("Generate")]
    assert "Window" in above and "ShuffledHashJoin" in above and "Exchange hashpartitioning" not in above


def _prices(spark):
    return spark.createDataFrame([("S", "i", 202401, 2.0), ("S", "i", 202402, 3.0)],
                                 "store_id string, item_id string, wm_yr_wk int, sell_price double")


def test_forecast_summary_never_broadcasts_prices(spark):
    forecast = spark.createDataFrame([("S", "i", DAY, 4.0)], "store_id string, item_id string, date date, reconciled_sales double")
    calendar = spark.createDataFrame([(DAY, 202401)], "date date, wm_yr_wk int")
    found = inventory.forecast_summary(forecast, _prices(spark), calendar)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [store_id" in plan and plan.count("BroadcastHashJoin") <= 1  # the calendar may be sent whole
    assert [tuple(r) for r in found.collect()] == [("S", "i", 4.0, 2.0, 2.0)]


def test_reports_compute_only_what_they_need_of_the_daily_panel(spark, data_dir):
    workspace = RetailWorkspace(spark, f"{data_dir}/sf0.001")
    spark.catalog.clearCache()
    plan = workspace.master().groupBy("dept_id").agg(F.sum("sales"))._jdf.queryExecution().executedPlan().toString()
    assert "Generate" in plan and "sell_price" not in plan


def test_top_down_shares_read_the_sales_three_times_at_most(spark, tmp_path):
    """The daily rows are by far the largest input: once for a series' share, once for its store's, once for the store's days."""
    sales = [("S", "i", DAY, 3), ("S", "j", DAY, 1), ("S", "k", DAY - dt.timedelta(40), 9), ("T", "i", DAY - dt.timedelta(40), 2)]
    spark.createDataFrame(sales, "store_id string, item_id string, date date, sales int").write.parquet(f"{tmp_path}/sales")
    found = reconcile.reconcile_top_down(spark.read.parquet(f"{tmp_path}/sales"))
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") <= 3
    assert {(r["store_id"], r["item_id"]): (r["share"], r["top_down_forecast"]) for r in found.collect()} == {
        ("S", "i"): (0.75, 3.0), ("S", "j"): (0.25, 1.0), ("S", "k"): (0.0, 0.0)}
