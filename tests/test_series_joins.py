"""Tables with a row per series or item grow with the network, so no policy or report may send them through the driver."""

import datetime as dt
import re
from types import SimpleNamespace

import pytest

from shelfcast.operators import inventory, order_replay, promotions, reconcile, reports

DAY = dt.date(2024, 1, 27)
KEY = "store_id string, item_id string, "


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Two series of one item, with made-up figures. They come from files, as Spark then knows that they are small."""
    folder = tmp_path_factory.mktemp("series")

    def table(name, rows, columns):
        spark.createDataFrame(rows, columns).coalesce(1).write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    attrs = table("attrs", [(s, "FOODS_1_1", "FOODS_1", "FOODS", "X") for s in "ST"],
                  KEY + "dept_id string, cat_id string, state_id string")
    forecast = table("forecast", [(s, "FOODS_1_1", DAY + dt.timedelta(k), 4.0) for s in "ST" for k in range(28)],
                     KEY + "date date, predicted_sales double")
    prices = table("prices", [(s, "FOODS_1_1", 202401, 2.0) for s in "ST"], KEY + "wm_yr_wk int, sell_price double")
    calendar = table("calendar", [(DAY + dt.timedelta(k), 202401) for k in range(28)], "date date, wm_yr_wk int")
    stock = table("stock", [("S", "FOODS_1_1", 5), ("T", "FOODS_1_1", 5000)], KEY + "current_stock long")
    reconciled = reconcile.reconcile_proportional(forecast, attrs)
    summary = inventory.forecast_summary(reconciled, prices, calendar)
    return SimpleNamespace(
        attrs=attrs, stock=stock, reconciled=reconciled, summary=summary, policy=inventory.inventory_policy(summary, stock),
        abc=table("abc", [("FOODS_1_1", "A")], "item_id string, abc_class string"),
        elasticity=table("elasticity", [("FOODS", -1.0)], "cat_id string, avg_arc_price_elasticity double"),
        scenarios=table("scenarios", [(1, 7.0, 1.0, 1.65, 0.25, 15.0)], "scenario_id int, lead_time_days double, "
                        "lead_time_std_days double, service_z double, holding_rate double, order_cost double"))


RESULTS = {  # the result and its number of rows
    "plan_markdowns": (lambda t: promotions.plan_markdowns(t.policy, t.attrs, t.elasticity), 1),
    "plan_order_dates": (lambda t: order_replay.plan_order_dates(t.policy, t.reconciled), 1),
    "policy_scenario_sweep": (lambda t: inventory.policy_scenario_sweep(t.summary, t.stock, t.scenarios), 2),
    "class_service_policy": (lambda t: inventory.class_service_policy(t.summary, t.stock, t.abc), 2),
    "critical_alerts": (lambda t: reports.critical_alerts(t.policy), 1),
    "export_fact_tables": (lambda t: t.reconciled, 56),
    "status_by_department": (lambda t: reports.status_by_department(t.policy, t.attrs), 1),
    "status_distribution": (lambda t: reports.status_distribution(t.policy), 2),
    "network_kpis": (lambda t: reports.network_kpis(t.policy), 1),
    "newsvendor_fractile": (lambda t: inventory.newsvendor_fractile(t.summary, t.attrs), 2),
    "newsvendor_quantity": (lambda t: inventory.newsvendor_quantity(inventory.newsvendor_fractile(t.summary, t.attrs), t.summary), 2),
    "inventory_policy": (lambda t: t.policy, 2),
    "item_policy_lookup": (lambda t: reports.item_policy_lookup(t.policy), 1),
}


@pytest.mark.parametrize("name", RESULTS)
def test_series_are_merged_not_broadcast(tables, name):
    build, rows = RESULTS[name]
    found = build(tables)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [store_id" in plan and not re.search(r"BroadcastHashJoin \[[^\]]*item_id", plan)
    assert found.count() == rows
