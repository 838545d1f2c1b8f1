"""Forecasts for days without sales, over a small made-up chain."""

import datetime as dt
import math

from shelfcast import jobs
from shelfcast.plans.workspace import RetailWorkspace

FIRST, DAYS = dt.date(2023, 1, 7), 150


def week(n):
    return 202300 + n // 7


def test_every_series_gets_every_future_day(spark, tmp_path):
    units = {"busy": lambda n: 5 + 4 * (n % 7 < 2), "quiet": lambda n: int(n % 9 == 0), "gaps": lambda n: None if n % 5 == 0 else 1,
             "returns": lambda n: -1 if n == DAYS - 1 else 2}
    sales = [(f"{item}_{store}", item, "D_1", "D", store, "CA", *[f(n) for n in range(DAYS)]) for item, f in units.items() for store in ("CA_1", "CA_2")]
    ids = "id string, item_id string, dept_id string, cat_id string, store_id string, state_id string"
    tables = {
        "sales_train": (sales + sales[:1], ids + "".join(f", d_{n + 1} smallint" for n in range(DAYS))),
        "calendar": ([(d := FIRST + dt.timedelta(days=n), week(n), n % 7 + 1, d.month, d.year, f"d_{n + 1}", *[None] * 4, 0, 0, 0)
                      for n in range(DAYS + 40)],
                     "date date, wm_yr_wk int, wday smallint, month smallint, year smallint, d string, event_name_1 string, event_type_1 string, "
                     "event_name_2 string, event_type_2 string, snap_CA tinyint, snap_TX tinyint, snap_WI tinyint"),
        "sell_prices": ([("CA_1", "busy", week(n), 2.0) for n in range(0, DAYS + 40, 7)] + [("CA_2", "busy", week(0), None)],
                        "store_id string, item_id string, wm_yr_wk int, sell_price double")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    found = jobs.forecast_next_28_days(spark, str(tmp_path), max_trees=25).collect()
    assert len(found) == len({tuple(r)[:3] for r in found}) == 8 * 28
    assert {r["date"] for r in found} == {FIRST + dt.timedelta(days=DAYS + k) for k in range(28)}
    assert all(r["predicted_sales"] >= 0 and math.isfinite(r["predicted_sales"]) for r in found)
    mean = {item: sum(r["predicted_sales"] for r in found if r["item_id"] == item) / 56 for item in units}
    assert mean["busy"] > mean["returns"] > mean["quiet"]
    stored = RetailWorkspace.open(spark, str(tmp_path))
    assert stored.stored("forecast_runs").first()["run_id"] == "fc_20230606_model"
    assert stored.stored("future_holdout_accuracy").first()["validation_rows"] > 0
