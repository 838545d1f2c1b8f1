"""Worked examples of the operators on small rows built here, compared with hand or brute-force results."""

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from shelfcast.operators import features, forecast_eval, inventory, reconcile, segmentation

D0 = dt.date(2024, 1, 1)


def _series(spark, sales, store="S1", item="I1"):
    rows = [(store, item, D0 + dt.timedelta(days=i), s) for i, s in enumerate(sales)]
    return spark.createDataFrame(rows, "store_id string, item_id string, date date, sales smallint")


def test_exponential_smoothing_rounds_every_step(spark):
    out = features.exponential_smoothing(_series(spark, [0, 2, 0, 0, 4, 0, 3, 0])).orderBy("row_idx").collect()
    assert [r.ewma_value for r in out] == [0, 0.6, 0.42, 0.294, 1.4058, 0.9841, 1.5889, 1.1122]
    assert [r.row_idx for r in out] == list(range(1, 9))


def test_sale_recency(spark):
    out = features.sale_recency(_series(spark, [0, 2, 0, 0, 4, 0, 3, 0])).orderBy("date").collect()
    assert [r.days_since_last_sale for r in out] == [None, 0, 1, 2, 0, 1, 0, 1]
    assert [r.days_since_last_zero for r in out] == [0, 1, 0, 0, 1, 0, 1, 0]


def test_activity_and_ewma_against_pandas(spark):
    base = _series(spark, [0, 2, 0, 0, 4]).withColumn("id", F.lit("x")).withColumn("d", F.col("date").cast("string"))
    act = features.activity_features(base).orderBy("date").collect()
    assert [round(r.active_days_ratio_14d, 6) for r in act] == [0, 0, 0.5, 0.333333, 0.25]
    lag = spark.createDataFrame([("S1", "I1", D0 + dt.timedelta(days=i), v) for i, v in enumerate([None, 4.0, 0.0, 2.0])],
                                "store_id string, item_id string, date date, lag_7 double")
    got = [r.ewma_7 for r in features.ewma_feature(lag).orderBy("date").collect()]
    want = pd.Series([None, 4.0, 0.0, 2.0], dtype="float64").ewm(span=7, adjust=True, ignore_na=False).mean()
    assert got[0] is None
    assert all(abs(g - w) < 1e-9 for g, w in zip(got[1:], want[1:]))
    assert abs(got[2] - 1.714286) < 1e-6 and abs(got[3] - 1.837838) < 1e-6


def test_discount_features(spark):
    rows = [("S1", "I1", D0 + dt.timedelta(days=i), p) for i, p in enumerate([10.0, 10.0, 8.5, 9.7, 12.0])]
    df = spark.createDataFrame(rows, "store_id string, item_id string, date date, sell_price double")
    out = features.discount_features(df).orderBy("date").collect()
    assert [round(r.price_discount_pct, 6) for r in out] == [0, 0, 15, 3, 0]
    assert [r.is_on_sale for r in out] == [0, 0, 1, 0, 0]


def test_lags_count_rows(spark):
    m = _series(spark, list(range(1, 31)))
    out = features.sales_lags(m).orderBy("date").collect()
    assert out[7].lag_7 == 1 and out[6].lag_7 is None and out[29].lag_28 == 2


def test_inventory_policy_example(spark):
    summary = spark.createDataFrame([("S1", "I1", 6.0, 2.2, 8.0)],
                                    "store_id string, item_id string, pred_mean_demand double, "
                                    "pred_std_demand double, sell_price double")
    stock = spark.createDataFrame([("S1", "I1", 60)], "store_id string, item_id string, current_stock long")
    r = inventory.inventory_policy(summary, stock).collect()[0]
    assert (r.lead_time_demand, r.safety_stock, r.reorder_point, r.eoq_reorder_qty) == (42, 18, 60, 182)
    assert r.status.startswith("CRITICAL") and abs(r.prevented_stockout_loss_usd - 1368) < 1e-9


def test_safety_stock_never_falls_as_z_rises(spark):
    summary = spark.createDataFrame([("S1", "I1", 3.0, 1.5, 4.0)], "store_id string, item_id string, "
                                    "pred_mean_demand double, pred_std_demand double, sell_price double")
    stock = spark.createDataFrame([("S1", "I1", 5)], "store_id string, item_id string, current_stock long")
    scen = spark.createDataFrame([(i, f"s{i}", 7.0, 1.5, z, 0.25, 15.0) for i, z in enumerate([1.28, 1.65, 2.05, 2.33])],
                                 "scenario_id int, scenario_name string, lead_time_days double, "
                                 "lead_time_std_days double, service_z double, holding_rate double, order_cost double")
    ss = [r.safety_stock for r in inventory.policy_scenario_sweep(summary, stock, scen).orderBy("scenario_id").collect()]
    assert ss == sorted(ss) and len(ss) == 4


def test_reconcile_proportional_examples(spark):
    fc = spark.createDataFrame([("S1", "A", D0, 1.234), ("S1", "B", D0, 2.0), ("S2", "A", D0, 1.0),
                                ("S2", "B", D0, -1.0)],
                               "store_id string, item_id string, date date, predicted_sales double")
    attrs = spark.createDataFrame([("S1", "A", "D"), ("S1", "B", "D"), ("S2", "A", "D"), ("S2", "B", "D")],
                                  "store_id string, item_id string, dept_id string")
    got = {(r.store_id, r.item_id): r.reconciled_sales
           for r in reconcile.reconcile_proportional(fc, attrs).collect()}
    assert got == {("S1", "A"): 1.23, ("S1", "B"): 2.0, ("S2", "A"): 0.98, ("S2", "B"): 0.0}


def test_reconcile_ols_matches_projection(spark):
    sb = spark.createDataFrame([("W", "S", "D", "A", D0, 2.0), ("W", "S", "D", "B", D0, 3.0)],
                               "state_id string, store_id string, dept_id string, item_id string, date date, base double")
    # upper nodes have no forecasts except the store-department (8); zero-forecast upper levels join in too
    ub = spark.createDataFrame([("store_dept", "S|D", D0, 8.0), ("store", "S", D0, 8.0), ("state", "W", D0, 8.0),
                                ("total", "all", D0, 8.0)], "level string, node string, date date, base double")
    out = {(r.level, r.node): r.reconciled_forecast for r in reconcile.reconcile_ols(sb, ub).collect()}
    # brute force: least squares over the summing matrix of the 6 nodes (total, state, store, store_dept, A, B)
    summing = np.array([[1, 1], [1, 1], [1, 1], [1, 1], [1, 0], [0, 1]], dtype=float)
    base = np.array([8, 8, 8, 8, 2, 3], dtype=float)
    leaves, *_ = np.linalg.lstsq(summing, base, rcond=None)
    assert abs(out[("series", "S|A")] - leaves[0]) < 1e-9 and abs(out[("series", "S|B")] - leaves[1]) < 1e-9
    assert abs(out[("total", "all")] - leaves.sum()) < 1e-9


def test_reconcile_ols_two_level_example(spark):
    sb = spark.createDataFrame([("W", "S", "D", "A", D0, 2.0), ("W", "S", "D", "B", D0, 3.0)],
                               "state_id string, store_id string, dept_id string, item_id string, date date, base double")
    ub = spark.createDataFrame([("store_dept", "S|D", D0, 8.0)], "level string, node string, date date, base double")
    out = {(r.level, r.node): r for r in reconcile.reconcile_ols(sb, ub).collect()}
    children = out[("series", "S|A")].reconciled_forecast + out[("series", "S|B")].reconciled_forecast
    assert abs(out[("store_dept", "S|D")].reconciled_forecast - children) < 1e-9
    assert abs(out[("store", "S")].reconciled_forecast - children) < 1e-9


def test_abc_and_xyz_examples(spark):
    m = spark.createDataFrame([(f"I{i}", float(v)) for i, v in enumerate([50, 30, 15, 5])],
                              "item_id string, daily_revenue double")
    got = [r.abc_class for r in segmentation.abc_classes(m).orderBy("item_id").collect()]
    assert got == ["A", "A", "B", "C"]
    m2 = spark.createDataFrame([(f"I{i}", float(v)) for i, v in enumerate([90, 6, 4])],
                               "item_id string, daily_revenue double")
    assert [r.abc_class for r in segmentation.abc_classes(m2).orderBy("item_id").collect()] == ["B", "C", "C"]
    rows = [("X1", s) for s in [4, 5, 6]] + [("Y1", s) for s in [1, 2, 3]] + [("Y2", s) for s in [0, 1, 2]] + \
           [("Z1", s) for s in [0, 0, 3]] + [("Z2", s) for s in [0, 0, 0]]
    x = {r.item_id: r.xyz_class for r in segmentation.xyz_classes(
        spark.createDataFrame(rows, "item_id string, sales smallint")).collect()}
    assert x == {"X1": "X", "Y1": "Y", "Y2": "Y", "Z1": "Z", "Z2": "Z"}


def test_running_share_across_many_partitions(spark):
    vals = [(f"I{i:03d}", (i * 37) % 101) for i in range(200)]
    df = spark.createDataFrame(vals, "item_id string, cents long").repartition(7)
    got = {r.item_id: (r.item_rank, r.running) for r in segmentation.running_share(df, "cents", "item_id").collect()}
    order = sorted(vals, key=lambda t: (-t[1], t[0]))
    run = 0
    for rank, (item, v) in enumerate(order, start=1):
        run += v
        assert got[item] == (rank, run)


def test_running_share_within_groups(spark):
    vals = [(f"G{i % 3}", f"I{i:03d}", (i * 53) % 97) for i in range(150)]
    df = spark.createDataFrame(vals, "g string, item_id string, cents long").repartition(5)
    got = {r.item_id: (r.item_rank, r.running, r.n_total) for r in
           segmentation.running_share(df, "cents", "item_id", group="g").collect()}
    for grp in ("G0", "G1", "G2"):
        rows = sorted([v for v in vals if v[0] == grp], key=lambda t: (-t[2], t[1]))
        run = 0
        for rank, (_, item, c) in enumerate(rows, start=1):
            run += c
            assert got[item] == (rank, run, len(rows))


def test_forecast_metrics_example(spark):
    ev = spark.createDataFrame([("D", 0, 1.0), ("D", 2, 2.0), ("D", 4, 2.0), ("D", 0, -1.0)],
                               "dept_id string, sales smallint, predicted_sales double")
    r = forecast_eval.forecast_metrics(ev).collect()[0]
    assert (r.mae, r.rmse, r.wape_pct, r.smape_pct, r.raw_wape_pct) == (0.75, 1.118, 50.0, 66.67, 66.67)


def test_series_rmsse_examples(spark):
    hist = [("S", "I", D0 + dt.timedelta(days=i), s) for i, s in enumerate([0, 2, 0, 4])]
    ev_dates = [D0 + dt.timedelta(days=10 + i) for i in range(4)]
    m = spark.createDataFrame(hist + [("S", "I", d, s) for d, s in zip(ev_dates, [0, 2, 4, 0])],
                              "store_id string, item_id string, date date, sales smallint")
    fc = spark.createDataFrame([("S", "I", d, p) for d, p in zip(ev_dates, [1.0, 2.0, 2.0, -1.0])],
                               "store_id string, item_id string, date date, predicted_sales double")
    cutoff = str(ev_dates[0])
    ev = forecast_eval.evaluation_rows(m, fc, cutoff)
    r = forecast_eval.series_rmsse(m, ev, cutoff).collect()[0]
    assert abs(r.rmsse - 0.433013) < 1e-6
    flat = spark.createDataFrame([("S", "I", D0, 3), ("S", "I", D0 + dt.timedelta(days=1), 3)] +
                                 [("S", "I", d, s) for d, s in zip(ev_dates, [0, 2, 4, 0])],
                                 "store_id string, item_id string, date date, sales smallint")
    r2 = forecast_eval.series_rmsse(flat, forecast_eval.evaluation_rows(flat, fc, cutoff), cutoff).collect()[0]
    assert abs(r2.rmsse - 1.224745) < 1e-6 and not math.isnan(r2.rmsse)


def test_linear_rolling_matches_sliding_frames(spark):
    import random
    rnd = random.Random(7)
    rows = []
    for s in ("A", "B"):
        for i in range(23):
            v = None if rnd.random() < 0.2 else float(rnd.randint(-3, 9))
            rows.append(("S1", s, D0 + dt.timedelta(days=i), v))
    df = spark.createDataFrame(rows, "store_id string, item_id string, date date, x double")
    w = features._w()
    for n in (1, 5, 23, 30):
        got = features.with_rolling_max(df, "x", n, "mx").withColumn(
            "ref", F.max("x").over(w.rowsBetween(-(n - 1), 0)))
        assert all(r.mx == r.ref for r in got.collect())
        sums = features.with_frame_sums(df, "x", (n,), integral=False).withColumns({
            "rc": F.count("x").over(w.rowsBetween(-(n - 1), 0)),
            "r1": F.coalesce(F.sum("x").over(w.rowsBetween(-(n - 1), 0)), F.lit(0.0))})
        assert all(r[f"_c{n}"] == r.rc and abs(r[f"_s1{n}"] - r.r1) < 1e-9 for r in sums.collect())
