"""Replenishment: stock snapshots, safety stock, reorder points, order quantities and risk.

Two families share the formulas of ``shelfcast.functions.policy``:

* the *historical* policy, from each series' sales history and shelf prices;
* the *forecast* policy, from reconciled daily forecasts over the horizon.

Both end in one row per series, so after the per-series aggregate the work is
narrow projections and joins on the series key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.config import (CLASS_SERVICE_Z, DEFAULT_POLICY, NEWSVENDOR_SHARES, STOCKOUT_MARGIN,
                              STOCKOUT_PROTECTION_DAYS, PolicyParams)
from shelfcast.functions import policy as pf
from shelfcast.functions.numeric import (col_or_lit, div_round, int_moments, sample_std_from_sums,
                                         sample_var_from_sums, to_cents)
from shelfcast.operators.panel import distinct_prices, join_series
from shelfcast.sources.tables import SERIES_KEY

# ---------------------------------------------------------------------------------------
# Stock on hand
# ---------------------------------------------------------------------------------------


def current_stock_snapshot(stock_counts: DataFrame) -> DataFrame:
    """Latest valid stock count per series: the latest counted_at wins, ties to the larger count_id.

    Counts with NULL on_hand are ignored; repeated rows are copies and cannot
    change a maximum, so no deduplication pass is needed. One aggregate of a
    struct ordered (counted_at, count_id) picks the winner with map-side partial
    aggregation, so a hot store never lands whole in one task.
    """
    valid = stock_counts.filter(F.col("on_hand").isNotNull())
    latest = valid.groupBy(*SERIES_KEY).agg(
        F.max(F.struct("counted_at", "count_id", "on_hand")).alias("_w"))
    return latest.select(*SERIES_KEY, F.col("_w.on_hand").alias("current_stock"),
                         F.col("_w.counted_at").alias("counted_at"), F.col("_w.count_id").alias("count_id"))


def upsert_stock_snapshot(current: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Merge new counts into a current-stock table by series key.

    An older count never replaces a newer one: the merged row per series is the
    one with the latest (counted_at, count_id) among the table and the new counts.
    """
    incoming = current_stock_snapshot(new_counts)
    both = current.select(*SERIES_KEY, "current_stock", "counted_at", "count_id").unionByName(incoming)
    merged = both.groupBy(*SERIES_KEY).agg(F.max(F.struct("counted_at", "count_id", "current_stock")).alias("_w"))
    return merged.select(*SERIES_KEY, F.col("_w.current_stock").alias("current_stock"),
                         F.col("_w.counted_at").alias("counted_at"), F.col("_w.count_id").alias("count_id"))


# ---------------------------------------------------------------------------------------
# Historical policy (from sales history)
# ---------------------------------------------------------------------------------------


def series_price_mean(prices: DataFrame) -> DataFrame:
    """Mean non-NULL weekly price per series over its distinct price rows, exact in decimals."""
    agg = distinct_prices(prices).groupBy(*SERIES_KEY).agg(
        F.avg(F.col("sell_price").cast("decimal(20,6)")).cast("double").alias("unit_price"))
    return agg


def historical_inventory_policy(master: DataFrame, prices: DataFrame,
                                params: PolicyParams = DEFAULT_POLICY) -> DataFrame:
    """Safety stock, reorder point and EOQ per series from its full sales history.

    Moments come from exact integer sums; the unit price is the series' mean
    shelf price (2.00 when it has none).
    """
    lt, lts, z = params.lead_time, params.lead_time_std, params.z
    moments = master.groupBy(*SERIES_KEY).agg(*int_moments(F.col("sales"), "x"))
    n, s1, s2 = F.col("x_n"), F.col("x_s1"), F.col("x_s2")
    mean = s1.cast("double") / n.cast("double")
    std = sample_std_from_sums(n, s1, s2)
    var = sample_var_from_sums(n, s1, s2)
    if float(lt).is_integer():
        ltd = div_round(s1 * F.lit(int(lt)), n, 2)
    else:
        ltd = F.round(mean * F.lit(lt), 2)
    ss = F.when(var.isNotNull(), F.ceil(F.lit(z) * F.sqrt(F.lit(lt) * var + mean * mean * F.lit(lts * lts))))
    base = moments.select(
        *SERIES_KEY,
        div_round(s1, n, 3).alias("avg_daily_demand"),
        F.round(std, 3).alias("std_daily_demand"),
        ltd.alias("lead_time_demand"),
        ss.cast("long").alias("safety_stock_units"),
    ).withColumn("reorder_point_rop",
                 pf.reorder_point(F.col("lead_time_demand"), F.col("safety_stock_units")).cast("long"))
    priced = join_series(base, series_price_mean(prices), "left")
    unit_price = F.coalesce(F.col("unit_price"), F.lit(2.0))
    d = F.col("avg_daily_demand") * F.lit(365.0)
    h = unit_price * F.lit(params.holding_rate)
    eoq = F.when(h > 0, F.ceil(F.sqrt(F.lit(2.0) * d * F.lit(params.order_cost) / h)))
    return priced.select(
        *SERIES_KEY, "avg_daily_demand", "std_daily_demand", "lead_time_demand", "safety_stock_units",
        "reorder_point_rop",
        F.round(d, 1).alias("annual_demand_d"),
        unit_price.alias("unit_price"),
        F.round(h, 3).alias("annual_holding_cost_h"),
        eoq.cast("long").alias("economic_order_quantity_eoq"),
    )


def stock_status(policy: DataFrame, stock: DataFrame) -> DataFrame:
    """Risk label per series from current stock against the historical policy (inner join)."""
    j = join_series(policy, stock.select(*SERIES_KEY, "current_stock"))
    status = pf.risk_status(F.col("current_stock"), F.col("reorder_point_rop"), F.col("economic_order_quantity_eoq"))
    return j.select(*SERIES_KEY, "reorder_point_rop", "economic_order_quantity_eoq", "unit_price",
                    F.col("current_stock").alias("current_stock_on_hand"),
                    status.alias("inventory_risk_status"))


def purchase_orders(status: DataFrame) -> DataFrame:
    """Series to reorder now: CRITICAL rows with order quantity = EOQ and its cost, costliest first."""
    crit = status.filter(F.col("inventory_risk_status").startswith("CRITICAL"))
    # rounded in decimals, so a cost of exactly x.xx5 rounds away from zero
    cost = F.round(F.col("economic_order_quantity_eoq").cast("decimal(20,0)")
                   * F.col("unit_price").cast("decimal(30,12)"), 2).cast("double")
    return crit.select(
        *SERIES_KEY, "current_stock_on_hand", "reorder_point_rop",
        F.col("economic_order_quantity_eoq").alias("recommended_order_qty"),
        "unit_price", cost.alias("estimated_po_cost_dollars"),
    ).orderBy(F.col("estimated_po_cost_dollars").desc_nulls_last(), "store_id", "item_id")


def perishable_fractile(policy: DataFrame, cost_share: float = 0.60, salvage_share: float = 0.15,
                        prefix: str = "FOODS") -> DataFrame:
    """Newsvendor critical ratio for perishable series from fixed cost and salvage shares of price."""
    p = F.col("unit_price")
    cost = p * F.lit(cost_share)
    salvage = p * F.lit(salvage_share)
    div = p - salvage
    pd_ = p.cast("decimal(30,12)")
    return policy.filter(F.col("item_id").startswith(prefix)).select(
        *SERIES_KEY, "unit_price",
        F.round(pd_ * F.lit(cost_share).cast("decimal(6,4)"), 2).cast("double").alias("unit_cost"),
        F.round(pd_ * F.lit(salvage_share).cast("decimal(6,4)"), 2).cast("double").alias("salvage_value"),
        F.when(div != 0, F.round((p - cost) / div, 3)).alias("critical_fractile_ratio"),
    )


def overstock_capital_by_store(status: DataFrame, holding_rate: float = 0.25) -> DataFrame:
    """Per store: overstocked series and the capital locked above ROP + EOQ, with its holding cost."""
    warn = F.col("inventory_risk_status").startswith("WARNING")
    excess = (F.col("current_stock_on_hand") - F.col("reorder_point_rop") - F.col("economic_order_quantity_eoq")) \
        * F.col("unit_price")
    agg = status.groupBy("store_id").agg(
        F.count_if(warn).alias("overstocked_skus_count"),
        F.coalesce(F.sum(F.when(warn, excess)), F.lit(0.0)).alias("_excess"))
    return agg.select("store_id", "overstocked_skus_count",
                      F.round(F.col("_excess"), 2).alias("excess_working_capital_locked_dollars"),
                      F.round(F.col("_excess") * F.lit(holding_rate), 2).alias("annual_holding_cost_savings_dollars"))


def stockout_revenue_by_store(status: DataFrame, policy: DataFrame) -> DataFrame:
    """Per store: series at stockout risk and 30 days of their demand at 95% of price."""
    j = join_series(status, policy.select(*SERIES_KEY, "avg_daily_demand"))
    crit = F.col("inventory_risk_status").startswith("CRITICAL")
    loss = F.col("avg_daily_demand") * F.lit(float(STOCKOUT_PROTECTION_DAYS)) * F.col("unit_price") \
        * F.lit(STOCKOUT_MARGIN)
    agg = j.groupBy("store_id").agg(
        F.count_if(crit).alias("stockout_risk_skus_count"),
        F.coalesce(F.sum(F.when(crit, loss)), F.lit(0.0)).alias("_loss"))
    return agg.select("store_id", "stockout_risk_skus_count",
                      F.round(F.col("_loss"), 2).alias("potential_lost_revenue_prevented_dollars"))


def store_scorecard(status: DataFrame, policy: DataFrame, holding_rate: float = 0.25) -> DataFrame:
    """Inventory health per store, worst store first."""
    st = F.col("inventory_risk_status")
    counts = status.groupBy("store_id").agg(
        F.count("*").alias("total_monitored_skus"),
        F.count_if(st.startswith("OPTIMAL")).alias("optimal_skus"),
        F.count_if(st.startswith("CRITICAL")).alias("critical_stockout_skus"),
        F.count_if(st.startswith("WARNING")).alias("overstocked_skus"))
    loss = stockout_revenue_by_store(status, policy).select(
        "store_id", F.col("potential_lost_revenue_prevented_dollars").alias("prevented_stockout_loss_usd"))
    save = overstock_capital_by_store(status, holding_rate).select(
        "store_id", F.col("annual_holding_cost_savings_dollars").alias("overstock_holding_savings_usd"))
    out = counts.join(loss, "store_id", "left").join(save, "store_id", "left").select(
        "store_id", "total_monitored_skus", "optimal_skus", "critical_stockout_skus", "overstocked_skus",
        (F.col("optimal_skus") * 100 / F.col("total_monitored_skus")).alias("_pct"),
        "prevented_stockout_loss_usd", "overstock_holding_savings_usd")
    out = out.withColumn("inventory_health_score_pct", F.round(F.col("_pct"), 1)).drop("_pct")
    return out.select("store_id", "total_monitored_skus", "optimal_skus", "critical_stockout_skus",
                      "overstocked_skus", "inventory_health_score_pct", "prevented_stockout_loss_usd",
                      "overstock_holding_savings_usd").orderBy("inventory_health_score_pct", "store_id")


# ---------------------------------------------------------------------------------------
# Forecast policy (from reconciled forecasts)
# ---------------------------------------------------------------------------------------


def forecast_summary(reconciled: DataFrame, prices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per series: mean and spread of reconciled daily forecasts and the mean shelf price over the horizon.

    A missing spread (one forecast day) becomes half the mean. The price of a
    forecast day is the series' price of that day's week.
    """
    weeks = calendar.select("date", "wm_yr_wk")
    rows = reconciled.join(weeks, "date", "left").join(distinct_prices(prices), ["store_id", "item_id", "wm_yr_wk"], "left")
    # reconciled forecasts carry 2 decimals: moments from exact cent sums do not depend on row order,
    # so a ceiling in the policy cannot flip between runs
    c = to_cents(F.col("reconciled_sales"))
    agg = rows.groupBy(*SERIES_KEY).agg(
        F.count(c).alias("_n"), F.sum(c).alias("_s1"), F.sum(c * c).alias("_s2"),
        F.avg(F.col("sell_price").cast("decimal(20,6)")).cast("double").alias("sell_price"))
    mean = F.col("_s1").cast("double") / (F.col("_n").cast("double") * F.lit(100.0))
    std = sample_std_from_sums(F.col("_n"), F.col("_s1"), F.col("_s2")) / F.lit(100.0)
    return agg.select(*SERIES_KEY, mean.alias("pred_mean_demand"),
                      F.coalesce(std, mean * F.lit(0.5)).alias("pred_std_demand"), "sell_price")


POLICY_COLUMNS = [
    "store_id", "item_id", "pred_mean_demand", "pred_std_demand", "sell_price", "lead_time_demand",
    "safety_stock", "reorder_point", "eoq_reorder_qty", "current_stock", "status",
    "prevented_stockout_loss_usd", "overstock_capital_locked_usd", "annual_holding_savings_usd",
]


def policy_columns(summary: DataFrame, lead_time, lead_time_std, z, holding_rate, order_cost,
                   floor_eoq: bool = True, stock_col: str = "current_stock") -> DataFrame:
    """Add the policy columns to rows carrying mean, std, price and stock; parameters may be Columns."""
    m, s, p = F.col("pred_mean_demand"), F.col("pred_std_demand"), F.col("sell_price")
    rate = col_or_lit(holding_rate)
    ltd = m * col_or_lit(lead_time)
    ss = pf.safety_stock_floored(m, s, lead_time, lead_time_std, z).cast("double")
    h = pf.holding_cost(p, rate, fallback=0.5)
    raw_eoq = F.sqrt(F.lit(2.0 * 365) * m * col_or_lit(order_cost) / h)
    eoq = F.ceil(F.greatest(raw_eoq, F.lit(1.0)) if floor_eoq else raw_eoq).cast("double")
    df = (summary.withColumn("lead_time_demand", ltd)
          .withColumn("safety_stock", ss)
          .withColumn("reorder_point", F.ceil(F.col("lead_time_demand") + F.col("safety_stock")).cast("double"))
          .withColumn("eoq_reorder_qty", eoq)
          .withColumn("current_stock", F.col(stock_col).cast("double")))
    st = pf.risk_status(F.col("current_stock"), F.col("reorder_point"), F.col("eoq_reorder_qty"))
    df = df.withColumn("status", st)
    crit = F.col("status").startswith("CRITICAL")
    warn = F.col("status").startswith("WARNING")
    locked = (F.col("current_stock") - F.col("reorder_point") - F.col("eoq_reorder_qty")) * p
    return (df.withColumn("prevented_stockout_loss_usd",
                          F.when(crit, F.lit(float(STOCKOUT_PROTECTION_DAYS * STOCKOUT_MARGIN)) * m * p)
                          .otherwise(F.lit(0.0)))
            .withColumn("overstock_capital_locked_usd", F.when(warn, locked).otherwise(F.lit(0.0)))
            .withColumn("annual_holding_savings_usd", F.when(warn, locked * rate).otherwise(F.lit(0.0))))


def inventory_policy(summary: DataFrame, stock: DataFrame, params: PolicyParams = DEFAULT_POLICY) -> DataFrame:
    """Per-series policy from forecast demand and current stock (inner join on the series key)."""
    j = join_series(summary, stock.select(*SERIES_KEY, "current_stock"))
    out = policy_columns(j, params.lead_time, params.lead_time_std, params.z, params.holding_rate,
                         params.order_cost)
    return out.select(*POLICY_COLUMNS)


def policy_scenario_sweep(summary: DataFrame, stock: DataFrame, scenarios: DataFrame) -> DataFrame:
    """The policy of every series under every planning scenario, in one job."""
    cols = ["scenario_id", "lead_time_days", "lead_time_std_days", "service_z", "holding_rate", "order_cost"]
    j = join_series(summary, stock.select(*SERIES_KEY, "current_stock"))
    expanded = j.crossJoin(F.broadcast(scenarios.select(*cols)))
    out = policy_columns(expanded, F.col("lead_time_days"), F.col("lead_time_std_days"), F.col("service_z"),
                         F.col("holding_rate"), F.col("order_cost"), floor_eoq=False)
    return out.select(F.col("scenario_id").cast("int").alias("scenario_id"), *SERIES_KEY, "safety_stock",
                      "reorder_point", "eoq_reorder_qty", "current_stock", "status",
                      "prevented_stockout_loss_usd", "overstock_capital_locked_usd")


def class_service_policy(summary: DataFrame, stock: DataFrame, abc: DataFrame,
                         params: PolicyParams = DEFAULT_POLICY) -> DataFrame:
    """The forecast policy with the safety factor set by the item's ABC class."""
    stocked = join_series(summary, stock.select(*SERIES_KEY, "current_stock"))
    j = join_series(stocked, abc.select("item_id", "abc_class"), "left", ["item_id"])
    z = F.lit(params.z)
    for cls, val in CLASS_SERVICE_Z.items():
        z = F.when(F.col("abc_class") == cls, F.lit(val)).otherwise(z)
    j = j.withColumn("service_z", z)
    out = policy_columns(j, params.lead_time, params.lead_time_std, F.col("service_z"), params.holding_rate,
                         params.order_cost)
    return out.select(*SERIES_KEY, "abc_class", "service_z", "safety_stock", "reorder_point", "eoq_reorder_qty",
                      "status")


def newsvendor_fractile(summary: DataFrame, series_attrs: DataFrame) -> DataFrame:
    """Critical fractile of every food series from its department's cost and salvage shares of price."""
    shares = summary.sparkSession.createDataFrame(
        [(d, c, s) for d, (c, s) in NEWSVENDOR_SHARES.items()], "dept_id string, cost_share double, salvage_share double")
    j = join_series(summary, series_attrs.select(*SERIES_KEY, "dept_id")).join(F.broadcast(shares), "dept_id", "inner")
    p = F.col("sell_price")
    cost = p * F.col("cost_share")
    salvage = p * F.col("salvage_share")
    div = p - salvage
    ratio = F.when(div > 0, F.round((p - cost) / div, 4)).otherwise(F.lit(0.5))
    return j.select(*SERIES_KEY, "dept_id", "sell_price", cost.alias("unit_cost"),
                    salvage.alias("salvage_value"), ratio.alias("critical_fractile"))


def newsvendor_quantity(fractiles: DataFrame, summary: DataFrame) -> DataFrame:
    """Single-period order quantity: mean + z(critical fractile) x std, z the standard normal quantile."""
    j = join_series(fractiles.select(*SERIES_KEY, "critical_fractile"),
                    summary.select(*SERIES_KEY, "pred_mean_demand", "pred_std_demand"))
    z = F.when((F.col("critical_fractile") > 0) & (F.col("critical_fractile") < 1),
               normal_quantile(F.col("critical_fractile")))
    return j.select(*SERIES_KEY, "critical_fractile", z.alias("z_value"),
                    (F.col("pred_mean_demand") + z * F.col("pred_std_demand")).alias("newsvendor_qty"))


def normal_quantile(p: Column) -> Column:
    """Standard normal quantile as a JVM expression.

    Acklam's rational approximation (relative error below 1.2e-9), evaluated
    inside whole-stage code generation instead of a Python function per row.
    """
    a = [-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02,
         1.383577518672690e+02, -3.066479806614716e+01, 2.506628277459239e+00]
    b = [-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02,
         6.680131188771972e+01, -1.328068155288572e+01]
    c = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00,
         -2.549732539343734e+00, 4.374664141464968e+00, 2.938163982698783e+00]
    d = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00, 3.754408661907416e+00]
    p_low = 0.02425

    def poly(coefs, x):
        acc = F.lit(coefs[0])
        for k in coefs[1:]:
            acc = acc * x + F.lit(k)
        return acc

    q_lo = F.sqrt(F.lit(-2.0) * F.log(p))
    lo = poly(c, q_lo) / (poly(d, q_lo) * q_lo + F.lit(1.0))
    q_hi = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - p))
    hi = -poly(c, q_hi) / (poly(d, q_hi) * q_hi + F.lit(1.0))
    q = p - F.lit(0.5)
    r = q * q
    mid = poly(a, r) * q / (poly(b, r) * r + F.lit(1.0))
    return F.when(p < p_low, lo).when(p > 1 - p_low, hi).otherwise(mid)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the historical policy chain, composed with the
# master panel CTEs; used by tests.
# ---------------------------------------------------------------------------------------

CURRENT_STOCK_CTES = """
stock AS (
  SELECT store_id, item_id, on_hand AS current_stock, counted_at, count_id FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY store_id, item_id ORDER BY counted_at DESC, count_id DESC) AS rn
    FROM stock_counts WHERE on_hand IS NOT NULL) WHERE rn = 1
)"""

CURRENT_STOCK_SQL = f"WITH {CURRENT_STOCK_CTES} SELECT * FROM stock"

HISTORICAL_POLICY_CTES = """
moments AS (
  SELECT store_id, item_id, AVG(sales) AS m, STDDEV_SAMP(sales) AS s,
         SUM(CAST(sales AS BIGINT)) AS s1, COUNT(*) AS n
  FROM master GROUP BY store_id, item_id
),
unit_prices AS (
  SELECT store_id, item_id, CAST(AVG(CAST(sell_price AS DECIMAL(20, 6))) AS DOUBLE) AS unit_price,
         SUM(CAST(ROUND(sell_price * 100) AS BIGINT)) AS pc, COUNT(sell_price) AS pn
  FROM (SELECT DISTINCT store_id, item_id, wm_yr_wk, sell_price FROM sell_prices)
  GROUP BY store_id, item_id
),
safety AS (
  SELECT store_id, item_id,
         ROUND(CAST(s1 AS DECIMAL(38, 6)) / n, 3) AS avg_daily_demand_dec,
         ROUND(s, 3) AS std_daily_demand,
         ROUND(CAST(s1 * 7 AS DECIMAL(38, 6)) / n, 2) AS ltd_dec,
         CAST(CEIL(1.65::DOUBLE * SQRT(7 * s * s + m * m * 2.25)) AS BIGINT) AS safety_stock_units
  FROM moments
),
hist_policy AS (
  SELECT s.store_id, s.item_id, CAST(avg_daily_demand_dec AS DOUBLE) AS avg_daily_demand, std_daily_demand,
         CAST(ltd_dec AS DOUBLE) AS lead_time_demand, safety_stock_units,
         CAST(CEIL(CAST(ltd_dec AS DOUBLE) + safety_stock_units) AS BIGINT) AS reorder_point_rop,
         ROUND(CAST(avg_daily_demand_dec AS DOUBLE) * 365, 1) AS annual_demand_d,
         COALESCE(u.unit_price, 2.0) AS unit_price,
         ROUND(COALESCE(u.unit_price, 2.0) * 0.25, 3) AS annual_holding_cost_h,
         CASE WHEN COALESCE(u.unit_price, 2.0) * 0.25 > 0 THEN
           CAST(CEIL(SQRT(2 * CAST(avg_daily_demand_dec AS DOUBLE) * 365 * 15
                          / (COALESCE(u.unit_price, 2.0) * 0.25))) AS BIGINT) END AS economic_order_quantity_eoq
  FROM safety s LEFT JOIN unit_prices u ON s.store_id = u.store_id AND s.item_id = u.item_id
),
status AS (
  SELECT p.store_id, p.item_id, p.reorder_point_rop, p.economic_order_quantity_eoq, p.unit_price,
         k.current_stock AS current_stock_on_hand,
         CASE WHEN k.current_stock <= p.reorder_point_rop THEN 'CRITICAL: Stockout Risk (Order Now)'
              WHEN k.current_stock > p.reorder_point_rop + 2.5 * p.economic_order_quantity_eoq
                THEN 'WARNING: Overstocked (Discount/Stop Order)'
              ELSE 'OPTIMAL: Balanced Inventory' END AS inventory_risk_status
  FROM hist_policy p JOIN stock k ON p.store_id = k.store_id AND p.item_id = k.item_id
)"""

REORDER_NOW_SELECT = """
SELECT s.store_id, s.item_id, s.current_stock_on_hand, s.reorder_point_rop,
       s.economic_order_quantity_eoq AS recommended_order_qty, s.unit_price,
       CASE WHEN u.pn > 0 THEN ROUND(s.economic_order_quantity_eoq * u.pc / u.pn) / 100.0
            ELSE ROUND(s.economic_order_quantity_eoq * 200.0) / 100.0 END AS estimated_po_cost_dollars
FROM status s LEFT JOIN unit_prices u ON s.store_id = u.store_id AND s.item_id = u.item_id
WHERE s.inventory_risk_status LIKE 'CRITICAL%'
ORDER BY estimated_po_cost_dollars DESC NULLS LAST, s.store_id, s.item_id"""

PERISHABLE_FRACTILE_SELECT = """
SELECT store_id, item_id, unit_price,
       CAST(ROUND(CAST(unit_price AS DECIMAL(30, 12)) * 0.60, 2) AS DOUBLE) AS unit_cost,
       CAST(ROUND(CAST(unit_price AS DECIMAL(30, 12)) * 0.15, 2) AS DOUBLE) AS salvage_value,
       CASE WHEN unit_price - unit_price * 0.15 <> 0
            THEN ROUND((unit_price - unit_price * 0.60) / (unit_price - unit_price * 0.15), 3) END
         AS critical_fractile_ratio
FROM hist_policy WHERE item_id LIKE 'FOODS%'"""

OVERSTOCK_CAPITAL_SELECT = """
SELECT store_id, COUNT(*) FILTER (WHERE inventory_risk_status LIKE 'WARNING%') AS overstocked_skus_count,
       ROUND(COALESCE(SUM(CASE WHEN inventory_risk_status LIKE 'WARNING%' THEN
         (current_stock_on_hand - reorder_point_rop - economic_order_quantity_eoq) * unit_price END), 0), 2)
         AS excess_working_capital_locked_dollars,
       ROUND(COALESCE(SUM(CASE WHEN inventory_risk_status LIKE 'WARNING%' THEN
         (current_stock_on_hand - reorder_point_rop - economic_order_quantity_eoq) * unit_price END), 0) * 0.25, 2)
         AS annual_holding_cost_savings_dollars
FROM status GROUP BY store_id"""

STOCKOUT_REVENUE_SELECT = """
SELECT s.store_id, COUNT(*) FILTER (WHERE s.inventory_risk_status LIKE 'CRITICAL%') AS stockout_risk_skus_count,
       ROUND(COALESCE(SUM(CASE WHEN s.inventory_risk_status LIKE 'CRITICAL%' THEN
         p.avg_daily_demand * 30 * s.unit_price * 0.95 END), 0), 2) AS potential_lost_revenue_prevented_dollars
FROM status s JOIN hist_policy p ON s.store_id = p.store_id AND s.item_id = p.item_id
GROUP BY s.store_id"""

# Composed after the live forecast CTEs (reconcile.LIVE_FORECAST_CTES) and CURRENT_STOCK_CTES.
FORECAST_POLICY_CTES = """
fsum AS (
  SELECT store_id, item_id, s1 / (n * 100.0) AS pred_mean_demand,
         COALESCE(CASE WHEN n >= 2 THEN SQRT(GREATEST(CAST(n * s2 - s1 * s1 AS DOUBLE) / (n * (n - 1.0)), 0.0))
                       / 100.0 END, s1 / (n * 100.0) * 0.5) AS pred_std_demand, sell_price
  FROM (
  SELECT r.store_id, r.item_id, COUNT(*) AS n, CAST(SUM(CAST(ROUND(r.reconciled_sales * 100) AS BIGINT)) AS HUGEINT) AS s1,
         CAST(SUM(CAST(ROUND(r.reconciled_sales * 100) AS BIGINT) * CAST(ROUND(r.reconciled_sales * 100) AS BIGINT))
              AS HUGEINT) AS s2,
         CAST(AVG(CAST(p.sell_price AS DECIMAL(20, 6))) AS DOUBLE) AS sell_price
  FROM rec r LEFT JOIN calendar c ON r.date = c.date
  LEFT JOIN (SELECT DISTINCT store_id, item_id, wm_yr_wk, sell_price FROM sell_prices) p
    ON p.store_id = r.store_id AND p.item_id = r.item_id AND p.wm_yr_wk = c.wm_yr_wk
  GROUP BY r.store_id, r.item_id)
),
pol0 AS (
  SELECT f.*, f.pred_mean_demand * 7.0 AS lead_time_demand,
         CAST(CEIL(1.65 * SQRT(GREATEST(7.0 * f.pred_std_demand * f.pred_std_demand
                                        + f.pred_mean_demand * f.pred_mean_demand * 1.5 * 1.5, 0.0))) AS DOUBLE)
           AS safety_stock,
         CASE WHEN f.sell_price * 0.25 IS NULL OR f.sell_price * 0.25 <= 0 THEN 0.5 ELSE f.sell_price * 0.25 END AS h,
         CAST(k.current_stock AS DOUBLE) AS current_stock
  FROM fsum f JOIN stock k ON f.store_id = k.store_id AND f.item_id = k.item_id
),
pol1 AS (
  SELECT *, CAST(CEIL(lead_time_demand + safety_stock) AS DOUBLE) AS reorder_point,
         CAST(CEIL(GREATEST(SQRT(730.0 * pred_mean_demand * 15.0 / h), 1.0)) AS DOUBLE) AS eoq_reorder_qty
  FROM pol0
),
pol2 AS (
  SELECT *, CASE WHEN current_stock <= reorder_point THEN 'CRITICAL: Stockout Risk (Order Now)'
                 WHEN current_stock > reorder_point + 2.5 * eoq_reorder_qty
                   THEN 'WARNING: Overstocked (Discount/Stop Order)'
                 ELSE 'OPTIMAL: Balanced Inventory' END AS status
  FROM pol1
),
policy AS (
  SELECT store_id, item_id, pred_mean_demand, pred_std_demand, sell_price, lead_time_demand, safety_stock,
         reorder_point, eoq_reorder_qty, current_stock, status,
         CASE WHEN status LIKE 'CRITICAL%' THEN 28.5 * pred_mean_demand * sell_price ELSE 0.0 END
           AS prevented_stockout_loss_usd,
         CASE WHEN status LIKE 'WARNING%' THEN (current_stock - reorder_point - eoq_reorder_qty) * sell_price
              ELSE 0.0 END AS overstock_capital_locked_usd,
         CASE WHEN status LIKE 'WARNING%' THEN (current_stock - reorder_point - eoq_reorder_qty) * sell_price * 0.25
              ELSE 0.0 END AS annual_holding_savings_usd
  FROM pol2
)"""

STOCK_RATIO_ZONES_SELECT = """
SELECT CASE WHEN current_stock <= reorder_point THEN 'critical'
            WHEN current_stock > 2.5 * reorder_point THEN 'overstocked' ELSE 'optimal' END AS zone,
       COUNT(*) AS series_count
FROM policy GROUP BY 1"""

CRITICAL_ALERTS_SELECT = """
SELECT store_id, item_id, current_stock, reorder_point, eoq_reorder_qty, prevented_stockout_loss_usd, status
FROM policy WHERE status LIKE 'CRITICAL%' ORDER BY prevented_stockout_loss_usd DESC, store_id, item_id"""
