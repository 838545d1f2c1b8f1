"""Policy reports, baselines and chart-ready series.

Reports read the per-series policy table (one row per series), so they are
small aggregates; the baselines read the panel through per-series windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.panel import join_series
from shelfcast.sources.tables import SERIES_KEY


def network_kpis(policy: DataFrame) -> DataFrame:
    """One row of headline figures over all policy rows."""
    crit = F.col("status").startswith("CRITICAL")
    agg = policy.agg(F.count("*").alias("total_skus"), F.count_if(crit).alias("critical_count"),
                     F.sum("prevented_stockout_loss_usd").alias("total_prevented_loss_usd"),
                     F.sum("overstock_capital_locked_usd").alias("total_overstock_capital_usd"))
    return agg.select("total_skus", "critical_count",
                      F.when(F.col("total_skus") > 0, F.col("critical_count") * 100.0 / F.col("total_skus"))
                      .alias("critical_share_pct"),
                      "total_prevented_loss_usd", "total_overstock_capital_usd")


def critical_alerts(policy: DataFrame) -> DataFrame:
    """All CRITICAL series, largest protected revenue first."""
    return policy.filter(F.col("status").startswith("CRITICAL")).select(
        "store_id", "item_id", "current_stock", "reorder_point", "eoq_reorder_qty",
        "prevented_stockout_loss_usd", "status").orderBy(
        F.col("prevented_stockout_loss_usd").desc(), "store_id", "item_id")


def status_by_department(policy: DataFrame, attrs: DataFrame) -> DataFrame:
    """Series count per department and status word, zero-filled (a pivot with fixed values)."""
    j = join_series(policy, attrs.select(*SERIES_KEY, "dept_id"))
    word = F.split(F.col("status"), ":").getItem(0)
    piv = j.withColumn("_w", word).groupBy("dept_id").pivot("_w", ["CRITICAL", "OPTIMAL", "WARNING"]).count()
    return piv.select("dept_id", *[F.coalesce(F.col(w), F.lit(0)).cast("long").alias(f"{w.lower()}_count")
                                   for w in ["CRITICAL", "OPTIMAL", "WARNING"]])


def item_policy_lookup(policy: DataFrame) -> DataFrame:
    """One representative policy row per item: that of its smallest store_id."""
    cols = ["store_id", "sell_price", "pred_mean_demand", "pred_std_demand", "current_stock", "safety_stock",
            "reorder_point", "eoq_reorder_qty", "status"]
    first = policy.groupBy("item_id").agg(F.min(F.struct(*cols)).alias("_r"))
    return first.select("item_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def status_distribution(policy: DataFrame) -> DataFrame:
    """Series count, share and money totals per status."""
    agg = policy.groupBy("status").agg(F.count("*").alias("series_count"),
                                       F.sum("prevented_stockout_loss_usd").alias("prevented_loss_usd"),
                                       F.sum("overstock_capital_locked_usd").alias("overstock_capital_usd"))
    total = F.sum("series_count").over(Window.partitionBy())
    return agg.select("status", "series_count", (F.col("series_count") * 100.0 / total).alias("share_pct"),
                      "prevented_loss_usd", "overstock_capital_usd")


def stock_ratio_zones(policy: DataFrame, ceiling: float = 2.5) -> DataFrame:
    """Series per stock zone relative to the reorder point."""
    s, r = F.col("current_stock"), F.col("reorder_point")
    zone = F.when(s <= r, F.lit("critical")).when(s > F.lit(ceiling) * r, F.lit("overstocked")).otherwise(
        F.lit("optimal"))
    return policy.groupBy(zone.alias("zone")).agg(F.count("*").alias("series_count"))


def moving_average_baseline(master: DataFrame, window: int = 7, shift: int = 0, floor: float = 0.5) -> DataFrame:
    """Trailing mean of sales over ``window`` rows (moved back by ``shift``), floored at ``floor``."""
    w = Window.partitionBy(*SERIES_KEY).orderBy("date").rowsBetween(-(window - 1) - shift, -shift)
    m = F.avg(F.col("sales").cast("double")).over(w)
    return master.select("store_id", "item_id", "date", "sales",
                         F.when(m.isNull(), F.lit(None)).when(m < floor, F.lit(floor)).otherwise(m)
                         .alias("ma_baseline"))


def prediction_band(forecast: DataFrame, z: float = 1.96) -> DataFrame:
    """Approximate 95% band p +/- z sqrt(p + 1) around each forecast, lower bound floored at 0."""
    p = F.col("predicted_sales")
    half = F.lit(z) * F.sqrt(p + 1)
    ok = (p + 1) >= 0
    lower = F.when(ok, F.when(p - half < 0, F.lit(0.0)).otherwise(p - half))
    return forecast.select("store_id", "item_id", "date", "predicted_sales", lower.alias("lower"),
                           F.when(ok, p + half).alias("upper"))


def sales_forecast_trend(master: DataFrame, forecast: DataFrame, band: float = 0.10) -> DataFrame:
    """Chain-wide daily units: history, then forecast days after it with a +/- band."""
    hist = master.groupBy("date").agg(F.sum(F.col("sales").cast("long")).cast("double").alias("units"))
    last = master.agg(F.max("date").alias("_last"))
    fc = forecast.join(F.broadcast(last), F.col("date") > F.col("_last"), "inner") \
        .groupBy("date").agg(F.sum("predicted_sales").alias("units"))
    h = hist.select("date", F.lit("history").alias("kind"), "units", F.lit(None).cast("double").alias("lower"),
                    F.lit(None).cast("double").alias("upper"))
    f = fc.select("date", F.lit("forecast").alias("kind"), "units", (F.col("units") * (1 - band)).alias("lower"),
                  (F.col("units") * (1 + band)).alias("upper"))
    return h.unionByName(f)


def baseline_forecasts(master: DataFrame, smoothed: DataFrame, horizon: int = 28) -> DataFrame:
    """Naive (last value) and smoothed (last smoothed value) flat forecasts for the days after the history."""
    last_row = master.groupBy(*SERIES_KEY).agg(F.max(F.struct("date", "sales")).alias("_l"))
    last_ses = smoothed.groupBy(*SERIES_KEY).agg(F.max(F.struct("row_idx", "ewma_value")).alias("_e"))
    end = master.agg(F.max("date").alias("_end"))
    # the one-row history end is attached by an equi-join on a constant key
    j = last_row.join(last_ses, SERIES_KEY, "left").withColumn("_one", F.lit(1)).join(
        F.broadcast(end.withColumn("_one", F.lit(1))), "_one")
    days = F.explode(F.sequence(F.date_add("_end", 1), F.date_add("_end", horizon)))
    return j.select(*SERIES_KEY, days.alias("date"), F.col("_l.sales").cast("double").alias("naive_forecast"),
                    F.col("_e.ewma_value").alias("ses_forecast"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect); composed after the live forecast CTEs or the master panel.
# ---------------------------------------------------------------------------------------

PREDICTION_BAND_SELECT = """
SELECT store_id, item_id, date, predicted_sales,
       CASE WHEN predicted_sales + 1 >= 0 THEN GREATEST(0.0, predicted_sales - 1.96 * SQRT(predicted_sales + 1)) END
         AS lower,
       CASE WHEN predicted_sales + 1 >= 0 THEN predicted_sales + 1.96 * SQRT(predicted_sales + 1) END AS upper
FROM fc"""

MOVING_AVERAGE_BASELINE_SELECT = """
SELECT store_id, item_id, date, sales,
       GREATEST(0.5, AVG(sales) OVER (PARTITION BY store_id, item_id ORDER BY date
                                      ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)) AS ma_baseline
FROM master"""

SALES_FORECAST_TREND_SELECT = """
SELECT date, 'history' AS kind, CAST(SUM(sales) AS DOUBLE) AS units, CAST(NULL AS DOUBLE) AS lower,
       CAST(NULL AS DOUBLE) AS upper
FROM master GROUP BY date
UNION ALL
SELECT date, 'forecast', SUM(predicted_sales), 0.9 * SUM(predicted_sales), 1.1 * SUM(predicted_sales)
FROM fc WHERE date > (SELECT MAX(date) FROM master) GROUP BY date"""

# Composed after the forecast policy CTEs (inventory.FORECAST_POLICY_CTES).
NETWORK_KPIS_SELECT = """
SELECT COUNT(*) AS total_skus, COUNT(*) FILTER (WHERE status LIKE 'CRITICAL%') AS critical_count,
       CASE WHEN COUNT(*) > 0 THEN COUNT(*) FILTER (WHERE status LIKE 'CRITICAL%') * 100.0 / COUNT(*) END
         AS critical_share_pct,
       SUM(prevented_stockout_loss_usd) AS total_prevented_loss_usd,
       SUM(overstock_capital_locked_usd) AS total_overstock_capital_usd
FROM policy"""

STATUS_DISTRIBUTION_SELECT = """
SELECT status, COUNT(*) AS series_count, COUNT(*) * 100.0 / SUM(COUNT(*)) OVER () AS share_pct,
       SUM(prevented_stockout_loss_usd) AS prevented_loss_usd, SUM(overstock_capital_locked_usd) AS overstock_capital_usd
FROM policy GROUP BY status"""

ITEM_POLICY_LOOKUP_SELECT = """
SELECT item_id, store_id, sell_price, pred_mean_demand, pred_std_demand, current_stock, safety_stock, reorder_point,
       eoq_reorder_qty, status
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY item_id ORDER BY store_id) AS rn FROM policy) WHERE rn = 1"""

STATUS_BY_DEPARTMENT_SELECT = """
SELECT a.dept_id, COUNT(*) FILTER (WHERE p.status LIKE 'CRITICAL%') AS critical_count,
       COUNT(*) FILTER (WHERE p.status LIKE 'OPTIMAL%') AS optimal_count,
       COUNT(*) FILTER (WHERE p.status LIKE 'WARNING%') AS warning_count
FROM policy p JOIN attrs a ON p.store_id = a.store_id AND p.item_id = a.item_id GROUP BY a.dept_id"""
