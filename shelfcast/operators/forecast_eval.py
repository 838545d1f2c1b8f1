"""Forecast inputs and accuracy: forecast runs, WAPE, RMSSE and related scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numeric import div_round, to_cents


def forecast_run(forecasts: DataFrame, run_id: str, drop_null: bool = True) -> DataFrame:
    """Rows of one forecast run, one per (store_id, item_id, date); repeated rows are copies."""
    rows = forecasts.filter(F.col("run_id") == run_id)
    if drop_null:
        rows = rows.filter(F.col("predicted_sales").isNotNull())
    return rows.dropDuplicates(["store_id", "item_id", "date"]).select(
        "store_id", "item_id", "date", "predicted_sales")


def evaluation_rows(master: DataFrame, forecast: DataFrame, cutoff: str) -> DataFrame:
    """Panel rows from the cutoff on, inner-joined to the forecast of the same series and date."""
    return master.filter(F.col("date") >= F.lit(cutoff).cast("date")).join(
        forecast, ["store_id", "item_id", "date"], "inner")


def wape_comparison(evaluation: DataFrame) -> DataFrame:
    """Per department: WAPE of the forecast against a store-department mean baseline (rounded to 0.1)."""
    s = F.col("sales").cast("long")
    base = evaluation.groupBy("store_id", "dept_id").agg(
        div_round(F.sum(s), F.count("*"), 1).alias("baseline"))
    j = evaluation.join(base, ["store_id", "dept_id"], "inner")
    agg = j.groupBy("dept_id").agg(
        F.sum(s).alias("total_actual_units"),
        F.sum(F.abs(F.col("sales") - F.col("predicted_sales"))).alias("_fe"),
        F.sum(F.abs(F.col("sales") - F.col("baseline"))).alias("_be"))
    tot = F.col("total_actual_units")
    return agg.select("dept_id", "total_actual_units",
                      F.when(tot != 0, F.round(F.col("_fe") * 100 / tot, 2)).alias("forecast_wape_pct"),
                      F.when(tot != 0, F.round(F.col("_be") * 100 / tot, 2)).alias("baseline_wape_pct"))


def history_scale(master: DataFrame, cutoff: str) -> DataFrame:
    """Per series: mean squared first difference of its panel rows before the cutoff, and their count."""
    hist = master.filter(F.col("date") < F.lit(cutoff).cast("date"))
    w = Window.partitionBy("store_id", "item_id").orderBy("date")
    s = F.col("sales").cast("long")
    d = hist.select("store_id", "item_id", (s - F.lag(s).over(w)).alias("_d"))
    return d.groupBy("store_id", "item_id").agg(
        F.count("*").alias("history_rows"),
        (F.sum(F.col("_d") * F.col("_d")) / F.count("_d")).alias("scale"))


def store_rmsse(master: DataFrame, evaluation: DataFrame, cutoff: str) -> DataFrame:
    """Per store: mean RMSSE of the forecast over series with a positive history scale."""
    mse = evaluation.groupBy("store_id", "item_id").agg(
        F.avg((F.col("sales") - F.col("predicted_sales")) ** 2).alias("mse"))
    j = mse.join(history_scale(master, cutoff), ["store_id", "item_id"], "inner").filter(F.col("scale") > 0)
    return j.groupBy("store_id").agg(F.count("*").alias("evaluated_skus"),
                                     F.round(F.avg(F.sqrt(F.col("mse") / F.col("scale"))), 4).alias("mean_rmsse_score"))


def series_rmsse(master: DataFrame, evaluation: DataFrame, cutoff: str) -> DataFrame:
    """RMSSE per series; plain RMSE when the history has under 2 rows or a zero scale."""
    mse = evaluation.groupBy("store_id", "item_id").agg(
        F.avg((F.col("sales") - F.col("predicted_sales")) ** 2).alias("mse"))
    j = mse.join(history_scale(master, cutoff), ["store_id", "item_id"], "left")
    flat = F.col("history_rows").isNull() | (F.col("history_rows") < 2) | F.col("scale").isNull() | (F.col("scale") == 0)
    return j.select("store_id", "item_id",
                    F.when(flat, F.sqrt("mse")).otherwise(F.sqrt(F.col("mse") / F.col("scale"))).alias("rmsse"))


def forecast_metrics(evaluation: DataFrame, by: str = "dept_id") -> DataFrame:
    """MAE, RMSE, WAPE and SMAPE of clipped forecasts per group, plus WAPE of the raw forecasts."""
    y = F.col("sales").cast("double")
    p = F.when(F.col("predicted_sales") < 0, F.lit(0.0)).otherwise(F.col("predicted_sales"))
    err = F.abs(y - p)
    den = (F.abs(y) + p) / 2
    sm = F.when(den == 0, F.lit(0.0)).otherwise(F.lit(100.0) * err / den)
    agg = evaluation.groupBy(by).agg(
        F.avg(err).alias("_mae"), F.avg(err * err).alias("_mse"), F.sum(err).alias("_ae"), F.sum(y).alias("_y"),
        F.avg(sm).alias("_sm"), F.sum(F.abs(y - F.col("predicted_sales"))).alias("_rae"))
    wape = F.when(F.col("_y") <= 0, F.lit(0.0)).otherwise(F.col("_ae") * 100 / F.col("_y"))
    raw = F.when(F.col("_y") <= 0, F.lit(0.0)).otherwise(F.col("_rae") * 100 / F.col("_y"))
    return agg.select(by, F.round("_mae", 4).alias("mae"), F.round(F.sqrt("_mse"), 4).alias("rmse"),
                      F.round(wape, 2).alias("wape_pct"), F.round("_sm", 2).alias("smape_pct"),
                      F.round(raw, 2).alias("raw_wape_pct"))


def _node_frames(daily_series: DataFrame) -> DataFrame:
    """Daily (s, p, c) per node of all eight levels, each level aggregated from the one below.

    Series rows are reduced to store-department rows once; the coarser levels
    are sums of those, so no level multiplies the panel rows.
    """
    v = [F.sum("s").alias("s"), F.sum("p").alias("p"), F.sum("c").alias("c")]
    series = daily_series.select(F.lit("series").alias("level"), F.concat_ws("|", "store_id", "item_id").alias("node"),
                                 "date", "s", "p", "c")
    item = daily_series.groupBy("item_id", "date").agg(*v).select(F.lit("item").alias("level"),
                                                                    F.col("item_id").alias("node"), "date", "s", "p", "c")
    sd = daily_series.groupBy("state_id", "store_id", "cat_id", "dept_id", "date").agg(*v)
    out = [series, item,
           sd.select(F.lit("store_dept").alias("level"), F.concat_ws("|", "store_id", "dept_id").alias("node"),
                     "date", "s", "p", "c")]
    for level, key in (("store", "store_id"), ("state", "state_id"), ("cat", "cat_id"), ("dept", "dept_id")):
        out.append(sd.groupBy(key, "date").agg(*v).select(F.lit(level).alias("level"), F.col(key).alias("node"),
                                                          "date", "s", "p", "c"))
    out.append(sd.groupBy("date").agg(*v).select(F.lit("total").alias("level"), F.lit("all").alias("node"),
                                                 "date", "s", "p", "c"))
    frame = out[0]
    for o in out[1:]:
        frame = frame.unionByName(o)
    return frame


def wrmsse(master: DataFrame, forecast: DataFrame, cutoff: str, horizon: int = 28) -> DataFrame:
    """Revenue-weighted RMSSE per hierarchy level and the mean over levels ('all').

    Per node: the scale is the mean squared day-to-day change of its sales
    before the cutoff, from its first selling day; the error is over the
    ``horizon`` days from the cutoff; the weight is its revenue over the
    ``horizon`` days before the cutoff within its level. Nodes with a zero
    scale are left out.
    """
    cut = F.lit(cutoff).cast("date")
    end = F.date_add(cut, horizon)
    series = ["store_id", "item_id", "state_id", "cat_id", "dept_id"]
    sold = master.filter(F.col("date") < end).select(
        *series, "date", F.col("sales").cast("long").alias("s"), F.lit(0.0).alias("p"),
        to_cents(F.col("daily_revenue")).alias("c"))
    # forecasts count on their own: a day may have one without a sales record
    foreseen = forecast.filter((F.col("date") >= cut) & (F.col("date") < end)).join(
        master.select(*series).distinct(), ["store_id", "item_id"]).select(
        *series, "date", F.lit(0).cast("long").alias("s"), F.coalesce("predicted_sales", F.lit(0.0)).alias("p"),
        F.lit(0).cast(sold.schema["c"].dataType).alias("c"))
    daily_series = sold.unionByName(foreseen).groupBy(*series, "date").agg(
        F.sum("s").alias("s"), F.sum("p").alias("p"), F.sum("c").alias("c"))
    # the node table feeds three aggregates; a reliable checkpoint (to the shared
    # checkpoint folder) materialises it once and cuts the eight-way lineage
    daily = _node_frames(daily_series.checkpoint(eager=True)).checkpoint(eager=True)
    key = ["level", "node"]
    hist = daily.filter(F.col("date") < cut)
    w = Window.partitionBy(*key).orderBy("date")
    started = hist.withColumn("_first", F.min(F.when(F.col("s") > 0, F.col("date"))).over(
        Window.partitionBy(*key))).filter(F.col("date") >= F.col("_first"))
    diffs = started.select(*key, (F.col("s") - F.lag("s").over(w)).alias("_d"))
    scale = diffs.groupBy(*key).agg((F.sum(F.col("_d") * F.col("_d")) / F.count("_d")).alias("scale"))
    ev = daily.filter(F.col("date") >= cut).groupBy(*key).agg(F.avg((F.col("s") - F.col("p")) ** 2).alias("mse"))
    rev = hist.filter(F.col("date") >= F.date_sub(cut, horizon)).groupBy(*key).agg(F.sum("c").alias("rev"))
    j = scale.filter(F.col("scale") > 0).join(ev, key, "inner").join(rev, key, "left").fillna(0, ["rev"])
    lv = j.groupBy("level").agg(F.sum(F.col("rev")).alias("_lrev"))
    per = j.join(lv, "level").select("level", (F.when(F.col("_lrev") != 0, F.col("rev") / F.col("_lrev"))
                                               * F.sqrt(F.col("mse") / F.col("scale"))).alias("_wr"))
    levels = per.groupBy("level").agg(F.sum("_wr").alias("wrmsse"))
    overall = levels.agg(F.avg("wrmsse").alias("wrmsse")).select(F.lit("all").alias("level"), "wrmsse")
    return levels.unionByName(overall)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), composed after the master panel CTEs; used by tests.
# ---------------------------------------------------------------------------------------

BACKTEST_CTES = """
bt AS (SELECT DISTINCT store_id, item_id, date, predicted_sales FROM forecasts
       WHERE run_id = 'fc_20240126_bt' AND predicted_sales IS NOT NULL),
ev AS (SELECT m.*, b.predicted_sales FROM master m
       JOIN bt b ON m.store_id = b.store_id AND m.item_id = b.item_id AND m.date = b.date
       WHERE m.date >= DATE '2023-12-30'),
scale AS (
  SELECT store_id, item_id, COUNT(*) AS history_rows, AVG(d * d) AS scale FROM (
    SELECT store_id, item_id,
           CAST(sales AS BIGINT) - LAG(CAST(sales AS BIGINT)) OVER (PARTITION BY store_id, item_id ORDER BY date) AS d
    FROM master WHERE date < DATE '2023-12-30') GROUP BY store_id, item_id
)"""

WAPE_COMPARISON_SELECT = """
SELECT dept_id, SUM(sales) AS total_actual_units,
       CASE WHEN SUM(sales) <> 0 THEN ROUND(100.0 * SUM(ABS(sales - predicted_sales)) / SUM(sales), 2) END
         AS forecast_wape_pct,
       CASE WHEN SUM(sales) <> 0 THEN ROUND(100.0 * SUM(ABS(sales - baseline)) / SUM(sales), 2) END
         AS baseline_wape_pct
FROM (SELECT *, ROUND(AVG(sales) OVER (PARTITION BY store_id, dept_id), 1) AS baseline FROM ev)
GROUP BY dept_id"""

STORE_RMSSE_SELECT = """
SELECT e.store_id, COUNT(*) AS evaluated_skus, ROUND(AVG(SQRT(e.mse / s.scale)), 4) AS mean_rmsse_score
FROM (SELECT store_id, item_id, AVG((sales - predicted_sales) ^ 2) AS mse FROM ev GROUP BY store_id, item_id) e
JOIN scale s ON e.store_id = s.store_id AND e.item_id = s.item_id
WHERE s.scale > 0 GROUP BY e.store_id"""

SERIES_RMSSE_SELECT = """
SELECT e.store_id, e.item_id,
       CASE WHEN s.history_rows IS NULL OR s.history_rows < 2 OR s.scale IS NULL OR s.scale = 0 THEN SQRT(e.mse)
            ELSE SQRT(e.mse / s.scale) END AS rmsse
FROM (SELECT store_id, item_id, AVG((sales - predicted_sales) ^ 2) AS mse FROM ev GROUP BY store_id, item_id) e
LEFT JOIN scale s ON e.store_id = s.store_id AND e.item_id = s.item_id"""

FORECAST_METRICS_SELECT = """
SELECT dept_id, ROUND(AVG(ABS(sales - p)), 4) AS mae, ROUND(SQRT(AVG((sales - p) ^ 2)), 4) AS rmse,
       CASE WHEN SUM(sales) <= 0 THEN 0.0 ELSE ROUND(100.0 * SUM(ABS(sales - p)) / SUM(sales), 2) END AS wape_pct,
       ROUND(AVG(CASE WHEN (ABS(sales) + p) = 0 THEN 0.0 ELSE 100.0 * ABS(sales - p) / ((ABS(sales) + p) / 2) END), 2)
         AS smape_pct,
       CASE WHEN SUM(sales) <= 0 THEN 0.0
            ELSE ROUND(100.0 * SUM(ABS(sales - predicted_sales)) / SUM(sales), 2) END AS raw_wape_pct
FROM (SELECT *, GREATEST(predicted_sales, 0.0) AS p FROM ev) GROUP BY dept_id"""
