"""Time-series features per series: lags, rolling statistics, smoothing, recency and encodings.

All sequential features use one window per series ordered by date. The panel
is clustered by series, so every window here runs without an exchange and
Spark evaluates stacked windows over the same ordering in one sort. Frames
count rows, not days: a dropped NULL cell shifts a lag.

Two recursions have no built-in window form: exponential smoothing rounded at
every step, and the bias-adjusted EWMA over all earlier rows. Both run per
series in grouped functions on the already-clustered rows (no extra shuffle).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.functions.numeric import div_round, div_round_small, sample_std_from_sums, sample_std_small
from shelfcast.operators.panel import with_week_values
from shelfcast.sources.tables import SERIES_KEY


def _w(order: str = "date") -> Window:
    return Window.partitionBy(*SERIES_KEY).orderBy(order)


def with_frame_sums(df: DataFrame, col: str, sizes, order: str = "date", integral: bool = True) -> DataFrame:
    """Add count, sum and sum of squares of ``col`` over the current and n-1 earlier rows, per size n.

    Sliding ROWS frames re-aggregate every frame row for every output row;
    instead running totals (an incremental frame) are differenced with the
    running totals n rows earlier: linear time, and exact on integer values.
    Adds ``_c{n}``, ``_s1{n}``, ``_s2{n}``.
    """
    run = _w(order).rowsBetween(Window.unboundedPreceding, 0)
    x = F.col(col).cast("long") if integral else F.col(col).cast("double")
    zero = F.lit(0) if integral else F.lit(0.0)
    out = df.withColumns({"_rc": F.count(x).over(run), "_r1": F.coalesce(F.sum(x).over(run), zero),
                          "_r2": F.coalesce(F.sum(x * x).over(run), zero)})
    w = _w(order)
    adds = {}
    for n in sizes:
        adds[f"_c{n}"] = F.col("_rc") - F.lag("_rc", n, 0).over(w)
        adds[f"_s1{n}"] = F.col("_r1") - F.lag("_r1", n, 0).over(w)
        adds[f"_s2{n}"] = F.col("_r2") - F.lag("_r2", n, 0).over(w)
    return out.withColumns(adds).drop("_rc", "_r1", "_r2")


def with_rolling_max(df: DataFrame, col: str, n: int, out: str, order: str = "date") -> DataFrame:
    """Max of ``col`` over the current and n-1 earlier rows, in linear time.

    Rows are cut into blocks of n per series; the frame ending at a row covers
    the tail of the previous block (a running max from that block's end, read
    n-1 rows back) and the head of its own block (a running max from its start).
    """
    w = _w(order)
    d = df.withColumn("_blk", F.floor((F.row_number().over(w) - 1) / n))
    bw = Window.partitionBy(*SERIES_KEY, "_blk")
    d = d.withColumns({
        "_pre": F.max(col).over(bw.orderBy(order).rowsBetween(Window.unboundedPreceding, 0)),
        "_suf": F.max(col).over(bw.orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, 0))})
    return d.withColumn(out, F.greatest(F.col("_pre"), F.lag("_suf", n - 1).over(w))).drop("_blk", "_pre", "_suf")


# ---------------------------------------------------------------------------------------
# History-side features (master panel)
# ---------------------------------------------------------------------------------------


def sales_lags(master: DataFrame, lags=(1, 7, 14, 28)) -> DataFrame:
    """Sales N rows earlier per series."""
    w = _w()
    return master.select("store_id", "item_id", "date", "sales",
                         *[F.lag("sales", n).over(w).alias(f"lag_{n}") for n in lags])


def with_rolling_stats(df: DataFrame, col: str, sizes=(7, 28), digits: int = 3) -> DataFrame:
    """rolling_mean_N and sample rolling_std_N of integer ``col`` (NULLs skipped), rounded exactly."""
    d = with_frame_sums(df, col, sizes)
    adds = {}
    for n in sizes:
        c, s1, s2 = F.col(f"_c{n}"), F.col(f"_s1{n}"), F.col(f"_s2{n}")
        adds[f"rolling_mean_{n}"] = F.when(c > 0, div_round_small(s1, c, digits))
        adds[f"rolling_std_{n}"] = F.round(sample_std_small(c, s1, s2), digits)
    drop = [f"_{k}{n}" for n in sizes for k in ("c", "s1", "s2")]
    return d.withColumns(adds).drop(*drop)


def rolling_stats(master: DataFrame) -> DataFrame:
    """Rolling mean and sample std of the 28-row lag over 7 and 28 rows, rounded to 3 decimals."""
    lagged = master.select("store_id", "item_id", "date", F.lag("sales", 28).over(_w()).alias("lag_28"))
    return with_rolling_stats(lagged, "lag_28").select(
        "store_id", "item_id", "date", "lag_28", "rolling_mean_7", "rolling_std_7", "rolling_mean_28", "rolling_std_28")


def _ses_rounded(pdf: pd.DataFrame) -> pd.DataFrame:
    """Exponential smoothing with alpha 0.3, rounded to 4 decimals (halves away from zero) at every step.

    The state is held in whole ten-thousandths, so each step is exact integer
    arithmetic: E_n = round((30000 s_n + 7 E_(n-1)) / 10).
    """
    pdf = pdf.sort_values("date", kind="mergesort")
    sales = pdf["sales"].to_numpy(dtype=np.int64)
    out = np.empty(len(sales), dtype=np.int64)
    e = 0
    for i, s in enumerate(sales):
        if i == 0:
            e = int(s) * 10000
        else:
            num = 30000 * int(s) + 7 * e
            q, r = divmod(abs(num), 10)
            q = q + 1 if r >= 5 else q
            e = q if num >= 0 else -q
        out[i] = e
    return pd.DataFrame({
        "store_id": pdf["store_id"].to_numpy(), "item_id": pdf["item_id"].to_numpy(),
        "row_idx": np.arange(1, len(sales) + 1, dtype=np.int32), "date": pdf["date"].to_numpy(),
        "sales": pdf["sales"].to_numpy(dtype=np.int16), "ewma_value": out / 10000.0,
    })


SES_SCHEMA = T.StructType([
    T.StructField("store_id", T.StringType()), T.StructField("item_id", T.StringType()),
    T.StructField("row_idx", T.IntegerType()), T.StructField("date", T.DateType()),
    T.StructField("sales", T.ShortType()), T.StructField("ewma_value", T.DoubleType()),
])


def exponential_smoothing(master: DataFrame) -> DataFrame:
    """Exponentially smoothed daily sales per series (alpha 0.3), rounded at every step.

    The step-wise rounding rules out a closed form, so each series is folded in
    order by a small pandas function; Spark groups the series (already clustered).
    """
    return master.select("store_id", "item_id", "date", "sales").groupBy(*SERIES_KEY).applyInPandas(
        _ses_rounded, SES_SCHEMA)


def sale_recency(master: DataFrame) -> DataFrame:
    """Days since the last selling day and since the last zero day, counting the current row."""
    w = _w().rowsBetween(Window.unboundedPreceding, 0)
    last_sale = F.max(F.when(F.col("sales") > 0, F.col("date"))).over(w)
    last_zero = F.max(F.when(F.col("sales") == 0, F.col("date"))).over(w)
    return master.select("store_id", "item_id", "date", "sales",
                         F.datediff(F.col("date"), last_sale).cast("int").alias("days_since_last_sale"),
                         F.datediff(F.col("date"), last_zero).cast("int").alias("days_since_last_zero"))


def target_encoding(master: DataFrame) -> DataFrame:
    """Mean and sample std of daily sales per (store, department, weekday)."""
    s = F.col("sales").cast("long")
    agg = master.groupBy("store_id", "dept_id", "wday").agg(
        F.count("*").alias("cell_observations"), F.sum(s).alias("s1"), F.sum(s * s).alias("s2"))
    return agg.select("store_id", "dept_id", "wday", "cell_observations",
                      div_round(F.col("s1"), F.col("cell_observations"), 4).alias("target_encoded_mean_demand"),
                      F.round(sample_std_from_sums(F.col("cell_observations"), F.col("s1"), F.col("s2")), 4)
                      .alias("target_encoded_std_demand"))


def out_of_fold_encoding(master: DataFrame) -> DataFrame:
    """Leak-free encoding: mean sales of the (store, department, weekday) cell on strictly earlier dates.

    The panel is first reduced to one row per cell and date; the expanding
    window then runs over dates of a cell (bounded by the calendar), and the
    result is joined back to the daily rows.
    """
    key = ["store_id", "dept_id", "wday"]
    daily = master.groupBy(*key, "date").agg(F.count("*").alias("n"), F.sum(F.col("sales").cast("long")).alias("s"))
    w = Window.partitionBy(*key).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    prior = daily.select(*key, "date", F.coalesce(F.sum("n").over(w), F.lit(0)).alias("oof_observations"),
                         F.sum("s").over(w).alias("_s"))
    j = master.select("store_id", "item_id", "dept_id", "wday", "date").join(prior, [*key, "date"], "inner")
    return j.select("store_id", "item_id", "date", F.col("oof_observations").cast("long").alias("oof_observations"),
                    F.when(F.col("oof_observations") > 0, F.col("_s") / F.col("oof_observations"))
                    .alias("oof_mean_demand"))


def feature_store(master: DataFrame, history: DataFrame) -> DataFrame:
    """Model-ready daily features, restricted to priced weeks after the lags are taken."""
    w = _w()
    lagged = master.select("*", F.lag("sales", 7).over(w).alias("lag_7"), F.lag("sales", 28).over(w).alias("lag_28"))
    rolled = with_rolling_stats(lagged, "lag_28")
    j = with_week_values(rolled, history, ["price_discount_pct", "is_on_sale"], priced_only=True)
    return j.select("id", "item_id", "dept_id", "cat_id", "store_id", "state_id", "date", "wday", "month",
                    "is_weekend", "active_snap_day", "sell_price", "price_discount_pct", "is_on_sale",
                    "lag_7", "lag_28", "rolling_mean_7", "rolling_std_7", "rolling_mean_28", "rolling_std_28",
                    F.col("sales").alias("target_sales"))


# ---------------------------------------------------------------------------------------
# Model-side features (enriched panel: NULL cells and prices kept)
# ---------------------------------------------------------------------------------------


def calendar_features(df: DataFrame) -> DataFrame:
    """Day of month, weekday (Monday 0), quarter, weekend and month-boundary flags from the date."""
    d = F.col("date")
    dow = ((F.dayofweek(d) + 5) % 7).cast("int")
    return df.withColumns({
        "day_of_month": F.dayofmonth(d).cast("int"),
        "day_of_week": dow,
        "quarter": F.quarter(d).cast("int"),
        "is_weekend": F.when(dow >= 5, 1).when(dow.isNotNull(), 0).cast("int"),
        "is_month_start": F.when(F.dayofmonth(d) == 1, 1).when(d.isNotNull(), 0).cast("int"),
        "is_month_end": F.when(d == F.last_day(d), 1).when(d.isNotNull(), 0).cast("int"),
    })


def discount_features(df: DataFrame, window: int = 365, sale_pct: float = 5.0) -> DataFrame:
    """Reference price over the current and 364 earlier rows, discount depth clipped to [0, 100], sale flag."""
    out = with_rolling_max(df, "sell_price", window, "rolling_max_price")
    m, p = F.col("rolling_max_price"), F.col("sell_price")
    raw = F.lit(100.0) * (m - p) / m
    clipped = F.when(raw < 0, F.lit(0.0)).when(raw > 100, F.lit(100.0)).otherwise(raw)
    pct = F.when(m.isNull() | (m <= 0), F.lit(0.0)).when(p.isNull(), F.lit(None)).otherwise(clipped)
    out = out.withColumn("price_discount_pct", pct)
    return out.withColumn("is_on_sale", F.when(F.col("price_discount_pct") >= sale_pct, 1).otherwise(0))


def price_ratio_feature(df: DataFrame) -> DataFrame:
    """Price over the mean price of the category in the same store and week (1.0 without a mean)."""
    key = ["store_id", "cat_id", "wm_yr_wk"]
    means = df.groupBy(*key).agg(F.avg("sell_price").alias("_cat_mean"))
    j = df.join(means, key, "left")
    m, p = F.col("_cat_mean"), F.col("sell_price")
    ratio = F.when(m.isNull() | (m <= 0), F.lit(1.0)).otherwise(p / m)
    return j.withColumn("price_ratio_vs_category", ratio).drop("_cat_mean")


def lag_features(df: DataFrame, horizon: int = 28) -> DataFrame:
    """Sales 7, 14 and ``horizon`` rows earlier (the last named lag_28 whatever the horizon)."""
    w = _w()
    return df.withColumns({
        "lag_7": F.lag("sales", 7).over(w).cast("double"),
        "lag_14": F.lag("sales", 14).over(w).cast("double"),
        "lag_28": F.lag("sales", horizon).over(w).cast("double"),
    })


def rolling_features(df: DataFrame) -> DataFrame:
    """Mean and sample std of lag_7 over 7 and 28 rows; a std of fewer than 2 values is 0."""
    d = with_frame_sums(df, "lag_7", (7, 28), integral=False)
    adds = {}
    for n in (7, 28):
        cnt, s1, s2 = F.col(f"_c{n}"), F.col(f"_s1{n}"), F.col(f"_s2{n}")
        adds[f"rolling_mean_{n}"] = F.when(cnt > 0, s1 / cnt)
        var = (s2 - s1 * s1 / cnt) / (cnt - 1)
        adds[f"rolling_std_{n}"] = F.when(cnt >= 2, F.sqrt(F.greatest(var, F.lit(0.0)))).otherwise(F.lit(0.0))
    return d.withColumns(adds).drop(*[f"_{k}{n}" for n in (7, 28) for k in ("c", "s1", "s2")])


def _ewma_adjusted(span: int):
    alpha = 2.0 / (span + 1.0)

    def fn(series: pa.Table) -> pa.Table:
        series = series.sort_by("date")
        x = series["lag_7"].to_pandas().astype("float64")
        smooth = x.ewm(alpha=alpha, adjust=True, ignore_na=False).mean().where(x.notna().cumsum() > 0)
        return series.append_column("ewma_7", pa.array(smooth, pa.float64(), from_pandas=True))
    return fn


def ewma_feature(df: DataFrame, span: int = 7) -> DataFrame:
    """Bias-adjusted exponentially weighted mean of lag_7 over all earlier rows (span 7).

    Weights follow row positions, NULL rows included. Each series is one Arrow table
    on the already clustered rows; every other column passes through unconverted.
    """
    schema = T.StructType(df.schema.fields + [T.StructField("ewma_7", T.DoubleType())])
    return df.groupBy(*SERIES_KEY).applyInArrow(_ewma_adjusted(span), schema)


def activity_features(df: DataFrame, window: int = 14) -> DataFrame:
    """Sale indicator and the share of selling days among the previous ``window`` rows (0 on the first)."""
    has = F.when(F.col("sales") > 0, 1).otherwise(0)
    out = df.withColumn("has_sale", has)
    w = _w().rowsBetween(-window, -1)
    return out.withColumn("active_days_ratio_14d", F.coalesce(F.avg("has_sale").over(w), F.lit(0.0)))


MODEL_FEATURES = [
    "sell_price", "day_of_month", "day_of_week", "quarter", "is_weekend", "is_month_start", "is_month_end",
    "price_discount_pct", "is_on_sale", "price_ratio_vs_category", "lag_7", "lag_14", "lag_28",
    "rolling_mean_7", "rolling_std_7", "rolling_mean_28", "rolling_std_28", "ewma_7", "active_days_ratio_14d",
]

MODEL_FRAME_COLUMNS = ["id", "d", "date", "sales", "sell_price", "day_of_month", "day_of_week", "quarter",
                       "is_weekend", "is_month_start", "is_month_end", "rolling_max_price", "price_discount_pct",
                       "is_on_sale", "price_ratio_vs_category", "lag_7", "lag_14", "lag_28", "rolling_mean_7",
                       "rolling_std_7", "rolling_mean_28", "rolling_std_28", "ewma_7", "has_sale",
                       "active_days_ratio_14d"]


def build_features(enriched: DataFrame, horizon: int = 28) -> DataFrame:
    """Every model feature added to the enriched panel; no row is dropped."""
    return (enriched.transform(calendar_features)
            .transform(discount_features)
            .transform(price_ratio_feature)
            .transform(lambda d: lag_features(d, horizon))
            .transform(rolling_features)
            .transform(ewma_feature)
            .transform(activity_features))


def shifted_features(enriched: DataFrame, horizon: int = 28) -> DataFrame:
    """Model features with every sales-derived feature shifted by at least ``horizon`` rows.

    Used for honest forecasting: a forecast made ``horizon`` days ahead may only
    see sales that old.
    """
    base = build_features(enriched, horizon)
    w = _w()
    shift = {c: F.lag(c, horizon).over(w) for c in
             ["lag_7", "lag_14", "rolling_mean_7", "rolling_std_7", "rolling_mean_28", "rolling_std_28", "ewma_7",
              "active_days_ratio_14d"]}
    return base.withColumns(shift)


def train_val_test_split(master: DataFrame, calendar_clean: DataFrame, train_end_day: int = 1764,
                         val_days: int = 28, test_days: int = 28) -> DataFrame:
    """Label panel rows train, validation or test by their day number; later days are left out."""
    days = calendar_clean.select("date", "day_num")
    j = master.select("store_id", "item_id", "date", "sales").join(days, "date", "inner")
    n = F.col("day_num")
    split = (F.when(n <= train_end_day, F.lit("train"))
             .when(n <= train_end_day + val_days, F.lit("validation"))
             .when(n <= train_end_day + val_days + test_days, F.lit("test")))
    return j.select("store_id", "item_id", "date", "day_num", "sales", split.alias("split")).filter(
        F.col("split").isNotNull())


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), composed after the master panel CTEs; used by tests.
# ---------------------------------------------------------------------------------------

SALES_LAGS_SELECT = """
SELECT store_id, item_id, date, sales,
       LAG(sales, 1) OVER w AS lag_1, LAG(sales, 7) OVER w AS lag_7, LAG(sales, 14) OVER w AS lag_14,
       LAG(sales, 28) OVER w AS lag_28
FROM master WINDOW w AS (PARTITION BY store_id, item_id ORDER BY date)"""

ROLLING_STATS_SELECT = """
SELECT store_id, item_id, date, lag_28,
       ROUND(AVG(lag_28) OVER w7, 3) AS rolling_mean_7, ROUND(STDDEV_SAMP(lag_28) OVER w7, 3) AS rolling_std_7,
       ROUND(AVG(lag_28) OVER w28, 3) AS rolling_mean_28, ROUND(STDDEV_SAMP(lag_28) OVER w28, 3) AS rolling_std_28
FROM (SELECT store_id, item_id, date, LAG(sales, 28) OVER (PARTITION BY store_id, item_id ORDER BY date) AS lag_28
      FROM master)
WINDOW w7 AS (PARTITION BY store_id, item_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w28 AS (PARTITION BY store_id, item_id ORDER BY date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW)"""

SALE_RECENCY_SELECT = """
SELECT store_id, item_id, date, sales,
       CAST(date - MAX(CASE WHEN sales > 0 THEN date END) OVER w AS INTEGER) AS days_since_last_sale,
       CAST(date - MAX(CASE WHEN sales = 0 THEN date END) OVER w AS INTEGER) AS days_since_last_zero
FROM master WINDOW w AS (PARTITION BY store_id, item_id ORDER BY date ROWS UNBOUNDED PRECEDING)"""

TARGET_ENCODING_SELECT = """
SELECT store_id, dept_id, wday, COUNT(*) AS cell_observations, ROUND(AVG(sales), 4) AS target_encoded_mean_demand,
       ROUND(STDDEV_SAMP(sales), 4) AS target_encoded_std_demand
FROM master GROUP BY store_id, dept_id, wday"""

OUT_OF_FOLD_ENCODING_SELECT = """
SELECT m.store_id, m.item_id, m.date, COALESCE(p.n, 0) AS oof_observations, p.s / NULLIF(p.n, 0) AS oof_mean_demand
FROM master m LEFT JOIN (
  SELECT store_id, dept_id, wday, date,
         SUM(n) OVER (PARTITION BY store_id, dept_id, wday ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS n,
         SUM(s) OVER (PARTITION BY store_id, dept_id, wday ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS s
  FROM (SELECT store_id, dept_id, wday, date, COUNT(*) AS n, SUM(sales) AS s FROM master
        GROUP BY store_id, dept_id, wday, date)) p
ON m.store_id = p.store_id AND m.dept_id = p.dept_id AND m.wday = p.wday AND m.date = p.date"""

FEATURE_STORE_SELECT = """
SELECT f.id, f.item_id, f.dept_id, f.cat_id, f.store_id, f.state_id, f.date, f.wday, f.month, f.is_weekend,
       f.active_snap_day, f.sell_price, h.price_discount_pct, h.is_on_sale, f.lag_7, f.lag_28,
       f.rolling_mean_7, f.rolling_std_7, f.rolling_mean_28, f.rolling_std_28, f.sales AS target_sales
FROM (SELECT *, ROUND(AVG(lag_28) OVER w7, 3) AS rolling_mean_7, ROUND(STDDEV_SAMP(lag_28) OVER w7, 3) AS rolling_std_7,
             ROUND(AVG(lag_28) OVER w28, 3) AS rolling_mean_28, ROUND(STDDEV_SAMP(lag_28) OVER w28, 3) AS rolling_std_28
      FROM (SELECT *, LAG(sales, 7) OVER (PARTITION BY store_id, item_id ORDER BY date) AS lag_7,
                   LAG(sales, 28) OVER (PARTITION BY store_id, item_id ORDER BY date) AS lag_28 FROM master)
      WINDOW w7 AS (PARTITION BY store_id, item_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
             w28 AS (PARTITION BY store_id, item_id ORDER BY date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW)) f
JOIN price_history h ON f.store_id = h.store_id AND f.item_id = h.item_id AND f.wm_yr_wk = h.wm_yr_wk"""

TRAIN_VAL_TEST_SPLIT_SELECT = """
SELECT * FROM (
  SELECT m.store_id, m.item_id, m.date, CAST(substr(c.d, 3) AS INTEGER) AS day_num, m.sales,
         CASE WHEN CAST(substr(c.d, 3) AS INTEGER) <= 1764 THEN 'train'
              WHEN CAST(substr(c.d, 3) AS INTEGER) <= 1792 THEN 'validation'
              WHEN CAST(substr(c.d, 3) AS INTEGER) <= 1820 THEN 'test' END AS split
  FROM master m JOIN calendar c ON m.date = c.date)
WHERE split IS NOT NULL"""
