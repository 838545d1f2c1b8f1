"""Demand diagnostics and calendar effects over the master panel.

Each report is an aggregate of the panel, often followed by a small window or
join over the aggregate (departments, stores, dates). Windows never run over
the panel partitioned by a coarse key: a hot store or department is first
reduced by map-side partial aggregation, and only the reduced rows move.
Means of integer sales and sums of money are exact (see ``functions.numeric``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.config import (DEMAND_CLASS_ERRATIC, DEMAND_CLASS_INTERMITTENT, DEMAND_CLASS_LUMPY,
                              DEMAND_CLASS_SMOOTH, WEEKDAY_NAMES)
from shelfcast.functions.numeric import (cents_to_dollars, div_round, sample_std_from_sums,
                                         sample_var_from_sums, to_cents)
from shelfcast.operators.panel import distinct_prices, with_week_values

NO_EVENT = "None"


def _cents() -> F.Column:
    return to_cents(F.col("daily_revenue"))


def _sales_long() -> F.Column:
    return F.col("sales").cast("long")


# ---------------------------------------------------------------------------------------
# Layout and data quality
# ---------------------------------------------------------------------------------------


def schema_profile(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    """Columns and Spark SQL types of the given inputs, in file order.

    Only schemas are read (file footers), never data.
    """
    rows = []
    for table, df in frames.items():
        for pos, field in enumerate(df.schema.fields, start=1):
            rows.append((table, field.name, pos, field.dataType.simpleString()))
    schema = T.StructType([
        T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
        T.StructField("ordinal_position", T.IntegerType()), T.StructField("data_type", T.StringType())])
    return spark.createDataFrame(rows, schema).orderBy("table_name", "ordinal_position")


def price_quality_audit(prices: DataFrame) -> DataFrame:
    """Series with NULL, zero or negative weekly prices (repeated rows included) and their price range."""
    invalid = F.col("sell_price").isNull() | (F.col("sell_price") <= 0)
    agg = prices.groupBy("store_id", "item_id").agg(
        F.count_if(invalid).alias("invalid_price_count"),
        F.min("sell_price").alias("min_price"),
        F.max("sell_price").alias("max_price"),
        F.avg(F.col("sell_price").cast("decimal(20,6)")).cast("double").alias("avg_price"))
    return agg.filter(F.col("invalid_price_count") > 0)


def series_lifespan(master: DataFrame) -> DataFrame:
    """First and last day on record and the number of selling days per series."""
    return master.groupBy("item_id", "store_id").agg(
        F.min("date").alias("first_sale_date"),
        F.max("date").alias("last_sale_date"),
        F.count_if(F.col("sales") > 0).alias("total_active_days"))


# ---------------------------------------------------------------------------------------
# Demand shape
# ---------------------------------------------------------------------------------------


def zero_inflation(master: DataFrame) -> DataFrame:
    """Share of zero-sales days and the mean and spread of sales per category and department."""
    s = _sales_long()
    agg = master.groupBy("cat_id", "dept_id").agg(
        F.count("*").alias("n"), F.count_if(F.col("sales") == 0).alias("zero_sales_days"),
        F.sum(s).alias("s1"), F.sum(s * s).alias("s2"))
    return agg.select(
        "cat_id", "dept_id", F.col("n").alias("total_observations"), "zero_sales_days",
        div_round(F.col("zero_sales_days") * 100, F.col("n"), 2).alias("zero_inflation_pct"),
        div_round(F.col("s1"), F.col("n"), 4).alias("mean_daily_sales"),
        F.round(sample_std_from_sums(F.col("n"), F.col("s1"), F.col("s2")), 4).alias("std_daily_sales"),
    ).orderBy(F.col("zero_inflation_pct").desc(), "cat_id", "dept_id")


def demand_classification(master: DataFrame, adi_cut: float = 1.32, cv2_cut: float = 0.49) -> DataFrame:
    """Smooth, erratic, intermittent or lumpy per series from ADI and the squared CV of sale sizes."""
    pos = F.col("sales") > 0
    s = F.when(pos, _sales_long())
    agg = master.groupBy("item_id", "store_id").agg(
        F.count("*").alias("total_days"), F.count(s).alias("active_days"),
        F.sum(s).alias("p1"), F.sum(s * s).alias("p2"))
    n, a, p1, p2 = F.col("total_days"), F.col("active_days"), F.col("p1"), F.col("p2")
    adi = F.when(a > 0, n.cast("double") / a.cast("double"))
    var = sample_var_from_sums(a, p1, p2)
    mean = F.when(a > 0, p1.cast("double") / a.cast("double"))
    cv2 = F.when(mean.isNotNull() & (mean != 0) & var.isNotNull(), var / (mean * mean))
    cls = (F.when((adi < adi_cut) & (cv2 < cv2_cut), F.lit(DEMAND_CLASS_SMOOTH))
           .when((adi < adi_cut) & (cv2 >= cv2_cut), F.lit(DEMAND_CLASS_ERRATIC))
           .when((adi >= adi_cut) & (cv2 < cv2_cut), F.lit(DEMAND_CLASS_INTERMITTENT))
           .otherwise(F.lit(DEMAND_CLASS_LUMPY)))
    return agg.select("item_id", "store_id", div_round(n, a, 2).alias("adi"), F.round(cv2, 2).alias("cv2"),
                      cls.alias("demand_classification"))


# ---------------------------------------------------------------------------------------
# Revenue structure
# ---------------------------------------------------------------------------------------


def department_revenue_share(master: DataFrame) -> DataFrame:
    """Items, units, revenue and share of total revenue per department."""
    agg = master.groupBy("dept_id").agg(
        F.countDistinct("item_id").alias("unique_skus"), F.sum(_sales_long()).alias("total_units_sold"),
        F.sum(_cents()).alias("cents"), F.count("*").alias("n"))
    total = F.sum("cents").over(Window.partitionBy())
    return agg.select(
        "dept_id", "unique_skus", "total_units_sold",
        cents_to_dollars(F.col("cents")).alias("total_revenue_generated"),
        (div_round(F.col("cents"), F.col("n"), 0) / 100.0).alias("avg_daily_store_revenue"),
        div_round(F.col("cents") * 100, total, 2).alias("revenue_share_pct"))


def store_ranking(master: DataFrame) -> DataFrame:
    """Stores ranked by revenue within their state and across the chain (ties share a rank)."""
    agg = master.groupBy("state_id", "store_id").agg(
        F.sum(_sales_long()).alias("total_store_units"), F.sum(_cents()).alias("cents"), F.count("*").alias("n"))
    return agg.select(
        "state_id", "store_id", "total_store_units",
        cents_to_dollars(F.col("cents")).alias("total_store_revenue"),
        div_round(F.col("total_store_units"), F.col("n"), 2).alias("avg_daily_units_per_sku"),
        F.rank().over(Window.partitionBy("state_id").orderBy(F.col("cents").desc())).cast("int")
        .alias("state_revenue_rank"),
        F.rank().over(Window.orderBy(F.col("cents").desc())).cast("int").alias("national_revenue_rank"))


def store_day_outliers(master: DataFrame, z: float = 3.5) -> DataFrame:
    """Store-days whose total units are extreme against the store's own daily distribution."""
    daily = master.groupBy("store_id", "date").agg(F.sum(_sales_long()).alias("total_daily_sales"))
    t = F.col("total_daily_sales")
    moments = daily.groupBy("store_id").agg(F.count("*").alias("n"), F.sum(t).alias("s1"), F.sum(t * t).alias("s2"))
    j = daily.join(moments, "store_id")
    mean = F.col("s1").cast("double") / F.col("n").cast("double")
    std = sample_std_from_sums(F.col("n"), F.col("s1"), F.col("s2"))
    zs = F.when(std > 0, F.round((t - mean) / std, 2))
    return j.select(
        "store_id", "date", "total_daily_sales",
        div_round(F.col("s1"), F.col("n"), 2).alias("mean_sales"),
        F.round(std, 2).alias("std_sales"),
        zs.alias("z_score")).filter(F.abs(F.col("z_score")) > z)


def top_sales_days(master: DataFrame, k: int = 25) -> DataFrame:
    """The k series-days with the most units (a distributed top-k; ties by date, store, item)."""
    return master.orderBy(F.col("sales").desc(), "date", "store_id", "item_id").limit(k).select(
        "date", "store_id", "item_id", "dept_id", "sales", "sell_price", "daily_revenue", "event_name_1")


def weekday_profile(master: DataFrame) -> DataFrame:
    """Mean units and total revenue per category and day of the week."""
    agg = master.groupBy("cat_id", "wday", "is_weekend").agg(
        F.count("*").alias("n"), F.sum(_sales_long()).alias("s1"), F.sum(_cents()).alias("cents"))
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return agg.select(
        "cat_id", "wday", F.element_at(names, F.col("wday").cast("int")).alias("day_name"), "is_weekend",
        div_round(F.col("s1"), F.col("n"), 3).alias("avg_unit_sales"),
        cents_to_dollars(F.col("cents")).alias("total_revenue")).orderBy("cat_id", "wday")


# ---------------------------------------------------------------------------------------
# Calendar effects
# ---------------------------------------------------------------------------------------


def _uplift(a1, n1, a0, n0, digits=2) -> F.Column:
    """100 x (a1/n1 - a0/n0) / (a0/n0), exactly rounded; NULL when the base mean is 0 or absent."""
    num = (a1.cast("decimal(38,0)") * n0 - a0.cast("decimal(38,0)") * n1) * F.lit(100)
    den = n1.cast("decimal(38,0)") * a0
    return F.when(a0.isNotNull() & (a0 != 0), div_round(num, den, digits))


def snap_uplift(master: DataFrame) -> DataFrame:
    """Mean sales on payout days against other days, per state."""
    agg = master.groupBy("state_id", "active_snap_day").agg(
        F.countDistinct("date").alias("total_days_in_sample"), F.count("*").alias("n"),
        F.sum(_sales_long()).alias("s1"), F.sum(_cents()).alias("cents"))
    base = agg.filter(F.col("active_snap_day") == 0).select(
        "state_id", F.col("s1").alias("b1"), F.col("n").alias("bn"))
    j = agg.join(base, "state_id", "left")
    up = F.when(F.col("active_snap_day") == 1, _uplift(F.col("s1"), F.col("n"), F.col("b1"), F.col("bn")))
    return j.select(
        "state_id", "active_snap_day", "total_days_in_sample",
        div_round(F.col("s1"), F.col("n"), 3).alias("avg_daily_units"),
        (div_round(F.col("cents"), F.col("n"), 0) / 100.0).alias("avg_daily_revenue"),
        up.alias("snap_volume_uplift_pct"))


def event_impact(master: DataFrame) -> DataFrame:
    """Mean sales and revenue on each named event (first event slot)."""
    ev = master.filter(F.col("event_name_1") != NO_EVENT)
    agg = ev.groupBy("event_type_1", "event_name_1").agg(
        F.countDistinct("date").alias("occurrences"), F.count("*").alias("n"),
        F.sum(_sales_long()).alias("s1"), F.sum(_cents()).alias("cents"))
    return agg.select("event_type_1", "event_name_1", "occurrences",
                      div_round(F.col("s1"), F.col("n"), 2).alias("avg_event_sales"),
                      (div_round(F.col("cents"), F.col("n"), 0) / 100.0).alias("avg_event_revenue"))


def holiday_surge(master: DataFrame, offset: int = 7) -> DataFrame:
    """Chain-wide sales on each event day against the totals ``offset`` days before and after.

    The panel is reduced to one row per date first; the ordered window then runs
    over the dates of the calendar only.
    """
    daily = master.groupBy("date", "event_name_1").agg(F.sum(_sales_long()).alias("total_sales"))
    w = Window.orderBy("date")
    d = daily.select("date", "event_name_1", "total_sales",
                     F.lag("total_sales", offset).over(w).alias("before"),
                     F.lead("total_sales", offset).over(w).alias("after"))
    agg = d.filter(F.col("event_name_1") != NO_EVENT).groupBy("event_name_1").agg(
        F.sum("before").alias("b1"), F.count("before").alias("bn"),
        F.sum("total_sales").alias("d1"), F.count("total_sales").alias("dn"),
        F.sum("after").alias("a1"), F.count("after").alias("an"))
    return agg.select(
        "event_name_1",
        div_round(F.col("b1"), F.col("bn"), 0).alias("avg_pre_holiday_7d_sales"),
        div_round(F.col("d1"), F.col("dn"), 0).alias("avg_holiday_day_sales"),
        div_round(F.col("a1"), F.col("an"), 0).alias("avg_post_holiday_7d_sales"),
        _uplift(F.col("d1"), F.col("dn"), F.col("b1"), F.col("bn")).alias("holiday_day_surge_pct"))


def monthly_seasonality(master: DataFrame) -> DataFrame:
    """Seasonality index of each calendar month per department (month mean over department mean)."""
    agg = master.groupBy("dept_id", "month").agg(F.count("*").alias("n"), F.sum(_sales_long()).alias("s1"))
    w = Window.partitionBy("dept_id")
    j = agg.select("*", F.sum("n").over(w).alias("dn"), F.sum("s1").over(w).alias("ds"))
    idx = F.when(F.col("ds") != 0, div_round(F.col("s1").cast("decimal(38,0)") * F.col("dn") * 100,
                                             F.col("n").cast("decimal(38,0)") * F.col("ds"), 2))
    return j.select("dept_id", "month",
                    div_round(F.col("s1"), F.col("n"), 2).alias("monthly_avg_sales"),
                    div_round(F.col("ds"), F.col("dn"), 2).alias("annual_avg_sales"),
                    idx.alias("seasonality_index_pct")).orderBy("dept_id", "month")


def weekend_effect(master: DataFrame) -> DataFrame:
    """Units and revenue per calendar day per category, weekend against weekday."""
    agg = master.groupBy("cat_id", "is_weekend").agg(
        F.countDistinct("date").alias("total_days"), F.sum(_sales_long()).alias("s1"),
        F.sum(_cents()).alias("cents"))
    return agg.select("cat_id", "is_weekend", "total_days",
                      div_round(F.col("s1"), F.col("total_days"), 2).alias("avg_daily_category_units"),
                      (div_round(F.col("cents"), F.col("total_days"), 0) / 100.0)
                      .alias("avg_daily_category_revenue"))


def store_yoy_growth(master: DataFrame) -> DataFrame:
    """Yearly revenue per store and its growth over the store's previous year on record."""
    agg = master.groupBy("store_id", "year").agg(F.sum(_cents()).alias("cents"))
    prev = F.lag("cents").over(Window.partitionBy("store_id").orderBy("year"))
    j = agg.select("store_id", "year", "cents", prev.alias("prev"))
    growth = F.when(F.col("prev") != 0, div_round((F.col("cents") - F.col("prev")) * 100, F.col("prev"), 2))
    return j.select("store_id", "year", cents_to_dollars(F.col("cents")).alias("annual_revenue"),
                    cents_to_dollars(F.col("prev")).alias("prev_year_revenue"), growth.alias("yoy_growth_pct"))


def event_eve_sales(master: DataFrame, calendar: DataFrame, event: str = "SuperBowl",
                    dept: str = "FOODS_3") -> DataFrame:
    """Units and revenue of one department on each day of an event and on the day before it."""
    days = calendar.filter(F.col("event_name_1") == event).select("date")
    chosen = days.union(days.select(F.date_sub("date", 1).alias("date"))).distinct()
    rows = master.filter(F.col("dept_id") == dept).join(
        chosen, "date", "left_semi")
    agg = rows.groupBy("year", "date", "event_name_1").agg(
        F.sum(_sales_long()).alias("foods_3_units"), F.sum(_cents()).alias("cents"))
    return agg.select("year", "date", "event_name_1", "foods_3_units",
                      cents_to_dollars(F.col("cents")).alias("foods_3_revenue"))


def monthly_kpis(master: DataFrame, prices: DataFrame) -> DataFrame:
    """Monthly units, revenue, items on record and mean raw shelf price per store and department.

    The raw weekly price is joined back (the panel holds 0.0 for unpriced days),
    so unpriced days are skipped by the mean while zero and negative prices count.
    """
    raw = distinct_prices(prices).withColumnRenamed("sell_price", "raw_price")
    j = with_week_values(master, raw, ["raw_price"])
    agg = j.groupBy("year", "month", "store_id", "dept_id").agg(
        F.sum(_sales_long()).alias("monthly_units_sold"), F.sum(_cents()).alias("cents"),
        F.countDistinct("item_id").alias("active_skus_count"),
        F.sum(to_cents(F.col("raw_price"))).alias("pc"), F.count("raw_price").alias("pn"))
    return agg.select("year", "month", "store_id", "dept_id", "monthly_units_sold",
                      cents_to_dollars(F.col("cents")).alias("monthly_revenue_dollars"), "active_skus_count",
                      (div_round(F.col("pc"), F.col("pn"), 0) / 100.0).alias("avg_unit_selling_price"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), composed after the master panel CTEs; used by tests.
# ---------------------------------------------------------------------------------------

SCHEMA_PROFILE_SQL = """
SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS ordinal_position,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'SMALLINT' THEN 'smallint' WHEN 'INTEGER' THEN 'int'
                      WHEN 'TINYINT' THEN 'tinyint' WHEN 'DOUBLE' THEN 'double' WHEN 'DATE' THEN 'date'
                      WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type
FROM information_schema.columns
WHERE table_name IN ('sales_train', 'calendar', 'sell_prices')
ORDER BY table_name, ordinal_position"""

PRICE_QUALITY_AUDIT_SQL = """
SELECT store_id, item_id, COUNT(*) FILTER (WHERE sell_price IS NULL OR sell_price <= 0) AS invalid_price_count,
       MIN(sell_price) AS min_price, MAX(sell_price) AS max_price, AVG(sell_price) AS avg_price
FROM sell_prices GROUP BY store_id, item_id
HAVING COUNT(*) FILTER (WHERE sell_price IS NULL OR sell_price <= 0) > 0"""

SERIES_LIFESPAN_SELECT = """
SELECT item_id, store_id, MIN(date) AS first_sale_date, MAX(date) AS last_sale_date,
       COUNT(*) FILTER (WHERE sales > 0) AS total_active_days
FROM master GROUP BY item_id, store_id"""

ZERO_INFLATION_SELECT = """
SELECT cat_id, dept_id, COUNT(*) AS total_observations, COUNT(*) FILTER (WHERE sales = 0) AS zero_sales_days,
       ROUND(100.0 * COUNT(*) FILTER (WHERE sales = 0) / COUNT(*), 2) AS zero_inflation_pct,
       ROUND(AVG(sales), 4) AS mean_daily_sales, ROUND(STDDEV_SAMP(sales), 4) AS std_daily_sales
FROM master GROUP BY cat_id, dept_id
ORDER BY zero_inflation_pct DESC, cat_id, dept_id"""

DEMAND_CLASSIFICATION_SELECT = """
SELECT item_id, store_id, ROUND(adi, 2) AS adi, ROUND(cv2, 2) AS cv2,
       CASE WHEN adi < 1.32 AND cv2 < 0.49 THEN 'Smooth (ARIMA/LightGBM)'
            WHEN adi < 1.32 AND cv2 >= 0.49 THEN 'Erratic (High Variance)'
            WHEN adi >= 1.32 AND cv2 < 0.49 THEN 'Intermittent (Croston/Tweedie)'
            ELSE 'Lumpy (Zero-Inflated Tweedie Required)' END AS demand_classification
FROM (
  SELECT item_id, store_id,
         COUNT(*)::DOUBLE / NULLIF(COUNT(*) FILTER (WHERE sales > 0), 0) AS adi,
         POWER(STDDEV_SAMP(sales) FILTER (WHERE sales > 0) / NULLIF(AVG(sales) FILTER (WHERE sales > 0), 0), 2) AS cv2
  FROM master GROUP BY item_id, store_id)"""

DEPARTMENT_REVENUE_SHARE_SELECT = """
SELECT dept_id, unique_skus, total_units_sold, cents / 100.0 AS total_revenue_generated,
       ROUND(cents / n) / 100.0 AS avg_daily_store_revenue,
       ROUND(100.0 * cents / NULLIF(SUM(cents) OVER (), 0), 2) AS revenue_share_pct
FROM (SELECT dept_id, COUNT(DISTINCT item_id) AS unique_skus, SUM(sales) AS total_units_sold,
             SUM(CAST(ROUND(daily_revenue * 100) AS BIGINT)) AS cents, COUNT(*) AS n
      FROM master GROUP BY dept_id)"""

STORE_RANKING_SELECT = """
SELECT state_id, store_id, total_store_units, cents / 100.0 AS total_store_revenue,
       ROUND(total_store_units / n, 2) AS avg_daily_units_per_sku,
       CAST(RANK() OVER (PARTITION BY state_id ORDER BY cents DESC) AS INTEGER) AS state_revenue_rank,
       CAST(RANK() OVER (ORDER BY cents DESC) AS INTEGER) AS national_revenue_rank
FROM (SELECT state_id, store_id, SUM(sales) AS total_store_units,
             SUM(CAST(ROUND(daily_revenue * 100) AS BIGINT)) AS cents, COUNT(*) AS n
      FROM master GROUP BY state_id, store_id)"""

STORE_DAY_OUTLIERS_SELECT = """
SELECT * FROM (
  SELECT store_id, date, total_daily_sales, ROUND(m, 2) AS mean_sales, ROUND(s, 2) AS std_sales,
         CASE WHEN s > 0 THEN ROUND((total_daily_sales - m) / s, 2) END AS z_score
  FROM (SELECT store_id, date, total_daily_sales,
               AVG(total_daily_sales) OVER (PARTITION BY store_id) AS m,
               STDDEV_SAMP(total_daily_sales) OVER (PARTITION BY store_id) AS s
        FROM (SELECT store_id, date, SUM(sales) AS total_daily_sales FROM master GROUP BY store_id, date)))
WHERE ABS(z_score) > 3.5"""

TOP_SALES_DAYS_SELECT = """
SELECT date, store_id, item_id, dept_id, sales, sell_price, daily_revenue, event_name_1
FROM master ORDER BY sales DESC, date, store_id, item_id LIMIT 25"""

WEEKDAY_PROFILE_SELECT = """
SELECT cat_id, wday,
       (['Saturday', 'Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday'])[wday] AS day_name,
       is_weekend, ROUND(AVG(sales), 3) AS avg_unit_sales,
       SUM(CAST(ROUND(daily_revenue * 100) AS BIGINT)) / 100.0 AS total_revenue
FROM master GROUP BY cat_id, wday, is_weekend ORDER BY cat_id, wday"""

SNAP_UPLIFT_SELECT = """
SELECT state_id, active_snap_day, total_days_in_sample, ROUND(mu, 3) AS avg_daily_units,
       ROUND(cents / n) / 100.0 AS avg_daily_revenue,
       CASE WHEN active_snap_day = 1 AND base <> 0 THEN ROUND(100.0 * (mu - base) / base, 2) END
         AS snap_volume_uplift_pct
FROM (SELECT *, MAX(CASE WHEN active_snap_day = 0 THEN mu END) OVER (PARTITION BY state_id) AS base
      FROM (SELECT state_id, active_snap_day, COUNT(DISTINCT date) AS total_days_in_sample,
                   AVG(sales) AS mu, SUM(CAST(ROUND(daily_revenue * 100) AS BIGINT)) AS cents, COUNT(*) AS n
            FROM master GROUP BY state_id, active_snap_day))"""

EVENT_IMPACT_SELECT = """
SELECT event_type_1, event_name_1, COUNT(DISTINCT date) AS occurrences, ROUND(AVG(sales), 2) AS avg_event_sales,
       ROUND(SUM(CAST(ROUND(daily_revenue * 100) AS BIGINT)) / COUNT(*)) / 100.0 AS avg_event_revenue
FROM master WHERE event_name_1 <> 'None' GROUP BY event_type_1, event_name_1"""

HOLIDAY_SURGE_SELECT = """
SELECT event_name_1, ROUND(AVG(before)) AS avg_pre_holiday_7d_sales, ROUND(AVG(total_sales)) AS avg_holiday_day_sales,
       ROUND(AVG(after)) AS avg_post_holiday_7d_sales,
       CASE WHEN AVG(before) <> 0 THEN ROUND(100.0 * (AVG(total_sales) - AVG(before)) / AVG(before), 2) END
         AS holiday_day_surge_pct
FROM (SELECT date, event_name_1, total_sales,
             LAG(total_sales, 7) OVER (ORDER BY date) AS before, LEAD(total_sales, 7) OVER (ORDER BY date) AS after
      FROM (SELECT date, event_name_1, SUM(sales) AS total_sales FROM master GROUP BY date, event_name_1))
WHERE event_name_1 <> 'None' GROUP BY event_name_1"""

MONTHLY_SEASONALITY_SELECT = """
SELECT dept_id, month, ROUND(s1 / n, 2) AS monthly_avg_sales, ROUND(ds / dn, 2) AS annual_avg_sales,
       CASE WHEN ds <> 0 THEN ROUND(100.0 * (s1 / n) / (ds / dn), 2) END AS seasonality_index_pct
FROM (SELECT *, SUM(n) OVER (PARTITION BY dept_id) AS dn, SUM(s1) OVER (PARTITION BY dept_id) AS ds
      FROM (SELECT dept_id, month, COUNT(*) AS n, SUM(sales) AS s1 FROM master GROUP BY dept_id, month))
ORDER BY dept_id, month"""

WEEKEND_EFFECT_SELECT = """
SELECT cat_id, is_weekend, COUNT(DISTINCT date) AS total_days,
       ROUND(SUM(sales) / COUNT(DISTINCT date), 2) AS avg_daily_category_units,
       ROUND(SUM(CAST(ROUND(daily_revenue * 100) AS BIGINT)) / COUNT(DISTINCT date)) / 100.0
         AS avg_daily_category_revenue
FROM master GROUP BY cat_id, is_weekend"""

STORE_YOY_GROWTH_SELECT = """
SELECT store_id, year, cents / 100.0 AS annual_revenue, prev / 100.0 AS prev_year_revenue,
       CASE WHEN prev <> 0 THEN ROUND(100.0 * (cents - prev) / prev, 2) END AS yoy_growth_pct
FROM (SELECT store_id, year, cents, LAG(cents) OVER (PARTITION BY store_id ORDER BY year) AS prev
      FROM (SELECT store_id, year, SUM(CAST(ROUND(daily_revenue * 100) AS BIGINT)) AS cents
            FROM master GROUP BY store_id, year))"""

EVENT_EVE_SALES_SELECT = """
SELECT year, date, event_name_1, SUM(sales) AS foods_3_units,
       SUM(CAST(ROUND(daily_revenue * 100) AS BIGINT)) / 100.0 AS foods_3_revenue
FROM master
WHERE dept_id = 'FOODS_3'
  AND (date IN (SELECT date FROM calendar WHERE event_name_1 = 'SuperBowl')
       OR date IN (SELECT CAST(date - INTERVAL 1 DAY AS DATE) FROM calendar WHERE event_name_1 = 'SuperBowl'))
GROUP BY year, date, event_name_1"""

MONTHLY_KPIS_SELECT = """
SELECT m.year, m.month, m.store_id, m.dept_id, SUM(m.sales) AS monthly_units_sold,
       SUM(CAST(ROUND(m.daily_revenue * 100) AS BIGINT)) / 100.0 AS monthly_revenue_dollars,
       COUNT(DISTINCT m.item_id) AS active_skus_count,
       ROUND(SUM(CAST(ROUND(p.sell_price * 100) AS BIGINT)) / COUNT(p.sell_price)) / 100.0 AS avg_unit_selling_price
FROM master m LEFT JOIN prices p ON p.store_id = m.store_id AND p.item_id = m.item_id AND p.wm_yr_wk = m.wm_yr_wk
GROUP BY m.year, m.month, m.store_id, m.dept_id"""
