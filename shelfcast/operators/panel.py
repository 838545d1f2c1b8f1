"""The daily sales panel: unpivoting, calendar cleaning, prices and the master panel.

The wide sales file holds one row per series and one column per day. Everything
downstream works on a long panel of one row per (series, day). The panel is
built so that rows of one series stay in one partition: the wide rows are
hash-partitioned by the series key before they are exploded, and the explode,
the broadcast calendar join and the price join keep that partitioning. Windows
over a series (lags, rolling statistics, running maxima) and per-series
aggregates then run without a further exchange.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numeric import cents_to_dollars, price_ticks, ticks_cents
from shelfcast.sources.tables import ID_COLUMNS, SERIES_KEY, day_columns

# Event placeholder written by the cleaned calendar for ordinary days.
NO_EVENT = "None"
# Daily rows that one partition of the panel holds at most, so that a task can sort them in memory.
PARTITION_ROWS = 4_000_000
# Day columns that are read together.
BLOCK_DAYS = 320
# States whose food-benefit payout flags the calendar carries, as (state_id, calendar column).
SNAP_COLUMNS = [("CA", "snap_CA"), ("TX", "snap_TX"), ("WI", "snap_WI")]

# What the daily panel takes from the cleaned calendar.
CALENDAR_COLUMNS = ["date", "wm_yr_wk", "wday", "month", "year", "is_weekend", "event_name_1", "event_type_1",
                    "snap_CA", "snap_TX", "snap_WI"]

MASTER_COLUMNS = [
    "id", "item_id", "dept_id", "cat_id", "store_id", "state_id", "date", "wm_yr_wk", "wday",
    "month", "year", "is_weekend", "event_name_1", "event_type_1", "active_snap_day",
    "sell_price", "sales", "daily_revenue",
]

ENRICHED_COLUMNS = [
    "id", "item_id", "dept_id", "cat_id", "store_id", "state_id", "d", "sales", "date",
    "wm_yr_wk", "wday", "month", "year", "event_name_1", "event_type_1", "event_name_2",
    "event_type_2", "snap_CA", "snap_TX", "snap_WI", "sell_price",
]


def series_window(order: str = "date") -> Window:
    """The per-series window in time order used by every lag and rolling feature."""
    return Window.partitionBy(*SERIES_KEY).orderBy(order)


def _day_number(d: Column) -> Column:
    return F.substring(d, 3, 12).cast("int")


def dedupe_wide(wide: DataFrame, partitions: int | None = None, parts: tuple[str, ...] = ()) -> DataFrame:
    """Cluster series rows by series and keep one copy of each repeated id.

    Rows with equal id are identical copies, so any one may be kept. If a row comes in several parts, the columns ``parts``
    tell them apart, and one copy of each part is kept. The rows are hash-partitioned by the series key (the only shuffle of
    the raw file); ``row_number`` over that key then needs no further exchange and Spark plans it as a per-group limit.
    """
    n = partitions or int(wide.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    clustered = wide.repartition(n, *SERIES_KEY)
    first = Window.partitionBy(*SERIES_KEY, "id", *parts).orderBy("id")
    return (clustered.withColumn("_copy", F.row_number().over(first))
            .filter(F.col("_copy") == 1).drop("_copy"))


def panel_partitions(wide: DataFrame) -> int:
    """Partitions for the daily rows of a wide file: they grow with the file, so that each stays small."""
    rows = wide.count() * len(day_columns(wide))
    return max(int(wide.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // PARTITION_ROWS))


def with_future_days(wide: DataFrame, days: int) -> DataFrame:
    """The wide sales rows with empty cells for the ``days`` days after the last one."""
    last = max(int(c[2:]) for c in day_columns(wide))
    return wide.select("*", *[F.lit(None).cast("smallint").alias(f"d_{last + k}") for k in range(1, days + 1)])


def day_blocks(wide: DataFrame) -> DataFrame:
    """The six ids and the cells of up to ``BLOCK_DAYS`` day columns as an array, from the day at position ``_first`` on.

    Each block is a scan of its own columns. The code that Spark generates for a row of thousands of columns is longer than
    the JVM compiles, so that reading the same cells takes about twice as long.
    """
    days = day_columns(wide)
    # One parsed SQL expression instead of one Column object per day keeps driver-side
    # planning of a file with thousands of day columns fast.
    blocks = [wide.select(*ID_COLUMNS, F.lit(k).alias("_first"),
                          F.expr("array(" + ", ".join(f"`{c}`" for c in days[k:k + BLOCK_DAYS]) + ")").alias("_cells"))
              for k in range(0, len(days), BLOCK_DAYS)]
    return reduce(DataFrame.union, blocks)


def unpivot_sales(wide: DataFrame, keep_nulls: bool = False, partitions: int | None = None) -> DataFrame:
    """Turn every ``d_N`` column into a row (six ids, day_num, sales).

    The cells of a wide row become arrays as soon as they are read, so that the shuffle moves two bytes per day. The
    arrays are exploded with their positions; this is one Generate node instead of an Expand with one projection per
    day, and it keeps the series partitioning of the deduplicated rows.
    """
    nums = [int(c[2:]) for c in day_columns(wide)]
    deduped = dedupe_wide(day_blocks(wide), partitions or panel_partitions(wide), ("_first",))
    exploded = deduped.select(*ID_COLUMNS, "_first", F.posexplode("_cells").alias("_pos", "sales"))
    place = F.col("_first") + F.col("_pos") + 1
    if nums == list(range(1, len(nums) + 1)):
        day_num = place.cast("int")
    else:
        day_num = F.element_at(F.array(*[F.lit(n) for n in nums]), place).cast("int")
    out = exploded.withColumn("day_num", day_num).drop("_first", "_pos")
    if not keep_nulls:
        out = out.filter(F.col("sales").isNotNull())
    return out


def daily_sales_fact(wide: DataFrame, partitions: int | None = None) -> DataFrame:
    """Long daily sales fact: one row per (id, day) with a non-NULL cell.

    Columns: the six ids, day_num, d = 'd_N', sales (SMALLINT); zero and negative
    sales are kept.
    """
    long = unpivot_sales(wide, keep_nulls=False, partitions=partitions)
    return long.select(*ID_COLUMNS, "day_num", F.concat(F.lit("d_"), F.col("day_num").cast("string")).alias("d"),
                       F.col("sales").cast("smallint").alias("sales"))


def clean_calendar(calendar: DataFrame) -> DataFrame:
    """Calendar with typed fields, 'None' for missing events, a weekend flag and the day number.

    ``wday`` 1 is Saturday and 2 is Sunday, so those two are the weekend.
    """
    return calendar.select(
        F.col("date").cast("date").alias("date"),
        F.col("wm_yr_wk").cast("int").alias("wm_yr_wk"),
        F.col("wday").cast("smallint").alias("wday"),
        F.col("month").cast("smallint").alias("month"),
        F.col("year").cast("smallint").alias("year"),
        F.col("d"),
        _day_number(F.col("d")).alias("day_num"),
        F.coalesce(F.col("event_name_1"), F.lit(NO_EVENT)).alias("event_name_1"),
        F.coalesce(F.col("event_type_1"), F.lit(NO_EVENT)).alias("event_type_1"),
        F.coalesce(F.col("event_name_2"), F.lit(NO_EVENT)).alias("event_name_2"),
        F.coalesce(F.col("event_type_2"), F.lit(NO_EVENT)).alias("event_type_2"),
        F.col("snap_CA").cast("tinyint").alias("snap_CA"),
        F.col("snap_TX").cast("tinyint").alias("snap_TX"),
        F.col("snap_WI").cast("tinyint").alias("snap_WI"),
        F.when(F.col("wday").isin(1, 2), 1).otherwise(0).alias("is_weekend"),
    )


def distinct_prices(prices: DataFrame) -> DataFrame:
    """One weekly price row per (store_id, item_id, wm_yr_wk); repeated rows are copies.

    Joins are told to merge these rows: a price file packs many rows into a byte, so Spark would take it for small and
    send all of its rows through the driver to every executor.
    """
    return prices.repartition(*SERIES_KEY).dropDuplicates(["store_id", "item_id", "wm_yr_wk"]).select(
        "store_id", "item_id", "wm_yr_wk", "sell_price").hint("merge")


def join_series(rows: DataFrame, series: DataFrame, how: str = "inner", on: list[str] = SERIES_KEY) -> DataFrame:
    """Join a table with one row per series (or per item, with ``on``) by merging, never by broadcast.

    Such tables grow with the network, but take a few bytes a row in a file. Spark would take them for small and send
    them through the driver to every executor.
    """
    return rows.join(series.hint("merge"), on, how)


def active_snap_flag(state: Column) -> Column:
    """The payout-day flag of the row's own state; 0 for a state the calendar does not cover."""
    expr = None
    for code, column in SNAP_COLUMNS:
        expr = (F.when(state == code, F.col(column)) if expr is None
                else expr.when(state == code, F.col(column)))
    return expr.otherwise(F.lit(0)).cast("tinyint")


def _weeks_of_series(weekly: DataFrame, columns: list[str]) -> DataFrame:
    """One row per series with a map from week to ``columns``, for a join that looks series up in a hash table."""
    entry = F.struct("wm_yr_wk", F.struct(*columns))
    return weekly.filter(F.col("wm_yr_wk").isNotNull()).groupBy(*SERIES_KEY).agg(
        F.map_from_entries(F.collect_list(entry)).alias("_weeks")).hint("shuffle_hash")


def with_week_values(panel: DataFrame, weekly: DataFrame, columns: list[str], priced_only: bool = False) -> DataFrame:
    """Add ``columns`` of the series' row for that week to panel rows, NULL where it has none that week.

    ``weekly`` has at most one row per series and week. With ``priced_only``, panel rows without such a row are left out.

    A series' weeks are gathered into one map first. The join then needs the series keys alone, by which the panel is
    clustered already, and looks them up in a hash table: the daily rows are neither moved nor sorted.
    """
    joined = panel.join(_weeks_of_series(weekly, columns), SERIES_KEY, "inner" if priced_only else "left").withColumn(
        "_week", F.try_element_at("_weeks", F.col("wm_yr_wk")))
    if priced_only:
        joined = joined.filter(F.col("_week").isNotNull())
    return joined.select(*panel.columns, *[F.col(f"_week.{c}").alias(c) for c in columns])


def master_panel(fact: DataFrame, calendar_clean: DataFrame, prices: DataFrame) -> DataFrame:
    """The master daily panel that most analytics read (18 columns).

    Inner join of the daily fact to the calendar (broadcast: one row per day, a
    bound that grows with time, not with the catalogue), then a left join to the
    deduplicated weekly prices. A missing or NULL price becomes 0.0; revenue is
    sales x price rounded to whole cents.
    """
    joined = fact.join(F.broadcast(calendar_clean.select("day_num", *CALENDAR_COLUMNS)), "day_num", "inner")
    return _master_columns(with_week_values(joined, _weekly_ticks(prices), ["sell_price", "_ticks"]))


def master_panel_by_week(wide: DataFrame, calendar_clean: DataFrame, prices: DataFrame,
                         partitions: int | None = None) -> DataFrame:
    """The rows of ``master_panel``, made from the wide sales file.

    A price holds for a week. Each series is therefore joined with its prices while its days are still arrays, then
    spread over the weeks of the calendar, where the price is looked up, and only then over the days of each week.
    """
    nums = [int(c[2:]) for c in day_columns(wide)]
    if nums == list(range(1, len(nums) + 1)):
        place = F.when(F.col("day_num") <= len(nums), F.col("day_num") - 1)
    else:
        place = F.array_position(F.array(*[F.lit(n) for n in nums]), F.col("day_num")).cast("int") - 1
    days = calendar_clean.withColumn("_place", place).filter(F.col("_place") >= 0)
    weeks = days.groupBy((F.col("_place") - F.col("_place") % BLOCK_DAYS).alias("_first"), "wm_yr_wk").agg(F.collect_list(
        F.struct((F.col("_place") % BLOCK_DAYS).alias("at"), *[c for c in CALENDAR_COLUMNS if c != "wm_yr_wk"])).alias("_days"))
    series = dedupe_wide(day_blocks(wide), partitions or panel_partitions(wide), ("_first",)).join(
        _weeks_of_series(_weekly_ticks(prices), ["sell_price", "_ticks"]), SERIES_KEY, "left")
    priced = series.join(F.broadcast(weeks), "_first").withColumn("_week", F.try_element_at("_weeks", F.col("wm_yr_wk")))
    daily = priced.select(*ID_COLUMNS, "wm_yr_wk", "_cells", F.col("_week.sell_price").alias("sell_price"),
                          F.col("_week._ticks").alias("_ticks"), F.explode("_days").alias("_day"))
    return _master_columns(daily.select("*", "_day.*", F.get("_cells", F.col("_day.at")).alias("sales")).filter(
        F.col("sales").isNotNull()))


def _weekly_ticks(prices: DataFrame) -> DataFrame:
    return distinct_prices(prices).withColumn("_ticks", price_ticks(F.col("sell_price")))


def _master_columns(priced: DataFrame) -> DataFrame:
    return priced.select(
        *ID_COLUMNS, "date", "wm_yr_wk", "wday", "month", "year", "is_weekend",
        "event_name_1", "event_type_1",
        active_snap_flag(F.col("state_id")).alias("active_snap_day"),
        F.coalesce("sell_price", F.lit(0.0)).alias("sell_price"),
        F.col("sales"),
        cents_to_dollars(ticks_cents(F.col("sales"), F.coalesce("_ticks", F.lit(0)))).alias("daily_revenue"),
    )


def enriched_panel(wide: DataFrame, calendar: DataFrame, prices: DataFrame,
                   partitions: int | None = None) -> DataFrame:
    """Long panel as the model stage reads it: NULL cells and missing prices stay NULL.

    One row per distinct id and day column, left-joined to the raw calendar on
    d and to the deduplicated prices; no row is dropped or added.
    """
    long = unpivot_sales(wide, keep_nulls=True, partitions=partitions)
    long = long.withColumn("d", F.concat(F.lit("d_"), F.col("day_num").cast("string")))
    cal = calendar.select(
        "d", "date", "wm_yr_wk", F.col("wday").cast("smallint").alias("wday"),
        F.col("month").cast("smallint").alias("month"), F.col("year").cast("smallint").alias("year"),
        "event_name_1", "event_type_1", "event_name_2", "event_type_2",
        F.col("snap_CA").cast("tinyint").alias("snap_CA"), F.col("snap_TX").cast("tinyint").alias("snap_TX"),
        F.col("snap_WI").cast("tinyint").alias("snap_WI"))
    joined = long.join(F.broadcast(cal), "d", "left")
    priced = with_week_values(joined, distinct_prices(prices), ["sell_price"])
    return priced.select(*ID_COLUMNS, "d", F.col("sales").cast("smallint").alias("sales"), "date",
                         "wm_yr_wk", "wday", "month", "year", "event_name_1", "event_type_1",
                         "event_name_2", "event_type_2", "snap_CA", "snap_TX", "snap_WI", "sell_price")


def price_history(prices: DataFrame, lookback: int = 52) -> DataFrame:
    """Weekly price history with the rolling reference price, discount depth and sale flag.

    The reference price is the largest non-NULL price over the current week row
    and up to ``lookback`` earlier rows (rows, not calendar weeks).
    """
    w = Window.partitionBy(*SERIES_KEY).orderBy("wm_yr_wk").rowsBetween(-lookback, 0)
    p = distinct_prices(prices)
    ref = F.max("sell_price").over(w)
    out = p.withColumn("rolling_max_52wk_price", ref)
    price_dec = F.col("sell_price").cast("decimal(18,6)")
    ref_dec = F.col("rolling_max_52wk_price").cast("decimal(18,6)")
    pct = F.round((ref_dec - price_dec) * F.lit(100) / ref_dec, 2).cast("double")
    return out.select(
        "store_id", "item_id", "wm_yr_wk", "sell_price", "rolling_max_52wk_price",
        F.when(F.col("rolling_max_52wk_price") != 0, pct).alias("price_discount_pct"),
        F.when(F.col("sell_price") < F.col("rolling_max_52wk_price"), 1).otherwise(0).alias("is_on_sale"),
    )


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the panel tables hold, over the raw
# inputs registered as views sales_train, calendar and sell_prices. Used by tests.
# ---------------------------------------------------------------------------------------

MASTER_PANEL_CTES = """
wide AS (SELECT DISTINCT * FROM sales_train),
fact AS (
  SELECT id, item_id, dept_id, cat_id, store_id, state_id,
         CAST(substr(d, 3) AS INTEGER) AS day_num, d, CAST(sales AS SMALLINT) AS sales
  FROM (UNPIVOT wide ON COLUMNS('^d_') INTO NAME d VALUE sales)
),
cal AS (
  SELECT date, wm_yr_wk, CAST(wday AS SMALLINT) AS wday, CAST(month AS SMALLINT) AS month,
         CAST(year AS SMALLINT) AS year, d,
         CASE WHEN wday IN (1, 2) THEN 1 ELSE 0 END AS is_weekend,
         COALESCE(event_name_1, 'None') AS event_name_1, COALESCE(event_type_1, 'None') AS event_type_1,
         snap_CA, snap_TX, snap_WI
  FROM calendar
),
prices AS (SELECT DISTINCT store_id, item_id, wm_yr_wk, sell_price FROM sell_prices),
master AS (
  SELECT f.id, f.item_id, f.dept_id, f.cat_id, f.store_id, f.state_id, c.date, c.wm_yr_wk, c.wday,
         c.month, c.year, c.is_weekend, c.event_name_1, c.event_type_1,
         CAST(CASE f.state_id WHEN 'CA' THEN c.snap_CA WHEN 'TX' THEN c.snap_TX
                              WHEN 'WI' THEN c.snap_WI ELSE 0 END AS TINYINT) AS active_snap_day,
         COALESCE(p.sell_price, 0.0) AS sell_price, f.sales,
         CAST(ROUND(CAST(f.sales AS DECIMAL(12, 0)) * CAST(COALESCE(p.sell_price, 0.0) AS DECIMAL(20, 6)), 2)
              AS DOUBLE) AS daily_revenue
  FROM fact f
  JOIN cal c ON f.d = c.d
  LEFT JOIN prices p ON p.store_id = f.store_id AND p.item_id = f.item_id AND p.wm_yr_wk = c.wm_yr_wk
)"""

MASTER_PANEL_SQL = f"WITH {MASTER_PANEL_CTES} SELECT * FROM master"

PRICE_HISTORY_CTES = """
price_history AS (
  SELECT store_id, item_id, wm_yr_wk, sell_price, rolling_max_52wk_price,
         CASE WHEN rolling_max_52wk_price <> 0 THEN
           CAST(ROUND((CAST(rolling_max_52wk_price AS DECIMAL(18, 6)) - CAST(sell_price AS DECIMAL(18, 6)))
                      * 100 / CAST(rolling_max_52wk_price AS DECIMAL(18, 6)), 2) AS DOUBLE) END
           AS price_discount_pct,
         CASE WHEN sell_price < rolling_max_52wk_price THEN 1 ELSE 0 END AS is_on_sale
  FROM (
    SELECT *, MAX(sell_price) OVER (PARTITION BY store_id, item_id ORDER BY wm_yr_wk
                                    ROWS BETWEEN 52 PRECEDING AND CURRENT ROW) AS rolling_max_52wk_price
    FROM (SELECT DISTINCT store_id, item_id, wm_yr_wk, sell_price FROM sell_prices)
  )
)"""

PRICE_HISTORY_SQL = f"WITH {PRICE_HISTORY_CTES} SELECT * FROM price_history"

DAILY_SALES_FACT_SQL = """
WITH wide AS (SELECT DISTINCT * FROM sales_train)
SELECT id, item_id, dept_id, cat_id, store_id, state_id, CAST(substr(d, 3) AS INTEGER) AS day_num, d,
       CAST(sales AS SMALLINT) AS sales
FROM (UNPIVOT wide ON COLUMNS('^d_') INTO NAME d VALUE sales)"""
