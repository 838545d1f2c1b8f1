import datetime as dt

from pyspark.sql import functions as F

from shelfcast.operators import panel
from shelfcast.sources.tables import ID_COLUMNS

IDS = "id string, item_id string, dept_id string, cat_id string, store_id string, state_id string"


def _wide(spark):
    # made-up wide rows: a repeated id, NULL cells and a negative cell
    rows = [
        ("A_CA_1_evaluation", "A", "FOODS_1", "FOODS", "CA_1", "CA", 1, None, 3),
        ("A_CA_1_evaluation", "A", "FOODS_1", "FOODS", "CA_1", "CA", 1, None, 3),
        ("B_TX_1_evaluation", "B", "HOBBIES_1", "HOBBIES", "TX_1", "TX", 0, -2, None),
    ]
    return spark.createDataFrame(rows, IDS + ", d_1 smallint, d_2 smallint, d_3 smallint")


def _calendar(spark):
    rows = [(dt.date(2019, 2, 2) + dt.timedelta(days=i), 201901, (i % 7) + 1, 2, 2019, f"d_{i + 1}",
             "SuperBowl" if i == 1 else None, "Sporting" if i == 1 else None, None, None, 1, 0, i % 2)
            for i in range(3)]
    return spark.createDataFrame(rows, "date date, wm_yr_wk int, wday smallint, month smallint, year smallint, "
                                       "d string, event_name_1 string, event_type_1 string, event_name_2 string, "
                                       "event_type_2 string, snap_CA tinyint, snap_TX tinyint, snap_WI tinyint")


def test_unpivot_laws(spark):
    fact = panel.daily_sales_fact(_wide(spark), partitions=2)
    rows = sorted(fact.select("id", "day_num", "d", "sales").collect())
    # distinct ids x day columns minus NULL cells of distinct ids: 2 x 3 - 2
    assert len(rows) == 4
    assert [r.sales for r in rows if r.id.startswith("A")] == [1, 3]
    assert [(r.d, r.sales) for r in rows if r.id.startswith("B")] == [("d_1", 0), ("d_2", -2)]


def test_master_panel_prices_and_flags(spark):
    prices = spark.createDataFrame([("CA_1", "A", 201901, 2.5), ("CA_1", "A", 201901, 2.5),
                                    ("TX_1", "B", 201901, None)],
                                   "store_id string, item_id string, wm_yr_wk int, sell_price double")
    m = panel.master_panel(panel.daily_sales_fact(_wide(spark), 2), panel.clean_calendar(_calendar(spark)), prices)
    got = {(r.id[0], r.date.day): r for r in m.collect()}
    assert got[("A", 4)].daily_revenue == 7.5 and got[("A", 4)].sell_price == 2.5
    assert got[("B", 3)].sell_price == 0.0 and got[("B", 3)].daily_revenue == 0.0
    assert got[("B", 3)].event_name_1 == "SuperBowl" and got[("A", 2)].event_name_1 == "None"
    assert got[("A", 2)].active_snap_day == 1 and got[("B", 3)].active_snap_day == 0
    assert m.count() == 4


def test_enriched_panel_keeps_null_cells(spark):
    e = panel.enriched_panel(_wide(spark), _calendar(spark), spark.createDataFrame(
        [], "store_id string, item_id string, wm_yr_wk int, sell_price double"), partitions=2)
    assert e.count() == 6
    assert e.filter(F.col("sales").isNull()).count() == 2
    assert e.filter(F.col("sell_price").isNotNull()).count() == 0


def test_price_history_rolling_reference(spark):
    prices = spark.createDataFrame([("S", "I", 202001 + i, p) for i, p in enumerate([10.0, 8.0, None, 12.0, 9.0])],
                                   "store_id string, item_id string, wm_yr_wk int, sell_price double")
    h = {r.wm_yr_wk: r for r in panel.price_history(prices, lookback=2).collect()}
    assert h[202002].rolling_max_52wk_price == 10.0 and h[202002].price_discount_pct == 20.0
    assert h[202002].is_on_sale == 1 and h[202003].is_on_sale == 0 and h[202003].price_discount_pct is None
    # a 3-row frame: week 5 sees weeks 3..5
    assert h[202005].rolling_max_52wk_price == 12.0 and h[202005].price_discount_pct == 25.0


def test_wide_file_is_read_in_blocks_of_days(spark, tmp_path):
    """Spark's code for a row of thousands of columns is too long to compile, so no scan may read that many."""
    days = [n for n in range(1, 701) if n != 350]  # one day has no column
    ids = [F.lit(v).alias(c) for c, v in zip(ID_COLUMNS, ("i_S", "i", "D", "C", "S", "X"))]
    cells = [F.lit(None if n == 400 else n).cast("smallint").alias(f"d_{n}") for n in days]
    spark.range(2).select(*ids, *cells).write.parquet(f"{tmp_path}/sales")  # the row comes twice
    fact = panel.daily_sales_fact(spark.read.parquet(f"{tmp_path}/sales"), partitions=2)
    assert fact._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 3
    assert sorted((r["day_num"], r["sales"]) for r in fact.collect()) == [(n, n) for n in days if n != 400]


def test_prices_are_looked_up_once_a_week(spark):
    """A series meets its prices before its days become rows, and the panel has the rows of a join day by day."""
    days = [n for n in range(1, 401) if n != 30]  # one day has no column
    rows = [(item, *[None if n == 9 else n % 5 - 1 for n in days]) for item in ("A", "A", "B")]  # A's row comes twice
    wide = spark.createDataFrame(rows, "item_id string, " + ", ".join(f"d_{n} smallint" for n in days)).select(
        F.concat("item_id", F.lit("_S")).alias("id"), "item_id", F.lit("D").alias("dept_id"), F.lit("C").alias("cat_id"),
        F.lit("S").alias("store_id"), F.lit("CA").alias("state_id"), *[f"d_{n}" for n in days])
    # days 21 to 27 have no week, day 5 comes twice, and the last days have no sales
    calendar = spark.range(1, 411).union(spark.range(5, 6)).select(
        F.expr("date_add(DATE'2019-01-01', CAST(id AS INT))").alias("date"),
        F.expr("CASE WHEN id NOT BETWEEN 21 AND 27 THEN CAST(id AS INT) DIV 7 END").alias("wm_yr_wk"),
        F.lit(1).alias("wday"), F.lit(1).alias("month"), F.lit(2019).alias("year"), F.concat(F.lit("d_"), "id").alias("d"),
        *[F.lit(None).cast("string").alias(c) for c in ("event_name_1", "event_type_1", "event_name_2", "event_type_2")],
        *[(F.col("id") % 2).alias(c) for c in ("snap_CA", "snap_TX", "snap_WI")])
    prices = spark.range(0, 60, 2).select(F.lit("S").alias("store_id"), F.lit("A").alias("item_id"), F.col("id").cast("int").alias(
        "wm_yr_wk"), F.when(F.col("id") != 4, F.col("id") + 0.25).alias("sell_price"))
    clean = panel.clean_calendar(calendar)
    found = panel.master_panel_by_week(wide, clean, prices, 3)
    by_day = panel.master_panel(panel.daily_sales_fact(wide, 3), clean, prices)
    assert found.columns == by_day.columns == panel.MASTER_COLUMNS and found.dtypes == by_day.dtypes
    assert found.count() == 2 * (len(days) - 1 + 1)
    assert sorted(map(str, found.collect())) == sorted(map(str, by_day.collect()))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan[:plan.index("Generate explode")]
