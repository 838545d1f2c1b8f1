"""Item segmentation: ABC by revenue, XYZ by volatility, their matrix, dead stock and Pareto views.

Running revenue shares need a global order of items. A single ordered window
would put the whole catalogue in one task, so ``running_share`` ranks items by
revenue with a range-partitioned sort, takes running sums inside each range
partition, and adds the totals of the earlier partitions (one small row per
partition, joined back). The catalogue never passes through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.config import ABC_XYZ_POLICIES
from shelfcast.functions.numeric import cents_to_dollars, div_round, sample_std_from_sums, to_cents


def item_revenue_cents(master: DataFrame) -> DataFrame:
    """All-time revenue per item in whole cents."""
    return master.groupBy("item_id").agg(F.sum(to_cents(F.col("daily_revenue"))).alias("cents"))


def running_share(items: DataFrame, value: str, key: str, group: str | None = None) -> DataFrame:
    """Rank rows by ``value`` descending (ties by ``key``), within ``group`` if given, with running totals.

    Adds ``item_rank`` (1-based), ``running`` (including the row), ``total`` and
    ``n_total`` (of the group, or of all rows). A range-partitioned sort spreads
    the rows over ordered partitions; running sums are taken inside each
    partition and offset by the sums of the earlier partitions of the same
    group (one small row per group and partition). No group, however large,
    has to fit in one task.
    """
    g = [F.col(group)] if group else []
    order = [F.col(value).desc(), F.col(key)]
    ordered = items.repartitionByRange(*g, *order).sortWithinPartitions(*g, *order)
    # written once: both branches below must see the same partition numbers
    tagged = ordered.withColumn("_part", F.spark_partition_id()).checkpoint()
    gkeys = ["_part"] + ([group] if group else [])
    w = Window.partitionBy(*gkeys).orderBy(*order)
    local = tagged.select("*", F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
                          .alias("_local_run"), F.row_number().over(w).alias("_local_rank"))
    parts = tagged.groupBy(*gkeys).agg(F.sum(value).alias("_psum"), F.count("*").alias("_pcnt"))
    within = Window.partitionBy(*([group] if group else [])).orderBy("_part")
    whole = Window.partitionBy(*([group] if group else []))
    offsets = parts.select(*gkeys,
                           F.coalesce(F.sum("_psum").over(within.rowsBetween(Window.unboundedPreceding, -1)),
                                      F.lit(0)).alias("_off_sum"),
                           F.coalesce(F.sum("_pcnt").over(within.rowsBetween(Window.unboundedPreceding, -1)),
                                      F.lit(0)).alias("_off_cnt"),
                           F.sum("_psum").over(whole).alias("total"), F.sum("_pcnt").over(whole).alias("n_total"))
    j = local.join(F.broadcast(offsets), gkeys)
    return j.select(*items.columns, (F.col("_local_rank") + F.col("_off_cnt")).cast("int").alias("item_rank"),
                    (F.col("_local_run") + F.col("_off_sum")).alias("running"), "total", "n_total")


def abc_classes(master: DataFrame, a: float = 0.80, b: float = 0.95) -> DataFrame:
    """A, B or C per item by cumulative share of all revenue, the item included (highest revenue first)."""
    ranked = running_share(item_revenue_cents(master), "cents", "item_id")
    run, tot = F.col("running").cast("decimal(38,0)"), F.col("total").cast("decimal(38,0)")
    # share <= cut  <=>  running * 100 <= cut_pct * total, in exact integers
    a_pct, b_pct = int(round(a * 100)), int(round(b * 100))
    cls = (F.when(run * 100 <= tot * a_pct, F.lit("A")).when(run * 100 <= tot * b_pct, F.lit("B"))
           .otherwise(F.lit("C")))
    return ranked.select("item_id", cents_to_dollars(F.col("cents")).alias("annual_revenue"),
                         div_round(run * 100, tot, 2).alias("cumulative_revenue_pct"), cls.alias("abc_class"))


def xyz_classes(master: DataFrame, x: float = 0.5, y: float = 1.0) -> DataFrame:
    """X, Y or Z per item by the coefficient of variation of its daily sales over all store-days."""
    s = F.col("sales").cast("long")
    agg = master.groupBy("item_id").agg(F.count("*").alias("n"), F.sum(s).alias("s1"), F.sum(s * s).alias("s2"))
    n, s1 = F.col("n"), F.col("s1")
    std = sample_std_from_sums(n, s1, F.col("s2"))
    mean = s1.cast("double") / n.cast("double")
    cv = F.when(s1 != 0, std / mean)
    cls = F.when(cv < x, F.lit("X")).when(cv <= y, F.lit("Y")).otherwise(F.lit("Z"))
    return agg.select("item_id", div_round(s1, n, 4).alias("mean_daily_sales"), F.round(std, 4).alias("std_daily_sales"),
                      F.round(cv, 2).alias("cv_volatility"), cls.alias("xyz_class"))


def abc_xyz_matrix(abc: DataFrame, xyz: DataFrame) -> DataFrame:
    """The nine-cell ABC-XYZ matrix per item with its recommended inventory policy."""
    j = abc.join(xyz, "item_id", "inner")
    cell = F.concat(F.col("abc_class"), F.col("xyz_class"))
    policy = F.element_at(F.create_map(*[F.lit(v) for kv in ABC_XYZ_POLICIES.items() for v in kv]), cell)
    return j.select("item_id", "annual_revenue", "abc_class", "cv_volatility", "xyz_class",
                    cell.alias("abc_xyz_matrix_cell"), policy.alias("recommended_inventory_policy"))


def abc_xyz_summary(matrix: DataFrame) -> DataFrame:
    """Item count, revenue and mean (rounded) volatility per matrix cell."""
    agg = matrix.groupBy("abc_xyz_matrix_cell", "recommended_inventory_policy").agg(
        F.count("*").alias("sku_count"), F.sum(to_cents(F.col("annual_revenue"))).alias("cents"),
        F.sum(to_cents(F.col("cv_volatility"))).alias("cv_c"), F.count("cv_volatility").alias("cv_n"))
    return agg.select("abc_xyz_matrix_cell", "recommended_inventory_policy", "sku_count",
                      cents_to_dollars(F.col("cents")).alias("total_cell_revenue"),
                      (div_round(F.col("cv_c"), F.col("cv_n"), 0) / 100.0).alias("avg_cell_volatility"))


def dead_stock(master: DataFrame, as_of: str = "2024-01-27", days: int = 90) -> DataFrame:
    """Series with no sale for at least ``days`` days before ``as_of`` (series that never sold are absent)."""
    sold = master.filter(F.col("sales") > 0)
    agg = sold.groupBy("store_id", "item_id").agg(
        F.max("date").alias("last_active_sale_date"), F.count("*").alias("n"),
        F.sum(to_cents(F.col("sell_price"))).alias("pc"))
    out = agg.select("store_id", "item_id", "last_active_sale_date",
                     F.datediff(F.lit(as_of).cast("date"), F.col("last_active_sale_date")).cast("int")
                     .alias("days_since_last_sale"),
                     (div_round(F.col("pc"), F.col("n"), 0) / 100.0).alias("unit_cost_price"))
    return out.filter(F.col("days_since_last_sale") >= days).orderBy(
        F.col("days_since_last_sale").desc(), "store_id", "item_id")


def pareto_concentration(master: DataFrame, top: float = 0.20) -> DataFrame:
    """Share of each department's revenue earned by its top 20% of items.

    Items are ranked within their department with ``running_share``, so even a
    department holding most of the catalogue is ranked across many tasks.
    """
    items = master.groupBy("dept_id", "item_id").agg(F.sum(to_cents(F.col("daily_revenue"))).alias("cents"))
    ranked = running_share(items, "cents", "item_id", group="dept_id")
    top_pct = int(round(top * 100))
    in_top = F.col("item_rank") * 100 <= F.col("n_total") * top_pct
    agg = ranked.groupBy("dept_id").agg(F.max("n_total").alias("n"), F.max("total").alias("tot"),
                                        F.sum(F.when(in_top, F.col("cents")).otherwise(F.lit(0))).alias("topc"))
    return agg.select("dept_id", F.col("n").alias("total_dept_items"),
                      div_round(F.col("n") * top_pct, F.lit(100), 0).alias("top_20_pct_item_count"),
                      cents_to_dollars(F.col("topc")).alias("top_20_pct_revenue"),
                      F.when(F.col("tot") != 0, div_round(F.col("topc") * 100, F.col("tot"), 2))
                      .alias("revenue_captured_by_top_20_pct_items"))


def pareto_curve(master: DataFrame, share: float = 80.0) -> DataFrame:
    """Cumulative revenue share against cumulative item share, with the first point at ``share`` percent.

    The first qualifying rank is a one-row aggregate, attached to every item by
    an equi-join on a constant key with that single row broadcast.
    """
    ranked = running_share(item_revenue_cents(master), "cents", "item_id")
    cum = F.col("running").cast("double") * 100 / F.col("total").cast("double")
    reached = F.col("running").cast("decimal(38,0)") * 100 >= F.col("total").cast("decimal(38,0)") * F.lit(share)
    pts = ranked.select("item_id", "item_rank", "running", "total", "n_total", reached.alias("_reached"),
                        F.lit(1).alias("_one"))
    first = pts.filter("_reached").agg(F.min("item_rank").alias("_first")).withColumn("_one", F.lit(1))
    out = pts.join(F.broadcast(first), "_one", "left")
    return out.select("item_id", "item_rank",
                      (F.col("item_rank") * 100.0 / F.col("n_total")).alias("item_pct"),
                      cum.alias("cumulative_revenue_pct"),
                      F.coalesce(F.col("item_rank") == F.col("_first"), F.lit(False)).alias("is_pareto_point"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), composed after the master panel CTEs; used by tests.
# ---------------------------------------------------------------------------------------

SEGMENT_CTES = """
abc AS (
  SELECT item_id, cents / 100.0 AS annual_revenue, ROUND(100.0 * run / tot, 2) AS cumulative_revenue_pct,
         CASE WHEN run * 100 <= tot * 80 THEN 'A' WHEN run * 100 <= tot * 95 THEN 'B' ELSE 'C' END AS abc_class
  FROM (SELECT item_id, cents, SUM(cents) OVER (ORDER BY cents DESC, item_id ROWS UNBOUNDED PRECEDING) AS run,
               SUM(cents) OVER () AS tot
        FROM (SELECT item_id, SUM(CAST(ROUND(daily_revenue * 100) AS BIGINT)) AS cents FROM master GROUP BY item_id))
),
xyz AS (
  SELECT item_id, ROUND(m, 4) AS mean_daily_sales, ROUND(s, 4) AS std_daily_sales, ROUND(s / m, 2) AS cv_volatility,
         CASE WHEN s / m < 0.5 THEN 'X' WHEN s / m <= 1.0 THEN 'Y' ELSE 'Z' END AS xyz_class
  FROM (SELECT item_id, AVG(sales) AS m0, NULLIF(AVG(sales), 0) AS m, STDDEV_SAMP(sales) AS s
        FROM master GROUP BY item_id)
),
matrix AS (
  SELECT a.item_id, a.annual_revenue, a.abc_class, x.cv_volatility, x.xyz_class,
         a.abc_class || x.xyz_class AS abc_xyz_matrix_cell,
         CASE a.abc_class || x.xyz_class
           WHEN 'AX' THEN 'Strict JIT / Daily Replenishment / 98% Service Level'
           WHEN 'AY' THEN 'Dynamic Safety Stock / Weekly Review / 95% Service Level'
           WHEN 'AZ' THEN 'Executive Priority Buffer / Dedicated Safety Stock / 95% Service Level'
           WHEN 'BX' THEN 'Bi-Weekly Automated Reorder / 92% Service Level'
           WHEN 'BY' THEN 'Standard Reorder Point (ROP) / 90% Service Level'
           WHEN 'BZ' THEN 'Consolidated Monthly Order / 88% Service Level'
           WHEN 'CX' THEN 'Bulk EOQ Purchasing / Quarterly Review / 85% Service Level'
           WHEN 'CY' THEN 'Min-Max Replenishment / 80% Service Level'
           WHEN 'CZ' THEN 'Make-to-Order / Stockout Acceptable / 75% Service Level' END AS recommended_inventory_policy
  FROM abc a JOIN xyz x ON a.item_id = x.item_id
)"""

ABC_XYZ_SUMMARY_SELECT = """
SELECT abc_xyz_matrix_cell, recommended_inventory_policy, COUNT(*) AS sku_count,
       ROUND(SUM(annual_revenue), 2) AS total_cell_revenue, ROUND(AVG(cv_volatility), 2) AS avg_cell_volatility
FROM matrix GROUP BY abc_xyz_matrix_cell, recommended_inventory_policy"""

DEAD_STOCK_SELECT = """
SELECT * FROM (
  SELECT store_id, item_id, MAX(date) AS last_active_sale_date,
         CAST(DATE '2024-01-27' - MAX(date) AS INTEGER) AS days_since_last_sale,
         ROUND(AVG(sell_price), 2) AS unit_cost_price
  FROM master WHERE sales > 0 GROUP BY store_id, item_id)
WHERE days_since_last_sale >= 90 ORDER BY days_since_last_sale DESC, store_id, item_id"""

PARETO_CONCENTRATION_SELECT = """
SELECT dept_id, MAX(n) AS total_dept_items, ROUND(MAX(n) * 0.2) AS top_20_pct_item_count,
       SUM(CASE WHEN rk * 100 <= n * 20 THEN cents ELSE 0 END) / 100.0 AS top_20_pct_revenue,
       CASE WHEN SUM(cents) <> 0 THEN
         ROUND(100.0 * SUM(CASE WHEN rk * 100 <= n * 20 THEN cents ELSE 0 END) / SUM(cents), 2) END
         AS revenue_captured_by_top_20_pct_items
FROM (SELECT dept_id, item_id, cents, ROW_NUMBER() OVER (PARTITION BY dept_id ORDER BY cents DESC, item_id) AS rk,
             COUNT(*) OVER (PARTITION BY dept_id) AS n
      FROM (SELECT dept_id, item_id, SUM(CAST(ROUND(daily_revenue * 100) AS BIGINT)) AS cents
            FROM master GROUP BY dept_id, item_id))
GROUP BY dept_id"""

PARETO_CURVE_SELECT = """
SELECT item_id, CAST(rk AS INTEGER) AS item_rank, 100.0 * rk / n AS item_pct, 100.0 * run / tot AS cumulative_revenue_pct,
       COALESCE(rk = MIN(CASE WHEN run * 100 >= tot * 80 THEN rk END) OVER (), FALSE) AS is_pareto_point
FROM (SELECT item_id, ROW_NUMBER() OVER (ORDER BY cents DESC, item_id) AS rk, COUNT(*) OVER () AS n,
             SUM(cents) OVER (ORDER BY cents DESC, item_id ROWS UNBOUNDED PRECEDING) AS run, SUM(cents) OVER () AS tot
      FROM (SELECT item_id, SUM(CAST(ROUND(daily_revenue * 100) AS BIGINT)) AS cents FROM master GROUP BY item_id))"""
