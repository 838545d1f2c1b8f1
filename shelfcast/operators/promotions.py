"""Markdowns that clear excess stock, and what past promotions brought."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.config import STATUS_WARNING
from shelfcast.operators.panel import join_series
from shelfcast.sources.tables import SERIES_KEY

WEEK_KEY = [*SERIES_KEY, "wm_yr_wk"]


def plan_markdowns(policy: DataFrame, categories: DataFrame, elasticity: DataFrame, steps=(15, 20, 25),
                   within_days: int = 90) -> DataFrame:
    """The smallest markdown of ``steps`` (in percent) that clears each overstocked series' excess within the days given.

    ``categories`` has the ``cat_id`` of every series, and ``elasticity`` how demand reacts to prices per category. Demand
    that seems to rise with the price, or of which nothing is known, is taken not to react. Where no markdown is enough, the
    largest is chosen. Series without forecast demand have no days to clear, and those without a price no cost.
    """
    per_category = elasticity.select("cat_id", F.col("avg_arc_price_elasticity").alias("_e"))
    rows = join_series(policy.filter(F.col("status") == STATUS_WARNING), categories.select(*SERIES_KEY, "cat_id"), "left")
    rows = rows.join(per_category, "cat_id", "left").withColumns({
        "excess_units": (F.col("current_stock") - F.col("reorder_point") - F.col("eoq_reorder_qty")).cast("long"),
        "_e": F.when(F.col("_e") <= 0, F.col("_e")).otherwise(0.0)})

    def days(pct):
        return F.try_divide(F.col("excess_units"), F.col("pred_mean_demand") * F.pow(F.lit(1.0) - pct / F.lit(100.0), F.col("_e")))

    chosen = reduce(lambda larger, pct: F.when(days(F.lit(pct)) <= within_days, pct).otherwise(larger),
                    sorted(steps, reverse=True)[1:], F.lit(max(steps)))
    return rows.withColumn("markdown_pct", chosen).select(
        *SERIES_KEY, "excess_units", "markdown_pct", days(F.col("markdown_pct")).alias("days_to_clear"),
        (F.col("excess_units") * F.col("sell_price") * F.col("markdown_pct") / 100).alias("markdown_cost_dollars"))


def review_promotions(master: DataFrame, history: DataFrame, min_discount_pct: float = 10.0, weeks: int = 4) -> DataFrame:
    """Units and revenue that each promotion gained over the normal weeks before it, and the change in sales after it.

    A promotion is a series' run of discounted weeks with no normal week between them. All rows of a run have seen the same
    number of normal weeks, so that number names the run, and frames over it reach the normal weeks on both sides
    without a join.
    """
    units = master.groupBy(*WEEK_KEY).agg(F.sum(F.col("sales").cast("long")).alias("units"))
    rows = units.join(history.filter(F.col("sell_price") > 0), WEEK_KEY).withColumn(
        "_normal", ~F.coalesce(F.col("price_discount_pct") >= min_discount_pct, F.lit(False)))
    series = Window.partitionBy(*SERIES_KEY)
    rows = rows.withColumn("_run", F.count_if("_normal").over(series.orderBy("wm_yr_wk").rowsBetween(
        Window.unboundedPreceding, 0)))
    normal, by_run = F.when(F.col("_normal"), F.col("units")), series.orderBy("_run")
    rows = rows.withColumns({"_before": F.avg(normal).over(by_run.rangeBetween(1 - weeks, 0)),
                             "_after": F.avg(normal).over(by_run.rangeBetween(1, weeks))})
    gained = F.col("units") * F.col("sell_price") - F.col("_before") * F.col("rolling_max_52wk_price")
    runs = rows.filter(~F.col("_normal")).groupBy(*SERIES_KEY, "_run").agg(
        F.min("wm_yr_wk").alias("first_week"), F.max("wm_yr_wk").alias("last_week"), F.count("*").alias("promo_weeks"),
        F.sum("units").alias("promo_units"), F.max("_before").alias("normal_units"), F.max("_after").alias("_after"),
        F.sum(gained).alias("extra_revenue_dollars"))
    return runs.select(
        *SERIES_KEY, "first_week", "last_week", "promo_weeks", "promo_units", "normal_units",
        (F.col("promo_units") - F.col("promo_weeks") * F.col("normal_units")).alias("extra_units"), "extra_revenue_dollars",
        (F.col("_after") - F.col("normal_units")).alias("change_after"))
