"""Hierarchical forecast totals and reconciliation.

Hierarchy levels are expanded per row (one row per level the series belongs
to) and aggregated in one shuffle with map-side partial aggregation, the same
plan Spark uses for grouping sets. Group totals that a method needs are
aggregates joined back on the group key, never windows over a coarse key, so a
flagship store's rows are reduced before they move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.panel import join_series
from shelfcast.sources.tables import SERIES_KEY


def reconcile_proportional(forecast: DataFrame, attrs: DataFrame, shrink: float = 0.98) -> DataFrame:
    """Shrink-and-share reconciliation within each store-department.

    T is the group's forecast total over all dates and share = p / T (0 when
    T <= 0); reconciled = max(0, round_half_even(shrink p + (1 - shrink) T share, 2)).
    """
    rows = join_series(forecast, attrs.select(*SERIES_KEY, "dept_id"))
    totals = rows.groupBy("store_id", "dept_id").agg(F.sum("predicted_sales").alias("_t"))
    j = rows.join(totals, ["store_id", "dept_id"], "inner")
    p, t = F.col("predicted_sales"), F.col("_t")
    share = F.when(t > 0, p / t).otherwise(F.lit(0.0))
    val = F.bround(F.lit(shrink) * p + F.lit(round(1.0 - shrink, 12)) * t * share, 2)
    rec = F.when(val < 0, F.lit(0.0)).otherwise(val)
    return j.select("store_id", "item_id", "dept_id", "date", "predicted_sales", rec.alias("reconciled_sales"))


def _level_nodes(levels: list[tuple[str, str]]) -> Column:
    """One (level, node) struct per hierarchy level of the row, exploded; nodes are SQL expressions."""
    return F.explode(F.array(*[F.struct(F.lit(name).alias("level"), F.expr(node).cast("string").alias("node"))
                               for name, node in levels]))


# Product and store hierarchy levels, as (level, node expression).
PRODUCT_STORE_LEVELS = [
    ("total", "'all'"), ("state", "state_id"), ("store", "store_id"), ("cat", "cat_id"), ("dept", "dept_id"),
    ("item", "item_id"),
]


def hierarchy_totals(forecast: DataFrame, attrs: DataFrame, levels=None) -> DataFrame:
    """Daily forecast totals at every hierarchy level (unclipped)."""
    levels = levels or PRODUCT_STORE_LEVELS
    rows = join_series(forecast, attrs.select(*SERIES_KEY, "state_id", "cat_id", "dept_id"), "left")
    expanded = rows.select("date", "predicted_sales", _level_nodes(levels).alias("_ln"))
    return expanded.groupBy(F.col("_ln.level").alias("level"), F.col("_ln.node").alias("node"), "date").agg(
        F.sum("predicted_sales").alias("predicted_total"))


def reconcile_top_down(master: DataFrame, horizon: int = 28) -> DataFrame:
    """Split each store's daily stand-in forecast to its series by their recent share of sales.

    The store forecast for day t is the store's sales on t - horizon; shares are
    each series' sales over the last ``horizon`` history days over its store's
    (equal shares when the store sold nothing).
    """
    last = master.agg(F.max("date").alias("last")).collect()[0]["last"]
    recent = master.filter(F.col("date") > F.date_sub(F.lit(last), horizon))
    sold = F.when(F.col("date") > F.date_sub(F.lit(last), horizon), F.col("sales").cast("long"))
    ser = master.groupBy(*SERIES_KEY).agg(F.coalesce(F.sum(sold), F.lit(0)).alias("_s"))
    store = ser.groupBy("store_id").agg(F.sum("_s").alias("_st"), F.count("*").alias("_n"))
    shares = ser.join(store, "store_id").select(
        *SERIES_KEY, F.when(F.col("_st") != 0, F.col("_s") / F.col("_st")).otherwise(F.lit(1.0) / F.col("_n"))
        .alias("share"))
    parent = recent.groupBy("store_id", "date").agg(F.sum(F.col("sales").cast("long")).alias("_p")).select(
        "store_id", F.date_add("date", horizon).alias("date"), F.col("_p").cast("double").alias("parent_forecast"))
    j = shares.join(parent, "store_id", "inner")
    return j.select(*SERIES_KEY, "date", "parent_forecast", "share",
                    (F.col("parent_forecast") * F.col("share")).alias("top_down_forecast"))


def reconcile_ols(series_base: DataFrame, upper_base: DataFrame) -> DataFrame:
    """Least-squares coherent forecasts on a tree (identity weights), two passes per date.

    ``series_base`` holds (store_id, dept_id, state_id, item_id, date, base) per
    series; ``upper_base`` holds (level, node, date, base) for the total,
    state, store and store-department nodes. Going up, a leaf has z = base and
    v = 1; a parent whose children sum to Z and V gets z = (V base + Z) / (V + 1)
    and v = V / (V + 1). Going down the root keeps z and a child gets
    z + (v / V) (parent result - Z). The result equals the projection of the
    base forecasts onto the coherent subspace, without forming a matrix.
    (Z and V are held as kids_z and kids_v: column names are case-insensitive.)
    """
    # every level table feeds both passes; reliable checkpoints (in the shared checkpoint
    # folder) materialise each once instead of recomputing the chain below it
    ub = upper_base.select("level", "node", "date", F.col("base").alias("_ub")).checkpoint(eager=True)

    def upper(level: str) -> DataFrame:
        return ub.filter(F.col("level") == level).drop("level")

    leaves = series_base.select("state_id", "store_id", "dept_id", "item_id", "date", "base",
                                F.col("base").alias("z"), F.lit(1.0).alias("v")).checkpoint(eager=True)
    # up: store_dept
    sd = leaves.groupBy("state_id", "store_id", "dept_id", "date").agg(F.sum("z").alias("kids_z"), F.sum("v").alias("kids_v"))
    sd = sd.withColumn("node", F.concat_ws("|", "store_id", "dept_id")).join(upper("store_dept"), ["node", "date"], "left")
    sd = sd.select("*", F.coalesce("_ub", F.lit(0.0)).alias("b")).withColumns({
        "z": (F.col("kids_v") * F.col("b") + F.col("kids_z")) / (F.col("kids_v") + 1), "v": F.col("kids_v") / (F.col("kids_v") + 1)}).checkpoint(eager=True)
    st = sd.groupBy("state_id", "store_id", "date").agg(F.sum("z").alias("kids_z"), F.sum("v").alias("kids_v"))
    st = st.withColumn("node", F.col("store_id")).join(upper("store"), ["node", "date"], "left")
    st = st.select("*", F.coalesce("_ub", F.lit(0.0)).alias("b")).withColumns({
        "z": (F.col("kids_v") * F.col("b") + F.col("kids_z")) / (F.col("kids_v") + 1), "v": F.col("kids_v") / (F.col("kids_v") + 1)}).checkpoint(eager=True)
    sa = st.groupBy("state_id", "date").agg(F.sum("z").alias("kids_z"), F.sum("v").alias("kids_v"))
    sa = sa.withColumn("node", F.col("state_id")).join(upper("state"), ["node", "date"], "left")
    sa = sa.select("*", F.coalesce("_ub", F.lit(0.0)).alias("b")).withColumns({
        "z": (F.col("kids_v") * F.col("b") + F.col("kids_z")) / (F.col("kids_v") + 1), "v": F.col("kids_v") / (F.col("kids_v") + 1)}).checkpoint(eager=True)
    tot = sa.groupBy("date").agg(F.sum("z").alias("kids_z"), F.sum("v").alias("kids_v"))
    tot = tot.withColumn("node", F.lit("all")).join(upper("total"), ["node", "date"], "left")
    tot = tot.select("*", F.coalesce("_ub", F.lit(0.0)).alias("b")).withColumn(
        "r", (F.col("kids_v") * F.col("b") + F.col("kids_z")) / (F.col("kids_v") + 1)).checkpoint(eager=True)
    # down
    sa_r = sa.join(tot.select("date", F.col("r").alias("pr"), F.col("kids_z").alias("pZ"), F.col("kids_v").alias("pV")), "date") \
        .withColumn("r", F.col("z") + F.col("v") / F.col("pV") * (F.col("pr") - F.col("pZ"))).checkpoint(eager=True)
    st_r = st.join(sa_r.select("state_id", "date", F.col("r").alias("pr"), F.col("kids_z").alias("pZ"),
                               F.col("kids_v").alias("pV")), ["state_id", "date"]) \
        .withColumn("r", F.col("z") + F.col("v") / F.col("pV") * (F.col("pr") - F.col("pZ"))).checkpoint(eager=True)
    sd_r = sd.join(st_r.select("store_id", "date", F.col("r").alias("pr"), F.col("kids_z").alias("pZ"),
                               F.col("kids_v").alias("pV")), ["store_id", "date"]) \
        .withColumn("r", F.col("z") + F.col("v") / F.col("pV") * (F.col("pr") - F.col("pZ"))).checkpoint(eager=True)
    lf_r = leaves.join(sd_r.select("store_id", "dept_id", "date", F.col("r").alias("pr"), F.col("kids_z").alias("pZ"),
                                   F.col("kids_v").alias("pV")), ["store_id", "dept_id", "date"]) \
        .withColumn("r", F.col("z") + F.col("v") / F.col("pV") * (F.col("pr") - F.col("pZ")))

    def out(df: DataFrame, level: str, node: Column) -> DataFrame:
        return df.select(F.lit(level).alias("level"), node.alias("node"), "date", F.col("b").alias("base_forecast"),
                         F.col("r").alias("reconciled_forecast"))

    return (out(tot, "total", F.lit("all"))
            .unionByName(out(sa_r, "state", F.col("state_id")))
            .unionByName(out(st_r, "store", F.col("store_id")))
            .unionByName(out(sd_r, "store_dept", F.concat_ws("|", "store_id", "dept_id")))
            .unionByName(out(lf_r.withColumn("b", F.col("base")), "series", F.concat_ws("|", "store_id", "item_id"))))


def ols_inputs(master: DataFrame, forecast: DataFrame, attrs: DataFrame, lag_days: int = 28):
    """Base forecasts for ``reconcile_ols``: series from the forecast run (0 when missing) and upper nodes
    from their total sales ``lag_days`` earlier."""
    dates = forecast.select("date").distinct()
    series = master.select(*SERIES_KEY).distinct().join(
        attrs.select(*SERIES_KEY, "state_id", "dept_id"), SERIES_KEY, "inner")
    grid = series.crossJoin(dates)  # every series gets every forecast date
    sb = grid.join(forecast.select(*SERIES_KEY, "date", "predicted_sales"), [*SERIES_KEY, "date"], "left") \
        .select("state_id", "store_id", "dept_id", "item_id", "date",
                F.coalesce("predicted_sales", F.lit(0.0)).alias("base"))
    past = master.join(dates.select(F.date_sub("date", lag_days).alias("_d"), "date"),
                       master["date"] == F.col("_d"), "inner").drop(master["date"]).drop("_d")
    levels = [("total", "'all'"), ("state", "state_id"), ("store", "store_id"),
              ("store_dept", "concat_ws('|', store_id, dept_id)")]
    ub = past.select("date", F.col("sales").cast("long").alias("s"), _level_nodes(levels).alias("_ln")).groupBy(
        F.col("_ln.level").alias("level"), F.col("_ln.node").alias("node"), "date").agg(
        F.sum("s").cast("double").alias("base"))
    return sb, ub


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw forecasts and sales_train; used by tests.
# ---------------------------------------------------------------------------------------

LIVE_FORECAST_CTES = """
fc AS (SELECT DISTINCT store_id, item_id, date, predicted_sales FROM forecasts
       WHERE run_id = 'fc_20240127_live' AND predicted_sales IS NOT NULL),
attrs AS (SELECT DISTINCT store_id, item_id, dept_id, cat_id, state_id FROM sales_train),
rec AS (
  SELECT store_id, item_id, dept_id, date, predicted_sales,
         GREATEST(0.0, round_even(0.98 * predicted_sales
                                  + 0.02 * t * (CASE WHEN t > 0 THEN predicted_sales / t ELSE 0 END), 2))
           AS reconciled_sales
  FROM (SELECT f.*, a.dept_id, SUM(f.predicted_sales) OVER (PARTITION BY f.store_id, a.dept_id) AS t
        FROM fc f JOIN attrs a ON f.store_id = a.store_id AND f.item_id = a.item_id)
)"""

HIERARCHY_TOTALS_SELECT = """
SELECT level, node, date, SUM(predicted_sales) AS predicted_total FROM (
  SELECT 'total' AS level, 'all' AS node, date, predicted_sales FROM fc
  UNION ALL SELECT 'state', a.state_id, f.date, f.predicted_sales FROM fc f LEFT JOIN attrs a USING (store_id, item_id)
  UNION ALL SELECT 'store', f.store_id, f.date, f.predicted_sales FROM fc f
  UNION ALL SELECT 'cat', a.cat_id, f.date, f.predicted_sales FROM fc f LEFT JOIN attrs a USING (store_id, item_id)
  UNION ALL SELECT 'dept', a.dept_id, f.date, f.predicted_sales FROM fc f LEFT JOIN attrs a USING (store_id, item_id)
  UNION ALL SELECT 'item', f.item_id, f.date, f.predicted_sales FROM fc f)
GROUP BY level, node, date"""

# Composed after the master panel CTEs.
RECONCILE_TOP_DOWN_SELECT = """
, recent AS (SELECT * FROM master WHERE date > (SELECT MAX(date) FROM master) - INTERVAL 28 DAY),
ser AS (SELECT a.store_id, a.item_id, COALESCE(r.s, 0) AS s
        FROM (SELECT DISTINCT store_id, item_id FROM master) a
        LEFT JOIN (SELECT store_id, item_id, SUM(sales) AS s FROM recent GROUP BY store_id, item_id) r
          ON a.store_id = r.store_id AND a.item_id = r.item_id),
st AS (SELECT store_id, SUM(s) AS st, COUNT(*) AS n FROM ser GROUP BY store_id),
shares AS (SELECT ser.store_id, ser.item_id,
                  CASE WHEN st.st <> 0 THEN ser.s / st.st ELSE 1.0 / st.n END AS share
           FROM ser JOIN st ON ser.store_id = st.store_id),
parent AS (SELECT store_id, CAST(date + INTERVAL 28 DAY AS DATE) AS date,
                  CAST(SUM(sales) AS DOUBLE) AS parent_forecast
           FROM recent GROUP BY store_id, date)
SELECT s.store_id, s.item_id, p.date, p.parent_forecast, s.share, p.parent_forecast * s.share AS top_down_forecast
FROM shares s JOIN parent p ON s.store_id = p.store_id"""
