"""Named jobs: each takes a Spark session and the folder holding the raw inputs and returns a DataFrame.

A job wires the library's DataFrame operators to the inputs of one folder
through a shared ``RetailWorkspace``, so that a session running several jobs
builds the master panel and other shared tables once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.config import BACKTEST_RUN, LIVE_RUN
from shelfcast.operators import (diagnostics, exports, features, forecast_eval, inventory, method_choice, order_replay, panel,
                                 pricing, promotions, quality, reconcile, reports, segmentation, stock_actions)
from shelfcast.plans import forecaster
from shelfcast.plans.workspace import RetailWorkspace
from shelfcast.sources.tables import table_path
from shelfcast.streaming import feed


# First day of the backtest evaluation period (the 28 days before the live run).
BACKTEST_CUTOFF = "2023-12-30"


def _ws(spark: SparkSession, source_dir: str) -> RetailWorkspace:
    return RetailWorkspace.open(spark, source_dir)


# ----- panel ---------------------------------------------------------------------------

def build_master_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Master daily panel; publishes the cleaned calendar as a table and the panel as a view."""
    ws = _ws(spark, source_dir)
    ws.publish(ws.calendar_clean(), "dim_calendar_clean")
    master = ws.master()
    master.createOrReplaceTempView("vw_master_retail_analytics")
    return master


# ----- historical replenishment ---------------------------------------------------------

def historical_inventory_policy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Safety stock, reorder point and EOQ per series from history; published for later jobs."""
    ws = _ws(spark, source_dir)
    return ws.publish(ws.historical_policy(), "inventory_eoq_policies")


def current_stock_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest valid stock count per series, merged into the current-stock table."""
    ws = _ws(spark, source_dir)
    stored = ws.stored("current_stock")
    merged = inventory.upsert_stock_snapshot(ws.current_stock() if stored is None else stored, ws.raw("stock_counts"))
    return ws.publish(merged, "current_stock")


def stock_status(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = _ws(spark, source_dir)
    return inventory.stock_status(ws.historical_policy(), ws.current_stock())


def reorder_now(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which series each store must reorder now, how many units, and at what cost."""
    ws = _ws(spark, source_dir)
    return inventory.purchase_orders(inventory.stock_status(ws.historical_policy(), ws.current_stock()))


def store_transfer_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which units to move between stores before new ones are bought."""
    return stock_actions.store_transfer_plan(stock_status(spark, source_dir))


def purchase_order_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Today's reorder lines grouped into orders worth sending, written as CSV for the suppliers."""
    ws = _ws(spark, source_dir)
    batches = ws.publish(stock_actions.purchase_order_batches(reorder_now(spark, source_dir)), "purchase_orders")
    batches.write.csv(f"{ws.table_path('purchase_orders_csv')}-{uuid.uuid4().hex[:8]}", header=True)
    return batches


def lost_sales_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demand that stockouts have hidden, per run of empty days."""
    ws = _ws(spark, source_dir)
    return stock_actions.lost_sales_estimate(ws.master(), ws.raw("stock_counts"))


def replay_reorder_policy(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the reorder policy would have served the last year of sales."""
    ws = _ws(spark, source_dir)
    return order_replay.replay_reorder_policy(ws.master(), ws.raw("sell_prices"))


def plan_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """On which of the next 28 days to order each series, and how much."""
    return order_replay.plan_order_dates(inventory_policy(spark, source_dir), reconcile_proportional(spark, source_dir))


def reconcile_stock_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing units and unbooked deliveries between each two stock counts, with the uploaded sales merged in."""
    ws = _ws(spark, source_dir)
    sales_feed_upsert(spark, source_dir)
    return stock_actions.reconcile_stock_counts(ws.raw("stock_counts"), spark.table("fact_daily_sales_merged"),
                                                ws.historical_policy())


def plan_markdowns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The markdown that clears each overstocked series in time, and its cost."""
    return promotions.plan_markdowns(inventory_policy(spark, source_dir), _ws(spark, source_dir).series_attributes(),
                                     arc_elasticity(spark, source_dir))


def review_promotions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every past promotion gained, and the dip that followed."""
    ws = _ws(spark, source_dir)
    return promotions.review_promotions(ws.master(), ws.price_history())


# ----- layout and demand diagnostics -----------------------------------------------------

def schema_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns and types of the three raw inputs, to check files match the expected layout."""
    ws = _ws(spark, source_dir)
    return diagnostics.schema_profile(spark, {
        n: spark.read.parquet(table_path(source_dir, n)) for n in ("sales_train", "calendar", "sell_prices")})


def price_quality_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return diagnostics.price_quality_audit(_ws(spark, source_dir).raw("sell_prices"))


def series_lifespan(spark: SparkSession, source_dir: str) -> DataFrame:
    return diagnostics.series_lifespan(_ws(spark, source_dir).master())


def zero_inflation(spark: SparkSession, source_dir: str) -> DataFrame:
    return diagnostics.zero_inflation(_ws(spark, source_dir).master())


def demand_classification(spark: SparkSession, source_dir: str) -> DataFrame:
    return diagnostics.demand_classification(_ws(spark, source_dir).master())


def department_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return diagnostics.department_revenue_share(_ws(spark, source_dir).master())


def store_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return diagnostics.store_ranking(_ws(spark, source_dir).master())


def store_day_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return diagnostics.store_day_outliers(_ws(spark, source_dir).master())


def top_sales_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return diagnostics.top_sales_days(_ws(spark, source_dir).master())


def weekday_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return diagnostics.weekday_profile(_ws(spark, source_dir).master())


def snap_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    return diagnostics.snap_uplift(_ws(spark, source_dir).master())


def event_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    return diagnostics.event_impact(_ws(spark, source_dir).master())


def holiday_surge(spark: SparkSession, source_dir: str) -> DataFrame:
    return diagnostics.holiday_surge(_ws(spark, source_dir).master())


def monthly_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    return diagnostics.monthly_seasonality(_ws(spark, source_dir).master())


def weekend_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    return diagnostics.weekend_effect(_ws(spark, source_dir).master())


def store_yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return diagnostics.store_yoy_growth(_ws(spark, source_dir).master())


def monthly_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly KPIs per store and department, written as the reporting tool's KPI table."""
    ws = _ws(spark, source_dir)
    return ws.publish(diagnostics.monthly_kpis(ws.master(), ws.raw("sell_prices")), "fact_executive_kpis")


def event_eve_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = _ws(spark, source_dir)
    return diagnostics.event_eve_sales(ws.master(), ws.raw("calendar"))


# ----- prices and promotions -------------------------------------------------------------

def price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ws(spark, source_dir).price_history()


def arc_elasticity(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = _ws(spark, source_dir)
    return pricing.arc_elasticity(ws.master(), ws.price_history())


def promo_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = _ws(spark, source_dir)
    return pricing.promo_volume(ws.master(), ws.price_history())


def price_sensitive_items(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = _ws(spark, source_dir)
    return pricing.price_sensitive_items(ws.master(), ws.price_history())


def price_rigidity(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = _ws(spark, source_dir)
    return pricing.price_rigidity(ws.price_history(), ws.raw("calendar"))


def cannibalization(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = _ws(spark, source_dir)
    return pricing.cannibalization(ws.master(), ws.price_history())


def discount_erosion(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = _ws(spark, source_dir)
    return pricing.discount_erosion(ws.master(), ws.price_history())


def category_price_position(spark: SparkSession, source_dir: str) -> DataFrame:
    return pricing.category_price_position(_ws(spark, source_dir).master())


# ----- segmentation -----------------------------------------------------------------------

def abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    return segmentation.abc_classes(_ws(spark, source_dir).master())


def xyz_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    return segmentation.xyz_classes(_ws(spark, source_dir).master())


def abc_xyz_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _ws(spark, source_dir).master()
    return segmentation.abc_xyz_matrix(segmentation.abc_classes(m), segmentation.xyz_classes(m))


def abc_xyz_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return segmentation.abc_xyz_summary(abc_xyz_matrix(spark, source_dir))


def dead_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    return segmentation.dead_stock(_ws(spark, source_dir).master())


def pareto_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    return segmentation.pareto_concentration(_ws(spark, source_dir).master())


def pareto_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return segmentation.pareto_curve(_ws(spark, source_dir).master())


# ----- features ----------------------------------------------------------------------------

def sales_lags(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.sales_lags(_ws(spark, source_dir).master())


def rolling_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.rolling_stats(_ws(spark, source_dir).master())


def exponential_smoothing(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.exponential_smoothing(_ws(spark, source_dir).master())


def sale_recency(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.sale_recency(_ws(spark, source_dir).master())


def target_encoding(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.target_encoding(_ws(spark, source_dir).master())


def out_of_fold_encoding(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.out_of_fold_encoding(_ws(spark, source_dir).master())


def build_feature_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model-ready daily feature table, written for training jobs."""
    ws = _ws(spark, source_dir)
    return ws.publish(features.feature_store(ws.master(), ws.price_history()), "vw_model_feature_store")


def train_val_test_split(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = _ws(spark, source_dir)
    return features.train_val_test_split(ws.master(), ws.calendar_clean())


def build_enriched_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ws(spark, source_dir).enriched()


def calendar_features(spark: SparkSession, source_dir: str) -> DataFrame:
    df = features.calendar_features(_ws(spark, source_dir).enriched())
    return df.select("id", "d", "date", "day_of_month", "day_of_week", "quarter", "is_weekend", "is_month_start",
                     "is_month_end")


def discount_features(spark: SparkSession, source_dir: str) -> DataFrame:
    df = features.discount_features(_ws(spark, source_dir).enriched())
    return df.select("id", "d", "sell_price", "rolling_max_price", "price_discount_pct", "is_on_sale")


def price_ratio_feature(spark: SparkSession, source_dir: str) -> DataFrame:
    df = features.price_ratio_feature(_ws(spark, source_dir).enriched())
    return df.select("id", "d", "sell_price", "price_ratio_vs_category")


def lag_features(spark: SparkSession, source_dir: str) -> DataFrame:
    df = features.lag_features(_ws(spark, source_dir).enriched())
    return df.select("id", "d", "sales", "lag_7", "lag_14", "lag_28")


def rolling_features(spark: SparkSession, source_dir: str) -> DataFrame:
    df = features.rolling_features(features.lag_features(_ws(spark, source_dir).enriched()))
    return df.select("id", "d", "lag_7", "rolling_mean_7", "rolling_std_7", "rolling_mean_28", "rolling_std_28")


def ewma_feature(spark: SparkSession, source_dir: str) -> DataFrame:
    base = features.lag_features(_ws(spark, source_dir).enriched()).select(
        "store_id", "item_id", "id", "d", "date", "lag_7")
    return features.ewma_feature(base).select("id", "d", "lag_7", "ewma_7")


def activity_features(spark: SparkSession, source_dir: str) -> DataFrame:
    df = features.activity_features(_ws(spark, source_dir).enriched())
    return df.select("id", "d", "sales", "has_sale", "active_days_ratio_14d")


def build_model_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The model stage's full feature frame, persisted for fitting."""
    return _ws(spark, source_dir).model_features().select(*features.MODEL_FRAME_COLUMNS)


# ----- forecasts, reconciliation and the forecast policy ----------------------------------

def _live(ws: RetailWorkspace, run_id: str = LIVE_RUN) -> DataFrame:
    return ws.forecast_run(run_id)


def reconcile_proportional(spark: SparkSession, source_dir: str, run_id: str = LIVE_RUN) -> DataFrame:
    ws = _ws(spark, source_dir)
    return reconcile.reconcile_proportional(_live(ws, run_id), ws.series_attributes())


def forecast_summary(spark: SparkSession, source_dir: str, run_id: str = LIVE_RUN) -> DataFrame:
    ws = _ws(spark, source_dir)
    rec = reconcile.reconcile_proportional(_live(ws, run_id), ws.series_attributes())
    return inventory.forecast_summary(rec, ws.raw("sell_prices"), ws.raw("calendar"))


def inventory_policy(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = _ws(spark, source_dir)
    return inventory.inventory_policy(forecast_summary(spark, source_dir), ws.current_stock())


def policy_scenario_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = _ws(spark, source_dir)
    return inventory.policy_scenario_sweep(forecast_summary(spark, source_dir), ws.current_stock(),
                                           ws.raw("policy_scenarios"))


def class_service_policy(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = _ws(spark, source_dir)
    return inventory.class_service_policy(forecast_summary(spark, source_dir), ws.current_stock(),
                                          segmentation.abc_classes(ws.master()))


def newsvendor_fractile(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = _ws(spark, source_dir)
    return inventory.newsvendor_fractile(forecast_summary(spark, source_dir), ws.series_attributes())


def newsvendor_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    summary = forecast_summary(spark, source_dir)
    return inventory.newsvendor_quantity(newsvendor_fractile(spark, source_dir), summary)


def network_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.network_kpis(inventory_policy(spark, source_dir))


def critical_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.critical_alerts(inventory_policy(spark, source_dir))


def status_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = _ws(spark, source_dir)
    return reports.status_by_department(inventory_policy(spark, source_dir), ws.series_attributes())


def item_policy_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.item_policy_lookup(inventory_policy(spark, source_dir))


def status_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.status_distribution(inventory_policy(spark, source_dir))


def stock_ratio_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.stock_ratio_zones(inventory_policy(spark, source_dir))


def hierarchy_totals(spark: SparkSession, source_dir: str, run_id: str = LIVE_RUN) -> DataFrame:
    ws = _ws(spark, source_dir)
    return reconcile.hierarchy_totals(_live(ws, run_id), ws.series_attributes())


def reconcile_top_down(spark: SparkSession, source_dir: str) -> DataFrame:
    return reconcile.reconcile_top_down(_ws(spark, source_dir).master())


def reconcile_ols(spark: SparkSession, source_dir: str, run_id: str = LIVE_RUN) -> DataFrame:
    ws = _ws(spark, source_dir)
    sb, ub = reconcile.ols_inputs(ws.master(), _live(ws, run_id), ws.series_attributes())
    return reconcile.reconcile_ols(sb, ub)


def prediction_band(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.prediction_band(_live(_ws(spark, source_dir)))


def sales_forecast_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = _ws(spark, source_dir)
    return reports.sales_forecast_trend(ws.master(), _live(ws))


def moving_average_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.moving_average_baseline(_ws(spark, source_dir).master())


def baseline_forecasts(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _ws(spark, source_dir).master()
    return reports.baseline_forecasts(m, features.exponential_smoothing(m))


def choose_baseline_method(spark: SparkSession, source_dir: str) -> DataFrame:
    """The best simple forecasting method of each series, by a backtest from three past dates."""
    return method_choice.choose_baseline_method(_ws(spark, source_dir).master())


# ----- historical store reports -------------------------------------------------------------

def perishable_fractile(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.perishable_fractile(_ws(spark, source_dir).historical_policy())


def overstock_capital(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = _ws(spark, source_dir)
    return inventory.overstock_capital_by_store(inventory.stock_status(ws.historical_policy(), ws.current_stock()))


def stockout_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = _ws(spark, source_dir)
    status = inventory.stock_status(ws.historical_policy(), ws.current_stock())
    return inventory.stockout_revenue_by_store(status, ws.historical_policy())


def store_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = _ws(spark, source_dir)
    status = inventory.stock_status(ws.historical_policy(), ws.current_stock())
    return inventory.store_scorecard(status, ws.historical_policy())


# ----- forecast accuracy ------------------------------------------------------------------------

def _evaluation(ws: RetailWorkspace, cutoff: str = BACKTEST_CUTOFF, run_id: str = BACKTEST_RUN) -> DataFrame:
    return forecast_eval.evaluation_rows(ws.master(), ws.forecast_run(run_id), cutoff)


def wape_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast_eval.wape_comparison(_evaluation(_ws(spark, source_dir)))


def store_rmsse(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = _ws(spark, source_dir)
    return forecast_eval.store_rmsse(ws.master(), _evaluation(ws), BACKTEST_CUTOFF)


def series_rmsse(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = _ws(spark, source_dir)
    return forecast_eval.series_rmsse(ws.master(), _evaluation(ws), BACKTEST_CUTOFF)


def forecast_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast_eval.forecast_metrics(_evaluation(_ws(spark, source_dir)))


def wrmsse(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = _ws(spark, source_dir)
    return forecast_eval.wrmsse(ws.master(), ws.forecast_run(BACKTEST_RUN), BACKTEST_CUTOFF)


# ----- data quality and the upload feed ------------------------------------------------------

def trim_prelaunch(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.trim_prelaunch(_ws(spark, source_dir).master())


def sales_quality_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = _ws(spark, source_dir)
    return quality.sales_quality_audit(ws.raw("sales_train"), ws.raw("calendar"), ws.raw("sell_prices"))


def stock_count_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.stock_count_quality(_ws(spark, source_dir).raw("stock_counts"))


def sales_feed_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invalid feed rows with their reason, written to the quarantine table."""
    ws = _ws(spark, source_dir)
    q = quality.sales_feed_quarantine(ws.raw("sales_feed"), ws.series_attributes())
    return ws.publish(q, "sales_feed_quarantine")


def feed_arrival_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.feed_arrival_lag(_ws(spark, source_dir).raw("sales_feed"))


def _feed_folder(ws: RetailWorkspace) -> str:
    return f"{ws.tables_dir()}/feed-by-day"


def _uploads(ws: RetailWorkspace, source_dir: str) -> DataFrame:
    """All uploads, after new ones have been read; progress outlives the session."""
    folder = _feed_folder(ws)
    feed.store_uploads(ws.spark, table_path(source_dir, "sales_feed"), ws.series_attributes(), folder).awaitTermination()
    return feed.stored_uploads(ws.spark, folder)


def _daily(ws: RetailWorkspace, source_dir: str, name: str, figures) -> DataFrame:
    """A table of daily figures, after the days of new uploads have been brought up to date."""
    _uploads(ws, source_dir)
    feed.follow_days(ws.spark, _feed_folder(ws), name, figures).awaitTermination()
    return feed.day_table(ws.spark, _feed_folder(ws), name)


def sales_feed_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merged feed rows (latest report wins); the rejected rows are written as a table.

    The view ``fact_daily_sales_merged`` is the daily fact with the merged rows. Only the days with uploads are stored anew.
    """
    ws = _ws(spark, source_dir)
    fact = ws.master().select("store_id", "item_id", "date", "sales")

    def merged(winners: DataFrame, days: list) -> DataFrame:
        return feed.merge_into_daily_fact(fact.filter(F.col("date").isin(days)), winners).withColumnRenamed("date", "sale_date")

    changed = _daily(ws, source_dir, "merged_sales", merged).withColumnRenamed("sale_date", "date")
    same = fact.join(changed.select("date").distinct(), "date", "left_anti").withColumn("sales", F.col("sales").cast("int"))
    same.unionByName(changed).createOrReplaceTempView("fact_daily_sales_merged")
    uploads = feed.stored_uploads(spark, _feed_folder(ws))
    ws.publish(quality.rejected_rows(uploads), "sales_feed_quarantine")
    return feed.winning_rows(feed.accepted_feed(uploads))


def feed_store_day_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units per store and day; new uploads change the totals of their own days."""
    return _daily(_ws(spark, source_dir), source_dir, "store_day_totals", lambda winners, days: feed.store_day_totals(winners))


def live_reorder_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Series that uploaded sales have brought down to their reorder point; new uploads are read first."""
    uploads = _uploads(_ws(spark, source_dir), source_dir)
    return stock_actions.reorder_alerts(stock_status(spark, source_dir), feed.winning_rows(feed.accepted_feed(uploads)))


def live_forecast_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accuracy of the live forecast per store and day; new uploads change the figures of their own days."""
    ws = _ws(spark, source_dir)
    forecast = _live(ws)

    def figures(winners: DataFrame, days: list) -> DataFrame:
        return feed.live_accuracy(winners, forecast.filter(F.col("date").isin(days)))

    reported = _daily(ws, source_dir, f"accuracy-{LIVE_RUN}", figures)
    silent = forecast.join(reported.select(F.col("sale_date").alias("date")).distinct(), "date", "left_anti")
    nothing = feed.winning_rows(feed.accepted_feed(feed.stored_uploads(spark, _feed_folder(ws)))).filter(F.lit(False))
    return reported.unionByName(feed.live_accuracy(nothing, silent))


# ----- loading, exports and publishing --------------------------------------------------------

def load_sales_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated unpivot of the wide sales file, written as the long daily fact."""
    ws = _ws(spark, source_dir)
    return ws.publish(panel.daily_sales_fact(ws.raw("sales_train")), "fact_daily_sales")


def select_series(spark: SparkSession, source_dir: str, dept: str = "HOBBIES_2") -> DataFrame:
    """Wide rows of a chosen item list; here every item of one department, chosen with a semi-join."""
    wide = _ws(spark, source_dir).raw("sales_train")
    items = wide.filter(F.col("dept_id") == dept).select("item_id").distinct()
    return exports.select_series(wide, items)


def encode_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return exports.category_codes(_ws(spark, source_dir).raw("sales_train"))


def export_sample(spark: SparkSession, source_dir: str, n: int = 5000) -> DataFrame:
    ws = _ws(spark, source_dir)
    return exports.export_sample(ws.master(), ws.table_path("master_sample_csv"), n)


def publish_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = _ws(spark, source_dir)
    m = ws.master()
    return exports.publish_star_schema(ws, m, ws.calendar_clean(), segmentation.abc_classes(m),
                                       segmentation.xyz_classes(m))


def export_fact_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the recommendation and reconciled-forecast facts; return the recommendation read back by name."""
    ws = _ws(spark, source_dir)
    rec = reconcile.reconcile_proportional(_live(ws), ws.series_attributes())
    summary = inventory.forecast_summary(rec, ws.raw("sell_prices"), ws.raw("calendar"))
    policy = inventory.inventory_policy(summary, ws.current_stock())
    ws.publish(rec, "Fact_Daily_Sales_Reconciled")
    ws.publish(policy, "Fact_Inventory_Recommender")
    return spark.table("Fact_Inventory_Recommender")


def refresh_planning_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild all tables and views that reports read, switch to them at once, and count their rows by name."""
    ws = _ws(spark, source_dir)
    master, policy = ws.master(), ws.historical_policy()
    abc, xyz = (ws.shared(name, lambda build=build: build(master)) for name, build in (
        ("abc", segmentation.abc_classes), ("xyz", segmentation.xyz_classes)))
    tables = {
        "fact_daily_sales": panel.daily_sales_fact(ws.raw("sales_train")),
        "dim_calendar_clean": ws.calendar_clean(),
        "sku_intro_dates": diagnostics.series_lifespan(master),
        "item_price_history": ws.price_history(),
        "feature_lags": features.sales_lags(master),
        "feature_rolling_stats": features.rolling_stats(master),
        "inventory_abc_segmentation": abc,
        "inventory_xyz_segmentation": xyz,
        "inventory_abc_xyz_matrix": segmentation.abc_xyz_matrix(abc, xyz),
        "inventory_safety_stock": policy,
        "inventory_reorder_points": policy,
        "inventory_eoq_policies": policy,
        "inventory_current_status": inventory.stock_status(policy, ws.current_stock()),
        "fact_executive_kpis": diagnostics.monthly_kpis(master, ws.raw("sell_prices")),
    }
    views = {"vw_master_retail_analytics": master,
             "vw_model_feature_store": features.feature_store(master, ws.price_history())}
    contents = ws.release({n: ("table", df) for n, df in tables.items()} | {n: ("view", df) for n, df in views.items()})
    counts = [(r["relation_name"], r["relation_type"], spark.table(r["relation_name"]).count()) for r in contents.collect()]
    return spark.createDataFrame(counts, "relation_name string, relation_type string, row_count long")


def approx_demand_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return exports.approx_demand_quantiles(_ws(spark, source_dir).master())


def approx_active_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return exports.active_items(_ws(spark, source_dir).master())


# ----- the global demand model ------------------------------------------------------------------

def _codes(ws: RetailWorkspace) -> DataFrame:
    return ws.shared("category_codes", lambda: exports.category_codes(ws.raw("sales_train")))


def _split_rows(ws: RetailWorkspace) -> DataFrame:
    return ws.shared("model_split", lambda: forecaster.with_codes(
        forecaster.temporal_split(ws.model_features()), _codes(ws)))


def _model(ws: RetailWorkspace, name: str, fit) -> forecaster.BoostedTrees:
    """The model ``name``, fitted once and saved with its category codes."""
    def build():
        model = fit(_split_rows(ws))
        model.save(ws.spark, ws.table_path(name))
        _codes(ws).write.parquet(ws.table_path(f"{name}/codes"))
        return model
    return ws.remember(name, build)


def _tweedie_model(ws: RetailWorkspace) -> forecaster.BoostedTrees:
    return _model(ws, "model_tweedie", forecaster.fit_tweedie)


def temporal_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return _split_rows(_ws(spark, source_dir)).select("id", "d", "date", "split")


def _validation_predictions(ws: RetailWorkspace, model) -> DataFrame:
    val = _split_rows(ws).filter(F.col("split") == "validation")
    return forecaster.predict(model, val).select("id", "date", "sales", "prediction")


def fit_tweedie_forecaster(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = _ws(spark, source_dir)
    return _validation_predictions(ws, _tweedie_model(ws))


def fit_squared_forecaster(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = _ws(spark, source_dir)
    return _validation_predictions(ws, _model(ws, "model_squared", forecaster.fit_squared))


def fit_poisson_forecaster(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = _ws(spark, source_dir)
    return _validation_predictions(ws, _model(ws, "model_poisson", forecaster.fit_poisson))


def validate_forecaster(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = _ws(spark, source_dir)
    return forecaster.accuracy(_validation_predictions(ws, _tweedie_model(ws)))


def predict_demand(spark: SparkSession, source_dir: str, horizon: int = 28) -> DataFrame:
    """Score the saved model on the feature rows of the last ``horizon`` history days."""
    ws = _ws(spark, source_dir)
    _tweedie_model(ws)
    model = forecaster.BoostedTrees.load(spark, ws.table_path("model_tweedie"))
    rows = forecaster.with_codes(ws.model_features(), spark.read.parquet(ws.table_path("model_tweedie/codes")))
    last = rows.agg(F.max("date").alias("_last"))
    recent = rows.withColumn("_one", F.lit(1)).join(F.broadcast(last.withColumn("_one", F.lit(1))), "_one") \
        .filter(F.col("date") > F.date_sub("_last", horizon))
    scored = forecaster.predict(model, recent)
    return scored.select("store_id", "item_id", "date", F.col("prediction").alias("predicted_sales"))


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = _ws(spark, source_dir)
    pairs = forecaster.feature_importance(_tweedie_model(ws))
    return spark.createDataFrame(pairs, "feature string, importance double")


def tweedie_glm_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    terms = forecaster.tweedie_glm_demand(_ws(spark, source_dir).master())
    return spark.createDataFrame(terms, "term string, coefficient double")


def replenishment_run(spark: SparkSession, source_dir: str, horizon: int = 28) -> DataFrame:
    """Features shifted by the horizon, one global model, forecasts of the last 28 days, reconciliation,
    the per-series policy and the two written facts."""
    ws = _ws(spark, source_dir)
    feats = ws.shared("shifted_features", lambda: features.shifted_features(ws.enriched(), horizon))
    rows = ws.shared("shifted_split", lambda: forecaster.with_codes(
        forecaster.temporal_split(feats, val_days=horizon), _codes(ws)))
    model = ws.remember("model_replenishment", lambda: forecaster.fit_tweedie(rows))
    scored = forecaster.predict(model, rows.filter(F.col("split") == "validation"))
    ws.publish(forecaster.accuracy(scored), "replenishment_holdout_accuracy")
    fc = scored.select("store_id", "item_id", "date", F.col("prediction").alias("predicted_sales"))
    rec = ws.publish(reconcile.reconcile_proportional(fc, ws.series_attributes()), "Fact_Daily_Sales_Reconciled_Run")
    summary = inventory.forecast_summary(rec, ws.raw("sell_prices"), ws.raw("calendar"))
    policy = inventory.inventory_policy(summary, ws.current_stock())
    return ws.publish(policy, "Fact_Inventory_Recommender_Run")


def forecast_next_28_days(spark: SparkSession, source_dir: str, horizon: int = 28, max_trees: int = 1200) -> DataFrame:
    """Daily forecasts of every series for the days after the history, stored as a new forecast run.

    The accuracy on held-out history days and the model with its category codes are stored as well.
    """
    ws = _ws(spark, source_dir)
    wide = panel.with_future_days(ws.raw("sales_train"), horizon)
    rows = ws.shared("future_features", lambda: forecaster.with_codes(features.shifted_features(panel.enriched_panel(
        wide, ws.raw("calendar"), ws.raw("sell_prices")), horizon), _codes(ws)))
    last = max(int(c[2:]) for c in wide.columns if c.startswith("d_")) - horizon
    day = F.substring("d", 3, 9).cast("int")
    final, trial = ws.remember("model_future", lambda: forecaster.fit_for_future(rows, horizon, max_trees))
    past = forecaster.without_gaps(rows.filter(F.col("sales").isNotNull() & (day > last - horizon)))
    ws.publish(forecaster.accuracy(forecaster.predict(trial, past)), "future_holdout_accuracy")
    folder = ws.table_path(f"model_future-{uuid.uuid4().hex[:8]}")
    final.save(spark, folder)
    _codes(ws).write.parquet(f"{folder}/codes")
    future = forecaster.without_gaps(rows.filter(day > last))
    start = future.agg(F.min("date")).first()[0]
    run = forecaster.predict(final, future).select(
        F.concat(F.lit("fc_"), F.date_format(F.lit(start), "yyyyMMdd"), F.lit("_model")).alias("run_id"), "store_id",
        "item_id", "date", F.col("prediction").alias("predicted_sales"), F.current_timestamp().alias("created_at"))
    return ws.publish(run, "forecast_runs").select("store_id", "item_id", "date", "predicted_sales")
