"""Readers for the raw retail inputs, with explicit schemas and layout checks.

Every input is read with a declared schema so that a file with a wrong layout
fails at the scan instead of producing silently wrong numbers downstream. The
wide sales file has one column per day; its schema is built from the file's
column names (day columns are found by the ``d_`` prefix) and checked.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SERIES_KEY = ["store_id", "item_id"]
ID_COLUMNS = ["id", "item_id", "dept_id", "cat_id", "store_id", "state_id"]

CALENDAR_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("wm_yr_wk", T.IntegerType()),
    T.StructField("wday", T.ShortType()),
    T.StructField("month", T.ShortType()),
    T.StructField("year", T.ShortType()),
    T.StructField("d", T.StringType()),
    T.StructField("event_name_1", T.StringType()),
    T.StructField("event_type_1", T.StringType()),
    T.StructField("event_name_2", T.StringType()),
    T.StructField("event_type_2", T.StringType()),
    T.StructField("snap_CA", T.ByteType()),
    T.StructField("snap_TX", T.ByteType()),
    T.StructField("snap_WI", T.ByteType()),
])

SELL_PRICES_SCHEMA = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("wm_yr_wk", T.IntegerType()),
    T.StructField("sell_price", T.DoubleType()),
])

SALES_FEED_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("units", T.IntegerType()),
    T.StructField("reported_at", T.TimestampType()),
])

FORECASTS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("predicted_sales", T.DoubleType()),
    T.StructField("created_at", T.TimestampType()),
])

STOCK_COUNTS_SCHEMA = T.StructType([
    T.StructField("count_id", T.LongType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("counted_at", T.TimestampType()),
    T.StructField("on_hand", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("note", T.StringType()),
])

POLICY_SCENARIOS_SCHEMA = T.StructType([
    T.StructField("scenario_id", T.IntegerType()),
    T.StructField("scenario_name", T.StringType()),
    T.StructField("lead_time_days", T.DoubleType()),
    T.StructField("lead_time_std_days", T.DoubleType()),
    T.StructField("service_z", T.DoubleType()),
    T.StructField("holding_rate", T.DoubleType()),
    T.StructField("order_cost", T.DoubleType()),
])

FIXED_SCHEMAS = {
    "calendar": CALENDAR_SCHEMA,
    "sell_prices": SELL_PRICES_SCHEMA,
    "sales_feed": SALES_FEED_SCHEMA,
    "forecasts": FORECASTS_SCHEMA,
    "stock_counts": STOCK_COUNTS_SCHEMA,
    "policy_scenarios": POLICY_SCENARIOS_SCHEMA,
}

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


class LayoutError(ValueError):
    """An input file does not have the expected columns or types."""


def table_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    path = os.path.join(source_dir, f"{name}.{fmt}")
    return path if os.path.exists(path) or "://" in source_dir else os.path.join(source_dir, name)


def read_table(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one of the fixed-layout inputs with its declared schema."""
    schema = FIXED_SCHEMAS[name]
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.option("header", True).csv(table_path(source_dir, name, "csv"))
    return reader.parquet(table_path(source_dir, name, fmt))


def wide_sales_schema(file_schema: T.StructType) -> T.StructType:
    """Build and validate the explicit schema of the wide sales file.

    The six id columns must be present; every ``d_`` column must hold integers.
    Day columns are typed SMALLINT (units per day).
    """
    names = [f.name for f in file_schema.fields]
    missing = [c for c in ID_COLUMNS if c not in names]
    if missing:
        raise LayoutError(f"wide sales file lacks id columns {missing}")
    day_fields = [f for f in file_schema.fields if f.name.startswith("d_")]
    if not day_fields:
        raise LayoutError("wide sales file has no d_ day columns")
    bad = [f.name for f in day_fields if not isinstance(f.dataType, _INTEGRAL)]
    if bad:
        raise LayoutError(f"day columns are not integer: {bad[:5]}")
    bad_names = [f.name for f in day_fields if not f.name[2:].isdigit()]
    if bad_names:
        raise LayoutError(f"day columns must be named d_<number>: {bad_names[:5]}")
    fields = [T.StructField(c, T.StringType()) for c in ID_COLUMNS]
    fields += [T.StructField(f.name, T.ShortType()) for f in day_fields]
    return T.StructType(fields)


def read_sales_wide(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Read the wide daily sales file with an explicit, validated schema.

    For Parquet the column list comes from the file footer (a metadata read, no
    data scan); day columns stored as wider integers are narrowed to SMALLINT.
    For CSV the header defines the columns and every day column is SMALLINT.
    """
    path = table_path(source_dir, "sales_train", fmt)
    if fmt == "csv":
        header = spark.read.option("header", True).csv(path).schema
        fields = [T.StructField(f.name, T.StringType() if not f.name.startswith("d_") else T.ShortType())
                  for f in header.fields]
        schema = wide_sales_schema(T.StructType(fields))
        return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)
    file_schema = spark.read.parquet(path).schema
    schema = wide_sales_schema(file_schema)
    if all(file_schema[f.name].dataType == f.dataType for f in schema.fields):
        return spark.read.schema(schema).parquet(path)
    df = spark.read.parquet(path)
    cols = []
    for f in schema.fields:
        c = df[f.name]
        cols.append(c if file_schema[f.name].dataType == f.dataType else c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def day_columns(wide: DataFrame) -> list[str]:
    return [c for c in wide.columns if c.startswith("d_")]
