"""A workspace: the raw inputs of one data folder and the derived tables jobs share.

Most analytics read the same master panel, price history and current stock.
A workspace plans each of them once per Spark application. Tables with a row
per series or week are kept persisted. The daily panels are not: they hold
hundreds of rows for each row of the sales file, and a report that reads them
anew computes only the columns and days that it needs. Persisted blocks keep
their lineage: if an executor is lost, Spark recomputes the missing partitions
from the sources.

Tables that a job publishes for later jobs (the "write ... as a table" steps)
outlive the session. They lie in the shared folder that holds the checkpoints
(``spark.checkpoint.dir``), apart for each source folder. Every publication is
a new version, which replaces the one before only once it is complete; old
versions stay until they are removed by hand.
"""

from __future__ import annotations

import hashlib
import os
import threading
import time
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources import tables as src

_LOCK = threading.Lock()
_REGISTRY: dict[tuple, "RetailWorkspace"] = {}


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with setCheckpointDir)."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; the workspace needs a shared folder for tables")
    return path


class RetailWorkspace:
    """Raw inputs and shared derived tables of one source folder in one Spark application."""

    def __init__(self, spark: SparkSession, source_dir: str, fmt: str = "parquet",
                 partitions: int | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.fmt = fmt
        self.partitions = partitions
        self._cache: dict[str, DataFrame] = {}
        self._run_dir: str | None = None
        self._lock = threading.RLock()

    @classmethod
    def open(cls, spark: SparkSession, source_dir: str, fmt: str = "parquet") -> "RetailWorkspace":
        key = (spark.sparkContext.applicationId, id(spark), os.path.abspath(source_dir) if "://" not in source_dir
               else source_dir, fmt)
        with _LOCK:
            ws = _REGISTRY.get(key)
            if ws is None:
                ws = cls(spark, source_dir, fmt)
                _REGISTRY[key] = ws
            return ws

    # ----- raw inputs -------------------------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        if name == "sales_train":
            return src.read_sales_wide(self.spark, self.source_dir, self.fmt)
        return src.read_table(self.spark, self.source_dir, name, self.fmt)

    # ----- shared derived tables --------------------------------------------------------
    def _shared(self, name: str, build, level=StorageLevel.MEMORY_AND_DISK) -> DataFrame:
        """Build a shared table once and persist it.

        The table's own plan is planned without adaptive re-planning, so its
        output partitioning is fixed: the panel, built clustered by series,
        reports that clustering to the queries reading it, and their series
        windows and per-series aggregates add no exchange. Queries over the
        persisted table still run adaptively.
        """
        with self._lock:
            df = self._cache.get(name)
            if df is None:
                plan = build()
                key = "spark.sql.adaptive.enabled"
                old = self.spark.conf.get(key, None)
                self.spark.conf.set(key, "false")
                try:
                    df = plan.persist(level)
                finally:
                    if old is None:
                        self.spark.conf.unset(key)
                    else:
                        self.spark.conf.set(key, old)
                self._cache[name] = df
            return df

    def _planned(self, name: str, build) -> DataFrame:
        """The plan of a daily panel, made once; every query runs only the part of it that it needs."""
        return self.remember(f"plan:{name}", build)

    def shared(self, name: str, build) -> DataFrame:
        """Any derived table, built once per workspace and persisted."""
        return self._shared(name, build)

    def remember(self, name: str, build):
        """Any result that is not persisted (a plan, a fitted model), built once per workspace."""
        with self._lock:
            key = f"obj:{name}"
            if key not in self._cache:
                self._cache[key] = build()
            return self._cache[key]

    def calendar_clean(self) -> DataFrame:
        from shelfcast.operators.panel import clean_calendar
        return self._shared("calendar_clean", lambda: clean_calendar(self.raw("calendar")))

    def master(self) -> DataFrame:
        from shelfcast.operators.panel import master_panel_by_week
        return self._planned("master", lambda: master_panel_by_week(
            self.raw("sales_train"), self.calendar_clean(), self.raw("sell_prices"), self.partitions))

    def enriched(self) -> DataFrame:
        from shelfcast.operators.panel import enriched_panel
        return self._planned("enriched", lambda: enriched_panel(
            self.raw("sales_train"), self.raw("calendar"), self.raw("sell_prices"), self.partitions))

    def model_features(self) -> DataFrame:
        """The enriched panel with every model feature, persisted for fitting."""
        from shelfcast.operators.features import build_features
        return self._shared("model_features", lambda: build_features(self.enriched()))

    def price_history(self) -> DataFrame:
        from shelfcast.operators.panel import price_history
        return self._shared("price_history", lambda: price_history(self.raw("sell_prices")))

    def series_attributes(self) -> DataFrame:
        """One row per series with its department, category and state, from the wide file."""
        return self._shared("series_attributes", lambda: self.raw("sales_train").select(
            "store_id", "item_id", "dept_id", "cat_id", "state_id").dropDuplicates(["store_id", "item_id"]))

    def current_stock(self) -> DataFrame:
        from shelfcast.operators.inventory import current_stock_snapshot
        return self._shared("current_stock", lambda: current_stock_snapshot(self.raw("stock_counts")))

    def historical_policy(self) -> DataFrame:
        from shelfcast.operators.inventory import historical_inventory_policy
        return self._shared("historical_policy", lambda: historical_inventory_policy(
            self.master(), self.raw("sell_prices")))

    def forecast_run(self, run_id: str) -> DataFrame:
        from shelfcast.operators.forecast_eval import forecast_run
        return forecast_run(self.raw("forecasts"), run_id)

    # ----- publishing -------------------------------------------------------------------
    def run_dir(self) -> str:
        with self._lock:
            if self._run_dir is None:
                self._run_dir = os.path.join(shared_work_dir(self.spark), f"shelfcast-run-{uuid.uuid4().hex[:12]}")
            return self._run_dir

    def tables_dir(self) -> str:
        """The folder of this source's published tables, the same in every session."""
        shared = self.spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or os.path.dirname(
            shared_work_dir(self.spark))
        source = self.source_dir if "://" in self.source_dir else os.path.abspath(self.source_dir)
        return f"{shared}/shelfcast-tables/{hashlib.sha256(source.encode()).hexdigest()[:16]}"

    def stored(self, name: str) -> DataFrame | None:
        """The latest complete version of a published table, by whichever session; None if there is none."""
        versions = self._complete(f"{self.tables_dir()}/{name}/*")
        return self.spark.read.parquet(versions[-1]) if versions else None

    def _complete(self, pattern: str) -> list[str]:
        """Folders that match the pattern and were written to the end, oldest first."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path)
        return sorted(f.getPath().getParent().toString() for f in files or [])

    def publish(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as a new version of table ``name`` and register it as a view; returns the table read back."""
        path = f"{self.tables_dir()}/{name}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        writer.parquet(path)
        back = self.spark.read.parquet(path)
        if partition_by:
            back = back.select(*[F.col(c).cast(df.schema[c].dataType).alias(c) for c in df.columns])
        back.createOrReplaceTempView(name)
        return back

    def release(self, relations: dict[str, tuple[str, DataFrame]]) -> DataFrame:
        """Publish many relations at once: sessions see either all of the new ones or all of the old.

        ``relations`` maps a name to its type ('table' or 'view') and its rows. All are written into a new folder, and a
        list of them at last; a run that fails leaves no list, so that the release before stays in force. Returns the
        list (relation_name, relation_type), with every relation registered by name.
        """
        folder = f"{self.tables_dir()}/releases/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        for name, (_, rows) in relations.items():
            rows.write.parquet(f"{folder}/{name}")
        self.spark.createDataFrame([(name, kind) for name, (kind, _) in relations.items()],
                                   "relation_name string, relation_type string").coalesce(1).write.parquet(f"{folder}/contents")
        return self.attach()

    def attach(self) -> DataFrame | None:
        """Register all relations of the latest complete release by name, in this session; None if there is none."""
        releases = self._complete(f"{self.tables_dir()}/releases/*/contents")
        if not releases:
            return None
        contents = self.spark.read.parquet(releases[-1])
        for row in contents.collect():
            self.spark.read.parquet(f"{os.path.dirname(releases[-1])}/{row['relation_name']}").createOrReplaceTempView(
                row["relation_name"])
        return contents

    def table_path(self, name: str) -> str:
        return os.path.join(self.run_dir(), name)
