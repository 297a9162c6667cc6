"""Warehouse table definitions and their paths under the root folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from meterflow import schema
from meterflow.functions.calendar import month_of
from meterflow.functions.text import parse_date
from meterflow.runtime import create_scratch_folder
from meterflow.sources.filesystem import Folder
from meterflow.sources.metastore import Catalog
from meterflow.sources.table import Table

_COMPLETE = "_COMPLETE"


class Warehouse:
    """All warehouse tables, grouped by layer. Creating an instance writes nothing to storage."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._catalog = Catalog(Folder(spark, f"{self.root}/catalog"))

        self.raw = self._by_file(
            "raw/generation_raw",
            schema.RAW,
            arrive_grouped=True,
            month_of_row=lambda: month_of(parse_date("trading_date")),
        )
        self.ingested_files = self._by_file(
            "raw/ingested_files", schema.INGESTED_FILES, arrive_grouped=True
        )
        self.staging = self._by_date("staging/stg_generation", schema.STAGING)
        self.corrections = self._by_load(
            "staging/stg_corrections",
            schema.CORRECTIONS,
            arrive_grouped=True,
            month_of_row=lambda: month_of("trading_date"),
        )

        self.facts = self._by_date("core/fct_generation", schema.FACTS)
        self.fact_changes = self._by_load(
            "core/fct_generation_changes", schema.FACT_CHANGES, arrive_grouped=True
        )
        self.plants = self._table("core/dim_plant", schema.PLANTS)
        self.plant_history = self._table("core/dim_plant_history", schema.PLANT_HISTORY)

        self.unit_months = self._by_month("marts/agg_unit_month", schema.UNIT_MONTHS)
        self.monthly = self._by_month(
            "marts/mart_generation_monthly", schema.MONTHLY_MART
        )
        self.renewable = self._by_month(
            "marts/mart_renewable_ratio", schema.RENEWABLE_MART
        )
        self.ranking = self._by_month("marts/mart_plant_ranking", schema.RANKING_MART)
        self.seasonal = self._table("marts/mart_seasonal_pattern", schema.SEASONAL_MART)
        self.forecasts = self._table(
            "marts/unit_forecasts", schema.FORECASTS, partition_by="trading_date"
        )

        self.bad_lines = self._by_file("quarantine/bad_lines", schema.BAD_LINES)
        self.undated_rows = self._by_file("quarantine/undated_rows", schema.RAW)
        self.rejected_corrections = self._by_load(
            "quarantine/rejected_corrections", schema.REJECTED_CORRECTIONS
        )
        self.check_results = self._table(
            "quality/check_results", schema.CHECK_RESULTS, partition_by="asset"
        )
        self.run_outcomes = self._table("quality/run_outcomes", schema.RUN_OUTCOMES)
        self.backfill_years = self._table(
            "quality/backfill_years", schema.BACKFILL_YEARS
        )
        self.arrival_quality = self._table(
            "quality/arrival_quality", schema.ARRIVAL_QUALITY
        )
        self.distinct_sketches = self._table(
            "quality/distinct_sketches", schema.DISTINCT_SKETCHES
        )

        self.staging_archive = self._by_month(
            "archive/stg_generation_monthly", schema.STAGING, "fuel_type"
        )

        # Streams append while batch jobs overwrite, so streaming uses a separate staging table.
        self.stream_staging = self._by_date(
            "stream/stream_stg_generation", schema.STAGING
        )
        self.stream_undated_rows = self._table("stream/stream_undated_rows", schema.RAW)
        self.stream_days = self._by_date("stream/stream_days", schema.DAY_VECTORS)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch space, kept until the application ends."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def tables(self) -> list[Table]:
        """Return all tables, including those not yet written."""
        return [value for value in vars(self).values() if isinstance(value, Table)]

    def register_tables(self, prefix: str = "") -> list[str]:
        """Register the existing tables in the Spark catalog as LAYER.TABLE and return their names.

        Every subsequent write registers or refreshes its table.
        """
        return self._catalog.publish(self.tables(), prefix)

    def register_views(self) -> None:
        """Create or replace a temporary view of each table's current data, for `spark.sql`."""
        for table in self.tables():
            table.read().createOrReplaceTempView(table.name)

    @contextmanager
    def new_model(self, name: str) -> Iterator[str]:
        """Yield the path for the next model version and mark it complete if the block succeeds.

        Earlier versions are never modified, so a failed training run leaves the current one intact.
        """
        folder, versions = self._model_versions(name)
        version_folder = folder.child(str(max(versions, default=0) + 1))
        version_folder.create()
        yield version_folder.path
        version_folder.touch(_COMPLETE)

    def model_path(self, name: str) -> str:
        """Return the path to the latest complete version of a model and its evaluation."""
        folder, versions = self._model_versions(name)
        for version in sorted(versions, reverse=True):
            if folder.exists(f"{version}/{_COMPLETE}"):
                return f"{folder.path}/{version}"
        raise FileNotFoundError(f"no {name} model has been trained in {self.root}")

    def _model_versions(self, name: str) -> tuple[Folder, list[int]]:
        folder = Folder(self.spark, f"{self.root}/models/{name}")
        return folder, [int(entry) for entry in folder.names() if entry.isdecimal()]

    def progress_path(self, name: str) -> str:
        """Return the checkpoint location for the named stream or backfill."""
        return f"{self.root}/progress/{name}"

    def _table(self, path: str, columns: StructType, **layout: object) -> Table:
        return Table(
            self.spark,
            f"{self.root}/{path}",
            columns,
            after_write=self._catalog.refresh,
            **layout,
        )

    def _by_date(self, path: str, columns: StructType) -> Table:
        return self._table(
            path, columns, partition_by="trading_date", cluster_by=("fuel_type",)
        )

    def _by_month(self, path: str, columns: StructType, *cluster_by: str) -> Table:
        return self._table(
            path, columns, partition_by="trading_month", cluster_by=cluster_by
        )

    def _by_file(self, path: str, columns: StructType, **layout: object) -> Table:
        return self._table(path, columns, partition_by="file_name", **layout)

    def _by_load(self, path: str, columns: StructType, **layout: object) -> Table:
        """Define a table partitioned by load ID, so that rerunning a load is idempotent."""
        table_schema = schema.struct(*columns, load_id=schema.TEXT)
        return self._table(path, table_schema, partition_by="load_id", **layout)
