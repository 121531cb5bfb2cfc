"""Warehouse layout: folders, layers, tables and views."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from skyledger.functions.clock import DEFAULT_ZONE, utc_date
from skyledger.functions.sql_text import quoted, string_literal
from skyledger.models import descriptions, layers
from skyledger.schema import OBSERVATION_KEY, PROVENANCE_SCHEMA, RAW_SCHEMA
from skyledger.sources.corrected_table import CorrectedTable
from skyledger.sources.description import Description
from skyledger.sources.folders import (
    absolute_path,
    read_text,
    list_subfolders,
    write_text,
)
from skyledger.sources.handoff import HandoffFolder
from skyledger.sources.landing import LandingFolder
from skyledger.sources.quarantine import Quarantine
from skyledger.sources.table import Table, attach
from skyledger.sources.writer_lease import sole_writer
from skyledger.workspace import scratch_path

LAYERS = ("raw", "intermediate", "mart")
STORED_RAW_SCHEMA = StructType([*RAW_SCHEMA, *PROVENANCE_SCHEMA])


class Warehouse:
    """A warehouse under one root folder, with a catalog database per layer.

    `zone` is the time zone for day and hour boundaries. `prefix` is prepended to database names so
    warehouses can share a catalog. The constructor has no side effects; see `create_layers`.
    """

    def __init__(
        self, spark: SparkSession, root: str, zone: str = DEFAULT_ZONE, prefix: str = ""
    ):
        self.spark = spark
        self.root = absolute_path(spark, root)
        self.zone = zone
        self.prefix = prefix
        self._has_layers = False
        self._is_writing = False

        self.landing = LandingFolder(spark, f"{self.root}/landing")
        self.handoffs = HandoffFolder(spark, f"{self.root}/handoffs")
        self.quarantine = Quarantine(spark, f"{self.root}/quarantine")

        self.raw = self.observation_table("weather_observations", descriptions.RAW)
        partition_spec = ("dia_local", col(layers.OBSERVED_AT).cast("date"))
        self.intermediate = self.table(
            "intermediate",
            "int_weather_observations",
            *partition_spec,
            descriptions.INTERMEDIATE,
        )
        self.readings = self.table(
            "mart", "mart_weather_readings", *partition_spec, descriptions.READINGS
        )
        # View that exposes the raw table with its corrections applied.
        self.raw_view = f"{prefix}raw.weather_observations"
        self.staging_view = f"{prefix}raw.stg_weather_observations"
        self.daily_view = f"{prefix}mart.mart_weather_daily_city"

    @classmethod
    def scratch(cls, spark: SparkSession, zone: str = DEFAULT_ZONE) -> "Warehouse":
        """Create an empty warehouse in the shared folder for running a job in isolation."""
        prefix = f"scratch_{uuid.uuid4().hex[:12]}_"
        warehouse = cls(spark, scratch_path(spark, "warehouse"), zone, prefix)
        warehouse.create_layers()
        return warehouse

    def table(
        self,
        layer: str,
        name: str,
        partition_column: str,
        partition_expr: Column,
        description: Description = Description(),
    ) -> Table:
        """Return a handle to a table in this warehouse. The table may not exist yet."""
        full_name = f"{self.prefix}{layer}.{name}"
        path = f"{self.root}/{layer}/{name}"
        return Table(
            self.spark, full_name, path, partition_column, partition_expr, description
        )

    def observation_table(
        self, name: str, description: Description = Description()
    ) -> CorrectedTable:
        """Return a handle to a raw table upserted by city and timestamp. It may not exist yet."""
        full_name = f"{self.prefix}raw.{name}_uncorrected"
        path = f"{self.root}/raw/{name}"
        day = utc_date("datetime")
        return CorrectedTable(
            self.spark,
            full_name,
            path,
            "utc_day",
            day,
            description,
            keys=OBSERVATION_KEY,
        )

    @contextmanager
    def writing(self) -> Iterator[None]:
        """Hold the exclusive writer lease on the raw table and models. The context is reentrant.

        Raises `WarehouseBusyError` if another job holds the lease.
        """
        if self._is_writing:
            yield
            return
        with sole_writer(self.spark, f"{self.root}/writers"):
            self._is_writing = True
            try:
                self.create_layers()
                self._notice_other_writers()
                yield
            finally:
                self._is_writing = False

    def waiting_deliveries(self) -> list[str]:
        """Return the landed deliveries that are not yet marked as loaded, oldest first."""
        return sorted({*self.landing.deliveries()} - {*self.handoffs.loaded()})

    def create_layers(self) -> None:
        """Create the layer databases and the raw table if they do not exist."""
        if self._has_layers:
            return
        catalog = self.spark.catalog
        for layer in LAYERS:
            name = self.prefix + layer
            location = f"{self.root}/{layer}"
            if not catalog.databaseExists(name):
                self.spark.sql(
                    f"CREATE DATABASE {name} LOCATION {string_literal(location)}"
                )
            elif (
                absolute_path(self.spark, catalog.getDatabase(name).locationUri)
                != location
            ):
                raise ValueError(
                    f"The database {name} lies elsewhere; choose another prefix"
                )
        self.raw.create_if_absent(STORED_RAW_SCHEMA)
        self._has_layers = True

    def expose_views(self) -> None:
        """Define the raw and staging views, and the daily view if the intermediate table exists."""
        self._define_view(self.raw_view, self.raw.view_text(), descriptions.RAW)
        staging_sql = layers.staging_view_sql(self.raw_view)
        self._define_view(self.staging_view, staging_sql, descriptions.STAGING)
        if self.intermediate.exists():
            daily_sql = layers.daily_city_view_sql(self.intermediate.name)
            self._define_view(self.daily_view, daily_sql, descriptions.DAILY_CITY)

    def attach(self) -> None:
        """Register all existing tables and views in a session that starts with an empty catalog."""
        self.create_layers()
        # As a side effect, `exists()` registers the model and its descriptions in the catalog.
        for model in (self.intermediate, self.readings):
            model.exists()
        self.expose_views()
        for layer in LAYERS:
            for folder in filter(
                str.isidentifier, list_subfolders(self.spark, f"{self.root}/{layer}")
            ):
                name = f"{self.prefix}{layer}.{folder}"
                if not self.spark.catalog.tableExists(name):
                    attach(self.spark, name, f"{self.root}/{layer}/{folder}")

    def _define_view(self, name: str, query: str, description: Description) -> None:
        columns = ", ".join(
            f"{quoted(column)} {description.column_clause(column)}"
            for column in self.spark.sql(query).columns
        )
        clauses = description.relation_clauses()
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} ({columns}) {clauses} AS {query}"
        )

    def _notice_other_writers(self) -> None:
        """Refresh stale partition and file metadata if the last writer used a different catalog."""
        marker_path = f"{self.root}/last_writer"
        current_writer = f"{self.spark.sparkContext.applicationId} {self.prefix}"
        last_writer = read_text(self.spark, marker_path)
        if last_writer == current_writer:
            return
        for table in (self.raw, self.raw.corrections, self.intermediate, self.readings):
            if last_writer is not None and table.exists():
                table.rescan()
        write_text(self.spark, marker_path, current_writer)
