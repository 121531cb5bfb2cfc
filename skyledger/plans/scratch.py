"""Scratch warehouses seeded from an export, for running jobs in isolation."""

from datetime import datetime

from pyspark.sql import SparkSession

from skyledger.plans.build import build
from skyledger.plans.load import import_raw_table
from skyledger.plans.warehouse import Warehouse
from skyledger.sources import export


def create_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with a copy of the exported raw table."""
    warehouse = Warehouse.scratch(spark)
    import_raw_table(warehouse, export.observations(spark, data_dir))
    return warehouse


def build_scratch_warehouse(
    spark: SparkSession, data_dir: str, built_at: datetime
) -> Warehouse:
    """Create a scratch warehouse and build all models from the exported raw table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    build(warehouse, built_at)
    return warehouse
