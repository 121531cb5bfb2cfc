"""Control totals for reconciling the built layers and detecting dropped or duplicated rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from skyledger.functions.clock import truncate_to_day, to_local_timestamp
from skyledger.models.layers import OBSERVED_AT
from skyledger.plans.warehouse import Warehouse


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return relation row counts, daily mart reading count and temperature sum per local day."""
    day = col("data_referencia")
    staging = warehouse.spark.table(warehouse.staging_view)
    daily = warehouse.spark.table(warehouse.daily_view)

    def to_local_day(timestamp_col: str) -> Column:
        return truncate_to_day(to_local_timestamp(timestamp_col, warehouse.zone))

    def aggregate_by_day(df: DataFrame, day_col: Column, *aggregates: str) -> DataFrame:
        return df.groupBy(day_col.alias("data_referencia")).agg(*map(expr, aggregates))

    relation_totals = [
        aggregate_by_day(
            warehouse.raw.read(), to_local_day("datetime"), "count(*) AS raw_rows"
        ),
        aggregate_by_day(
            staging, to_local_day(OBSERVED_AT), "count(*) AS staging_rows"
        ),
        aggregate_by_day(
            warehouse.intermediate.read(), day, "count(*) AS intermediate_rows"
        ),
        aggregate_by_day(
            warehouse.readings.read(),
            day,
            "count(*) AS readings_rows",
            "sum(temperatura_celsius) AS temperature_total",
        ),
        aggregate_by_day(
            daily,
            day,
            "count(*) AS daily_rows",
            "sum(quantidade_leituras) AS daily_readings",
        ),
    ]
    unioned = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), relation_totals
    )
    count_columns = [
        name for name in unioned.columns[1:] if name != "temperature_total"
    ]
    return aggregate_by_day(
        unioned,
        day,
        *(f"coalesce(max({name}), 0) AS {name}" for name in count_columns),
        "max(temperature_total) AS temperature_total",
    )
