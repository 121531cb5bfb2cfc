"""Materialized daily mart for dashboards that need lower latency than the view provides."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from skyledger.functions.clock import local_date
from skyledger.models.layers import daily_city_from_raw
from skyledger.operators.skew import lookup_join
from skyledger.plans.incremental import read_local_days
from skyledger.plans.warehouse import Warehouse
from skyledger.sources.table import Table
from skyledger.workspace import checkpoint

_CITY_DAY = ["id_cidade", "data_referencia"]


class DailyTable:
    """Daily mart built from a raw table. `refreshed_at` records when each row was last computed."""

    def __init__(
        self, warehouse: Warehouse, name: str = "daily_city", raw: Table | None = None
    ):
        self.raw = raw or warehouse.raw
        self.zone = warehouse.zone
        day = col("data_referencia").cast("date")
        self.table = warehouse.table("mart", name, "dia_local", day)

    def rebuild(self, run_at: datetime) -> None:
        """Run a full refresh, recomputing every city-day."""
        self.table.rebuild(self._summarise(self.raw.read(), run_at))

    def refresh(self, upserted_rows: DataFrame, run_at: datetime) -> None:
        """Recompute only the city-days affected by the raw rows in `upserted_rows`.

        Aggregates such as min are not invertible, so affected days are re-aggregated from the raw
        table rather than adjusted. All rows of a city-day are replaced regardless of city name,
        which removes any group that a correction left empty.
        """
        if not self.table.exists():
            self.rebuild(run_at)
            return
        aggregates = self._summarise(self.rows_of_touched_days(upserted_rows), run_at)
        self.table.replace(checkpoint(aggregates), _CITY_DAY)

    def rows_of_touched_days(self, upserted_rows: DataFrame) -> DataFrame:
        """Return the raw rows that match `upserted_rows` on city and local day."""
        local_day = local_date("datetime", self.zone).alias("local_day")
        affected_keys = checkpoint(
            upserted_rows.select("city_id", local_day).distinct()
        )
        cities_per_day = dict(affected_keys.groupBy("local_day").count().collect())
        rows = read_local_days(self.raw, cities_per_day, self.zone).select(
            "*", local_day
        )
        key_count = sum(cities_per_day.values())
        matching = lookup_join(
            rows, affected_keys, affected_keys.columns, "datetime", count=key_count
        )
        return matching.drop("local_day")

    def _summarise(self, raw_rows: DataFrame, run_at: datetime) -> DataFrame:
        return daily_city_from_raw(raw_rows, self.zone).withColumn(
            "refreshed_at", lit(run_at)
        )
