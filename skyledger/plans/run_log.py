"""Run log for the scheduled job: load metrics and resulting table totals for each run."""

from datetime import datetime

from pyspark.sql.functions import lit

from skyledger.functions.clock import utc_date
from skyledger.plans.load import LoadResult
from skyledger.plans.warehouse import Warehouse

# Temperature total in hundredths of a degree, with each reading rounded as in the readings mart.
_TEMPERATURE_CENTS = "sum(try_cast(temperature AS DECIMAL(18, 2))) * 100"


class RunLog:
    """The `run_log` table in the raw layer, with one row per run."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = warehouse.table("raw", "run_log", "utc_day", utc_date("logged_at"))

    def add(self, load_result: LoadResult | None, logged_at: datetime) -> None:
        """Append a log entry. `load_result` is None if the run failed or had nothing to load.

        Only day partitions that changed since the last entry are read.
        """
        raw = self.warehouse.raw
        readings = self.warehouse.readings
        with self.warehouse.writing():
            run_count = self.table.count() if self.table.exists() else 0
            daily_sums = [
                value
                for value in raw.summary(_TEMPERATURE_CENTS).values()
                if value is not None
            ]
            total_sql = f"{sum(daily_sums)}BD / 100" if daily_sums else "NULL"
            entry = self.warehouse.spark.range(1, numPartitions=1).selectExpr(
                f"{run_count + 1} AS run",
                f"{len(load_result.deliveries) if load_result else 0} AS deliveries",
                f"{load_result.upsert.new_keys if load_result else 0}L AS new_keys",
                f"{load_result.upsert.known_keys if load_result else 0}L AS known_keys",
                f"{raw.count()}L AS raw_rows",
                f"{readings.count() if readings.exists() else 0}L AS readings_rows",
                f"CAST({total_sql} AS DECIMAL(28, 2)) AS raw_temperature_total",
            )
            entry = entry.withColumn("logged_at", lit(logged_at))
            self.table.create_if_absent(entry.schema)
            self.table.append(
                entry, gather=False, partitions=self.table.partitions_of(entry)
            )
