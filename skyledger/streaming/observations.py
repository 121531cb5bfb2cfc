"""Streaming jobs for observations: recurring ingest, a live daily mart and current conditions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from skyledger.functions.clock import utc_now
from skyledger.operators.conform import conform_to_schema
from skyledger.operators.ranking import latest_per_key
from skyledger.payloads import gate
from skyledger.payloads.normalize import extract_observations
from skyledger.plans.build import build
from skyledger.plans.daily_table import DailyTable
from skyledger.plans.ingest import upsert_responses
from skyledger.plans.load import IS_INCOMPLETE
from skyledger.plans.warehouse import Warehouse
from skyledger.schema import OBSERVATION_KEY, RAW_SCHEMA, RESPONSE_SCHEMA
from skyledger.streaming.job import StreamingJob
from skyledger.workspace import cached


class RecurringIngest(StreamingJob):
    """The five-minute ingest on a stream of responses: validate, upsert and update the marts."""

    name = "recurring_ingest"

    def __init__(self, warehouse: Warehouse, follow_changes: bool = False):
        super().__init__(warehouse)
        self.follow_changes = follow_changes

    def apply(self, batch_df: DataFrame) -> None:
        run_at = utc_now()
        upsert_responses(self.warehouse, batch_df, run_at)
        build(self.warehouse, run_at, follow_changes=self.follow_changes)

    def read(self) -> DataFrame:
        return self.warehouse.raw.read().selectExpr(*RAW_SCHEMA.names)


class LiveDailyCity(StreamingJob):
    """Maintain the daily mart from streamed normalised rows, dropping incomplete rows individually.

    A streaming aggregation cannot retract a value that is later corrected. Instead, the latest row
    per key is stored, and the city-days affected by a batch are re-aggregated from those rows.
    """

    name = "live_daily_city"
    _schema = StructType([RESPONSE_SCHEMA["seq"], *RAW_SCHEMA])
    # Compact a day at this ratio of corrections to rows, capping write amplification at 4x.
    _fold_at_share = 0.25

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.winners = warehouse.observation_table("live_observations")
        self.winners.create_if_absent(self._schema)
        self.daily = DailyTable(warehouse, self.name, raw=self.winners)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return conform_to_schema(stream_df, self._schema).filter(
            f"NOT ({IS_INCOMPLETE})"
        )

    def apply(self, batch_df: DataFrame) -> None:
        with cached(batch_df):
            self.winners.upsert(batch_df, OBSERVATION_KEY, ["seq"], version="seq")
            # Derive the affected city-days from the batch, as a retried upsert writes nothing.
            self.daily.refresh(batch_df, utc_now())
        self.winners.fold_corrections(self._fold_at_share)

    def read(self) -> DataFrame:
        if not self.daily.table.exists():
            self.daily.rebuild(utc_now())
        return self.daily.table.read().drop("refreshed_at")


class CurrentConditions(StreamingJob):
    """Maintain the latest observation per city from a stream of responses.

    The existing row is ranked together with the incoming ones, so a late payload never overwrites
    a newer one and the table is the job's only state.
    """

    name = "current_conditions"
    _shown = "city_id city_name datetime weather_main temperature humidity wind_speed".split()
    _schema = StructType(
        [*(RAW_SCHEMA[name] for name in _shown), RESPONSE_SCHEMA["seq"]]
    )

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.table = warehouse.table(
            "mart", self.name, "bucket", expr("pmod(hash(city_id), 8)")
        )
        self.table.create_if_absent(self._schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        validated_df = gate.validate_responses(
            stream_df, gate.payload_schema("weather", "main", "wind")
        )
        observations_df = extract_observations(gate.accepted(validated_df), ["seq"])
        return observations_df.select(*self._schema.names, "position")

    def apply(self, batch_df: DataFrame) -> None:
        candidates_df = self.table.read().unionByName(
            batch_df, allowMissingColumns=True
        )
        latest_df = latest_per_key(
            candidates_df, ["city_id"], ["datetime", "seq", "position"]
        )
        self.table.overwrite(latest_df)

    def read(self) -> DataFrame:
        return self.table.read()
