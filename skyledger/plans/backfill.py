"""Backfill archived payloads. They predate the watermark, so their partitions must be rebuilt."""

from datetime import date, datetime

from pyspark.sql import DataFrame

from skyledger.models.layers import staging, with_local_time
from skyledger.payloads.normalize import normalize
from skyledger.plans.incremental import stored_models
from skyledger.plans.load import (
    DEFAULT_SOURCE,
    IS_INCOMPLETE,
    conform_handoff,
    upsert_raw,
)
from skyledger.plans.warehouse import Warehouse


def backfill(
    warehouse: Warehouse,
    archive: DataFrame,
    run_at: datetime,
    source: str = DEFAULT_SOURCE,
) -> set[date]:
    """Upsert nested payloads in `seq` order and rebuild only the affected local-date partitions.

    Payloads missing an id, name or timestamp are quarantined individually under `payloads`.
    Returns the rebuilt dates. If a previous load has not been built yet, run the build first: the
    rebuilt partitions get the latest load timestamps, so a later incremental build would treat all
    earlier loads as already processed.
    """
    observations = normalize(archive, keep=["seq"])
    warehouse.quarantine.add("payloads", observations.filter(IS_INCOMPLETE))
    valid_df = conform_handoff(observations.filter(f"NOT ({IS_INCOMPLETE})"))
    with warehouse.writing():
        upserted = staging(upsert_raw(warehouse, valid_df, run_at, source).written)
        days = warehouse.intermediate.partitions_of(
            with_local_time(upserted, warehouse.zone)
        )
        for model in stored_models(warehouse, run_at).values():
            if model.table.exists():
                model.rebuild_days(days)
            else:
                model.rebuild()
        warehouse.expose_views()
    return days
