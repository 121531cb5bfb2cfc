"""The latest rows of each model, for spot-checking that the most recent load arrived."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, desc, desc_nulls_first

from skyledger.functions.clock import DEFAULT_ZONE
from skyledger.models.layers import (
    OBSERVED_AT,
    staging,
    with_display_values,
    with_local_time,
)
from skyledger.operators.ranking import top_rows


def latest_observations(
    raw_df: DataFrame, limit: int = 20, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return the latest observations with the intermediate model's unrounded temperature."""
    latest_df = _get_latest_rows(raw_df, limit, zone)
    return latest_df.select(
        "position", "id_cidade", "cidade", OBSERVED_AT, "temperatura"
    )


def latest_readings(
    raw_df: DataFrame, limit: int = 20, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return the latest observations, formatted as in the readings mart."""
    return with_display_values(_get_latest_rows(raw_df, limit, zone)).select(
        "position",
        "id_cidade",
        "cidade",
        OBSERVED_AT,
        "data_observacao_formatada",
        "temperatura_celsius",
        "umidade",
    )


def latest_days(daily_df: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest rows of the daily mart, breaking ties by city id, name and country."""
    order_by = [desc("data_referencia"), *map(asc, ["id_cidade", "cidade", "pais"])]
    return top_rows(daily_df, order_by, limit)


def _get_latest_rows(raw_df: DataFrame, limit: int, zone: str) -> DataFrame:
    """Return the latest rows by local time, breaking ties by lower city id, then later instant."""
    local_df = with_local_time(
        staging(raw_df).withColumn("instant", col(OBSERVED_AT)), zone
    )
    order_by = [desc_nulls_first(OBSERVED_AT), asc("id_cidade"), desc("instant")]
    return top_rows(local_df, order_by, limit)
