"""Top-N-per-group reports: latest observations, hottest cities and uniform samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, lead

from skyledger.functions.clock import DEFAULT_ZONE, local_date, to_local_timestamp
from skyledger.functions.keys import grain_key
from skyledger.measures import LIMITS
from skyledger.models.layers import GRAIN_KEY
from skyledger.operators.ranking import top_per_group

_CURRENT_CONDITION_COLUMNS = "city_id city_name country datetime weather_main temperature humidity wind_speed".split()


def current_conditions(raw: DataFrame) -> DataFrame:
    """Return each city's latest observation, with the previous timestamp and temperature."""
    latest_first = desc("datetime")
    latest_two = top_per_group(
        raw.select(_CURRENT_CONDITION_COLUMNS),
        ["city_id"],
        [latest_first],
        2,
        rank="age",
    )
    city_window = Window.partitionBy("city_id").orderBy(latest_first)
    previous_columns = {
        f"previous_{name}": lead(name).over(city_window)
        for name in ("datetime", "temperature")
    }
    return latest_two.withColumns(previous_columns).filter("age = 1").drop("age")


def hottest_cities(
    raw: DataFrame, top_n: int = 5, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return the `top_n` cities by maximum plausible temperature per country and local day."""
    daily_highs = (
        raw.filter(col("temp_max").between(*LIMITS["temperature"]))
        .groupBy("country", local_date("datetime", zone).alias("local_day"), "city_id")
        .agg(F.max("temp_max").alias("max_temperature"))
    )
    hottest_first = [desc("max_temperature"), asc("city_id")]
    ranked = top_per_group(
        daily_highs, ["country", "local_day"], hottest_first, top_n, rank="position"
    )
    return ranked.select(
        "country", "local_day", "position", "city_id", "max_temperature"
    )


def sample_per_city(
    raw: DataFrame, sample_size: int = 100, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return a deterministic sample of up to `sample_size` readings per city.

    Selects the readings with the smallest surrogate keys. The key is a hash, so the sample is
    uniform and independent of row order and other cities. `weight` is the inverse sampling rate.
    """
    key = grain_key(col("city_id"), to_local_timestamp("datetime", zone))
    keyed = raw.select("city_id", "datetime", key.alias(GRAIN_KEY), "temperature")
    sample = top_per_group(
        keyed, ["city_id"], [asc(GRAIN_KEY), asc("datetime")], sample_size, "draw"
    )
    weights = raw.groupBy("city_id").agg(
        expr(f"count(*) / least(count(*), {sample_size}) AS weight")
    )
    return sample.drop("draw").join(weights, "city_id")
