"""Fixed timestamps for the `queries` modules, which run jobs on an export instead of a warehouse.

Jobs record their run time on the rows they produce. On an export that time is fixed by default, so
two runs can be compared row by row. Each query accepts its timestamps as keyword arguments.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

# Run time of the simulated job.
RUN_TIME = datetime(2019, 3, 14, 6, tzinfo=timezone.utc)
# Time of the last warehouse build, which included all exported raw rows.
LAST_BUILD = datetime(2019, 3, 12, 1, tzinfo=timezone.utc)
# Time of an earlier build, which included only the rows ingested before it.
EARLY_BUILD = datetime(2019, 3, 8, tzinfo=timezone.utc)
# Start times of the last three five-minute batches of exported responses.
LAST_DELIVERIES = tuple(
    datetime(2019, 3, 13, 23, minute, tzinfo=timezone.utc) for minute in (45, 50, 55)
)
# Train/test cutoff: ML models are trained on earlier observations and tested on the rest.
HOLD_OUT_FROM = datetime(2019, 3, 5, tzinfo=timezone.utc)


def raw_as_of(observations: DataFrame, as_of: datetime) -> DataFrame:
    """Return the raw rows ingested before `as_of`."""
    return observations.filter(col("ingested_at") < as_of)


def deliveries(df: DataFrame, num_batches: int = 3) -> list[DataFrame]:
    """Split `df` by `seq` into `num_batches` batches of roughly equal size, in arrival order."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = df.agg(percentile_approx("seq", quantiles)).first()[0] or []
    batch_index = sum(
        ((col("seq") > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    return [df.filter(batch_index == i) for i in range(len(boundaries) + 1)]
