"""Polling health metrics computed from the API response log. Response bodies are never read."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lag, struct, when

from skyledger.functions.clock import time_bucket_index, time_bucket_start, utc_date
from skyledger.operators.sequences import (
    PartialAggregate,
    quantile_slice,
    with_running_aggregates,
)
from skyledger.payloads.gate import is_failed_poll

POLL_INTERVAL = timedelta(minutes=5)

_POLL_COLUMNS = ("seq", "location_id", "polled_at", "status")


def daily_health(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Return poll counts by outcome and the success rate for each location and UTC day."""
    counts = (
        responses.select(*_POLL_COLUMNS)
        .distinct()
        .groupBy("location_id", utc_date("polled_at").alias("utc_day"))
        .agg(
            expr("count(*) AS polls"),
            expr("count_if(status = 200) AS ok"),
            expr("count_if(status = 429) AS rate_limited"),
            expr("count_if(status BETWEEN 500 AND 599) AS server_errors"),
            expr("count_if(status IS NULL) AS no_answer"),
        )
    )
    return counts.join(locations, "location_id", "left").selectExpr(
        "location_id",
        "utc_day",
        "search_text",
        *counts.columns[2:],
        "polls - ok - rate_limited - server_errors - no_answer AS other_errors",
        "ok / polls AS success_rate",
    )


def find_missed_polls(
    responses: DataFrame, interval: timedelta = POLL_INTERVAL
) -> DataFrame:
    """Return the gaps in each location's polling schedule.

    Polls are first deduplicated to one row per location and time slot, which bounds the size of
    each window partition.
    """
    poll_slots = responses.select(
        "location_id", time_bucket_index("polled_at", interval).alias("slot")
    )
    first_missed = (
        lag("slot").over(Window.partitionBy("location_id").orderBy("slot")) + 1
    )
    return (
        poll_slots.distinct()
        .withColumn("first_missed", first_missed)
        .filter("first_missed < slot")
        .select(
            "location_id",
            time_bucket_start(col("first_missed"), interval).alias("gap_start"),
            time_bucket_start(col("slot"), interval).alias("gap_end"),
            expr("slot - first_missed AS missed_slots"),
        )
    )


def last_good_response(responses: DataFrame) -> DataFrame:
    """Return each failed poll with the location's previous successful poll and that poll's age."""
    successful_poll = when(~is_failed_poll(), struct("seq", "polled_at"))
    polls = with_running_aggregates(
        responses.select(*_POLL_COLUMNS),
        ["location_id"],
        "seq",
        quantile_slice(responses, "seq"),
        before={"good": PartialAggregate("max", successful_poll)},
    )
    # Duplicate rows get identical results, so deduplicate after filtering, when few rows remain.
    failed_polls = polls.filter(is_failed_poll()).distinct()
    return failed_polls.selectExpr(
        *_POLL_COLUMNS,
        "good.seq AS good_seq",
        "good.polled_at AS good_polled_at",
        "unix_seconds(polled_at) - unix_seconds(good.polled_at) AS age_seconds",
    )
