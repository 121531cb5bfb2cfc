"""Streaming jobs that monitor the API: sliding-window failure rates and outages per location."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    explode,
    expr,
    timestamp_micros,
    unix_micros,
)

from skyledger.functions.clock import to_micros, seconds, utc_date
from skyledger.operators.sequences import PartialAggregate, collapse_runs, time_slice
from skyledger.operators.skew import lookup_join
from skyledger.payloads.gate import is_failed_poll
from skyledger.plans.warehouse import Warehouse
from skyledger.schema import BIGINT, BOOLEAN, DOUBLE, INT, TIMESTAMP, struct_of
from skyledger.streaming.job import StreamingJob
from skyledger.workspace import cached, checkpoint

_LOCATION = ["location_id"]
_WINDOW = timedelta(hours=1)
_SLIDE = timedelta(minutes=15)


class PollErrorWindows(StreamingJob):
    """Count polls and failures in one-hour windows that slide every 15 minutes.

    Stateful deduplication would have to keep a key per response indefinitely, or drop late data.
    Instead, each poll is stored once as a narrow row, and each batch recomputes affected windows.
    """

    name = "poll_error_windows"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.polls = warehouse.table("raw", "polls", "utc_day", utc_date("polled_at"))
        self.polls.create_if_absent(
            struct_of(seq=BIGINT, polled_at=TIMESTAMP, failed=BOOLEAN)
        )
        self.table = warehouse.table(
            "mart", self.name, "utc_day", utc_date("window_start")
        )
        self.table.create_if_absent(
            struct_of(
                window_start=TIMESTAMP,
                window_end=TIMESTAMP,
                polls=BIGINT,
                failures=BIGINT,
                failure_rate=DOUBLE,
            )
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("seq", "polled_at", is_failed_poll().alias("failed"))

    def apply(self, batch_df: DataFrame) -> None:
        with cached(batch_df):
            # Includes rows that were already stored, so a retry recomputes the same windows.
            incoming_df = self.polls.upsert(
                batch_df, ["seq"], ["seq"], version="seq"
            ).rows
        windows_df = checkpoint(
            _count_in_windows(incoming_df).select("window_start", "window_end")
        )
        bounds_df = windows_df.select(
            explode(array(*windows_df.columns)).alias("polled_at")
        )
        start, end = bounds_df.agg(
            *(unix_micros(fn("polled_at")) for fn in (F.min, F.max))
        ).first()
        if start is None:
            return
        polls_df = self.polls.read(self.polls.partitions_of(bounds_df)).filter(
            f"polled_at BETWEEN timestamp_micros({start}) AND timestamp_micros({end})"
        )
        counts_df = _count_in_windows(polls_df).join(
            windows_df, windows_df.columns, "left_semi"
        )
        self.table.replace(checkpoint(counts_df), ["window_start"])

    def read(self) -> DataFrame:
        return self.table.read()


class Outages(StreamingJob):
    """Sessionize each location's failed polls into outages, splitting on gaps over `max_gap`.

    Spark's session windows need a watermark, which would drop a late failure that merges two
    outages. Instead, failures are stored, and the outages that a batch can affect are recomputed.
    """

    name = "outages"

    def __init__(
        self, warehouse: Warehouse, max_gap: timedelta = timedelta(minutes=10)
    ):
        super().__init__(warehouse)
        self.max_gap = max_gap
        self.failures = warehouse.table(
            "raw", "failed_polls", "utc_day", utc_date("polled_at")
        )
        self.failures.create_if_absent(
            struct_of(seq=BIGINT, location_id=BIGINT, polled_at=TIMESTAMP, status=INT)
        )
        self.table = warehouse.table(
            "mart", self.name, "last_day", utc_date("last_failure")
        )
        self.table.create_if_absent(
            struct_of(
                location_id=BIGINT,
                first_failure=TIMESTAMP,
                last_failure=TIMESTAMP,
                failures=BIGINT,
                rate_limited=BIGINT,
            )
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_failed_poll()).select(self.failures.read().columns)

    def apply(self, batch_df: DataFrame) -> None:
        with cached(batch_df):
            self.failures.upsert(batch_df, ["seq"], ["seq"], version="seq")
            cutoff = timestamp_micros(
                unix_micros(F.min("polled_at")) - to_micros(self.max_gap)
            )
            self._form_again(batch_df.groupBy("location_id").agg(cutoff.alias("since")))

    def read(self) -> DataFrame:
        return self.table.read()

    def _form_again(self, cutoffs_df: DataFrame) -> None:
        """Recompute the outages that end at or after their location's `since` in `cutoffs_df`."""
        num_locations, first_day = _count_and_first_day(cutoffs_df)
        if num_locations == 0:
            return
        existing_df = self.table.read(since=first_day)
        recent_df = lookup_join(
            existing_df, cutoffs_df, _LOCATION, "last_failure", "left", num_locations
        )
        is_affected = expr("(last_failure >= since) IS TRUE")

        # Recompute each affected outage from its first failure, regardless of its age.
        starts_df = cutoffs_df.union(
            recent_df.filter(is_affected).select("location_id", "first_failure")
        )
        starts_df = checkpoint(
            starts_df.groupBy("location_id").agg(F.min("since").alias("since"))
        )
        _, start_day = _count_and_first_day(starts_df)
        failures_df = self.failures.read(since=start_day)
        failures_df = lookup_join(
            failures_df, starts_df, _LOCATION, "seq", "inner", num_locations
        )
        rebuilt_df = self._outages_of(failures_df.filter("polled_at >= since"))
        outages_df = checkpoint(
            recent_df.filter(~is_affected).drop("since").unionByName(rebuilt_df)
        )

        # An extended outage can move to a later partition and leave its old one empty.
        days = {day for day in self.table.partitions() if day >= first_day}
        self.table.overwrite(outages_df)
        self.table.empty_partitions(
            days and days - self.table.partitions_of(outages_df)
        )

    def _outages_of(self, failures_df: DataFrame) -> DataFrame:
        sessions_df = collapse_runs(
            failures_df,
            _LOCATION,
            "polled_at",
            time_slice("polled_at", timedelta(hours=1)),
            max_gap=self.max_gap,
            folds={
                "rate_limited": PartialAggregate("sum", expr("int(status <=> 429)"))
            },
        )
        return sessions_df.selectExpr(
            "location_id",
            "run_start AS first_failure",
            "run_end AS last_failure",
            "run_rows AS failures",
            "rate_limited",
        )


def _count_in_windows(polls_df: DataFrame) -> DataFrame:
    window = F.window(
        "polled_at", f"{seconds(_WINDOW)} seconds", f"{seconds(_SLIDE)} seconds"
    )
    counts_df = polls_df.groupBy(window).agg(
        count("*").alias("polls"), count_if("failed").alias("failures")
    )
    return counts_df.selectExpr(
        "window.start AS window_start",
        "window.end AS window_end",
        "polls",
        "failures",
        "failures / polls AS failure_rate",
    )


def _count_and_first_day(locations_df: DataFrame) -> tuple[int, date | None]:
    return locations_df.agg(count("*"), utc_date(F.min("since"))).first()
