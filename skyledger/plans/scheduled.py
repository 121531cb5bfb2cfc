"""Entry points for a single pipeline run, triggered every five minutes by any scheduler."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import TypeVar

from pyspark.sql import DataFrame

from skyledger.functions.clock import utc_now
from skyledger.plans.build import build
from skyledger.plans.ingest import load_waiting
from skyledger.plans.load import LoadResult, load
from skyledger.plans.warehouse import Warehouse

Result = TypeVar("Result")

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Retries:
    """Maximum number of retries for a failed step and the delay between attempts."""

    times: int = 2
    delay: timedelta = timedelta(minutes=5)

    def run(self, step: Callable[[], Result]) -> Result:
        """Run `step`, retrying on failure. An exception from the final attempt propagates."""
        for _ in range(self.times):
            try:
                return step()
            except Exception:
                logger.exception(
                    "A step failed and will be tried again in %s", self.delay
                )
                time.sleep(self.delay.total_seconds())
        return step()


def run_once(
    warehouse: Warehouse,
    responses: DataFrame | None,
    *,
    now: Callable[[], datetime] = utc_now,
    retries: Retries = Retries(),
    follow_changes: bool = False,
) -> LoadResult | None:
    """Land `responses`, load all pending deliveries and build the warehouse.

    Each step starts from persisted state and is idempotent, so steps are retried independently.
    The writer lease is not held between attempts. If the next run acquires it first, that run
    loads this run's delivery and this call returns None.
    """
    if responses is not None:
        retries.run(lambda: warehouse.landing.land(responses))
    load_result = retries.run(lambda: load_waiting(warehouse, now()))
    retries.run(lambda: build(warehouse, now(), follow_changes=follow_changes))
    return load_result


def load_and_build(
    warehouse: Warehouse,
    handoff: DataFrame,
    *,
    now: Callable[[], datetime] = utc_now,
    retries: Retries = Retries(),
    follow_changes: bool = False,
) -> LoadResult:
    """Load `handoff` and build the warehouse. Rerun it to recover from a failure at any step."""
    load_result = retries.run(lambda: load(warehouse, handoff, now()))
    retries.run(lambda: build(warehouse, now(), follow_changes=follow_changes))
    return load_result
