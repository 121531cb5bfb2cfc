"""A lease that enforces a single writer on file systems without locking."""

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import SparkSession

from skyledger.errors import WarehouseBusyError
from skyledger.sources.folders import get_modification_times, temporary_file, write_text

LEASE_DURATION = timedelta(minutes=4)
_RENEWALS_PER_LEASE = 4


@contextmanager
def sole_writer(
    spark: SparkSession, lease_dir: str, ttl: timedelta = LEASE_DURATION
) -> Iterator[None]:
    """Hold the writer lease for the block, or raise `WarehouseBusyError` if it is already held.

    Each writer creates a lease file in `lease_dir` before checking for others, so two writers can
    never both proceed. A heartbeat thread renews the file while the block runs. A killed writer's
    lease expires after `ttl`, as measured by the file system's clock.
    """
    lease_id = uuid.uuid4().hex
    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(ttl.total_seconds() / _RENEWALS_PER_LEASE):
            write_text(spark, f"{lease_dir}/{lease_id}", "")

    with temporary_file(spark, lease_dir, lease_id):
        renewal_times = get_modification_times(spark, lease_dir)
        now = renewal_times.pop(lease_id)
        if any(now - renewed_at < ttl for renewed_at in renewal_times.values()):
            raise WarehouseBusyError(f"Another writer is at work; see {lease_dir}")
        heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
        heartbeat_thread.start()
        try:
            yield
        finally:
            stop_event.set()
            heartbeat_thread.join()
