"""Per-partition aggregates, cached alongside a table to avoid rescanning unchanged partitions."""

import json
import logging
from collections.abc import Collection
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from skyledger.sources.folders import any_path_matches, read_text, write_text

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PartitionStatsCache:
    """A cache of values keyed by aggregate and partition, stored in one small JSON file.

    A partition's entries are invalidated before the partition is written to. A missing or corrupt
    file only causes all values to be recomputed.
    """

    spark: SparkSession
    file: str

    def recall(self, aggregate: str) -> dict[str, int | None]:
        """Return the cached values for `aggregate`, keyed by partition value as a string."""
        return self._read().get(aggregate, {})

    def remember(self, aggregate: str, values: dict[str, int | None]) -> None:
        """Replace the cached values for `aggregate` with `values`."""
        write_text(
            self.spark, self.file, json.dumps(self._read() | {aggregate: values})
        )

    def forget(self, partitions: Collection[object] | None = None) -> None:
        """Invalidate the cached values for `partitions`, or for all partitions by default."""
        if not any_path_matches(self.spark, self.file):
            return
        cached = {} if partitions is None else self._read()
        stale = set(map(str, partitions or ()))
        retained = {
            aggregate: {key: value for key, value in values.items() if key not in stale}
            for aggregate, values in cached.items()
        }
        write_text(self.spark, self.file, json.dumps(retained))

    def _read(self) -> dict[str, dict[str, int | None]]:
        try:
            return json.loads(read_text(self.spark, self.file) or "{}")
        except (json.JSONDecodeError, Py4JJavaError):
            logger.warning(
                "%s cannot be read, so its values will be computed again", self.file
            )
            return {}
