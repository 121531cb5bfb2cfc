"""Surrogate keys."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, md5, sha2, struct, to_json

from skyledger.functions.clock import format_local_timestamp

_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def grain_key(city_id: Column, local_ts: Column) -> Column:
    """Return the MD5 hash of `<city id>-<YYYY-MM-DD HH:MM:SS>`, or null if either part is null.

    The key uses local time, so keys can collide during the hour repeated by a DST transition.
    The uniqueness test reports these collisions.
    """
    return md5(
        concat(city_id.cast("string"), lit("-"), format_local_timestamp(local_ts))
    )


def fingerprint(*columns: str) -> Column:
    """Return a SHA-256 hash of the exact column values, sensitive to nulls, case and whitespace."""
    return sha2(to_json(struct(*columns), _LOSSLESS_JSON_OPTIONS), 256)
