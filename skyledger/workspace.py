"""Helpers for persisting intermediate results so that they survive executor loss.

Files are written to the shared directory configured in `spark.checkpoint.dir`.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It may only be unset in local mode, which falls back to a temporary directory that is deleted
    when the process exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="skyledger-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df`, truncating its lineage so all downstream steps see the same rows."""
    shared_folder(df.sparkSession)
    # Re-alias the columns to avoid ambiguous references when joining back to the source.
    return df.checkpoint().toDF(*df.columns)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to Parquet and read it back. Fails if `path` already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of the context. Lost cache blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
