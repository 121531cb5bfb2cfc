"""Normalize a directory of saved API responses into observation rows."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.payloads.gate import validate_documents
from skyledger.payloads.normalize import extract_observations
from skyledger.sources.documents import read_documents
from skyledger.sources.quarantine import Quarantine
from skyledger.workspace import checkpoint


def normalize_folder(
    spark: SparkSession, input_dir: str, quarantine: Quarantine, strict: bool = False
) -> DataFrame:
    """Return one observation row per payload in `input_dir`, keyed by `file_id` and `position`.

    Files that yield no payloads are recorded in the quarantine under `documents`, with the reason.
    A missing directory raises an error. Opening many small files dominates the cost, so the parsed
    documents are checkpointed to read each file only once.
    """
    validated = checkpoint(
        validate_documents(read_documents(spark, input_dir)).drop("content")
    )
    quarantine.add(
        "documents", validated.filter("payloads IS NULL").select("file_name", "verdict")
    )
    return extract_observations(validated, ["file_id"], strict)
