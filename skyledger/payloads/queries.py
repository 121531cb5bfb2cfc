"""Payload jobs and reports that run on an export. Output files go to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.reshape import flatten
from skyledger.operators.skew import ensure_min_parallelism
from skyledger.payloads import explore, gate
from skyledger.payloads.normalize import (
    find_missing_fields,
    normalize,
    extract_response_observations,
)
from skyledger.payloads.saved_files import normalize_folder
from skyledger.sources import export
from skyledger.sources.documents import save_documents
from skyledger.sources.handoff import read_handoff, write_handoff
from skyledger.sources.quarantine import Quarantine
from skyledger.workspace import checkpoint, scratch_path


def gate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every response before loading and quarantine the rejected ones."""
    report = checkpoint(
        gate.build_validation_report(
            ensure_min_parallelism(export.responses(spark, data_dir))
        )
    )
    gate.quarantine_rejected(report, Quarantine.scratch(spark))
    return report.select("seq", "location_id", "status", "verdict", "payloads")


def transform_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all payloads, even incomplete ones, into a handoff dataset and read it back."""
    observations = extract_response_observations(export.responses(spark, data_dir))
    return read_handoff(
        spark, write_handoff(observations, scratch_path(spark, "transform"))
    )


def transform_saved_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each document as a file, then normalize those files into observation rows."""
    documents_dir = scratch_path(spark, "saved")
    save_documents(export.documents(spark, data_dir), documents_dir)
    return normalize_folder(spark, documents_dir, Quarantine.scratch(spark))


def normalize_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize archived payloads into the observation rows that a backfill would produce."""
    return normalize(export.archive(spark, data_dir), keep=["seq"])


def flatten_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten archived payloads to one column per leaf field, leaving arrays unchanged."""
    return flatten(export.archive(spark, data_dir), separator="_")


def preview_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five archived payloads, flattened."""
    return explore.preview(export.archive(spark, data_dir), separator="_")


def strict_payload_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing fields in archived payloads that a strict transform and load would reject."""
    return find_missing_fields(export.archive(spark, data_dir), keep=["seq"])


def profile_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the path, JSON types and completeness of each field observed in the responses."""
    return explore.profile_fields(export.responses(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unexpected payload fields and type mismatches by day."""
    return explore.detect_schema_drift(export.responses(spark, data_dir))
