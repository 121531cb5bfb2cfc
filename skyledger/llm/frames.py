"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from skyledger.session import scoped_settings
from skyledger.workspace import checkpoint

# Rows with the same id and text are treated as one document and get the same result.
DOC_KEY = ["doc_id", "text_hash"]

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_NARROW_ROWS_PER_TASK = 500_000


def checkpoint_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory and delete its upstream shuffle files.

    This limits a multi-step job's peak disk usage to its largest step, not the sum of all steps.
    """
    with scoped_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        # The setting only applies to DataFrames created while it is enabled, hence the select.
        return checkpoint(df.select("*"))


def compact(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce a narrow DataFrame to the partitions `row_count` needs, before repeated scans."""
    return df.coalesce(row_count // _NARROW_ROWS_PER_TASK + 1)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def unpack_with_results(df: DataFrame, result_cols: Sequence[str]) -> DataFrame:
    """Unpack the original columns from the `row` struct and add `result_cols`."""
    merged = reduce(
        lambda row, name: row.withField(name, col(name)), result_cols, col("row")
    )
    return df.select(merged.alias("row")).select("row.*")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `DOC_KEY` columns and `text` for every row."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_hash", "text"
    )


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    derive_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join `results` to `docs` and add the columns returned by `derive_columns`.

    `results` must have at most one row per `DOC_KEY`. `derive_columns` receives that row as a
    struct, or null for unmatched documents.
    """
    temp_name = unique_column_name(docs, "found")
    result = col(temp_name)
    join_condition = (col("doc_id") == result["doc_id"]) & (
        xxhash64("text") == result["text_hash"]
    )
    joined = docs.join(
        results.select(struct("*").alias(temp_name)), join_condition, "left"
    )
    return joined.withColumns(derive_columns(result)).drop(temp_name)
