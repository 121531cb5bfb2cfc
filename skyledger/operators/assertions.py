"""Declarative data quality tests and column profiling."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from skyledger.functions.sql_text import quoted, string_literal

NOT_NULL = "not_null"
UNIQUE = "unique"


@dataclass(frozen=True)
class DataTest:
    """A `not_null` or `unique` test on one column of a named relation."""

    model: str
    column: str
    kind: str

    def __post_init__(self) -> None:
        if self.kind not in (NOT_NULL, UNIQUE):
            raise ValueError(f"No such kind of test: {self.kind}")

    def failures(self, df: DataFrame) -> DataFrame:
        """Return the violations: rows with a null value, or each duplicate with its `count`."""
        column = quoted(self.column)
        if self.kind == NOT_NULL:
            return df.filter(f"{column} IS NULL")
        return (
            df.filter(f"{column} IS NOT NULL")
            .groupBy(column)
            .count()
            .filter("count > 1")
        )


def run_tests(
    relations: Mapping[str, DataFrame], tests: Sequence[DataTest]
) -> DataFrame:
    """Return one row per test, with its number of `failures` and whether it `passed`.

    All not-null tests on a relation share one scan.
    """
    result_dfs = []
    for model in dict.fromkeys(test.model for test in tests):
        df, model_tests = relations[model], [
            test for test in tests if test.model == model
        ]
        null_count_exprs = {
            test: f"count_if({quoted(test.column)} IS NULL)"
            for test in model_tests
            if test.kind == NOT_NULL
        }
        if null_count_exprs:
            result_dfs.append(_aggregate_test_results(df, null_count_exprs))
        result_dfs += [
            _aggregate_test_results(test.failures(df), {test: "count(*)"})
            for test in model_tests
            if test.kind == UNIQUE
        ]
    return reduce(DataFrame.union, result_dfs).selectExpr("*", "failures = 0 AS passed")


def _aggregate_test_results(
    df: DataFrame, agg_exprs: Mapping[DataTest, str]
) -> DataFrame:
    structs = (
        f"struct({string_literal(test.model)} AS model, {string_literal(test.column)} AS "
        f"column_name, '{test.kind}' AS test, {agg_expr} AS failures)"
        for test, agg_expr in agg_exprs.items()
    )
    return df.selectExpr(f"array({', '.join(structs)}) AS tests").selectExpr(
        "inline(tests)"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's name, position, type, non-null count and null count in one scan."""
    structs = (
        f"struct({string_literal(field.name)} AS column_name, {position} AS position, "
        f"{string_literal(field.dataType.simpleString())} AS data_type, "
        f"count({quoted(field.name)}) AS non_null_count)"
        for position, field in enumerate(df.schema)
    )
    counts_df = df.selectExpr(
        "count(*) AS row_count", f"array({', '.join(structs)}) AS entries"
    )
    return (
        counts_df.selectExpr("row_count", "inline(entries)")
        .selectExpr("*", "row_count - non_null_count AS null_count")
        .drop("row_count")
    )
