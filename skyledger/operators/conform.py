"""Conform DataFrames to a target schema and compare schemas."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    NumericType,
    StructType,
    TimestampType,
)

from skyledger.functions.clock import FIRST_EPOCH_SECOND, LAST_EPOCH_SECOND
from skyledger.functions.sql_text import quoted, type_name


def conform_to_schema(
    df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns followed by the columns of `schema`, cast to their target types.

    - Missing columns and values that cannot be cast become null.
    - NaN also becomes null, as it would otherwise propagate to every average and maximum.
    - Fractional values cast to an integer type are rounded half away from zero.
    - Numbers cast to a timestamp are read as epoch seconds, with no time zone conversion.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    cast_exprs = (
        f"{_cast_sql(quoted(field.name), source_types.get(field.name), field.dataType)} "
        f"AS {quoted(field.name)}"
        for field in schema
    )
    return df.selectExpr(*map(quoted, keep), *cast_exprs)


def _cast_sql(expr: str, source_type: DataType | None, target_type: DataType) -> str:
    if source_type is None:
        return f"CAST(NULL AS {type_name(target_type)})"
    if isinstance(source_type, NumericType) and isinstance(target_type, TimestampType):
        in_range = f"{expr} BETWEEN {FIRST_EPOCH_SECOND} AND {LAST_EPOCH_SECOND}"
        return f"timestamp_seconds(IF({in_range}, {expr}, NULL))"
    if isinstance(source_type, (FloatType, DoubleType)):
        expr = f"nanvl({expr}, NULL)"
    if isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        # `round` goes through BigDecimal, so skip it for values that are already whole numbers.
        expr = f"IF({expr} = rint({expr}), {expr}, round({expr}))"
    return (
        expr
        if source_type == target_type
        else f"try_cast({expr} AS {type_name(target_type)})"
    )


@dataclass(frozen=True)
class SchemaDiff:
    """Columns added, removed or retyped between two schemas. Falsy if there are none."""

    added: tuple[str, ...]
    removed: tuple[str, ...]
    retyped: tuple[str, ...]

    def __bool__(self) -> bool:
        return bool(self.added or self.removed or self.retyped)


def diff_schemas(old_schema: StructType, new_schema: StructType) -> SchemaDiff:
    """Compare two schemas by column name and type, ignoring column order and nullability."""
    before = {field.name: type_name(field.dataType) for field in old_schema}
    after = {field.name: type_name(field.dataType) for field in new_schema}
    return SchemaDiff(
        added=tuple(name for name in after if name not in before),
        removed=tuple(name for name in before if name not in after),
        retyped=tuple(
            name for name in after if name in before and before[name] != after[name]
        ),
    )
