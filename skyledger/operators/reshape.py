"""Projections that turn nested records into flat, named columns. None of them shuffles."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import get
from pyspark.sql.types import DataType, StructType

from skyledger.errors import MissingColumnsError
from skyledger.functions.sql_text import quoted


def require_columns(rows: DataFrame, names: Iterable[str]) -> None:
    """Fail, before any job runs, unless `rows` has all the columns."""
    present = set(rows.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise MissingColumnsError(f"Missing required columns: {', '.join(missing)}")


def flatten(rows: DataFrame, separator: str = ".") -> DataFrame:
    """Replace every struct, in place and at any depth, by its leaves. Lists and maps stay whole.

    A leaf is named by its path joined with `separator`. A null struct gives null leaves.
    """
    paths = [path for path, _ in leaf_fields(rows.schema)]
    names = [separator.join(path) for path in paths]
    repeated = [name for name, times in Counter(names).items() if times > 1]
    if repeated:
        raise ValueError(
            f"Separator {separator!r} gives several fields one name: {repeated}"
        )
    return rows.selectExpr(*(".".join(map(quoted, path)) for path in paths)).toDF(
        *names
    )


def leaf_fields(schema: StructType) -> Iterator[tuple[tuple[str, ...], DataType]]:
    """The path and type of every field that is not a struct, in schema order."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            for path, kind in leaf_fields(field.dataType):
                yield (field.name, *path), kind
        else:
            yield (field.name,), field.dataType


def first_element(rows: DataFrame, name: str) -> DataFrame:
    """Replace a list column by its first element; a null or empty list gives null."""
    return rows.withColumn(name, get(quoted(name), 0))


def drop_columns(
    rows: DataFrame, names: Iterable[str], strict: bool = False
) -> DataFrame:
    """Remove columns by their exact names. Absent ones are an error only if `strict`."""
    names = list(names)
    if strict:
        require_columns(rows, names)
    return rows.drop(*names)


def rename_columns(rows: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename all columns at once, so that names can be swapped. Absent ones are ignored."""
    return rows.toDF(*(new_names.get(name, name) for name in rows.columns))
