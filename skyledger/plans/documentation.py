"""Generate warehouse documentation from catalog metadata."""

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.plans.warehouse import Warehouse
from skyledger.schema import BIGINT, INT, PROVENANCE_SCHEMA, STRING, struct_of
from skyledger.sources.description import BUILT_FROM
from skyledger.sources.folders import write_text
from skyledger.sources.table import Table, table_settings

LISTING_SCHEMA = struct_of(
    layer=STRING,
    relation=STRING,
    kind=STRING,
    built_from=STRING,
    row_count=BIGINT,
    relation_description=STRING,
    position=INT,
    column_name=STRING,
    data_type=STRING,
    column_description=STRING,
)


def document_warehouse(warehouse: Warehouse) -> DataFrame:
    """List every published column of a built warehouse, and write the list to `warehouse.md`."""
    relations = {
        warehouse.raw_view: warehouse.raw,
        warehouse.staging_view: None,
        warehouse.intermediate.name: warehouse.intermediate,
        warehouse.readings.name: warehouse.readings,
        warehouse.daily_view: None,
    }
    rows = [
        row
        for name, table in relations.items()
        for row in _describe_columns(warehouse, name, table)
    ]
    write_text(
        warehouse.spark,
        f"{warehouse.root}/warehouse.md",
        "\n".join(_render_markdown(rows)),
    )
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(LISTING_SCHEMA))
    return warehouse.spark.createDataFrame(arrow_table)


def _describe_columns(
    warehouse: Warehouse, name: str, table: Table | None
) -> Iterator[dict]:
    """Yield one metadata row per published column, read from the backing `table` if given."""
    spark = warehouse.spark
    catalog_name = table.name if table else name
    catalog_entry = spark.catalog.getTable(catalog_name)
    df = spark.table(catalog_name)
    layer, relation = name.removeprefix(warehouse.prefix).split(".")
    kind = "view" if catalog_entry.tableType == "VIEW" else "table"
    built_from = dict(spark.sql(f"SHOW TBLPROPERTIES {catalog_name}").collect()).get(
        BUILT_FROM
    )
    with table_settings(spark):
        row_count = (table or df).count()
    internal_columns = (
        {table.partition_column, *PROVENANCE_SCHEMA.names} if table else set()
    )
    published_fields = (
        field for field in df.schema if field.name not in internal_columns
    )
    for position, field in enumerate(published_fields):
        comment = field.metadata.get("comment")
        column = (position, field.name, field.dataType.simpleString(), comment)
        values = (
            layer,
            relation,
            kind,
            built_from,
            row_count,
            catalog_entry.description,
            *column,
        )
        yield dict(zip(LISTING_SCHEMA.names, values))


def _render_markdown(rows: list[dict]) -> Iterator[str]:
    yield "# Warehouse\n"
    for _, group in groupby(rows, key=lambda row: row["relation"]):
        columns = list(group)
        first_row = columns[0]
        lineage = (
            f", built from {first_row['built_from']}" if first_row["built_from"] else ""
        )
        yield "## {layer}.{relation}\n\n{relation_description}\n".format_map(first_row)
        yield f"A {first_row['kind']} of {first_row['row_count']:,} rows{lineage}.\n"
        yield "| Column | Type | Description |\n|---|---|---|"
        for row in columns:
            description = row["column_description"] or ""
            yield f"| {row['column_name']} | {row['data_type']} | {description} |"
        yield ""
