"""Check that keyed writes to a partitioned table rewrite only the necessary files."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr

from skyledger.errors import RowCountError
from skyledger.plans import compaction
from tests.rows import list_files_by_partition, create_df, values

TABLE_SCHEMA = "k INT, seq INT, v STRING"


@pytest.fixture
def table(spark, warehouse):
    """Create a table with keys 0, 10 and 20, each in a separate partition."""
    table = warehouse.table("raw", "things", "tens", expr("int(k DIV 10)"))
    table.rebuild(
        create_df(spark, [(key, 0, "old") for key in (0, 10, 20)], TABLE_SCHEMA)
    )
    return table


@pytest.mark.parametrize("broadcast_limit", [100, 0])
def test_upsert_rewrites_only_partitions_with_updates(
    spark, table, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("skyledger.sources.table.MAX_BROADCAST_ROWS", broadcast_limit)
    files_before = list_files_by_partition(table)
    batch_df = create_df(
        spark,
        [(0, 1, "lost"), (0, 2, None), (11, 1, "new"), (30, 1, "new")],
        TABLE_SCHEMA,
    )
    written_df = table.upsert(batch_df, ["k"], ["seq"]).written

    assert values(written_df, "k") == [0, 11, 30]
    values_by_key = dict(values(table.read(), "k", "v"))
    assert values_by_key == {0: None, 10: "old", 11: "new", 20: "old", 30: "new"}
    files_after = list_files_by_partition(table)
    assert files_before["0"].isdisjoint(files_after["0"])
    assert files_before["1"] < files_after["1"]
    assert files_before["2"] == files_after["2"]


def test_rebuild_from_same_table_changes_schema_and_drops_stale_partitions(table):
    table.rebuild(table.read().filter("k < 20").selectExpr("k", "double(seq) AS seq"))
    assert values(table.read()) == [(0, 0.0), (10, 0.0)]
    assert table.partitions() == {0, 1}
    assert list_files_by_partition(table).keys() == {"0", "1"}


def test_interrupted_schema_change_leaves_old_or_new_table_intact(
    spark, table, monkeypatch
):
    rows_before = values(table.read())
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("skyledger.sources.table._create_table", lambda *_: 1 / 0)
        table.rebuild(table.read().selectExpr("k", "string(seq) AS seq"))
    spark.catalog.refreshTable(table.name)
    assert values(table.read()) == rows_before

    spark.sql(f"DROP TABLE {table.name}")
    assert table.exists() and values(table.read()) == [(0, "0"), (10, "0"), (20, "0")]


def test_count_scans_only_changed_partitions(spark, table):
    assert table.count() == 3
    for file in Path(table.path.removeprefix("file:")).glob("tens=2/*.parquet"):
        file.write_text("Made unreadable for the test.")
    table.upsert(create_df(spark, [(1, 1, "new")], TABLE_SCHEMA), ["k"], ["seq"])
    assert table.count() == 4


@pytest.mark.parametrize("write", ["rebuild", "overwrite", "append"])
def test_failed_write_leaves_table_unchanged(table, write):
    rows_before = values(table.read())
    failing_df = table.read().withColumn(
        "v", expr("IF(k = 20, raise_error('on purpose'), 'new')")
    )
    with pytest.raises(Exception, match="on purpose"):
        getattr(table, write)(failing_df)
    assert values(table.read()) == rows_before


def test_table_missing_from_catalog_is_recovered_from_files(spark, table):
    spark.sql(f"DROP TABLE {table.name}")
    assert table.exists()
    assert values(table.read(), "k") == [0, 10, 20]


def test_upsert_into_unregistered_partition_does_not_duplicate_rows(spark, table):
    spark.sql(f"ALTER TABLE {table.name} DROP PARTITION (tens = 2)")
    table.upsert(create_df(spark, [(20, 0, "again")], TABLE_SCHEMA), ["k"], ["seq"])
    assert values(table.read([2])) == [(20, 0, "again")]


def append_small_files(spark, table):
    df = spark.range(4000, numPartitions=8).selectExpr(
        "1 AS k", "int(id) AS seq", "'x' AS v"
    )
    table.append(df, gather=False)


def test_compaction_rewrites_only_fragmented_partitions(spark, table):
    append_small_files(spark, table)
    rows_before = values(table.read())
    files_before = list_files_by_partition(table)
    compaction.compact(table, ["k", "seq"])
    files_after = list_files_by_partition(table)
    assert (len(files_before["0"]), len(files_after["0"])) == (9, 1)
    assert (files_before["1"], files_before["2"]) == (
        files_after["1"],
        files_after["2"],
    )
    assert values(table.read()) == rows_before

    compaction.compact(table, ["k", "seq"])
    assert list_files_by_partition(table) == files_after


def test_compaction_splits_large_partition_into_multiple_files(spark, table):
    append_small_files(spark, table)
    partition_bytes = compaction.file_layout(table).filter("tens = 0").first().bytes
    compaction.compact(table, ["k", "seq"], target_bytes=partition_bytes // 3 + 1)
    assert len(list_files_by_partition(table)["0"]) == 3


def test_compaction_keeps_original_files_on_row_count_mismatch(
    spark, table, monkeypatch
):
    append_small_files(spark, table)
    files_before = list_files_by_partition(table)
    layout_df = compaction.file_layout(table).withColumn(
        "row_count", col("row_count") + 1
    )
    monkeypatch.setattr(compaction, "file_layout", lambda _: layout_df)
    with pytest.raises(RowCountError):
        compaction.compact(table, ["k"])
    assert list_files_by_partition(table) == files_before
