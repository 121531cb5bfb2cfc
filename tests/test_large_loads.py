"""Tests that loads too large to broadcast shuffle few existing rows and write in parallel."""

import pytest
from pyspark.sql.functions import expr, input_file_name

from skyledger.operators import skew
from skyledger.sources.table import Table
from tests.rows import list_files_by_partition, create_df, values


def limit_broadcasts(monkeypatch, max_rows):
    for module in ("operators.skew", "sources.table"):
        monkeypatch.setattr(f"skyledger.{module}.MAX_BROADCAST_ROWS", max_rows)


def create_wide_df(spark, num_rows, seq):
    value_expr = f"sha2(concat(id, '-{seq}'), 512) AS v"
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "id AS k", f"{seq} AS seq", value_expr
    )


@pytest.mark.parametrize("limit", [1000, 50, 0])
def test_prefiltered_semi_and_anti_joins_match_regular_joins(spark, monkeypatch, limit):
    limit_broadcasts(monkeypatch, limit)
    rows = [(n, n % 900, "ab"[n % 2]) for n in range(2000)] + [
        (2000, None, "a"),
        (2001, 3, None),
    ]
    df = create_df(spark, rows, "n INT, k LONG, s STRING")
    join_keys = [(k, "a") for k in range(0, 1200, 3)] * 2 + [(None, "a"), (3, None)]
    keys_df = create_df(spark, join_keys, "k INT, s STRING")
    unshuffled_df, shuffled_df = skew.anti_join_keys(df, keys_df, len(join_keys))
    assert values(skew.semi_join_keys(df, keys_df, len(join_keys))) == rows[:2000:6]
    assert values(unshuffled_df.union(shuffled_df)) == [
        row for row in rows if row[0] % 6
    ]


def test_large_upsert_avoids_shuffling_unchanged_rows(spark, warehouse, monkeypatch):
    limit_broadcasts(monkeypatch, 100)
    table = warehouse.table("raw", "things", "half", expr("int(k % 2)"))
    table.rebuild(create_wide_df(spark, 50_000, seq=0))
    original_insert = Table._insert
    shuffled_counts = []

    def spy_insert(self, df, *args, **kwargs):
        # input_file_name() is empty for rows that have been shuffled.
        shuffled_counts.append(
            values(df.select(input_file_name().alias("file"))).count("")
        )
        original_insert(self, df, *args, **kwargs)

    monkeypatch.setattr(Table, "_insert", spy_insert)
    table.replace(create_wide_df(spark, 1000, seq=1), ["k"])
    assert 1000 <= sum(shuffled_counts) < 2000
    assert values(table.read().groupBy("seq").count()) == [(0, 49_000), (1, 1000)]


def test_large_load_into_single_partition_uses_multiple_write_tasks(spark, warehouse):
    table = warehouse.table("raw", "things", "millions", expr("int(k DIV 1000000)"))
    df = create_wide_df(spark, 100_000, seq=0)
    table.create_if_absent(df.schema)
    table.replace(df, ["k"])
    assert len(list_files_by_partition(table)["0"]) > 1
    assert values(table.read(), "k") == list(range(100_000))
