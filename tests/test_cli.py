"""Tests for CLI commands, run in sequence as a scheduler would run them."""

import json
import uuid

import pytest

from skyledger import cli
from skyledger.schema import PAYLOAD_SCHEMA
from tests.rows import (
    create_df,
    make_observation,
    payload,
    create_raw_df,
    response,
    create_response_df,
    values,
)


@pytest.fixture
def command(spark, tmp_path, monkeypatch, capsys):
    """Provide a function that runs a CLI command and returns its exit code and stdout.

    Each call uses a unique prefix, so it starts with an empty catalog, as a new process would.
    """
    monkeypatch.setattr(cli, "get_session", lambda *_: spark)

    def run_command(*args):
        warehouse_args = [
            "--warehouse",
            str(tmp_path / "my warehouse"),
            "--prefix",
            f"t{uuid.uuid4().hex}_",
        ]
        return cli.main([*map(str, args), *warehouse_args]), capsys.readouterr().out

    return run_command


@pytest.fixture
def saved(spark, tmp_path):
    def write_responses(*responses):
        path = str(tmp_path / uuid.uuid4().hex)
        create_response_df(spark, *responses).write.parquet(path)
        return path

    return write_responses


def test_all_ingestion_paths_load_raw_table(spark, command, saved, tmp_path):
    create_raw_df(spark, make_observation(1, "2026-02-15 12:00")).write.parquet(
        str(tmp_path / "raw")
    )
    command("import", tmp_path / "raw")
    with pytest.raises(SystemExit, match="has rows already"):
        command("import", tmp_path / "raw")

    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "latest.json").write_text(json.dumps(payload(2), indent=4))
    command("transform", "--documents", tmp_path / "files")
    command("load")

    command("extract", "--responses", saved(response(1, payload(3))))
    command("replay")

    archive_df = create_df(spark, [payload(4)], PAYLOAD_SCHEMA).selectExpr(
        "0 AS seq", "*"
    )
    archive_df.write.parquet(str(tmp_path / "archive"))
    command("backfill", tmp_path / "archive")
    readings_df = spark.read.parquet(
        str(tmp_path / "my warehouse/mart/mart_weather_readings")
    )
    assert values(readings_df, "id_cidade") == [1, 2, 3, 4]


def test_command_propagates_step_failure(command, tmp_path):
    with pytest.raises(FileNotFoundError):
        command("transform", "--documents", tmp_path / "absent")
    with pytest.raises(SystemExit, match="--endpoint"):
        command("ingest", "--place", "Recife,BR")


def test_sql_reads_streaming_output_by_unprefixed_table_names(
    command, saved, tmp_path, capsys
):
    command("extract", "--responses", saved(response(1, payload())))
    command("stream", "--until-drained")
    command("stream", "current_conditions", "--until-drained")
    statement = """
        SELECT data_observacao_formatada
        FROM mart.mart_weather_readings JOIN mart.current_conditions ON id_cidade = city_id"""
    cli.main(["sql", statement, "--warehouse", str(tmp_path / "my warehouse")])
    assert "2026-02-15 09:00:00" in capsys.readouterr().out


def test_query_writes_full_result(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda *_: spark)
    assert (
        cli.main(
            ["query", "profile_raw_columns", odd_dir, "--out", str(tmp_path / "out")]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 30
