"""Tests for the job entry points and their shared working directory."""

from __future__ import annotations

import inspect
import shutil
from types import SimpleNamespace

import pytest

from cairnway.jobs import analyse, convert, stream
from cairnway.plans import routine, trends_sql
from cairnway.plans.datasets import CSV_SCHEMAS
from cairnway.session import as_schema, new_scratch_path, get_shared_dir
from cairnway.sources.versioned import VersionedTable
from tests.support import assert_matches_sql, to_sorted_rows, write_files

SCHEMA_ARGS = ["--schema", "id int, v int"]


@pytest.fixture
def raw(spark, tmp_path):
    return write_files(tmp_path / "raw", {"a.csv": "id,v\n1,1\n1,2\n"})


@pytest.mark.parametrize("program", [analyse, convert, stream])
def test_every_entry_point_prints_help(program, capsys):
    with pytest.raises(SystemExit, match="0"):
        program.main(["--help"])
    assert "positional arguments" in capsys.readouterr().out


def test_registered_analyses_accept_spark_and_data_dir():
    for analysis in analyse.ANALYSES:
        assert list(inspect.signature(analysis).parameters)[:2] == ["spark", "data_dir"]


def test_routine_analyses_write_to_separate_directories(spark, awkward_dir, tmp_path):
    analyse.main(["run_analyses", awkward_dir, str(tmp_path)])
    summary_rows = spark.read.parquet(f"{tmp_path}/result").collect()
    assert {row.analysis for row in summary_rows} == {
        analysis.__name__ for analysis in routine.ROUTINE_ANALYSES
    }
    months_df = spark.read.parquet(f"{tmp_path}/tables/busiest_months")
    assert_matches_sql(months_df, awkward_dir, trends_sql.BUSIEST_MONTHS)


def test_converts_all_known_datasets_in_one_run(spark, tmp_path):
    files = {
        f"{name}/a.csv": ",".join(as_schema(ddl).names)
        for name, ddl in CSV_SCHEMAS.items()
    }
    convert.main(["datasets", write_files(tmp_path / "raw", files), f"{tmp_path}/out"])
    assert {path.stem for path in tmp_path.glob("out/*.parquet")} == set(CSV_SCHEMAS)


def test_strict_mode_exits_with_error_on_failed_dataset(spark, tmp_path):
    raw_dir = write_files(tmp_path / "raw", {"buildings/a.csv": "some,other,header"})
    with pytest.raises(SystemExit, match="stopped at buildings"):
        convert.main(["datasets", raw_dir, f"{tmp_path}/out", "--strict"])


@pytest.mark.parametrize(
    "program, command, options, table",
    [
        (convert, "files", ["--infer", "--partition-by", "v"], ""),
        (convert, "files", [*SCHEMA_ARGS, "--read-option", "encoding=ISO-8859-1"], ""),
        (convert, "resume", SCHEMA_ARGS, "table"),
        (stream, "csv", SCHEMA_ARGS, "table"),
    ],
)
def test_conversions_write_plain_parquet(
    spark, raw, tmp_path, program, command, options, table
):
    program.main([command, raw, f"{tmp_path}/out", *options])
    assert to_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/{table}")[["id", "v"]]
    ) == [(1, 1), (1, 2)]


def test_merge_command_keeps_latest_version(spark, raw, tmp_path):
    convert.main(
        [
            "merge",
            raw,
            raw,
            f"{tmp_path}/out",
            *SCHEMA_ARGS,
            "--key",
            "id",
            "--version",
            "v",
        ]
    )
    merged_df = VersionedTable.open(spark, f"{tmp_path}/out/table").read()
    assert to_sorted_rows(merged_df.select("id", "v")) == [(1, 2)]


def test_infer_and_profile_commands_print_results(raw, capsys):
    convert.main(["infer", raw])
    assert "integer" in capsys.readouterr().out
    convert.main(["profile", raw, *SCHEMA_ARGS])
    assert "n_distinct" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command, tables, key",
    [
        ("vehicle_latest", ["vehicle_fixes", "stations"], ["vehicle_id"]),
        ("zone_crossings", ["vehicle_fixes", "stations"], ["fix_id"]),
        ("station_days", ["incidents", "stations"], ["station_id", "occurred_on"]),
        ("first_on_scene", ["incidents", "vehicle_fixes"], ["incident_id"]),
    ],
)
def test_streaming_job_processes_all_available_input(
    spark, awkward_dir, tmp_path, command, tables, key
):
    source_dirs = [write_files(tmp_path / table, {}) for table in tables]
    for table, source_dir in zip(tables, source_dirs):
        shutil.copy(f"{awkward_dir}/{table}.parquet", source_dir)
    stream.main([command, *source_dirs, f"{tmp_path}/out"])
    output_df = VersionedTable.open(spark, f"{tmp_path}/out/table").read()
    assert output_df.count() == output_df.select(key).distinct().count() >= 4


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "x")
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")


def test_cluster_requires_configured_shared_dir():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=mock_context, conf={}))
