"""Test every CLI command on a small set of synthetic entries and malformed lines."""

import pyarrow.parquet as pq
import pytest

from podiumprep.cli import main
from podiumprep.queries.catalog import discover_queries
from podiumprep.schemas import UPDATE_SCHEMA
from tests.sample_files import write_inputs
from tests.support import make_arrow_table, assert_rows, update


def run(*args, **options):
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    main([*args, *flags])


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    return vars(write_inputs(tmp_path_factory.mktemp("cli") / "inputs"))


@pytest.fixture(scope="module")
def data_dir(inputs, tmp_path_factory):
    converted_dir = tmp_path_factory.mktemp("converted")
    run("convert", data_dir=converted_dir, **inputs)
    return converted_dir


@pytest.fixture
def inbox(tmp_path):
    (inbox_dir := tmp_path / "inbox").mkdir()
    updates = make_arrow_table(
        [update(1, athlete_id=9, noc="USA", medal="Gold")], UPDATE_SCHEMA
    )
    pq.write_table(updates, inbox_dir / "1.parquet")
    return inbox_dir


@pytest.fixture
def files(tmp_path):
    (csv_dir := tmp_path / "files").mkdir()
    (csv_dir / "a.csv").write_text(
        "header\n1,Ana,F,20,170,60,T,USA,G,2016,Summer,C,S,E,NA\n2,short"
    )
    return csv_dir


def test_queries_command_lists_all_queries(capsys):
    run("queries")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )


def test_etl_applies_label_overrides_from_file(spark, inputs, tmp_path):
    (tmp_path / "labels.csv").write_text("noc,team,region_name\nUSA,Stars,America\n")
    run(
        "etl",
        output=tmp_path / "out",
        label_overrides=tmp_path / "labels.csv",
        **inputs,
    )
    output_df = spark.read.csv(
        str(tmp_path / "out"), header=True, multiLine=True, escape='"'
    )
    assert_rows(output_df.select("noc", "team"), [("USA", "Stars"), ("SGP", "None")])


def test_export_and_recover_run_on_converted_tables(data_dir, tmp_path, capsys):
    run("export", "--keep-headers", data_dir=data_dir, output=tmp_path / "out")
    assert (
        next((tmp_path / "out").glob("part-*")).read_text().startswith("ID,Name,Age,")
    )
    run(
        "recover", "--standardize-spellings", data_dir=data_dir, output=tmp_path / "out"
    )
    assert capsys.readouterr().out == "Entries saved: 0\n"


def test_etl_runs_in_stages(inputs, tmp_path, capsys):
    dir_options = {"output": tmp_path / "out", "work_dir": tmp_path / "work"}
    run("etl", stage="extract", **dir_options, **inputs)
    assert capsys.readouterr().out == "Finished stages: extract\n"
    run("etl", **dir_options, **inputs)
    assert capsys.readouterr().out.endswith("features, load\n")


def test_query_runs_on_converted_tables(spark, data_dir, tmp_path):
    run(
        "query",
        "top_teams_in_largest_sport",
        data_dir=data_dir,
        output=tmp_path / "out",
    )
    assert_rows(spark.read.parquet(str(tmp_path / "out")), [(1, "USA", 1)])


def test_validate_reports_accepted_and_quarantined_counts(data_dir, tmp_path, capsys):
    run("validate", data_dir=data_dir, output=tmp_path)
    accepted, quarantine = capsys.readouterr().out.splitlines()
    assert accepted.startswith("accepted: 4 rows") and quarantine.startswith(
        "quarantine: 0 rows"
    )


def test_deliveries_writes_valid_and_quarantined_rows(spark, data_dir, files, tmp_path):
    dir_options = {"output": tmp_path / "a", "quarantine": tmp_path / "b"}
    run("deliveries", data_dir=data_dir, files=files, **dir_options)
    assert [
        spark.read.csv(str(tmp_path / name), header=True).count() for name in "ab"
    ] == [1, 1]


def test_publish_applies_update_feed(spark, data_dir, inbox, tmp_path):
    dir_options = {"work_dir": tmp_path / "work", "output": tmp_path / "out"}
    run("publish", data_dir=data_dir, updates=inbox, **dir_options)
    assert_rows(
        spark.read.parquet(str(tmp_path / "out")).select("athlete_id"),
        [(1,), (2,), (9,)],
    )


def test_stream_leaders_writes_leaderboard(spark, data_dir, inbox, tmp_path):
    dir_options = {"work_dir": tmp_path / "work", "output": tmp_path / "out"}
    run("stream", "leaders", data_dir=data_dir, inbox=inbox, **dir_options)
    assert_rows(spark.read.parquet(str(tmp_path / "out")), [(1, "USA", 1)])


def test_stream_ingest_processes_only_new_csv_files(spark, files, tmp_path):
    run("stream", "ingest", inbox=files, work_dir=tmp_path / "work")
    (files / "b.csv").write_text("header")
    run(
        "stream",
        "ingest",
        inbox=files,
        work_dir=tmp_path / "work",
        output=tmp_path / "out",
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "out")).drop("file_id"), [(1, 1), (0, 0)]
    )


def test_error_names_missing_required_option(inputs, tmp_path):
    with pytest.raises(SystemExit, match="--data-dir"):
        run("stream", "leaders", inbox=tmp_path, work_dir=tmp_path)
    with pytest.raises(SystemExit, match="--work-dir"):
        run("etl", stage="clean", output=tmp_path, **inputs)
