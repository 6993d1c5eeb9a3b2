from dataclasses import replace
from pathlib import Path

import pandas
import pytest
from pyspark.errors import AnalysisException

from podiumprep.plans import staged_job
from podiumprep.plans.batch_job import (
    CsvFormat,
    export_features,
    import_tables,
    run_batch_job,
    run_delivery_job,
    run_recovery_job,
)
from podiumprep.plans.preparation import Options, Preparation
from podiumprep.plans.staged_job import STAGES, StagedJob
from podiumprep.queries.files import csv_quarantine
from podiumprep.schemas import TABLE_SCHEMAS
from podiumprep.session import temporary_settings
from podiumprep.sources.csv_files import read_exported_csv
from podiumprep.sources.text_files import ROWS_PER_FILE_SETTING
from tests.sample_files import EXPECTED_FEATURES, write_inputs
from tests.support import (
    assert_rows,
    computed_tables,
    make_entry,
    failing_commits,
    frame,
    tables,
    make_medal_tally,
)


@pytest.fixture
def inputs(tmp_path):
    return write_inputs(tmp_path / "inputs")


@pytest.fixture
def job(spark, inputs, tmp_path):
    return StagedJob(spark, inputs, str(tmp_path / "output"), str(tmp_path / "work"))


@pytest.fixture
def pauses(monkeypatch):
    """Patch ``sleep`` to record retry delays instead of waiting, and return the recorded list."""
    retry_delays = []
    monkeypatch.setattr(staged_job, "sleep", retry_delays.append)
    return retry_delays


def test_batch_job_runs_from_source_files_and_rerun_overwrites_output(
    spark, inputs, tmp_path
):
    for _ in range(2):
        assert_rows(
            run_batch_job(spark, inputs, str(tmp_path / "output")), EXPECTED_FEATURES
        )


def test_nothing_is_written_if_input_or_column_is_missing(spark, inputs, tmp_path):
    output_dir = tmp_path / "output"
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_batch_job(
            spark,
            replace(inputs, noc_regions=str(tmp_path / "absent")),
            str(output_dir),
        )
    with pytest.raises(ValueError, match="gold"):
        run_batch_job(
            spark, replace(inputs, winter_medals=inputs.noc_regions), str(output_dir)
        )
    assert not output_dir.exists()


def test_rejects_output_path_that_would_overwrite_inputs(spark, inputs, tmp_path):
    with pytest.raises(ValueError, match="would replace"):
        run_batch_job(spark, inputs, str(tmp_path / "inputs"))


def test_delivery_job_rerun_overwrites_output_and_quarantine(
    spark, data_dirs, tmp_path
):
    preparation = Preparation.from_folder(spark, data_dirs["awkward"])
    output_paths = str(tmp_path / "output"), str(tmp_path / "quarantine")
    entry_files_df = preparation.tables["entry_files"]
    first_result = run_delivery_job(
        entry_files_df, preparation, *output_paths
    ).toArrow()
    assert_rows(
        run_delivery_job(entry_files_df, preparation, *output_paths), first_result
    )
    quarantined_df = csv_quarantine(spark, data_dirs["awkward"])
    assert_rows(
        read_exported_csv(spark, output_paths[1], quarantined_df.schema), quarantined_df
    )


def test_restart_skips_finished_stages_and_resumes_from_their_stored_output(
    job, inputs
):
    assert job.run(until="clean") == ["extract", "clean"]
    with pytest.raises(RuntimeError, match="not finished"):
        job.result()
    for path in vars(inputs).values():
        Path(path).write_text("no longer readable")

    restarted_job = replace(job)
    assert restarted_job.run() == ["integrate", "features", "load"]
    assert restarted_job.run() == []
    assert_rows(restarted_job.result(), EXPECTED_FEATURES)


def test_control_totals_match_extracted_data(job):
    job.run_stage("extract")
    lookup_totals_df = job.control_totals("extract").where(
        "dataset IN ('noc_regions', 'summer_medals')"
    )
    assert_rows(
        lookup_totals_df, [("noc_regions", 2, 2, 15), ("summer_medals", 1, 1, 25)]
    )


def test_failure_in_any_stage_causes_no_data_loss_or_duplicates(job):
    job = replace(job, retries=0)
    for stage_index, stage in enumerate(STAGES):
        with failing_commits(), pytest.raises(OSError):
            job.run()
        assert job.finished_stages() == list(STAGES[:stage_index])
        assert job.run(until=stage) == [stage]
    assert_rows(job.result(), EXPECTED_FEATURES)


def test_failed_stage_is_retried_once_after_fifteen_seconds(job, pauses):
    with failing_commits(times=1):
        job.run_stage("extract")
    assert (pauses, job.finished_stages()) == ([15], ["extract"])
    with failing_commits(times=2), pytest.raises(OSError):
        job.run_stage("extract")
    assert pauses == [15, 15]


def test_stages_run_in_order_and_are_invalidated_by_upstream_changes(job):
    with pytest.raises(RuntimeError, match="before stage extract"):
        job.run_stage("clean")
    job.run(until="clean")
    assert replace(job, options=Options(match_seasons=True)).finished_stages() == []
    job.run_stage("extract")
    assert job.finished_stages() == ["extract"]


@pytest.mark.parametrize("record", ["4,Made Up", "4,Made Up" + ",1" * 15])
def test_record_with_wrong_field_count_fails_job_before_writing(
    spark, inputs, job, record
):
    with open(inputs.athlete_events, "a") as file:
        file.write(record)
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        run_batch_job(spark, inputs, job.output)
    assert not Path(job.output).exists()


def test_interrupted_load_is_rerun_and_changed_overrides_invalidate_clean_stage(
    spark, job, monkeypatch
):
    job = replace(job, retries=0, csv_format=CsvFormat(keep_headers=True))
    job.run()
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(staged_job, "load", None)
        job.run_stage("load")
    assert job.run() == ["load"]
    assert_rows(job.result(), EXPECTED_FEATURES)

    overrides_df = frame(
        spark, [("SGP", "Lion City", "Straits")], TABLE_SCHEMAS["label_overrides"]
    )
    updated_job = replace(job, overrides={"label_overrides": overrides_df})
    assert updated_job.run() == list(STAGES[1:])
    relabelled_df = updated_job.result().where("ID = 2").select("Team", "region_name")
    assert_rows(relabelled_df, [("Lion City", "Straits")])


def test_pandas_csv_files_are_imported_and_exported_with_original_headers(
    spark, inputs, tmp_path
):
    for path in vars(inputs).values():
        pandas_df = pandas.read_csv(
            path, dtype={"Bib.No": str, "Gold": float, "Year": float}
        )
        pandas_df.to_csv(path, index=False, na_rep="N/A")
    import_tables(
        spark, inputs, f"{tmp_path}/tables", csv_format=CsvFormat(null_tokens=["N/A"])
    )
    paths = f"{tmp_path}/tables", f"{tmp_path}/output"
    assert export_features(spark, *paths).columns[:3] == [
        "athlete_id",
        "athlete_name",
        "age",
    ]
    exported_df = export_features(spark, *paths, keep_headers=True)
    assert exported_df.columns[:3] == ["ID", "Name", "Age"]
    assert exported_df.columns[14:16] == ["Bib.No", "sex_f"]
    assert_rows(exported_df, EXPECTED_FEATURES)


def test_recovery_job_imputes_from_same_athlete_and_reports_recovered_rows(
    spark, tmp_path
):
    entries = [
        make_entry(noc="aaa ", medal="none", height=None, age=None),
        make_entry(games_year=2012, height=170.0, age=21.0),
        make_entry(games_year=2012, height=0.0, age=0.0),
        make_entry(athlete_id=2, noc="aaa", sex="f", medal="gold "),
        make_entry(athlete_id=2, medal="Gold"),
    ]
    input_tables = tables(
        spark,
        athlete_events=entries,
        summer_medals=[make_medal_tally(2016, "Aland", "AAA")],
    )
    repair_options = Options(standardize_spellings=True, fill_from_own_entries=True)
    exported_df, recovered_count = run_recovery_job(
        Preparation(input_tables, repair_options), str(tmp_path / "output")
    )
    expected = [(1, 25.0, 170.0, "None", True), (2, 24.0, 170.0, "Gold", False)]
    assert_rows(
        exported_df.select("athlete_id", "age", "height", "medal", "saved"), expected
    )
    assert recovered_count == 1


def get_part_file_extensions(directory):
    return {"".join(file.suffixes[-2:]) for file in Path(directory).rglob("part-*")}


def test_intermediate_files_and_output_are_compressed(job):
    job = replace(job, csv_format=CsvFormat(compress=True))
    job.run()
    assert get_part_file_extensions(job.work_dir) == {".json.gz", ".zstd.parquet"}
    assert get_part_file_extensions(job.output) == {".csv.gz"}
    assert_rows(job.result(), EXPECTED_FEATURES)


def assert_one_compressed_file_per_row(output_dir):
    row_counts = [
        len(pandas.read_csv(file)) for file in Path(output_dir).glob("part-*.csv.gz")
    ]
    assert (max(row_counts), sum(row_counts)) == (1, len(EXPECTED_FEATURES))


def test_export_compresses_output_and_respects_rows_per_file_limit(
    spark, inputs, tmp_path
):
    tables_dir = f"{tmp_path}/tables"
    output_dir = f"{tmp_path}/output"
    import_tables(spark, inputs, tables_dir)
    with temporary_settings(spark, {ROWS_PER_FILE_SETTING: "1"}):
        assert_rows(
            export_features(spark, tables_dir, output_dir, compress=True),
            EXPECTED_FEATURES,
        )
    assert_one_compressed_file_per_row(output_dir)


def test_batch_job_parses_entries_once_and_respects_rows_per_file_limit(
    spark, inputs, tmp_path
):
    output_dir = f"{tmp_path}/output"
    compressed_format = CsvFormat(compress=True)
    with temporary_settings(spark, {ROWS_PER_FILE_SETTING: "1"}), computed_tables(
        spark
    ) as captured:
        assert_rows(
            run_batch_job(spark, inputs, output_dir, csv_format=compressed_format),
            EXPECTED_FEATURES,
        )
    assert_one_compressed_file_per_row(output_dir)
    scanned_files = [
        file
        for df in captured.written + captured.checkpointed
        for file in df.inputFiles()
    ]
    assert (
        sum(file.endswith(Path(inputs.athlete_events).name) for file in scanned_files)
        == 1
    )


def test_extract_stage_respects_rows_per_file_limit(spark, job):
    with temporary_settings(spark, {ROWS_PER_FILE_SETTING: "1"}):
        job.run_stage("extract")
    entries_df = job.stored("extract")["athlete_events"]
    assert len(entries_df.inputFiles()) == entries_df.count() > 1
