"""Tests for CSV and JSON I/O. All file contents, valid or malformed, are synthetic."""

import csv
import gzip
import math
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error
from pyspark.sql.types import StructType

from podiumprep.session import temporary_settings
from podiumprep.sources.csv_files import read_csv, read_exported_csv, write_csv
from podiumprep.sources.json_files import read_json, write_json_checked
from podiumprep.sources.large_csv import LARGE_FILE_SETTING
from tests.support import assert_rows, frame, physical_plan

SCHEMA = StructType().add("id", "long").add("name", "string").add("height", "double")


def make_adversarial_rows(count, alphabet="a ,\"\\\n\r\t#'é\ufeff\u2028\U0002001e"):
    """Generate synthetic rows whose names are random strings of hard-to-parse characters."""
    rng = random.Random(count)
    names = ("".join(rng.choices(alphabet, k=rng.randint(1, 9))) for _ in range(count))
    return [
        (2**63 - 1 - index, name, rng.random() * 200)
        for index, name in enumerate(names)
    ]


def write_text_file(path, text):
    path.write_bytes(text.encode())
    return str(path)


def write_csv_rows(path, rows, line_ending, lead="\N{BYTE ORDER MARK}"):
    with path.open("w", newline="", encoding="utf-8") as file:
        file.write(lead)
        writer = csv.writer(
            file, lineterminator=line_ending, quoting=csv.QUOTE_NONNUMERIC
        )
        writer.writerows([SCHEMA.names, *rows])
    return str(path)


@pytest.fixture
def every_file_is_large(spark):
    settings = {LARGE_FILE_SETTING: "100", "spark.sql.files.maxPartitionBytes": "500"}
    with temporary_settings(spark, settings):
        yield


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\r"], ids=["LF", "CRLF", "CR"])
def test_dialects_and_null_tokens(spark, tmp_path, ending):
    header = "\N{BYTE ORDER MARK}id,name,height"
    lines = [header, '1,"A, ""B""\nC\\",NA', "2, None ,", "", '3,"",NaN', '4,"NA",1.5']
    df = read_csv(
        spark, write_text_file(tmp_path / "in.csv", ending.join(lines)), SCHEMA
    )
    expected = [
        (1, 'A, "B"\nC\\', None),
        (2, " None ", None),
        (3, None, None),
        (4, None, 1.5),
    ]
    assert_rows(df, expected)


def test_nan_is_null_in_numeric_columns_and_preserved_in_string_columns(
    spark, tmp_path
):
    path = write_text_file(
        tmp_path / "in.csv", "id,name,height\n1,nan,nan\n2,NaN,NaN\n"
    )
    assert_rows(read_csv(spark, path, SCHEMA), [(1, "nan", None), (2, "NaN", None)])


def test_matches_columns_by_header_or_alias_and_appends_extras_as_strings(
    spark, tmp_path
):
    path = write_text_file(
        tmp_path / "in.csv", "Height,bib.no,Athlete,ID\n170,007,Ana,1\n"
    )
    df = read_csv(spark, path, SCHEMA, aliases={"athlete": "name", "bib.no": "id"})
    assert df.columns == ["id", "name", "height", "bib.no"]
    assert_rows(df, [(1, "Ana", 170.0, "007")])


def test_unnamed_column_passes_through(spark, tmp_path):
    df = read_csv(
        spark,
        write_text_file(tmp_path / "in.csv", ",id,name,height\n0,1,Ana,2\n"),
        SCHEMA,
    )
    assert_rows(df, [(1, "Ana", 2.0, "0")])


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    df = read_csv(
        spark,
        write_text_file(tmp_path / "in.csv", "id,name,height\n1,Ana,NA\n2,None,1.5\n"),
    )
    assert df.dtypes == [("id", "int"), ("name", "string"), ("height", "double")]


def test_raises_on_missing_column_malformed_record_or_mismatched_header(
    spark, tmp_path
):
    with pytest.raises(ValueError, match="height"):
        read_csv(
            spark, write_text_file(tmp_path / "narrow.csv", "id,name\n1,Ana\n"), SCHEMA
        )
    malformed_df = read_csv(
        spark,
        write_text_file(tmp_path / "bad.csv", "id,name,height\n1,Ana,tall\n"),
        SCHEMA,
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        malformed_df.collect()
    (input_dir := tmp_path / "mixed").mkdir()
    write_text_file(input_dir / "a.csv", "id,name,height\n1,Ana,2\n")
    write_text_file(input_dir / "b.csv", "height,name,id\n2,Ana,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(input_dir), SCHEMA).collect()


def test_export_round_trips_arbitrary_text_in_spark_and_python_csv(spark, tmp_path):
    rows = [*make_adversarial_rows(1500), (1, "NA", 1e-9), (2, "x" * 100_000, 1e300)]
    path = str(tmp_path / "out")
    write_csv(frame(spark, [*rows, (3, "", math.nan)], SCHEMA), path)
    assert_rows(read_exported_csv(spark, path, SCHEMA), [*rows, (3, None, None)])

    names = []
    for part in Path(path).glob("part-*.csv"):
        with part.open(newline="", encoding="utf-8") as file:
            names += [record["name"] for record in csv.DictReader(file)]
    assert sorted(names) == sorted(["", *(name for _, name, _ in rows)])


def test_export_overwrites_previous_export_but_not_unrelated_files(spark, tmp_path):
    path = str(tmp_path / "out")
    write_csv(frame(spark, make_adversarial_rows(20), SCHEMA), path)
    write_csv(frame(spark, [(1, "Ana", 2.0)], SCHEMA), path)
    assert_rows(read_exported_csv(spark, path, SCHEMA), [(1, "Ana", 2.0)])

    unrelated_file = write_text_file(tmp_path / "out" / "notes.txt", "keep me")
    for existing_path in (path, unrelated_file):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write_csv(frame(spark, [], SCHEMA), existing_path)
    assert Path(unrelated_file).read_text() == "keep me"


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\r"], ids=["LF", "CRLF", "CR"])
def test_large_file_handles_split_boundaries_inside_fields(
    spark, tmp_path, every_file_is_large, ending
):
    rows = [
        *make_adversarial_rows(150, 'a ,"\\\n\n'),
        (1, 'one line, "of many"\n' * 100, 1.0),
    ]
    (input_dir := tmp_path / "two files").mkdir()
    write_csv_rows(input_dir / "large.txt", rows, ending)
    write_csv_rows(input_dir / "small.csv", [(2, "NA", 2.0)], ending)

    df = read_csv(spark, str(input_dir), SCHEMA)
    assert [Path(file).name for file in df.inputFiles()] == ["small.csv"]
    assert_rows(df, [*rows, (2, None, 2.0)])


@pytest.mark.parametrize("split", [False, True], ids=["whole", "split"])
@pytest.mark.parametrize("mark", ["", "\N{BYTE ORDER MARK}"], ids=["plain", "marked"])
def test_whole_file_and_split_readers_return_written_values(
    spark, tmp_path, request, mark, split
):
    if split:
        request.getfixturevalue("every_file_is_large")
    rows = [
        *make_adversarial_rows(60),
        (1, "x\r\ny", 1.0),
        (2, "x\ny", 1.0),
        (3, "x\r\ry", 1.0),
    ]
    for index, ending in enumerate(["\n", "\r\n", "\r"]):
        write_csv_rows(
            tmp_path / f"part [{index}] 100%.csv",
            rows,
            ending,
            lead=mark + ending * 600,
        )
    df = read_csv(spark, str(tmp_path), SCHEMA)
    assert ("FileScan csv" not in physical_plan(df)) == split
    assert_rows(df, rows * 3)


def test_detects_line_ending_after_long_multiline_header(spark, tmp_path):
    header = "two\nlines" + "-" * 70_000
    path = write_text_file(tmp_path / "in.csv", f'id,name,height,"{header}"\r1,A,2,x\r')
    df = read_csv(spark, path, SCHEMA)
    assert df.columns[-1] == header
    assert_rows(df, [(1, "A", 2.0, "x")])


def test_unsplittable_large_files_are_read_whole_with_warning(
    spark, tmp_path, every_file_is_large, caplog
):
    write_text_file(
        tmp_path / "stray.csv", "id,name,height\n" + "1,5'11\" tall,180\n" * 50
    )
    csv_text = "id,name,height\r" + "".join(f"{i},B,3\r" for i in range(200))
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(csv_text.encode()))
    expected = [(1, "5'11\" tall", 180.0)] * 50 + [(i, "B", 3.0) for i in range(200)]
    assert_rows(read_csv(spark, str(tmp_path), SCHEMA), expected)
    assert "stray.csv has stray quotes" in caplog.text
    assert "packed.csv.gz is compressed" in caplog.text


def test_accepts_custom_null_tokens_and_integers_ending_in_point_zero(spark, tmp_path):
    text = f"id,name,height\n{2**63 - 1}.0,N/A,NULL\nN/A,NA,2\n"
    df = read_csv(
        spark, write_text_file(tmp_path / "in.csv", text), SCHEMA, ["N/A", "NULL"]
    )
    assert_rows(df, [(2**63 - 1, None, None), (None, "NA", 2.0)])
    with pytest.raises(Exception, match="id is no bigint: 2016.5"):
        read_csv(
            spark,
            write_text_file(tmp_path / "bad.csv", "id,name,height\n2016.5,A,1"),
            SCHEMA,
        ).collect()


def test_failed_export_leaves_previous_export_readable(spark, tmp_path):
    path = str(tmp_path / "out")
    df = frame(spark, [(1, "Ana", 2.0)], SCHEMA)
    write_csv(df, path)
    with pytest.raises(Exception, match="bad record"):
        write_csv(spark.range(1).select(raise_error("bad record").cast("long")), path)
    assert_rows(read_exported_csv(spark, path, SCHEMA), df)


def test_json_round_trip_preserves_types_nulls_and_strings(spark, tmp_path):
    rows = [
        *make_adversarial_rows(300),
        (1, "", None),
        (2, "NaN", None),
        (None, None, None),
    ]
    df = frame(spark, [*rows, (3, "7", math.nan)], SCHEMA)
    written_df = write_json_checked(df, str(tmp_path / "out"))
    assert_rows(written_df, [*rows, (3, "7", None)])


def test_checked_json_write_raises_on_data_loss(spark, tmp_path, monkeypatch):
    def lossy_write(df, path):
        df.drop("height").write.json(path)

    monkeypatch.setattr("podiumprep.sources.json_files.write_json", lossy_write)
    with pytest.raises(RuntimeError, match="height"):
        write_json_checked(
            frame(spark, make_adversarial_rows(3), SCHEMA), str(tmp_path / "out")
        )


def test_raises_on_malformed_json(spark, tmp_path):
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_json(
            spark, write_text_file(tmp_path / "in.json", '{"id": 1, "name'), SCHEMA
        ).collect()
