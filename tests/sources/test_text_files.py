from pathlib import Path

import pytest

from podiumprep.session import temporary_settings
from podiumprep.sources.csv_files import read_exported_csv, write_csv
from podiumprep.sources.json_files import write_json_checked
from podiumprep.sources.text_files import ROWS_PER_FILE_SETTING
from tests.support import assert_rows


@pytest.fixture
def rows(spark):
    """Yield a single-partition DataFrame of 25 rows, with output limited to 10 rows per file."""
    with temporary_settings(spark, {ROWS_PER_FILE_SETTING: "10"}):
        yield spark.range(25, numPartitions=1)


def test_large_partition_is_exported_as_multiple_files_with_headers(
    spark, tmp_path, rows
):
    path = str(tmp_path / "out")
    write_csv(rows, path)
    parts = [part.read_text().splitlines() for part in Path(path).glob("part-*.csv")]
    assert sorted((lines[0], len(lines)) for lines in parts) == [
        ("id", 6),
        ("id", 11),
        ("id", 11),
    ]
    assert_rows(read_exported_csv(spark, path, rows.schema), rows)


def test_json_is_written_as_multiple_gzip_files(tmp_path, rows):
    assert_rows(write_json_checked(rows, str(tmp_path / "out")), rows)
    assert len(list(tmp_path.glob("out/part-*.json.gz"))) == 3
