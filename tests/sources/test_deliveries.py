"""Tests for parsing delivered CSV files. All malformed lines are synthetic."""

import random

from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from podiumprep.queries.files import scan_csv, scan_csv_null_tokens
from podiumprep.schemas import DELIVERY_SCHEMA
from podiumprep.session import temporary_settings
from podiumprep.sources import deliveries
from tests.brute_force import split_record_lines, split_fields
from tests.support import assert_rows, frame

SCHEMA = StructType().add("id", "integer").add("name", "string").add("height", "double")


def files(spark, *contents):
    return frame(
        spark,
        [(index, "file.csv", text) for index, text in enumerate(contents)],
        DELIVERY_SCHEMA,
    )


def test_malformed_lines_are_isolated_without_affecting_adjacent_records(spark):
    text = '\ufeffid,name,height\r\n1,"open,170\n2,"A, ""B""",NA\r\r3,C,178 cm\r\n4\n5,"NA",1.5'
    lines_df = deliveries.parse_lines(files(spark, text, "", "id,name,height"), SCHEMA)
    assert_rows(
        deliveries.select_valid_records(lines_df),
        [(0, 2, 'A, "B"', None), (0, 5, None, 1.5)],
    )
    assert_rows(
        deliveries.select_malformed_lines(lines_df),
        [(0, '1,"open,170', "shape"), (0, "3,C,178 cm", "number"), (0, "4", "shape")],
    )


def test_split_lines_matches_reference_parser_on_random_input(spark):
    rng = random.Random(11)
    tokens = [*'a ,"\\\t#\0\ufeff\uffff\u0085\U0002001e', '""', '""', "NA"]

    def make_random_field():
        text = "".join(rng.choices(tokens, k=rng.randrange(4)))
        return rng.choice([text, f'"{text}"'])

    text = "\n".join(
        ",".join(make_random_field() for _ in range(3)) for _ in range(20_000)
    )
    expected = []
    for line in split_record_lines(text):
        fields = split_fields(line) or []
        values = [None if value in ("", "NA") else value for value in fields]
        parse_result = (
            [None, *values] if len(fields) == 3 else ["shape", None, None, None]
        )
        expected.append((0, line, *parse_result))
    assert_rows(deliveries.split_lines(files(spark, text), SCHEMA.names), expected)


def test_lines_of_large_file_can_be_repartitioned(spark):
    files_df = files(spark, "header\n" + "1,A,2\n" * 1000, "header\n2,B,3")
    with temporary_settings(spark, {deliveries.REPARTITION_LINES_SETTING: "4"}):
        lines_df = deliveries.parse_lines(files_df, SCHEMA)
    partition_sizes = [
        size for _, size in lines_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1001
    assert max(partition_sizes) < 400


def test_extra_null_tokens_apply_to_string_and_numeric_columns(spark, data_dirs):
    strict_df = scan_csv(spark, data_dirs["awkward"])
    lenient_df = scan_csv_null_tokens(spark, data_dirs["awkward"])
    assert strict_df.replace("nan", None).exceptAll(lenient_df).isEmpty()
    assert lenient_df.count() > strict_df.count()

    files_df = files(spark, 'header\n?,"-",NA\n1,None,-')
    lines_df = deliveries.parse_lines(files_df, SCHEMA, ["NA", "?", "-"])
    assert_rows(
        deliveries.select_valid_records(lines_df),
        [(0, None, None, None), (0, 1, "None", None)],
    )


def test_folder_is_read_as_one_delivery_per_file(spark, tmp_path):
    (tmp_path / "desk").mkdir()
    (tmp_path / "desk" / "a.csv").write_bytes(b"id,name,height\r1,A,2\r")
    (tmp_path / "b.csv").write_bytes(b"id,name,height\r\n1,A,2")
    lines_df = deliveries.parse_lines(
        deliveries.read_delivery_folder(spark, str(tmp_path)), SCHEMA
    )
    assert_rows(
        deliveries.select_valid_records(lines_df).distinct().drop("file_id"),
        [(1, "A", 2.0)] * 2,
    )
