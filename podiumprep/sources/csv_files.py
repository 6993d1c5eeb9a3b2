"""Read and write CSV datasets with headers, preserving field text exactly.

Quotes inside a field are escaped by doubling, backslashes are literal, and whitespace is not
trimmed. Spark's defaults differ on all three points.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    count,
    from_csv,
    lit,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from podiumprep.functions.columns import named
from podiumprep.functions.missing import nan_to_null
from podiumprep.session import run_concurrently
from podiumprep.sources.csv_headers import CsvHeader, read_header
from podiumprep.sources.large_csv import find_oversized_files, read_records
from podiumprep.sources.storage import Location, replacing
from podiumprep.sources.text_files import create_text_writer

NULL_TOKEN = "NA"

_DIALECT_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FAILFAST_OPTIONS = {**_DIALECT_OPTIONS, "mode": "FAILFAST"}
_HEADER_METADATA_KEY = "csv_header"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    null_tokens: Sequence[str] = (NULL_TOKEN,),
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a CSV file or folder with LF, CRLF or CR line endings and an optional byte order mark.

    Empty fields, ``null_tokens`` and numeric NaN become null; all other text is preserved,
    including line breaks. Columns in ``schema`` are matched to headers case-insensitively and in
    any order, or through ``aliases``, which maps headers to column names. Extra columns are
    appended as strings. Integers may be written like ``3.0``. Missing columns, malformed records
    or numbers, and headers that differ between files raise an error. Without a schema, types are
    inferred in an extra pass.

    Each file is read by a single task, unless it is large enough to become a straggler.
    """
    headers = _read_file_headers(spark, path)
    header_names = next((header.names for header in headers.values()), ())
    schema_columns = schema.names if schema else []
    columns = _resolve_column_names(header_names, schema_columns, aliases or {})
    if missing := [name for name in schema_columns if name not in columns]:
        raise ValueError(f"{path} lacks the columns {missing}")

    raw_df = (
        _read_as_text(spark, headers, len(columns))
        .replace(["", *null_tokens], None)
        .toDF(*columns)
    )
    types = (
        {field.name: field.dataType for field in schema}
        if schema
        else _infer_numeric_types(raw_df)
    )
    casts = {
        name: _cast_or_raise(name, dtype)
        for name, dtype in types.items()
        if dtype != StringType()
    }
    metadata = {
        name: {_HEADER_METADATA_KEY: header or name}
        for name, header in zip(columns, header_names)
    }
    ordered_columns = dict.fromkeys([*schema_columns, *columns])
    return nan_to_null(raw_df.withColumns(casts)).select(
        *(named(name).alias(name, metadata=metadata[name]) for name in ordered_columns)
    )


def get_input_headers(frame: DataFrame) -> dict[str, str]:
    """Map columns to the headers recorded by :func:`read_csv`. Parquet preserves this metadata."""
    return {
        field.name: field.metadata.get(_HEADER_METADATA_KEY, field.name)
        for field in frame.schema
    }


def write_csv(frame: DataFrame, path: str, compress: bool = False) -> None:
    """Write UTF-8 CSV files with headers and a capped row count. Nulls become empty fields.

    A previous export at ``path`` is replaced once the new one is complete. A folder with any other
    content raises an error. Set ``compress`` to gzip the files.
    """
    with replacing(frame.sparkSession, path) as staging_path:
        writer = create_text_writer(nan_to_null(frame), compress)
        writer.options(**_DIALECT_OPTIONS).csv(staging_path, header=True, lineSep="\n")


def read_exported_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv`. Only empty fields are null; ``NA`` stays a string."""
    return _create_reader(spark, "\n").csv(path, schema, enforceSchema=False)


def _create_reader(spark: SparkSession, line_sep: str) -> DataFrameReader:
    """Create a reader with an explicit line separator; auto-detection makes it LF inside fields."""
    return spark.read.options(
        **_FAILFAST_OPTIONS, header=True, multiLine=True, lineSep=line_sep
    )


def _read_file_headers(spark: SparkSession, path: str) -> dict[Location, CsvHeader]:
    """Read each file's header from its first bytes and check that all headers match."""
    folder = Location(spark, path)
    files = [
        folder.at(unquote(uri)) for uri in sorted(spark.read.text(path).inputFiles())
    ]
    results = run_concurrently(spark, *(partial(read_header, file) for file in files))
    headers = {file: header for file, header in zip(files, results) if header}
    if (
        len(
            distinct_headers := {
                header.names: str(file) for file, header in headers.items()
            }
        )
        > 1
    ):
        raise ValueError(
            f"One file's header does not conform to another's: {distinct_headers}"
        )
    return headers


def _read_as_text(
    spark: SparkSession, headers: Mapping[Location, CsvHeader], num_columns: int
) -> DataFrame:
    """Read fields as strings. Split oversized files if possible; group the rest by line ending."""
    schema = StructType(
        [StructField(f"field_{index}", StringType()) for index in range(num_columns)]
    )
    oversized_files = find_oversized_files(spark, list(headers))
    dfs, files_by_sep = [], defaultdict(list)
    for file, header in headers.items():
        records_df = (
            read_records(spark, file, header) if file in oversized_files else None
        )
        if records_df is None:
            files_by_sep[header.ending].append(file.as_pattern())
        else:
            fields = from_csv("record", schema.toDDL(), _FAILFAST_OPTIONS).alias(
                "fields"
            )
            dfs.append(records_df.select(fields).select("fields.*"))
    dfs += [
        _create_reader(spark, line_sep).csv(files, schema)
        for line_sep, files in files_by_sep.items()
    ]
    return reduce(DataFrame.union, dfs or [spark.range(0).select()])


def _resolve_column_names(
    headers: Sequence[str], schema_columns: Sequence[str], aliases: Mapping[str, str]
) -> list[str]:
    """Map headers to column names. Names override aliases; blanks and duplicates get an index."""
    header_counts = Counter(header.lower() for header in headers)
    name_map = {
        alias.lower(): name for alias, name in aliases.items() if name in schema_columns
    }
    name_map = {
        alias: name
        for alias, name in name_map.items()
        if not header_counts[name.lower()]
    }
    name_map |= {name.lower(): name for name in schema_columns}
    return [
        (
            name_map.get(header.lower(), header)
            if header and header_counts[header.lower()] == 1
            else f"{header or '_c'}{index}"
        )
        for index, header in enumerate(headers)
    ]


def _cast_or_raise(name: str, data_type: DataType) -> Column:
    raw = normalized = named(name)
    if isinstance(data_type, IntegralType):
        normalized = when(
            raw.contains("."), regexp_replace(raw, r"\.0*$", "")
        ).otherwise(raw)
    message = concat(
        lit(f"[MALFORMED_RECORD] {name} is no {data_type.simpleString()}: "), raw
    )
    return coalesce(
        normalized.try_cast(data_type), when(raw.isNotNull(), raise_error(message))
    )


def _infer_numeric_types(raw_df: DataFrame) -> dict[str, DataType]:
    """Infer the narrowest type that fits all values of each numeric column."""
    widest_first = [DataType.fromDDL(name) for name in ("double", "bigint", "int")]
    candidates = [(name, dtype) for name in raw_df.columns for dtype in widest_first]
    counts = [
        (count(named(name).try_cast(dtype)), count(named(name)))
        for name, dtype in candidates
    ]
    castable = raw_df.select(
        *((parsed == non_null) & (non_null > 0) for parsed, non_null in counts)
    ).first()
    return {
        name: dtype
        for (name, dtype), can_cast in zip(candidates, castable or ())
        if can_cast
    }
