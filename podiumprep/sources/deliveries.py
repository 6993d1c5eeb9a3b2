"""Read and parse delivered CSV files of mixed dialects, with one ``csv_text`` per ``file_id``.

Records never span lines here, and a malformed line must not affect other lines. Fields are
therefore parsed with a regex: ``from_csv`` silently repairs unclosed quotes, and after a stray
U+FFFF it leaks text from one line into the next.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructType

from podiumprep.functions.columns import with_pushdown_barrier, named
from podiumprep.functions.text import parse_as
from podiumprep.session import get_int_setting
from podiumprep.sources.csv_files import NULL_TOKEN

WRONG_SHAPE, WRONG_NUMBER = "shape", "number"
BYTES_PER_BATCH = 1024**3
REPARTITION_LINES_SETTING = "spark.podiumprep.spreadDeliveredLines"

# CRLF splits twice, which leaves an empty line that is skipped like any other.
_LINE_END_PATTERN = r"[\r\n]"
_LINE_COLUMNS = ("file_id", "raw_line", "reason")


def read_delivery_folder(
    spark: SparkSession,
    path: str,
    as_stream: bool = False,
    batch_bytes: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Recursively read each file in a folder as one row, identified by a hash of its path.

    A stream reads about ``batch_bytes`` per micro-batch and defers the remaining files. Each file
    is loaded as a single value, so it must fit in task memory; use ``read_csv`` for larger files.
    """
    reader = (
        spark.readStream.option("maxBytesPerTrigger", batch_bytes)
        if as_stream
        else spark.read
    )
    files_df = reader.text(path, wholetext=True, recursiveFileLookup=True)
    file_path = col("_metadata.file_path")
    return files_df.select(
        xxhash64(file_path).alias("file_id"),
        file_path.alias("file_name"),
        col("value").alias("csv_text"),
    )


def split_lines(
    files_df: DataFrame,
    columns: Sequence[str],
    null_tokens: Sequence[str] = (NULL_TOKEN,),
) -> DataFrame:
    """Return one row per non-empty data line, with ``raw_line``, ``reason`` and string fields.

    ``reason`` is ``shape`` if a quoted field does not end at a comma or at the end of the line, or
    if the number of fields is wrong. Empty fields and null tokens, quoted or not, become null.
    """
    # Append a newline as a sentinel field. The regex reaches it only if no quote is misplaced.
    padded = concat("raw_line", lit(",\n,"))
    matches = regexp_extract_all(padded, lit(_build_field_pattern(null_tokens)))
    fields = when(get("matches", len(columns)) == "\n", col("matches"))
    lines_df = (
        _explode_lines(files_df)
        .withColumn("matches", matches)
        .withColumn("fields", with_pushdown_barrier(fields))
    )
    return lines_df.select(
        "file_id",
        "raw_line",
        when(col("fields").isNull(), WRONG_SHAPE).alias("reason"),
        *(get("fields", index).alias(name) for index, name in enumerate(columns)),
    ).withColumns({name: _unquote(named(name)) for name in columns})


def parse_lines(
    files_df: DataFrame, schema: StructType, null_tokens: Sequence[str] = (NULL_TOKEN,)
) -> DataFrame:
    """Apply :func:`split_lines` and cast the fields. A failed cast gets the reason ``number``."""
    casts = {
        field.name: parse_as(named(field.name), field.dataType)
        for field in schema
        if not isinstance(field.dataType, StringType)
    }
    cast_errors = [
        when(named(name).isNotNull() & value.isNull(), WRONG_NUMBER)
        for name, value in casts.items()
    ]
    lines_df = split_lines(files_df, schema.names, null_tokens)
    reason = with_pushdown_barrier(coalesce("reason", *cast_errors))
    return lines_df.withColumn("reason", reason).withColumns(casts)


def select_valid_records(lines_df: DataFrame) -> DataFrame:
    """Return ``file_id`` and the parsed fields of each valid line."""
    return lines_df.filter(col("reason").isNull()).drop("raw_line", "reason")


def select_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return ``file_id``, ``raw_line`` and ``reason`` for each malformed line."""
    return lines_df.filter(col("reason").isNotNull()).select(*_LINE_COLUMNS)


def _explode_lines(files_df: DataFrame) -> DataFrame:
    """Explode files into non-empty data lines in a single scan, without a shuffle by default.

    If file sizes are skewed, set ``REPARTITION_LINES_SETTING`` to a partition count to rebalance.
    """
    indexed_lines = posexplode(split("csv_text", _LINE_END_PATTERN)).alias(
        "index", "raw_line"
    )
    lines_df = files_df.select("file_id", indexed_lines).filter(
        "index > 0 AND raw_line != ''"
    )
    num_partitions = get_int_setting(
        files_df.sparkSession, REPARTITION_LINES_SETTING, 0
    )
    return (
        lines_df.repartition(num_partitions, "file_id", "index")
        if num_partitions
        else lines_df
    )


def _build_field_pattern(null_tokens: Sequence[str]) -> str:
    """Build a regex that matches the next field and its comma, capturing only non-null fields."""
    null_pattern = "|".join(map(re.escape, ["", *null_tokens]))
    return (
        rf'\G(?:{null_pattern}|"(?:{null_pattern})"|("(?:[^"]++|"")*+"|(?!")[^,]*+)),'
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).when(field != "", field)
