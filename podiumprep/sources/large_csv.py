"""Split a very large CSV file into records in parallel.

Spark reads a multiline CSV file with a single task, because a task that starts mid-file cannot
tell whether it is inside a quoted field. Quote parity resolves this: a line starts inside a quoted
field if and only if an odd number of quotes precede it.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    sort_array,
    struct,
    when,
)

from podiumprep.functions.columns import asc_nulls_last
from podiumprep.operators.joins import join_lookup
from podiumprep.operators.ordering import running_total
from podiumprep.operators.sizing import Sized, materialize
from podiumprep.session import checkpoint, run_concurrently, get_int_setting
from podiumprep.sources.csv_headers import CsvHeader
from podiumprep.sources.storage import Location

LARGE_FILE_SETTING = "spark.podiumprep.largeCsvBytes"

# Approximate cost of splitting a file, relative to reading it in a single task.
_SPLIT_COST_FACTOR = 8
_MIN_LARGE_FILE_BYTES = 1024**3
_STRICT_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
# Strictly quoted fields, excluding NUL and U+FFFF, which ``from_csv`` treats as end of input.
_STRICT_RECORD_PATTERN = (
    rf"\A(?=[^\x00\uffff]*+\z){_STRICT_FIELD_PATTERN}(?:,{_STRICT_FIELD_PATTERN})*+\z"
)

logger = logging.getLogger(__name__)


def find_oversized_files(
    spark: SparkSession, files: Sequence[Location]
) -> list[Location]:
    """Return the files that are faster to split across all cores than to read in one task.

    Each such file is several times the average data volume per core, so there are only a few.
    """
    sizes = run_concurrently(spark, *(file.size for file in files))
    bytes_per_core = sum(sizes) // spark.sparkContext.defaultParallelism
    threshold = get_int_setting(
        spark,
        LARGE_FILE_SETTING,
        max(_MIN_LARGE_FILE_BYTES, _SPLIT_COST_FACTOR * bytes_per_core),
    )
    return [file for file, size in zip(files, sizes) if size > threshold]


def read_records(
    spark: SparkSession, file: Location, header: CsvHeader
) -> DataFrame | None:
    """Read the raw text of each record after the header into a ``record`` column.

    Logs a warning and returns ``None`` if the file is compressed or is not strict CSV, since a
    quote in an unquoted field breaks quote parity. Detecting this takes one scan and does not
    shuffle the text.
    """
    if file.is_compressed():
        logger.warning("%s is compressed, so a single task reads all of it", file)
        return None
    lines_df = spark.read.text(file.as_pattern(), lineSep=header.ending).select(
        col("value").alias("text"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("serial"),
        regexp_count("value", lit('"')).alias("quotes"),
    )
    block_stats = _blocks(lines_df)
    if block_stats.frame.filter("misquoted").isEmpty():
        flagged_df = checkpoint(_flag_continuation_lines(lines_df, block_stats, header))
        starts_in_quotes = col("continued")
        ends_in_quotes = col("unfinished")
        malformed_count = count_if(~_is_strict_csv(starts_in_quotes, ends_in_quotes))
        unclosed_count = count_if(ends_in_quotes) - count_if(starts_in_quotes)
        if not any(flagged_df.agg(malformed_count, unclosed_count).first()):
            return _merge_multiline_records(flagged_df, header.ending)
    logger.warning(
        "%s has stray quotes or line breaks, so a single task reads all of it", file
    )
    return None


def _is_strict_csv(starts_in_quotes: Column, ends_in_quotes: Column) -> Column:
    balanced_line = concat_ws(
        "", when(starts_in_quotes, '"'), "text", when(ends_in_quotes, '"')
    )
    return balanced_line.rlike(_STRICT_RECORD_PATTERN)


def _blocks(lines_df: DataFrame) -> Sized:
    """Count quotes and lines per block; flag blocks with a line invalid in both quote states."""
    has_odd_quotes = col("quotes") % 2 == 1
    is_parseable = _is_strict_csv(lit(False), has_odd_quotes) | _is_strict_csv(
        lit(True), ~has_odd_quotes
    )
    return materialize(
        lines_df.groupBy("block").agg(
            F.sum("quotes").alias("quotes"),
            count("*").alias("lines"),
            bool_or(~is_parseable).alias("misquoted"),
        )
    )


def _flag_continuation_lines(
    lines_df: DataFrame, block_stats: Sized, header: CsvHeader
) -> DataFrame:
    """Flag data lines that start (``continued``) or end (``unfinished``) inside a quoted field."""
    for name in ("quotes", "lines"):
        totals_df = running_total(
            block_stats, [], asc_nulls_last(["block"]), col(name), "total"
        )
        offset = (col("total") - col(name)).alias(f"earlier_{name}")
        block_stats = materialize(totals_df.select("*", offset).drop("total", name))

    block_window = Window.partitionBy("block").orderBy("serial")
    cumulative_quotes = col("earlier_quotes") + F.sum("quotes").over(block_window)
    flagged_df = join_lookup(lines_df, block_stats, ["block"]).select(
        "block",
        "serial",
        "text",
        ((cumulative_quotes - col("quotes")) % 2 == 1).alias("continued"),
        (cumulative_quotes % 2 == 1).alias("unfinished"),
        (col("earlier_lines") + row_number().over(block_window)).alias("line"),
    )
    return flagged_df.filter(col("line") > header.lines).drop("block", "serial")


def _merge_multiline_records(lines_df: DataFrame, line_sep: str) -> DataFrame:
    text = col("text")
    starts_in_quotes = col("continued")
    ends_in_quotes = col("unfinished")
    fragments = materialize(lines_df.filter(starts_in_quotes | ends_in_quotes))
    numbered_df = running_total(
        fragments,
        [],
        asc_nulls_last(["line"]),
        (~starts_in_quotes).cast("int"),
        "number",
    )
    sorted_lines = sort_array(collect_list(struct("line", text)))["text"]
    multiline_df = numbered_df.groupBy("number").agg(
        concat_ws(line_sep, sorted_lines).alias("record")
    )
    single_line_df = lines_df.filter(
        ~starts_in_quotes & ~ends_in_quotes & (text != "")
    ).select(text.alias("record"))
    return single_line_df.unionByName(multiline_df.drop("number"))
