"""File size and compression settings for CSV and JSON output."""

from pyspark.sql import DataFrame, DataFrameWriter

from podiumprep.session import get_int_setting

ROWS_PER_FILE_SETTING = "spark.podiumprep.rowsPerFile"
DEFAULT_ROWS_PER_FILE = 250_000

_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def create_text_writer(df: DataFrame, compress: bool) -> DataFrameWriter:
    """Create a writer that caps the number of rows per file and optionally compresses with gzip.

    Gzipped and multiline files are not splittable, so each is read by a single task.
    """
    rows_per_file = get_int_setting(
        df.sparkSession, ROWS_PER_FILE_SETTING, DEFAULT_ROWS_PER_FILE
    )
    return df.write.options(
        maxRecordsPerFile=rows_per_file, **(_GZIP_OPTIONS if compress else {})
    )
