"""Batch ETL job that reads CSV inputs and writes one CSV dataset of cleaned, enriched entries."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, astuple, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from podiumprep.plans.lineage import build_features_with_recovery_flag
from podiumprep.plans.preparation import Options, Preparation
from podiumprep.plans.settings import HEADER_ALIASES, build_default_overrides
from podiumprep.schemas import ENTRY_SCHEMA, TABLE_SCHEMAS
from podiumprep.session import checkpoint, run_concurrently, stored
from podiumprep.sources.csv_files import (
    NULL_TOKEN,
    get_input_headers,
    read_csv,
    read_exported_csv,
    write_csv,
)
from podiumprep.sources.deliveries import (
    select_malformed_lines,
    parse_lines,
    select_valid_records,
)
from podiumprep.sources.storage import check_safe_to_overwrite
from podiumprep.sources.tables import table_path

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CsvInputs:
    """Paths of the four inputs, each a CSV file with a header row or a directory of such files."""

    athlete_events: str
    noc_regions: str
    summer_medals: str
    winter_medals: str


@dataclass(frozen=True)
class CsvFormat:
    """CSV options for null tokens, headers and compression.

    ``aliases`` maps input headers to column names. With ``keep_headers``, the output uses the
    original headers of the entries input instead. With ``compress``, the output is gzipped.
    """

    null_tokens: Sequence[str] = (NULL_TOKEN,)
    aliases: Mapping[str, str] = field(default_factory=HEADER_ALIASES.copy)
    keep_headers: bool = False
    compress: bool = False


def extract(
    spark: SparkSession, inputs: CsvInputs, csv_format: CsvFormat = CsvFormat()
) -> dict[str, DataFrame]:
    """Read the inputs with their declared schemas, failing fast on a missing path or column."""
    paths = asdict(inputs)
    readers = [
        partial(
            read_csv,
            spark,
            path,
            TABLE_SCHEMAS[name],
            csv_format.null_tokens,
            csv_format.aliases,
        )
        for name, path in paths.items()
    ]
    return dict(zip(paths, run_concurrently(spark, *readers)))


def run_batch_job(
    spark: SparkSession,
    inputs: CsvInputs,
    output: str,
    overrides: Mapping[str, DataFrame] | None = None,
    options: Options = Options(),
    csv_format: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Extract, clean, integrate, derive features and load, then read back and return the output.

    ``overrides`` may replace the default ``label_overrides`` and ``code_overrides``. Entry columns
    outside the declared schema pass through, and a rerun overwrites the previous output.
    """
    check_safe_to_overwrite(spark, output, astuple(inputs))
    tables = (
        extract(spark, inputs, csv_format)
        | build_default_overrides(spark)
        | dict(overrides or {})
    )
    headers = (
        get_input_headers(tables["athlete_events"]) if csv_format.keep_headers else {}
    )
    # Persist the entries: they are read several times, and parsing is the most expensive step.
    tables["athlete_events"] = stored(tables["athlete_events"], "entries")
    return load(
        Preparation(tables, options).features, output, headers, csv_format.compress
    )


def import_tables(
    spark: SparkSession,
    inputs: CsvInputs,
    data_dir: str,
    overrides: Mapping[str, DataFrame] | None = None,
    csv_format: CsvFormat = CsvFormat(),
) -> None:
    """Write the inputs and overrides to a new directory of typed Parquet tables.

    Extra columns and the original headers are preserved. Nothing is written if a column is missing.
    """
    tables = (
        extract(spark, inputs, csv_format)
        | build_default_overrides(spark)
        | dict(overrides or {})
    )
    writers = [
        partial(df.write.parquet, table_path(data_dir, name))
        for name, df in tables.items()
    ]
    run_concurrently(spark, *writers)


def export_features(
    spark: SparkSession,
    data_dir: str,
    output: str,
    options: Options = Options(),
    keep_headers: bool = False,
    compress: bool = False,
) -> DataFrame:
    """Run the batch job on a directory of Parquet tables, then read back and return the output.

    With ``keep_headers``, the output uses the original headers of the imported entries. With
    ``compress``, the output is gzipped.
    """
    check_safe_to_overwrite(spark, output, [data_dir])
    entries_df = spark.read.parquet(table_path(data_dir, "athlete_events"))
    features_df = Preparation.from_folder(spark, data_dir, options).features
    return load(
        features_df,
        output,
        get_input_headers(entries_df) if keep_headers else {},
        compress,
    )


def run_recovery_job(
    preparation: Preparation, output: str, compress: bool = False
) -> tuple[DataFrame, int]:
    """Run the batch job, adding a ``saved`` flag for rows that would be dropped without repairs.

    Returns the exported rows and the number of recovered rows. A rerun overwrites the previous
    output. With ``compress``, the output is gzipped.
    """
    features_df = stored(build_features_with_recovery_flag(preparation), "features")
    write_csv(features_df, output, compress)
    recovered_count = features_df.filter("saved").count()
    logger.info("The repairs saved %d of the entries in %s", recovered_count, output)
    return features_df, recovered_count


def run_delivery_job(
    deliveries_df: DataFrame, preparation: Preparation, output: str, quarantine: str
) -> DataFrame:
    """Run the batch job on entries from delivered files, then read back and return the output.

    Malformed lines are written to ``quarantine`` and excluded from all computations. The files are
    parsed once, and a rerun overwrites both outputs.
    """
    spark = deliveries_df.sparkSession
    check_safe_to_overwrite(spark, output, [quarantine])
    check_safe_to_overwrite(spark, quarantine, [output])
    parsed_df = checkpoint(parse_lines(deliveries_df, ENTRY_SCHEMA))
    entries_df = select_valid_records(parsed_df).drop("file_id")
    _, output_df = run_concurrently(
        spark,
        lambda: write_csv(select_malformed_lines(parsed_df), quarantine),
        lambda: load(preparation.with_entries(entries_df).features, output),
    )
    return output_df


def load(
    features_df: DataFrame,
    output: str,
    headers: Mapping[str, str] | None = None,
    compress: bool = False,
) -> DataFrame:
    """Write the feature table as CSV, renaming columns per ``headers``, and read it back."""
    renamed_df = features_df.toDF(
        *((headers or {}).get(name, name) for name in features_df.columns)
    )
    write_csv(renamed_df, output, compress)
    return read_exported_csv(features_df.sparkSession, output, renamed_df.schema)
