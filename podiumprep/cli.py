"""Clean, integrate and profile records of multi-sport games."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from podiumprep.plans import batch_job
from podiumprep.plans.batch_job import CsvFormat, CsvInputs
from podiumprep.plans.preparation import Options, Preparation
from podiumprep.plans.publishing import PublishedFeatures
from podiumprep.plans.settings import HEADER_ALIASES, build_default_overrides
from podiumprep.plans.staged_job import STAGES, StagedJob
from podiumprep.plans.updates import EntryStore
from podiumprep.plans.validation import ACCEPTED, QUARANTINE, quarantine_invalid_entries
from podiumprep.queries.catalog import discover_queries
from podiumprep.schemas import TABLE_SCHEMAS, UPDATE_SCHEMA
from podiumprep.session import build_session
from podiumprep.sources.csv_files import NULL_TOKEN, read_csv, write_csv
from podiumprep.sources.deliveries import BYTES_PER_BATCH, read_delivery_folder
from podiumprep.sources.json_files import write_json
from podiumprep.streaming.entries import (
    CurrentEntries,
    DistinctEntries,
    EnrichedUpdates,
)
from podiumprep.streaming.ingest import FileIngest
from podiumprep.streaming.job import StreamJob, read_parquet_stream
from podiumprep.streaming.leaders import MedalLeaders
from podiumprep.streaming.monitors import DailyQuality, GroupMeans

WRITERS: dict[str, Callable[[DataFrame, str], None]] = {
    "parquet": lambda frame, path: frame.write.parquet(path),
    "csv": write_csv,
    "json": write_json,
}

# Each streaming job, and for some the static input that it takes from the folder of tables.
STREAM_JOBS: dict[
    str, tuple[type[StreamJob], Callable[[Preparation], object] | None]
] = {
    "ingest": (FileIngest, None),
    "dedupe": (DistinctEntries, None),
    "upsert": (CurrentEntries, None),
    "means": (GroupMeans, None),
    "enrich": (EnrichedUpdates, lambda data: data),
    "quality": (DailyQuality, lambda data: data.tables["noc_regions"]),
    "leaders": (MedalLeaders, lambda data: data.labels),
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def etl(arguments: argparse.Namespace) -> None:
    """Run the batch job from four CSV inputs to one CSV data set."""
    if arguments.stage and not arguments.work_dir:
        raise SystemExit("--stage needs --work-dir")
    spark = build_session()
    inputs = _dataclass_from_args(CsvInputs, arguments)
    settings = (
        _load_overrides(spark, arguments),
        _dataclass_from_args(Options, arguments),
        _build_csv_format(arguments),
    )
    if not arguments.work_dir:
        batch_job.run_batch_job(spark, inputs, arguments.output, *settings)
        return
    job = StagedJob(spark, inputs, arguments.output, arguments.work_dir, *settings)
    if arguments.stage:
        job.run_stage(arguments.stage)
    else:
        job.run()
    print("Finished stages:", ", ".join(job.finished_stages()))


def convert(arguments: argparse.Namespace) -> None:
    """Store the CSV inputs and the overrides as the folder of tables that other commands read."""
    spark = build_session()
    inputs = _dataclass_from_args(CsvInputs, arguments)
    overrides = _load_overrides(spark, arguments)
    batch_job.import_tables(
        spark, inputs, arguments.data_dir, overrides, _build_csv_format(arguments)
    )


def export(arguments: argparse.Namespace) -> None:
    """Run the batch job from a folder of tables to one CSV data set."""
    folders = arguments.data_dir, arguments.output
    options = _dataclass_from_args(Options, arguments)
    batch_job.export_features(
        build_session(), *folders, options, arguments.keep_headers
    )


def recover(arguments: argparse.Namespace) -> None:
    """Run the batch job on a folder of tables, marking the entries that the chosen repairs save."""
    preparation = _build_preparation(build_session(), arguments)
    _, saved = batch_job.run_recovery_job(preparation, arguments.output)
    print(f"Entries saved: {saved}")


def deliveries(arguments: argparse.Namespace) -> None:
    """Run the batch job on a folder of delivered CSV files, setting broken lines aside."""
    spark = build_session()
    files = read_delivery_folder(spark, arguments.files)
    preparation = _build_preparation(spark, arguments)
    batch_job.run_delivery_job(
        files, preparation, arguments.output, arguments.quarantine
    )


def validate(arguments: argparse.Namespace) -> None:
    """Split the entries into an accepted table and a quarantine."""
    preparation = _build_preparation(build_session(), arguments)
    log = quarantine_invalid_entries(
        preparation.entries, preparation.labels, arguments.output
    )
    for table in (ACCEPTED, QUARANTINE):
        print(
            f"{table}: {log.read(table).count()} rows in {log.path(table, log.require_latest())}"
        )


def publish(arguments: argparse.Namespace) -> None:
    """Store the entries and publish their features, or refresh both from a feed of updates."""
    spark = build_session()
    preparation = _build_preparation(spark, arguments)
    store = EntryStore(spark, f"{arguments.work_dir}/entries")
    if store.table.log.latest() is None:
        store.load(preparation.raw_entries)
    published = PublishedFeatures(f"{arguments.work_dir}/published", store, preparation)
    if arguments.updates:
        published.refresh(spark.read.schema(UPDATE_SCHEMA).parquet(arguments.updates))
    else:
        published.publish()
    _write_or_show(published.read(), arguments)


def stream(arguments: argparse.Namespace) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    job_type, static_input = STREAM_JOBS[arguments.job]
    if static_input and not arguments.data_dir:
        raise SystemExit(f"{arguments.job} needs --data-dir")
    spark = build_session()
    inputs = (
        [static_input(_build_preparation(spark, arguments))] if static_input else []
    )
    job = job_type(spark, arguments.work_dir, *inputs)
    if job_type is FileIngest:
        arrivals = read_delivery_folder(
            spark, arguments.inbox, True, arguments.batch_bytes
        )
    else:
        arrivals = read_parquet_stream(spark, arguments.inbox, UPDATE_SCHEMA)
    job.start(arrivals, arguments.every).awaitTermination()
    _write_or_show(job.result(), arguments)


def query(arguments: argparse.Namespace) -> None:
    """Run a named query on a folder of tables."""
    _write_or_show(
        discover_queries()[arguments.name](build_session(), arguments.data_dir),
        arguments,
    )


def queries(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, function in discover_queries().items():
        print(f"{name:32}{inspect.getdoc(function).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    csv_inputs, csv_output, tables, options, result = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    for field in fields(CsvInputs):
        csv_inputs.add_argument(_to_cli_flag(field.name), required=True, metavar="CSV")
    for name in ("label_overrides", "code_overrides"):
        csv_inputs.add_argument(
            _to_cli_flag(name), metavar="CSV", help="replaces the built-in list"
        )
    csv_inputs.add_argument(
        "--null-tokens",
        nargs="*",
        default=[NULL_TOKEN],
        metavar="TEXT",
        help="spellings of a gap",
    )
    csv_inputs.add_argument(
        "--aliases",
        nargs="*",
        default=[],
        metavar="HEADER=COLUMN",
        help="further accepted headers",
    )
    csv_output.add_argument(
        "--output", required=True, help="folder for the CSV data set"
    )
    csv_output.add_argument(
        "--keep-headers", action="store_true", help="use the input's headers"
    )
    tables.add_argument("--data-dir", required=True, help="folder of <table>.parquet")
    for field in fields(Options):
        options.add_argument(_to_cli_flag(field.name), action="store_true")
    result.add_argument(
        "--output", help="folder for the result; without it, a preview is shown"
    )
    result.add_argument("--format", choices=WRITERS, default="parquet")

    parser = argparse.ArgumentParser(prog="podiumprep", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        about = inspect.getdoc(run)
        added = commands.add_parser(
            run.__name__, parents=parents, help=about, description=about
        )
        added.set_defaults(command=run)
        return added

    command = add(etl, csv_inputs, csv_output, options)
    command.add_argument(
        "--work-dir", help="store each stage here, and resume from what is stored"
    )
    command.add_argument("--stage", choices=STAGES, help="run only this stage")

    add(convert, csv_inputs, tables)
    add(export, tables, csv_output, options)
    command = add(recover, tables, options)
    command.add_argument("--output", required=True, help="folder for the CSV data set")

    command = add(deliveries, tables, options)
    command.add_argument("--files", required=True, help="folder of delivered CSV files")
    command.add_argument("--output", required=True, help="folder for the CSV data set")
    command.add_argument(
        "--quarantine", required=True, help="folder for the broken lines"
    )

    add(validate, tables).add_argument(
        "--output", required=True, help="folder for both tables"
    )

    command = add(publish, tables, options, result)
    command.add_argument(
        "--work-dir", required=True, help="folder of the stored tables"
    )
    command.add_argument(
        "--updates", help="Parquet file or folder with the update feed"
    )

    command = add(stream, result)
    command.add_argument("job", choices=STREAM_JOBS)
    command.add_argument(
        "--inbox", required=True, help="CSV files to ingest, or Parquet updates"
    )
    command.add_argument(
        "--data-dir", help="folder of tables, for enrich, quality and leaders"
    )
    command.add_argument(
        "--work-dir", required=True, help="folder of its tables and progress"
    )
    command.add_argument(
        "--every", help="keep running, with a batch every e.g. '1 minute'"
    )
    command.add_argument(
        "--batch-bytes",
        type=int,
        default=BYTES_PER_BATCH,
        help="CSV to ingest per batch",
    )

    add(query, tables, result).add_argument(
        "name", choices=discover_queries(), metavar="NAME"
    )
    add(queries)
    return parser


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _dataclass_from_args(record_type: type, arguments: argparse.Namespace):
    """A dataclass made from those of its fields that the command has as arguments."""
    names = {field.name for field in fields(record_type)}
    return record_type(
        **{name: value for name, value in vars(arguments).items() if name in names}
    )


def _build_csv_format(arguments: argparse.Namespace) -> CsvFormat:
    aliases = HEADER_ALIASES | dict(
        pair.rpartition("=")[::2] for pair in arguments.aliases
    )
    return CsvFormat(
        arguments.null_tokens, aliases, getattr(arguments, "keep_headers", False)
    )


def _build_preparation(
    spark: SparkSession, arguments: argparse.Namespace
) -> Preparation:
    return Preparation.from_folder(
        spark, arguments.data_dir, _dataclass_from_args(Options, arguments)
    )


def _load_overrides(
    spark: SparkSession, arguments: argparse.Namespace
) -> dict[str, DataFrame]:
    overrides = build_default_overrides(spark)
    for name in overrides:
        if path := getattr(arguments, name):
            overrides[name] = read_csv(spark, path, TABLE_SCHEMAS[name])
    return overrides


def _write_or_show(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        WRITERS[arguments.format](result, arguments.output)
    else:
        result.show(100, truncate=40)
