"""A resumable version of the batch job, split into five checkpointed stages.

Any scheduler can run the stages individually; :meth:`StagedJob.run` runs all pending stages.
"""

import json
import logging
from collections.abc import Mapping
from dataclasses import asdict, astuple, dataclass, field
from time import sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from podiumprep.operators.joins import union_with_source
from podiumprep.operators.quality import checksum, control_totals
from podiumprep.operators.sizing import materialize
from podiumprep.plans import integration
from podiumprep.plans.batch_job import CsvFormat, CsvInputs, extract, load
from podiumprep.plans.cleaning import build_country_labels
from podiumprep.plans.preparation import Options, Preparation
from podiumprep.plans.settings import build_default_overrides
from podiumprep.plans.tallies import combine_tallies
from podiumprep.sources.commits import CommitLog
from podiumprep.sources.csv_files import get_input_headers, read_exported_csv
from podiumprep.sources.storage import check_safe_to_overwrite

STAGES = ("extract", "clean", "integrate", "features", "load")

Tables = dict[str, DataFrame]

logger = logging.getLogger(__name__)


@dataclass
class StagedJob:
    """A single run of the batch job, checkpointed in ``work_dir``.

    A stage is finished once its commit exists and references the previous stage's latest commit.
    Partial output is therefore ignored, and rerunning a stage invalidates all downstream stages.
    Changing paths or options invalidates the whole job; changing overrides invalidates it from
    ``clean`` onward. Use a new ``work_dir`` to process new data at the same paths.
    """

    spark: SparkSession
    inputs: CsvInputs
    output: str
    work_dir: str
    overrides: Mapping[str, DataFrame] = field(default_factory=dict)
    options: Options = Options()
    csv_format: CsvFormat = CsvFormat()
    retries: int = 1
    retry_delay_seconds: float = 15

    def run(self, until: str = STAGES[-1]) -> list[str]:
        """Run the pending stages up to and including ``until``, and return their names."""
        pending_stages = list(
            STAGES[len(self.finished_stages()) : STAGES.index(until) + 1]
        )
        for stage in pending_stages:
            self.run_stage(stage)
        return pending_stages

    def run_stage(self, stage: str) -> None:
        """Run one stage, even if it has already finished, retrying on failure."""
        finished = self.finished_stages()
        if STAGES.index(stage) > len(finished):
            raise RuntimeError(
                f"Stage {stage} cannot run before stage {STAGES[len(finished)]}"
            )
        for retries_left in range(self.retries, -1, -1):
            try:
                return self._attempt(stage)
            except Exception:
                if not retries_left:
                    raise
                logger.exception("Stage %s failed and will be retried", stage)
                sleep(self.retry_delay_seconds)

    def finished_stages(self) -> list[str]:
        """Return the stages in order, stopping before the first missing or stale checkpoint."""
        finished = []
        for stage in STAGES:
            commit = self._log(stage).latest()
            if commit is None or commit.notes["source"] != self._source(stage):
                break
            finished.append(stage)
        return finished

    def stored(self, stage: str) -> Tables:
        """Read the output tables from a stage's latest commit."""
        log = self._log(stage)
        commit = log.require_latest()
        return {
            table_name: log.read(table_name, commit) for table_name in commit.schemas
        }

    def control_totals(self, stage: str) -> DataFrame:
        """Return row, null and character counts for each ``dataset`` in a stage's output."""
        totals = {name: control_totals(df) for name, df in self.stored(stage).items()}
        return union_with_source("dataset", totals)

    def result(self) -> DataFrame:
        """Read back the dataset exported by the ``load`` stage."""
        if self.finished_stages() != list(STAGES):
            raise RuntimeError(f"The job in {self.work_dir} has not finished")
        schema = StructType.fromJson(self._log("load").require_latest().notes["schema"])
        return read_exported_csv(self.spark, self.output, schema)

    def _attempt(self, stage: str) -> None:
        log = self._log(stage)
        fingerprint = self._source(stage)
        if stage == "extract":
            check_safe_to_overwrite(
                self.spark, self.output, [*astuple(self.inputs), self.work_dir]
            )
            log.commit(
                extract(self.spark, self.inputs, self.csv_format),
                "json",
                source=fingerprint,
            )
            return
        tables = self.stored(STAGES[STAGES.index(stage) - 1]) | self._override_tables()
        if stage == "load":
            # Invalidate any previous load commit before overwriting its output.
            if log.latest():
                log.commit({}, source=None)
            log.commit(
                {}, source=fingerprint, schema=self._load(tables).schema.jsonValue()
            )
            return
        transforms = {
            "clean": self._clean,
            "integrate": self._integrate,
            "features": self._features,
        }
        log.commit(transforms[stage](tables), source=fingerprint)

    def _clean(self, tables: Tables) -> Tables:
        cleaned, summer_tallies = Preparation(tables, self.options).stages(
            "cleaned", "summer_tallies"
        )
        return {
            "entries": cleaned,
            "noc_regions": tables["noc_regions"].select("noc", "region_name"),
            "summer_medals": summer_tallies,
            "winter_medals": tables["winter_medals"],
        }

    def _integrate(self, tables: Tables) -> Tables:
        labels = build_country_labels(tables["noc_regions"], tables["label_overrides"])
        medal_table = combine_tallies(
            tables["summer_medals"], tables["winter_medals"], self.options.match_seasons
        )
        with_regions = integration.attach_regions(tables["entries"], labels)
        return {
            "entries": integration.attach_medals(with_regions, materialize(medal_table))
        }

    def _features(self, tables: Tables) -> Tables:
        return {"entries": integration.add_features(tables["entries"])}

    def _load(self, tables: Tables) -> DataFrame:
        headers = None
        if self.csv_format.keep_headers:
            headers = get_input_headers(self.stored("extract")["athlete_events"])
        return load(tables["entries"], self.output, headers, self.csv_format.compress)

    def _source(self, stage: str) -> str:
        """Return a fingerprint of a stage's dependencies, used to detect stale checkpoints."""
        if stage == "extract":
            settings = map(asdict, (self.inputs, self.options, self.csv_format))
            return json.dumps([self.output, *settings], sort_keys=True)
        dependencies = [
            self._log(STAGES[STAGES.index(stage) - 1]).require_latest().name
        ]
        if stage == "clean":
            dependencies += map(checksum, self._override_tables().values())
        return " ".join(dependencies)

    def _override_tables(self) -> Tables:
        return build_default_overrides(self.spark) | dict(self.overrides)

    def _log(self, stage: str) -> CommitLog:
        return CommitLog(self.spark, f"{self.work_dir}/{stage}")
