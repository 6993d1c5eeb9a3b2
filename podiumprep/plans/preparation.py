"""The pipeline from the raw tables to the feature table, exposing every intermediate stage."""

from collections import ChainMap
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from podiumprep.operators.impute import MeanFills
from podiumprep.operators.sizing import Sized, materialize
from podiumprep.plans import cleaning, integration, recovery, tallies
from podiumprep.schemas import BODY_MEASURES
from podiumprep.session import run_concurrently
from podiumprep.sources.tables import TableFolder


@dataclass(frozen=True)
class Options:
    """Optional pipeline behavior. Each option changes the output, so all are off by default.

    ``match_seasons``
        Add the season to the tally join keys. Until 1992 both games were held in the same year,
        and by default a winter entry from such a year receives its country's summer tally.
    ``prefer_used_codes``
        Fill a missing tally code with the code that athletes used that year. By default the
        region's maximum code is used, which drops the entries if that code is obsolete.
    ``drop_incomplete_tallies``
        Drop summer tallies that still have missing values after their codes are recovered.
    ``standardize_spellings``
        First normalize the case and whitespace of sex, season, medal and country code.
    ``fill_from_own_entries``
        Impute missing values from the athlete's other entries before using group or overall means.
    """

    match_seasons: bool = False
    prefer_used_codes: bool = False
    drop_incomplete_tallies: bool = False
    standardize_spellings: bool = False
    fill_from_own_entries: bool = False


class Preparation:
    """Pipeline stages for one set of tables, keyed as in :data:`podiumprep.schemas.TABLE_SCHEMAS`.

    Each stage reads only the tables it needs. The fill values, labels and tallies are computed once,
    on first use. The entry-level stages are lazy, and shuffle only to deduplicate.
    """

    def __init__(self, tables: Mapping[str, DataFrame], options: Options = Options()):
        self.tables = tables
        self.options = options

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, options: Options = Options()
    ) -> "Preparation":
        """Create a pipeline over the Parquet tables in a folder."""
        return cls(TableFolder(spark, data_dir), options)

    def with_entries(self, entries: DataFrame) -> "Preparation":
        """Return a new pipeline with the same lookups and options but different entries."""
        return Preparation(
            ChainMap({"athlete_events": entries}, self.tables), self.options
        )

    @cached_property
    def raw_entries(self) -> DataFrame:
        """The unmodified source entries."""
        return self.tables["athlete_events"]

    @cached_property
    def entries(self) -> DataFrame:
        """The input to cleaning: the raw entries with any enabled repairs applied."""
        return self.repaired(self.raw_entries)

    def repaired(self, df: DataFrame) -> DataFrame:
        """Apply the repairs enabled in the options to raw entries."""
        if self.options.standardize_spellings:
            df = recovery.standardize_spellings(df)
        if self.options.fill_from_own_entries:
            df = recovery.fill_from_own_entries(df, self._own_values)
        return df

    @cached_property
    def _own_values(self) -> Sized:
        return recovery.compute_athlete_means(self.raw_entries)

    @cached_property
    def fills(self) -> MeanFills:
        """The fill values for age, height and weight."""
        return cleaning.fit_fill_values(self.entries)

    @cached_property
    def labels(self) -> Sized:
        """The team and region lookup for every known country code."""
        return cleaning.build_country_labels(
            self.tables["noc_regions"], self.tables["label_overrides"]
        )

    @cached_property
    def summer_tallies(self) -> DataFrame:
        """The summer tallies with their missing codes recovered."""
        summer = self.tables["summer_medals"]
        regions = self.tables["noc_regions"]
        if self.options.prefer_used_codes:
            participation = tallies.count_participation(self.entries)
            summer = tallies.prefer_used_codes(summer, regions, participation)
        summer = tallies.fill_missing_codes(
            summer, regions, self.tables["code_overrides"]
        )
        return summer.dropna() if self.options.drop_incomplete_tallies else summer

    @cached_property
    def medal_table(self) -> Sized:
        """One tally per code and year, and per season if ``match_seasons`` is enabled."""
        winter = self.tables["winter_medals"]
        by_season = self.options.match_seasons
        return materialize(
            tallies.combine_tallies(self.summer_tallies, winter, by_season)
        )

    @cached_property
    def imputed(self) -> DataFrame:
        """The entries with their measures imputed, before deduplication."""
        return cleaning.impute_measures(self.entries, self.fills)

    @cached_property
    def cleaned(self) -> DataFrame:
        """The imputed entries with categories encoded, teams relabelled and duplicates removed."""
        imputed, labels = self.stages("imputed", "labels")
        return cleaning.clean_entries(
            cleaning.repartition_by_athlete(imputed, self.raw_entries), labels
        )

    @cached_property
    def with_regions(self) -> DataFrame:
        """The cleaned entries with their region."""
        return integration.attach_regions(self.cleaned, self.labels)

    @cached_property
    def with_medals(self) -> DataFrame:
        """The cleaned entries that match a tally, with their region and medal counts."""
        return self._integrated(None)

    @cached_property
    def features(self) -> DataFrame:
        """The final table, which adds the medal total and the body mass index."""
        return integration.add_features(self.with_medals)

    def select_cleaned(self, *columns: str) -> DataFrame:
        """Select columns of :attr:`cleaned`, pruning the others before the shuffle."""
        return cleaning.clean_entries(*self.stages("imputed", "labels"), columns)

    def select_features(self, *columns: str) -> DataFrame:
        """Select columns of :attr:`features`, pruning most of the others before the shuffle."""
        entry_columns = [
            name for name in columns if name not in integration.ADDED_COLUMNS
        ]
        return integration.add_features(
            self._integrated([*entry_columns, *BODY_MEASURES])
        ).select(*columns)

    def stages(self, *names: str) -> list:
        """Compute the named stages concurrently. They must not depend on each other."""
        getters = [partial(getattr, self, name) for name in names]
        return run_concurrently(self.raw_entries.sparkSession, *getters)

    def _integrated(self, columns: list[str] | None) -> DataFrame:
        """Clean entries and join the lookups, dropping rows without a tally before the shuffle."""
        imputed, labels, medal_table = self.stages("imputed", "labels", "medal_table")
        matched = integration.filter_entries_with_tally(imputed, medal_table)
        if columns is None:
            matched = cleaning.repartition_by_athlete(matched, self.raw_entries)
        else:
            columns = sorted({*columns, *integration.get_tally_join_keys(medal_table)})
        cleaned = cleaning.clean_entries(matched, labels, columns)
        return integration.attach_medals(
            integration.attach_regions(cleaned, labels), medal_table
        )
