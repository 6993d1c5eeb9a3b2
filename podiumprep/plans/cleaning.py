"""Clean the entries: impute measures, standardize team labels, encode sex and deduplicate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, lit, nullif, when

from podiumprep.operators.dedupe import dedupe_rows
from podiumprep.operators.encode import one_hot_encode
from podiumprep.operators.grouping import repartition_by_keys
from podiumprep.operators.impute import MeanFills
from podiumprep.operators.lookups import lookup_replace
from podiumprep.operators.ranking import first_per_key
from podiumprep.operators.sizing import Sized, materialize, measure
from podiumprep.schemas import (
    BODY_MEASURES,
    MEASURES,
    NO_MEDAL,
    SEXES,
    UNRESOLVED_LABEL,
)

IMPUTATION_GROUP_COLUMNS = ("sex", "sport")

# Placeholder left by exports that serialize a missing region as a string.
_NAN_STRING = "nan"


def repartition_by_athlete(
    entries: DataFrame, reference_df: DataFrame | None = None
) -> DataFrame:
    """Repartition entries by athlete. An athlete's rows are similar, so they compress well."""
    return repartition_by_keys(entries, ["athlete_id"], reference_df)


def fit_fill_values(entries: DataFrame) -> MeanFills:
    """Compute the fill values for age, height and weight in one pass."""
    return MeanFills.fit(entries, MEASURES, *IMPUTATION_GROUP_COLUMNS)


def load_fill_values(fills_df: DataFrame) -> MeanFills:
    """Load fill values from a table persisted after :func:`fit_fill_values`."""
    return MeanFills(measure(fills_df), *IMPUTATION_GROUP_COLUMNS)


def impute_body_measures(
    entries: DataFrame, fills: MeanFills, fall_back: bool = True
) -> DataFrame:
    """Impute height and weight by sex and sport, since both depend strongly on those columns."""
    return fills.fill_groups(entries, BODY_MEASURES, has_known_sex(), fall_back)


def impute_measures(entries: DataFrame, fills: MeanFills) -> DataFrame:
    """Impute age with the overall mean, and height and weight by sex and sport."""
    return impute_body_measures(fills.fill_overall(entries, ["age"]), fills)


def build_country_labels(regions: DataFrame, overrides: DataFrame) -> Sized:
    """Build the ``team`` and ``region_name`` lookup by code. Manual overrides take precedence."""
    region_labels = regions.select(
        "noc", nullif("region_name", lit(_NAN_STRING)).alias("team"), "region_name"
    )
    candidates = overrides.select(
        *region_labels.columns, lit(1).alias("priority")
    ).unionByName(region_labels.withColumn("priority", lit(2)))
    return materialize(
        first_per_key(candidates, ["noc"], [asc("priority")]).drop("priority")
    )


def standardize_team_labels(df: DataFrame, labels: Sized) -> DataFrame:
    """Set ``team`` from the country code, because the raw labels are inconsistent."""
    return lookup_replace(df, "team", labels, "noc", default=UNRESOLVED_LABEL)


def encode_categories(entries: DataFrame) -> DataFrame:
    """Fill null medals with the string ``None``; one-hot encode sex as ``sex_f`` and ``sex_m``."""
    return one_hot_encode(entries.fillna({"medal": NO_MEDAL}), "sex", SEXES)


def normalize_for_dedup(imputed: DataFrame) -> DataFrame:
    """Encode imputed entries and reset their team label, so that duplicates compare equal."""
    return encode_categories(imputed).withColumn("team", lit(UNRESOLVED_LABEL))


def clean_entries(
    imputed: DataFrame, labels: Sized, columns: Sequence[str] | None = None
) -> DataFrame:
    """Encode, deduplicate and relabel imputed entries, returning ``columns`` (default: all).

    The order matters: duplicates have already contributed to the fill values, and rows that
    differed only in a missing value or their team label are now merged. The new label is derived
    from the country code, so it is added after the shuffle.
    """
    required_columns = None if columns is None else [*columns, "noc"]
    cleaned = standardize_team_labels(
        dedupe_rows(normalize_for_dedup(imputed), required_columns), labels
    )
    return cleaned if columns is None else cleaned.select(*columns)


def has_known_sex() -> Column:
    """True for raw entries whose sex exactly matches an expected value."""
    return col("sex").isin(*SEXES)


def decode_sex() -> Column:
    """Decode ``sex`` from its one-hot columns; null if it was neither expected value."""
    return when(col("sex_f") == 1, "F").when(col("sex_m") == 1, "M").alias("sex")


def won_medal() -> Column:
    """True for raw or cleaned entries with a medal, regardless of its spelling."""
    return col("medal") != NO_MEDAL
