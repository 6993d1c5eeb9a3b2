"""Optional repairs that recover actual values in raw entries before imputation.

By default, preparation matches strings exactly and imputes missing values with means. Enable
these repairs through ``Options``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, greatest, trim, upper, when

from podiumprep.functions.missing import nan_to_null
from podiumprep.functions.numeric import round_float_noise, round_half_even, round_mean
from podiumprep.functions.text import normalize_spelling
from podiumprep.operators.joins import join_lookup
from podiumprep.operators.sizing import Sized, materialize
from podiumprep.schemas import BODY_MEASURES, MEASURES, MEDALS, NO_MEDAL, SEASONS, SEXES


def standardize_spellings(entries: DataFrame) -> DataFrame:
    """Normalize case and trim whitespace in the sex, season, medal and country code columns."""
    allowed_values = {"sex": SEXES, "season": SEASONS, "medal": (*MEDALS, NO_MEDAL)}
    normalized = {
        name: normalize_spelling(col(name), values)
        for name, values in allowed_values.items()
    }
    return entries.withColumns({**normalized, "noc": upper(trim("noc"))})


def compute_athlete_means(entries: DataFrame) -> Sized:
    """Compute the mean birth year, height and weight of athletes with fillable missing values.

    Non-positive measures are invalid and excluded from the means.
    """
    valid_values = {name: when(col(name) > 0, col(name)) for name in MEASURES}
    fillable_flags = [
        (count(valid_values[name]) > 0) & (count(name) < count("*"))
        for name in MEASURES
    ]
    athlete_means = (
        nan_to_null(entries)
        .groupBy("athlete_id")
        .agg(
            avg(col("games_year") - valid_values["age"]).alias("_born"),
            *(
                round_mean(avg(valid_values[name])).alias(f"_{name}")
                for name in BODY_MEASURES
            ),
            greatest(*fillable_flags).alias("helps"),
        )
    )
    return materialize(athlete_means.filter("helps").drop("helps"))


def fill_from_own_entries(
    entries: DataFrame, athlete_means: Sized | None = None
) -> DataFrame:
    """Fill nulls with rounded values from :func:`compute_athlete_means`, skipping ages below 1."""
    age = round_float_noise(col("games_year") - col("_born"))
    fill_values = {
        "age": when(age >= 1, round_half_even(age)),
        "height": "_height",
        "weight": "_weight",
    }
    return (
        join_lookup(
            nan_to_null(entries),
            athlete_means or compute_athlete_means(entries),
            ["athlete_id"],
        )
        .withColumns(
            {name: coalesce(name, value) for name, value in fill_values.items()}
        )
        .drop("_born", "_height", "_weight")
    )
