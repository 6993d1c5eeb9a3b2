"""Chained imputation: alternately regress height and weight on each other, in a single data pass.

All calculations use *deviations* from the group's fill value. A row's missing deviation is always
a linear function of its observed one, or a constant if both are missing. The means, variances and
covariance of each missingness pattern are therefore sufficient statistics for every regression in
every iteration, so the iterations run on those aggregates instead of on the rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    covar_pop,
    lit,
    struct,
    var_pop,
    when,
)

from podiumprep.functions.missing import nan_to_null
from podiumprep.operators.impute import MeanFills
from podiumprep.plans.cleaning import impute_body_measures
from podiumprep.schemas import BODY_MEASURES, SEXES

ITERATIONS = 10

# A predictor range below this threshold is only floating-point error.
_MIN_SPREAD = 1e-9
_PREDICTOR_BY_TARGET = {"height": "weight", "weight": "height"}


@dataclass(frozen=True)
class _LinearFit:
    intercept: float = 0.0
    slope: float = 0.0

    def at(self, x: float | Column) -> float | Column:
        return self.intercept + self.slope * x


@dataclass(frozen=True)
class _RegressionStats:
    """Sufficient statistics for a least-squares fit over a set of points."""

    count: int
    mean_x: float
    mean_y: float
    variance_x: float
    covariance: float
    extremes_x: Sequence[float]


@dataclass
class _ChainState:
    """Per measure: a linear fit for rows missing only it, and a constant for rows missing both."""

    lines: dict[str, _LinearFit] = field(
        default_factory=lambda: dict.fromkeys(_PREDICTOR_BY_TARGET, _LinearFit())
    )
    constants: dict[str, float] = field(
        default_factory=lambda: dict.fromkeys(_PREDICTOR_BY_TARGET, 0.0)
    )


def impute_chained(
    entries_df: DataFrame, fills: MeanFills, iterations: int = ITERATIONS
) -> DataFrame:
    """Impute and return the entries that lack height or weight and have fill values for both.

    For each sex, every iteration regresses height on the current weights and then weight on the
    current heights. Each fit trains on the rows where its target was observed, then re-imputes the
    target's missing values.
    """
    deviations_df = _with_deviations(nan_to_null(entries_df), fills)
    pattern_moments = _collect_pattern_moments(deviations_df)
    chains = {sex: _fit_chain(pattern_moments[sex], iterations) for sex in SEXES}

    def impute_measure(measure: str) -> Column:
        predictor = col(f"_{_PREDICTOR_BY_TARGET[measure]}_deviation")
        deviations = [
            when(
                col("sex") == sex,
                coalesce(
                    chain.lines[measure].at(predictor), lit(chain.constants[measure])
                ),
            )
            for sex, chain in chains.items()
        ]
        return coalesce(f"_given_{measure}", col(measure) + coalesce(*deviations))

    return (
        deviations_df.filter(
            col("_given_height").isNull() | col("_given_weight").isNull()
        )
        .withColumns({measure: impute_measure(measure) for measure in BODY_MEASURES})
        .drop(*deviations_df.columns[len(entries_df.columns) :])
    )


def _with_deviations(entries_df: DataFrame, fills: MeanFills) -> DataFrame:
    """Replace each measure with its fill value, keeping the observed value and its deviation."""
    masked_df = entries_df.withColumns(
        {f"_given_{name}": col(name) for name in BODY_MEASURES}
        | {name: lit(None).cast("double") for name in BODY_MEASURES}
    )
    filled_df = impute_body_measures(masked_df, fills).dropna(
        subset=list(BODY_MEASURES)
    )
    return filled_df.withColumns(
        {
            f"_{name}_deviation": col(f"_given_{name}") - col(name)
            for name in BODY_MEASURES
        }
    )


def _collect_pattern_moments(deviations_df: DataFrame) -> dict[str, dict[str, Row]]:
    """Collect the moments of the deviations by sex and missingness pattern (at most eight rows)."""
    deviations = {name: col(f"_{name}_deviation") for name in BODY_MEASURES}
    missing_names = (when(value.isNull(), name) for name, value in deviations.items())
    missing_pattern = concat_ws("+", *missing_names)
    moments_df = deviations_df.groupBy("sex", missing_pattern.alias("missing")).agg(
        F.count("*").alias("rows"),
        covar_pop(*deviations.values()).alias("covariance"),
        *(
            struct(
                avg(value).alias("mean"),
                var_pop(value).alias("variance"),
                array(F.min(value), F.max(value)).alias("extremes"),
            ).alias(name)
            for name, value in deviations.items()
        ),
    )
    moment_rows = moments_df.collect()
    return {
        sex: {row.missing: row for row in moment_rows if row.sex == sex}
        for sex in SEXES
    }


def _fit_chain(pattern_moments: dict[str, Row], iterations: int) -> _ChainState:
    chain = _ChainState()
    for _ in range(iterations):
        for target, predictor in _PREDICTOR_BY_TARGET.items():
            if fit := _fit_least_squares(
                _get_training_stats(pattern_moments, target, chain.lines[predictor])
            ):
                chain.lines[target] = fit
                chain.constants[target] = fit.at(chain.constants[predictor])
    return chain


def _get_training_stats(
    pattern_moments: dict[str, Row], target: str, predictor_fit: _LinearFit
) -> list[_RegressionStats]:
    """Return regression statistics for the rows where ``target`` is observed.

    Missing predictor values are imputed with ``predictor_fit``.
    """
    predictor = _PREDICTOR_BY_TARGET[target]
    stats = []
    if complete := pattern_moments.get(""):
        x, y = complete[predictor], complete[target]
        stats.append(
            _RegressionStats(
                complete.rows,
                x.mean,
                y.mean,
                x.variance,
                complete.covariance,
                x.extremes,
            )
        )
    if target_only := pattern_moments.get(predictor):
        y = target_only[target]
        stats.append(
            _RegressionStats(
                count=target_only.rows,
                mean_x=predictor_fit.at(y.mean),
                mean_y=y.mean,
                variance_x=predictor_fit.slope**2 * y.variance,
                covariance=predictor_fit.slope * y.variance,
                extremes_x=[predictor_fit.at(extreme) for extreme in y.extremes],
            )
        )
    return stats


def _fit_least_squares(subsets: list[_RegressionStats]) -> _LinearFit | None:
    """Fit a least-squares line to the pooled subsets, or return ``None`` if x does not vary."""
    extremes = [extreme for subset in subsets for extreme in subset.extremes_x]
    if not extremes or max(extremes) - min(extremes) < _MIN_SPREAD:
        return None
    count = sum(subset.count for subset in subsets)
    mean_x = sum(subset.count * subset.mean_x for subset in subsets) / count
    mean_y = sum(subset.count * subset.mean_y for subset in subsets) / count
    ss_xx = sum(
        subset.count * (subset.variance_x + (subset.mean_x - mean_x) ** 2)
        for subset in subsets
    )
    ss_xy = sum(
        subset.count
        * (subset.covariance + (subset.mean_x - mean_x) * (subset.mean_y - mean_y))
        for subset in subsets
    )
    return _LinearFit(mean_y - ss_xy / ss_xx * mean_x, ss_xy / ss_xx)
