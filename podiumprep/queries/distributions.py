"""Statistics for box plots, histograms, density curves and scatter plots of the measures.

Results with a ``stage`` column compare the ``raw`` and ``imputed`` entries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from podiumprep.functions.columns import explode_records
from podiumprep.functions.numeric import round_mean
from podiumprep.operators import density, histograms, pairwise
from podiumprep.operators.distribution import QUARTILES, Distribution, unpivot_measures
from podiumprep.operators.joins import join_lookup, union_with_source
from podiumprep.plans.cleaning import fit_fill_values, has_known_sex, impute_measures
from podiumprep.plans.preparation import Preparation
from podiumprep.schemas import BODY_MEASURES, MEASURES
from podiumprep.sources.tables import read_entries

NUMERIC_COLUMNS = (*MEASURES, "games_year")

# Smaller magnitudes are floating-point noise or too small to plot, and are reported as 0.
MIN_DENSITY = 1e-12
MIN_SKEW = 1e-6


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts per stage and measure."""
    stats = _raw_and_imputed_distribution(spark, data_dir).box().frame
    return stats.select(
        "stage",
        "measure",
        "n",
        *QUARTILES,
        "whisker_low",
        "whisker_high",
        "outlier_count",
    )


def imputation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each measure's nulls, mean, stddev and quartiles before and after imputation."""
    distribution = _raw_and_imputed_distribution(spark, data_dir)
    return distribution.moments(distribution.quartiles()).frame.select(
        "stage", "measure", "null_count", "n", "mean_value", "std_dev", *QUARTILES
    )


def distribution_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, median and skew per measure, sex and sport to choose an imputation strategy."""
    distribution = Distribution.of(
        _read_imputable_entries(spark, data_dir), MEASURES, ["sex", "sport"]
    )
    stats = distribution.moments(distribution.quartiles()).frame.filter(col("n") > 0)
    return _zero_small_values(stats, "skew", MIN_SKEW).select(
        "measure", "sex", "sport", "n", "mean_value", "median", "skew"
    )


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of observed height and weight by sex."""
    entries = read_entries(spark, data_dir).filter(has_known_sex())
    bins = histograms.histogram(Distribution.of(entries, BODY_MEASURES, ["sex"]))
    return bins.drop("density").withColumnRenamed("row_count", "entry_count")


def density_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms normalized to unit area, per stage and measure."""
    bins = histograms.density_histogram(_raw_and_imputed_distribution(spark, data_dir))
    return bins.withColumnRenamed("row_count", "entry_count")


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate (KDE) per stage and measure."""
    curves = density.kernel_density(_raw_and_imputed_distribution(spark, data_dir))
    return _zero_small_values(curves, "density", MIN_DENSITY)


def group_mean_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KDEs of the rounded per-sport mean height and weight, weighting sports equally."""
    curves = density.kernel_density(_sport_mean_distribution(spark, data_dir))
    return _zero_small_values(curves, "density", MIN_DENSITY)


def group_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unit-area histograms of the rounded per-sport mean height and weight."""
    bins = histograms.density_histogram(_sport_mean_distribution(spark, data_dir))
    return bins.withColumnRenamed("row_count", "sport_count")


def outlier_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed values outside the box plot fences, with entry details for review."""
    entries = read_entries(spark, data_dir)
    id_columns = ("athlete_id", "athlete_name", "games", "sport", "event_name")
    fences = Distribution.of(entries, MEASURES).fences()
    value = col("value")
    low = col("fence_low")
    high = col("fence_high")
    return (
        join_lookup(
            unpivot_measures(entries, MEASURES, id_columns),
            fences,
            ["measure"],
            "inner",
        )
        .filter(~value.between(low, high))
        .select(
            *id_columns,
            "measure",
            value.alias("measure_value"),
            when(value < low, "low").otherwise("high").alias("side"),
            when(value < low, low).otherwise(high).alias("fence"),
        )
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation per stage and pair of numeric columns."""
    preparation = Preparation.from_folder(spark, data_dir)
    matrices = {
        "raw": pairwise.correlation_matrix(preparation.entries, NUMERIC_COLUMNS),
        "imputed": pairwise.correlation_matrix(preparation.imputed, NUMERIC_COLUMNS),
    }
    return union_with_source("stage", matrices)


def pair_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram for each pair of numeric columns after imputation."""
    cells = pairwise.pair_grid(
        Preparation.from_folder(spark, data_dir).imputed, NUMERIC_COLUMNS
    )
    return cells.withColumnRenamed("row_count", "entry_count")


def _raw_and_imputed_distribution(spark: SparkSession, data_dir: str) -> Distribution:
    """Build both stages from one count of (raw, imputed) pairs. All six groups always exist."""
    entries = read_entries(spark, data_dir)
    raw_and_imputed = impute_measures(
        entries.withColumns({f"raw_{name}": col(name) for name in MEASURES}),
        fit_fill_values(entries),
    )
    value_pairs = raw_and_imputed.select(
        explode_records(
            {"measure": name, "raw": col(f"raw_{name}"), "imputed": col(name)}
            for name in MEASURES
        )
    )
    placeholders = spark.range(1, numPartitions=1).select(
        explode_records({"measure": name, "count": 0} for name in MEASURES)
    )
    counts = value_pairs.groupBy(*value_pairs.columns).count()
    values = counts.unionByName(placeholders, allowMissingColumns=True).unpivot(
        ["measure", "count"], ["raw", "imputed"], "stage", "value"
    )
    return Distribution.of_values(values, ["stage", "measure"], weight="count")


def _sport_mean_distribution(spark: SparkSession, data_dir: str) -> Distribution:
    by_sport = _read_imputable_entries(spark, data_dir).groupBy("sex", "sport")
    means = by_sport.agg(*(round_mean(avg(name)).alias(name) for name in BODY_MEASURES))
    return Distribution.of(means, BODY_MEASURES, ["sex"])


def _read_imputable_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_entries(spark, data_dir).filter(
        has_known_sex() & col("sport").isNotNull()
    )


def _zero_small_values(df: DataFrame, column: str, threshold: float) -> DataFrame:
    return df.withColumn(
        column, when(F.abs(column) < threshold, 0.0).otherwise(col(column))
    )
