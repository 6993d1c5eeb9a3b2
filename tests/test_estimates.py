"""Test queries with more than one valid result against exact values and error bounds."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from podiumprep.operators.sketches import frequent_values, sample_per_group
from podiumprep.queries import estimates, etl, selection
from podiumprep.schemas import MEASURES
from podiumprep.session import temporary_settings
from podiumprep.sources.tables import read_entries
from tests.brute_force import density_curve
from tests.support import assert_rows

parametrize_larger_datasets = pytest.mark.parametrize(
    "data", ["medium", "awkward", "empty"]
)


def collect_values_by_sport(spark, data_dir, measures):
    values = defaultdict(list)
    for row in etl.etl_features(spark, data_dir).select("sport", *measures).collect():
        for measure in measures:
            if None not in (row.sport, row[measure]):
                values[row.sport, measure].append(row[measure])
    return {key: np.array(group_values) for key, group_values in values.items()}


@parametrize_larger_datasets
def test_approx_quartiles_are_within_rank_error_bound(spark, data_dirs, data):
    values = collect_values_by_sport(spark, data_dirs[data], [*MEASURES, "bmi"])
    rows = estimates.approx_quartiles(spark, data_dirs[data]).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(values[key])) for key in values
    )
    for sport, measure, n, *quartiles in rows:
        assert quartiles == sorted(quartiles)
        for probability, quartile in zip((0.25, 0.5, 0.75), quartiles):
            assert (values[sport, measure] < quartile).sum() <= (
                probability + 0.001
            ) * n + 1
            assert (values[sport, measure] <= quartile).sum() >= (
                probability - 0.001
            ) * n - 1


@parametrize_larger_datasets
def test_bmi_density_error_is_within_one_percent_of_peak(spark, data_dirs, data):
    values = collect_values_by_sport(spark, data_dirs[data], ["bmi"])
    curves = (
        estimates.approx_bmi_density(spark, data_dirs[data])
        .toPandas()
        .sort_values("point")
    )
    non_constant_sports = {
        sport for (sport, _), bmis in values.items() if np.ptp(bmis) >= 1e-9
    }
    assert set(curves.sport) == non_constant_sports
    for sport, curve in curves.groupby("sport"):
        grid, density = density_curve(values[sport, "bmi"])
        assert curve.x.to_numpy() == pytest.approx(grid)
        assert np.abs(curve.density - density).max() <= 0.01 * density.max()


@parametrize_larger_datasets
def test_distinct_counts_are_within_five_percent(spark, data_dirs, data):
    groups = defaultdict(list, {("all", "all"): []})
    for row in read_entries(spark, data_dirs[data]).collect():
        for key in (("all", "all"), ("noc", row.noc), ("sport", row.sport)):
            if key[1] is not None:
                groups[key].append(row)
    actual = estimates.approx_distinct_athletes(spark, data_dirs[data]).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(groups[key])) for key in groups
    )
    for row in actual:
        exact_counts = [
            len({entry[i] for entry in groups[row[:2]]} - {None}) for i in (0, 1)
        ]
        assert list(row[3:]) == pytest.approx(exact_counts, rel=0.05, abs=2)


@parametrize_larger_datasets
def test_reports_all_frequent_names_and_excludes_rare_names(spark, data_dirs, data):
    names = (
        read_entries(spark, data_dirs[data]).select("athlete_name").dropna().collect()
    )
    exact_counts = Counter(name for (name,) in names)
    actual = estimates.approx_frequent_names(spark, data_dirs[data]).collect()
    frequent_names = {
        name for name in exact_counts if exact_counts[name] >= 0.001 * len(names)
    }
    assert frequent_names <= {row.athlete_name for row in actual}
    for name, estimate, total in actual:
        assert total == len(names)
        assert (
            abs(estimate - exact_counts[name]) <= 0.0005 * total <= exact_counts[name]
        )


def test_frequent_values_handles_cardinality_above_sketch_capacity(spark):
    row_id = col("id")
    value = (
        when(row_id % 3 == 0, -1).when(row_id % 99 == 1, -2).when(row_id % 300 == 2, -3)
    )
    df = spark.range(300_000, numPartitions=16).select(
        value.otherwise(row_id).alias("value")
    )
    actual = dict(frequent_values(df, "value", 0.01).drop("total_count").collect())
    assert actual == pytest.approx({-1: 100_000, -2: 3031}, abs=600)


@parametrize_larger_datasets
def test_sample_is_representative_and_deterministic(spark, data_dirs, data):
    sample_df = estimates.pair_plot_sample(spark, data_dirs[data])
    columns = ["sport", *sample_df.columns[3:]]
    entries_df = read_entries(spark, data_dirs[data])
    eligible_df = entries_df.dropna(subset=["sport", *MEASURES]).select(columns)
    assert sample_df.select(columns).exceptAll(eligible_df).isEmpty()

    sample_pdf = sample_df.toPandas()
    for sport, population in eligible_df.toPandas().groupby("sport"):
        sport_sample = sample_pdf[sample_pdf.sport == sport]
        assert sorted(sport_sample.sample_no) == list(
            range(1, min(200, len(population)) + 1)
        )
        assert set(sport_sample.sport_rows) == {len(population)}
        for name in MEASURES:
            assert (
                abs(sport_sample[name].mean() - population[name].mean())
                <= population[name].std(ddof=0) / 2
            )

    first_result = sample_df.toArrow()
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_rows(estimates.pair_plot_sample(spark, data_dirs[data]), first_result)


def test_duplicate_rows_are_sampled_in_proportion_to_frequency(spark):
    df = spark.range(30_000).withColumns(
        {"group": lit("all"), "copy": col("id") < 10_000}
    )
    assert 250 < sample_per_group(df, ["group"], 900, "id").where("copy").count() < 350


@parametrize_larger_datasets
def test_sort_rows_preserves_rows_and_orders_by_year(spark, data_dirs, data):
    sorted_df = selection.sort_rows(spark, data_dirs[data])
    entries_df = read_entries(spark, data_dirs[data])
    assert_rows(sorted_df.drop("position"), entries_df)
    years = [year for (year,) in entries_df.select("games_year").collect()]
    sorted_years = sorted(years, key=lambda year: (year is None, year))
    assert_rows(
        sorted_df.select("position", "games_year"),
        list(enumerate(sorted_years, start=1)),
    )
