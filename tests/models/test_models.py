"""Tests for model accuracy on held-out data and for behaviour on edge-case input."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from podiumprep.models.chained import impute_chained
from podiumprep.models.clusters import cluster_points
from podiumprep.plans.cleaning import fit_fill_values
from podiumprep.queries import etl, imputation, predictions
from podiumprep.schemas import BODY_MEASURES, ENTRY_SCHEMA, ENTRY_KEY, MEASURES
from podiumprep.sources.tables import read_entries
from tests import awkward_tables
from tests.brute_force import impute_by_chained_regression
from tests.support import (
    assert_rows,
    make_entry,
    frame,
    parametrize_datasets,
    write_tables,
)

# Maps each query to its prediction column and a label override used to detect leakage
# from the held-out year.
MODELS = {
    predictions.impute_weight_learned: ("predicted_weight", {"weight": 500.0}),
    predictions.medal_probability: ("probability", {"medal": "Gold"}),
    predictions.team_medal_forecast: ("forecast", {"medal": "Gold"}),
}
parametrize_models = pytest.mark.parametrize(
    "query", MODELS, ids=lambda query: query.__name__
)


def test_weight_model_beats_group_mean_baseline(spark, data_dirs):
    predicted = predictions.impute_weight_learned(spark, data_dirs["medium"]).toPandas()
    training = (
        read_entries(spark, data_dirs["medium"]).where("games_year < 2016").toPandas()
    )
    group_means = training.groupby(["sex", "sport"]).weight.mean().rename("usual")
    held_out = predicted.dropna(subset="weight").join(group_means, on=["sex", "sport"])
    baseline_mae = (
        (held_out.weight - held_out.usual.fillna(training.weight.mean())).abs().mean()
    )
    assert (
        held_out.weight - held_out.predicted_weight
    ).abs().mean() < 0.8 * baseline_mae


def test_medal_probability_ranks_winners_higher_and_is_calibrated(spark, data_dirs):
    scored = predictions.medal_probability(spark, data_dirs["medium"]).toPandas()
    num_positives = scored.won.sum()
    num_negatives = (~scored.won).sum()
    roc_auc = (
        scored.probability.rank()[scored.won].mean() - (num_positives + 1) / 2
    ) / num_negatives
    assert roc_auc > 0.63
    assert scored.probability.mean() == pytest.approx(scored.won.mean(), abs=0.03)


def test_team_forecast_beats_overall_medal_rate_baseline(spark, data_dirs):
    teams = predictions.team_medal_forecast(spark, data_dirs["medium"]).toPandas()
    training_df = etl.etl_clean_athletes(spark, data_dirs["medium"]).where(
        "season = 'Summer' AND team IS NOT NULL AND games_year < 2016"
    )
    medal_rate = training_df.agg(avg((col("medal") != "None").cast("int"))).first()[0]
    baseline_mae = (teams.medal_rows - teams.entry_count * medal_rate).abs().mean()
    assert (teams.medal_rows - teams.forecast).abs().mean() < 0.9 * baseline_mae
    assert teams.forecast.between(0, teams.entry_count).all()


@parametrize_models
def test_predictions_are_finite_and_do_not_leak_held_out_labels(
    spark, tmp_path_factory, query
):
    prediction_col, label_override = MODELS[query]
    rows_by_table = awkward_tables.generate_tables()
    entries = [
        row | {"athlete_id": i}
        for i, row in enumerate(rows_by_table.pop("athlete_events"))
    ]
    altered_entries = [
        row | label_override if row["games_year"] == 2016 else row for row in entries
    ]
    results = []
    for entry_rows in (entries, altered_entries):
        data_dir = write_tables(
            tmp_path_factory.mktemp("tables"),
            athlete_events=entry_rows,
            **rows_by_table
        )
        results.append(
            sorted(row[prediction_col] for row in query(spark, data_dir).collect())
        )
    assert results[0] and all(map(math.isfinite, results[0]))
    assert results[0] == pytest.approx(results[1], rel=1e-9)


@parametrize_models
@pytest.mark.parametrize("medal", [None, "Gold"])
def test_models_fit_on_single_training_row(spark, tmp_path, query, medal):
    sparse_entry = dict.fromkeys(ENTRY_SCHEMA.names) | {
        "athlete_id": 2,
        "games_year": 2016,
        "season": "Summer",
    }
    data_dir = write_tables(
        tmp_path,
        athlete_events=[make_entry(games_year=2012, medal=medal), sparse_entry],
    )
    (row,) = query(spark, data_dir).collect()
    expected = (
        60 if query is predictions.impute_weight_learned else float(medal == "Gold")
    )
    assert row[MODELS[query][0]] == pytest.approx(expected)


@parametrize_models
def test_predictions_are_null_without_training_rows(spark, tmp_path, query):
    result = query(spark, write_tables(tmp_path, athlete_events=[make_entry()])).select(
        MODELS[query][0]
    )
    assert result.dtypes[0][1] == "double"
    assert_rows(result, [(None,)])


def test_physique_clusters_are_compact_and_converged(spark, data_dirs):
    clusters = predictions.physique_clusters(spark, data_dirs["medium"]).toPandas()
    points = np.repeat(
        clusters[list(MEASURES)].to_numpy(), clusters.entry_count, axis=0
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.repeat(clusters.cluster_no.to_numpy(), clusters.entry_count)
    assert set(labels) == set(range(6))
    centroids = np.array(
        [points[labels == cluster_no].mean(axis=0) for cluster_no in range(6)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() > 0.97
    assert ((points - centroids[labels]) ** 2).sum() < 0.36 * (points**2).sum()


@pytest.mark.parametrize(
    "values",
    [
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [0.0, 1e-3, 1.0, 1e3, 1e6, 1e9],
        [0.0, 1e-30, 2e-30, 3e-30, 1.0, 2.0, 3.0],
        [*map(float, range(7)), 1e9],
    ],
    ids=len,
)
def test_no_cluster_is_left_empty(spark, values):
    rows = [(value, 0.1) for value in [*values, *values, None]]
    points_df = frame(spark, rows, "x double, y double")
    labels = [
        row.cluster_no for row in cluster_points(points_df, ["x", "y"], 6).collect()
    ]
    assert len(labels) == len(values)
    assert set(labels) == set(range(min(6, len(values))))


@parametrize_datasets
def test_chained_imputation_matches_row_level_regression(spark, data_dirs, data):
    fill_rows = imputation.group_fill_values(spark, data_dirs[data]).collect()
    fill_values = {
        (row.sex, row.sport, row.measure): row.fill_value for row in fill_rows
    }
    output_cols = [*ENTRY_KEY, "sex", "sport", *BODY_MEASURES]
    entries_df = read_entries(spark, data_dirs[data]).select(output_cols)

    expected = []
    for sex in "FM":
        rows = [
            row
            for row in entries_df.collect()
            if row.sex == sex and row.sport is not None
        ]
        observed = np.array([row[-2:] for row in rows], float).reshape(-1, 2)
        group_fills = np.array(
            [
                fill_values[sex, row.sport, name]
                for row in rows
                for name in BODY_MEASURES
            ]
        )
        imputed = group_fills.reshape(-1, 2) + impute_by_chained_regression(
            observed - group_fills.reshape(-1, 2), 10
        )
        expected += [
            (*row[:-2], *values)
            for row, values in zip(rows, imputed)
            if None in row[-2:]
        ]
    assert_rows(imputation.impute_chained(spark, data_dirs[data]), expected)


def test_constant_predictor_falls_back_to_group_fill_value(spark):
    rows = [make_entry(height=160.0), make_entry(height=171.0), make_entry(height=None)]
    entries_df = frame(spark, rows, ENTRY_SCHEMA)
    assert_rows(
        impute_chained(entries_df, fit_fill_values(entries_df)).select("height"),
        [(166.0,)],
    )


def test_floating_point_error_is_not_treated_as_predictor_variance(spark):
    complete_rows = [
        make_entry(height=height, weight=60.1)
        for height in [160.0, 170.0, 183.0] * 1111
    ]
    entries_df = frame(
        spark, [*complete_rows, make_entry(height=190.0, weight=None)], ENTRY_SCHEMA
    )
    entries_df = entries_df.unionByName(
        frame(spark, [make_entry(height=None, weight=60.1)], ENTRY_SCHEMA)
    )
    imputed_df = impute_chained(entries_df, fit_fill_values(entries_df)).select(
        "height", "weight"
    )
    assert_rows(imputed_df, [(190.0, 60.1), (171.0, 60.1)])
