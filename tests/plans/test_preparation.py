"""Tests for the data preparation rules, using inputs small enough to verify by hand."""

import math

from podiumprep.plans import questions
from podiumprep.plans.preparation import Options, Preparation
from podiumprep.plans.validation import ACCEPTED, QUARANTINE, quarantine_invalid_entries
from tests.support import assert_rows, make_entry, frame, tables, make_medal_tally

REGIONS = [
    ("AAA", "Aland", None),
    ("AAZ", "Aland", None),
    ("NNN", None, None),
    ("TTT", "nan", None),
]


def build_preparation(spark, entries, options=Options(), **extra_tables):
    inputs = tables(spark, athlete_events=entries, noc_regions=REGIONS, **extra_tables)
    return Preparation(inputs, options)


def test_team_and_region_are_looked_up_by_noc(spark):
    entries = [
        make_entry(noc=code) for code in ("AAA", "AAZ", "NNN", "TTT", "aaa", None)
    ]
    preparation = build_preparation(
        spark, entries, label_overrides=[("AAZ", "Exiles", "Nowhere")]
    )
    assert_rows(
        preparation.with_regions.select("noc", "team", "region_name"),
        [
            ("AAA", "Aland", "Aland"),
            ("AAZ", "Exiles", "Nowhere"),
            ("NNN", None, None),
            ("TTT", None, "nan"),
            ("aaa", "None", None),
            (None, "None", None),
        ],
    )


def test_imputation_runs_before_deduplication(spark):
    duplicates = [
        make_entry(age=20.0),
        make_entry(age=20.0),
        make_entry(age=20.0, team="Aland-2"),
        make_entry(age=math.nan),
    ]
    preparation = build_preparation(
        spark, [*duplicates, make_entry(athlete_id=2, age=22.0)]
    )
    expected = [(1, 20.0, "None"), (2, 22.0, "None")]
    assert_rows(preparation.cleaned.select("athlete_id", "age", "medal"), expected)
    assert_rows(preparation.select_cleaned("team", "sex_f"), [("Aland", 1)] * 2)


def test_winter_entry_joins_summer_tally_unless_match_seasons_is_set(spark):
    entries = [
        make_entry(games_year=1992, season=season)
        for season in ("Summer", "Winter", "summer")
    ]
    tallies = {
        "summer_medals": [make_medal_tally(1992, "Aland", "AAA", gold=1)],
        "winter_medals": [make_medal_tally(1992, "Aland", "AAA", gold=5)],
    }
    columns = ("season", "total_medals_per_year")
    by_year_df = build_preparation(spark, entries, **tallies).select_features(*columns)
    assert_rows(by_year_df, [("Summer", 3), ("Winter", 3), ("summer", 3)])
    by_season = build_preparation(
        spark, entries, Options(match_seasons=True), **tallies
    )
    assert_rows(by_season.select_features(*columns), [("Summer", 3), ("Winter", 7)])


def test_missing_code_is_filled_with_max_code_unless_prefer_used_codes_is_set(spark):
    summer_tallies = [
        make_medal_tally(2016, name, None) for name in ("Aland", "Free State", "Lost")
    ]
    extra_tables = {
        "summer_medals": summer_tallies,
        "code_overrides": [("Free State", "FFF"), ("Aland", "XXX")],
    }
    with_defaults = build_preparation(spark, [make_entry()], **extra_tables)
    assert_rows(
        with_defaults.summer_tallies.select("country_code"),
        [("AAZ",), ("FFF",), ("None",)],
    )
    assert with_defaults.features.isEmpty()
    with_used_codes = build_preparation(
        spark, [make_entry()], Options(prefer_used_codes=True), **extra_tables
    )
    assert with_used_codes.features.count() == 1


def test_yearly_ranking_counts_entries_not_medals(spark):
    entries = [make_entry(athlete_id=i) for i in range(3)]
    preparation = build_preparation(
        spark, entries, summer_medals=[make_medal_tally(2016, "Aland", "AAA", gold=5)]
    )
    assert_rows(questions.rank_teams_in_year(preparation.features), [(1, "Aland", 3)])


def test_tied_means_rank_by_name_despite_floating_point_error(spark):
    sports = "ABCDEFGHIJKLMNOP"
    rows = [
        (sport, 23.1)
        for size, sport in enumerate(sports, start=1)
        for _ in range(7 * size)
    ]
    ranking_df = questions.rank_sports_by_bmi(
        frame(spark, rows, "sport string, bmi double")
    )
    assert ranking_df.select("avg_bmi").distinct().count() > 1
    assert_rows(ranking_df.drop("avg_bmi"), list(enumerate(sports, start=1)))


def test_sports_tied_for_most_non_null_names_are_combined(spark):
    entries = [
        make_entry(athlete_id=i, sport=sport, athlete_name=name, medal="Gold")
        for sport, name, size in (
            ("A", "Ana", 2),
            ("B", "Ana", 2),
            ("C", "Bo", 1),
            ("D", None, 5),
        )
        for i in range(size)
    ]
    ranking_df = questions.rank_athletes_in_largest_sport(
        build_preparation(spark, entries).cleaned
    )
    assert_rows(ranking_df, [(1, "Ana", 4)])


def test_every_entry_is_either_accepted_or_quarantined(spark, tmp_path):
    invalid_entry = make_entry(
        sex=None, season="summer", medal="gold", noc="NNN", sport=None, weight=0.0
    )
    preparation = build_preparation(
        spark,
        [
            make_entry(),
            make_entry(age=math.nan, noc="TTT"),
            invalid_entry,
            invalid_entry,
        ],
    )
    output = quarantine_invalid_entries(
        preparation.entries, preparation.labels, str(tmp_path)
    )
    assert_rows(
        output.read(ACCEPTED).select("noc", "age"), [("AAA", 24.0), ("TTT", None)]
    )
    failed_rules_df = output.read(QUARANTINE).select("failed_rules")
    assert_rows(failed_rules_df, [("sex,season,medal,noc,keys,measures",)] * 2)
