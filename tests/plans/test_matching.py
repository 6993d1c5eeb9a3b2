"""Tests for country matching and athlete identity resolution. All athletes are fictional."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from podiumprep.plans.identities import resolve_identities
from podiumprep.queries import matching, rankings
from podiumprep.schemas import ENTRY_SCHEMA
from podiumprep.sources.tables import read_entries
from tests.brute_force import find_connected_components, nearest
from tests.support import (
    assert_rows,
    make_entry,
    frame,
    parametrize_datasets,
    read_table_rows,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("checked_plans")


@parametrize_datasets
def test_country_suggestions_match_brute_force(spark, data_dirs, data):
    rows = read_table_rows(data_dirs[data])
    regions = {row["region_name"] for row in rows["noc_regions"]} - {None}
    labels = {row["team"] for row in rows["athlete_events"]}
    labels |= {
        row["country_name"] for row in rows["summer_medals"] + rows["winter_medals"]
    }
    expected = [
        (label, *nearest(label, regions, 3)) for label in labels - regions - {None}
    ]
    assert_rows(matching.suggest_country_matches(spark, data_dirs[data]), expected)


@parametrize_datasets
def test_country_code_groups_match_connected_components(spark, data_dirs, data):
    rows = read_table_rows(data_dirs[data])
    region_rows = rows["noc_regions"] + rows["label_overrides"]
    pairs = [(row["noc"], row["region_name"]) for row in region_rows]
    for table in ("summer_medals", "winter_medals", "code_overrides"):
        pairs += [(row["country_code"], row["country_name"]) for row in rows[table]]
    entry_counts = Counter(row["noc"] for row in rows["athlete_events"])
    team_counts = Counter((row["noc"], row["team"]) for row in rows["athlete_events"])
    for code in entry_counts:
        candidates = [
            (-n, team)
            for (noc, team), n in team_counts.items()
            if noc == code and team is not None
        ]
        pairs.append((code, min(candidates)[1] if candidates else None))

    codes = {code for code, _ in pairs} - {None}
    edges = {((0, code), (1, name)) for code, name in pairs if None not in (code, name)}
    components = find_connected_components(
        {(0, code) for code in codes} | {name for _, name in edges}, edges
    )
    expected = []
    for code in codes:
        group = [
            other for other in codes if components[0, other] == components[0, code]
        ]
        expected.append(
            (
                code,
                min(group),
                len(group),
                sum(entry_counts[member] for member in group),
            )
        )
    assert_rows(matching.country_code_groups(spark, data_dirs[data]), expected)


@pytest.mark.parametrize("others", ["small", "empty"])
def test_merges_duplicate_ids_but_not_different_people_with_same_name(
    spark, data_dirs, others
):
    def build_entry(athlete_id, name, year, birth_year=1980, **overrides):
        """Build an entry whose default attributes are derived from the name's first letter.

        Athletes with the same name share all attributes unless overridden, and differ from the rest.
        """
        variant = ord((name or "?")[0]) % 12
        attributes = {
            "sport": f"Sport {variant}",
            "height": 160.0 + variant,
            "weight": 55.0 + variant,
        }
        attributes |= {
            "games_year": year,
            "age": float(year - birth_year + variant),
            **overrides,
        }
        return make_entry(athlete_id=athlete_id, athlete_name=name, **attributes)

    mismatched = {"sex": "M", "noc": "BBB", "height": 199.0, "weight": 99.0}
    entries_by_person = {
        -39: [
            build_entry(-39, "Gil Gap", 1996),
            build_entry(-38, "Gil Gap", 2004, height=None),
        ],
        -37: [build_entry(-37, "Gil Gap", 1996, **mismatched)],
        -36: [
            build_entry(
                -36, "Gil Gap", 2000, **mismatched | {"noc": "CCC", "height": 150.0}
            )
        ],
        -35: [
            build_entry(-35, "Katarina Velde", 2000),
            build_entry(-34, "Katharina Velde", 2004),
        ],
        -33: [
            build_entry(-33, "Hu Mid", 2000),
            build_entry(-32, "Hu Mid", 2004),
            build_entry(-33, "Hu Mid", 2008),
        ],
        -31: [build_entry(-31, "Ida Twice", 2000), build_entry(-30, "Ida Twice", 2000)],
        -29: [
            build_entry(-29, "Jo Slip", 1992, birth_year=1900, height=17.0, weight=6.0),
            *(build_entry(-29, "Jo Slip", year) for year in (1996, 2000)),
            build_entry(-28, "Jo Slip", 2004),
        ],
        -19: [
            build_entry(-19, "Zoë Ek", 2000),
            build_entry(-18, "ZOE EK ", 2004),
            build_entry(-17, "Zoe Ek", 2008),
        ],
        -16: [
            build_entry(-16, "Bo Moved", 2000),
            build_entry(-15, "Bo Moved", 2004, noc="BBB"),
        ],
        -14: [
            build_entry(-14, "Cy Typo", 2000),
            build_entry(-14, "Cy Tpyo", 2004),
            build_entry(-14, None, 2008),
        ],
        -13: [build_entry(-13, "Di Rival", 2000)],
        -12: [build_entry(-12, "Di Rival", 2000, height=190.0, weight=90.0)],
        -11: [build_entry(-11, "Ed Heir", 1980, birth_year=1960)],
        -10: [build_entry(-10, "Ed Heir", 2008, birth_year=1988)],
        -9: [build_entry(-9, "Flo Other", 2000)],
        -8: [build_entry(-8, "Flo Other", 2004, noc="BBB", height=185.0, weight=80.0)],
        -7: [build_entry(-7, None, 2000)],
        -6: [build_entry(-6, None, 2004)],
    }
    synthetic_df = frame(
        spark,
        [row for rows in entries_by_person.values() for row in rows],
        ENTRY_SCHEMA,
    )
    resolved_df = resolve_identities(
        read_entries(spark, data_dirs[others]).unionByName(synthetic_df)
    )
    expected = {
        (row["athlete_id"], person_id)
        for person_id, rows in entries_by_person.items()
        for row in rows
    }
    assert_rows(
        resolved_df.filter("athlete_id < 0").select("athlete_id", "person_id"),
        list(expected),
    )


def test_relinks_split_athlete_ids_with_high_precision_and_recall(spark, data_dirs):
    offset = 10**12
    debut_year = F.min("games_year").over(Window.partitionBy("athlete_id"))
    gets_new_id = (col("athlete_id") % 10 == 0) & (col("games_year") > debut_year)
    entries_df = read_entries(spark, data_dirs["medium"])
    split_df = entries_df.withColumn(
        "athlete_id", col("athlete_id") + when(gets_new_id, offset).otherwise(0)
    )

    person_ids = dict(
        resolve_identities(split_df).select("athlete_id", "person_id").collect()
    )
    duplicate_ids = [athlete for athlete in person_ids if athlete > offset]
    linked_ids = [
        athlete for athlete in duplicate_ids if person_ids[athlete] != athlete
    ]
    true_positives = [
        athlete
        for athlete in linked_ids
        if person_ids[athlete] == person_ids[athlete - offset]
    ]
    assert len(duplicate_ids) > 300
    assert len(true_positives) > 0.9 * len(duplicate_ids)
    assert len(true_positives) > 0.99 * len(linked_ids)


def test_links_ids_when_hundreds_of_athletes_share_name_and_debut_year(spark):
    rng = random.Random(0)

    def make_random_attributes():
        ranges = {"age": (18, 58), "height": (150, 200), "weight": (50, 100)}
        return {
            name: float(rng.randrange(*bounds)) for name, bounds in ranges.items()
        } | {
            "sport": f"Sport {rng.randrange(20)}",
            "noc": f"N{rng.randrange(40)}",
        }

    originals = [
        make_entry(athlete_id=i, games_year=2000, **make_random_attributes())
        for i in range(500)
    ]
    duplicates = [
        original
        | {"athlete_id": 1000 + i, "games_year": 2004, "age": original["age"] + 4}
        for i, original in enumerate(originals[:50])
    ]
    entries_df = frame(
        spark,
        [*originals, *(row | {"height": None} for row in duplicates)],
        ENTRY_SCHEMA,
    )
    linked_df = resolve_identities(entries_df).filter("person_id != athlete_id")
    assert_rows(
        linked_df.select("athlete_id", "person_id"), [(1000 + n, n) for n in range(50)]
    )


@parametrize_datasets
def test_every_entry_belongs_to_exactly_one_person(spark, data_dirs, data):
    identities_df = matching.resolve_athlete_identities(spark, data_dirs[data])
    entry_counts = Counter(
        row["athlete_id"] for row in read_table_rows(data_dirs[data])["athlete_events"]
    )
    valid_df = identities_df.filter(col("person_id") <= col("athlete_id"))
    assert_rows(
        valid_df.select("athlete_id", "entry_count"), list(entry_counts.items())
    )


def test_medal_ranking_sums_across_linked_ids_and_deduplicates_events(
    spark, data_dirs, tmp_path
):
    wins = [
        make_entry(
            athlete_id=athlete_id,
            games_year=year,
            age=year - 1980.0,
            event_name=f"Race {race}",
        )
        for athlete_id, year in ((-2, 2000), (-1, 2004))
        for race in range(30)
    ]
    gold_entries = [win | {"medal": "Gold"} for win in wins + wins[:5]]
    base_entries = read_table_rows(data_dirs["small"])["athlete_events"]
    data_dir = write_tables(tmp_path, athlete_events=base_entries + gold_entries)
    ranking_df = rankings.top_people_by_medals(spark, data_dir)
    assert_rows(ranking_df.filter("place = 1"), [(1, -2, "Ana Vel", 60)])
