from podiumprep.operators.grouping import ROWS_PER_PART_SETTING
from podiumprep.operators.joins import ROWS_PER_SALT_SETTING
from podiumprep.plans.identities import resolve_identities
from podiumprep.queries.rankings import top_people_by_medals
from podiumprep.schemas import ENTRY_SCHEMA
from podiumprep.session import temporary_settings
from tests.support import (
    assert_rows,
    computed_tables,
    make_entry,
    frame,
    physical_plan,
    write_tables,
)

# Synthetic athletes with matching attributes. Only the last two have similar names.
SIMILAR_NAME_ENTRIES = [
    *(
        make_entry(athlete_id=n, athlete_name=letter * 20)
        for n, letter in enumerate("bcdfg")
    ),
    make_entry(athlete_id=8, athlete_name="Katarina Velde", games_year=2012, age=20.0),
    make_entry(athlete_id=9, athlete_name="Katharina Velde", medal="Gold"),
]


def assert_only_similar_names_linked(spark):
    linked_df = resolve_identities(
        frame(spark, SIMILAR_NAME_ENTRIES, ENTRY_SCHEMA)
    ).filter("person_id != athlete_id")
    assert_rows(linked_df.select("athlete_id", "person_id"), [(9, 8)])


def test_name_deletion_variants_are_compared_without_shuffle(spark):
    with computed_tables(spark) as captured:
        assert_only_similar_names_linked(spark)
    plans = map(physical_plan, captured.written + captured.checkpointed)
    (variants_plan,) = (plan for plan in plans if "overlay(" in plan)
    assert "Exchange" not in variants_plan.partition("overlay(")[0]


def test_salting_oversized_block_preserves_links(spark):
    with temporary_settings(spark, {ROWS_PER_SALT_SETTING: "3"}):
        assert_only_similar_names_linked(spark)


def test_people_ranking_does_not_checkpoint_full_careers_table(spark, tmp_path):
    with computed_tables(spark) as captured:
        ranking_df = top_people_by_medals(
            spark, write_tables(tmp_path, athlete_events=SIMILAR_NAME_ENTRIES)
        )
    assert_rows(ranking_df, [(1, 8, "Katharina Velde", 1)])
    name_key_dfs = [df for df in captured.checkpointed if "name_key" in df.columns]
    assert all(df.isEmpty() for df in name_key_dfs)


def test_large_table_is_matched_in_batches_with_same_result(spark):
    # Synthetic athletes with two ids each. For odd n, the second id's name has an extra letter.
    def generate_entries(n):
        attributes = {
            "sport": f"Sport {n}",
            "noc": f"N{n}",
            "height": 150.0 + n,
            "weight": 50.0 + n,
        }
        yield make_entry(
            athlete_id=n,
            athlete_name=f"Runner {n}",
            games_year=2012,
            age=20.0,
            **attributes,
        )
        yield make_entry(
            athlete_id=-n, athlete_name=f"Runner {n}" + "x" * (n % 2), **attributes
        )

    athlete_ids = range(1, 41)
    entries_df = frame(
        spark, [row for n in athlete_ids for row in generate_entries(n)], ENTRY_SCHEMA
    )
    with temporary_settings(spark, {ROWS_PER_PART_SETTING: "40"}), computed_tables(
        spark
    ) as captured:
        identities_df = resolve_identities(entries_df)
    career_dfs = [df for df in captured.written if "first_year" in df.columns]
    assert max(df.count() for df in career_dfs) < 0.75 * entries_df.count()
    assert_rows(
        identities_df.dropna().select("athlete_id", "earlier_id"),
        [(-n, n) for n in athlete_ids],
    )
    assert_rows(identities_df, resolve_identities(entries_df))


def test_people_ranking_does_not_checkpoint_candidates_and_uses_medallist_names(
    spark, tmp_path
):
    rows = [
        row | {"medal": "Gold" if row["athlete_id"] == 8 else None}
        for row in SIMILAR_NAME_ENTRIES
    ]
    with computed_tables(spark) as captured:
        ranking_df = top_people_by_medals(
            spark, write_tables(tmp_path, athlete_events=rows)
        )
    assert_rows(ranking_df, [(1, 8, "Katarina Velde", 1)])
    assert not [df.columns for df in captured.checkpointed if "block" in df.columns]
