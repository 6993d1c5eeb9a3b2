"""Tests for fuzzy matching and connected components against brute-force references."""

import random

import pytest

from podiumprep.operators.components import label_components
from podiumprep.operators.fuzzy import find_nearest_match
from tests.brute_force import find_connected_components, edit_distance, nearest
from tests.support import assert_rows, frame


def make_single_column_df(spark, values, schema="text string"):
    return frame(spark, [(value,) for value in values], schema)


@pytest.mark.parametrize("max_distance", [0, 1, 3])
def test_finds_all_matches_within_max_distance(spark, max_distance):
    rng = random.Random(max_distance)

    def generate_word():
        return "".join(rng.choices("abcdE é\U0002001e", k=rng.randrange(14)))

    def apply_random_edits(text):
        for _ in range(rng.randrange(5)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos] + rng.choice(["", "a", "z"]) + text[pos + rng.randrange(2) :]
            )
        return text

    candidates = [generate_word() for _ in range(25)]
    texts = {"", *(apply_random_edits(rng.choice(candidates)) for _ in range(600))}
    matches_df = find_nearest_match(
        make_single_column_df(spark, [*texts, *texts, None]),
        make_single_column_df(spark, [*candidates, None]),
        max_distance,
    )
    assert_rows(
        matches_df, [(text, *nearest(text, candidates, max_distance)) for text in texts]
    )


def test_matches_up_to_three_edits_at_any_position(spark):
    candidate = "abcdefghi"
    texts = {candidate}
    for _ in range(3):
        texts |= {
            text[:pos] + inserted + text[pos + num_removed :]
            for text in texts
            for pos in range(len(text) + 1)
            for inserted, num_removed in (("z", 0), ("", 1), ("z", 1))
        }
    matches_df = find_nearest_match(
        make_single_column_df(spark, texts),
        make_single_column_df(spark, [candidate]),
        3,
    )
    assert_rows(
        matches_df,
        [(text, candidate, edit_distance(text, candidate)) for text in texts],
    )


def run_label_components(spark, nodes, edges):
    edges_df = frame(spark, edges, "a int, b int")
    return label_components(
        make_single_column_df(spark, nodes, "node int"), "node", edges_df, "least"
    )


def test_components_handle_long_chains_hubs_self_loops_and_isolated_nodes(spark):
    rng = random.Random(5)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (300, 300),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    assert_rows(
        run_label_components(spark, range(310), edges),
        list(find_connected_components(range(310), edges).items()),
    )


def test_components_without_broadcasts(spark, nothing_is_small):
    edges = [(9, leaf) for leaf in range(2, 9)] + [(1, 2), (10, 11)]
    assert_rows(
        run_label_components(spark, range(12), edges),
        list(find_connected_components(range(12), edges).items()),
    )
