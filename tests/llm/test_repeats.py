from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from podiumprep.llm.repeats import remove_repeats
from podiumprep.llm.repeats.run_length_index import RunLengthIndex, build_suffix_array
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    assert_extra_columns_unchanged,
    create_documents_df,
    distinct_in_corpus_order,
    generate_text,
)

FRAGMENT_STRATEGY = st.sampled_from(
    [b"\x00", b"a", b"b", b"\xff", b"abracadabra", b"\x00" * 9]
)
TEXT_STRATEGY = st.lists(FRAGMENT_STRATEGY, max_size=25).map(b"".join)


def common_prefix_length(text, start_a, start_b):
    pairs = zip(text[start_a:], text[start_b:])
    return next(
        (n for n, (a, b) in enumerate(pairs) if a != b),
        len(text) - max(start_a, start_b),
    )


@given(TEXT_STRATEGY)
@settings(deadline=None)
def test_runs_decode_to_bwt_and_samples_match_suffix_array(text):
    suffix_array = sorted(range(len(text) + 1), key=lambda start: text[start:])
    index = RunLengthIndex.of(text)
    run_ends = np.cumsum(index.lengths)
    assert build_suffix_array(text).tolist() == suffix_array
    bwt = [text[start - 1] if start else -1 for start in suffix_array]
    assert np.repeat(index.symbols, index.lengths).tolist() == bwt
    assert index.first_samples.tolist() == [
        suffix_array[row] for row in run_ends - index.lengths
    ]
    assert index.last_samples.tolist() == [suffix_array[row] for row in run_ends - 1]


def test_repeating_text_adds_few_bwt_runs():
    text = generate_text("copied").encode()
    assert (
        len(RunLengthIndex.of(text * 200).symbols)
        <= len(RunLengthIndex.of(text).symbols) + 4
    )


@given(TEXT_STRATEGY, st.integers(1, 20))
@settings(deadline=None)
def test_matching_statistics_give_longest_match_at_another_position(text, max_length):
    longest_matches = [0] * len(text)
    for stream in RunLengthIndex.of(text).matching_statistics(max_length):
        for matches in stream:
            for pos, pointer, length in zip(
                matches.positions, matches.pointers, matches.lengths
            ):
                assert pointer != pos and text[pos:][:length] == text[pointer:][:length]
                longest_matches[pos] = max(longest_matches[pos], length)
    for pos, actual in enumerate(longest_matches):
        lcp_lengths = (
            common_prefix_length(text, pos, other)
            for other in range(len(text))
            if other != pos
        )
        assert actual == min(max(lcp_lengths, default=0), max_length)


@given(TEXT_STRATEGY, st.integers(1, 12), st.randoms(use_true_random=True))
@settings(deadline=None)
def test_all_but_lowest_ranked_occurrence_of_window_are_repeats(text, length, rng):
    ranks = rng.sample(range(len(text)), len(text))
    windows = [text[pos : pos + length] for pos in range(len(text))]
    min_rank = dict(sorted(zip(windows, ranks), reverse=True))
    expected = [
        len(w) == length and min_rank[w] < rank for w, rank in zip(windows, ranks)
    ]
    assert RunLengthIndex.of(text).repeats(length, np.array(ranks)).tolist() == expected


def find_repeats_brute_force(ordered_docs, window_size):
    seen, results = set(), {}
    for doc_id, text in ordered_docs:
        data = text.encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                removed_mask[start : start + window_size] = b"\x01" * window_size
            seen.add(data[start : start + window_size])
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results[doc_id, text] = [(run[0], run[-1] + 1) for run in runs], kept_bytes
    return results


PASSAGE = generate_text("passage", 80)
LINE = generate_text("line", 12)
CORPUS = [
    Doc(1, f"<{PASSAGE[:100]}>"),
    Doc(2, f"[{PASSAGE[:99]}]"),
    Doc(3, f"({PASSAGE[:100]})"),
    Doc(4, PASSAGE[100:160]),
    Doc(5, PASSAGE[160:220]),
    Doc(6, f"{PASSAGE} and once more {PASSAGE}"),
    Doc(7, "a" * 70_000),
    Doc(8, "xy" * 51),
    Doc(9, "é" + LINE * 2 + "ä"),
    Doc(10, "©" + LINE * 2 + "ö"),
    Doc(11, EDGE_CASE_DOCS[10].text[30_000:70_000]),
    *(
        Doc(100 + n, f"{generate_text(n, 25)} {LINE} {generate_text(n % 4, 25)}")
        for n in range(24)
    ),
    *(Doc(200 + n, generate_text("copied", 50)) for n in range(10)),
    *(Doc(300 + n, f"{PASSAGE[: 40 * n]}{n}{PASSAGE[40 * n :]}") for n in range(10)),
    *EDGE_CASE_DOCS,
]


@pytest.mark.parametrize(("min_bytes", "crowd_size"), [(100, 128), (100, 3), (7, 5)])
def test_remove_repeats_matches_brute_force_regardless_of_partitioning(
    spark, min_bytes, crowd_size
):
    docs_df = create_documents_df(spark, CORPUS)
    expected = find_repeats_brute_force(distinct_in_corpus_order(docs_df), min_bytes)
    rows = remove_repeats(docs_df, min_bytes, crowd_size).collect()
    assert len(rows) == len(CORPUS)
    for row in rows:
        assert (row.removed_spans, row.kept_bytes) == expected[
            row.doc_id, row.text or ""
        ]
    assert_extra_columns_unchanged(rows)


def test_megabyte_of_repeated_word_keeps_first_occurrence(spark):
    (row,) = remove_repeats(
        create_documents_df(spark, [Doc(1, "word " * 200_000)])
    ).collect()
    assert (row.removed_spans, row.kept_bytes) == ([(5, 1_000_000)], b"word ")


def test_empty_table(spark):
    assert remove_repeats(create_documents_df(spark, [])).collect() == []
