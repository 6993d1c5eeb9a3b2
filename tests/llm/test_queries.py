"""Tests for the corpus queries, run against the sample tables."""

import hashlib
import re
import zlib

import pyarrow.parquet as pq
import pytest

from podiumprep.llm import queries, sql
from tests.support import assert_matches_sql

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
BASE_SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]


def column(data_dir, table_name, column_name):
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    return {row["doc_id"]: row[column_name] for row in rows}


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.repeated_passages, sql.REPEATED_PASSAGES),
        (queries.near_duplicates, sql.NEAR_DUPLICATES),
        (queries.common_lines, sql.COMMON_LINES),
        (queries.benchmark_overlap, sql.BENCHMARK_OVERLAP),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, data_dirs, query, statement):
    assert_matches_sql(query(spark, data_dirs["small"]), statement, data_dirs["small"])


def test_secret_spans_include_all_base_pattern_matches(spark, data_dirs):
    texts = column(data_dirs["medium"], "documents", "text")
    rows = queries.secret_spans(spark, data_dirs["medium"]).collect()
    assert len(rows) == len(texts) and any("strong" in row.spans for row in rows)
    for row in rows:
        matches = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, pattern, min_length) in enumerate(
                BASE_SECRET_PATTERNS
            )
            for match in re.finditer(pattern, texts[row.doc_id] or "")
            if len(match[match.lastindex]) >= min_length
        )
        spans = [span for *_, span in matches]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert list(row[1:4]) == [
            sum(pattern_index == n for _, pattern_index, _ in matches) for n in range(3)
        ]
        assert set(spans) <= set(row.spans.split(","))


def test_source_schedule_includes_sha256_of_each_chunk(spark, data_dirs):
    texts = column(data_dirs["small"], "documents", "text")
    rows = queries.source_schedule(spark, data_dirs["small"]).collect()
    assert {row.doc_id for row in rows} == set(texts) and any(row.start for row in rows)
    for row in rows:
        chunk = (texts[row.doc_id] or "")[row.start : row.start + row.length]
        assert row.text_sha256 == hashlib.sha256(chunk.encode()).hexdigest()


def test_toxicity_precision_and_recall_on_held_out_labels(spark, data_dirs):
    labels = column(data_dirs["medium"], "labels", "toxic")
    rows = queries.toxicity_scores(spark, data_dirs["medium"]).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(
        row.predicted == (row.score >= 0.3) and 0 <= row.score <= 1 for row in rows
    )
    pairs = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    true_positives = pairs.count((1, 1))
    false_negatives = pairs.count((1, 0))
    false_positives = pairs.count((0, 1))
    assert (
        true_positives >= false_negatives / 2 and true_positives > 4 * false_positives
    )


def test_quality_verdicts_agree_with_labels(spark, data_dirs):
    labels = column(data_dirs["medium"], "labels", "quality")
    rows = queries.quality_verdicts(spark, data_dirs["medium"]).collect()
    pairs = [
        (labels[r.doc_id], r.kept)
        for r in rows
        if not r.base_failed and r.doc_id in labels
    ]
    assert pairs.count((1, True)) > 100 * pairs.count((1, False))
    assert pairs.count((0, False)) > 2 * pairs.count((0, True))
