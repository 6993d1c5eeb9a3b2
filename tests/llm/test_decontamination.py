import re

import pytest

from podiumprep.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from podiumprep.llm.documents import DOC_KEY
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    assert_extra_columns_unchanged,
    create_documents_df,
    generate_text,
)
from tests.support import frame

# Synthetic benchmark data.
QUESTION = generate_text("question", 20)
ANSWER = "Zürich, 42!"
ITEM_SCHEMA = "item_id bigint, question string, answer string"
ITEMS = [
    (2, QUESTION, ANSWER),
    (10, " ".join(QUESTION.split()[5:]), None),
    (10, " ".join(QUESTION.split()[5:]), None),
    (11, "", "?!"),
    (None, generate_text("unnamed", 13), None),
]
QUESTION_13_GRAM = " ".join(QUESTION.split()[:13])
REFORMATTED_QUESTION = QUESTION.upper().replace(" ", ",\n_")
CORPUS = [
    Doc(1, f"😀 ¿Qué? -- {REFORMATTED_QUESTION} -- end"),
    Doc(2, " ".join(QUESTION.split()[:12])),
    Doc(3, f"x{QUESTION_13_GRAM} {QUESTION_13_GRAM}x"),
    Doc(4, f"{QUESTION_13_GRAM} {generate_text(4, 247)}"),
    Doc(5, f"{QUESTION_13_GRAM} {generate_text(5, 248)}"),
    Doc(6, "zürich 42 ZüRICH 42 and ZÜRICH 42 but zürich/42"),
    Doc(7, generate_text("unnamed", 13)),
    Doc(8, f"{generate_text(8, 30_000)} {QUESTION}"),
    *EDGE_CASE_DOCS,
]


def words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text):
    doc_words = words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, *texts in ITEMS:
        for item_words in filter(None, map(words, texts)):
            size = min(len(item_words), 13)
            ngrams = [
                item_words[start : start + size]
                for start in range(len(item_words) - size + 1)
            ]
            for start in range(len(doc_words)):
                if doc_words[start : start + size] in ngrams:
                    hit_positions.update(range(start, start + size))
                    item_ids.add(item_id)
    sorted_ids = sorted(map(str, item_ids - {None}))
    return (
        len(doc_words),
        len(hit_positions),
        sorted_ids,
        0 < len(hit_positions) and 20 * len(hit_positions) >= len(doc_words),
    )


def scan(spark, operator, docs=CORPUS, items=ITEMS, **config_kwargs):
    benchmark_df = frame(spark, items, ITEM_SCHEMA)
    return operator(
        create_documents_df(spark, docs),
        benchmark_df,
        ["question", "answer"],
        OverlapConfig(**config_kwargs),
    )


@pytest.mark.parametrize("max_states", [1_000_000, 2_000])
def test_hits_match_brute_force_with_single_or_multiple_automata(spark, max_states):
    rows = scan(spark, find_contamination, max_states=max_states).collect()
    assert len(rows) == len(CORPUS)
    for row in rows:
        assert (
            row.n_words,
            row.n_hit,
            row.item_ids,
            row.contaminated,
        ) == brute_force_contamination(row.text)
    passages = {
        row.doc_id: [row.text[s.start : s.end] for s in row.hit_spans] for row in rows
    }
    assert passages[1] == [REFORMATTED_QUESTION]
    assert passages[6] == ["zürich 42 ZüRICH 42", "zürich/42"]
    assert passages[8] == [QUESTION]
    assert_extra_columns_unchanged(rows)


def test_multi_pass_scan_materializes_only_hits(spark):
    result_df = scan(spark, find_contamination, max_states=1_000)
    intermediate_df = spark.read.parquet(*result_df.inputFiles())
    assert intermediate_df.columns == [*DOC_KEY, "hits"]
    ids_with_hits = {
        doc.doc_id for doc in CORPUS if brute_force_contamination(doc.text)[1]
    }
    assert set() < {row.doc_rank for row in intermediate_df.collect()} <= ids_with_hits


@pytest.mark.parametrize("max_states", [1_000_000, 1_000])
def test_only_contaminated_documents_are_dropped(spark, max_states):
    clean_df = scan(spark, drop_contaminated, max_states=max_states)
    assert clean_df.columns == create_documents_df(spark, []).columns
    assert {doc.doc_id for doc in CORPUS} - {
        row.doc_id for row in clean_df.collect()
    } == {1, 4, 6, 7}


def test_empty_tables(spark):
    assert scan(spark, find_contamination, docs=[]).collect() == []
    assert scan(spark, find_contamination, docs=[], max_states=2_000).collect() == []
    assert {
        row.n_hit for row in scan(spark, find_contamination, items=[]).collect()
    } == {0}
