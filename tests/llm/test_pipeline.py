import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from podiumprep.llm.execution import stored
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    assert_extra_columns_unchanged,
    create_documents_df,
    generate_text,
)
from tests.support import frame

FOOTER = generate_text("footer", 12)
QUESTION = generate_text("question", 20)
CORPUS = [
    *(Doc(n, f"{generate_text(n)}\n{FOOTER}") for n in range(20)),
    *(Doc(20 + n, generate_text(20 + n), source="books") for n in range(4)),
    # Synthetic low-quality document.
    Doc(30, generate_text(30).upper().replace(" ", "!! ")),
    Doc(40, generate_text("original", 200)),
    Doc(41, generate_text("original", 200) + " and more"),
    Doc(50, f"{generate_text(50)} {QUESTION}"),
    *EDGE_CASE_DOCS,
]


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = frame(spark, [(1, QUESTION)], "item_id bigint, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs_df = create_documents_df(spark, CORPUS).withColumn(
        "n_chars", length("text").cast("long")
    )
    input_dtypes, outputs = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stored(stage(spark, docs_df, folder), name)
        outputs[name] = docs_df.collect()
        assert docs_df.dtypes == input_dtypes or name == "source_mixing"
        assert all(row.n_chars == len(row.text) for row in outputs[name])
        assert_extra_columns_unchanged(outputs[name], but=("start", "weight"))

    ids_by_stage = {
        name: sorted(row.doc_id or 0 for row in rows) for name, rows in outputs.items()
    }
    clean_ids = [-9009, 0, *range(24), 40, 9005, 9006, 9007, 9007, 9008]
    assert (
        ids_by_stage["quality_rules"]
        == ids_by_stage["line_dedup"]
        == sorted([*clean_ids, 41, 50, 9006])
    )
    assert [row.doc_id for row in outputs["line_dedup"] if FOOTER in row.text] == [19]
    assert ids_by_stage["near_dedup"] == sorted([*clean_ids, 50])
    assert ids_by_stage["decontamination"] == clean_ids
    first_chunks = [
        row for row in outputs["source_mixing"] if (row.epoch, row.start) == (0, 0)
    ]
    assert sorted(row.doc_id or 0 for row in first_chunks) == clean_ids
    assert (
        max(row.epoch for row in outputs["source_mixing"] if row.source == "books") > 0
    )


def test_empty_corpus(spark, folder):
    create_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
