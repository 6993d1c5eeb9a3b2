import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from podiumprep.llm.toxicity import ToxicityOptions, fit_toxicity, score_toxicity
from podiumprep.llm.toxicity.block_max import BlockMaxIndex
from podiumprep.llm.toxicity.terms import TfIdf
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    assert_extra_columns_unchanged,
    create_documents_df,
    generate_text,
)
from tests.support import frame

VECTORS = st.dictionaries(
    st.sampled_from("abcdef"), st.sampled_from([0.1, 0.25, 0.3, 0.7, 1.0])
)

# Nonsense words used as synthetic insults.
INSULTS = ["grumplefink", "snarkwit", "blortface", "dunderplonk"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def is_toxic(doc_id):
    return doc_id % 5 == 0


def make_message(doc_id):
    insults = (
        random.Random(doc_id).sample(INSULTS, 1 + doc_id % 2)
        if is_toxic(doc_id)
        else []
    )
    return " ".join([generate_text(doc_id, 80), *insults])


CORPUS = [Doc(n, make_message(n)) for n in range(600)]


@given(st.lists(VECTORS, max_size=60), VECTORS, st.integers(1, 6), st.integers(1, 9))
@settings(deadline=None, max_examples=300)
def test_block_max_search_matches_full_scan(vectors, query, top_k, block_size):
    def dot_product(vector):
        total = 0.0
        for term in sorted(query):
            total += query[term] * vector.get(term, 0.0)
        return total

    scored = [(index, dot_product(vector)) for index, vector in enumerate(vectors)]
    expected = sorted((hit for hit in scored if hit[1]), key=lambda hit: -hit[1])[
        :top_k
    ]
    assert BlockMaxIndex(vectors, block_size).nearest(query, top_k) == expected


def test_tf_idf_matches_hand_computed_values(spark):
    docs_df = create_documents_df(
        spark, [Doc(1, "Ab ab, cd"), Doc(2, "ab other"), Doc(3, None)]
    )
    tf_idf = TfIdf.fit(docs_df, ["ab", "cd"])
    ab = (1 + math.log(2)) * (math.log(4 / 3) + 1)
    cd = math.log(4 / 2) + 1
    expected = {"ab": ab / math.hypot(ab, cd), "cd": cd / math.hypot(ab, cd)}
    assert tf_idf.vector(b"Ab ab, cd other") == pytest.approx(expected)


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(is_toxic(n))) for n in range(450)]
    labels += [(0, 1), (1, None), (None, 1), (2, 7), (9000, 0), (9006, 0), (123456, 1)]
    docs_df = create_documents_df(spark, [*CORPUS, *EDGE_CASE_DOCS])
    return fit_toxicity(
        docs_df, frame(spark, labels, LABEL_SCHEMA), ToxicityOptions(max_examples=400)
    )


def test_held_out_documents_are_classified_with_terms_and_neighbours(spark, model):
    long_toxic_doc = Doc(700, f"{generate_text('long', 30_000)} SNARKWITS")
    held_out_docs = [*CORPUS[450:], long_toxic_doc, *EDGE_CASE_DOCS]
    rows = score_toxicity(create_documents_df(spark, held_out_docs), model).collect()
    assert len(rows) == len(held_out_docs)
    toxic_ids = {doc.doc_id for doc in CORPUS[450:] if is_toxic(doc.doc_id)} | {700}
    assert {row.doc_id for row in rows if row.predicted} == toxic_ids
    assert all(abs(row.score - (row.doc_id in toxic_ids)) < 0.1 for row in rows)
    for row in (row for row in rows if row.predicted):
        assert any(insult.startswith(row.terms[0]) for insult in INSULTS)
        query_vector = model.weighting.vector(row.text.encode())
        cosines = [
            sum(query_vector.get(term, 0) * weight for term, weight in vector.items())
            for vector in (
                model.weighting.vector(make_message(n).encode())
                for n, _ in model.examples
            )
        ]
        actual = [neighbour.cosine for neighbour in row.neighbours]
        assert actual == pytest.approx(sorted(cosines, reverse=True)[:15])
    assert_extra_columns_unchanged(rows)


def test_calibration_recovers_true_logistic_parameters(model):
    rng = np.random.default_rng(0)
    votes = rng.normal(0, 4, 5000)
    labels = rng.random(5000) < 1 / (1 + np.exp(1 - 0.4 * votes))
    fitted = model.calibrated(zip(votes, labels))
    assert (fitted.slope, fitted.intercept) == pytest.approx((0.4, -1), abs=0.08)


def test_rare_toxic_term_is_detected_among_over_1000_stronger_terms(spark):
    # Numeric tokens used as synthetic insults.
    frequent_insults = " ".join(f"{n:04}" for n in range(1200))
    insults = [frequent_insults] * 60 + ["snarkwit"] * 30 + [""] * 210
    docs_df = create_documents_df(
        spark,
        [
            Doc(n, f"{generate_text(n, 10)} {insult}")
            for n, insult in enumerate(insults)
        ],
    )
    labels_df = frame(
        spark,
        [(n, int(bool(insult))) for n, insult in enumerate(insults)],
        LABEL_SCHEMA,
    )
    held_out_df = create_documents_df(
        spark, [Doc(1000, f"{generate_text('unseen')} snarkwit")]
    )
    row = score_toxicity(held_out_df, fit_toxicity(docs_df, labels_df)).first()
    assert "snarkwit" in row.terms and row.predicted


def test_empty_tables(spark):
    untrained_model = fit_toxicity(
        create_documents_df(spark, []), frame(spark, [], LABEL_SCHEMA)
    )
    assert (
        score_toxicity(create_documents_df(spark, []), untrained_model).collect() == []
    )
    assert (
        score_toxicity(create_documents_df(spark, CORPUS[:1]), untrained_model)
        .first()
        .score
        == 0.5
    )
