"""Small synthetic corpora and helpers for the LLM data tests."""

import random
import string
from typing import NamedTuple

from pyspark.sql.functions import coalesce, lit

from podiumprep.llm.documents import DOC_KEY, select_with_key
from tests.support import frame

SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = """
    doc_rank text_hash start end data spans line lines node label words vector distance chars stream
    block pieces weight row toxic term count first a.b
""".split()

_WORD_RNG = random.Random(0)
WORDS = [
    "".join(_WORD_RNG.choices(string.ascii_lowercase, k=_WORD_RNG.randint(2, 8)))
    for _ in range(2000)
]


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def generate_text(seed, n_words=60):
    return " ".join(random.Random(seed).choices(WORDS, k=n_words))


EDGE_CASE_DOCS = [
    Doc(9000, None),
    Doc(9001, ""),
    Doc(9002, " \t\r\n\x0b\x0c \n"),
    Doc(9003, "Single"),
    Doc(9004, "ÄÖÜ İstanbul ſtraße 漢字 😀 a\x00b nb sp next\x85line \x1c " * 4),
    Doc(9005, generate_text("no group"), None, None),
    Doc(9006, generate_text("repeated row")),
    Doc(9006, generate_text("repeated row")),
    Doc(9007, generate_text("one id")),
    Doc(9007, generate_text("two texts")),
    Doc(9008, "\n".join(generate_text(f"long {part}", 200) for part in range(100))),
    Doc(-9009, generate_text("negative id")),
    Doc(None, generate_text("no id")),
    Doc(None, None, None, None),
]


def create_documents_df(spark, rows):
    """Create a two-partition DataFrame of ``rows`` with the ``CONFLICTING_COLUMNS`` added."""
    extra_columns = {name: lit("untouched") for name in CONFLICTING_COLUMNS}
    return frame(spark, rows, SCHEMA).repartition(2).withColumns(extra_columns)


def distinct_in_corpus_order(docs_df):
    """Return the distinct documents as (id, text) tuples, ordered by ``DOC_KEY``."""
    rows = (
        select_with_key(docs_df, "doc_id", coalesce("text", lit("")))
        .distinct()
        .orderBy(*DOC_KEY)
        .collect()
    )
    return [tuple(row[len(DOC_KEY) :]) for row in rows]


def assert_extra_columns_unchanged(rows, but=()):
    assert {
        row[name] for row in rows for name in CONFLICTING_COLUMNS if name not in but
    } == {"untouched"}
