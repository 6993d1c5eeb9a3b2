import base64
import os
from collections import defaultdict

import pytest
import tiktoken

from podiumprep.llm.tokens import (
    Tokenizer,
    TokenRollup,
    count_tokens,
    deleted,
    inserted,
    revised,
)
from podiumprep.llm.tokens.tokenizer import TOKENIZER_DIR_ENV_VAR, PRETOKENIZE_PATTERN
from tests.llm.corpus import EDGE_CASE_DOCS, Doc, create_documents_df, generate_text
from tests.support import assert_rows, failing_commits


def build_ranks(*merges):
    tokens = [*(bytes([byte]) for byte in range(256)), *merges]
    return {token: rank for rank, token in enumerate(tokens)}


def build_tokenizer(*merges):
    lines = (
        b"%b %d" % (base64.b64encode(token), rank)
        for token, rank in build_ranks(*merges).items()
    )
    return Tokenizer("tiny.tiktoken", b"\n".join(lines))


BYTES = build_tokenizer()
MERGING = build_tokenizer(b"ab", b" a", b"  ", b"    ")


def compute_expected_counts(docs, tokenizers):
    counts_by_group = defaultdict(list)
    for doc in docs:
        data = (doc.text or "").encode()
        for tokenizer in tokenizers:
            counts_by_group[doc.source, doc.lang, tokenizer.version].append(
                (1, len(data), tokenizer.count(data))
            )
    return [
        (*group, *map(sum, zip(*counts))) for group, counts in counts_by_group.items()
    ]


def test_tokenizer_counts_and_versions():
    assert (BYTES.count("abé".encode()), MERGING.count("abé".encode())) == (4, 3)
    assert BYTES.version != MERGING.version and BYTES.version.startswith("tiny@")


def test_long_whitespace_runs_are_counted_exactly():
    ranks = build_ranks(b"ab", b" a", b"  ", b"    ")
    reference = tiktoken.Encoding(
        "t", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    text = "ab" + " " * 100_003 + "a\n" + " " * 100_002
    assert MERGING.count(text.encode()) == len(reference.encode_ordinary(text))
    assert BYTES.count(b" " * 1_100_000 + b"x") == 1_100_001


@pytest.mark.skipif(
    TOKENIZER_DIR_ENV_VAR not in os.environ, reason="needs the vocabulary files"
)
@pytest.mark.parametrize(
    "name",
    [
        "byte_bpe_50k.tiktoken",
        "byte_bpe_50k.json",
        "word_bpe_49k.json",
        "piece_bpe_32k.model",
    ],
)
def test_public_vocabularies(name):
    tokenizer = Tokenizer.load(name)
    assert (tokenizer.count(b"Hello world"), tokenizer.count(b"")) == (2, 0)
    assert tokenizer.count(b"<|endoftext|>") > 1


def test_rollup_applies_each_change_batch_exactly_once(spark, tmp_path):
    def count_docs(docs, tokenizers=(BYTES, MERGING)):
        return count_tokens(create_documents_df(spark, docs), tokenizers)

    draft = Doc(1, "a draft", "de", "wiki")
    final = Doc(1, generate_text("final"), "en", "wiki")
    spam = [Doc(2, generate_text("spam"), source="spam")]
    rollup = TokenRollup(spark, str(tmp_path))
    rollup.apply(inserted(count_docs([draft, *spam, *EDGE_CASE_DOCS])), 1)
    second_batch_df = revised(count_docs([draft]), count_docs([final])).union(
        deleted(count_docs(spam))
    )
    with failing_commits(), pytest.raises(OSError):
        rollup.apply(second_batch_df, 2)
    assert_rows(
        rollup.totals(),
        compute_expected_counts([draft, *spam, *EDGE_CASE_DOCS], [BYTES, MERGING]),
    )

    restarted = TokenRollup(spark, str(tmp_path))
    restarted.apply(second_batch_df, 2)
    restarted.apply(deleted(count_docs([final, *EDGE_CASE_DOCS], [BYTES])), 3)
    restarted.apply(second_batch_df, 2)
    assert_rows(
        restarted.totals(2),
        compute_expected_counts([final, *EDGE_CASE_DOCS], [BYTES, MERGING]),
    )
    with pytest.raises(ValueError, match="never inserted"):
        restarted.apply(deleted(count_docs(spam)), 4)
    with pytest.raises(ValueError, match="expects batch 4"):
        restarted.apply(second_batch_df, 5)
    assert_rows(
        restarted.totals(), compute_expected_counts([final, *EDGE_CASE_DOCS], [MERGING])
    )


def test_empty_table(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    rollup.apply(inserted(count_tokens(create_documents_df(spark, []), [BYTES])), 1)
    assert rollup.totals().collect() == []
