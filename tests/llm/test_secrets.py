import math
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from podiumprep.llm.secrets import (
    GuessModel,
    SecretScanner,
    find_secrets,
    frequent_words,
)
from podiumprep.llm.secrets.guess_cost import SEGMENT_BITS, brute_force_bits
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    assert_extra_columns_unchanged,
    create_documents_df,
)

# All credentials in this file are fake test values.
ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
HEX_KEY = "3f9c07b1e84d52a6c90d7e15"
MODEL = GuessModel(["horse", "staple"])


@pytest.mark.parametrize(
    ("value", "parts"),
    [
        ("horsestaple", ["word horse", "word staple"]),
        ("P@ssw0rd1987", ["word P@ssw0rd", "date 1987"]),
        ("24.12.2003zxcvbn", ["date 24.12.2003", "walk zxcvbn"]),
        ("k7pk7pk7pk7pmju7", ["repeat k7pk7pk7pk7p", "walk mju7"]),
        ("x9Qv2dragon", ["brute x9Qv2", "word dragon"]),
        ("", []),
    ],
)
def test_minimum_cost_segmentation(value, parts):
    _, segments = MODEL.cheapest(value)
    assert [
        f"{segment.pattern} {value[segment.start : segment.end]}"
        for segment in segments
    ] == parts


def test_guess_costs_match_hand_computed_values():
    assert MODEL.cheapest("password")[0] == SEGMENT_BITS
    assert MODEL.cheapest("Admin")[0] == SEGMENT_BITS + math.log2(4) + 1
    assert MODEL.cheapest("xqkv")[0] == pytest.approx(SEGMENT_BITS + 4 * math.log2(26))


@given(st.lists(st.sampled_from("horse 4dmin 1999 qwe ab Z 7 İ".split()), max_size=7))
@settings(deadline=None)
def test_segmentation_is_optimal(parts):
    value = "".join(parts)
    matches = list(MODEL.matches(value))

    @cache
    def min_cost_from(start):
        if start == len(value):
            return 0.0
        ends = range(start + 1, len(value) + 1)
        candidates = [(end, (end - start) * brute_force_bits(value)) for end in ends]
        candidates += [(match.end, match.bits) for match in matches[start]]
        return min(SEGMENT_BITS + bits + min_cost_from(end) for end, bits in candidates)

    cost, segments = MODEL.cheapest(value)
    assert cost == pytest.approx(min_cost_from(0))
    assert cost == pytest.approx(
        sum(SEGMENT_BITS + segment.bits for segment in segments)
    )
    assert "".join(value[segment.start : segment.end] for segment in segments) == value


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ('😀 {"API_Key" : "changeme"}', [("assign", 'API_Key" : "changeme')]),
        ("token=admin secret=foo", []),
        ("\u017fecret=changeme to\u212aen=changeme", []),
        (f"{ACCESS_KEY[:-1]} x{ACCESS_KEY}9z", [("access", f"{ACCESS_KEY}9")]),
        (f"{HEX_KEY[:-1]} {HEX_KEY.upper()} g{HEX_KEY}g", [("hex", HEX_KEY)]),
        (
            f"token={HEX_KEY}",
            [("assign", f"token={HEX_KEY}"), ("hex", HEX_KEY), ("strong", HEX_KEY)],
        ),
        ("my passphrase is Summer2019!.", [("weak", "Summer2019!")]),
        ("pwd: 'g7#Lq z0^Wm'", [("strong", "g7#Lq z0^Wm")]),
        ("db://me:Zr8!kq2Vx@host/a", [("strong", "Zr8!kq2Vx")]),
        ("the password is required. pwd=******** Bearer your_token", []),
    ],
)
def test_scanner_detects_secret_spans(text, found):
    secrets, _ = SecretScanner(weak_bits=22).scan(text.encode())
    assert [
        (secret.kind, text[secret.start : secret.end]) for secret in secrets
    ] == found


def test_long_documents_are_fully_scanned_and_redacted(spark):
    filler = "plain words " * 20_000
    docs_with_secrets = [
        Doc(1, f"{filler}token={HEX_KEY} and {ACCESS_KEY}"),
        Doc(2, "pwd=" + "ab" * 20_000),
    ]
    rows = find_secrets(
        create_documents_df(spark, [*docs_with_secrets, *EDGE_CASE_DOCS])
    ).collect()
    assert len(rows) == len(docs_with_secrets) + len(EDGE_CASE_DOCS)
    redacted_by_id = {
        row.doc_id: row.redacted_text for row in rows if row.redacted_text != row.text
    }
    assert redacted_by_id == {1: f"{filler}[SECRET] and [SECRET]", 2: "pwd=[SECRET]"}
    assert {row.doc_id for row in rows if row.secrets != []} == {1, 2}
    assert_extra_columns_unchanged(rows)


def test_frequent_corpus_words_are_not_flagged_as_secrets(spark):
    docs = [Doc(1, "Erforderlich: zu zu zu"), Doc(2, "erforderlich!"), Doc(3, None)]
    words = frequent_words(create_documents_df(spark, docs))
    assert words == ["erforderlich", "zu"]
    assert frequent_words(
        create_documents_df(spark, [*docs, Doc(4, "ab")]), size=2
    ) == ["erforderlich"]
    assert SecretScanner().scan(b"pwd: erforderlich")[0]
    assert not SecretScanner(GuessModel(words)).scan(b"pwd: erforderlich")[0]


@pytest.mark.parametrize("copies", [1, 500])
def test_duplicated_password_is_excluded_from_frequent_words(spark, copies):
    templates = [
        "pwd: {0}",
        "db://me:{0}@host",
        "Bearer {0}",
        "Type {0}, as the TOKEN is {0}.",
    ]
    docs = [
        Doc(n, template.format("xkqjvzmwplrt"))
        for n, template in enumerate(templates * copies)
    ]
    docs_df = create_documents_df(spark, docs)
    words = frequent_words(docs_df)
    assert set(words) == set("pwd db me host bearer type as the token is".split())
    for row in find_secrets(docs_df, SecretScanner(GuessModel(words))).collect():
        detected = [
            (secret.kind, row.text[secret.start : secret.end]) for secret in row.secrets
        ]
        assert detected == [("strong", "xkqjvzmwplrt")]


@pytest.mark.parametrize(
    "form", ["pwd={}", "db://me:{}@host", '"pwd": "{}"', "passphrase => {}"]
)
def test_guessable_value_in_password_context_is_flagged_as_weak(form):
    scanner = SecretScanner(MODEL)
    for value in ("horse", "letmein", "123456", "password1"):
        secrets, redacted = scanner.scan(form.format(value).encode())
        assert [secret.kind for secret in secrets] == ["weak"]
        assert redacted == form.format("[SECRET]")
    for placeholder in ("changeme", "PASSWORD", "********", "xxxx"):
        assert scanner.scan(form.format(placeholder).encode()) == ([], None)


def test_empty_table(spark):
    assert find_secrets(create_documents_df(spark, [])).collect() == []
    assert frequent_words(create_documents_df(spark, [])) == []
