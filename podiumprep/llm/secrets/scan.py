"""Secret detection and redaction for documents.

Three regex rules detect secrets by format alone. In addition, every value in a credential context
is scored by its guess cost: common words and placeholders have a low cost and are ignored, and
everything else is reported as a weak or strong secret. In contexts that can only hold a password,
every value except a placeholder is reported, regardless of its cost.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    count,
    desc,
    explode,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
)

from podiumprep.llm.documents import text_bytes, with_derived_columns
from podiumprep.llm.execution import batched, stored
from podiumprep.llm.secrets.guess_cost import PLACEHOLDERS, GuessModel

BASE_KINDS = ("assign", "access", "hex")
REDACTION = "[SECRET]"

_SECRET_KINDS = (*BASE_KINDS, "weak", "strong")
_MIN_ASSIGNED_CHARS = 6
_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_PATTERNS_BY_KIND = {
    "access": re.compile("AKIA[A-Z0-9]{16,}"),
    "hex": re.compile("[0-9a-f]{24,}"),
}
# Spark also uses this pattern, and Java's verbose mode ignores literal spaces even inside
# character classes.
_CREDENTIAL_CONTEXT = re.compile(
    r"""
      (?:pass(?:word|wd|phrase)|pwd|secret|token|credentials?|(?:api|access|private|secret)[_-]?key)
      ["']? (?:[\x20\t]*+(?:=>|:=|[:=])|\x20is\x20) [\x20\t]*+
      (?:"([^"\n]+)" | '([^'\n]+)' | ["']?([^\s"',;]*[^\s"',;.]))
    | bearer\x20([\w.~+/=-]+)
    | ://[^\s:/@]++:([^\s/@]++)@
    """,
    re.ASCII | re.IGNORECASE | re.VERBOSE,
)
# Contexts that cannot be prose: an assigned or quoted password, and the userinfo part of a URL.
_HIGH_CONFIDENCE_CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase)|pwd)["']?[ \t]*+(?::?=(?!=)|(?::|is)[ \t]*+["'])|://""",
    re.ASCII | re.IGNORECASE,
)
_WORD_PATTERN = re.compile(r"[^\W_]+")
# Every assignment and credential context contains one of these keywords, and a substring search
# is much faster than the regexes.
_PREFILTER_KEYWORDS = (
    b"pass",
    b"pwd",
    b"secret",
    b"token",
    b"credential",
    b"key",
    b"bearer",
    b"://",
)
_SCAN_SCHEMA = """struct<
    secrets:array<struct<kind:string,start:bigint,end:bigint,bits:double,patterns:string>>,
    redacted:string
>"""


class Secret(NamedTuple):
    """A detected span, in code points with an exclusive end.

    Scored values also include their guess cost and the patterns of their segments.
    """

    kind: str
    start: int
    end: int
    bits: float | None = None
    patterns: str | None = None


@dataclass(frozen=True)
class SecretScanner:
    """Secret scanner with configurable guess cost thresholds.

    A value is ``weak`` if its cost is at least ``weak_bits`` and ``strong`` if it is at least
    ``strong_bits``. A lower-cost value is also ``weak`` if it appears in a high-confidence password
    context and is not a placeholder.
    """

    model: GuessModel = field(default_factory=GuessModel)
    weak_bits: float = 20.0
    strong_bits: float = 50.0

    def scan(self, data: bytes) -> tuple[list[Secret], str | None]:
        """Return the secrets sorted by start and kind, and the redacted text (None if clean)."""
        text = data.decode(errors="replace")
        lowered = data.lower()
        secrets = [
            Secret(kind, *match.span())
            for kind, pattern in _PATTERNS_BY_KIND.items()
            for match in pattern.finditer(text)
        ]
        if any(keyword in lowered for keyword in _PREFILTER_KEYWORDS):
            secrets += [*_find_assignments(text), *self._judged_values(text)]
        secrets.sort(
            key=lambda secret: (secret.start, _SECRET_KINDS.index(secret.kind))
        )
        return secrets, _redact(text, secrets) if secrets else None

    def _judged_values(self, text: str) -> Iterator[Secret]:
        for match in _CREDENTIAL_CONTEXT.finditer(text):
            value = match[match.lastindex]
            bits, segments = self.model.cheapest(value)
            is_password = _HIGH_CONFIDENCE_CONTEXT.match(
                match[0]
            ) and not _is_placeholder(value)
            if is_password or bits >= self.weak_bits:
                kind = "strong" if bits >= self.strong_bits else "weak"
                patterns = "+".join(segment.pattern for segment in segments)
                yield Secret(kind, *match.span(match.lastindex), bits, patterns)


def find_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Add ``secrets`` and ``redacted_text`` columns without a shuffle.

    The regex-based kinds are ``assign`` (a key such as password with a value of six or more
    characters), ``access`` (an access key ID) and ``hex`` (24 or more hexadecimal digits). Spans of
    the same kind never overlap. Overlapping spans of different kinds are merged for redaction.

    Null and empty texts have no secrets and are left unchanged. Texts and values are never
    truncated. Each row is scanned independently, regardless of its other columns.
    """

    def build_columns(result: Column) -> dict[str, Column]:
        return {
            "secrets": result.secrets,
            "redacted_text": coalesce(result.redacted, "text"),
        }

    return with_derived_columns(
        docs, batched(scanner.scan, _SCAN_SCHEMA)(text_bytes()), build_columns
    )


def frequent_words(docs: DataFrame, size: int = 50_000) -> list[str]:
    """Return the top ``size`` words of 2 to 24 letters, by descending document frequency.

    Used as a ``GuessModel`` dictionary, they lower the guess cost of words in the corpus's own
    languages. Words in a document's credential values are excluded from that whole document, so a
    password never becomes a common word, however often the document is duplicated.

    Ties that straddle the cutoff are all excluded, so fewer words may be returned. The cutoff is
    computed first from a frequency histogram, because a sort with a limit would collect ``size``
    words from every partition.
    """
    text = text_bytes().cast("string")
    words = array_except(
        _split_words(text), _split_words(_extract_credential_values(text))
    )
    doc_words = docs.select(explode(words).alias("word")).filter(
        length("word").between(2, 24)
    )
    doc_freqs = stored(
        doc_words.groupBy("word").agg(count("*").alias("docs")), "word-counts"
    )
    histogram = doc_freqs.groupBy("docs").count().orderBy(desc("docs")).take(size)
    cumulative_counts = accumulate(bucket["count"] for bucket in histogram)
    top_freqs = [
        bucket.docs
        for bucket, total in zip(histogram, cumulative_counts)
        if total <= size
    ]
    top_words = (
        doc_freqs.filter(col("docs") >= top_freqs[-1]).collect() if top_freqs else []
    )
    return [
        row.word for row in sorted(top_words, key=lambda row: (-row.docs, row.word))
    ]


def _split_words(text: Column) -> Column:
    return split(lower(text), r"\P{L}+")


def _extract_credential_values(text: Column) -> Column:
    """Return all values found in credential contexts as a space-separated string."""
    pattern = lit(f"(?ix){_CREDENTIAL_CONTEXT.pattern}")
    replacement = "".join(
        f"${group + 1}" for group in range(_CREDENTIAL_CONTEXT.groups)
    )
    matches = regexp_extract_all(text, pattern, 0)
    return array_join(
        transform(matches, lambda m: regexp_replace(m, pattern, replacement)), " "
    )


def _is_placeholder(value: str) -> bool:
    """Return whether a value contains only known placeholders, punctuation and "xxx" masks."""
    return all(
        word in PLACEHOLDERS or not word.strip("x")
        for word in _WORD_PATTERN.findall(value.lower())
    )


def _find_assignments(text: str) -> Iterator[Secret]:
    for match in _ASSIGNMENT_PATTERN.finditer(text):
        if len(match[2]) >= _MIN_ASSIGNED_CHARS:
            yield Secret("assign", *match.span())


def _redact(text: str, secrets: list[Secret]) -> str:
    parts, last_end = [], 0
    for secret in secrets:
        if secret.start >= last_end:
            parts += [text[last_end : secret.start], REDACTION]
        last_end = max(last_end, secret.end)
    return "".join(parts) + text[last_end:]
