"""Strict number parsing and name normalization."""

import unicodedata
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_replace,
    translate,
    trim,
    upper,
    when,
)
from pyspark.sql.types import DataType, FractionalType, IntegralType

# Spark's casts also accept padding, exponents, "NaN" and "Infinity"; these patterns do not.
_INTEGER = r"\A-?[0-9]++\z"
_PLAIN_DECIMAL = r"\A-?[0-9]++(?:\.[0-9]++)?\z"

# The Latin, Greek and Cyrillic Unicode blocks that contain precomposed accented letters.
_ACCENTED_BLOCKS = (range(0x00C0, 0x0500), range(0x1E00, 0x2000))
_COMBINING_ACCENT = r"\p{InCombiningDiacriticalMarks}"


def is_plain_decimal(text: Column) -> Column:
    """Check whether the text is digits with an optional minus sign and optional fractional part."""
    return text.rlike(_PLAIN_DECIMAL)


def parse_as(text: Column, data_type: DataType) -> Column:
    """Cast text to ``data_type``, returning null if it is malformed or out of range."""
    if isinstance(data_type, IntegralType):
        return when(text.rlike(_INTEGER), text.try_cast(data_type))
    if isinstance(data_type, FractionalType):
        return when(is_plain_decimal(text), text.try_cast(data_type))
    return text.try_cast(data_type)


def normalize_spelling(text: Column, canonical_values: Iterable[str]) -> Column:
    """Map text to its canonical value, ignoring case and padding; leave unmatched text as is."""
    normalized = lower(trim(text))
    return coalesce(
        *(when(normalized == value.lower(), value) for value in canonical_values), text
    )


def normalize_name(name: Column) -> Column:
    """Return a normalized key for matching names, or null if the name has no letter or digit.

    Case, accents (precomposed or combining), punctuation and spacing are ignored.
    """
    unaccented = regexp_replace(
        translate(lower(upper(name)), *_build_accent_table()), _COMBINING_ACCENT, ""
    )
    normalized = trim(regexp_replace(unaccented, r"[^\p{L}\p{M}\p{N}]+", " "))
    return nullif(normalized, lit(""))


@cache
def _build_accent_table() -> tuple[str, str]:
    """Return the accented lowercase letters and their base letters, aligned for ``translate``."""
    letters = (chr(code_point) for block in _ACCENTED_BLOCKS for code_point in block)
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0] for letter in letters
    }
    accented = [
        letter
        for letter, base in base_letters.items()
        if letter.islower() and base != letter
    ]
    return "".join(accented), "".join(base_letters[letter] for letter in accented)
