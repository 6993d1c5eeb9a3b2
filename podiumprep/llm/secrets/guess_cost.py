"""Estimate how hard a value is to guess from its minimum-cost segmentation (after Wheeler, 2016).

Costs are in bits (log2 of the number of guesses), so segment costs are additive.
"""

import math
import re
import string
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

# Common passwords and documentation placeholders, most likely first.
COMMON_PASSWORDS = """
    password 123456 qwerty admin secret changeme example test letmein welcome default root user
    guest login master passwd pass token key api your here none null true false todo dummy sample
    placeholder redacted hidden required optional string value foo bar iloveyou monkey dragon
    football baseball sunshine princess shadow superman hello love summer winter spring autumn
""".split()

# Words that indicate a placeholder or missing value rather than a real password.
PLACEHOLDERS = """
    password passwd passphrase pass pwd secret token key api changeme example your here none null
    true false todo dummy sample placeholder redacted hidden required optional string value foo bar
""".split()

# Per-segment penalty: the cost of guessing which pattern the segment uses.
SEGMENT_BITS = 2.0

_MAX_SEGMENT_CHARS = 24
_LEETSPEAK_TABLE = str.maketrans("4@310$57", "aaeiosst")
_LOWER_CASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_ALPHABETS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
)
_OTHER_ALPHABET_SIZE = 100

# US keyboard rows, unshifted and shifted. A space is padding for a non-printing key.
_KEY_ROWS = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
_SHIFTED_KEY_ROWS = ("~!@#$%^&*()_+", " QWERTYUIOP{}|", ' ASDFGHJKL:"', " ZXCVBNM<>?")
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
_KEY_POSITIONS = {
    character: (row, column, shifted)
    for shifted, rows in enumerate((_KEY_ROWS, _SHIFTED_KEY_ROWS))
    for row, keys in enumerate(rows)
    for column, character in enumerate(keys)
    if character != " "
}

_YEAR_COUNT = 200
_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9]{2}"
_DATE_PATTERNS = [(re.compile(_YEAR), math.log2(_YEAR_COUNT))] + [
    (re.compile(rf"{first}([-/._]?){second}\1{third}"), math.log2(365 * _YEAR_COUNT))
    for year in (_YEAR, "[0-9]{2}")
    for first, second, third in (
        (year, _MONTH, _DAY),
        (_DAY, _MONTH, year),
        (_MONTH, _DAY, year),
    )
]


class Segment(NamedTuple):
    """An end-exclusive span of a value, with the pattern it matches and its guess cost in bits."""

    pattern: str
    start: int
    end: int
    bits: float


class GuessModel:
    """Model of a dictionary attack that tries common passwords, then ``words`` in order."""

    def __init__(self, words: Iterable[str] = ()):
        dictionary = dict.fromkeys(chain(COMMON_PASSWORDS, words))
        self._ranks = {word: rank for rank, word in enumerate(dictionary, 1)}

    def cheapest(self, value: str) -> tuple[float, list[Segment]]:
        """Return the minimum total cost of ``value`` and its segmentation, in linear time."""
        char_bits = brute_force_bits(value)
        costs = [0.0] + [math.inf] * len(value)
        last_segments: dict[int, Segment] = {}
        span_start = 0
        for start, candidates in enumerate(self.matches(value)):
            # Brute-force cost per character is constant, so one start is best for all later ends.
            if costs[start] < costs[span_start] + (start - span_start) * char_bits:
                span_start = start
            span = Segment(
                "brute", span_start, start + 1, (start + 1 - span_start) * char_bits
            )
            for segment in (*candidates, span):
                cost = costs[segment.start] + SEGMENT_BITS + segment.bits
                if cost < costs[segment.end]:
                    costs[segment.end], last_segments[segment.end] = cost, segment

        segments, end = [], len(value)
        while end:
            segments.append(last_segments[end])
            end = last_segments[end].start
        return costs[-1], segments[::-1]

    def matches(self, value: str) -> Iterator[list[Segment]]:
        """Yield the word, date, keyboard walk and repeat matches starting at each position."""
        lowered = value.translate(_LOWER_CASE_TABLE)
        variants = sorted({lowered, lowered.translate(_LEETSPEAK_TABLE)})
        for start in range(len(value)):
            yield [
                *self._words(value, start, variants),
                *_find_dates(value, start),
                *_find_keyboard_walks(value, start),
                *self._repeats(value, start),
            ]

    def _words(self, value: str, start: int, variants: list[str]) -> Iterator[Segment]:
        """Yield dictionary matches that begin at ``start``.

        The cost is log2 of the word's rank, plus one bit per uppercase letter or leetspeak
        substitution. An all-uppercase word adds just one bit.
        """
        for end in range(start + 2, min(start + _MAX_SEGMENT_CHARS, len(value)) + 1):
            for variant in variants:
                word = variant[start:end]
                if word in self._ranks:
                    token = value[start:end]
                    n_changes = sum(map(str.__ne__, token, word))
                    extra_bits = (
                        min(n_changes, 1) if token == word.upper() else n_changes
                    )
                    yield Segment(
                        "word", start, end, math.log2(self._ranks[word]) + extra_bits
                    )

    def _repeats(self, value: str, start: int) -> Iterator[Segment]:
        """Yield repeat matches, only where the repetition begins at ``start``.

        The cost is that of the repeated unit plus log2 of the repeat count.
        """
        for size in range(1, min(_MAX_SEGMENT_CHARS, (len(value) - start) // 2) + 1):
            unit = value[start : start + size]
            if not value.startswith(unit, start + size):
                continue
            starts_earlier = start > 0 and value[start - 1] == unit[-1]
            if starts_earlier or (unit + unit).find(unit, 1) < size:
                continue
            unit_bits, count = self.cheapest(unit)[0], 1
            while value.startswith(unit, start + count * size):
                count += 1
                yield Segment(
                    "repeat", start, start + count * size, unit_bits + math.log2(count)
                )


def brute_force_bits(value: str) -> float:
    """Return the brute-force cost per character, given the character classes ``value`` uses."""
    chars = set(value)
    size = sum(
        len(alphabet) for alphabet in _ALPHABETS if not chars.isdisjoint(alphabet)
    )
    return math.log2(
        max(size + _OTHER_ALPHABET_SIZE * bool(chars.difference(*_ALPHABETS)), 1)
    )


def _find_dates(value: str, start: int) -> Iterator[Segment]:
    for pattern, bits in _DATE_PATTERNS if value[start].isdigit() else ():
        if date_match := pattern.match(value, start):
            yield Segment("date", start, date_match.end(), bits)


def _find_keyboard_walks(value: str, start: int) -> Iterator[Segment]:
    """Yield keyboard walks, scored by first key, length, direction changes and shift changes."""
    bits = math.log2(len(_KEY_POSITIONS))
    direction = None
    for end in range(start + 2, min(start + _MAX_SEGMENT_CHARS, len(value)) + 1):
        prev = _KEY_POSITIONS.get(value[end - 2])
        key = _KEY_POSITIONS.get(value[end - 1])
        step = (key[0] - prev[0], key[1] - prev[1]) if prev and key else None
        if step not in _ADJACENT_KEY_OFFSETS:
            return
        bits += math.log2(len(_ADJACENT_KEY_OFFSETS)) * (step != direction) + (
            key[2] != prev[2]
        )
        direction = step
        if end - start >= 3:
            yield Segment("walk", start, end, bits + math.log2(end - start))
