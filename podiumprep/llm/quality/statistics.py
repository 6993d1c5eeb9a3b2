"""Counts that describe a text, computed within its row by built-in functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_remove,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from podiumprep.llm.documents import DOC_KEY, select_with_key, text_bytes

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_WINDOW_WORDS = 5


def compute_text_statistics(docs: DataFrame, *carried: str) -> DataFrame:
    """The ``KEY`` and the ``carried`` columns of each row, with these counts of its text.

    - ``n_words``: runs of anything but ASCII white space; ``word_chars``: their code points.
    - ``n_symbols``, ``n_capitals``, ``n_non_letters``: characters of ``#*$%&|<>``, capital
      letters, and characters in words that are no letters.
    - ``n_lines``: lines with a word; ``n_dup_lines``: those equal to an earlier one.
    - ``n_repeat_words``: words in runs of five that occur more than once, the first included.
    """
    words = col("words")
    lines = col("lines")
    joined = col("joined")
    counts = {
        "n_words": size(words),
        "word_chars": length(joined),
        "n_symbols": _count_characters(joined, r"[#*$%&|<>]"),
        "n_capitals": _count_characters(joined, r"\p{Lu}"),
        "n_non_letters": _count_characters(joined, r"[^\p{L}\p{M}]"),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_covered_words(col("repeat_starts")),
    }
    has_word = f"[^{_WHITESPACE_CHARS}]"
    # Each array is a column of its own, or it would be rebuilt for every element that looks at it.
    return (
        select_with_key(docs, *carried, text_bytes().cast("string").alias("text"))
        .withColumn("words", array_remove(split("text", f"[{_WHITESPACE_CHARS}]"), ""))
        .withColumn(
            "lines", F.filter(split("text", "\n"), lambda line: line.rlike(has_word))
        )
        .withColumn("joined", array_join(words, ""))
        .withColumn("windows", _word_ngrams(words))
        .withColumn("sorted_windows", _sort_if_has_duplicates(col("windows")))
        .withColumn("repeat_starts", _find_repeat_starts(col("sorted_windows")))
        .select(
            *DOC_KEY,
            *carried,
            *(count.cast("long").alias(name) for name, count in counts.items()),
        )
    )


def _count_characters(text: Column, character_class: str) -> Column:
    return length(text) - length(regexp_replace(text, f"{character_class}+", ""))


def _word_ngrams(words: Column) -> Column:
    firsts = F.slice(words, 1, greatest(size(words) - _WINDOW_WORDS + 1, lit(0)))
    return transform(
        firsts,
        lambda word, at: concat_ws(
            " ", word, *(words[at + n] for n in range(1, _WINDOW_WORDS))
        ),
    )


def _sort_if_has_duplicates(windows: Column) -> Column:
    """The windows with their starts, equal ones side by side. Most texts need no sort: null."""
    numbered = transform(
        windows, lambda text, at: struct(text.alias("text"), at.alias("at"))
    )
    return when(size(array_distinct(windows)) < size(windows), sort_array(numbered))


def _find_repeat_starts(windows: Column) -> Column:
    def has_twin(window: Column, index: Column) -> Column:
        return window.text.isin(
            get(windows, index - 1).text, get(windows, index + 1).text
        )

    return sort_array(F.filter(windows, has_twin).at)


def _count_covered_words(starts: Column) -> Column:
    """Each window adds the words up to the next one's start, or all its own."""
    added = transform(
        starts,
        lambda start, index: least(get(starts, index + 1) - start, lit(_WINDOW_WORDS)),
    )
    return zeroifnull(aggregate(added, lit(0), lambda total, count: total + count))
