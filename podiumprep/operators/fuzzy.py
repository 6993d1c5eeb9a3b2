"""Fuzzy matching by edit distance, without a cross join of texts and candidates.

If a candidate is split into k + 1 segments, k edits must leave one segment intact and near its
original position (Li et al., "Pass-Join", 2011). Joining on those segments finds every match within
distance k, and the distance is computed only for the joined pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    lower,
    sequence,
    struct,
    substring,
    trim,
    when,
)

from podiumprep.operators.joins import join_lookup
from podiumprep.operators.sizing import materialize

_SEGMENT_JOIN_KEY = ("_length", "_piece", "_piece_text")


def find_nearest_match(
    texts_df: DataFrame, candidates_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return each distinct text with its nearest candidate as ``suggestion``, and its ``distance``.

    Both inputs must have a single column. Matching ignores case and leading or trailing spaces, and
    ties go to the candidate that sorts first. Both output columns are null if no candidate is
    within ``max_distance``.
    """
    (text_col,) = texts_df.columns
    segments_df = (
        _normalize_for_matching(candidates_df.toDF("suggestion"), "_candidate")
        .withColumn("_length", length("_candidate"))
        .withColumn("_piece", explode(sequence(lit(0), lit(max_distance))))
        .withColumn(
            "_piece_text", _extract_segment(col("_candidate"), lit(0), max_distance)
        )
    )
    pairs_df = join_lookup(
        _generate_probes(_normalize_for_matching(texts_df, "_text"), max_distance),
        materialize(segments_df),
        _SEGMENT_JOIN_KEY,
    ).withColumn("distance", levenshtein("_text", "_candidate", max_distance))

    is_match = col("suggestion").isNotNull() & (col("distance") >= 0)
    is_first_probe = (col("_surplus") == 0) & (col("_piece") == 0)
    best_match = F.min(when(is_match, struct("distance", "suggestion")))
    return (
        pairs_df.filter(is_match | is_first_probe)
        .groupBy(text_col)
        .agg(
            best_match["suggestion"].alias("suggestion"),
            best_match["distance"].alias("distance"),
        )
    )


def _normalize_for_matching(df: DataFrame, output_col: str) -> DataFrame:
    return df.dropna().distinct().withColumn(output_col, lower(trim(df.columns[0])))


def _generate_probes(texts_df: DataFrame, max_distance: int) -> DataFrame:
    """Generate every substring of a text that could be the intact segment of a matching candidate.

    Segment i (0-based) only needs to be probed at positions with at most i edits before it and at
    most k - i edits after it.
    """
    k = lit(max_distance)
    segment = col("_piece")
    length_diff = col("_surplus")
    shifts = sequence(
        greatest(-segment, length_diff - (k - segment)),
        least(segment, length_diff + (k - segment)),
    )
    return (
        texts_df.withColumn("_surplus", explode(sequence(-k, k)))
        .withColumn("_length", length("_text") - length_diff)
        .withColumn("_piece", explode(sequence(lit(0), k)))
        .withColumn("_shift", explode(shifts))
        .withColumn(
            "_piece_text", _extract_segment(col("_text"), col("_shift"), max_distance)
        )
    )


def _extract_segment(text: Column, shift: Column, max_distance: int) -> Column:
    """Extract segment ``_piece`` of ``text``, offset by ``shift``, for a candidate ``_length``."""

    def get_segment_start(segment: Column) -> Column:
        return floor(segment * col("_length") / (max_distance + 1)).cast("int")

    start = get_segment_start(col("_piece"))
    end = get_segment_start(col("_piece") + 1)
    return substring(text, start + shift + 1, end - start)
