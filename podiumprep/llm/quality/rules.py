"""Rejecting documents whose statistics are far from those of their language and source."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, log, sqrt, try_divide, when

from podiumprep.llm.documents import exclude_documents
from podiumprep.llm.execution import stored
from podiumprep.llm.quality.mcd import McdEstimator, chi_square_quantile
from podiumprep.llm.quality.statistics import compute_text_statistics

_GROUP_COLUMNS = ("lang", "source")

# The coordinates: a ratio of two counts, a transform that evens out its variance, and the
# difference after that transform which ordinary prose shows without being any worse for it.
_FEATURE_SPECS = (
    ("word_chars", "n_words", log, 0.10),
    ("n_symbols", "word_chars", sqrt, 0.04),
    ("n_capitals", "word_chars", sqrt, 0.08),
    ("n_non_letters", "word_chars", sqrt, 0.10),
    ("n_dup_lines", "n_lines", sqrt, 0.15),
    ("n_repeat_words", "n_words", sqrt, 0.15),
)


@dataclass(frozen=True)
class QualityRules:
    """The limits that a document must keep.

    It needs ``min_words`` words, at most ``max_repeat_percent`` of them in repeated runs. Its
    distance must then be one that the share ``coverage`` of normally distributed documents keep.
    ``support`` is the share of each language and source that is trusted to be ordinary.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    coverage: float = 0.999999
    support: float = 0.75


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Judge every document, by built-in functions only.

    Returns one row per input row: its ``KEY``, ``doc_id``, ``lang``, ``source``, the counts of
    ``text_statistics``, ``base_failed`` (it breaks a fixed limit), ``distance`` (the robust
    Mahalanobis distance among the others of its language and source, else null) and ``kept``.

    Null and empty texts have zero counts and fail. A null language or source is a group of its
    own. Groups of a few documents have no outliers. Repeated rows each count toward the estimates
    and get the same verdict. Length alone is never held against a text.
    """
    counts = stored(
        compute_text_statistics(docs, "doc_id", *_GROUP_COLUMNS), "quality-statistics"
    )
    n_words = col("n_words")
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < max(rules.min_words, 1)) | too_repetitive
    points = counts.withColumn("vector", when(~base_failed, _build_feature_vector()))

    mcd = McdEstimator(_GROUP_COLUMNS, len(_FEATURE_SPECS), rules.support)
    limit = chi_square_quantile(rules.coverage, len(_FEATURE_SPECS))
    return mcd.with_distance(points, mcd.fit(points.filter(~base_failed))).select(
        *counts.columns,
        base_failed.alias("base_failed"),
        sqrt("distance").alias("distance"),
        (~base_failed & (col("distance") <= limit)).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows of the documents that ``assess_quality`` never rejects, with all their columns."""
    return exclude_documents(docs, assess_quality(docs, rules).filter(~col("kept")))


def _build_feature_vector() -> Column:
    return array(
        *(
            scale(try_divide(part, whole)) / unit
            for part, whole, scale, unit in _FEATURE_SPECS
        )
    )
