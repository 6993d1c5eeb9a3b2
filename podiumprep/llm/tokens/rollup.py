"""Incremental aggregation of token counts over a changing corpus.

All measures are additive, so each change is a delta: a row of signed counts. A batch of deltas is
aggregated and merged into the stored totals, at a cost independent of the corpus size.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, octet_length, zeroifnull

from podiumprep.functions.columns import explode_records
from podiumprep.llm.batches import commit_once
from podiumprep.llm.documents import text_bytes
from podiumprep.llm.execution import batched, stored
from podiumprep.llm.tokens.tokenizer import Tokenizer
from podiumprep.sources.commits import Commit, CommitLog

GROUP_COLUMNS = ("source", "lang", "tokenizer")
MEASURE_COLUMNS = ("n_docs", "n_bytes", "n_tokens")


def count_tokens(docs: DataFrame, tokenizers: Sequence[Tokenizer]) -> DataFrame:
    """Return ``doc_id``, ``GROUP_COLUMNS`` and ``MEASURE_COLUMNS`` for each row and tokenizer.

    A null or empty text counts as a document with zero tokens. Rows are not deduplicated.
    """
    counts = explode_records(
        {
            "tokenizer": tokenizer.version,
            "n_tokens": batched(tokenizer.count, "bigint")(text_bytes()),
        }
        for tokenizer in tokenizers
    )
    return docs.select(
        "doc_id",
        "source",
        "lang",
        lit(1).cast("long").alias("n_docs"),
        octet_length(text_bytes()).cast("long").alias("n_bytes"),
        counts,
    ).select("doc_id", *GROUP_COLUMNS, *MEASURE_COLUMNS)


def inserted(counts: DataFrame) -> DataFrame:
    """Return positive deltas for inserted documents."""
    return counts.select(*GROUP_COLUMNS, *MEASURE_COLUMNS)


def deleted(counts: DataFrame) -> DataFrame:
    """Return negative deltas for deleted documents."""
    return counts.select(
        *GROUP_COLUMNS, *((-col(name)).alias(name) for name in MEASURE_COLUMNS)
    )


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas for documents whose text, source, language or tokenizer changed."""
    return deleted(before).union(inserted(after))


class TokenRollup:
    """Totals per source, language and tokenizer version, stored in a single-writer directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self._log = CommitLog(spark, folder)

    def apply(self, deltas: DataFrame, batch_number: int) -> None:
        """Apply a batch of deltas atomically and idempotently. ``batch_number`` starts at 1.

        A null source or language forms its own group, and a null measure is treated as zero. Groups
        whose totals reach zero are dropped. A batch that deletes more than was inserted is rejected.
        """
        commit_once(self._log, batch_number, partial(self._commit, deltas))

    def totals(self, batch_number: int | None = None) -> DataFrame:
        """Return the totals as of the given batch, or the latest batch by default."""
        commit = (
            self._log.require_latest()
            if batch_number is None
            else self._log.get(batch_number)
        )
        return self._log.read("totals", commit)

    def _commit(self, deltas: DataFrame, previous: Commit | None) -> Commit:
        rows = inserted(deltas)
        if previous:
            rows = rows.union(self._log.read("totals", previous))
        sums = rows.groupBy(*GROUP_COLUMNS).agg(
            *(zeroifnull(F.sum(m)).alias(m) for m in MEASURE_COLUMNS)
        )
        totals = stored(sums, "token-totals")
        is_nonempty = greatest(*MEASURE_COLUMNS) > 0
        is_invalid = (least(*MEASURE_COLUMNS) < 0) | (
            is_nonempty & (col("n_docs") == 0)
        )
        if group := totals.filter(is_invalid).first():
            raise ValueError(
                f"The batch deletes counts that were never inserted: {group}"
            )
        return self._log.commit({"totals": totals.filter(is_nonempty)})
