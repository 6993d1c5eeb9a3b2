"""Incremental cross-document line deduplication, backed by leveled runs of line hashes.

Each batch is merge-joined with the runs of all earlier batches to find its common lines, is
anti-joined with those lines, and appends its own run to the index.
"""

from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import chain

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_remove,
    array_union,
    coalesce,
    col,
    collect_list,
    explode_outer,
    inline,
    size,
    struct,
)

from podiumprep.llm.batches import commit_once
from podiumprep.llm.documents import (
    DOC_KEY,
    select_with_key,
    text_bytes,
    join_by_doc_key,
)
from podiumprep.llm.execution import batched, stored
from podiumprep.llm.line_runs import LINE_OCCURRENCE_COLUMNS, LineRuns
from podiumprep.session import new_scratch_path, temporary_settings
from podiumprep.sources.commits import Commit, CommitLog

_LINES_PER_BUCKET = 500_000


@dataclass(frozen=True)
class LineDedupConfig:
    """Thresholds that determine which lines are removed as duplicates.

    Texts are split on line feeds. Each line is normalized by stripping ASCII whitespace and
    lowercasing A-Z. A normalized line of at least ``min_chars`` code points that occurs in
    ``min_docs`` or more documents is *common*, and is kept only in the last of those documents.
    """

    min_chars: int = 40
    min_docs: int = 5

    def hashes(self, text: bytes) -> list[bytes]:
        """Return the distinct 128-bit hashes of the normalized lines that meet ``min_chars``."""
        return sorted(set(map(self._hash, text.split(b"\n"))) - {None})

    def holdings(self, docs: DataFrame) -> DataFrame:
        """Return line occurrences: one row per distinct ``line`` hash and ``DOC_KEY``."""
        line_hashes = batched(self.hashes, "array<binary>")(text_bytes())
        # Compute the document key before exploding, or the full text is rehashed for every line.
        # An inner explode would make Spark call the Python UDF again to filter out empty arrays.
        hashed_docs = select_with_key(docs, line_hashes.alias("lines"))
        return hashed_docs.select(
            explode_outer("lines").alias("line"), *DOC_KEY
        ).dropna(subset="line")

    def rewrite(
        self, text: bytes, retained_hashes: list[bytes] | None
    ) -> tuple[bytes | None, int, int]:
        """Remove lines that meet ``min_chars`` and whose hash is not in ``retained_hashes``.

        Returns the new text (null if unchanged), the original line count and the dropped count.
        """
        allowed_hashes = {None, *(retained_hashes or ())}
        lines = text.split(b"\n")
        retained_lines = [line for line in lines if self._hash(line) in allowed_hashes]
        n_dropped = len(lines) - len(retained_lines)
        return b"\n".join(retained_lines) if n_dropped else None, len(lines), n_dropped

    def _hash(self, line: bytes) -> bytes | None:
        normalized = line.strip().lower()
        meets_min_chars = len(normalized.decode(errors="replace")) >= self.min_chars
        return xxhash.xxh3_128_digest(normalized) if meets_min_chars else None


@dataclass(frozen=True)
class BatchDecisions:
    """Deduplication results for one batch, as rows of a ``line`` hash and a ``DOC_KEY``.

    ``admitted`` holds the lines to keep from this batch. ``revoked`` holds lines from earlier
    batches that must now be removed, because they became common or a later document keeps them.
    """

    admitted: DataFrame
    revoked: DataFrame


class LineIndex:
    """Persistent index of the line hashes of all batches. Supports one writer at a time.

    Each batch adds a run to the lowest level. A level that reaches ``fan_out`` runs is compacted
    into one run on the next level, so the run count grows logarithmically. The first batch fixes
    both the rule and the bucket count, which is taken from ``spark.sql.shuffle.partitions``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: LineDedupConfig = LineDedupConfig(),
        fan_out: int = 3,
    ):
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2")
        self._spark = spark
        self._log = CommitLog(spark, folder)
        self._rule = rule
        self._fan_out = fan_out

    def add(self, batch: DataFrame, batch_number: int) -> BatchDecisions:
        """Deduplicate a batch against the index and add its run. Replays are idempotent."""
        return self._add(
            lambda: stored(self._rule.holdings(batch), "lines"), batch_number
        )

    def add_holdings(self, occurrences: DataFrame, batch_number: int) -> BatchDecisions:
        """Like ``add``, but takes the already materialized ``LineDedupConfig.holdings`` output."""
        return self._add(lambda: occurrences, batch_number)

    def clean(self, docs: DataFrame, *decisions: BatchDecisions) -> DataFrame:
        """Rewrite indexed documents using the decisions of their own and any later batches.

        Replaces ``text``, and adds ``n_lines`` (before dropping) and ``n_dropped``.
        """
        admitted = reduce(DataFrame.union, (batch.admitted for batch in decisions))
        revoked = reduce(DataFrame.union, (batch.revoked for batch in decisions))
        retained_lines = (
            admitted.join(revoked, list(LINE_OCCURRENCE_COLUMNS), "anti")
            .groupBy(*DOC_KEY)
            .agg(collect_list("line").alias("lines"))
        )
        rewrite_udf = batched(
            self._rule.rewrite, "struct<text:binary,lines:bigint,dropped:bigint>"
        )

        def build_output_columns(matched: Column) -> dict[str, Column]:
            rewritten = rewrite_udf(text_bytes(), matched.lines)
            text = coalesce(rewritten.text.cast("string"), "text")
            return {
                "text": text,
                "n_lines": rewritten.lines,
                "n_dropped": rewritten.dropped,
            }

        return join_by_doc_key(
            docs, retained_lines.hint("shuffle_hash"), build_output_columns
        )

    def levels(self) -> list[list[str]]:
        """Return the active run names by level, lowest first. Other runs are safe to delete."""
        latest_commit = self._log.latest()
        return latest_commit.notes["levels"] if latest_commit else []

    def _add(
        self, get_occurrences: Callable[[], DataFrame], batch_number: int
    ) -> BatchDecisions:
        commit = commit_once(
            self._log, batch_number, partial(self._commit, get_occurrences)
        )
        return BatchDecisions(
            self._log.read("admitted", commit), self._log.read("revoked", commit)
        )

    def _commit(
        self, get_occurrences: Callable[[], DataFrame], previous_commit: Commit | None
    ) -> Commit:
        num_buckets = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        initial_state = {
            "rule": asdict(self._rule),
            "buckets": num_buckets,
            "levels": [],
        }
        state = previous_commit.notes if previous_commit else initial_state
        if state["rule"] != initial_state["rule"]:
            raise ValueError(
                f"{self._log.folder} was built with the rule {state['rule']}"
            )
        folder = f"{self._log.folder}/runs"
        runs = LineRuns(self._spark, folder, state["buckets"], self._rule.min_docs)

        occurrences = get_occurrences()
        batch_run_name = runs.write(runs.run_of(occurrences))
        all_doc_keys = array_union("holders", "earlier")
        common_lines = stored(
            runs.with_earlier_holders(
                batch_run_name, chain.from_iterable(state["levels"])
            )
            .filter(size(all_doc_keys) >= self._rule.min_docs)
            .select(
                col("line").alias("common"),
                array_max(all_doc_keys).alias("keeper"),
                "earlier",
            ),
            "common-lines",
        )
        is_duplicate = (col("line") == col("common")) & (
            struct(*DOC_KEY) != col("keeper")
        )
        revoked_doc_keys = inline(array_remove("earlier", col("keeper")))
        tables = {
            "admitted": occurrences.join(
                common_lines.hint("merge"), is_duplicate, "anti"
            ),
            "revoked": common_lines.select(
                col("common").alias("line"), revoked_doc_keys
            ),
        }
        levels = self._compacted(runs, state["levels"], batch_run_name)
        return self._log.commit(tables, **(state | {"levels": levels}))

    def _compacted(
        self, runs: LineRuns, levels: list[list[str]], name: str
    ) -> list[list[str]]:
        """Add a run to the lowest level, compact any full levels, and return the new levels."""
        lowest_level, *higher_levels = levels or [[]]
        if len(lowest_level) + 1 < self._fan_out:
            return [[*lowest_level, name], *higher_levels]
        merged_run_name = runs.write(runs.merged([*lowest_level, name]))
        return [[], *self._compacted(runs, higher_levels, merged_run_name)]


def dedupe_lines(
    docs: DataFrame, rule: LineDedupConfig = LineDedupConfig(), batches: int = 4
) -> DataFrame:
    """Deduplicate lines across a table, using a new ``LineIndex`` and batches of ascending ids.

    Replaces ``text``, and adds ``n_lines`` and ``n_dropped``. The result does not depend on the
    number of batches. A null or empty text counts as one empty line and is left unchanged.
    Duplicate rows count as one document and get the same output; documents without an id sort last.
    """
    spark = docs.sparkSession
    index = LineIndex(spark, new_scratch_path(spark, "line-index"), rule)
    boundaries = docs.approxQuantile(
        "doc_id", [i / batches for i in range(batches)], 0.01
    )[1:]
    occurrences = stored(rule.holdings(docs), "lines")
    # Each bucket costs a task and a file in every step, so scale the bucket count with the hash
    # count. The session's shuffle partitions are sized for the texts, which are much larger.
    num_buckets = max(
        occurrences.count() // _LINES_PER_BUCKET, spark.sparkContext.defaultParallelism
    )
    remaining = occurrences
    decisions = []
    doc_rank = col("doc_rank")
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": str(num_buckets)}):
        for boundary in map(int, boundaries):
            decisions.append(
                index.add_holdings(
                    remaining.filter(doc_rank <= boundary), len(decisions) + 1
                )
            )
            remaining = occurrences.filter(doc_rank > boundary)
        decisions.append(index.add_holdings(remaining, len(decisions) + 1))
    return index.clean(docs, *decisions)
