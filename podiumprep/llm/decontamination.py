"""Benchmark contamination detection using an Aho-Corasick automaton.

Questions, answers and documents are normalized the same way: A-Z is lowercased, and a word is a
sequence of ASCII letters, digits and non-ASCII characters. The automaton contains every word n-gram
in the benchmark, so a single pass over a document finds all matches.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    size,
    xxhash64,
)

from podiumprep.llm.documents import (
    DOC_KEY,
    select_with_key,
    text_bytes,
    temp_column_name,
    join_by_doc_key,
)
from podiumprep.llm.execution import batched, stored

_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALISATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else 0x20 for byte in range(256)
).lower()
_HITS_SCHEMA = """struct<
    n_words:bigint,
    item_ids:array<string>,
    spans:array<struct<first_word:bigint,end_word:bigint,start:bigint,end:bigint>>
>"""


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for n-gram overlap detection.

    An n-gram is ``window_words`` consecutive words of a benchmark item, or the whole item if it is
    shorter. A document is contaminated if it has a match and matching n-grams cover at least
    ``min_percent`` of its words.

    ``max_states`` limits the automaton size, at about 60 bytes per state. A benchmark that needs
    more states is sharded by item and scanned in one pass per shard, with the same result. Only the
    hits are materialized between passes, never the texts.
    """

    window_words: int = 13
    min_percent: int = 5
    max_states: int = 4_000_000


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    overlap: OverlapConfig = OverlapConfig(),
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark's ``text_columns``.

    Adds ``n_words``, ``n_hit`` (words covered by matching n-grams), ``item_ids`` (sorted as
    strings), ``hit_spans`` (maximal spans of matched words, as word indices and code point offsets
    in the original text, end-exclusive) and ``contaminated``.

    Null and empty texts have no words, in both inputs. Rows with the same ``item_id`` form one
    item; an item with a null ID still matches but is omitted from ``item_ids``. An empty benchmark
    matches nothing. Each document row is evaluated on its own text, regardless of other columns.
    """
    scanned_df, hits_col = _scan_documents(docs, benchmark, text_columns, overlap)
    return scanned_df.withColumns(_contamination_columns(col(hits_col), overlap)).drop(
        hits_col
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    overlap: OverlapConfig = OverlapConfig(),
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, leaving the columns unchanged."""
    scanned_df, hits_col = _scan_documents(docs, benchmark, text_columns, overlap)
    return scanned_df.filter(
        ~_contamination_columns(col(hits_col), overlap)["contaminated"]
    ).drop(hits_col)


@dataclass(frozen=True)
class _BenchmarkScanner:
    """Scans texts for the n-grams of one benchmark shard. Each task builds the automaton once."""

    items: list[tuple[str | None, bytes]]
    window_words: int

    def scan(
        self, text: bytes, prior_hits: list[dict] | None
    ) -> tuple[int, list[str], list[tuple]]:
        """Return the hits in a text, merged with ``prior_hits`` from other benchmark shards."""
        words, prior_hits = _words(text), prior_hits or []
        item_ids = {item_id for hits in prior_hits for item_id in hits["item_ids"]}
        spans = [
            (span["first_word"], span["end_word"])
            for hits in prior_hits
            for span in hits["spans"]
        ]
        padded_text = _join_padded(words)
        prev_match_end = 0
        end_word = 0
        for match_end, (ngram_size, matched_ids) in (
            self._automaton.iter(padded_text) if len(self._automaton) else ()
        ):
            end_word += padded_text.count(" ", prev_match_end, match_end)
            prev_match_end = match_end
            spans.append((end_word - ngram_size, end_word))
            item_ids |= matched_ids
        return (
            len(words),
            sorted(item_ids),
            _add_text_offsets(_merged(spans), text) if spans else [],
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        item_ids_by_ngram = defaultdict(set)
        for item_id, text in self.items:
            words = _words(text)
            ngram_size = min(len(words), self.window_words)
            for start in range(len(words) - ngram_size + 1 if words else 0):
                item_ids_by_ngram[_join_padded(words[start : start + ngram_size])].add(
                    item_id
                )
        automaton = ahocorasick.Automaton()
        for ngram, item_ids in item_ids_by_ngram.items():
            automaton.add_word(ngram, (ngram.count(" ") - 1, item_ids - {None}))
        automaton.make_automaton()
        return automaton


def _scan_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str],
    overlap: OverlapConfig,
) -> tuple[DataFrame, str]:
    """Return the documents with a temporary column of benchmark hits, and that column's name."""
    texts = array(*(col(name).cast("string").cast("binary") for name in text_columns))
    items_df = benchmark.select(
        col("item_id").cast("string"), explode(texts).alias("data")
    )
    items_df = items_df.filter(col("data").isNotNull())
    # Each byte of an item is in at most window_words n-grams and adds at most one state for each.
    estimated_states = overlap.window_words * (
        items_df.agg(F.sum(octet_length("data"))).first()[0] or 0
    )
    n_shards = max(math.ceil(estimated_states / overlap.max_states), 1)

    def scan_shard(shard: int, prior_hits: Column) -> Column:
        shard_df = items_df.filter(
            pmod(xxhash64("item_id", "data"), lit(n_shards)) == shard
        )
        items = [
            (item_id, bytes(data)) for item_id, data in shard_df.distinct().collect()
        ]
        return batched(
            _BenchmarkScanner(items, overlap.window_words).scan, _HITS_SCHEMA
        )(text_bytes(), prior_hits)

    hits_col, prior_hits = temp_column_name(), lit(None).cast(f"array<{_HITS_SCHEMA}>")
    if shard_hit_dfs := [
        _materialize_hits(docs, scan_shard(shard, prior_hits))
        for shard in range(1, n_shards)
    ]:
        grouped_hits = reduce(DataFrame.union, shard_hit_dfs).groupBy(*DOC_KEY)
        hits_df = grouped_hits.agg(collect_set("hits").alias("hits"))
        docs, prior_hits = join_by_doc_key(
            docs, hits_df, lambda row: {hits_col: row.hits}
        ), col(hits_col)
    return docs.withColumn(hits_col, scan_shard(0, prior_hits)), hits_col


def _materialize_hits(docs: DataFrame, hits: Column) -> DataFrame:
    """Materialize the ``DOC_KEY`` and ``hits`` of documents with at least one hit."""
    return stored(
        select_with_key(docs, hits.alias("hits")).filter(size("hits.spans") > 0),
        "benchmark-hits",
    )


def _contamination_columns(hits: Column, overlap: OverlapConfig) -> dict[str, Column]:
    n_hit = aggregate(
        hits.spans,
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return {
        "n_words": hits.n_words,
        "n_hit": n_hit,
        "item_ids": hits.item_ids,
        "hit_spans": hits.spans,
        "contaminated": (n_hit > 0)
        & (100 * n_hit >= overlap.min_percent * hits.n_words),
    }


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


def _join_padded(words: list[bytes]) -> str:
    """Join words with spaces and pad both ends, so that only whole words can match."""
    return f" {b' '.join(words).decode('latin-1')} "


def _merged(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _add_text_offsets(
    spans: list[list[int]], text: bytes
) -> list[tuple[int, int, int, int]]:
    """Extend each word span with its start and end code point offsets in the original text."""
    boundary_indices = {index for start, end in spans for index in (start, end - 1)}
    word_matches = enumerate(_WORD_PATTERN.finditer(text.decode(errors="replace")))
    offsets = {
        index: match.span()
        for index, match in word_matches
        if index in boundary_indices
    }
    return [
        (start, end, offsets[start][0], offsets[end - 1][1]) for start, end in spans
    ]
