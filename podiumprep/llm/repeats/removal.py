"""Find and remove duplicate text windows across a corpus.

A corpus is too large for a single index, so text is partitioned across many small indexes such that
identical windows are always co-located:

1. Compute every window's anchor. A window whose anchor occurs only once cannot be a duplicate.
2. Route all other windows to their anchor's bucket (the ``home`` column), which is one of the text
   blocks containing that anchor. Copies of a passage share buckets, so they are shuffled as long
   segments and form highly repetitive text.
3. Index the segments of several buckets together as a shard, and mark long matches.

An anchor with too many occurrences for one index is a hot key. Its segments are deduplicated, and
the first copy of each is routed again with the whole window as the anchor, which spreads out the
skew. Hashes are used only for routing; every match is based on a byte comparison.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    lit,
    octet_length,
    sequence,
    shiftright,
    sort_array,
    struct,
    substr,
    substring,
    when,
    xxhash64,
    zip_with,
)

from podiumprep.llm.documents import (
    DOC_KEY,
    select_with_key,
    text_bytes,
    join_by_doc_key,
)
from podiumprep.llm.execution import rows_of, stored, using
from podiumprep.llm.repeats.anchors import split_by_anchor
from podiumprep.llm.repeats.run_length_index import RunLengthIndex

_POSITION_KEY = (*DOC_KEY, "start")
_SPANS_SCHEMA = "array<struct<start:bigint,end:bigint>>"
_WINDOWS_PER_PASSAGE = 1 << 15
_BUCKET_BYTES = 2048
_SHARD_BYTES = 1 << 17
_NO_POSITION = np.iinfo(np.int64).max


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, max_anchor_count: int = 128
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also starts earlier.

    Earlier means in an earlier document or at a lower offset in the same one. Occurrences may
    overlap but never span documents. Adds ``removed_spans``, the maximal removed byte ranges of
    the UTF-8 text (end-exclusive), and ``kept_bytes``, the remainder. A span boundary can fall
    inside a multi-byte character.

    Null, empty and shorter texts are unchanged, and duplicate rows do not match each other. The
    package's conventions for ids and extra columns apply. ``max_anchor_count`` caps the occurrences
    of one anchor sent to an index. It bounds task memory and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    passages = _split_into_passages(docs, min_bytes)
    bucketed_dfs = []
    duplicate_dfs = []
    for anchor_bytes in (max(min_bytes // 3 - 1, 1), min_bytes):
        segments = stored(
            _assign_buckets(passages, min_bytes, anchor_bytes, max_anchor_count),
            "repeat-pieces",
        )
        bucketed_dfs.append(segments.filter(col("home").isNotNull()))
        passages, duplicates_df = _dedupe_pieces(segments.filter(col("home").isNull()))
        duplicate_dfs.append(duplicates_df)
        if passages.isEmpty():
            break
    matches_df = stored(
        _find_repeated_ranges(reduce(DataFrame.union, bucketed_dfs), min_bytes),
        "repeat-matches",
    )
    ranges_df = reduce(DataFrame.union, duplicate_dfs, matches_df)
    return join_by_doc_key(docs, _merge_spans(ranges_df, DOC_KEY), _remove_spans)


def _split_into_passages(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Split texts into bounded-size passages that overlap so each window is in exactly one."""
    starts = sequence(
        lit(0), octet_length("data") - min_bytes, lit(_WINDOWS_PER_PASSAGE)
    )
    passage = substring("data", col("start") + 1, _WINDOWS_PER_PASSAGE + min_bytes - 1)
    return (
        select_with_key(docs, text_bytes().alias("data"))
        .withColumn("start", explode(when(octet_length("data") >= min_bytes, starts)))
        .withColumn("data", passage)
    )


def _assign_buckets(
    passages: DataFrame, min_bytes: int, anchor_bytes: int, max_anchor_count: int
) -> DataFrame:
    """Return candidate duplicate segments with their ``home`` bucket, null for hot anchors."""
    # Hash collisions are harmless: they only split passages into more segments than necessary.
    passages = passages.withColumn("passage", shiftright(xxhash64(*_POSITION_KEY), 1))
    anchors_df = stored(
        split_by_anchor(passages, min_bytes, anchor_bytes), "repeat-anchors"
    )
    block = col("passage") + floor(col("start") / _BUCKET_BYTES)
    buckets_df = (
        anchors_df.groupBy("anchor")
        .agg(count("*").alias("uses"), F.min(block).alias("block"))
        .filter(col("uses") > 1)
        .select(
            "anchor", when(col("uses") <= max_anchor_count, col("block")).alias("home")
        )
    )
    # Materializing both sides of the join lets Spark split the skewed partition of a hot anchor.
    candidates_df = anchors_df.join(
        stored(buckets_df, "repeat-homes").hint("shuffle_hash"), "anchor"
    ).select(
        "passage",
        "home",
        when(col("home").isNull(), col("start")).alias("kept_apart"),
        "start",
        (col("start") + col("windows")).alias("end"),
    )
    spans_df = stored(
        _merge_spans(candidates_df, ["passage"], ["home", "kept_apart"]), "repeat-spans"
    )
    span = col("span")
    return (
        passages.join(spans_df.hint("shuffle_hash"), "passage")
        .withColumn("span", explode("spans"))
        .select(
            *DOC_KEY,
            span.home.alias("home"),
            (col("start") + span.start).alias("start"),
            substr("data", span.start + 1, span.end - span.start + min_bytes - 1).alias(
                "data"
            ),
        )
    )


def _dedupe_pieces(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each distinct segment, and the byte ranges of duplicates."""
    position = struct(*_POSITION_KEY)
    first_df = stored(
        segments.groupBy("data").agg(F.min(position).alias("first")), "repeat-firsts"
    )
    duplicates_df = segments.join(first_df, "data").filter(position != col("first"))
    end = col("start") + octet_length("data")
    return first_df.select("first.*", "data"), duplicates_df.select(
        *_POSITION_KEY, end.alias("end")
    )


def _find_repeated_ranges(segments: DataFrame, min_bytes: int) -> DataFrame:
    """Return the byte ranges of windows that also occur earlier, in the same or another segment."""

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _pack_shards(rows_of(batches)):
            yield _find_shard_repeats(shard, min_bytes)

    return (
        segments.select("home", *_POSITION_KEY, "data")
        .repartition("home")
        .sortWithinPartitions("home")
        .mapInArrow(find_repeats, "doc_rank long, text_hash long, start long, end long")
    )


def _pack_shards(segments: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Pack whole buckets of segments into shards large enough to be worth indexing."""
    shard, shard_bytes = [], 0
    for _, bucket in groupby(segments, itemgetter(0)):
        for segment in bucket:
            shard.append(segment[1:])
            shard_bytes += len(segment[-1])
        if shard_bytes >= _SHARD_BYTES:
            yield shard
            shard, shard_bytes = [], 0
    if shard:
        yield shard


def _find_shard_repeats(segments: list[tuple], min_bytes: int) -> pa.RecordBatch:
    """Index the concatenated segments and return the byte ranges covered by duplicate windows."""
    *columns, texts = zip(*sorted(segments))
    ranks, hashes, starts = map(np.array, columns)
    sizes = np.array([len(text) for text in texts])
    segment_ids = np.repeat(np.arange(len(texts)), sizes)
    offsets = np.arange(len(segment_ids)) - (np.cumsum(sizes) - sizes)[segment_ids]
    is_window = offsets + min_bytes <= sizes[segment_ids]

    doc_indices = np.cumsum(
        np.r_[False, (ranks[1:] != ranks[:-1]) | (hashes[1:] != hashes[:-1])]
    )
    order_keys = np.where(
        is_window, ((doc_indices << 32) + starts)[segment_ids] + offsets, _NO_POSITION
    )
    is_repeat = RunLengthIndex.of(b"".join(texts)).repeats(min_bytes, order_keys)

    repeat_positions = np.flatnonzero(is_repeat & is_window)
    is_boundary = np.ones(len(repeat_positions) + 1, bool)
    is_boundary[1:-1] = np.diff(order_keys[repeat_positions]) != 1
    first = repeat_positions[is_boundary[:-1]]
    last = repeat_positions[is_boundary[1:]]
    return pa.record_batch(
        {
            "doc_rank": ranks[segment_ids[first]],
            "text_hash": hashes[segment_ids[first]],
            "start": starts[segment_ids[first]] + offsets[first],
            "end": starts[segment_ids[last]] + offsets[last] + min_bytes,
        }
    )


def _merge_spans(
    ranges_df: DataFrame, keys: Iterable[str], subkeys: Iterable[str] = ()
) -> DataFrame:
    """Merge overlapping or adjacent ranges with equal ``subkeys`` into sorted ``spans`` per key."""
    window = Window.partitionBy(*keys, *subkeys).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    span_id = count_if("after_gap").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        ranges_df.repartition(*keys)
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("span", span_id)
        .groupBy(*keys, *subkeys, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct("start", "end", *subkeys))).alias("spans"))
    )


def _remove_spans(found: Column) -> dict[str, Column]:
    spans = coalesce(found.spans, array().cast(_SPANS_SCHEMA))

    def slice_between_spans(data: Column) -> Column:
        return zip_with(
            array_prepend(spans.end, 0),
            array_append(spans.start, octet_length(data).cast("long")),
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )

    kept_bytes = array_join(using(text_bytes(), slice_between_spans), "").cast("binary")
    return {"removed_spans": spans, "kept_bytes": kept_bytes}
