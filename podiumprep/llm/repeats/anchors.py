"""Anchors (minimizers): short substrings used as shuffle keys to co-locate identical text windows.

A window's anchor is its fixed-length substring with the smallest hash, as in winnowing (Schleimer,
Wilkerson and Aiken, 2003). Identical windows have the same anchor, and adjacent windows usually
share one, so a single row can represent a whole range of windows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from podiumprep.llm.execution import rows_of
from podiumprep.llm.repeats.run_length_index import WORD_BYTES, pack_uint64_words

_SCHEMA = "passage long, anchor long, start int, windows int"
_ROWS_PER_BATCH = 100_000
_POSITION_MASK = np.uint64(2**32 - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_by_anchor(
    passages: DataFrame, window_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Split the windows of each (``passage``, ``data``) row into ranges that share an ``anchor``.

    Each range has the ``start`` offset of its first window and its number of ``windows``. Every
    passage must contain at least one full window.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_rows = [], 0
        for passage, data in rows_of(batches):
            anchors, bounds = _find_anchor_ranges(data, window_bytes, anchor_bytes)
            buffer.append(
                (np.full(len(anchors), passage), anchors, bounds[:-1], np.diff(bounds))
            )
            n_rows += len(anchors)
            if n_rows >= _ROWS_PER_BATCH:
                yield _to_record_batch(buffer)
                buffer, n_rows = [], 0
        if buffer:
            yield _to_record_batch(buffer)

    return passages.select("passage", "data").mapInArrow(split_batches, _SCHEMA)


def _to_record_batch(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    columns = [np.concatenate(column) for column in zip(*parts)]
    return pa.record_batch(columns, names=["passage", "anchor", "start", "windows"])


def _find_anchor_ranges(
    data: bytes, window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each range's anchor hash and the window indices that delimit the ranges."""
    hashes = _rolling_hashes(data, anchor_bytes)
    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    for shift in _doubling_shifts(1, window_bytes - anchor_bytes + 1):
        minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
    is_boundary = np.ones(len(minimizers) + 1, bool)
    is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
    bounds = np.flatnonzero(is_boundary).astype(np.int32)
    return hashes[minimizers[bounds[:-1]] & _POSITION_MASK].view(np.int64), bounds


def _rolling_hashes(data: bytes, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes, in order of position."""
    initial_length = min(length, WORD_BYTES)
    hashes = pack_uint64_words(data)[: len(data) - initial_length + 1] >> 8 * (
        WORD_BYTES - initial_length
    )
    for shift in _doubling_shifts(initial_length, length):
        mixed = hashes[:-shift] * _HASH_MULTIPLIER
        hashes = (mixed ^ mixed >> 29) + hashes[shift:]
    return hashes * _HASH_MULTIPLIER


def _doubling_shifts(length: int, target_length: int) -> Iterator[int]:
    """Yield the shifts that grow ranges from ``length`` to ``target_length`` by doubling."""
    while length < target_length:
        shift = min(length, target_length - length)
        yield shift
        length += shift
