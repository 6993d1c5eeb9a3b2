"""A run-length encoded Burrows-Wheeler transform (BWT) with suffix array samples at run boundaries.

Repetitive text has few runs, and the samples at their boundaries are enough to compute the matching
statistics of every position (Gagie, Navarro and Prezza, 2020; Boucher and others, 2021).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

WORD_BYTES = 8

_END_SENTINEL = -1
_POSITIONS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class Matches:
    """For each of ``positions``, a pointer to a matching position and the match length in bytes."""

    positions: np.ndarray
    pointers: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class RunLengthIndex:
    """The BWT runs of a text: each run's symbol, length, and first and last suffix array sample."""

    text: bytes
    symbols: np.ndarray
    lengths: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> "RunLengthIndex":
        suffixes = build_suffix_array(text)
        preceding = np.r_[np.int16(_END_SENTINEL), np.frombuffer(text, np.uint8)]
        bwt = preceding[suffixes]
        bounds = np.flatnonzero(np.r_[True, bwt[1:] != bwt[:-1], True])
        run_starts, run_ends = bounds[:-1], bounds[1:] - 1
        return cls(
            text,
            bwt[run_starts],
            np.diff(bounds),
            suffixes[run_starts],
            suffixes[run_ends],
        )

    def matching_statistics(
        self, max_length: int
    ) -> tuple[Iterator[Matches], Iterator[Matches]]:
        """Stream each suffix's longest match among smaller suffixes, and among larger ones.

        LF mapping (one step back in the text) maps the rows of a run to adjacent rows, so within a
        run a match shifts back with its position and grows by one byte. Text is compared only at
        run boundaries, where the match is replaced by the sample of the run mapped next to it.
        Lengths are exact up to ``max_length``.
        """
        n_rows = int(self.lengths.sum())
        lf_order = np.argsort(self.symbols, kind="stable")
        lower_ends = (self.first_samples[lf_order] - 1) % n_rows
        upper_ends = np.roll((self.last_samples[lf_order] - 1) % n_rows, 1)
        lcp = _common_prefix_lengths(self.text, lower_ends, upper_ends, max_length)
        return (
            self._stream(Matches(lower_ends, upper_ends, lcp), max_length),
            self._stream(Matches(upper_ends, lower_ends, lcp), max_length),
        )

    def repeats(self, length: int, order_keys: np.ndarray) -> np.ndarray:
        """Flag positions whose next ``length`` bytes also start at one with a smaller order key."""
        is_repeat = np.zeros(len(self.text), bool)
        for stream in self.matching_statistics(length):
            links = np.full(len(self.text), -1)
            for matches in stream:
                links[matches.positions] = np.where(
                    matches.lengths >= length, matches.pointers, -1
                )
            is_repeat |= _min_along_chains(links, order_keys) < order_keys
        return is_repeat

    def _stream(self, boundary_matches: Matches, max_length: int) -> Iterator[Matches]:
        """Scan the text backward in batches, extending the matches found at run boundaries."""
        order = np.argsort(boundary_matches.positions)
        boundaries = boundary_matches.positions[order]
        for end in range(len(self.text), 0, -_POSITIONS_PER_BATCH):
            positions = np.arange(max(end - _POSITIONS_PER_BATCH, 0), end)
            first, last = np.searchsorted(boundaries, positions[[0, -1]])
            counts = np.diff(np.r_[positions[0] - 1, boundaries[first:last], end - 1])
            match_ids = np.repeat(order[first : last + 1], counts)
            steps = boundary_matches.positions[match_ids] - positions
            lengths = np.minimum(
                boundary_matches.lengths[match_ids] + steps, max_length
            )
            yield Matches(
                positions, boundary_matches.pointers[match_ids] - steps, lengths
            )


def pack_uint64_words(text: bytes) -> np.ndarray:
    """Pack the eight bytes at each offset, including the end, into order-preserving integers."""
    padded = text + bytes(WORD_BYTES)
    return np.ndarray(len(text) + 1, ">u8", padded, strides=1).astype(np.uint64)


def build_suffix_array(text: bytes) -> np.ndarray:
    """Build the suffix array by prefix doubling, with the empty suffix first."""
    size, depth = len(text) + 1, WORD_BYTES - 1
    rows = np.arange(size)
    # A key's last byte stores its length, to distinguish padding from zero bytes in the text.
    keys = pack_uint64_words(text) >> 8 << 8 | np.minimum(rows[::-1], depth).astype(
        np.uint64
    )
    suffixes = np.argsort(keys)
    keys = keys[suffixes]
    ranks = np.empty(size, np.int64)
    while len(rows):
        is_boundary = np.r_[True, keys[1:] != keys[:-1], True]
        first_rows = np.maximum.accumulate(rows * is_boundary[:-1])
        ranks[suffixes] = first_rows
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = first_rows[tied] * size + ranks[suffixes + depth]
        # These keys are already nearly sorted, which the stable sort exploits.
        order = np.argsort(keys, kind="stable")
        suffixes = suffixes[order]
        keys = keys[order]
        depth = 2 * depth
    suffix_array = np.empty(size, np.int64)
    suffix_array[ranks] = np.arange(size)
    return suffix_array


def _common_prefix_lengths(
    text: bytes, left: np.ndarray, right: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix pair, up to ``max_length``."""
    words = pack_uint64_words(text)
    limits = np.minimum(len(text) - np.maximum(left, right), max_length)
    byte_thresholds = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)
    lengths = np.zeros(len(left), np.int64)
    active = np.flatnonzero(limits)
    for offset in range(0, max_length, WORD_BYTES):
        diff_bits = words[left[active] + offset] ^ words[right[active] + offset]
        lengths[active] += WORD_BYTES - np.searchsorted(
            byte_thresholds, diff_bits, side="right"
        )
        active = active[(diff_bits == 0) & (limits[active] > offset + WORD_BYTES)]
    return np.minimum(lengths, limits)


def _min_along_chains(links: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum value along the chain of links from each position, by pointer doubling."""
    minima, links = values.copy(), links.copy()
    active = np.flatnonzero(links >= 0)
    while len(active):
        targets = links[active]
        minima[active] = np.minimum(minima[active], minima[targets])
        links[active] = next_links = links[targets]
        active = active[next_links >= 0]
    return minima
