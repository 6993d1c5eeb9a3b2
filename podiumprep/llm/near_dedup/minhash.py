"""Shingle sets and their MinHash signatures (Broder, 1997)."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    posexplode,
    sequence,
    substring,
    transform,
    xxhash64,
)

SKETCH_SCHEMA = "struct<n_shingles:bigint,set_hash:binary,signature:binary>"

_MINHASH_DTYPE = np.dtype("<u2")
_SHINGLES_PER_BATCH = 256
_SIGNATURE_MISS_RATE = 1e-8


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Texts are near duplicates if the Jaccard similarity of their shingle sets is at least
    ``min_percent`` percent. A signature holds ``bands * rows`` MinHash values. With the defaults,
    a pair exactly at the threshold matches in no band with a probability of about one in eight
    million, and more similar pairs are missed far less often.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    rows: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.rows) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                f"Sizes must be positive and min_percent at most 100: {self}"
            )

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the distinct word n-grams, with A-Z lowercased.

        A text with fewer than ``shingle_words`` words yields one shingle, or none if it has no words.
        """
        words = text.lower().split()
        shifted_words = (
            words[offset:] for offset in range(min(self.shingle_words, len(words)))
        )
        return set(map(b" ".join, zip(*shifted_words)))

    def are_near(self, left: set[bytes], right: set[bytes]) -> bool:
        intersection_size = len(left & right)
        return 100 * intersection_size >= self.min_percent * (
            len(left) + len(right) - intersection_size
        )

    def sketch(self, text: bytes) -> tuple[int, bytes | None, bytes | None]:
        """Return the shingle count, a 128-bit set hash, and a signature of 16 bits per value."""
        shingles = self.shingles(text)
        if not shingles:
            return 0, None, None
        hashes = np.sort(
            np.fromiter(map(xxhash.xxh3_64_intdigest, shingles), np.uint64)
        )
        multipliers, increments = self._hash_functions
        min_hashes = np.full(len(multipliers), np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            permuted_hashes = (
                hashes[start : start + _SHINGLES_PER_BATCH, None] * multipliers
            )
            permuted_hashes += increments
            np.minimum(min_hashes, permuted_hashes.min(axis=0), out=min_hashes)
        signature = (min_hashes >> 16).astype(_MINHASH_DTYPE).tobytes()
        return len(shingles), xxhash.xxh3_128_digest(hashes.tobytes()), signature

    def buckets(self, signature: Column) -> Column:
        """Explode a signature into one row per ``band``, with the band's hash as ``bucket``."""
        bytes_per_band = self.rows * _MINHASH_DTYPE.itemsize
        band_hashes = transform(
            sequence(lit(0), lit(self.bands - 1)),
            lambda band: xxhash64(
                band, substring(signature, band * bytes_per_band + 1, bytes_per_band)
            ),
        )
        return posexplode(band_hashes).alias("band", "bucket")

    def minima(self, signatures: list[bytes]) -> np.ndarray:
        """Decode signatures into a matrix of MinHash values with one row per signature."""
        return np.frombuffer(b"".join(signatures), _MINHASH_DTYPE).reshape(
            -1, self.bands * self.rows
        )

    @cached_property
    def min_agreement(self) -> int:
        """The number of matching MinHash values that near duplicates almost certainly reach."""
        num_hashes = self.bands * self.rows
        match_prob = self.min_percent / 100
        cumulative_prob = 0.0
        for num_matches in range(num_hashes if match_prob < 1 else 0):
            log_combinations = math.log(math.comb(num_hashes, num_matches))
            log_prob = num_matches * math.log(match_prob) + (
                num_hashes - num_matches
            ) * math.log(1 - match_prob)
            cumulative_prob += math.exp(log_combinations + log_prob)
            if cumulative_prob > _SIGNATURE_MISS_RATE:
                return num_matches
        return num_hashes

    @cached_property
    def _hash_functions(self) -> tuple[np.ndarray, np.ndarray]:
        """Coefficients for the universal hash family ``a * x + b`` modulo 2**64, with ``a`` odd."""
        coefficients = np.random.PCG64(self.seed).random_raw(
            (2, self.bands * self.rows)
        )
        return coefficients[0] | 1, coefficients[1]
