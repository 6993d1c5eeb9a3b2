"""Exact top-k inner product search using a block-max inverted index (Ding and Suel, 2011).

Vectors are assigned sequential IDs and grouped into blocks. Each term's posting list stores its
maximum weight per block, which gives an upper bound on the score of any vector in that block. Blocks
are scanned in descending order of that bound, stopping early once none can change the top k.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np

Vector = Mapping[str, float]


class BlockMaxIndex:
    """Inverted index over sparse vectors with positive weights.

    Similar vectors should be adjacent in the input so that the block bounds are tight.
    """

    def __init__(self, vectors: Sequence[Vector], block_size: int = 128):
        self._block_size = block_size
        self._blocks = -(-len(vectors) // block_size)
        entries_by_term = defaultdict(list)
        for vector_id, vector in enumerate(vectors):
            for term, weight in vector.items():
                entries_by_term[term].append((vector_id, weight))
        self._postings = {
            term: self._posting_list(entries)
            for term, entries in entries_by_term.items()
        }

    def nearest(self, query: Vector, k: int) -> list[tuple[int, float]]:
        """Return the top ``k`` (ID, score) pairs with a positive score. Lower IDs win ties."""
        posting_lists = [
            (query[t], *self._postings[t]) for t in sorted(query) if t in self._postings
        ]
        if not posting_lists:
            return []
        upper_bounds = sum(
            query_weight * block_maxima
            for query_weight, *_, block_maxima in posting_lists
        )
        top_ids = np.empty(0, np.int64)
        top_scores = np.empty(0)
        for block in np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]:
            threshold = top_scores[-1] if len(top_scores) == k else 0.0
            if upper_bounds[block] < threshold:
                break
            scores = np.zeros(self._block_size)
            for (
                query_weight,
                offsets,
                weights,
                block_starts,
                block_maxima,
            ) in posting_lists:
                if block_maxima[block]:
                    block_slice = slice(block_starts[block], block_starts[block + 1])
                    scores[offsets[block_slice]] += query_weight * weights[block_slice]
            candidates = np.flatnonzero((scores >= threshold) & (scores > 0))
            if len(candidates):
                ids = np.concatenate([top_ids, candidates + block * self._block_size])
                scores = np.concatenate([top_scores, scores[candidates]])
                order = np.lexsort([ids, -scores])[:k]
                top_ids, top_scores = ids[order], scores[order]
        return list(zip(top_ids.tolist(), top_scores.tolist()))

    def _posting_list(self, entries: list[tuple[int, float]]) -> tuple[np.ndarray, ...]:
        """Return each entry's in-block offset and weight, and each block's start and max weight."""
        ids, weights = map(np.array, zip(*entries))
        blocks, offsets = np.divmod(ids, self._block_size)
        block_maxima = np.zeros(self._blocks)
        np.maximum.at(block_maxima, blocks, weights)
        return (
            offsets,
            weights,
            np.searchsorted(blocks, np.arange(self._blocks + 1)),
            block_maxima,
        )
