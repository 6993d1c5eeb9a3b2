"""Near-duplicate detection using MinHash LSH, with candidates verified on full shingle sets."""

from podiumprep.llm.near_dedup.groups import drop_near_duplicates, near_duplicate_groups
from podiumprep.llm.near_dedup.minhash import MinHash

__all__ = ["MinHash", "drop_near_duplicates", "near_duplicate_groups"]
