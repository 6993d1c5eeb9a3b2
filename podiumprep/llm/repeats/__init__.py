"""Exact substring deduplication across a corpus, using run-length BWT indexes."""

from podiumprep.llm.repeats.removal import remove_repeats

__all__ = ["remove_repeats"]
