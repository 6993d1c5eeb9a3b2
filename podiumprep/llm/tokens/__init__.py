"""Token counts by source, language and tokenizer version, updated incrementally from deltas."""

from podiumprep.llm.tokens.rollup import (
    TokenRollup,
    count_tokens,
    deleted,
    inserted,
    revised,
)
from podiumprep.llm.tokens.tokenizer import Tokenizer

__all__ = ["TokenRollup", "Tokenizer", "count_tokens", "deleted", "inserted", "revised"]
