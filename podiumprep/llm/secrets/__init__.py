"""Detect credentials in text using pattern matching and guessability estimates."""

from podiumprep.llm.secrets.guess_cost import GuessModel
from podiumprep.llm.secrets.scan import (
    BASE_KINDS,
    SecretScanner,
    find_secrets,
    frequent_words,
)

__all__ = [
    "BASE_KINDS",
    "GuessModel",
    "SecretScanner",
    "find_secrets",
    "frequent_words",
]
