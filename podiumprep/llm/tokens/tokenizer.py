"""Token counting with a pretrained tokenizer file."""

import base64
import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cache, cached_property
from pathlib import Path

import regex
import sentencepiece
import tiktoken
import tokenizers

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Pre-tokenization regex that byte-level BPE uses to split text before applying merges.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matching a whitespace run of this length or more could overflow tiktoken's stack.
_LONG_WHITESPACE_CHARS = 100_000
_LONG_WHITESPACE_PATTERN = regex.compile(
    rf"(?<!\p{{White_Space}})(\p{{White_Space}}{{{_LONG_WHITESPACE_CHARS},}})(?!\P{{White_Space}})"
)


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer file's name and content, serialized with tasks so executors need no local copy."""

    file_name: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, file_name: str, folder: str | None = None) -> "Tokenizer":
        """Load a ``.tiktoken``, ``.json`` or ``.model`` file, by default from ``TOKENIZER_DIR``."""
        path = Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], file_name)
        if path.suffix not in _COUNTER_LOADERS:
            raise ValueError(f"{file_name} is none of {', '.join(_COUNTER_LOADERS)}")
        return cls(path.name, path.read_bytes())

    @property
    def version(self) -> str:
        """The file stem plus a content hash, which keeps totals from different files separate."""
        return f"{Path(self.file_name).stem}@{hashlib.sha256(self.content).hexdigest()[:12]}"

    def count(self, text: bytes) -> int:
        """Count the tokens in a text, without truncation.

        No special tokens are added, and any in the input are encoded as plain text.
        """
        return self._counter(text.decode(errors="replace"))

    def __getstate__(self) -> dict:
        return {"file_name": self.file_name, "content": self.content}

    @cached_property
    def _counter(self) -> Callable[[str], int]:
        return _COUNTER_LOADERS[Path(self.file_name).suffix](self.content)


def _load_tiktoken_counter(content: bytes) -> Callable[[str], int]:
    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}

    @cache
    def get_encoding(pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def count(text: str) -> int:
        parts = (
            _LONG_WHITESPACE_PATTERN.split(text)
            if len(text) >= _LONG_WHITESPACE_CHARS
            else [text]
        )
        n_text_tokens = sum(
            len(get_encoding(PRETOKENIZE_PATTERN).encode_ordinary(part))
            for part in parts[::2]
        )
        return n_text_tokens + sum(
            len(get_encoding(r"\s+").encode_ordinary(part)) for part in parts[1::2]
        )

    return count


def _load_huggingface_counter(content: bytes) -> Callable[[str], int]:
    tokenizer = tokenizers.Tokenizer.from_str(content.decode())
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece_counter(content: bytes) -> Callable[[str], int]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


_COUNTER_LOADERS = {
    ".tiktoken": _load_tiktoken_counter,
    ".json": _load_huggingface_counter,
    ".model": _load_sentencepiece_counter,
}
