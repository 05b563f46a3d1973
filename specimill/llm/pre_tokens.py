"""Adapters that split public tokenizers into two steps: pre-tokenization and token counting."""

from __future__ import annotations

import json
import os
from functools import cached_property
from typing import Protocol

import regex
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from specimill import files

# Byte-level pre-tokenization pattern: contractions, letters, digits, other symbols, whitespace.
_BYTE_LEVEL_SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
# Matches a word and its leading SentencePiece whitespace markers.
_SENTENCEPIECE_SPLIT = regex.compile("▁*[^▁]+|▁+")


class SplitTokenizer(Protocol):
    """A tokenizer whose tokens never cross pre-token boundaries."""

    def pre_tokens(self, text: str) -> list[str]:
        """Return the pre-tokens of ``text``, in no particular order."""

    def pieces(self, pre_token: str) -> int:
        """Return the number of tokens that ``pre_token`` encodes to."""


def load_tokenizer(
    spark: SparkSession, filename: str, directory: str | None = None
) -> SplitTokenizer:
    """Load a ``.json`` or ``.model`` file from ``directory`` (default: local ``TOKENIZER_DIR``)."""
    directory = directory or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    content = files.read_bytes(spark, f"{directory}/{filename}")
    return (
        _SentencePieceTokenizer(content)
        if filename.endswith(".model")
        else _HuggingFaceTokenizer(json.loads(content))
    )


class _HuggingFaceTokenizer:
    """Adapter for the ``tokenizers`` library. Each special token is its own pre-token."""

    def __init__(self, config: dict):
        added_tokens = config.get("added_tokens") or []
        unsupported_flags = ["single_word", "lstrip", "rstrip"]
        unsupported_flags += ["normalized"] if config.get("normalizer") else []
        if any(token[flag] for token in added_tokens for flag in unsupported_flags):
            raise ValueError(
                "Special tokens must match as they are written, wherever they stand"
            )
        if not config.get("pre_tokenizer"):
            raise ValueError("The tokenizer does not split its text")
        self._definition = json.dumps(config)
        self._specials = {token["content"] for token in added_tokens}
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        is_byte_level = _BYTE_LEVEL.items() <= config["pre_tokenizer"].items()
        self._splits_by_pattern = is_byte_level and not config.get("normalizer")
        self._plain_characters: set[str] = set()

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    def pre_tokens(self, text: str) -> list[str]:
        parts = self._special.split(text)
        pre_tokens = parts[1::2]
        for segment in parts[::2]:
            pre_tokens += self._split(segment)
        return pre_tokens

    def pieces(self, pre_token: str) -> int:
        if pre_token in self._specials:
            return 1
        if self._splits_by_pattern:
            pre_token = "".join(encoded for encoded, _ in self._spans(pre_token))
        return len(self._library.model.tokenize(pre_token))

    def _split(self, text: str) -> list[str]:
        """Pre-tokenize ``text``, with a regex fast path for the standard byte-level split."""
        if not self._splits_by_pattern:
            normalizer = self._library.normalizer
            spans = self._spans(normalizer.normalize_str(text) if normalizer else text)
            return [pre_token for pre_token, _ in spans]
        if all(map(self._is_plain, set(text) - self._plain_characters)):
            return _BYTE_LEVEL_SPLIT.findall(text)
        return [text[start:end] for _, (start, end) in self._spans(text)]

    def _spans(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        return self._library.pre_tokenizer.pre_tokenize_str(text)

    def _is_plain(self, char: str) -> bool:
        """Check if the regex and library agree on ``char``; their Unicode versions may differ."""
        probe = char.join("a1!\tx")
        regex_spans = [match.span() for match in _BYTE_LEVEL_SPLIT.finditer(probe)]
        if regex_spans == [span for _, span in self._spans(probe)]:
            self._plain_characters.add(char)
        return char in self._plain_characters


class _SentencePieceTokenizer:
    """Adapter for ``sentencepiece`` models whose pieces never cross word boundaries."""

    def __init__(self, model: bytes):
        self._model = model
        processor = SentencePieceProcessor(model_proto=model)
        if not all(
            map(
                _SENTENCEPIECE_SPLIT.fullmatch,
                processor.id_to_piece(list(range(len(processor)))),
            )
        ):
            raise ValueError("The model has pieces that span several words")
        self._added_mark = processor.normalize("a").removesuffix("a")

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    def pre_tokens(self, text: str) -> list[str]:
        return _SENTENCEPIECE_SPLIT.findall(self._library.normalize(text))

    def pieces(self, pre_token: str) -> int:
        """Count tokens, first stripping any dummy prefix the library re-adds to non-empty text."""
        return max(
            1, len(self._library.encode(pre_token.removeprefix(self._added_mark)))
        )
