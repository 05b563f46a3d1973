"""Translate JSON Schema (ECMAScript) regular expressions to the Java syntax that Spark uses."""

from __future__ import annotations

import re

from pyspark.errors import IllegalArgumentException
from pyspark.sql import SparkSession

_PATTERN_TOKEN_RE = re.compile(
    r"(?s)\\[pPu]\{[^}]*\}|\\.|\[(?:\\.|[^\]\\])*\]|\{\d+(?:,\d*)?\}|[${]"
)
_CHAR_CLASS_TOKEN_RE = re.compile(r"(?s)\\[pPu]\{[^}]*\}|\\.|[\[&]")
# Tokens that Java lacks or interprets differently: anywhere, outside a character class, inside one.
_COMMON_REPLACEMENTS = {
    r"\s": r"[\s\p{Z}\x{FEFF}]",
    r"\S": r"[^\s\p{Z}\x{FEFF}]",
    r"\v": r"\x0B",
    r"\0": r"\x00",
}
_OUTSIDE_CLASS_REPLACEMENTS = _COMMON_REPLACEMENTS | {
    "$": r"\z",
    "{": r"\{",
    "[]": "(?!)",
    "[^]": r"[\s\S]",
}
_INSIDE_CLASS_REPLACEMENTS = _COMMON_REPLACEMENTS | {
    "[": r"\[",
    "&": r"\&",
    r"\b": r"\x08",
}


def to_java_pattern(pattern: str) -> str:
    """Translate a pattern to Java. If malformed, raise ``ValueError`` before any task runs."""
    translated = _PATTERN_TOKEN_RE.sub(
        lambda match: _translate_token(match[0], _OUTSIDE_CLASS_REPLACEMENTS), pattern
    )
    try:
        getattr(SparkSession.active()._jvm, "java.util.regex.Pattern").compile(
            translated
        )
    except IllegalArgumentException as error:
        raise ValueError(f"{pattern!r} is not a regular expression") from error
    return translated


def _translate_token(token: str, replacements: dict[str, str]) -> str:
    if token in replacements:
        return replacements[token]
    if token.startswith("["):
        return "[" + _CHAR_CLASS_TOKEN_RE.sub(
            lambda match: _translate_token(match[0], _INSIDE_CLASS_REPLACEMENTS),
            token[1:],
        )
    if token.startswith(r"\u{"):
        return rf"\x{token[2:]}"
    return re.sub(r"^(\\[pP]\{)(\w{3,}\})", r"\1Is\2", token)
