"""Canonical JSON (RFC 8785): equal values serialize identically regardless of input formatting.

Members are sorted, whitespace is removed, and strings and numbers use their shortest form.
Unlike in the RFC, integers beyond double precision keep all their digits.
"""

from __future__ import annotations

import json
import math
from decimal import Decimal
from typing import Any


def canonical(text: str) -> str | None:
    """Return the canonical form of a JSON string.

    Return None if the input is invalid JSON, contains a duplicate key, an unpaired surrogate or a
    number that overflows a double, or is nested beyond Python's recursion limit.
    """
    try:
        serialized = serialise(json.loads(text, object_pairs_hook=_require_unique_keys))
        serialized.encode()
    except (ValueError, RecursionError):
        return None
    return serialized


def serialise(value: Any) -> str:
    """Convert a dict, list, string, number, boolean or None to canonical JSON."""
    if isinstance(value, dict):
        keys = sorted(value, key=lambda key: key.encode("utf-16-be"))
        members = [f"{serialise(key)}:{serialise(value[key])}" for key in keys]
        return "{" + ",".join(members) + "}"
    if isinstance(value, list):
        return "[" + ",".join([serialise(element) for element in value]) + "]"
    if isinstance(value, float):
        return _format_number(value)
    return json.dumps(value, ensure_ascii=False)


def _require_unique_keys(members: list[tuple[str, Any]]) -> dict[str, Any]:
    if len(unique_members := dict(members)) < len(members):
        raise ValueError("A name is repeated")
    return unique_members


def _format_number(value: float) -> str:
    if not math.isfinite(value):
        raise ValueError(f"JSON has no {value}")
    normalized = Decimal(repr(value + 0.0)).normalize()
    return format(normalized, "f" if -7 < normalized.adjusted() < 21 else "e")
