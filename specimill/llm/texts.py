"""Helpers for Python text UDFs and word-level text normalization."""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import cache
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from specimill.shipping import ship_package

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_CODE_POINT = ord(" ")


def readable(text: Column | str) -> Column:
    """Sanitize text for Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def make_text_udf(
    spark: SparkSession, func: Callable[[str], Any], return_type: pa.DataType
) -> Callable[[Column | str], Column]:
    """Wrap ``func`` in an Arrow UDF that calls it once per text, passing null as an empty string."""
    ship_package(spark)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], return_type)

    return lambda text: F.arrow_udf(apply, from_arrow_type(return_type))(readable(text))


def to_list_array(arrays: list[np.ndarray], element_type: pa.DataType) -> pa.ListArray:
    """Convert NumPy arrays to an Arrow list array with one row per input array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.array(np.concatenate(arrays or [[]]), element_type)
    )


def normalize_code_points(
    text: str, belongs_to_word: Callable[[str], bool]
) -> np.ndarray:
    """Return the code points of the lowercased words, with one space before and after each word."""
    code_points = _build_normalization_table(belongs_to_word).take(
        np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    )
    mask = code_points != SPACE_CODE_POINT
    mask[1:] |= mask[:-1].copy()
    mask[0] = True
    return code_points[mask]


@cache
def _build_normalization_table(belongs_to_word: Callable[[str], bool]) -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    normalized = (
        ord(char.lower()[0]) if belongs_to_word(char) else SPACE_CODE_POINT
        for char in characters
    )
    return np.fromiter(normalized, "<u4")
