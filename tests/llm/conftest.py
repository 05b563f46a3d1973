"""Fixtures for the corpus operators."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def corpus(data_root):
    """The path to a generated corpus of 1,000 documents."""
    return str(data_root / "sf0.01")
