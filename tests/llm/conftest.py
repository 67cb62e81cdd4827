"""Dataset fixtures for the corpus operator tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def large_corpus() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"
