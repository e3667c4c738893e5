"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest

from tests.llm.corpus import Corpus


@pytest.fixture(scope="session")
def corpus(data_dir) -> Corpus:
    return Corpus(data_dir)
