"""Fixtures for the sample corpus."""

from __future__ import annotations

import pytest

from tests.support.tables import read_rows


@pytest.fixture(scope="session")
def sample_dir(data_dirs) -> str:
    return data_dirs["sample"]


@pytest.fixture(scope="session")
def sample_docs(sample_dir) -> list[dict]:
    return read_rows(sample_dir, "documents")
