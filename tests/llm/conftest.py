from __future__ import annotations

import pytest

from landfall.llm.pieces import PieceModel
from tests.llm.corpus import DOCS_SCHEMA


@pytest.fixture
def docs(frame):
    """Return a factory that builds a documents DataFrame from texts, with IDs starting at 0."""
    return lambda texts: frame(list(enumerate(texts)), DOCS_SCHEMA)


@pytest.fixture(scope="session")
def model() -> PieceModel:
    return PieceModel()
