"""Helpers for corpus tests: small document tables made up by the tests."""

from __future__ import annotations

import pytest

DOCUMENT_TYPES = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    def make(texts: list, sources: list | None = None, first: int = 0):
        rows = [(first + i, t, "en", sources[i] if sources else "web", len(t or "")) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENT_TYPES)
    return make
