"""Documents for the corpus operators."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, n_words string"


@pytest.fixture(scope="session")
def no_documents(spark):
    """An empty table of documents."""
    return spark.createDataFrame([], SCHEMA)
