"""Rows that the corpus tests build; all texts and data in them are made up."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int, row string, size long, id string, print int"


@pytest.fixture
def documents(spark):
    """Make a documents table whose extra columns have names the operators use themselves."""

    def make(rows):
        full = [(i, text, "en", source, len(text or ""), "r", -1, "x", 7) for i, text, source in rows]
        return spark.createDataFrame(full, DOCUMENTS)

    return make
