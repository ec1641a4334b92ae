"""Helpers of the corpus tests.  All texts in these tests are made up."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


@pytest.fixture
def documents(spark):
    """Builds documents from (doc_id, text) pairs, with a column whose name operators use themselves."""
    def build(rows, source="site"):
        return spark.createDataFrame([(i, t, "en", source, None if t is None else len(t), "x") for i, t in rows], SCHEMA)
    return build
