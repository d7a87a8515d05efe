"""Helpers for the corpus operators' tests; the session comes from the tests above."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, extra int"


@pytest.fixture()
def documents(spark):
    """Builds a small documents table from (doc_id, text) or (doc_id, text, lang, source) rows."""

    def build(rows):
        full = [(*row, "en", "a")[:4] if len(row) == 2 else tuple(row) for row in rows]
        return spark.createDataFrame([(*row, 1) for row in full], DOCUMENTS)

    return build
