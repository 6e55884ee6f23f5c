"""Small document tables with the odd rows that every operator has to take."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, body string, row long, node long, score double"


@pytest.fixture
def table(spark):
    """Make a table of documents from (id, text) or (id, text, lang) rows; it has columns with clashing names."""

    def make(rows):
        full = [(r[0], r[1], r[2] if len(r) > 2 else "en", "s", None, "b", 1, 2, 0.5) for r in rows]
        return spark.createDataFrame(full, DOCUMENTS)

    return make
