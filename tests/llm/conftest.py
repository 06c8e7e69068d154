"""Small document tables for the corpus operators."""

import pytest


@pytest.fixture
def documents(spark):
    """Makes a table of documents from (doc_id, text) pairs, with the columns a corpus table has."""
    def make(rows):
        return spark.createDataFrame([(i, t, "en", "made", None if t is None else len(t)) for i, t in rows],
                                     "doc_id bigint, text string, lang string, source string, n_chars bigint")
    return make
