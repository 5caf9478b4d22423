"""Small documents and odd rows shared by the tests; all texts are made up."""

import pytest


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with extra columns whose names
    clash with those of results."""
    def make(rows):
        schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, n_words string, score int"
        return spark.createDataFrame(
            [(i, t, None, "s", None if t is None else len(t), "x", None) for i, t in rows], schema)
    return make
