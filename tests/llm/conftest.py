import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture()
def documents(spark):
    """Makes a documents table; further columns clash with names that operators use inside."""
    def make(rows):
        return spark.createDataFrame([(i, t, None, "s", 0, "x") for i, t in rows],
                                     "doc_id bigint, text string, lang string, source string, n_chars bigint, digest string")
    return make


#: Made-up odd rows: a missing id and text, empty, blank, repeated and very long texts.
ODD = [(None, "no id"), (1, None), (2, ""), (3, " \t\n"), (4, "same text here"), (4, "same text here"),
       (5, "same  text\nhere"), (6, "word " * 20000), (7, "é🙂" * 3000), (8, "x" * 5000)]


@pytest.fixture()
def odd():
    return list(ODD)
