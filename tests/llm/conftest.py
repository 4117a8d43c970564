import tempfile

import pytest

# Texts made up for the tests, odd ones among them.
ODD_TEXTS = [
    None, "", " ", "one", "one two three four", "tab\tand\nline\x0bends \x0c here\r\n", "é ü 日本語 😀 ▁ end",
    "x" * 3000, "a b " * 3000, "same row", "same row",
]


@pytest.fixture
def odd_docs(spark):
    """Documents with nulls in every column, repeated rows and an extra column named like a result."""
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), i) for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[3], (None, "no id", None, None, None, None), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, N_Words int")


@pytest.fixture
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture
def scratch_dir():
    """A new folder for this test."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
