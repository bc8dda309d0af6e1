"""Rows for the operators' tests: made-up texts with nulls, blanks, repeats and odd characters."""

import pytest

ODD_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "One two three four \x1c five\x85six",
    "ÀÉ straße İstanbul 𝒳𝒴 emoji 👩‍👩‍👧 end",
    "same line\nother\nsame line\n\n SAME LINE \t\nlast",
    "same line\nother\nsame line\n\n SAME LINE \t\nlast",
    "word " * 3000,
    "x" * 5000,
    " ".join(f"w{i}" for i in range(4000)),
    "#$% & | <> ** a b c\r\na b c\r\n a b c",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, one row twice, one row without an id, and columns that clash with working names."""
    rows = [(i, text, i % 3, "s") for i, text in enumerate(ODD_TEXTS)]
    rows += [rows[6], (None, "same line\nno id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, row_1 int, doc string").repartition(3)
