"""A small documents table with odd rows, made up for the tests."""

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string, size string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and very long texts, repeated rows, copies, and columns
    named like those that operators add."""
    story = " ".join(f"word{k}" for k in range(60))
    rows = [
        (1, story, "en", "a"), (2, story.upper(), "en", "a"), (3, story + " end", "en", "b"), (4, None, "en", "a"),
        (5, "", None, None), (6, "one two", "fr", "b"), (7, "ONE TWO", "fr", None), (8, " \t\n", "en", "b"),
        (9, "x" * 300_000 + " tail", None, "b"), (9, "x" * 300_000 + " tail", None, "b"), (None, "no id at all", "en", "c"),
        (11, "Été à la plage. 日本語 🙂\nline|two", "fr", "c"),
    ]
    return spark.createDataFrame([(*x, None, "c", "s") for x in rows], SCHEMA).cache()
